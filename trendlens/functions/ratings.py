"""Video rating metrics based on likes and dislikes."""

from pyspark.sql import Column
from pyspark.sql.functions import col, sqrt, try_divide


def like_ratio(likes: Column | str, dislikes: Column | str) -> Column:
    """Return the ratio of likes to dislikes, or null if there are no dislikes."""
    return try_divide(likes, dislikes)


def wilson_lower_bound(likes: str, dislikes: str, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion of likes.

    Unlike the plain ratio, it is defined for zero dislikes and penalizes small samples.
    Requires at least one vote.
    """
    n = col(likes).cast("double") + col(dislikes)
    p = col(likes) / n
    margin = z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return (p + z * z / (2 * n) - margin) / (1 + z * z / n)
