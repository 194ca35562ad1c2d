"""Set membership tables: distinct, non-null rows of `owner` and `item`.

All set operators take this long format, so no set has to fit in a single row or task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trendlens.storage.workspace import store


def materialize_set_members(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Store already distinct rows as a membership table, which set operators read repeatedly."""
    return store(
        df.selectExpr(f"{owner_col} AS owner", f"{item_col} AS item"), "members"
    )


def build_vocabulary(
    members: DataFrame, min_owners: int, rarest_first: bool = False
) -> DataFrame:
    """Assign a numeric `id` to each `item` whose `owners` count is at least `min_owners`.

    Ids are not consecutive. They follow item order, or ascending frequency if `rarest_first`.
    """
    item_counts = members.groupBy("item").agg(expr("count(*) AS owners"))
    sort_cols = ["owners", "item"] if rarest_first else ["item"]
    sorted_items = item_counts.filter(f"owners >= {min_owners}").orderBy(*sort_cols)
    return store(
        sorted_items.selectExpr("*", "monotonically_increasing_id() AS id"),
        "vocabulary",
    )


def compute_set_sizes(members: DataFrame) -> DataFrame:
    """Return the set `size` for each `owner`."""
    return members.groupBy("owner").agg(expr("count(*) AS size"))
