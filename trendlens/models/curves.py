"""Cluster videos by the shape of their first-week view curve, e.g. early plateau or late growth."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from trendlens.concurrency import run_concurrently
from trendlens.functions.ordering import asc
from trendlens.operators.ranking import top_k_per_group
from trendlens.plans import steps
from trendlens.sources.tables import read_snapshots
from trendlens.storage.workspace import store

SHARE_COLUMNS = [f"share_{day}" for day in range(1, 6)]

# K-means has converged when no centroid moves by more than this distance.
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 300


def build_first_week_curves(snapshots_df: DataFrame) -> DataFrame:
    """Compute each video's cumulative share of first-week growth on the five intermediate days.

    Only videos with view counts on all seven days are included. The counts must be non-decreasing
    and not all equal.
    """
    first_week_df = top_k_per_group(
        steps.daily_views(snapshots_df), ["video_id"], asc("trending_date"), 7
    )
    return (
        first_week_df.groupBy("video_id")
        .agg(
            expr("sort_array(collect_list(struct(trending_date, views))).views AS v"),
            expr("datediff(max(trending_date), min(trending_date)) AS span"),
        )
        .filter("span = 6 AND v = sort_array(v) AND get(v, 6) > v[0]")
        .selectExpr(
            "video_id",
            *(
                f"(v[{day}] - v[0]) / (v[6] - v[0]) AS {name}"
                for day, name in enumerate(SHARE_COLUMNS, 1)
            ),
        )
    )


def cluster_view_curves(
    snapshots_df: DataFrame, num_clusters: int = 4, num_restarts: int = 4
) -> DataFrame:
    """Return each video's view curve with a zero-based k-means `cluster` ID.

    Each restart fits all curves until convergence. The model with the lowest training cost is used.
    """
    curves_df = store(build_first_week_curves(snapshots_df), "view-curves")
    if not curves_df.agg(
        F.min(array(*SHARE_COLUMNS)) < F.max(array(*SHARE_COLUMNS))
    ).first()[0]:
        return curves_df.selectExpr("*", "0L AS cluster")
    features_df = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform(curves_df)
    estimators = [
        KMeans(k=num_clusters, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS, seed=seed)
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        curves_df.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).selectExpr(
        "video_id", *SHARE_COLUMNS, "bigint(prediction) AS cluster"
    )


def run_cluster_view_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archive's videos into four clusters by first-week view growth."""
    return cluster_view_curves(read_snapshots(spark, data_dir))
