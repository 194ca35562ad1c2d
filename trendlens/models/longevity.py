"""Predict from a video's first trending day whether it will also trend in its second week."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, struct, unix_date

from trendlens.models.features import with_days_ago
from trendlens.plans import steps
from trendlens.sources.snapshots import COUNTER_COLUMNS
from trendlens.sources.tables import read_snapshots
from trendlens.storage.workspace import store

# Inclusive bounds of the second week, in days since the first trending date.
_WEEK_FROM, _WEEK_TO = 7, 13

# ln() returns null for non-positive values.
_FEATURES = {
    "reach": "ln(views)",
    "like_rate": "ln(likes) - ln(views)",
    "dislike_rate": "ln(dislikes) - ln(views)",
}


def predict_long_trending(snapshots_df: DataFrame, test_days: int = 30) -> DataFrame:
    """Return the `lasted` label and its predicted `probability` for each video in the test set.

    The test set covers the latest `test_days` consecutive first trending dates with a complete
    second week. A logistic regression is trained on all earlier videos, using only first-day
    counters as features.
    """
    videos_df = with_days_ago(_get_debuts(snapshots_df), "first_date", "last_date")
    max_test_age = _WEEK_TO + test_days - 1
    train_df = videos_df.filter(f"days_ago > {max_test_age}")
    test_df = videos_df.filter(f"days_ago BETWEEN {_WEEK_TO} AND {max_test_age}")
    return _score(train_df, test_df).select(
        "video_id", "first_date", "lasted", "probability"
    )


def _get_debuts(snapshots_df: DataFrame) -> DataFrame:
    # collect_set stays small because it holds at most one entry per calendar day.
    videos_df = (
        steps.filter_dated_snapshots(snapshots_df)
        .groupBy("video_id")
        .agg(
            expr("collect_set(trending_date) AS days"),
            F.max(struct(-unix_date("trending_date"), *COUNTER_COLUMNS)).alias("debut"),
        )
        .selectExpr("video_id", "days", "array_min(days) AS first_date", "debut.*")
    )
    in_second_week = f"datediff(day, first_date) BETWEEN {_WEEK_FROM} AND {_WEEK_TO}"
    features_df = videos_df.selectExpr(
        "video_id",
        "first_date",
        "array_max(days) AS last_date",
        f"exists(days, day -> {in_second_week}) AS lasted",
        *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
    )
    return store(features_df, "debuts")


def _score(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    train_df = train_df.withColumn("label", expr("double(lasted)"))
    means = train_df.agg(
        *(avg(name).alias(name) for name in ["label", *_FEATURES])
    ).first()
    if means.label in (None, 0.0, 1.0):
        return test_df.withColumn(
            "probability", lit(0.5 if means.label is None else means.label)
        )

    fill_values = {name: means[name] or 0.0 for name in _FEATURES}
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    regression = LogisticRegression(regParam=1e-3, tol=1e-4, probabilityCol="both")
    model = regression.fit(assembler.transform(train_df.fillna(fill_values)))
    scored_df = model.transform(assembler.transform(test_df.fillna(fill_values)))
    return scored_df.withColumn("probability", vector_to_array("both")[1])


def run_predict_long_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of second-week trending for the archive's recent videos."""
    return predict_long_trending(read_snapshots(spark, data_dir))
