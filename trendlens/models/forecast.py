"""Forecast a video's next-day view count from its growth history.

The model is a linear regression of next-day log growth on the last two observed growth rates and
the video's age. It minimizes absolute error, making it robust to spikes and drops in view counts.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    exp,
    expr,
    greatest,
    lag,
    lead,
    lit,
    log,
    when,
)

from trendlens.models.features import with_days_ago
from trendlens.plans import steps
from trendlens.sources.tables import read_snapshots
from trendlens.storage.workspace import store

_FEATURES = {
    # Drops are count corrections, so positive and negative growth get separate coefficients.
    "pace": "greatest(last_pace, 0)",
    "fall": "least(last_pace, 0)",
    "pace_before": "greatest(previous_pace, 0)",
    "fall_before": "least(previous_pace, 0)",
    # Use the lower of the two growth rates to filter out one-day spikes.
    "steady_pace": "greatest(least(last_pace, previous_pace), 0)",
    "fading_pace": "least(coalesce(try_divide(pace * pace, pace_before), 0), steady_pace)",
    "is_first_day": "double(age = 0)",
    "is_second_day": "double(age = 1)",
    "second_day_pace": "is_second_day * pace",
    "youth": "1 / (1 + age)",
}
# Residuals below this floor all get the same weight during reweighting.
_NEGLIGIBLE_ERROR = 0.005


def forecast_next_day_views(
    snapshots_df: DataFrame, test_days: int = 28, irls_iterations: int = 6
) -> DataFrame:
    """Return actual and predicted next-day views per video for each of the last `test_days` days.

    The model is trained only on days before the test period, and forecasts use no data from after
    the day they are made. If the training set is empty, the forecast is the current view count.
    """
    daily_df = with_days_ago(
        _build_daily_features(snapshots_df), "trending_date", "trending_date"
    )
    # Exclude the day before the test period to avoid leakage: its label falls within that period.
    train_df = daily_df.filter(f"days_ago > {test_days} AND next_views IS NOT NULL")
    log_growth = lit(0.0) if train_df.isEmpty() else _fit(train_df, irls_iterations)
    return daily_df.filter(f"days_ago < {test_days}").select(
        "video_id",
        "trending_date",
        "views",
        "next_views",
        (exp(log_growth) * col("views")).alias("predicted_views"),
    )


def _build_daily_features(snapshots_df: DataFrame) -> DataFrame:
    window = steps.video_date_window()
    days_since_prev = datediff("trending_date", lag("trending_date").over(window))
    days_until_next = datediff(lead("trending_date").over(window), "trending_date")
    log_growth_rate = log(col("views") / lag("views").over(window)) / days_since_prev
    daily_df = (
        steps.daily_views(snapshots_df)
        .filter("views > 0")
        .withColumns(
            {
                "last_pace": log_growth_rate,
                "age": datediff("trending_date", F.min("trending_date").over(window)),
                "next_views": when(days_until_next == 1, lead("views").over(window)),
            }
        )
        .withColumn("previous_pace", lag("last_pace").over(window))
    )
    feature_exprs = (
        f"{expression} AS {name}" for name, expression in _FEATURES.items()
    )
    return store(
        daily_df.selectExpr(
            "video_id", "trending_date", "views", "next_views", *feature_exprs
        ),
        "daily-features",
    )


def _fit(train_df: DataFrame, irls_iterations: int) -> Column:
    """Fit the regression and return predicted log growth as an expression over the features.

    Uses iteratively reweighted least squares (IRLS): weighting each row by its inverse absolute
    residual approximates least absolute deviations. Each fit is a single pass that aggregates a
    small normal-equation matrix.
    """
    labeled_df = (
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        .transform(train_df)
        .withColumn("label", expr("ln(next_views / views)"))
    )
    regression = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight")
    weight = lit(1.0)
    for _ in range(1 + irls_iterations):
        model = regression.fit(labeled_df.withColumn("weight", weight))
        terms = (
            f"{coef}D * {name}" for coef, name in zip(model.coefficients, _FEATURES)
        )
        log_growth = expr(" + ".join(terms)) + model.intercept
        weight = 1 / greatest(F.abs(log_growth - col("label")), lit(_NEGLIGIBLE_ERROR))
    return log_growth


def run_forecast_next_day_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day views for the archive's last 28 days."""
    return forecast_next_day_views(read_snapshots(spark, data_dir))
