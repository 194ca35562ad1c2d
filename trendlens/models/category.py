"""Predict a video's category from its title and tags using multinomial naive Bayes."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trendlens.functions.ordering import asc, build_sort_struct
from trendlens.models.features import with_days_ago, words
from trendlens.plans import steps
from trendlens.sources.tables import read_categories, read_snapshots
from trendlens.storage.workspace import store


def predict_video_category(
    snapshots_df: DataFrame,
    categories_df: DataFrame,
    recent_days: int = 30,
    hash_buckets: int = 2**15,
) -> DataFrame:
    """Predict categories for recent videos and videos with no match in `categories_df`.

    Features come from each video's first snapshot. The model is trained on videos that have a
    listed category and are at least `recent_days` old. Newer videos with a listed category form
    the evaluation set and have `reason` set to 'held_out'. The model has `hash_buckets` parameters
    per category, regardless of vocabulary size.
    """
    videos_df = with_days_ago(
        _get_first_snapshots(snapshots_df, categories_df), "first_date", "last_date"
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=hash_buckets
    )
    videos_df = hashing_tf.setBinary(True).transform(videos_df)
    is_train = expr(f"listed AND days_ago >= {recent_days}")
    return _classify(
        videos_df.filter(is_train), videos_df.filter(~is_train)
    ).selectExpr(
        "video_id",
        "category_id",
        "IF(listed, 'held_out', 'unlisted') AS reason",
        "predicted_category_id",
    )


def _get_first_snapshots(
    snapshots_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    sort_key = build_sort_struct(
        snapshots_df, asc("trending_date", "category_id", "title", "tags"), []
    )
    videos_df = (
        steps.filter_dated_snapshots(snapshots_df)
        .groupBy("video_id")
        .agg(F.min(sort_key).alias("debut"), expr("max(trending_date) AS last_date"))
        .join(categories_df.select("id"), expr("debut.category_id = id"), "left")
        .withColumn("words", words("debut.title", "debut.tags"))
        .selectExpr(
            "video_id",
            "debut.category_id",
            "id IS NOT NULL AS listed",
            "debut.trending_date AS first_date",
            "last_date",
            "words",
        )
    )
    return store(videos_df, "first-snapshots")


def _classify(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(train_df)
    if not indexer.labels:
        return inference_df.selectExpr("*", "string(NULL) AS predicted_category_id")
    model = NaiveBayes(smoothing=0.05, probabilityCol="").fit(
        indexer.transform(train_df)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category_id", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(inference_df))


def run_predict_video_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for the archive's recent videos and those without a listed category."""
    return predict_video_category(
        read_snapshots(spark, data_dir), read_categories(spark, data_dir)
    )
