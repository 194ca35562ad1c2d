"""Topic modelling on video text: topics finer than the categories, and their chart share."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_list,
    concat,
    expr,
    lit,
    xxhash64,
)

from trendlens.functions.calendar import PERIOD_DAYS
from trendlens.functions.ordering import asc, desc
from trendlens.models.clustering import cluster_bags
from trendlens.models.features import words
from trendlens.operators.ranking import top_k_per_group
from trendlens.plans import steps
from trendlens.sources.tables import read_snapshots
from trendlens.storage.workspace import store

_TEXT_COLUMNS = ["title", "tags", "description"]
_VERSION_KEYS = ["video_id", "text_id"]
# Document frequency bounds: very rare and very common words don't help distinguish videos.
_MIN_VIDEOS_PER_WORD = 3
_MAX_SHARE_PER_WORD = 0.1


def text_id() -> Column:
    """Return a hash of the title, tags and description that identifies a video's text version."""
    return xxhash64(*(coalesce(column, lit("")) for column in _TEXT_COLUMNS)).alias(
        "text_id"
    )


def assign_video_topics(
    snapshots: DataFrame, topics: int = 60, top_terms: int = 8
) -> DataFrame:
    """Return `video_id`, `text_id`, `topic` and `top_terms` for each text version of each video.

    Versions are clustered by TF-IDF over the filtered vocabulary. A version with no words in the
    vocabulary gets a null topic. Topic ids start at 0.
    """
    versions = (
        steps.filter_dated_snapshots(snapshots)
        .select("video_id", *_TEXT_COLUMNS)
        .fillna("")
        .distinct()
    )
    # Give title and tag words extra weight, as they are chosen more carefully than descriptions.
    terms = concat(array_distinct(words(*_TEXT_COLUMNS)), words("title", "tags"))
    documents = store(
        versions.select("video_id", text_id(), terms.alias("words")), "video-words"
    )
    tokens = documents.selectExpr(*_VERSION_KEYS, "explode(words) AS word")

    vocab = store(
        _build_idf_vocabulary(tokens, documents.select("video_id").distinct().count()),
        "words",
    )
    bags = (
        tokens.join(vocab, "word")
        .groupBy(*_VERSION_KEYS)
        .agg(collect_list("word").alias("words"))
    )
    clustered = cluster_bags(bags, topics, vocab.count()).withColumnRenamed(
        "cluster", "topic"
    )
    assignments = store(clustered, "text-topics")
    topic_terms = _get_top_terms(
        tokens.join(assignments, _VERSION_KEYS), vocab, top_terms
    )
    with_terms = assignments.join(topic_terms, "topic")
    return documents.select(*_VERSION_KEYS).join(with_terms, _VERSION_KEYS, "left")


def _build_idf_vocabulary(tokens: DataFrame, num_videos: int) -> DataFrame:
    """Return the words within the document frequency bounds, with their IDF as `rarity`."""
    max_doc_freq = max(_MAX_SHARE_PER_WORD * num_videos, 10 * _MIN_VIDEOS_PER_WORD)
    doc_freqs = tokens.groupBy("word").agg(expr("count(DISTINCT video_id) AS videos"))
    vocab = doc_freqs.filter(
        f"videos BETWEEN {_MIN_VIDEOS_PER_WORD} AND {max_doc_freq}"
    )
    return vocab.selectExpr("word", f"ln({num_videos + 1} / videos) AS rarity")


def _get_top_terms(tokens: DataFrame, vocab: DataFrame, top_terms: int) -> DataFrame:
    """Return the words with the highest TF-IDF weight for each topic."""
    term_freqs = tokens.groupBy("topic", "word").count().join(vocab, "word")
    weights = term_freqs.selectExpr("topic", "word", "count * rarity AS weight")
    ranked = top_k_per_group(
        weights, ["topic"], desc("weight") + asc("word"), top_terms
    )
    terms_sql = "array_join(sort_array(collect_list(struct(position, word))).word, ' ') AS top_terms"
    return ranked.groupBy("topic").agg(expr(terms_sql))


def compute_topic_shares(
    snapshots: DataFrame, topics: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute each topic's video count, trending video-days and share of video-days per period.

    A video-day is attributed to the topic of that day's text version. If there are several, the
    one with the smallest `text_id` is used.
    """
    video_days = steps.filter_dated_snapshots(snapshots).groupBy(
        "video_id", "trending_date"
    )
    daily_versions = video_days.agg(F.min(text_id()).alias("text_id"))
    return (
        steps.with_period(daily_versions, period_days)
        .join(topics, _VERSION_KEYS)
        .groupBy("start_date", "topic", "top_terms")
        .agg(expr("count(DISTINCT video_id) AS videos"), expr("count(*) AS video_days"))
        .selectExpr(
            "*", "video_days / sum(video_days) OVER (PARTITION BY start_date) AS share"
        )
    )


def run_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the archive and compute their chart share per 30-day period."""
    snapshots = read_snapshots(spark, data_dir)
    return compute_topic_shares(snapshots, assign_video_topics(snapshots))
