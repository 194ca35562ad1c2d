"""Tag co-occurrence analytics. A video's tag set is the distinct tags across all its snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from trendlens.operators.cooccurrence import count_pairs, frequent_sets
from trendlens.operators.graph import page_rank, propagate_labels
from trendlens.operators.joins import join_null_safe
from trendlens.operators.similarity import find_similar_sets
from trendlens.operators.vocabulary import (
    materialize_set_members,
    build_vocabulary,
    compute_set_sizes,
)
from trendlens.plans import steps
from trendlens.sources.tables import read_snapshots
from trendlens.storage.workspace import checkpoint


def _build_tag_sets(snapshots: DataFrame) -> DataFrame:
    return materialize_set_members(steps.video_tags(snapshots), "video_id", "tag")


def _join_tag_details(pairs: DataFrame, tags: DataFrame) -> DataFrame:
    """Add tag_a, videos_a, tag_b and videos_b to pairs of tag ids."""
    for side in "ab":
        lookup = tags.selectExpr(
            f"id AS {side}", f"item AS tag_{side}", f"owners AS videos_{side}"
        )
        pairs = pairs.join(lookup, side)
    return pairs


def compute_tag_pair_lift(snapshots: DataFrame, min_videos: int = 5) -> DataFrame:
    """Compute the lift of tag pairs that co-occur in at least `min_videos` videos."""
    members = _build_tag_sets(snapshots)
    tags = build_vocabulary(members, min_videos)
    pairs = _join_tag_details(count_pairs(members, tags, min_videos), tags)
    total_videos = compute_set_sizes(members).agg(count("*")).scalar()
    return pairs.withColumn("all_videos", total_videos).selectExpr(
        "tag_a",
        "tag_b",
        "shared AS shared_videos",
        "videos_a",
        "videos_b",
        "double(shared) * all_videos / (double(videos_a) * videos_b) AS lift",
    )


def compute_tag_pagerank(
    snapshots: DataFrame, min_videos: int = 2, iterations: int = 20
) -> DataFrame:
    """Compute each tag's PageRank in the co-occurrence graph, weighted by shared video count."""
    members = _build_tag_sets(snapshots)
    tags = build_vocabulary(members, min_videos)
    edges = count_pairs(members, tags, min_videos).withColumnRenamed("shared", "weight")
    scores = page_rank(edges, iterations).join(tags, expr("node = id"))
    return scores.selectExpr("item AS tag", "neighbours", "strength", "score")


def detect_tag_communities(
    snapshots: DataFrame,
    min_videos: int = 3,
    inverse_min_jaccard: int = 10,
    iterations: int = 10,
) -> DataFrame:
    """Detect tag communities by label propagation, naming each after one of its tags.

    An edge requires at least `min_videos` shared videos and a Jaccard similarity of at least
    1/`inverse_min_jaccard`. The latter keeps very common tags from merging all communities.
    """
    members = _build_tag_sets(snapshots)
    tags = build_vocabulary(members, min_videos)
    edges = (
        _join_tag_details(count_pairs(members, tags, min_videos), tags)
        .filter(f"shared * {inverse_min_jaccard} >= videos_a + videos_b - shared")
        .selectExpr("a", "b", "shared AS weight")
    )
    labels = checkpoint(propagate_labels(edges, iterations))
    communities = (
        labels.groupBy("label")
        .agg(expr("count(*) AS community_size"))
        .join(tags.selectExpr("id AS label", "item AS community"), "label")
    )
    return (
        join_null_safe(labels, communities, ["label"])
        .join(tags.selectExpr("id AS node", "item AS tag"), "node")
        .selectExpr("tag", "community", "community_size")
    )


def find_frequent_tag_sets(
    snapshots: DataFrame,
    min_videos: int = 5,
    inverse_min_support: int = 200,
    max_size: int = 4,
) -> DataFrame:
    """Find tag itemsets with at least `min_videos` videos and 1/`inverse_min_support` support."""
    members = _build_tag_sets(snapshots)
    total_videos = compute_set_sizes(members).count()
    min_support_count = max(min_videos, -(-total_videos // inverse_min_support))
    return frequent_sets(members, min_support_count, max_size).selectExpr(
        "array_join(items, '|') AS tag_set",
        "bigint(size(items)) AS set_size",
        "owners AS videos",
        f"owners / {total_videos} AS support",
    )


def find_related_videos(
    snapshots: DataFrame, limit: int = 5, min_similarity: float = 0.6, min_tags: int = 5
) -> DataFrame:
    """Find up to `limit` videos with similar tags for each video, with their exact similarity.

    If a video has more than `limit` matches, those returned are not necessarily the most similar.
    """
    related = find_similar_sets(
        _build_tag_sets(snapshots), min_similarity, limit, min_tags
    )
    return related.selectExpr(
        "owner_a AS video_id", "owner_b AS related_video_id", "similarity"
    )


def run_tag_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of co-occurring tag pairs."""
    return compute_tag_pair_lift(read_snapshots(spark, data_dir))


def run_tag_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each tag in the co-occurrence graph."""
    return compute_tag_pagerank(read_snapshots(spark, data_dir))


def run_tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group closely associated tags into communities."""
    return detect_tag_communities(read_snapshots(spark, data_dir))


def run_frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags."""
    return find_frequent_tag_sets(read_snapshots(spark, data_dir))


def run_related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five related videos for each video."""
    return find_related_videos(read_snapshots(spark, data_dir))
