"""Tag recommendations for channels, based on the tags used by similar channels.

Channels are clustered into peer groups using all of their tags, and each channel is recommended the
most popular tags in its group. There is no pairwise channel comparison or scoring against every
tag, so the cost is linear in the number of channel-tag pairs.

Every join has a sort-merge hint because both sides grow with the archive. Spark estimates a stored
table's size from its compressed files, and would otherwise collect and broadcast millions of rows.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, flatten

from trendlens.functions.ordering import asc, desc
from trendlens.models.clustering import cluster_bags
from trendlens.models.features import with_days_ago
from trendlens.operators.ranking import rank_all, top_k_per_group
from trendlens.plans import steps
from trendlens.sources.tables import read_snapshots
from trendlens.storage.workspace import store

_PAIR_KEYS = ["channel_title", "tag"]
_MIN_MEAN_GROUP_SIZE = 12
# Group of all channels, used as a fallback when a peer group yields too few recommendations.
_GLOBAL_GROUP_ID = -1


def recommend_channel_tags(
    snapshots: DataFrame, limit: int = 5, holdout_days: int = 60, min_channels: int = 5
) -> DataFrame:
    """Recommend `limit` ranked new tags per channel, flagging those it later `adopted`.

    The last `holdout_days` are excluded from training, and a tag is eligible only if at least
    `min_channels` channels used it in the training data. A channel gets fewer than `limit`
    recommendations only when it runs out of eligible unused tags.
    """
    valid_df = steps.filter_not_null(
        snapshots, "channel_title", "trending_date", "tags"
    )
    with_age = with_days_ago(valid_df, "trending_date", "trending_date")
    tags_df = with_age.selectExpr(
        "channel_title", "tags", f"days_ago < {holdout_days} AS held_out"
    )
    usage = store(
        steps.explode_tags(tags_df.distinct()).groupBy(*_PAIR_KEYS, "held_out").count(),
        "tag-usage",
    )
    suggestions = suggest_tags(usage.filter("NOT held_out"), limit, min_channels)
    return suggestions.join(
        usage.filter("held_out").hint("merge"), _PAIR_KEYS, "left"
    ).selectExpr("channel_title", "position", "tag", "held_out IS NOT NULL AS adopted")


def suggest_tags(
    usage: DataFrame, limit: int, min_channels: int, max_groups: int = 64
) -> DataFrame:
    """Rank unused tags for each channel, given a usage `count` per channel and tag.

    The number of peer groups scales with the square root of the channel count, up to `max_groups`.
    """
    popularity = store(
        usage.groupBy("tag").agg(expr("count(*) AS channels")), "tag-popularity"
    )
    tag_counts = store(
        usage.groupBy("channel_title").agg(expr("count(*) AS tags")), "channel-sizes"
    )
    num_channels = tag_counts.count()
    num_groups = (
        min(math.isqrt(num_channels), num_channels // _MIN_MEAN_GROUP_SIZE, max_groups)
        or 1
    )
    # Sublinear term frequency: repeat a tag once more each time its usage count doubles.
    repeated_tags = collect_list(expr("array_repeat(tag, 1 + int(log2(count)))"))
    bags = usage.groupBy("channel_title").agg(flatten(repeated_tags).alias("words"))
    clustered = cluster_bags(bags, num_groups, popularity.count())
    peer_groups = store(
        clustered.join(tag_counts.hint("merge"), "channel_title"), "peer-groups"
    )
    members = peer_groups.withColumn(
        "cluster", expr(f"explode(array(cluster, {_GLOBAL_GROUP_ID}))")
    )

    eligible_tags = popularity.filter(f"channels >= {min_channels}")
    used_tags = usage.join(members.hint("merge"), "channel_title")
    tag_scores = (
        used_tags.groupBy("cluster", "tag")
        .count()
        .join(eligible_tags.hint("merge"), "tag")
    )
    # Smooth with the mean count per group so that small groups don't overfit.
    tag_scores = tag_scores.selectExpr(
        "cluster", "tag", f"count + channels / {num_groups} AS support"
    )
    ranking = store(
        rank_all(tag_scores, ["cluster"], desc("support") + asc("tag")), "group-tags"
    )

    candidates = _get_top_unused_tags(members, used_tags, ranking, limit).groupBy(
        *_PAIR_KEYS
    )
    best_ranks = candidates.agg(
        expr(f"min(struct(cluster = {_GLOBAL_GROUP_ID}, position)) AS place")
    )
    return top_k_per_group(best_ranks, ["channel_title"], asc("place"), limit)


def _get_top_unused_tags(
    members: DataFrame, used_tags: DataFrame, ranking: DataFrame, limit: int
) -> DataFrame:
    """Return at least the top `limit` unused tags per channel from each of its groups' rankings.

    These tags are within `limit` positions of the top of the ranking or of a preceding used tag,
    and their position is at most `limit` plus the channel's number of used `tags`.
    """
    position_keys = ["channel_title", "cluster", "position"]
    ranking = ranking.hint("merge")
    within_cutoff = f"position <= tags + {limit}"
    used_ranks = used_tags.join(ranking, ["cluster", "tag"]).select(
        *members.columns, "position"
    )
    used_ranks = store(
        used_ranks.filter(within_cutoff).union(members.selectExpr("*", "0L")),
        "taken-places",
    )
    next_ranks = expr(f"explode(sequence(position + 1, position + {limit}))")
    candidates = (
        used_ranks.withColumn("position", next_ranks)
        .filter(within_cutoff)
        .select(*position_keys)
    )
    unused_ranks = candidates.distinct().join(
        used_ranks.hint("merge"), position_keys, "anti"
    )
    return unused_ranks.join(ranking, ["cluster", "position"]).select(
        *position_keys, "tag"
    )


def run_recommend_channel_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new tags per channel, evaluated against the archive's last 60 days."""
    return recommend_channel_tags(read_snapshots(spark, data_dir))
