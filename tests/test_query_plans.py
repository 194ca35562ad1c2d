"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import create_isolated_session
from trendlens.functions.ordering import asc
from trendlens.operators import graph, ranking
from trendlens.operators.joins import join_null_safe
from trendlens.plans import catalog, reports, steps
from trendlens.plans.jobs import read_archive_inputs
from trendlens.sources.tables import read_snapshots

# Columns read by each snapshot scan in each report's plan. The two reports on the longest-trending
# videos find those videos with an earlier scan of the ids, which is not listed here.
EXPECTED_SCANS = {
    catalog.LONGEST_TRENDING: [
        "video_id trending_date title views likes dislikes description"
    ],
    catalog.WEEKLY_TOP_CATEGORY: ["video_id trending_date category_id views"],
    catalog.PERIOD_TOP_TAGS: ["video_id trending_date tags"],
    catalog.CHANNELS_BY_VIEWS: ["video_id trending_date channel_title views"],
    catalog.CHANNELS_BY_DAYS: ["video_id channel_title", "video_id title"],
    catalog.CATEGORY_BEST_RATIO: ["video_id title category_id views likes dislikes"],
}


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that simulates large inputs: no auto-broadcast and a low skew threshold."""
    return create_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    )


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("report", catalog.REPORTS, ids=lambda report: report.name)
def test_reports_prune_columns_and_avoid_python_udfs_and_cross_joins(
    as_if_large, awkward_dir, report
):
    plan = get_executed_plan(
        report.compute(read_archive_inputs(as_if_large, awkward_dir))
    )
    schemas = re.findall(r"trending_snapshots.*ReadSchema: struct<(.*)>", plan)
    assert (
        sorted(" ".join(re.findall(r"(\w+):", schema)) for schema in schemas)
        == EXPECTED_SCANS[report]
    )
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_not_null_filters_are_pushed_down(as_if_large, awkward_dir):
    plan = get_executed_plan(
        steps.compute_weekly_gains(read_snapshots(as_if_large, awkward_dir))
    )
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert (
        "IsNotNull(video_id)" in pushed_filters
        and "IsNotNull(trending_date)" in pushed_filters
    )


def test_longest_trending_scans_only_ids_then_pushes_down_id_filter(
    as_if_large, awkward_dir
):
    snapshots_df = read_snapshots(as_if_large, awkward_dir)
    count_plan = get_executed_plan(steps.get_longest_trending_videos(snapshots_df))
    assert re.findall(r"ReadSchema: (.*)", count_plan) == ["struct<video_id:string>"]
    assert "PushedFilters: [In(video_id" in get_executed_plan(
        reports.longest_trending(snapshots_df)
    )


def test_group_limit_precedes_shuffle_and_unused_date_join_is_pruned(
    spark, awkward_dir
):
    plan = get_executed_plan(
        steps.get_best_rated_snapshots(read_snapshots(spark, awkward_dir))
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
    assert "Join" not in plan


def get_shuffle_exchanges(df: DataFrame) -> list[str]:
    return re.findall(r"- Exchange (\w+partitioning.*)", get_executed_plan(df))


def test_tag_deduplication_adds_no_shuffle(as_if_large, awkward_dir):
    snapshots_df = read_snapshots(as_if_large, awkward_dir)
    assert (
        len(
            get_shuffle_exchanges(
                steps.get_period_tag_mentions(snapshots_df, count_once=True)
            )
        )
        == 1
    )
    baseline_df, deduplicated_df = (
        reports.period_top_tags(snapshots_df, count_once=count_once)
        for count_once in (False, True)
    )
    assert len(get_shuffle_exchanges(deduplicated_df)) == len(
        get_shuffle_exchanges(baseline_df)
    )


def test_rank_all_does_not_reshuffle_ranked_partitions(as_if_large, monkeypatch):
    skewed_df = as_if_large.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS k")
    assert (
        len(get_shuffle_exchanges(ranking.rank_all(skewed_df, ["k"], asc("id")))) == 1
    )
    monkeypatch.setattr(ranking, "LARGE_GROUP_ROWS", 100)
    assert "SortMergeJoin" not in get_executed_plan(
        ranking.rank_all(skewed_df, ["k"], asc("id"))
    )


def test_page_rank_does_not_shuffle_bucketed_edges(as_if_large, monkeypatch):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", 0)
    edges_df = as_if_large.range(1, 50).selectExpr(
        "id AS a", "id div 2 AS b", "1 AS weight"
    )
    scores_df = graph.page_rank(edges_df, iterations=2)
    # Each iteration shuffles twice: to join node state to edges, then to aggregate sums by node.
    assert len(get_shuffle_exchanges(scores_df)) == 4
    plan = get_executed_plan(scores_df)
    assert plan.count("Bucketed: true") == 2 and "Sort" not in plan


def test_skew_join_splits_hot_key_when_joining_aggregate(as_if_large):
    skewed_df = as_if_large.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) k"
    )
    assert "skew=true" in get_executed_plan(
        join_null_safe(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    )
