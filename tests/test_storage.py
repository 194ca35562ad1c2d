from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.awkward import TEXTS
from tests.support import get_file_mtimes, rows_of, create_isolated_session
from tests.tables import day, create_df
from trendlens.storage.filesystem import Folder
from trendlens.storage.json_lines import export_json_lines, write_json_lines
from trendlens.storage.versioned import DatePartitionedTable, KeyedTable, VersionedTable
from trendlens.storage.workspace import (
    checkpoint,
    generate_unique_path,
    get_checkpoint_dir,
    store,
    temporary_location,
)

SCHEMA = "k string, n bigint"


def test_intermediate_data_uses_configured_checkpoint_dir(spark, tmp_path):
    session = create_isolated_session(spark, {})
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert generate_unique_path(session, "x").startswith(f"file:{checkpoint_dir}/x-")
    stored_df = store(session.range(3), "numbers")
    assert all(checkpoint_dir in path for path in stored_df.inputFiles())
    assert rows_of(stored_df) == [(0,), (1,), (2,)]


def test_cleanup_removes_temp_dir_and_preserves_existing_dir(spark, tmp_path):
    with pytest.raises(RuntimeError), temporary_location(spark, "x") as temp_dir:
        spark.range(3).write.parquet(f"{temp_dir}/numbers")
        raise RuntimeError
    assert not Folder(spark, temp_dir).exists()
    with pytest.raises(FileExistsError), Folder(spark, str(tmp_path)).while_needed():
        pass
    assert tmp_path.exists()


def simulate_executor_loss(spark):
    """Discard the executors' shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("keep", [checkpoint, partial(store, purpose="x")])
def test_intermediate_data_survives_executor_loss(spark, keep):
    nondeterministic_df = spark.range(100).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS id"
    )
    shuffled_df = keep(nondeterministic_df.repartition(3)).repartition(2)
    expected = sorted(shuffled_df.collect())
    simulate_executor_loss(spark)
    assert sorted(shuffled_df.collect()) == expected


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_json_lines_export_round_trips_and_rejects_overwrite(spark, tmp_path):
    df = create_df(
        spark, "text day list", [(t, day(0), [None, t]) for t in [*TEXTS, "\r", None]]
    )
    assert rows_of(export_json_lines(df, f"{tmp_path}/out")) == rows_of(df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_json_lines(df, f"{tmp_path}/out")


def test_append_overwrite_and_idempotent_commits(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    assert rows_of(table.read()) == []
    assert table.add(create_df(spark, "k n", [("a", 1)]), 0)
    assert table.add(create_df(spark, "k n", [("a", 2)]), 1)
    assert not table.add(create_df(spark, "k n", [("a", 99)]), 1)
    assert rows_of(table.read()) == [("a", 1), ("a", 2)]
    assert rows_of(table.read_added(1)) == [("a", 2)]
    table.replace(create_df(spark, "k n", [("b", 3)]))
    assert rows_of(table.read()) == [("b", 3)]
    assert rows_of(table.read(before=1)) == [("a", 1)]


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.add(create_df(spark, "k n", [("a", 1)]), 0)
    writer = create_df(spark, "k n", [("half", 0)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{tmp_path}/commit=0000000001-full-00000000"
    )
    assert rows_of(table.read()) == [("a", 1)]
    assert table.replace(create_df(spark, "k n", [("b", 2)]), 1)
    assert rows_of(table.read()) == [("b", 2)]


def test_overwrites_only_affected_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), "n bigint, d date", "d")
    table.replace(create_df(spark, "n d", [(1, day(0)), (2, day(1)), (3, day(1))]))
    mtimes_before = get_file_mtimes(tmp_path)
    table.add(create_df(spark, "n d", [(4, day(1)), (5, day(2))]))
    assert rows_of(table.read()) == [(1, day(0)), (4, day(1)), (5, day(2))]
    assert rows_of(table.read(only={day(1), day(9)})) == [(4, day(1))]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_reads_and_compaction_skip_unrelated_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["k"], partition="length(k)", max_commits=2
    )
    table.add(create_df(spark, "k n", [("cold", 0), ("a", 0)]), 0)
    for commit_id in (1, 2, 3):
        table.add(create_df(spark, "k n", [("a", commit_id)]), commit_id)
    assert rows_of(table.read()) == [("a", 3), ("cold", 0)]
    assert len(list(tmp_path.glob("*/part=4"))) == 1
    matched_df = table.read(matching=create_df(spark, "k", [("a",)]))
    assert [Path(path).parent.name for path in matched_df.inputFiles()] == [
        "part=1"
    ] * 2
    assert [Path(commit_dir).name[:17] for commit_dir in table.superseded()] == [
        "commit=0000000001"
    ]


def test_upsert_replaces_all_rows_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], max_commits=2)
    batches = [
        [("a", 1), ("a", 2), (None, 1), ("b", 1)],
        [("a", 3)],
        [(None, 2), (None, 3), ("c", 1)],
        [("c", 2)],
    ]
    for commit_id, batch in enumerate(batches):
        table.add(create_df(spark, "k n", batch), commit_id)
        assert len(table.commits()) <= 2
    assert rows_of(table.read()) == [("a", 3), ("b", 1), ("c", 2), (None, 2), (None, 3)]
    assert rows_of(table.read_added(2)) == [("c", 1), (None, 2), (None, 3)]
    keys_df = create_df(spark, "k", [(None,), ("a",), ("a",)])
    assert rows_of(table.read(before=2, matching=keys_df)) == [("a", 3), (None, 1)]

    superseded = [Path(commit_dir).name for commit_dir in table.superseded()]
    assert [name.split("-")[0] for name in superseded] == [
        "commit=0000000000",
        "commit=0000000001",
    ]
    referenced_files = table.read().inputFiles() + table.read(before=3).inputFiles()
    assert not any(name in path for name in superseded for path in referenced_files)
