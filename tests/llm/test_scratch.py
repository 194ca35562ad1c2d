"""Corpus jobs keep nothing on executors, and leave only their result in the shared folder."""

from pathlib import Path

from tests.llm.support import create_df
from tests.support import rows_of
from tests.test_storage import simulate_executor_loss
from trendlens.llm import scratch
from trendlens.llm.repeats.removal import remove_repeats


def test_job_survives_executor_loss_after_each_step(spark, monkeypatch):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    conf_before = dict(spark.conf.getAll)
    dirs_before = set(checkpoint_dir.iterdir())
    original_write = scratch.write_and_reread

    def write_with_executor_loss(df, path):
        stored_df = original_write(df, path)
        simulate_executor_loss(spark)
        return stored_df

    monkeypatch.setattr(scratch, "write_and_reread", write_with_executor_loss)
    result_df = remove_repeats(
        create_df(spark, [(1, "a shared passage"), (2, "[shared passage]")]), window=8
    )
    assert rows_of(result_df, "string(kept)") == [("[]",), ("a shared passage",)]
    (result_dir,) = set(checkpoint_dir.iterdir()) - dirs_before
    assert result_dir.name.startswith("repeated-spans")
    assert dict(spark.conf.getAll) == conf_before
