import pytest

from tests.support import assert_matches_sql
from trendlens.cli import main
from trendlens.registry import find_jobs
from trendlens.sql_definitions import load_sql_definition


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(find_jobs())
    assert (
        descriptions["analytics.rising_tags"]
        == "The 10 fastest-growing tags of each 30-day period."
    )


def test_run_writes_result_and_job_output(spark, awkward_dir, tmp_path):
    output_args = ["--result", f"{tmp_path}/result", "--output", f"{tmp_path}/reports"]
    main(["run", "plans.channels_by_views", "--data", awkward_dir, *output_args])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(
        result_df, load_sql_definition("plans", "channels_by_views"), awkward_dir
    )
    assert (tmp_path / "reports/top_channels_by_number_of_views.json/_SUCCESS").exists()


@pytest.mark.parametrize(
    "command, message",
    [
        ("run plans.nothing --data in", "unknown job"),
        ("run analytics.rising_tags --data in --output out", "keeps nothing"),
        ("live weekly_top_category --inbox in --output out", "needs --categories"),
    ],
)
def test_invalid_arguments_exit_with_error_message(command, message):
    with pytest.raises(SystemExit, match=message):
        main(command.split())
