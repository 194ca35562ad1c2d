"""Command-line interface. See `python -m trendlens --help`.

The Spark master and resource settings are left to `spark-submit` and the cluster defaults.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trendlens.plans.publishing import Layout, publish_from_files
from trendlens.registry import find_jobs
from trendlens.sources.categories import read_category_file
from trendlens.sources.csv_text import Escape
from trendlens.storage.json_lines import write_json_lines
from trendlens.streaming import intake, rankings, videos

_STREAMING_JOBS = {
    "csv_ingest": intake.CsvIngest,
    "delivery_router": intake.DeliveryRouter,
    "feed_health": intake.FeedHealthMonitor,
    "latest_video_state": videos.LatestVideoState,
    "trending_streaks": videos.TrendingStreaks,
    "view_surges": videos.ViewSurges,
    "weekly_top_category": rankings.WeeklyTopCategory,
    "period_top_tags": rankings.PeriodTopTags,
    "channels_by_views": rankings.ChannelsByViews,
    "category_best_ratio": rankings.CategoryBestRatio,
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("trendlens").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "trendlens", description="Analytics on trending videos."
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page during the job"
    )
    subparsers = parser.add_subparsers(required=True)

    reports_parser = subparsers.add_parser(
        "reports", help="publish the six reports from CSV and JSON files"
    )
    reports_parser.add_argument(
        "--snapshots", required=True, help="a CSV file or a folder of them"
    )
    reports_parser.add_argument(
        "--categories", required=True, help="the category JSON document"
    )
    reports_parser.add_argument(
        "--output", required=True, help="where the six report folders go"
    )
    reports_parser.add_argument(
        "--layout",
        choices=[layout.value for layout in Layout],
        default=Layout.DOCUMENT.value,
        help="what one line of JSON holds (default: the whole document)",
    )
    reports_parser.add_argument(
        "--page-size", type=int, help="with --layout rows: entries per list page"
    )
    reports_parser.add_argument(
        "--resume", action="store_true", help="finish a run that was stopped"
    )
    reports_parser.add_argument(
        "--escape",
        choices=[escape.value for escape in Escape],
        default=Escape.DOUBLED.value,
        help="how the CSV writes a quote inside a quoted field (default: doubled)",
    )
    reports_parser.add_argument(
        "--omit-nulls", action="store_true", help="leave null fields out"
    )
    reports_parser.set_defaults(command=_publish)

    list_parser = subparsers.add_parser("list", help="list the jobs that `run` knows")
    list_parser.set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of Parquet tables"
    )
    run_parser.add_argument("job", help="a name from `list`")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--result", help="a new folder for the result; without it, rows are shown"
    )
    run_parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    run_parser.add_argument(
        "--output", help="where a job that keeps reports or tables puts them"
    )
    run_parser.set_defaults(command=_run)

    live_parser = subparsers.add_parser(
        "live", help="keep a stored result current from arriving files"
    )
    live_parser.add_argument("job", choices=list(_STREAMING_JOBS))
    live_parser.add_argument("--inbox", required=True, help="the folder to watch")
    live_parser.add_argument(
        "--output", required=True, help="the job's tables and checkpoint"
    )
    live_parser.add_argument(
        "--categories", help="the category JSON document, for jobs that name them"
    )
    live_parser.add_argument(
        "--every", help="an interval like '5 minutes'; without it, catch up and stop"
    )
    live_parser.add_argument("--files-per-batch", type=int)
    live_parser.set_defaults(command=_run_streaming_job)
    return parser


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName("trendlens").config(
        "spark.ui.enabled", arguments.ui
    )
    return builder.getOrCreate()


def _publish(arguments: argparse.Namespace) -> None:
    publish_from_files(
        _get_spark_session(arguments),
        arguments.snapshots,
        arguments.categories,
        arguments.output,
        Layout(arguments.layout),
        arguments.page_size,
        arguments.resume,
        Escape(arguments.escape),
        arguments.omit_nulls,
    )


def _list_jobs(_arguments: argparse.Namespace) -> None:
    descriptions = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in find_jobs().items()
    }
    print(
        "".join(
            f"{name:42}{description}\n" for name, description in descriptions.items()
        ),
        end="",
    )


def _run(arguments: argparse.Namespace) -> None:
    job = find_jobs().get(arguments.job)
    if job is None:
        raise SystemExit(f"unknown job {arguments.job}; see `trendlens list`")
    if arguments.output and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{arguments.job} keeps nothing of its own; use --result")
    options = {"output_dir": arguments.output} if arguments.output else {}
    result = job(_get_spark_session(arguments), arguments.data, **options)
    if arguments.result is None:
        result.show()
    elif arguments.format == "json":
        write_json_lines(result, arguments.result)
    else:
        result.write.parquet(arguments.result)


def _run_streaming_job(arguments: argparse.Namespace) -> None:
    job_class = _STREAMING_JOBS[arguments.job]
    needs_categories = "categories" in inspect.signature(job_class).parameters
    if needs_categories and not arguments.categories:
        raise SystemExit(f"{arguments.job} needs --categories")
    spark = _get_spark_session(arguments)
    categories = (
        [read_category_file(spark, arguments.categories)] if needs_categories else []
    )
    job = job_class(spark, arguments.output, *categories)
    stream = job.watch(arguments.inbox, arguments.files_per_batch)
    if arguments.every:
        job.start(stream, arguments.every).awaitTermination()
    else:
        job.catch_up(stream)
