import random
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, unix_seconds

from tests.awkward import BAD_COUNTERS, BAD_DATES
from tests.support import rows_of
from tests.tables import create_df
from trendlens.functions import calendar
from trendlens.functions.ordering import asc, desc, sort_columns, build_sort_struct
from trendlens.functions.parsing import parse_counter, parse_date
from trendlens.functions.ratings import like_ratio, wilson_lower_bound
from trendlens.functions.tags import split_tags
from trendlens.sources.snapshots import (
    COUNTER_COLUMNS,
    parse_snapshots_bulk,
    parse_snapshots,
)


def evaluate_expression(spark, expression, values):
    """Evaluate an expression over column `x` and return one result per input value."""
    return [
        row[0]
        for row in create_df(spark, "x", zip(values)).select(expression).collect()
    ]


def test_parse_date_reads_year_day_month_in_2000s(spark):
    date_strings = ["24.05.03", "00.29.02", "99.31.12"]
    expected = [date(2024, 3, 5), date(2000, 2, 29), date(2099, 12, 31)]
    assert evaluate_expression(spark, parse_date("x"), date_strings) == expected


def test_parse_date_returns_null_for_invalid_input(spark):
    date_strings = [
        *BAD_DATES,
        "23.29.02",
        "24.00.01",
        "24.01.13",
        "24.5 .03",
        "٢٤.05.03",
        None,
    ]
    assert evaluate_expression(spark, parse_date("x"), date_strings) == [None] * len(
        date_strings
    )


def test_bulk_date_lookup_matches_direct_parsing(spark):
    date_expr = "format_string('%02d.%02d.%02d', id DIV 462, id DIV 14 % 33, id % 14)"
    dates_df = spark.range(46_200).selectExpr(f"{date_expr} AS trending_date")
    dates_df = dates_df.union(
        create_df(spark, "trending_date", zip([*BAD_DATES, None]))
    )
    raw_df = dates_df.selectExpr(
        "*", "trending_date AS text", *(f"'1' AS {name}" for name in COUNTER_COLUMNS)
    )
    bulk_dates = dict(
        parse_snapshots_bulk(raw_df).select("text", "trending_date").collect()
    )
    assert bulk_dates == dict(
        parse_snapshots(raw_df).select("text", "trending_date").collect()
    )
    assert len(set(bulk_dates.values()) - {None}) == 36_525


def test_counters_are_signed_64_bit_integers(spark):
    cases = {" 12 ": 12, "0012": 12, "+7": 7, "-1": -1, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([*BAD_COUNTERS, str(2**63), "+", "1 2", "12\n", "12L", None])
    assert evaluate_expression(spark, parse_counter("x"), cases) == list(cases.values())


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("019+- .\t", max_size=6), min_size=200, max_size=200))
def test_parse_counter_matches_python_reference(spark, texts):
    def parse_reference(text):
        try:
            return None if "\t" in text else int(text)
        except ValueError:
            return None

    assert evaluate_expression(spark, parse_counter("x"), texts) == [
        parse_reference(text) for text in texts
    ]


def test_week_and_period_starts_match_python_reference(spark):
    days = [date(2023, 12, 1) + timedelta(days=n) for n in range(400)]
    week_starts = [day - timedelta(days=day.weekday()) for day in days]
    period_starts = [
        day - timedelta(days=(day - date(1970, 1, 1)).days % 30) for day in days
    ]
    assert evaluate_expression(spark, calendar.week_start("x"), days) == week_starts
    assert evaluate_expression(spark, calendar.period_start("x"), days) == period_starts


def test_utc_conversions_ignore_session_timezone(spark):
    midnight = datetime(2024, 3, 10, tzinfo=timezone.utc)
    timestamps = [midnight, midnight - timedelta(microseconds=1)]
    assert evaluate_expression(spark, calendar.utc_date("x"), timestamps) == [
        date(2024, 3, 10),
        date(2024, 3, 9),
    ]
    epoch_seconds = unix_seconds(calendar.utc_midnight("x"))
    last_day = datetime(2099, 12, 31, tzinfo=timezone.utc)
    assert evaluate_expression(spark, epoch_seconds, [last_day.date()]) == [
        last_day.timestamp()
    ]


def test_day_bitmaps_count_distinct_days(spark):
    rng = random.Random(1)
    days = [date(2024, 1, 1) + timedelta(days=rng.randrange(200)) for _ in range(500)]
    grouped_by_block = create_df(spark, "x", zip([*days, None])).groupBy(
        calendar.day_block("x")
    )
    counts_df = grouped_by_block.agg(
        bit_count(bit_or(calendar.day_bit("x"))).alias("days")
    )
    assert counts_df.agg(F.sum("days")).first()[0] == len(set(days))


def test_tags_are_split_without_normalization(spark):
    tag_strings = ['pop|"live"|""|" Pop "', "", "|", None]
    expected = [["pop", "live", "", " Pop "], [""], ["", ""], None]
    assert evaluate_expression(spark, split_tags("x"), tag_strings) == expected


def test_like_ratio_and_wilson_lower_bound(spark):
    votes_df = create_df(spark, "likes dislikes", [(3, 2), (5, 0), (500, 0)])
    ratings_df = votes_df.select(
        like_ratio("likes", "dislikes"), wilson_lower_bound("likes", "dislikes")
    )
    assert rows_of(ratings_df) == [
        (1.5, pytest.approx(0.2307, abs=1e-4)),
        (None, pytest.approx(0.5655, abs=1e-4)),
        (None, pytest.approx(0.9924, abs=1e-4)),
    ]


def test_sort_struct_matches_column_ordering(spark):
    rng = random.Random(2)
    column_values = [
        [None, -(2**63), 0, 2**63 - 1],
        [None, date(2000, 1, 1), date(2024, 1, 1)],
        [None, -1.5, 0.0, 2.5],
        [None, "", "a", "🌵"],
    ]
    df = create_df(
        spark, "n d r s", [tuple(map(rng.choice, column_values)) for _ in range(300)]
    )
    order = desc("n", "d", "r") + asc("s")
    expected = df.orderBy(*sort_columns(order)).collect()
    assert df.orderBy(build_sort_struct(df, order, [])).collect() == expected
    with pytest.raises(ValueError, match="descending"):
        build_sort_struct(df, desc("s"), [])
