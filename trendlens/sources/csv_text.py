"""CSV parser built on native Spark functions and shared by all export readers.

Records are terminated by LF or CRLF outside quotes. Spark's CSV source instead infers a single
line separator per file and normalizes it inside quoted fields.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    assert_true,
    explode,
    format_string,
    lit,
    size,
    transform,
)


class Escape(Enum):
    """How a quote is escaped inside a quoted field."""

    # Quotes are doubled. Backslashes are literal.
    DOUBLED = "doubled"
    # Quotes and backslashes are escaped with a backslash.
    BACKSLASH = "backslash"


def parse_csv(
    files: DataFrame, columns: Sequence[str], escape: Escape = Escape.DOUBLED
) -> DataFrame:
    """Parse each row's `content` (CSV text with a header) into one row of `columns` per record.

    Columns are selected by name from each file's header. A missing column raises an error that
    includes the row's `file_name`. Empty and missing fields become null; extra fields and blank
    lines are ignored.
    """
    passthrough_cols = [
        f"`{column}`" for column in files.columns if column != "content"
    ]
    segment_pattern = _build_segment_pattern(r"\r\n", escape, also=r"|\r(?!\n)")
    header_expr = rf"regexp_extract(content, r'\A\uFEFF?({segment_pattern}*+)', 1)"
    names_expr = f"transform({_split_fields_sql(header_expr, escape)}, field -> {_unquote_field_sql('field', escape)})"
    # Exploding a one-element array stops the optimizer from inlining the expression at every use.
    with_header = files.filter("content != ''").selectExpr(
        "*", f"explode(array({names_expr})) AS _names"
    )

    missing_cols = array_except(lit(list(columns)), "_names")
    error_message = format_string(
        "the CSV header of %s lacks the columns %s",
        "file_name",
        array_join(missing_cols, ", "),
    )
    positions = transform(
        lit(list(columns)), lambda name: array_position("_names", name)
    )
    with_positions = with_header.filter(
        assert_true(size(missing_cols) == 0, error_message).isNull()
    ).select("*", explode(array(positions.cast("array<int>"))).alias("_places"))
    records_expr = f"posexplode(regexp_extract_all(content, r'{segment_pattern}++', 0))"
    field_exprs = (
        f"try_element_at(_fields, _places[{i}]) AS _{i}" for i in range(len(columns))
    )
    value_exprs = (
        f"{_unquote_field_sql(f'_{i}', escape)} AS `{name}`"
        for i, name in enumerate(columns)
    )
    return (
        with_positions.selectExpr(*passthrough_cols, "_places", records_expr)
        .filter("pos > 0")
        .selectExpr(
            *passthrough_cols,
            "_places",
            f"explode(array({_split_fields_sql('col', escape)})) AS _fields",
        )
        .selectExpr(*passthrough_cols, *field_exprs)
        .selectExpr(*passthrough_cols, *value_exprs)
    )


def _build_segment_pattern(delimiters: str, escape: Escape, also: str = "") -> str:
    """Build a regex that matches quoted text, or unquoted text containing none of `delimiters`."""
    if escape is Escape.DOUBLED:
        return rf'(?:[^"{delimiters}]++|"[^"]*+"?{also})'
    return rf'(?:[^"\\{delimiters}]++|\\["\\]?|"(?:[^"\\]++|\\["\\]?)*+"?{also})'


def _split_fields_sql(record: str, escape: Escape) -> str:
    return f"regexp_extract_all(concat(',', {record}), r',({_build_segment_pattern(',', escape)}*+)', 1)"


def _unquote_field_sql(field: str, escape: Escape) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    if escape is Escape.DOUBLED:
        unquoted = f"""replace({inner}, '""', '"')"""
    else:
        unquoted = rf"""regexp_replace({inner}, r'\\(["\\])', '$1')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                    WHEN startswith({field}, '"') AND endswith({field}, '"') THEN {unquoted}
                    ELSE {field} END"""
