"""Ordered list aggregation. Shuffles don't preserve order, so lists are sorted once collected."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    sort_array,
    struct,
    transform,
    when,
)

from trendlens.functions.ordering import Order, asc, build_sort_struct
from trendlens.operators.joins import join_null_safe
from trendlens.operators.ranking import rank_all

PAGE_COLUMN = "page"


@dataclass(frozen=True)
class ValueList:
    """A list of one column's values in ascending order. Keeps duplicates and drops nulls."""

    name: str
    column: str

    @property
    def order(self) -> Order:
        return asc(self.column)

    def aggregate(self, df: DataFrame) -> Column:
        return sort_array(collect_list(df[self.column])).alias(self.name)


@dataclass(frozen=True)
class RecordList:
    """A list with one struct of `fields` per row, sorted by `order`."""

    name: str
    fields: Sequence[str]
    order: Order

    def aggregate(self, df: DataFrame) -> Column:
        entries = sort_array(
            collect_list(build_sort_struct(df, self.order, self.fields))
        )
        return transform(entries, self._record).alias(self.name)

    def _record(self, entry: Column) -> Column:
        return struct(*(entry[field].alias(field) for field in self.fields))


def nest(
    df: DataFrame,
    keys: Sequence[str],
    list_spec: ValueList | RecordList,
    aggregates: Sequence[Column] = (),
    page_size: int | None = None,
) -> DataFrame:
    """Return one row per group with its keys, `aggregates` and the list defined by `list_spec`.

    If a list may be too large for one row, pass `page_size` to paginate it. Each group then spans
    as many rows as needed, numbered by a `page` column and built by separate tasks. Concatenating
    the pages in order gives the full list, and every page carries the aggregates of the whole
    group. A page is empty only if the whole list is.
    """
    if page_size is None:
        return df.groupBy(*keys).agg(*aggregates, list_spec.aggregate(df))
    if page_size < 1:
        raise ValueError("page_size must be at least 1")

    ranked = rank_all(df, keys, list_spec.order, position="_place")
    page = expr(f"(_place - 1) DIV {page_size} + 1")
    if isinstance(list_spec, ValueList):
        # Nulls sort last and are dropped from the list, so they must not create extra pages.
        page = when(ranked[list_spec.column].isNull(), 1).otherwise(page)
    with_page = ranked.withColumn(PAGE_COLUMN, page)
    pages = with_page.groupBy(*keys, PAGE_COLUMN).agg(list_spec.aggregate(with_page))
    if not aggregates:
        return pages
    return join_null_safe(with_page.groupBy(*keys).agg(*aggregates), pages, keys)


def select_with_page(nested: DataFrame, *expressions: str) -> DataFrame:
    """Select from the result of `nest`, keeping the page column if present."""
    return nested.selectExpr(
        *expressions, *([PAGE_COLUMN] if PAGE_COLUMN in nested.columns else [])
    )


def to_document(df: DataFrame, list_spec: RecordList) -> DataFrame:
    """Aggregate a small DataFrame into one row with one list, which is empty for empty input."""
    return df.agg(list_spec.aggregate(df))
