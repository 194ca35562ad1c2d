"""Sort orders shared by windows, sorts and aggregates. Nulls always sort last."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr


class SortKey(NamedTuple):
    column: str
    descending: bool


Order = Sequence[SortKey]

# SQL templates that invert the sort order, for each type that can sort descending in a struct.
_DESCENDING_EXPRESSIONS = {
    "int": "~`{}`",
    "bigint": "~`{}`",
    "double": "-`{}`",
    "date": "~unix_date(`{}`)",
    "timestamp": "~unix_micros(`{}`)",
}


def asc(*columns: str) -> list[SortKey]:
    """Return ascending sort keys. Combine orders with `+`, e.g. `desc("views") + asc("title")`."""
    return [SortKey(column, descending=False) for column in columns]


def desc(*columns: str) -> list[SortKey]:
    """Return descending sort keys."""
    return [SortKey(column, descending=True) for column in columns]


def sort_columns(order: Order) -> list[Column]:
    """Convert sort keys to column expressions for `orderBy`."""
    return [
        desc_nulls_last(column) if descending else asc_nulls_last(column)
        for column, descending in order
    ]


def build_sort_struct(df: DataFrame, order: Order, fields: Sequence[str]) -> Column:
    """Build a struct that sorts by `order` and includes `fields` under their original names.

    This lets `min` select a group's first row and `sort_array` sort without a comparator.
    String columns can only be sorted ascending.
    """
    dtypes = dict(df.dtypes)
    field_exprs = []
    for index, (column, descending) in enumerate(order):
        field_exprs.append(f"`{column}` IS NULL AS _null{index}")
        if not descending:
            field_exprs.append(f"`{column}`")
        elif dtypes[column] in _DESCENDING_EXPRESSIONS:
            field_exprs.append(
                f"{_DESCENDING_EXPRESSIONS[dtypes[column]].format(column)} AS _reversed{index}"
            )
        else:
            raise ValueError(
                f"cannot sort {column} of type {dtypes[column]} descending in a struct"
            )
    field_exprs += [
        f"`{field}`"
        for field in fields
        if SortKey(field, descending=False) not in order
    ]
    return expr(f"struct({', '.join(field_exprs)})")
