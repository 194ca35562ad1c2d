"""Helpers for mapping over size-bounded Arrow batches and converting between Arrow and NumPy."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from trendlens.llm.arrays import lengths_to_offsets, find_runs
from trendlens.shipping import ship_library


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` in a text column, excluding each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, length in zip(
            *find_runs(lengths_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, length)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this library to the executors and apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], list[pa.Array]],
    fields_ddl: str,
    max_bytes: int,
) -> DataFrame:
    """Apply `func` to a text column slice by slice, replacing it with the `fields_ddl` columns."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType(passthrough_fields + StructType.fromDDL(fields_ddl).fields)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, max_bytes):
            passthrough_columns = batch.drop_columns(column).columns
            yield pa.record_batch(
                passthrough_columns + func(batch[column]), names=schema.names
            )

    return map_batches(df, transform_batches, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of a numeric list array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine a group's rows, which Spark may send in chunks, into one contiguous batch."""
    return table.combine_chunks().to_batches()[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the distinct words, the dictionary index of each occurrence, and each text's offsets
    into those indices. This lets callers process each distinct word only once per batch.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_positions = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    return (
        encoded.dictionary,
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )
