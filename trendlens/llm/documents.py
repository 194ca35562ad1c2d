"""Column expressions and DataFrame helpers shared by the document operators."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sha2,
    translate,
    unhex,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAWS = 1 << 52


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the text, treating null as empty."""
    return unhex(sha2(text_or_empty(), 256))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace. Null text has 0 words."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Return one row per distinct `text`, with its `digest` and minimum `doc_id`.

    Map-side aggregation limits skew: even a text in a third of all rows shuffles one row per task.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    distinct_texts = texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    return distinct_texts.withColumn("digest", text_digest())


def sample_excerpts(
    documents: DataFrame,
    fraction: Column | float,
    max_chars: int,
    seed: int,
    *extra_cols: str,
) -> DataFrame:
    """Sample about `fraction` of the rows for training, with each row's random value in `draw`.

    `text` is replaced by an excerpt of up to `max_chars` characters at a seeded random offset.
    """
    draw = pmod(xxhash64(lit(seed), "doc_id"), lit(_DRAWS))
    with_draw = documents.select(
        *extra_cols, text_or_empty().alias("text"), draw.alias("draw")
    )
    excerpt = f"substring(text, 1 + int(draw % greatest(length(text) - {max_chars} + 1, 1)), {max_chars})"
    return with_draw.filter(col("draw") / _DRAWS < fraction).withColumn(
        "text", expr(excerpt)
    )


def select_rows(documents: DataFrame, key: Column, selection: DataFrame) -> DataFrame:
    """Return the documents whose `key` is in `selection`, each repeated `copies` times.

    Rows are first deduplicated by key, keeping the smallest doc_id. All input columns are
    preserved, regardless of their names.
    """
    # Make temporary column names longer than any input column name to avoid collisions.
    prefix = "_" * max(map(len, documents.columns))
    key_col, row_num_col, copies_col = (
        prefix + name for name in ("key", "number", "copies")
    )
    tiebreakers = [
        documents[i]
        for i, (_, dtype) in enumerate(documents.dtypes)
        if dtype == "string"
    ]
    key_window = Window.partitionBy(key_col).orderBy(
        asc_nulls_last("doc_id"), *tiebreakers
    )
    counts = selection.filter("copies > 0").selectExpr(
        f"key AS {key_col}", f"copies AS {copies_col}"
    )
    return (
        documents.withColumn(key_col, key)
        .withColumn(row_num_col, row_number().over(key_window))
        .filter(f"{row_num_col} = 1")
        .join(counts, key_col)
        .withColumn(row_num_col, explode(sequence(lit(1), copies_col)))
        .drop(key_col, row_num_col, copies_col)
    )
