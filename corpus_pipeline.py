"""From raw documents to token ids: filter by language, deduplicate, mix the sources and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input schema, including extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from trendlens.llm.bpe.tokenizing import get_default_tokenizer_path, encode_documents
from trendlens.llm.exact_dedup import drop_exact_duplicates
from trendlens.llm.jaccard.join import drop_near_duplicates
from trendlens.llm.language.identification import (
    filter_by_language_score,
    train_language_model,
)
from trendlens.llm.mixing.selection import cycling_weights, mix_documents
from trendlens.llm.scratch import keep
from trendlens.llm.tables import read_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering 40% of their words.

    The model is trained on the rows with a `lang` label. If there are none, every text that
    contains a letter is kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest doc_id.

    Null text is treated as an empty string.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id in each connected component of near-duplicates.

    Texts match when their 5-word shingles have a Jaccard similarity of at least 80%. Texts that
    are null or have no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so that word counts per source follow cyclic weights 1, 2, 3.

    A null source sorts last. Rows without words are dropped.
    """
    return mix_documents(docs, cycling_weights)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, n_tokens and ids per row, including duplicates. Null text has no tokens."""
    return encode_documents(docs, get_default_tokenizer_path())


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
