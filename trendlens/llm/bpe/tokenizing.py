"""Encode and decode documents without a shuffle. Only the tokenizer file is broadcast."""

import os

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from trendlens.llm.batches import map_column
from trendlens.llm.bpe.codec import ID_TYPE, check_supported, codec_for
from trendlens.llm.documents import text_or_empty
from trendlens.llm.tables import read_table

_SLICE_BYTES = 4 << 20
_MAX_FILE_BYTES = 64 << 20
_TOKEN_COUNT_EXPR = f"length(ids) div {ID_TYPE.itemsize} AS n_tokens"


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level BPE tokenizer file in $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row, returning doc_id, n_tokens and `ids` packed as little-endian uint32.

    No special tokens, truncation or padding are applied. Null text is treated as empty and yields
    no ids. Each input row produces one output row, including duplicates. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    tokenizer_bc = _broadcast_file(documents.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [codec_for(tokenizer_bc.value).encode(texts)]

    encoded = map_column(
        _select_texts(documents), "text", encode, "ids binary", _SLICE_BYTES
    )
    return encoded.selectExpr("doc_id", _TOKEN_COUNT_EXPR, "ids")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids`, returning doc_id and `text`. Null is treated as empty; unknown ids raise."""
    tokenizer_bc = _broadcast_file(encoded.sparkSession, tokenizer_path)

    def decode(ids: pa.Array) -> list[pa.Array]:
        return [codec_for(tokenizer_bc.value).decode(ids)]

    token_ids = encoded.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
    return map_column(token_ids, "ids", decode, "text string", _SLICE_BYTES)


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the output of `encode_documents` plus the `decoded` text, in a single pass."""
    tokenizer_bc = _broadcast_file(documents.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        codec = codec_for(tokenizer_bc.value)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    schema = "ids binary, decoded string"
    result = map_column(
        _select_texts(documents), "text", encode_and_decode, schema, _SLICE_BYTES
    )
    return result.selectExpr("doc_id", _TOKEN_COUNT_EXPR, "ids", "decoded")


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_or_empty().alias("text"))


def _broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    if os.path.getsize(path) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    check_supported(definition)
    return spark.sparkContext.broadcast(definition)


def run_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its ids and decoded text."""
    result = round_trip(
        read_table(spark, data_dir, "documents"), get_default_tokenizer_path()
    )
    return result.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
