"""Trains a language model on a bounded sample and runs distributed word-level identification."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, struct

from trendlens.functions.ordering import asc
from trendlens.llm.arrays import find_runs
from trendlens.llm.batches import list_array, map_column
from trendlens.llm.documents import sample_excerpts, text_or_empty
from trendlens.llm.language.model import LanguageModel
from trendlens.llm.language.words import Words
from trendlens.llm.tables import read_table
from trendlens.operators.ranking import top_k_per_group

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes about 0.5 MB per language.
MAX_LANGUAGES = 256
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"

_HAS_LETTER = r"text RLIKE r'\p{L}'"
# Divided by the language count, since memory per slice scales with words times languages.
_SLICE_BYTES = 8 << 20
_OUTPUT_FIELDS = """
    lang_pred string, score double, segments array<struct<lang: string, start: long, end: long>>
"""


def train_language_model(
    documents: DataFrame,
    per_language: int = 1000,
    excerpt_chars: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with a null `lang` or no letters.

    Samples at most `per_language` documents per language and an excerpt of at most
    `excerpt_chars` characters from each. The sample is independent of the input partitioning.
    """
    labelled_df = documents.filter("lang IS NOT NULL").filter(_HAS_LETTER)
    counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    if not counts:
        return LanguageModel({})
    fractions = [2 * per_language / count for count in counts.values()]
    fraction = map_from_arrays(lit(list(counts)), lit(fractions))[col("lang")]
    excerpts_df = sample_excerpts(labelled_df, fraction, excerpt_chars, seed, "lang")
    sample_df = top_k_per_group(
        excerpts_df, ["lang"], asc("draw", "text"), per_language
    )
    examples = defaultdict(list)
    for language, text in sorted(sample_df.select("lang", "text").collect()):
        examples[language].append(text)
    return LanguageModel(examples, seed=seed)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score and `segments` for each row.

    The score is the expected fraction of words in the predicted language; ties are broken by
    language name. Segments are runs of one language, given as zero-based word indices with an
    exclusive end. Text that is null or has no letters is UNDETERMINED with score 0, as is all text
    if the model has no languages. Each row is classified independently on its full text. Other
    columns are ignored, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    slice_bytes = _SLICE_BYTES // max(len(model.languages), 4)
    return map_column(
        texts_df,
        "text",
        lambda texts: _predict_languages(texts, broadcast_model.value),
        _OUTPUT_FIELDS,
        slice_bytes,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows that contain a letter and score at least `min_score`, preserving all columns.

    The default threshold accepts bilingual text. If the model has no languages, only the letter
    check applies.
    """
    with_letters_df = documents.filter(_HAS_LETTER)
    if not model.languages:
        return with_letters_df
    scored_df = identify_languages(
        with_letters_df.select(struct("*").alias("doc_id"), "text"), model
    )
    return scored_df.filter(col("score") >= min_score).select("doc_id.*")


def _predict_languages(texts: pa.Array, model: LanguageModel) -> list[pa.Array]:
    languages = pa.array([UNDETERMINED, *model.languages], pa.string())
    words = Words(texts if model.languages else pa.array([""] * len(texts)))
    scores = np.zeros((len(languages), len(texts)))
    labels = np.zeros(0, np.intp)
    if len(words.occurrences):
        probabilities = model.probabilities(words)
        labels = probabilities.argmax(axis=0) + 1
        scores[1:] = [
            np.bincount(words.texts, lang_probs, len(texts))
            for lang_probs in probabilities
        ]
        scores /= np.maximum(np.diff(words.offsets), 1)

    starts, lengths = find_runs(words.texts, labels)
    bounds = words.numbers[starts], words.numbers[starts + lengths - 1] + 1
    segments = pa.StructArray.from_arrays(
        [languages.take(labels[starts]), *bounds], ["lang", "start", "end"]
    )
    return [
        languages.take(scores.argmax(axis=0)),
        pa.array(scores.max(axis=0).round(4)),
        list_array(segments, np.searchsorted(starts, words.offsets)),
    ]


def run_language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(f"NOT ({HOLDOUT_PREDICATE})"))
    return identify_languages(documents, model).selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score"
    )
