"""Test standard-format PII detection against reference regexes, and the tagger on held-out text.

All addresses and numbers in these tests are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, random_words
from tests.support import assert_same_rows, rows_of
from trendlens.llm.pii import detection
from trendlens.llm.pii.examples import generate_labelled_example
from trendlens.llm.pii.lstm import BiLstm
from trendlens.llm.pii.patterns import KINDS, find_standard_spans
from trendlens.llm.tables import read_table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@...+- (_aé01",
    "255",
    "256",
    "a@b.c",
    "1.2.",
    "4111 1111 ",
    "1111-1111",
    "+49 30",
]


def reference_pii_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def random_text(num_words, seed=0):
    return " ".join(random_words(random.Random(seed), num_words, "abcdeghilmnoprstu"))


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(doc_id, random_text(100, doc_id)) for doc_id in range(300)] + [
        (None, None),
        (1, ""),
    ]
    return detection.bootstrap_tagger(create_df(spark, rows))


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_standard_spans_match_reference(text):
    assert find_standard_spans(text) == list(reference_pii_spans(text))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(symbols=4, labels=3, hidden=2, embedded=2, seed=0)
    tape = []
    symbols = rng.integers(4, size=(5, 2))
    output_grad = rng.normal(size=(5, 3, 2)).astype(np.float32)
    network.scores(symbols, tape)
    for parameter, gradient in zip(
        network.parameters, network.gradients(symbols, tape, output_grad)
    ):
        for index in np.ndindex(parameter.shape):
            losses = []
            for delta in (0.01, -0.02, 0.01):
                parameter[index] += delta
                losses.append((network.scores(symbols) * output_grad).sum())
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 0.02, abs=2e-3
            )


def test_exact_match_precision_and_recall_on_held_out_spans(tagger):
    rng = random.Random(9)
    texts, true_spans = zip(
        *(generate_labelled_example(random_text(300, 1000 + n), rng) for n in range(30))
    )
    predicted_spans = tagger.tag(texts)
    true_positives = sum(
        len({*actual} & {*expected})
        for actual, expected in zip(predicted_spans, true_spans)
    )
    assert true_positives >= 0.9 * max(
        sum(map(len, predicted_spans)), sum(map(len, true_spans))
    )


def test_detects_obfuscated_email_across_window_boundaries(tagger):
    email = "maria [at] post [dot] com"
    texts = [
        f"{random_text(200)[:length]} {email} {random_text(20)}"
        for length in range(200, 300)
    ]
    for text, spans in zip(texts, tagger.tag(texts)):
        assert [(kind, text[start:end]) for kind, start, end in spans] == [
            ("email", email)
        ]


def test_edge_case_rows(spark, tagger):
    long_prefix = f"{random_text(250_000)} {'7' * 50_000} {'a' * 50_000} "
    rows = [
        (1, None),
        (2, ""),
        (None, "🙂 a@b.c"),
        (3, "at 10.0.0.1"),
        (3, "at 10.0.0.1"),
    ]
    rows += [
        (4, f"{long_prefix}ring me on (202) 555-0143 soon"),
        (5, "on 2024-03-01 no 4111111111111112"),
    ]
    assert rows_of(detection.detect_pii(create_df(spark, rows), tagger)) == [
        (1, ()),
        (2, ()),
        *[(3, (("ip", 3, 11, True),))] * 2,
        (4, (("phone", len(long_prefix) + 11, len(long_prefix) + 25, False),)),
        (5, ()),
        (None, (("email", 2, 7, True),)),
    ]


def test_learns_new_format_from_manual_labels(spark):
    rows = [(None, None), ("nothing here", None)]
    for seed in range(100):
        prefix = random_text(5, seed)
        span = "phone", len(prefix) + 1, len(prefix) + 14
        rows.append((f"{prefix} {{123}}{{456789}} {random_text(5, -seed)}", [span]))
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    trained_tagger = detection.train_tagger(create_df(spark, rows, schema))
    assert trained_tagger.tag(["call me {987}{654321} later on"]) == [
        [("phone", 8, 21)]
    ]


def test_empty_input(spark):
    untrained_tagger = detection.bootstrap_tagger(create_df(spark, []))
    assert detection.detect_pii(create_df(spark, []), untrained_tagger).collect() == []
    result_df = detection.detect_pii(create_df(spark, [(1, "a@b.c")]), untrained_tagger)
    assert rows_of(result_df) == [(1, (("email", 0, 5, True),))]


def test_sample_spans_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in rows_of(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        spans = list(reference_pii_spans(text))
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(detection.run_personal_data(spark, sample_dir).collect(), expected)
