"""Test the backtracking BPE encoder and the decoder against the tokenizers library."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.support import create_df
from tests.support import assert_same_rows, rows_of
from trendlens.llm.bpe import tokenizing
from trendlens.llm.bpe.backtracking import BacktrackingEncoder
from trendlens.llm.bpe.codec import ID_TYPE, Codec, check_supported
from trendlens.llm.tables import read_table

EDGE_CASE_TEXTS = [
    "",
    " \t\n\v\f\r ",
    "It's  O'CLOCK, isn't it?! 2024",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ é ́x   \x1c\x85\x00",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|startoftext|> </w> x</w>",
    "日本語のテキスト 🙂👩‍👩‍👧",
    "a" * 5001 + " " + "ab" * 3000 + "!" * 777,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = Path(tokenizing.get_default_tokenizer_path()).with_name(request.param)
    return Codec(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, ID_TYPE).tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


def assert_tokenizers_match(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    encoded = codec.encode(pa.array(texts))
    actual = list(zip(encoded.to_pylist(), codec.decode(encoded).to_pylist()))
    assert actual == [reference_round_trip(reference, text) for text in texts]


def test_edge_case_texts_match_reference(both):
    assert_tokenizers_match(both, EDGE_CASE_TEXTS)


def test_full_cache_does_not_change_output(both, monkeypatch):
    monkeypatch.setattr("trendlens.llm.bpe.codec._MEMO_BYTES", 60)
    for count in range(8):
        assert_tokenizers_match(both, [" ".join(f"word{i}," for i in range(count))])


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aein'ts! \n"), min_size=1, max_size=4))
def test_arbitrary_texts_match_reference(both, texts):
    assert_tokenizers_match(both, texts)


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_including_unreachable_ones_match_reference(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens[:6])
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(reversed(tokens))}
    encoder = BacktrackingEncoder(vocabulary, merges, "")
    reference = models.BPE(vocabulary, merges)
    for _ in range(200):
        word = "".join(rng.choices("ab", k=rng.randint(1, 30)))
        assert encoder.encode(word) == [token.id for token in reference.tokenize(word)]


def test_rejects_unsupported_tokenizer():
    config = json.loads(
        Path(tokenizing.get_default_tokenizer_path()).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError):
        check_supported(json.dumps(config))


def test_encodes_and_decodes_edge_case_rows(spark):
    path = tokenizing.get_default_tokenizer_path()
    reference = Tokenizer.from_file(path)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (9, "twice"),
        (9, "twice"),
        (10, "so " * 99_000),
    ]
    encoded_df = tokenizing.encode_documents(create_df(spark, rows), path)
    expected = [
        (doc_id, *reference_round_trip(reference, text)) for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.collect(),
        [(doc_id, len(ids) // 4, ids) for doc_id, ids, _ in expected],
    )
    decoded_df = tokenizing.decode_documents(encoded_df, path)
    assert_same_rows(
        decoded_df.collect(), [(doc_id, text) for doc_id, _, text in expected]
    )
    null_ids_df = create_df(spark, [(1, None)], "doc_id long, ids binary")
    assert rows_of(tokenizing.decode_documents(null_ids_df, path)) == [(1, "")]
    assert tokenizing.round_trip(create_df(spark, []), path).collect() == []


def test_sample_digests_match_reference(spark, sample_dir):
    reference = Tokenizer.from_file(tokenizing.get_default_tokenizer_path())
    expected = []
    for row in read_table(spark, sample_dir, "documents").collect():
        ids, text = reference_round_trip(reference, row.text)
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        expected.append((row.doc_id, len(ids) // 4, *digests))
    assert_same_rows(
        tokenizing.run_token_digests(spark, sample_dir).collect(), expected
    )
