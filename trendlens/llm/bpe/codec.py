"""Encode and decode Arrow arrays using a tokenizer file.

Token ids are packed into binary values as little-endian uint32, the format that trainers read.
"""

import json
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trendlens.llm.batches import flatten_bytes, list_array, split_words
from trendlens.llm.bpe.backtracking import BacktrackingEncoder

ID_TYPE = np.dtype("<u4")

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
_MEMO_BYTES = 48 << 20
_CACHE_CHUNKS = 256
# The byte-level alphabet has no literal space, so a leading space can safely mark an added token.
_ADDED_TOKEN_MARKER = " "


def check_supported(definition: str) -> None:
    """Raise ValueError unless the tokenizer JSON describes plain byte-level BPE."""
    config = json.loads(definition)
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    match_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        )
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
    ):
        raise ValueError(
            "only byte-level BPE with literally matched added tokens is supported"
        )


class _BoundedCache:
    """Size-bounded cache for a vectorized function from distinct strings to binary values."""

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._known = pa.schema(
            {"key": pa.string(), "value": pa.binary()}
        ).empty_table()

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self._known.nbytes > _MEMO_BYTES:
            self._known = self._known.schema.empty_table()
        hits = self._known.filter(pc.is_in(self._known["key"], keys))
        misses = keys.filter(pc.invert(pc.is_in(keys, hits["key"].combine_chunks())))
        new_entries = pa.table(
            [misses, self._function(misses)], schema=self._known.schema
        )
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known["key"].num_chunks > _CACHE_CHUNKS:
            self._known = self._known.combine_chunks()
        entries = pa.concat_tables([hits, new_entries])
        indices = pc.index_in(keys, entries["key"].combine_chunks())
        return entries["value"].combine_chunks().take(indices)


class Codec:
    """BPE encoder and decoder that reuses the tokenizer file's normalizer and pre-tokenizer."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        suffix = model["end_of_word_suffix"] or ""
        self._encoder = BacktrackingEncoder(model["vocab"], merges, suffix)

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_white_space = not self._split(self._normalize(" \t\n\v\f\r"))

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._known_stretches = _BoundedCache(self._encode_texts)
        self._known_words = _BoundedCache(self._encode_words)

        self._decodes_bytes = config["decoder"] is not None
        id_to_token = {
            idx: token for token, idx in (model["vocab"] | self._added).items()
        }
        # Store all token bytes in one buffer, with offsets indexed by token id.
        self._token_bytes = pa.array(
            [self._bytes_of(id_to_token.get(i)) for i in range(max(id_to_token) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as ids. If whitespace is only a separator, encode each unique word once."""
        if not self._drops_white_space:
            return self._encode_texts(texts)
        segments, indices, offsets = split_words(texts)
        encoded_segments = self._known_stretches(segments).take(indices)
        return pc.binary_join(list_array(encoded_segments, offsets), b"")

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode packed ids to text, joining tokens with spaces if no decoder is configured."""
        data, offsets = flatten_bytes(encoded)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("token ids take four bytes each")
        tokens = list_array(
            self._token_bytes.take(data.view(ID_TYPE)), offsets // ID_TYPE.itemsize
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        words, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for part in self._added_pattern.split(text):
                if part in self._added:
                    words.append(_ADDED_TOKEN_MARKER + part)
                else:
                    words += [word for word, _ in self._split(self._normalize(part))]
            offsets.append(len(words))
        dict_array = pa.array(words, pa.string()).dictionary_encode()
        encoded_words = self._known_words(dict_array.dictionary).take(
            dict_array.indices
        )
        return pc.binary_join(list_array(encoded_words, offsets), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        id_lists = (
            (
                [self._added[word[1:]]]
                if word[0] == _ADDED_TOKEN_MARKER
                else self._encoder.encode(word)
            )
            for word in words.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists], pa.binary()
        )

    def _bytes_of(self, token: str | None) -> bytes | None:
        if token is None:
            return None
        if self._decodes_bytes and all(
            character in _CHAR_TO_BYTE for character in token
        ):
            return bytes(_CHAR_TO_BYTE[character] for character in token)
        return token.encode()


@lru_cache(maxsize=1)
def codec_for(definition: str) -> Codec:
    """Return the codec for the given tokenizer JSON, cached per Python worker."""
    return Codec(definition)
