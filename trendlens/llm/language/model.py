"""A linear-chain conditional random field that labels every word with a language.

Word features are character n-grams, affixes and lexicon membership. The training examples are
monolingual, so segments of them are concatenated into synthetic code-switched sequences to learn
the transition weights between languages.
"""

import random
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from trendlens.llm import crf
from trendlens.llm.arrays import mix64
from trendlens.llm.language.words import FEATURE_BITS, Words, hash_to_feature_index

# Minimum document frequency for a word to be included in a language's lexicon.
_LEXICON_EXAMPLES = 3
_SEGMENTS_PER_STEP = 120
_SEGMENTS_PER_CHAIN = 3
_MAX_SEGMENT_WORDS = 40


class LanguageModel:
    def __init__(
        self, examples: Mapping[str, Sequence[str]], steps: int = 100, seed: int = 0
    ):
        """Train the model on example texts keyed by language."""
        self.languages = sorted(examples)
        num_languages = len(self.languages)
        self.weights = np.zeros((num_languages, 1 << FEATURE_BITS), np.float32)
        self.transitions = np.zeros((num_languages, num_languages), np.float32)
        if examples:
            texts_by_lang = [examples[language] for language in self.languages]
            self._lexicon = _lexicon(texts_by_lang)
            self._fit(
                [[text.split() for text in texts] for texts in texts_by_lang],
                steps,
                random.Random(seed),
            )

    def probabilities(self, words: Words) -> np.ndarray:
        """Return the marginal probability of each language at each position, given the text."""
        scores = self._scores(words, *self._features(words))
        return crf.compute_marginals(
            scores, np.diff(words.texts, prepend=-1) != 0, self.transitions
        )

    def _features(self, words: Words) -> tuple[list[np.ndarray], list[np.ndarray]]:
        ngrams, affixes = words.features()
        lexicon_codes = self._lexicon.reindex(words.hashes(), fill_value=0).to_numpy(
            np.uint64
        )
        return ngrams, [*affixes, hash_to_feature_index(lexicon_codes)]

    def _scores(
        self, words: Words, char_features: list, word_features: list
    ) -> np.ndarray:
        vocab_scores = [
            np.add.reduceat(sum(map(lang_weights.take, char_features)), words.starts)
            + sum(map(lang_weights.take, word_features))
            for lang_weights in self.weights
        ]
        return np.stack(vocab_scores).take(words.occurrences, axis=1)

    def _fit(
        self, examples: list[list[list[str]]], steps: int, rng: random.Random
    ) -> None:
        # Transitions need a higher learning rate: a word has dozens of features but one transition.
        weight_optimiser = crf.Adam([self.weights], 0.02, steps)
        transition_optimiser = crf.Adam([self.transitions], 0.1, steps)
        for _ in range(steps):
            labels = rng.choices(range(len(examples)), k=_SEGMENTS_PER_STEP)
            words = Words(
                pa.array(
                    [
                        _sample_segment(rng.choice(examples[label]), rng)
                        for label in labels
                    ]
                )
            )
            char_features, word_features = self._features(words)
            is_chain_start = (
                np.diff(words.texts // _SEGMENTS_PER_CHAIN, prepend=-1) != 0
            )
            scores = self._scores(words, char_features, word_features)
            word_labels = np.array(labels)[words.texts]
            grad_scores, grad_transitions = crf.gradients(
                scores, is_chain_start, self.transitions, word_labels
            )

            vocab_ids = np.arange(len(words.starts))
            features = np.concatenate(char_features + word_features)
            feature_vocab_ids = np.concatenate(
                [np.repeat(vocab_ids, words.lengths)] * len(char_features)
                + [vocab_ids] * len(word_features)
            )
            grad_vocab = (
                np.bincount(words.occurrences, grad, len(vocab_ids))
                for grad in grad_scores
            )
            grad_weights = [
                np.bincount(features, grad[feature_vocab_ids], 1 << FEATURE_BITS)
                for grad in grad_vocab
            ]
            weight_optimiser.step([np.array(grad_weights, np.float32)])
            transition_optimiser.step([grad_transitions])


def _sample_segment(words: list[str], rng: random.Random) -> str:
    length = rng.randint(1, _MAX_SEGMENT_WORDS)
    start = rng.randint(0, max(len(words) - length, 0))
    return " ".join(words[start : start + length])


def _lexicon(examples: Sequence[Sequence[str]]) -> pd.Series:
    """Map each word hash to a code for the set of languages whose lexicons contain the word."""
    lexicons = []
    for lang_hash, texts in zip(mix64(np.arange(1, len(examples) + 1)), examples):
        words = Words(pa.array(texts, pa.string()))
        occurrences = pd.DataFrame(
            {"word": words.hashes()[words.occurrences], "text": words.texts}
        )
        doc_freqs = occurrences.drop_duplicates()["word"].value_counts()
        lexicons.append(
            pd.Series(
                lang_hash, doc_freqs.index[doc_freqs >= _LEXICON_EXAMPLES], np.uint64
            )
        )
    return pd.concat(lexicons).groupby(level=0).sum()
