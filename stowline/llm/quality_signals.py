"""Inputs to the quality classifier: labelling function votes and hashed text features."""

from __future__ import annotations

from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stowline.llm.arrays import row_sums, offsets_to_row_indices, splitmix64, to_numpy
from stowline.llm.words import (
    distinct_per_row,
    hash_strings,
    hash_shingles,
    split_words,
)

BAD, ABSTAIN, GOOD = range(VOTES := 3)
FEATURE_BUCKETS = 1 << 18

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that it for on was as with be by are this from or at an
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    le la les de et un une du en est que qui dans pour sur au avec pas par
    el los las y del se por con no una su para es al lo
""".split()


class LabellingFunction(NamedTuple):
    """A heuristic that votes GOOD if a metric is within ``good`` and BAD if outside ``tolerable``.

    It abstains on values in between, and on texts with fewer than ``least_words`` words.
    """

    good: tuple[float, float]
    tolerable: tuple[float, float]
    least_words: int


LABELLING_FUNCTIONS = {
    "letter_share": LabellingFunction((0.92, inf), (0.86, inf), 4),
    "ordinary_words": LabellingFunction((0.90, inf), (0.70, inf), 4),
    "symbol_words": LabellingFunction((-inf, 0.03), (-inf, 0.20), 4),
    "capital_words": LabellingFunction((-inf, 0.05), (-inf, 0.40), 6),
    "stop_words": LabellingFunction((0.15, inf), (0.05, inf), 20),
    "sentence_ends": LabellingFunction((0.03, 0.20), (0.005, 0.50), 30),
    "doubled_words": LabellingFunction((-inf, 0.04), (-inf, 0.25), 10),
    "fresh_trigrams": LabellingFunction((0.90, inf), (0.60, inf), 10),
    "vocabulary_growth": LabellingFunction((0.88, inf), (0.80, inf), 10),
    "compressed_share": LabellingFunction((0.35, inf), (0.25, inf), 30),
}


def decode_votes(patterns: np.ndarray) -> np.ndarray:
    """Decode each base-3 encoded pattern into one vote per labelling function."""
    return patterns[:, None] // VOTES ** np.arange(len(LABELLING_FUNCTIONS)) % VOTES


class TextSignals:
    """Quality signals for a batch of texts. Word classes are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._words = words = split_words(texts)
        self.lengths = np.diff(words.offsets)
        self._bare = pc.utf8_lower(pc.utf8_trim(words.vocabulary, ".,;:?()\"'‘’“”"))
        self._classes = {
            "ordinary_words": self._matching(
                r"^\pP?[\pL\pM]+([-'’][\pL\pM]+)*[.,;:!?]?[\"”’)]?$"
            ),
            "symbol_words": self._matching(r"^[^\pL\pN]+$|[^\pL\pM\pN.,\"'()]{2}"),
            "capital_words": self._matching(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"),
            "stop_words": to_numpy(pc.is_in(self._bare, pa.array(STOP_WORDS))),
            "sentence_ends": self._matching(r"[.!?。][\"”’)]?$"),
        }
        self._doubled = words.codes == self._previous(words.codes, -1)
        trigrams, offsets = hash_shingles(words, 3)
        distinct_counts = np.diff(distinct_per_row(trigrams, offsets)[1])
        self._fresh = distinct_counts / np.maximum(np.diff(offsets), 1)

    def votes(self) -> np.ndarray:
        """Return a vote matrix with one row per text and one column per labelling function."""
        metrics, votes = self._measures(), []
        for name, (
            good_range,
            tolerable_range,
            min_words,
        ) in LABELLING_FUNCTIONS.items():
            value = metrics[name]
            is_good = (good_range[0] <= value) & (value <= good_range[1])
            is_bad = (value < tolerable_range[0]) | (value > tolerable_range[1])
            conditions = [self.lengths < min_words, is_bad, is_good]
            votes.append(np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN))
        return np.stack(votes, axis=1)

    def hashed_features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a CSR matrix with one row per text, as bucket indices, values and row offsets.

        Each word contributes three features: the normalised word, its word classes paired with
        the previous word's, and the text's binned distinct-trigram ratio. Each value is the square
        root of the bucket's count divided by the text's word count.
        """
        codes = self._words.codes
        rows = offsets_to_row_indices(self._words.offsets)
        class_flags = np.stack(list(self._classes.values()), axis=1)
        word_shapes = (class_flags @ (2 << np.arange(len(self._classes))))[
            codes
        ] + self._doubled
        hash_lookup = splitmix64(np.arange(1 << 15))
        feature_hashes = [
            hash_strings(self._bare)[codes],
            hash_lookup[self._previous(word_shapes, 64) << 7 | word_shapes],
            hash_lookup[(1 << 14) + (self._fresh * 8).astype(np.int64)][rows],
        ]
        buckets = [
            (hashes % np.uint64(FEATURE_BUCKETS)).view(np.int64)
            for hashes in feature_hashes
        ]
        flat_indices, counts = np.unique(
            rows * FEATURE_BUCKETS + np.stack(buckets), return_counts=True
        )
        rows, features = np.divmod(flat_indices, FEATURE_BUCKETS)
        offsets = np.searchsorted(rows, np.arange(len(self.lengths) + 1))
        return features, np.sqrt(counts / self.lengths[rows]), offsets

    def _measures(self) -> dict[str, np.ndarray]:
        vocabulary, codes, offsets = self._words

        def mean_per_text(vocab_values: np.ndarray) -> np.ndarray:
            return row_sums(vocab_values[codes], offsets) / np.maximum(self.lengths, 1)

        mean_word_length = mean_per_text(to_numpy(pc.utf8_length(vocabulary)))
        mean_non_letters = mean_per_text(
            to_numpy(pc.count_substring_regex(vocabulary, r"[^\pL\pM]"))
        )
        distinct_counts = np.diff(distinct_per_row(codes, offsets)[1])
        codec = pa.Codec("zstd", 1)
        buffers = (text.as_buffer() for text in self._texts)
        compression_ratios = [
            len(codec.compress(buffer)) / (len(buffer) + 1) for buffer in buffers
        ]
        return {name: mean_per_text(mask) for name, mask in self._classes.items()} | {
            "letter_share": 1 - mean_non_letters / np.maximum(mean_word_length, 1),
            "doubled_words": row_sums(self._doubled, offsets)
            / np.maximum(self.lengths, 1),
            "fresh_trigrams": self._fresh,
            "vocabulary_growth": np.log(distinct_counts + 2) / np.log(self.lengths + 2),
            "compressed_share": np.array(compression_ratios),
        }

    def _matching(self, pattern: str) -> np.ndarray:
        return to_numpy(pc.match_substring_regex(self._words.vocabulary, pattern))

    def _previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self._words.offsets[:-1][self.lengths > 0]] = fill_value
        return shifted
