"""Pre-tokenize texts into words for byte-pair encoding, using the rules in a tokenizer file."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from stowline.llm.arrays import lengths_to_offsets, concat_ranges, to_numpy
from stowline.llm.words import TokenizedTexts, split_words

# Byte-level vocabularies map printable bytes to themselves, and the rest to U+0100 and above.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}

# Normalizer and pre-tokenizer rules for vocabularies that lowercase words and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOWER_CASE_WORD_RULES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Outside Latin letters and common punctuation, case and composition vary by Unicode version.
NON_LATIN_PATTERN = r"[^\x{0}-\x{24F}\x{2010}-\x{2027}]"
# Never occurs in valid UTF-8, so it distinguishes an added token from a word with the same text.
ADDED_TOKEN_MARKER = b"\xff"


def alphabet_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


class PreTokenizer:
    """Applies a tokenizer file's added tokens, normalizer and pre-tokenizer, but not its merges.

    With ``LOWER_CASE_WORD_RULES``, each distinct whitespace-delimited chunk is split only once, and
    all Latin chunks are split in a single regex pass. Other text falls back to ``tokenizers``.
    """

    def __init__(self, config: dict):
        added = config["added_tokens"]
        if any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "Added tokens that depend on their surroundings are not supported"
            )
        if config["normalizer"] and any(token["normalized"] for token in added):
            raise ValueError(
                "Added tokens that match after normalizing are not supported"
            )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._rules = tokenizers.Tokenizer.from_str(json.dumps(config | empty_model))
        self._by_chunk = config | LOWER_CASE_WORD_RULES == config
        self._added = [token["content"] for token in added]
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into byte-string words. Codes past the vocabulary denote added tokens."""
        if self._by_chunk:
            chunks = split_words(texts)
            is_latin = ~to_numpy(
                pc.match_substring_regex(chunks.vocabulary, NON_LATIN_PATTERN)
            )
            for token in self._added:
                is_latin &= ~to_numpy(pc.match_substring(chunks.vocabulary, token))
        else:
            chunks = TokenizedTexts(
                texts, np.arange(len(texts)), np.arange(len(texts) + 1)
            )
            is_latin = np.zeros(len(texts), bool)
        latin_words, latin_offsets = self._cut_latin(chunks.vocabulary.filter(is_latin))
        other_words, other_offsets = self._cut_by_rules(
            chunks.vocabulary.filter(~is_latin)
        )
        starts, counts = np.empty((2, len(is_latin)), np.int64)
        starts[is_latin], counts[is_latin] = latin_offsets[:-1], np.diff(latin_offsets)
        starts[~is_latin] = other_offsets[:-1] + len(latin_words)
        counts[~is_latin] = np.diff(other_offsets)

        vocabulary, codes = self._number(pa.concat_arrays([latin_words, other_words]))
        counts = counts[chunks.codes]
        codes = codes[concat_ranges(starts[chunks.codes], counts)]
        return TokenizedTexts(
            vocabulary, codes, lengths_to_offsets(counts)[chunks.offsets]
        )

    @staticmethod
    def _cut_latin(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        lines = "\n".join([*to_numpy(chunks), ""]).lower()
        matches = pa.array(regex.findall(rf"\n|{WORD_PATTERN}", lines), pa.string())
        is_word = to_numpy(pc.not_equal(matches, "\n"))
        ends = np.flatnonzero(~is_word) - np.arange(len(chunks))
        return matches.filter(is_word).cast(pa.binary()), np.append(0, ends)

    def _cut_by_rules(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalizer = self._rules.normalizer
        pre_tokenizer = self._rules.pre_tokenizer
        words, offsets = [], [0]
        for chunk in to_numpy(chunks):
            for i, part in enumerate(self._added_pattern.split(chunk)):
                if i % 2:
                    words.append(ADDED_TOKEN_MARKER + part.encode())
                elif part:
                    normalized = normalizer.normalize_str(part) if normalizer else part
                    pre_tokens = pre_tokenizer.pre_tokenize_str(normalized)
                    words.extend(alphabet_to_bytes(word) for word, _ in pre_tokens)
            offsets.append(len(words))
        return pa.array(words, pa.binary()), np.array(offsets)

    def _number(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        added = pa.array(
            [ADDED_TOKEN_MARKER + token.encode() for token in self._added], pa.binary()
        )
        encoded = pc.dictionary_encode(pa.concat_arrays([added, words]))
        codes = to_numpy(encoded.indices)[len(added) :] - len(added)
        codes[codes < 0] += len(encoded.dictionary)
        return encoded.dictionary[len(added) :], codes
