"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on labelled tokens. When only document labels are available, token labels come
from weak supervision: a token in a toxic document is tagged toxic if it is a cue word, meaning the
word or one of its prefixes is far more frequent in toxic documents than in clean ones. At inference
time, forward-backward over the full text gives each token's marginal probability of being toxic.
Runs of high-probability tokens form the toxic spans, and the document score is a calibrated
function of the marginals. Scoring needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.arrays import (
    flatten,
    list_offsets,
    lengths_to_offsets,
    positions_in_rows,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    splitmix64,
    to_list_array,
    to_numpy,
)
from stowline.llm.crf import LinearChainCRF, fit_crf
from stowline.llm.documents import (
    bounded_sample,
    doc_id,
    map_text_column,
    map_documents,
    iter_chunks,
    text,
)
from stowline.llm.fitting import fit_logistic, sigmoid
from stowline.llm.words import (
    TokenizedTexts,
    distinct_per_row,
    hash_strings,
    shingle_sets,
    split_words,
    utf8_bytes,
)
from stowline.operators.frames import top_n_per_group
from stowline.scratch import materialize

# Token features are the word itself and its prefixes of these lengths.
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
FEATURE_BUCKETS = 1 << 20
# Maximum number of tokens in a generated training sequence.
SEQUENCE_TOKENS = 12
# A cue must be at least CUE_RATIO times as frequent in toxic documents as in clean ones. It must
# also pass a likelihood-ratio test against CHANCE_RATIO, a ratio that topic or language alone could
# explain. The test threshold is the larger of LEAST_ODDS and the highest toxic document frequency
# of any word, because larger samples produce more false positives.
CUE_RATIO, CHANCE_RATIO, LEAST_ODDS = 10, 3, 30
MAX_CUES = 100_000
# Prior weights for ``_calibration_features``, which apply in the absence of labelled evidence.
CALIBRATION_PRIOR = np.array([-5.0, 3.0, 0.0, 3.0])

# Tokens are delimited by ASCII whitespace, control characters and punctuation.
_TOKEN_BYTES = np.arange(256, dtype=np.uint8)
_TOKEN_BYTES[[*range(0x20), *string.punctuation.encode(), 0x7F]] = ord(" ")


class ToxicityModel(NamedTuple):
    chain: LinearChainCRF
    calibration: np.ndarray


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, span_threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and the toxic ``spans`` for each row.

    A span is a run of tokens whose probabilities are all at least ``span_threshold``. It has a
    ``start`` and an exclusive ``end`` in code points, and its maximum token ``probability``. Results
    depend only on the text. Null or empty text gets no spans and the baseline score.
    """

    def score_batch(ids: pa.Array, texts: pa.Array) -> tuple:
        marginals, offsets = _predict_marginals(model.chain, texts)
        scores = sigmoid(_calibration_features(marginals, offsets) @ model.calibration)
        return ids, scores, _extract_spans(texts, marginals, offsets, span_threshold)

    spans_type = "array<struct<start: long, end: long, probability: double>>"
    return map_documents(
        docs, score_batch, f"doc_id long, score double, spans {spans_type}"
    )


def filter_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity score is below ``threshold``."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _calibration_features(*_predict_marginals(model.chain, texts))
                @ model.calibration
            )
        )

    return docs.filter(map_text_column(score_batch, "double") < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sequences: DataFrame | None = None,
    max_documents: int = 20_000,
    max_sequences: int = 20_000,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_documents`` of ``labels`` (``doc_id``, ``toxic``).

    ``sequences`` optionally supplies hand-labelled ``tokens`` and ``tags``; at most
    ``max_sequences`` are used. Null labels are ignored, and an id with conflicting labels is treated
    as toxic. With no labels, or no toxic labels, the model flags nothing as toxic.
    """
    labels = labels.select(
        doc_id().alias("doc_id"), F.col("toxic").cast("boolean")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = bounded_sample(labels, max_documents)
    texts = docs.select(doc_id().alias("doc_id"), text().alias("text"))
    sample = top_n_per_group(
        texts.join(F.broadcast(labels), "doc_id"), ["doc_id"], ["text"], 1
    )
    sample = materialize(sample.select("doc_id", "text", "toxic"))
    sample = sample.join(
        F.broadcast(materialize(_deduplicated_doc_ids(sample))), "doc_id", "left_semi"
    )
    if sequences is None:
        sequences = label_tokens(sample)
    crf = train_tagger(sequences, max_sequences)
    return ToxicityModel(crf, _calibrate(crf, sample))


def label_tokens(sample: DataFrame) -> DataFrame:
    """Derive ``tokens`` and ``tags`` sequences from documents with ``text`` and a ``toxic`` label.

    Emits the first token window of each text and every window that contains a cue word, including
    those in clean documents.
    """
    sample = sample.select(
        text().alias("text"), F.col("toxic").cast("boolean")
    ).dropna()
    counts = sample.mapInArrow(_count_words, "word string, toxic long, clean long")
    counts = materialize(counts.groupBy("word").sum().toDF("word", "toxic", "clean"))
    cues = pa.array(
        [row["word"] for row in _select_cue_words(counts).collect()], pa.string()
    )
    extract_sequences = partial(_extract_sequences, cues=cues)
    return sample.mapInArrow(
        extract_sequences, "tokens array<string>, tags array<boolean>"
    )


def train_tagger(sequences: DataFrame, max_sequences: int = 20_000) -> LinearChainCRF:
    """Fit the CRF on at most ``max_sequences`` rows of ``tokens`` and their boolean ``tags``."""
    valid_sequences = sequences.select("tokens", "tags").filter(
        "size(tokens) = size(tags)"
    )
    table = bounded_sample(valid_sequences, max_sequences).toArrow()
    tokens = pc.dictionary_encode(
        pc.list_flatten(table["tokens"]).combine_chunks().fill_null("")
    )
    tags = to_numpy(pc.list_flatten(table["tags"]).fill_null(False))
    features = _hash_features(_normalize_words(tokens.dictionary))
    offsets = list_offsets(table["tokens"])
    return fit_crf(features, to_numpy(tokens.indices), tags, offsets, FEATURE_BUCKETS)


def _deduplicated_doc_ids(sample: DataFrame) -> DataFrame:
    """Return the ids left after near-duplicate removal, so one repeated text cannot create cues."""

    def bottom_k_sketch(ids: pa.Array, texts: pa.Array) -> tuple:
        shingles, offsets = shingle_sets(texts, 5)
        sketch_sizes = np.minimum(np.diff(offsets), 3)
        min_hashes = shingles[concat_ranges(offsets[:-1], sketch_sizes)].view(np.int64)
        return ids, to_list_array(min_hashes, lengths_to_offsets(sketch_sizes))

    sketches = map_documents(sample, bottom_k_sketch, "doc_id long, sketch array<long>")
    doc_shingles = sketches.selectExpr(
        "doc_id", "size(sketch) entries", "explode_outer(sketch) shingle"
    )
    first_docs = doc_shingles.groupBy("shingle").agg(
        F.min(F.struct("doc_id", "entries")).alias("first")
    )
    first_doc_counts = first_docs.groupBy("first").count()
    return first_doc_counts.filter("count >= first.entries").select("first.doc_id")


def _select_cue_words(counts: DataFrame) -> DataFrame:
    """Select words that match a cue exactly or by prefix, unless their own counts contradict it."""
    summary = counts.agg(F.sum("toxic"), F.sum("clean"), F.max("toxic"))
    toxic_total, clean_total, max_toxic_count = summary.first()
    if not toxic_total or not clean_total:
        return counts.limit(0)
    base_odds = toxic_total / clean_total
    prefixes = [F.substring("word", 1, length) for length in PREFIX_LENGTHS]
    stems = F.array_distinct(F.array(F.concat("word", F.lit(" ")), *prefixes))
    by_stem = counts.withColumn("stem", F.explode(stems))
    stem_counts = by_stem.groupBy("stem").sum().toDF("stem", "toxic", "clean")

    toxic, clean = F.col("toxic"), F.col("clean")
    null_prob = CHANCE_RATIO * base_odds / (1 + CHANCE_RATIO * base_odds)
    log_likelihood_ratio = toxic * F.log(
        F.greatest(toxic, F.lit(1)) / (toxic + clean) / null_prob
    )
    log_likelihood_ratio += clean * F.log(
        F.greatest(clean, F.lit(1)) / (toxic + clean) / (1 - null_prob)
    )
    is_significant = log_likelihood_ratio >= math.log(max(LEAST_ODDS, max_toxic_count))
    cues = stem_counts.filter((toxic >= CUE_RATIO * base_odds * clean) & is_significant)
    candidates = by_stem.filter(toxic >= CHANCE_RATIO * base_odds * (clean - 2))
    words = (
        candidates.join(cues, "stem", "left_semi").select("word", "toxic").distinct()
    )
    return words.orderBy(F.desc("toxic"), "word").limit(MAX_CUES)


def _calibrate(crf: LinearChainCRF, sample: DataFrame) -> np.ndarray:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, toxic in _iter_labelled_chunks(batches):
            features = _calibration_features(*_predict_marginals(crf, texts))
            yield pa.record_batch({"evidence": features.tolist(), "toxic": toxic})

    features_df = sample.select("text", "toxic").mapInArrow(
        extract_features, "evidence array<double>, toxic boolean"
    )
    table = features_df.toArrow()
    features = flatten(table["evidence"]).reshape(-1, len(CALIBRATION_PRIOR))
    toxic = to_numpy(table["toxic"]).astype(float)
    order = np.lexsort([toxic, *features.T])
    return fit_logistic(features[order], toxic[order], CALIBRATION_PRIOR, penalty=0.05)


def _iter_labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            yield batch["text"][chunk], to_numpy(batch["toxic"][chunk])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies, per chunk."""
    for texts, toxic in _iter_labelled_chunks(batches):
        words = _tokenize(texts)
        codes, offsets = distinct_per_row(words.codes, words.offsets)
        bin_indices = 2 * codes + toxic[offsets_to_row_indices(offsets)]
        bin_counts = np.bincount(bin_indices, minlength=2 * len(words.vocabulary))
        counts = {
            "word": words.vocabulary,
            "toxic": bin_counts[1::2],
            "clean": bin_counts[0::2],
        }
        yield pa.record_batch(counts).filter(bin_counts[0::2] + bin_counts[1::2] > 0)


def _extract_sequences(
    batches: Iterator[pa.RecordBatch], cues: pa.Array
) -> Iterator[pa.RecordBatch]:
    for texts, toxic in _iter_labelled_chunks(batches):
        words = _tokenize(texts)
        is_cue = to_numpy(pc.is_in(words.vocabulary, cues))[words.codes]
        positions = positions_in_rows(words.offsets)
        bounds = np.append(
            np.flatnonzero(positions % SEQUENCE_TOKENS == 0), len(positions)
        )
        is_selected = row_sums(is_cue | (positions == 0), bounds) > 0
        lengths = np.diff(bounds)[is_selected]
        indices = concat_ranges(bounds[:-1][is_selected], lengths)
        offsets = lengths_to_offsets(lengths)
        tokens = to_list_array(words.vocabulary.take(words.codes[indices]), offsets)
        tags = to_list_array(
            (is_cue & toxic[offsets_to_row_indices(words.offsets)])[indices], offsets
        )
        yield pa.record_batch({"tokens": tokens, "tags": tags})


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    content, offsets = utf8_bytes(texts)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_TOKEN_BYTES[content])]
    words = split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))
    normalized = pc.dictionary_encode(
        _normalize_words(words.vocabulary.cast(pa.string()))
    )
    return TokenizedTexts(
        normalized.dictionary, to_numpy(normalized.indices)[words.codes], words.offsets
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, string.punctuation + "¡¿«»‘’‚“”„…–— "))


def _hash_features(words: pa.Array) -> np.ndarray:
    features = [
        words,
        *(pc.utf8_slice_codeunits(words, 0, length) for length in PREFIX_LENGTHS),
    ]
    hashes = []
    for feature_index, encoded in enumerate(map(pc.dictionary_encode, features)):
        dictionary_hashes = splitmix64(
            hash_strings(encoded.dictionary) + np.uint64(feature_index)
        )
        hashes.append(dictionary_hashes[to_numpy(encoded.indices)])
    return (np.stack(hashes, axis=1) % np.uint64(FEATURE_BUCKETS)).astype(np.int32)


def _predict_marginals(
    crf: LinearChainCRF, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = _tokenize(texts)
    scores = crf.scores(_hash_features(words.vocabulary))[words.codes]
    return crf.marginals(scores, words.offsets), words.offsets


def _calibration_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an intercept term and the ``log1p`` of toxic mass, length and density for each text.

    Marginals are squared so that many low probabilities do not add up to a high score. Rounding
    removes floating-point noise that depends on a text's position in its chunk.
    """
    mass = row_sums(marginals**2, offsets).round(6)
    scaled_length = np.diff(offsets) / 100
    log_features = np.log1p([mass, scaled_length, mass / (1 + scaled_length)])
    return np.column_stack([np.ones(len(mass)), *log_features])


def _extract_spans(
    texts: pa.Array, marginals: np.ndarray, offsets: np.ndarray, threshold: float
) -> pa.Array:
    content, text_starts = utf8_bytes(texts)
    first_bytes, last_bytes = _find_true_runs(
        _TOKEN_BYTES[content] != ord(" "), text_starts
    )
    is_toxic = marginals >= threshold
    first_tokens, last_tokens = _find_true_runs(is_toxic, offsets)
    max_probs = np.maximum.reduceat(
        np.where(is_toxic, marginals, 0), first_tokens
    ).round(6)
    span_offsets = np.searchsorted(first_tokens, offsets)

    continuation_positions = np.flatnonzero(content & 0xC0 == 0x80)
    base_offsets = text_starts[offsets_to_row_indices(span_offsets)]
    byte_bounds = np.stack(
        [base_offsets, first_bytes[first_tokens], last_bytes[last_tokens] + 1]
    )
    base_offsets, starts, ends = byte_bounds - np.searchsorted(
        continuation_positions, byte_bounds
    )
    fields = [starts - base_offsets, ends - base_offsets, max_probs]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
    return to_list_array(spans, span_offsets)


def _find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )
