"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import random
import string
from hashlib import sha256

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm import bpe, jobs
from stowline.operators.frames import literal_frame
from tests.llm.support import edge_case_rows
from tests.support.data import assert_same_rows, rows_of

FRAGMENTS = [
    *"aA1'. \t\n\x1c\x85\xa0 İΣßǅ文😀",
    *("é", "'s", "'LL", "the", "ing", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "</w>"),
]
text_strategy = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    path = f"{tokenizer_dir}/{request.param}"
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer, library_tokenizer, samples):
    expected = [
        encoding.ids
        for encoding in library_tokenizer.encode_batch(
            samples, add_special_tokens=False
        )
    ]
    encoded = tokenizer.encode(pa.array(samples, pa.string()))
    assert encoded.to_pylist() == expected
    assert tokenizer.decode(encoded).to_pylist() == library_tokenizer.decode_batch(
        expected, False
    )


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(text_strategy, max_size=6))
def test_encode_and_decode_match_library(both, samples):
    assert_tokenizers_match(*both, samples)


def test_fast_path_pretokenization_matches_library(tokenizer, library_tokenizer):
    chars = map(chr, [*range(0x400), *range(0x2000, 0x2030)])
    samples = [f"a{char}b {char}{char}'s 1{char}! {char}" for char in chars]
    assert_tokenizers_match(tokenizer, library_tokenizer, samples)


def test_merge_order_matches_library_for_long_words_and_runs(both):
    rng = random.Random(1)
    alphabets = [string.ascii_lowercase, "ab", "aaaaaaaaah", "!.-=", "ACGT"]
    samples = ["".join(rng.choices(alphabet, k=30_000)) for alphabet in alphabets]
    samples += [
        "".join(rng.choice("aeo!") * rng.randint(1, 400) for _ in range(100)),
        "a" * 9999,
    ]
    assert_tokenizers_match(*both, samples)


def test_byte_level_round_trip_is_lossless_on_edge_cases(
    odd_docs, no_docs, tokenizer_dir
):
    byte_tokenizer = bpe.Tokenizer(f"{tokenizer_dir}/byte_bpe_50k.json")
    decoded_df = bpe.decode(bpe.encode(odd_docs, byte_tokenizer), byte_tokenizer)
    assert_same_rows(
        rows_of(decoded_df), [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    )
    assert bpe.round_trip(no_docs, byte_tokenizer).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [{"doc_id": 1, "ids": [0, None, -4, 10**6, 49407]}, {"doc_id": 2}]
    decoded_df = bpe.decode(
        literal_frame(spark, rows, "doc_id long, ids array<long>"), tokenizer
    )
    assert dict(rows_of(decoded_df)) == {1: "! <|endoftext|>", 2: ""}


def test_rejects_merge_ranked_before_its_parts():
    with pytest.raises(ValueError, match="ranks before"):
        bpe.MergeTable({"a": 0, "b": 1, "ab": 2, "aba": 3}, ["ab a", "a b"])


def test_round_trip_job_digests_match_library(spark, sample_dir, library_tokenizer):
    expected = []
    for doc_id, text in rows_of(jobs.read(spark, sample_dir).select("doc_id", "text")):
        ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), library_tokenizer.decode(ids, False)
        expected.append(
            (doc_id, len(ids), *(sha256(x.encode()).hexdigest() for x in digest_inputs))
        )
    assert_same_rows(rows_of(jobs.token_round_trip(spark, sample_dir)), expected)


def test_invalid_utf8_is_read_as_replacement_character(spark, tokenizer):
    # The text deliberately contains an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(x'61FF62' AS string) AS text")
    expected = tokenizer.encode(pa.array(["a\ufffdb"])).to_pylist()
    assert rows_of(bpe.encode(malformed_df, tokenizer)) == [(1, *expected)]
