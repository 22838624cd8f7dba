"""Predefined jobs that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm import (
    bpe,
    exact_dedup,
    neighbours,
    packing,
    pii,
    quality,
    sharding,
    toxicity,
)
from stowline.llm.documents import text_or_empty
from stowline.llm.jaccard import JaccardJoin
from stowline.llm.pii_candidates import RULE_BASED_KINDS
from stowline.llm.pii_examples import generate_synthetic_examples
from stowline.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 0
SHARDS = 24
TOXIC_FROM, GOOD_FROM = 0.3, 0.5
# Vectors whose id is a multiple of this value are used as queries.
QUERY_STEP = 100


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def load_sql_definition(job_name: str) -> str:
    """Load a job's plain SQL definition. Not every job has one."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text("utf-8")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's position and checksum."""
    # Keep only the checksum to avoid shuffling the token ids.
    return packing.pack_pieces(
        build_token_pieces(read(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into pieces for packing, each with its token ``ids`` and their checksum."""
    tokenizer = load_tokenizer(tokenizer_dir)
    pieces = packing.tokenize_and_split(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, and save the slot map to ``out_dir``.

    An existing slot map is rebalanced, and its version is incremented if any slot moves.
    """
    sized_docs = sharding.with_size_and_group(read(spark, data_dir))
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    records = materialize(sized_docs.select("doc_id", "size", "group", checksum))
    path = out_dir or new_scratch_path(spark, "slot-map")
    existing_map = sharding.load_slot_map(spark, path)
    if existing_map is None:
        slot_map = sharding.plan_shards(records, SHARDS)
    else:
        slot_map = sharding.rebalance(existing_map, records, SHARDS)
    if slot_map != existing_map:
        sharding.save_slot_map(spark, slot_map, path)
    return sharding.with_positions(sharding.assign_shards(records, slot_map)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the PII spans in each document and count the spans of each rule-based kind."""
    detections = pii.detect_pii(read(spark, data_dir), build_pii_detector(spark))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def build_pii_detector(spark: SparkSession) -> pii.PIIDetector:
    """Train the detector on synthetic examples, since a data directory has no annotated spans."""
    return pii.train_detector(generate_synthetic_examples(spark))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return bpe.round_trip(read(spark, data_dir), load_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the corpus, then score each document and flag those to keep."""
    docs = read(spark, data_dir)
    scored = quality.score_quality(docs, quality.train_quality_model(docs))
    return scored.withColumn("keep", F.col("score") >= GOOD_FROM)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours of each id divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STEP == 0)
    return neighbours.search(neighbours.build_index(vectors), queries)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest id in each group."""
    duplicates = exact_dedup.find_duplicates(
        read(spark, data_dir), lowercase_text(), keep="largest"
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def lowercase_text() -> Column:
    return exact_dedup.lower_ascii(text_or_empty())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    scored = toxicity.score_toxicity(
        read(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "spans"
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = read(spark, data_dir, "labels").filter(~held_out())
    return toxicity.train_toxicity_model(read(spark, data_dir), labels)


def held_out() -> Column:
    """Return a predicate for the holdout set: the 25% of ids whose labels are never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.75 on five-word shingles."""
    return JaccardJoin(read(spark, data_dir)).components()
