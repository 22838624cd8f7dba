"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the columns of ``docs``.
Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stowline.llm import exact_dedup, jobs, packing, pii, toxicity
from stowline.llm.jaccard import JaccardJoin
from stowline.scratch import new_scratch_path, scratch_scope
from stowline.sources.folders import Folder
from stowline.sources.parquet import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled data in ``sf_dir``."""
    return toxicity.filter_toxic(
        docs, jobs.build_toxicity_model(spark, sf_dir), jobs.TOXIC_FROM
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.drop_duplicates(docs, jobs.lowercase_text(), keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 75% shingle similarity and keep the smallest id per cluster."""
    return JaccardJoin(docs).survivors()


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars`` for the modified texts."""
    return pii.redact(docs, jobs.build_pii_detector(spark), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids`` and position each in a 2048-token sequence.

    Use ``packing.assemble_sequences`` to convert the result to one row per sequence.
    """
    return packing.pack_pieces(jobs.build_token_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, checkpointing each stage to Parquet.

    ``out_dir`` must be dedicated to this corpus. Rerunning with the same directory resumes after
    the last completed stage. If it is omitted, the output is deleted when the application exits.
    To limit storage, a run deletes each checkpoint it wrote once the next stage has completed.
    """
    output_folder = Folder(spark, out_dir or new_scratch_path(spark, "corpus"))
    if not out_dir:
        output_folder.remove_at_exit()
    input_path = table_path(sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        success_marker = f"{name}.done"
        if not output_folder.holds(success_marker):
            attempt_name = f"{name}-{uuid.uuid4().hex}"
            stage_output = output_folder.child(attempt_name)
            with scratch_scope(spark):
                stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                    stage_output.path
                )
            output_folder.publish_text(success_marker, attempt_name)
            if previous_output:
                previous_output.remove()
            previous_output = stage_output
        input_path = output_folder.child(output_folder.read_text(success_marker)).path
    return spark.read.parquet(input_path)
