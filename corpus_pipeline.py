"""Build training sequences from raw documents: filter, deduplicate, redact secrets and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm import exact_dedup, near_dedup, quality_rules, secret_scan
from tillhouse.llm.corpus import read_documents, read_labels
from tillhouse.llm.jobs import training_pieces
from tillhouse.sources.scratch import materialize, scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, with thresholds calibrated on the labels in ``data_dir``."""
    return quality_rules.drop_rejected(docs, read_labels(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per group of exact duplicates."""
    return exact_dedup.deduplicate_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted_df = secret_scan.redact_secrets(
        docs, secret_scan.train(secret_scan.generate_training_tokens(docs))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece a training sequence and offset."""
    return training_pieces(docs)


PIPELINE_STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``.

    Each stage's output is materialized in the shared scratch directory and deleted once the next is written.
    The final output only lasts until the application exits, so callers should write it to permanent storage.
    """
    docs = read_documents(spark, data_dir)
    previous_dir = None
    for _, stage in PIPELINE_STAGES:
        stage_dir = scratch_folder(spark)
        docs = materialize(stage(spark, docs, data_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
