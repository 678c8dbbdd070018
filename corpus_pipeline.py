"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return rows of ``docs`` unchanged, preserving its schema. Null text is treated as an
empty string, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from ordertide.llm.bpe import encode_documents
from ordertide.llm.exact_dedup import drop_exact_duplicates
from ordertide.llm.mixing import mix_sources
from ordertide.llm.quality import drop_low_quality
from ordertide.llm.queries import (
    MIX_CONFIG,
    WORD_TOKENIZER,
    fit_archive_quality_model,
    read_table,
)
from ordertide.llm.simhash import drop_near_duplicates
from ordertide.workspace import materialize_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the archive's labels; no-op without labels."""
    return drop_low_quality(docs, fit_archive_quality_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id``."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest ``doc_id`` per connected component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. A row, and its ID, can appear up to three times."""
    return mix_sources(docs, MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return doc_id, ids and n_tokens."""
    encoded_df = encode_documents(docs, WORD_TOKENIZER)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the archive's documents.

    Each stage's output is materialized as Parquet in the shared folder and read by the next stage.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)
