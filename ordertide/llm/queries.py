"""Queries that run the operators on an archive: a folder of Parquet documents, labels and pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from ordertide.llm.additive_model import AdditiveModel
from ordertide.llm.bpe import encode_documents
from ordertide.llm.exact_dedup import find_exact_duplicates
from ordertide.llm.language import identify_languages
from ordertide.llm.language_model import fit_language_model
from ordertide.llm.licenses import scan_licenses
from ordertide.llm.mixing import MixConfig, compute_copy_counts
from ordertide.llm.pages import extract_language_signals
from ordertide.llm.quality import fit_quality_model, score_quality
from ordertide.llm.records import read_records, write_records
from ordertide.llm.simhash import find_near_duplicates
from ordertide.workspace import create_scratch_folder

# Files in $TOKENIZER_DIR.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Weights cycle through 1, 2, 3 in source name order.
MIX_CONFIG = MixConfig(weights=lambda _source, index: 1 + index % 3)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the one-third holdout split; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_archive_quality_model(docs: DataFrame, sf_dir: str) -> AdditiveModel:
    """Fit the quality classifier on the archive's labels, excluding the holdout split."""
    labels = read_table(docs.sparkSession, sf_dir, "labels")
    return fit_quality_model(docs, labels.filter(~held_out()))


EXACT_DUPLICATE_GROUPS_SQL = """
WITH digests AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, sf_dir, "documents"), WORD_TOKENIZER, decode=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups = find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each page and document, keyed by ``page_id`` or ``doc_id``.

    The model is trained on documents outside the holdout split. Documents have no markup or URL,
    so ``source`` is used as the host. The ``lang`` column is not used for prediction.
    """
    docs, pages = (read_table(spark, sf_dir, name) for name in ("documents", "pages"))
    rows = docs.select("doc_id", "text", col("source").alias("host")).unionByName(
        pages.select("page_id", *extract_language_signals(col("url"), col("html"))),
        allowMissingColumns=True,
    )
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(rows, model, keys=("doc_id", "page_id"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    scores = score_quality(docs, fit_archive_quality_model(docs, sf_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count alongside its source's target."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    return compute_copy_counts(
        read_table(spark, sf_dir, "documents"), MIX_CONFIG
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def token_records(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents as binary token records, then read back a summary of each record."""
    folder = output_dir or create_scratch_folder(spark)
    write_records(
        read_table(spark, sf_dir, "documents"),
        folder,
        BYTE_LEVEL_TOKENIZER,
        EOS_TOKEN_ID,
    )
    n_tokens = (octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_records(spark, folder, packed=True).select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences detected in each document and the most restrictive one."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
