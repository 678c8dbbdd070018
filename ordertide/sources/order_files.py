"""Read JSON Lines order files in parallel while preserving line numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substr,
)

from ordertide.operators.lookup import join_lookup
from ordertide.operators.scan import with_prefix_aggregate
from ordertide.sources.filesystem import Location, to_scala_seq, percent_decode_path
from ordertide.workspace import materialize, materialize_parquet


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    relative_to: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``file_name``, ``line_text`` and ``line_id``, the 1-based line number in the file.

    Spark divides a large file into input splits and reads each in order. Lines are materialized as
    they are read, then numbered from a running sum of per-split counts, so no text is shuffled.

    Args:
        paths: files, folders or glob patterns.
        relative_to: a common parent folder to strip from the file names.
        transform: adds row-wise columns that are computed once and materialized with the lines.
    """
    raw = _read_text(spark, paths).select(
        _relative_file_name(spark, col("_metadata.file_path"), relative_to),
        col("_metadata.file_block_start").alias("range_start"),
        monotonically_increasing_id().alias("read_no"),
        col("value").alias("line_text"),
    )
    lines = materialize_parquet(transform(raw))
    keys = ["file_name", "range_start"]
    splits = lines.groupBy(*keys).agg(
        F.min("read_no").alias("first"), count("*").alias("lines")
    )
    prefix_sums = with_prefix_aggregate(
        splits, "before", F.sum, col("lines"), col(keys[1]), keys[:1]
    )
    offset = (coalesce("before", lit(0)) + 1 - col("first")).alias("shift")
    split_offsets = materialize(prefix_sums.select(*keys, offset))
    joined = join_lookup(lines, split_offsets, keys, spread_by=["read_no"])
    numbered = joined.withColumn("line_id", col("read_no") + col("shift"))
    return numbered.drop("range_start", "read_no", "shift")


def list_files(
    spark: SparkSession, paths: Sequence[str], relative_to: str | None = None
) -> DataFrame:
    """Return the ``file_name`` of every file, including empty ones, which yield no rows in a scan.

    Spark already has this listing to plan the scan. It becomes a DataFrame without leaving the JVM.
    """
    uris = to_scala_seq(spark, _read_text(spark, paths)._jdf.inputFiles())
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    files = DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)
    return files.select(
        _relative_file_name(
            spark, regexp_replace("value", r"^(\w+):///", "$1:/"), relative_to
        )
    )


def _read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)


def _relative_file_name(
    spark: SparkSession, uri: Column, relative_to: str | None
) -> Column:
    prefix = f"{Location(spark, relative_to).absolute()}/" if relative_to else ""
    return substr(percent_decode_path(uri), lit(len(prefix) + 1)).alias("file_name")
