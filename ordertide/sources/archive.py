"""Read and replay an archive: a folder of Parquet tables of recorded topics and past orders."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    lit,
    pmod,
    spark_partition_id,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)

from ordertide.functions.times import DAY_MS, HOUR_MS, floor_div
from ordertide.schemas import ARCHIVE_SCHEMAS
from ordertide.sources.commits import CommitFolder
from ordertide.sources.deliveries import Deliveries
from ordertide.sources.filesystem import Location
from ordertide.sources.topics import ParquetFolder
from ordertide.workspace import create_scratch_folder

# Session config: micro-batch size in bytes, for streams whose results don't depend on batching.
# These streams cache each micro-batch, so the default scales with the cluster size.
BATCH_BYTES_KEY = "spark.ordertide.batchBytes"
BATCH_BYTES_PER_CORE = 256 * 2**20

# Session config: milliseconds of ingest time per micro-batch, for streams that drop late orders.
# The watermark only advances between batches, so a shorter interval drops more and runs longer.
DELIVERY_MS_KEY = "spark.ordertide.deliveryMs"
DEFAULT_DELIVERY_MS = {"order_messages": 4 * HOUR_MS, "order_records": 7 * DAY_MS}

_MAX_FILES_PER_TASK = 4


class InputChangedError(ValueError):
    """The output folder was built from different input, so a run would return stale results."""


@dataclass(frozen=True)
class Archive:
    """Tables stored at ``<folder>/<name>.parquet``, each a file or a folder, in any row order.

    An empty table is delivered as one empty part, so a stream over it still creates its tables.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return Location(self.spark, f"{self.folder}/{table}.parquet").absolute()

    def batch_bytes(self) -> int:
        default = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return int(self.spark.conf.get(BATCH_BYTES_KEY, str(default)))

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read
        if table in ARCHIVE_SCHEMAS:
            reader = reader.schema(ARCHIVE_SCHEMAS[table])
        return reader.parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read the table in place as a stream, for jobs that don't depend on row order."""
        topic = ParquetFolder(
            self.path(table), ARCHIVE_SCHEMAS[table], self.batch_bytes()
        )
        return topic.read_stream(self.spark)

    def output_folder(
        self, output_dir: str | None, table: str, may_grow: bool = False
    ) -> str:
        """Return ``output_dir`` after validating it against ``table``, or a scratch folder if None.

        The first run stores a fingerprint of the table's file paths, sizes and modification times.

        Args:
            may_grow: whether the job picks up files added after the first run.

        Raises:
            InputChangedError: if the table has changed since the first run.
        """
        if output_dir is None:
            return create_scratch_folder(self.spark)
        fingerprints = CommitFolder(self.spark, f"{output_dir}/_inputs")
        if not fingerprints.has(table):
            fingerprints.commit(table, lambda _path: None, self._fingerprint(table))
            return output_dir
        stored = fingerprints.notes(table)
        if stored != self._fingerprint(
            table, stored["newest_us"] or 0 if may_grow else None
        ):
            raise InputChangedError(
                f"{table} has changed since {output_dir} was filled; use a new one."
            )
        return output_dir

    def in_arrival_order(
        self, table: str, folder: str, even_parts: int | None = None
    ) -> Deliveries:
        """Range-partition the table by ``arrival_no`` so that it can be replayed in arrival order.

        A range starts at the first arrival of each ``DELIVERY_MS_KEY`` interval, regardless of
        table size. Jobs that don't depend on the boundaries can request ``even_parts`` instead, and
        get more parts if they would exceed ``batch_bytes``. The table is copied to ``folder`` once.
        """

        def write(path: str) -> None:
            bounds = (
                self._even_cuts(table, even_parts)
                if even_parts
                else self._cuts_by_time(table)
            )
            df = self.read(table).withColumn(
                "part", _part_number(bounds, 0, len(bounds))
            )
            if len(bounds) >= _MAX_FILES_PER_TASK and _is_scattered(df):
                df = df.hint("rebalance", "part")
            df.write.partitionBy("part").parquet(path)
            if not Location(self.spark, path).values_of("part"):
                df.drop("part").write.parquet(f"{path}/part=0")

        return Deliveries(self.spark, folder, write)

    def as_text_files(self, folder: str, num_parts: int = 2) -> Deliveries:
        """Replay archived lines as text, partitioned by ``file_name``. No file spans two parts."""
        part = pmod(xxhash64("file_name"), lit(num_parts)).alias("part")
        lines = self.read("order_file_lines").select(part, "file_name", "line_text")

        def write(path: str) -> None:
            lines.hint("rebalance", "file_name").write.partitionBy(
                "part", "file_name"
            ).text(path)
            if not Location(self.spark, path).values_of("part"):
                Location(self.spark, f"{path}/part=0/blank").write_text("\n")

        return Deliveries(self.spark, folder, write)

    def _cuts_by_time(self, table: str) -> list[int]:
        interval_ms = int(
            self.spark.conf.get(DELIVERY_MS_KEY, str(DEFAULT_DELIVERY_MS[table]))
        )
        intervals = self.read(table).groupBy(
            floor_div(unix_millis("ingest_time"), interval_ms)
        )
        return sorted(
            first for _, first in intervals.agg(F.min("arrival_no")).collect()
        )[1:]

    def _even_cuts(self, table: str, min_parts: int) -> list[int]:
        table_bytes = Location(self.spark, self.path(table)).size()
        num_parts = max(min_parts, math.ceil(table_bytes / self.batch_bytes()))
        arrival_range = (
            self.read(table).agg(F.min("arrival_no"), F.max("arrival_no")).first()
        )
        first, last = (arrival_no or 0 for arrival_no in arrival_range)
        return [
            first + (last + 1 - first) * part // num_parts
            for part in range(1, num_parts)
        ]

    def _fingerprint(
        self, table: str, until_us: int | None = None
    ) -> dict[str, int | None]:
        """Hash file metadata without opening the files, skipping any newer than ``until_us``."""
        files = self.spark.read.load(
            self.path(table), "binaryFile", recursiveFileLookup=True
        )
        modified_us = unix_micros("modificationTime")
        if until_us is not None:
            files = files.filter(modified_us <= until_us)
        checksum = bit_xor(xxhash64("path", "length", modified_us)).alias("checksum")
        return (
            files.agg(checksum, F.max(modified_us).alias("newest_us")).first().asDict()
        )


def _part_number(bounds: Sequence[int], low: int, high: int) -> Column:
    """Build a binary search expression counting the sorted bounds at or below ``arrival_no``."""
    if low == high:
        return lit(low)
    middle = (low + high) // 2
    left = _part_number(bounds, low, middle)
    right = _part_number(bounds, middle + 1, high)
    return when(col("arrival_no") < bounds[middle], left).otherwise(right)


def _is_scattered(df: DataFrame) -> bool:
    """Return whether rows are so poorly clustered that each task would write many small files."""
    part_span = (F.max("part") - F.min("part") + 1).alias("parts")
    task_spans = df.groupBy(spark_partition_id()).agg(part_span)
    return (task_spans.agg(avg("parts")).first()[0] or 0) > _MAX_FILES_PER_TASK
