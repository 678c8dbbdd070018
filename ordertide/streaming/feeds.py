"""Streaming jobs that incrementally maintain a table.

Feeds that must never drop an order cannot use a watermark to bound Spark's state store. They run
as stateless streams instead, reducing each micro-batch and upserting the result into their table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_millis, when

from ordertide.config import Windowing
from ordertide.functions.times import MINUTE_MS, floor_to, utc_date
from ordertide.operators.screen import (
    pack_validated,
    validate_orders,
    validate_totals,
    unpacked,
)
from ordertide.operators.totals import (
    as_orders,
    has_valid_order_id,
    order_count,
    window_totals,
)
from ordertide.schemas import TOTAL_COLUMNS, WINDOW_KEY
from ordertide.sources.compaction import CompactingTable
from ordertide.sources.tables import (
    AppendTable,
    KeyedTable,
    MergeStrategy,
    sum_by_key,
    keep_latest,
)
from ordertide.streaming.runner import (
    RunningJob,
    default_state_partitions,
    start_stream,
    skip_empty_batches,
)
from ordertide.streaming.seen import SeenOrders
from ordertide.streaming.windows import watermarked_hourly_totals, watermarked_totals


class Feed(ABC):
    """A streaming job with its ``table``, ``quarantine`` and ``checkpoint`` in one directory."""

    table: AppendTable | KeyedTable

    # Whether ``prepare`` keeps windows in the state store until they close.
    closes_windows = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which also determine the columns that are read."""

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> bool | None:
        """Write a micro-batch of prepared rows. Idempotent per label."""

    def start(
        self, stream_df: DataFrame, trigger_seconds: float | None = None
    ) -> RunningJob:
        """Start from the beginning of the stream, or resume from the checkpoint."""
        prepared_df = self.prepare(stream_df)
        checkpoint = f"{self.folder}/checkpoint"
        sink, partitions = self.store, None
        if self.closes_windows:
            sink = skip_empty_batches(sink)
            partitions = default_state_partitions(stream_df.sparkSession)
        return RunningJob(
            start_stream(prepared_df, sink, checkpoint, trigger_seconds, partitions)
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.table.read()


class AppendFeed(Feed):
    """An append-only feed whose rows are final once emitted."""

    table_class: type[AppendTable] = AppendTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = self.table_class(spark, f"{folder}/table")

    def store(self, batch_df: DataFrame, label: str) -> bool | None:
        return self.table.append(batch_df, label)


class UpsertFeed(Feed):
    """A feed that upserts rows into its table by key."""

    def __init__(
        self, spark: SparkSession, folder: str, merge_strategy: MergeStrategy
    ) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", merge_strategy)

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)


def to_order_table_rows(orders: DataFrame) -> DataFrame:
    """Project decoded orders onto the orders table schema."""
    event_date = utc_date("event_ms").alias("event_date")
    return orders.select(
        "arrival_no", "order_id", "event_ms", event_date, "country", "amount"
    )


class OrderIngestion(AppendFeed):
    """Ingest order messages into a typed, date-partitioned table and quarantine invalid ones."""

    table_class = CompactingTable

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return pack_validated(
            validate_orders(stream_df),
            "arrival_no",
            "order_id",
            "event_ms",
            "country",
            "amount",
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        with unpacked(batch_df) as (orders, rejects):
            self.quarantine.append(rejects, label)
            self.table.append(
                to_order_table_rows(orders).hint("rebalance", "event_date"), label
            )


class SlidingTotals(AppendFeed):
    """Aggregate order records over sliding windows (default: 5-minute size, 1-minute slide)."""

    closes_windows = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size_ms: int = 5 * MINUTE_MS,
        slide_ms: int = MINUTE_MS,
    ) -> None:
        super().__init__(spark, folder)
        self.windowing = Windowing(size_ms)
        self.slide_ms = slide_ms

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return watermarked_totals(as_orders(stream_df), self.windowing, self.slide_ms)


class HourlyPeaks(AppendFeed):
    """Compute the total and peak minute for each closed hourly window of order records."""

    closes_windows = True

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return watermarked_hourly_totals(as_orders(stream_df, finite=True))


class FileTotals(UpsertFeed):
    """Aggregate order files into per-minute totals.

    Files overlap in event time, so no order is treated as late.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, sum_by_key(WINDOW_KEY))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return pack_validated(
            validate_orders(stream_df), "country", "event_ms", "amount"
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        with unpacked(batch_df) as (orders, rejects):
            self.quarantine.append(rejects, label)
            self.table.upsert(window_totals(orders, order_count()), label)


class LiveTotals(UpsertFeed):
    """Maintain per-minute totals that are visible immediately and updated by late orders."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, sum_by_key(WINDOW_KEY, last_arrival_no=F.max))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return as_orders(stream_df).select(
            "arrival_no", "country", "event_ms", "amount"
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        last_arrival = F.max("arrival_no").alias("last_arrival_no")
        self.table.upsert(window_totals(batch_df, order_count(), last_arrival), label)


class DeduplicatedTotals(UpsertFeed):
    """Aggregate order records into per-minute totals, deduplicating retried orders.

    Duplicates can arrive arbitrarily late, so every order is persisted in ``SeenOrders``.
    """

    _IDENTITY = ("order_id", "sole_arrival_no", "event_time", "country", "amount")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, sum_by_key(WINDOW_KEY))
        self.seen = SeenOrders(spark, f"{folder}/seen")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Key orders without a valid ID by arrival number so they are never treated as duplicates.
        dedup_cols = {
            "order_id": coalesce("order_id", lit("")),
            "sole_arrival_no": when(~has_valid_order_id(), col("arrival_no")),
        }
        return as_orders(stream_df).withColumns(dedup_cols).select(*self._IDENTITY)

    def store(self, batch_df: DataFrame, label: str) -> None:
        orders = as_orders(self.seen.add(batch_df, label))
        self.table.upsert(window_totals(orders, order_count()), label)


class LatestOrders(UpsertFeed):
    """Keep the most recently arrived version of each order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, keep_latest(["order_id"], "arrival_no"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_valid_order_id()).select(
            "order_id",
            "arrival_no",
            unix_millis("event_time").alias("event_ms"),
            "country",
            coalesce("amount", lit(0.0)).alias("amount"),
        )


class CurrentTotals(UpsertFeed):
    """Keep the latest total per window from the output topic, overwriting on republish.

    Offsets are not comparable across partitions, so the ordering column ``place`` is
    ``arrival_no``, which sorts by timestamp first. Only single-partition archives lack it and
    fall back to the offset.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, keep_latest(WINDOW_KEY, "place"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        position = col(
            "arrival_no" if "arrival_no" in stream_df.columns else "offset_no"
        )
        return pack_validated(
            validate_totals(stream_df), *TOTAL_COLUMNS, position.alias("place")
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        with unpacked(batch_df) as (totals, rejects):
            self.quarantine.append(rejects, label)
            self.table.upsert(totals, label)


class MessageQuality(UpsertFeed):
    """Count order messages by validation status and ingest minute to detect faulty producers."""

    STATUSES = ("ok", "malformed", "missing_key", "bad_timestamp")

    # Alert when a minute has at least this many messages and over 1 in ALERT_ONE_IN is invalid.
    ALERT_MIN_MESSAGES = 20
    ALERT_ONE_IN = 10

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, sum_by_key(["minute_start"]))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        status = coalesce("reason", lit("ok"))
        return validate_orders(stream_df).select(
            floor_to(unix_millis("ingest_time"), MINUTE_MS).alias("minute_start"),
            lit(1).alias("messages"),
            *((status == name).cast("int").alias(name) for name in self.STATUSES),
        )

    def read(self) -> DataFrame:
        """Return the current counts with a derived ``alert`` flag."""
        total = col("messages")
        invalid = col("messages") - col("ok")
        alert = (total >= self.ALERT_MIN_MESSAGES) & (
            invalid * self.ALERT_ONE_IN > total
        )
        return self.table.read().withColumn("alert", alert)
