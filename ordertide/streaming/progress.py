"""Persistent log of streaming progress metrics for the totals job."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    flatten,
    from_json,
    get,
    lit,
    map_values,
    nullif,
    transform,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators.scan import with_prefix_aggregate
from ordertide.sources.filesystem import Location
from ordertide.streaming.runner import batch_label
from ordertide.streaming.windows import CLOCK_SHIFT_MS

# The StreamingQueryProgress fields used by the report, plus custom job metrics in ``figures``.
_PROGRESS_SCHEMA = """
    runId STRING, batchId BIGINT, timestamp TIMESTAMP, batchDuration BIGINT, numInputRows BIGINT,
    eventTime STRUCT<max: TIMESTAMP, watermark: TIMESTAMP>,
    sources ARRAY<STRUCT<endOffset: STRING, latestOffset: STRING>>,
    stateOperators ARRAY<STRUCT<
        numRowsTotal: BIGINT, numRowsRemoved: BIGINT, numRowsDroppedByWatermark: BIGINT>>,
    figures MAP<STRING, BIGINT>
"""


def _event_ms(name: str) -> Column:
    """Return an ``eventTime`` field in epoch ms minus the clock shift, or null if unset."""
    return nullif(unix_millis(col("eventTime")[name]), lit(0)) - CLOCK_SHIFT_MS


def _offset_sum(name: str) -> Column:
    """Sum Kafka offsets across topics and partitions. Return null for other sources."""
    topics = from_json(get("sources", 0)[name], "MAP<STRING, MAP<STRING, BIGINT>>")
    offsets = flatten(transform(map_values(topics), lambda topic: map_values(topic)))
    return aggregate(offsets, lit(0).cast("long"), lambda acc, offset: acc + offset)


class ProgressLog:
    """A directory of Spark progress events, one per micro-batch, across all runs of a job."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self._next_batch = 0

    def record(
        self, query: StreamingQuery, get_metrics: Callable[[str], Mapping]
    ) -> None:
        """Persist progress and custom metrics for each batch completed since the last call."""
        self.folder.make_folder()
        completed = (
            progress
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        )
        if new_batches := [
            progress for progress in completed if progress.batchId >= self._next_batch
        ]:
            file = self.folder / f"{new_batches[0].batchId:010d}-{query.runId}.json"
            entries = (
                json.loads(batch.json)
                | {"figures": get_metrics(batch_label(query.id, batch.batchId))}
                for batch in new_batches
            )
            file.write_text("\n".join(map(json.dumps, entries)))
            self._next_batch = new_batches[-1].batchId + 1

    def report(self, topic_messages: int | None = None) -> DataFrame:
        """Return one row of metrics per micro-batch.

        ``backlog`` is the consumer lag after the batch, based on Kafka's latest offsets at the
        time or, for other sources, the current ``topic_messages`` count. ``watermark_ms`` is the
        watermark at the start of the batch. ``late_totals`` counts the (country, window) groups
        with dropped orders. Spark aggregates before dropping late data, so only the exact job
        reports ``late_orders``.
        """

        def get_metric(name: str, spark_metric: Column) -> Column:
            return coalesce(col("figures")[name], spark_metric).alias(name)

        state = get("stateOperators", 0)
        entries = self.spark.read.schema(_PROGRESS_SCHEMA).json(self.folder.path)
        deduped_df = entries.filter(col("batchId").isNotNull()).dropDuplicates(
            ["batchId"]
        )
        batches = deduped_df.select(
            col("batchId").alias("batch_no"),
            col("runId").alias("run_id"),
            unix_millis("timestamp").alias("started_ms"),
            col("batchDuration").alias("duration_ms"),
            col("numInputRows").alias("messages_read"),
            get_metric("newest_event_ms", _event_ms("max")),
            get_metric("watermark_ms", _event_ms("watermark")),
            get_metric("open_totals", state["numRowsTotal"]),
            get_metric("published_totals", state["numRowsRemoved"]),
            get_metric("late_totals", state["numRowsDroppedByWatermark"]),
            get_metric("late_orders", lit(None)),
            (_offset_sum("latestOffset") - _offset_sum("endOffset")).alias("backlog"),
        )
        num_read = col("messages_read")
        cumulative_df = with_prefix_aggregate(
            batches, "read_before", F.sum, num_read, col("batch_no")
        )
        num_unread = lit(topic_messages) - num_read - coalesce("read_before", lit(0))
        return cumulative_df.withColumn(
            "backlog", coalesce("backlog", num_unread)
        ).drop("read_before")
