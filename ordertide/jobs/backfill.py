"""Recompute totals from a whole topic in one batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.config import MINUTE_WINDOWS, STRICT, OrderRules, Windowing
from ordertide.functions.times import utc_date
from ordertide.operators.screen import (
    pack_validated,
    rejected,
    validate_orders,
    split_packed,
)
from ordertide.operators.totals import order_count, window_totals
from ordertide.sources.tables import AppendTable, DailyTable
from ordertide.sources.topics import Topic
from ordertide.workspace import materialize

_POSITION_COLUMNS = ("arrival_no", "partition_no", "offset_no")


def quarantine_rejects(
    messages_df: DataFrame, path: str, rules: OrderRules = STRICT
) -> DataFrame:
    """Idempotently append rejected messages to a quarantine table and return its contents."""
    quarantine = AppendTable(messages_df.sparkSession, path)
    quarantine.insert_new(
        rejected(validate_orders(messages_df, rules), rules), _POSITION_COLUMNS
    )
    return quarantine.read()


def backfill_totals(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    rules: OrderRules = STRICT,
    windowing: Windowing = MINUTE_WINDOWS,
) -> DataFrame:
    """Aggregate all orders in the topic, including late ones, and return the stored table.

    Writes ``totals`` and ``quarantine`` under ``output_dir``, overwriting the recomputed daily
    partitions of ``totals``. The topic is read and parsed once for both: each rejected message
    passes through the aggregation as its own group, and only the aggregated result is materialized.
    """
    table = DailyTable(spark, f"{output_dir}/totals")
    quarantine = AppendTable(spark, f"{output_dir}/quarantine")
    packed_df = pack_validated(
        validate_orders(topic.read(spark), rules), "country", "event_ms", "amount"
    )
    aggregated_df = window_totals(
        packed_df, order_count(), windowing=windowing, also_by=["reject"]
    )
    totals_df, rejected_df = split_packed(materialize(aggregated_df))
    quarantine.insert_new(rejected_df, _POSITION_COLUMNS)
    table.replace_days(totals_df.withColumn("event_date", utc_date("window_start")))
    return table.read()
