"""Watermarked window aggregations for order streams. Each window is emitted once, when it closes.

Spark only applies a watermark from the next micro-batch, so some late orders are still counted.
On-time orders are never dropped. ``exact_totals`` drops every late order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_millis, unix_millis, window

from ordertide.config import MINUTE_WINDOWS, Windowing
from ordertide.functions.times import DAY_MS, HOUR_MS

# Spark's watermark starts at the Unix epoch, so a pre-1970 order is late even if it arrives first.
# Event time is therefore shifted 2000 years ahead inside the stream; Spark's metrics reflect this.
CLOCK_SHIFT_MS = 5 * 146_097 * DAY_MS


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def _window(time_col: Column | str, size_ms: int, slide_ms: int) -> Column:
    offset_ms = CLOCK_SHIFT_MS % slide_ms
    return window(
        time_col, _interval(size_ms), _interval(slide_ms), _interval(offset_ms)
    )


def _window_bound(name: str) -> Column:
    return unix_millis(col("window")[name]) - CLOCK_SHIFT_MS


def _window_sums(orders: DataFrame, windowing: Windowing, slide_ms: int) -> DataFrame:
    shifted_time = timestamp_millis(col("event_ms") + CLOCK_SHIFT_MS).alias("clock")
    return (
        orders.select("country", "amount", shifted_time)
        .withWatermark("clock", _interval(windowing.delay_ms))
        .groupBy("country", _window("clock", windowing.size_ms, slide_ms))
        .agg(F.sum("amount").alias("total_amount"))
    )


def _as_totals(sums: DataFrame) -> DataFrame:
    start = _window_bound("start").alias("window_start")
    end = _window_bound("end").alias("window_end")
    return sums.select("country", start, end, "total_amount")


def watermarked_totals(
    orders: DataFrame,
    windowing: Windowing = MINUTE_WINDOWS,
    slide_ms: int | None = None,
) -> DataFrame:
    """Sum order amounts per country and window. Set ``slide_ms`` for sliding windows."""
    return _as_totals(_window_sums(orders, windowing, slide_ms or windowing.size_ms))


def read_totals_from_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the totals a ``watermarked_totals`` stream has not yet emitted from its checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    return _as_totals(state.select("key.*", col("value.sum").alias("total_amount")))


def watermarked_hourly_totals(
    orders: DataFrame, delay_ms: int = MINUTE_WINDOWS.delay_ms
) -> DataFrame:
    """Roll up finalized minute totals into hourly totals with a chained stateful aggregation."""
    minute_totals = _window_sums(
        orders, Windowing(delay_ms=delay_ms), MINUTE_WINDOWS.size_ms
    )
    hourly_totals = minute_totals.groupBy(
        "country", _window("window", HOUR_MS, HOUR_MS)
    ).agg(
        count("*").alias("active_minutes"),
        F.sum("total_amount").alias("total_amount"),
        F.max("total_amount").alias("peak_minute_total"),
    )
    return hourly_totals.select(
        "country",
        _window_bound("start").alias("hour_start"),
        *hourly_totals.columns[2:],
    )
