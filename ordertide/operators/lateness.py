"""Exact, per-order detection of late data.

Spark advances its watermark between micro-batches, so the rows a stream drops depend on batch
boundaries. These operators are independent of batching: an order is late if an earlier arrival
had already closed its window. ``arrival_no`` defines the arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from ordertide.config import MINUTE_WINDOWS, Windowing
from ordertide.functions.times import floor_div, floor_to
from ordertide.operators.lookup import join_lookup
from ordertide.operators.scan import span_bits, with_prefix_aggregate
from ordertide.workspace import materialize


def window_start(windowing: Windowing) -> Column:
    """Return the start of an order's event-time window."""
    return floor_to("event_ms", windowing.size_ms).alias("window_start")


def closing_boundary(windowing: Windowing) -> Column:
    """Return an order's closing boundary: it closes all windows that start before this time."""
    watermark_ms = col("event_ms") - windowing.delay_ms
    return floor_to(watermark_ms, windowing.size_ms).alias("closes_before")


def with_closed_by(
    windows: DataFrame, windowing: Windowing, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``closed_by``: the minimum ``first_arrival`` over rows with a later ``window_start``."""
    reverse_position = -floor_div("window_start", windowing.size_ms)
    position_bits = span_bits(windowing.size_ms)
    return with_prefix_aggregate(
        windows,
        "closed_by",
        F.min,
        col("first_arrival"),
        reverse_position,
        keys,
        position_bits,
    )


def closers_from_first_arrivals(
    first_arrivals: DataFrame, windowing: Windowing, keys: Sequence[str] = ()
) -> DataFrame:
    """Like ``find_window_closers``, but starting from ``aggregate_first_arrivals`` output."""
    boundary = explode(array("window_start", "closes_before")).alias("mark")
    closing_arrival = when(col("mark") == col("closes_before"), col("first_arrival"))
    windows = (
        first_arrivals.select(*keys, "closes_before", "first_arrival", boundary)
        .groupBy(*keys, col("mark").alias("window_start"))
        .agg(F.min(closing_arrival).alias("first_arrival"))
    )
    return with_closed_by(windows, windowing, keys)


def aggregate_first_arrivals(
    orders: DataFrame,
    *extra_aggs: Column,
    windowing: Windowing = MINUTE_WINDOWS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``first_arrival`` and any ``extra_aggs`` per key, window and closing boundary."""
    grouped = orders.groupBy(
        *keys, window_start(windowing), closing_boundary(windowing)
    )
    return grouped.agg(F.min("arrival_no").alias("first_arrival"), *extra_aggs)


def find_window_closers(
    orders: DataFrame, windowing: Windowing = MINUTE_WINDOWS, keys: Sequence[str] = ()
) -> DataFrame:
    """Find the order that closes each window, among the orders with the same ``keys``.

    Returns one row per ``window_start`` that has an order or is an order's closing boundary.
    ``closed_by`` is the ``arrival_no`` of the closing order, or null if the window stays open.
    ``first_arrival`` is that of the first order whose closing boundary equals ``window_start``.
    Orders are pre-aggregated to two rows per window before any shuffle, so the result size depends
    only on the time span.
    """
    return closers_from_first_arrivals(
        aggregate_first_arrivals(orders, windowing=windowing, keys=keys),
        windowing,
        keys,
    )


def arrives_after(closer_column: str) -> Column:
    """Return whether ``arrival_no`` is greater than ``closer_column``; false if that is null."""
    return coalesce(col("arrival_no") > col(closer_column), lit(False))


def mark_late(
    orders: DataFrame,
    windowing: Windowing = MINUTE_WINDOWS,
    first_arrivals: DataFrame | None = None,
) -> DataFrame:
    """Add ``window_start``, ``closed_by`` and ``late`` without sorting the orders.

    The orders are read twice, or once if precomputed ``first_arrivals`` are provided.
    """
    first_arrivals = (
        aggregate_first_arrivals(orders, windowing=windowing)
        if first_arrivals is None
        else first_arrivals
    )
    closers = materialize(
        closers_from_first_arrivals(first_arrivals, windowing).drop("first_arrival")
    )
    joined = join_lookup(
        orders.select("*", window_start(windowing)), closers, ["window_start"]
    )
    return joined.withColumn("late", arrives_after("closed_by"))


def filter_on_time(
    orders: DataFrame, windowing: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Filter out late orders."""
    return mark_late(orders, windowing).filter(~col("late")).select(orders.columns)


def with_prior_max_event_time(orders: DataFrame) -> DataFrame:
    """Add ``newest_before_ms``: the maximum event time of earlier arrivals, or null if none."""
    return with_prefix_aggregate(
        orders, "newest_before_ms", F.max, col("event_ms"), col("arrival_no")
    )


def explain_lateness(
    orders: DataFrame, windowing: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Add the window bounds, ``late``, and ``closed_until_ms``: the watermark on arrival.

    This shuffles the orders. If the watermark itself isn't needed, ``mark_late`` is cheaper.
    """
    start = window_start(windowing)
    watermark_ms = col("newest_before_ms") - windowing.delay_ms
    lateness_columns = {
        "window_start": start,
        "window_end": start + windowing.size_ms,
        "closed_until_ms": watermark_ms,
        "late": coalesce(start + windowing.size_ms <= watermark_ms, lit(False)),
    }
    return (
        with_prior_max_event_time(orders)
        .withColumns(lateness_columns)
        .drop("newest_before_ms")
    )
