"""Aggregate totals per key and event-time window.

Throughout the library, *orders* are rows with a non-null ``country``, ``event_ms`` and ``amount``.
Partial aggregation runs before the shuffle, so a hot country or minute causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit

from ordertide.config import MINUTE_WINDOWS, Windowing
from ordertide.functions.amounts import to_cents, finite_or_zero
from ordertide.functions.times import HOUR_MS, epoch_ms, floor_to
from ordertide.operators.lookup import fits_broadcast
from ordertide.schemas import PLACEHOLDER_ID
from ordertide.workspace import materialize


def as_orders(
    records: DataFrame,
    key: str = "country",
    time: str = "event_time",
    value: str = "amount",
    finite: bool = False,
) -> DataFrame:
    """Map typed records to orders. Rows with a null key or time are dropped; null values become 0.

    With ``finite``, NaN and infinite values also become 0, so that they can't propagate into a
    report's totals. Other columns are preserved.
    """
    amount = col(value).cast("double")
    order_columns = {
        "country": col(key),
        "event_ms": epoch_ms(col(time), records.schema[time].dataType),
        "amount": finite_or_zero(amount) if finite else coalesce(amount, lit(0.0)),
    }
    return records.filter(col(key).isNotNull() & col(time).isNotNull()).withColumns(
        order_columns
    )


def has_valid_order_id() -> Column:
    """Return whether ``order_id`` is neither null nor the placeholder ID."""
    return col("order_id").isNotNull() & (col("order_id") != PLACEHOLDER_ID)


def order_count() -> Column:
    """Return a row count aggregate aliased as ``orders``."""
    return count("*").alias("orders")


def window_totals(
    orders: DataFrame,
    *extra_aggs: Column,
    windowing: Windowing = MINUTE_WINDOWS,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` and any ``extra_aggs`` for each country and non-empty window.

    ``also_by`` lists additional grouping columns.
    """
    start = floor_to("event_ms", windowing.size_ms).alias("window_start")
    total = F.sum("amount").alias("total_amount")
    totals = orders.groupBy("country", start, *also_by).agg(total, *extra_aggs)
    end = (col("window_start") + windowing.size_ms).alias("window_end")
    return totals.select("country", "window_start", end, *totals.columns[2:])


def is_closed(max_event_ms: int | None, windowing: Windowing) -> Column:
    """Return whether a total's window is closed, given the maximum event time seen so far."""
    if max_event_ms is None:
        return lit(False)
    return col("window_end") <= max_event_ms - windowing.delay_ms


def split_closed_and_open_totals(
    orders: DataFrame, *extra_aggs: Column, windowing: Windowing = MINUTE_WINDOWS
) -> tuple[DataFrame, DataFrame]:
    """Split ``window_totals`` into windows closed by the final watermark and those still open."""
    max_event_ms = F.max("event_ms").alias("newest_ms")
    totals = materialize(
        window_totals(orders, *extra_aggs, max_event_ms, windowing=windowing)
    )
    closed = is_closed(totals.agg(F.max("newest_ms")).first()[0], windowing)
    totals = totals.drop("newest_ms")
    return totals.filter(closed), totals.filter(~closed)


def hourly_totals(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``total_amount`` for each ``country`` and ``hour_start`` that has an order."""
    hour = floor_to("event_ms", HOUR_MS).alias("hour_start")
    return orders.groupBy("country", hour).agg(
        F.sum("amount").alias("total_amount"), *extra_aggs
    )


def cent_totals(orders: DataFrame, windowing: Windowing = MINUTE_WINDOWS) -> DataFrame:
    """Like ``window_totals``, but in decimal cents, so summation order doesn't affect the result.

    Each amount is first rounded to the nearest cent, half away from zero. Amounts that are
    non-finite or too large to represent in cents are counted in ``skipped_orders``.
    """
    amount = col("amount")
    totals = window_totals(
        orders.withColumn("amount", to_cents(amount)),
        count(amount).alias("summed_orders"),
        count_if(amount.isNull()).alias("skipped_orders"),
        windowing=windowing,
    )
    total = coalesce("total_amount", lit(0)) * lit(Decimal("0.01"))
    return totals.withColumn("total_amount", total.cast("decimal(38,2)"))


def window_totals_with_lookup(
    orders: DataFrame, country_lookup: DataFrame, windowing: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Compute ``window_totals`` for orders whose ``country`` holds a join key, e.g. a customer ID.

    ``country_lookup`` has one row per ``key``, with its ``country``. Unmatched orders are dropped.
    If the lookup is too large to broadcast, orders are pre-aggregated per key and window, so that
    even a hot key contributes only one row per window to the join.
    """
    if fits_broadcast(country_lookup):
        country_lookup = broadcast(country_lookup)
    else:
        key_totals = window_totals(orders, windowing=windowing)
        orders = key_totals.withColumnsRenamed(
            {"window_start": "event_ms", "total_amount": "amount"}
        )
    keyed_orders = orders.select(col("country").alias("key"), "event_ms", "amount")
    return window_totals(keyed_orders.join(country_lookup, "key"), windowing=windowing)
