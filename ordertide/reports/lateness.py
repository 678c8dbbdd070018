"""Reports on late data and publish delay under current and alternative watermark settings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from ordertide.config import GUARDED, MINUTE_WINDOWS, Windowing
from ordertide.functions.amounts import sum_where
from ordertide.functions.times import SECOND_MS, floor_div, floor_to, utc_date
from ordertide.operators.lateness import (
    arrives_after,
    closers_from_first_arrivals,
    closing_boundary,
    mark_late,
    find_window_closers,
    window_start,
    with_closed_by,
)
from ordertide.operators.lookup import join_lookup
from ordertide.operators.scan import span_bits, with_prefix_aggregate
from ordertide.operators.totals import order_count, window_totals
from ordertide.workspace import materialize

_NEVER_CLOSED = 2**63 - 1
_SIZED_WINDOW_KEY = ("window_seconds", "window_end")


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def summarize_daily_late_loss(
    orders: DataFrame, windowing: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Summarize the count and amount of orders dropped as late, per country and UTC day.

    ``lost_windows`` counts the totals that are never published because all their orders were late.
    """
    is_late = col("late")
    window_stats = window_totals(
        mark_late(orders, windowing),
        order_count(),
        count_if(is_late).alias("late_orders"),
        sum_where(is_late, col("amount")).alias("late_amount"),
        windowing=windowing,
    )
    return window_stats.groupBy(
        "country", utc_date("window_start").alias("event_date")
    ).agg(
        *_sum_columns("orders", "total_amount", "late_orders", "late_amount"),
        count_if(col("late_orders") == col("orders")).alias("lost_windows"),
    )


def summarize_window_closures(
    orders: DataFrame, windowing: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Report the order that closed each window and the delay from window end to its arrival."""
    first_arrivals = materialize(
        orders.groupBy(window_start(windowing), closing_boundary(windowing)).agg(
            F.min("arrival_no").alias("first_arrival"),
            min_by(unix_millis("ingest_time"), "arrival_no").alias("ingest_ms"),
        )
    )
    closers = materialize(
        closers_from_first_arrivals(first_arrivals, windowing).drop("first_arrival")
    )
    is_late = arrives_after("closed_by")
    window_stats = (
        join_lookup(
            orders.select("arrival_no", window_start(windowing)),
            closers,
            ["window_start"],
        )
        .groupBy("window_start", "closed_by")
        .agg(
            count_if(~is_late).alias("on_time_orders"),
            count_if(is_late).alias("late_orders"),
        )
    )
    ingest_times = first_arrivals.select(
        col("first_arrival").alias("closed_by"), "ingest_ms"
    )
    publish_delay = col("ingest_ms") - col("window_start") - windowing.size_ms
    return window_stats.join(ingest_times, "closed_by", "left").select(
        "window_start",
        "closed_by",
        publish_delay.alias("publish_delay_ms"),
        "on_time_orders",
        "late_orders",
    )


def measure_future_order_impact(
    orders: DataFrame,
    max_lead_ms: int = GUARDED.max_lead_ms,
    windowing: Windowing = MINUTE_WINDOWS,
) -> DataFrame:
    """For each future-dated order, count and sum the late orders in the windows it closed."""
    lead_us = (unix_micros("event_time") - unix_micros("ingest_time")).alias("lead_us")
    future_orders = orders.select("arrival_no", "order_id", "country", lead_us).filter(
        col("lead_us") > max_lead_ms * 1000
    )
    late_by_closer = (
        mark_late(orders, windowing)
        .filter("late")
        .groupBy(col("closed_by").alias("arrival_no"))
        .agg(count("*").alias("blamed_orders"), F.sum("amount").alias("blamed_amount"))
    )
    return future_orders.join(late_by_closer, "arrival_no", "left").fillna(
        0, ["blamed_orders", "blamed_amount"]
    )


def lateness_by_partition(
    orders: DataFrame, windowing: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Count late orders per topic partition, assuming per-partition watermarks.

    Compares three policies: a window closes once any partition, the order's own partition, or all
    partitions have passed it. Within a partition, the closing arrival never decreases from one
    window to the next, so the latest across partitions is a running maximum over the windows where
    any of them changes. This avoids a cross join of partitions and windows.
    """
    partition_closers = materialize(
        find_window_closers(orders, windowing, ["partition_no"])
    )
    first_arrivals = partition_closers.groupBy("partition_no").agg(
        F.min("first_arrival").alias("first_arrival")
    )
    max_first_arrival = first_arrivals.agg(F.max("first_arrival")).first()[0]

    window_arrivals = partition_closers.groupBy("window_start").agg(
        F.min("first_arrival").alias("first_arrival"),
        F.max(coalesce("closed_by", lit(_NEVER_CLOSED))).alias("slowest"),
    )
    global_closers = with_prefix_aggregate(
        with_closed_by(materialize(window_arrivals), windowing),
        "slowest_before",
        F.max,
        col("slowest"),
        floor_div("window_start", windowing.size_ms),
        position_bits=span_bits(windowing.size_ms),
    ).select(
        "window_start",
        col("closed_by").alias("closed_by_any"),
        greatest("slowest", "slowest_before", lit(max_first_arrival)).alias(
            "closed_by_all"
        ),
    )

    windowed_orders = orders.select(
        "partition_no", "arrival_no", window_start(windowing)
    )
    windowed_orders = join_lookup(
        windowed_orders, materialize(global_closers), ["window_start"]
    )
    return (
        join_lookup(
            windowed_orders,
            partition_closers.drop("first_arrival"),
            ["partition_no", "window_start"],
        )
        .groupBy("partition_no")
        .agg(
            order_count(),
            count_if(arrives_after("closed_by_any")).alias("late_any"),
            count_if(arrives_after("closed_by")).alias("late_own"),
            count_if(arrives_after("closed_by_all")).alias("late_all"),
        )
    )


def _explode_literals(values: Sequence[int]) -> Column:
    return explode(lit(list(values)))


def _explode_window_sizes(df: DataFrame, window_seconds: Sequence[int]) -> DataFrame:
    """Repeat each row for every size in ``window_seconds`` and add its ``window_end``."""
    size_ms = col("window_seconds").cast("long") * SECOND_MS
    event_ms = col("event_ms")
    window_end = event_ms - pmod(event_ms, size_ms) + size_ms
    return df.withColumn(
        "window_seconds", _explode_literals(window_seconds)
    ).withColumn("window_end", window_end)


def _closers_by_delay(
    orders: DataFrame, window_seconds: Sequence[int], delay_seconds: Sequence[int]
) -> DataFrame:
    """Return the ``arrival_no`` that closes each window of each size, with one column per delay.

    Event times are rounded down to the last second at which any window could close. The first
    arrival for each such second is unioned into one timeline with the window deadlines, each
    sorted just before its second. A window is closed by the minimum arrival after its deadline.
    """
    half_second_ms = SECOND_MS // 2
    step_ms = math.gcd(*window_seconds) * SECOND_MS
    offsets = sorted({delay * SECOND_MS % step_ms for delay in delay_seconds})
    boundaries = [
        floor_to(col("event_ms") - offset, step_ms) + offset for offset in offsets
    ]
    latest_boundary = greatest(floor_to("event_ms", step_ms), *boundaries).alias(
        "event_ms"
    )
    first_arrivals = materialize(
        orders.groupBy(latest_boundary).agg(F.min("arrival_no").alias("first_arrival"))
    )
    deadlines = (
        _explode_window_sizes(first_arrivals, window_seconds)
        .select(*_SIZED_WINDOW_KEY)
        .distinct()
        .withColumn("delay", _explode_literals(delay_seconds))
        .withColumn(
            "event_ms", col("window_end") + col("delay") * SECOND_MS - half_second_ms
        )
    )
    timeline = with_prefix_aggregate(
        first_arrivals.unionByName(deadlines, allowMissingColumns=True),
        "closed_by",
        F.min,
        col("first_arrival"),
        -floor_div("event_ms", half_second_ms),
        position_bits=span_bits(half_second_ms),
    )
    closer_columns = (
        F.min(when(col("delay") == delay, col("closed_by"))).alias(f"closed_by_{delay}")
        for delay in delay_seconds
    )
    return (
        timeline.filter(col("delay").isNotNull())
        .groupBy(*_SIZED_WINDOW_KEY)
        .agg(*closer_columns)
    )


def sweep_watermark_delays(
    orders: DataFrame,
    window_seconds: Sequence[int] = (60, 300, 3600),
    delay_seconds: Sequence[int] = (0, 1, 5, 30, 60, 300, 3600),
) -> DataFrame:
    """Measure the late data that each combination of window size and watermark delay would drop.

    ``affected_totals`` counts the totals that would be wrong or missing. Two scans of the orders
    cover all combinations. Lateness is evaluated without shuffling the orders, using a lookup
    table of closing arrivals that grows only with the time span.
    """
    closers = materialize(_closers_by_delay(orders, window_seconds, delay_seconds))

    def aggregate_late_loss(delay: int) -> Column:
        is_late = arrives_after(f"closed_by_{delay}")
        return struct(
            lit(delay).alias("delay_seconds"),
            count_if(is_late).alias("late_orders"),
            sum_where(is_late, col("amount")).alias("late_amount"),
        )

    late_losses = (
        join_lookup(
            _explode_window_sizes(orders, window_seconds), closers, _SIZED_WINDOW_KEY
        )
        .filter(arrives_after(f"closed_by_{min(delay_seconds)}"))
        .groupBy("country", *_SIZED_WINDOW_KEY)
        .agg(array(*map(aggregate_late_loss, delay_seconds)).alias("losses"))
        .select("window_seconds", inline("losses"))
    )
    parameter_grid = (
        orders.sparkSession.range(1, numPartitions=1)
        .select(_explode_literals(window_seconds).alias("window_seconds"))
        .withColumn("delay_seconds", _explode_literals(delay_seconds))
        .withColumns({"late_orders": lit(0), "late_amount": lit(0.0)})
    )
    return (
        late_losses.unionByName(parameter_grid)
        .groupBy("window_seconds", "delay_seconds")
        .agg(
            *_sum_columns("late_orders", "late_amount"),
            count_if(col("late_orders") > 0).alias("affected_totals"),
        )
    )


def compare_event_and_arrival_totals(
    orders: DataFrame, windowing: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Compare event-time and arrival-time window totals and count orders whose windows differ."""
    event_window = col("by_event")
    arrival_window = col("by_arrival")
    windowed_orders = orders.select(
        "country",
        "amount",
        floor_to("event_ms", windowing.size_ms).alias("by_event"),
        floor_to(unix_millis("ingest_time"), windowing.size_ms).alias("by_arrival"),
    )
    both_windows = array(event_window, arrival_window)
    windows = when(event_window == arrival_window, array(event_window)).otherwise(
        both_windows
    )
    is_event_window = col("window_start") == event_window
    is_arrival_window = col("window_start") == arrival_window
    return (
        windowed_orders.withColumn("window_start", explode(windows))
        .groupBy("country", "window_start")
        .agg(
            sum_where(is_event_window, col("amount")).alias("event_total"),
            sum_where(is_arrival_window, col("amount")).alias("arrival_total"),
            count_if(~is_arrival_window).alias("moved_out"),
            count_if(~is_event_window).alias("moved_in"),
        )
    )
