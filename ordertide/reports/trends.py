"""Revenue trends over time.

Each report first aggregates orders by country and minute or hour, so window partition sizes are
bounded by the time range, regardless of a country's order volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    median,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
)

from ordertide.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_div,
    floor_to,
    utc_hour,
)
from ordertide.operators.scan import span_bits, with_prefix_aggregate
from ordertide.operators.totals import hourly_totals, window_totals
from ordertide.workspace import materialize

# Scales the median absolute deviation (MAD) to the standard deviation for normal data.
_MAD_TO_DEVIATION = 1.4826


def rank_top_countries(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` countries by total for each hour, with the hour's overall total.

    Totals are compared to four decimals so that floating-point summation order cannot break ties.
    """
    country_totals = hourly_totals(orders)
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.round("total_amount", 4).desc(), "country"
    )
    top_countries = country_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    overall_totals = country_totals.groupBy("hour_start").agg(
        F.sum("total_amount").alias("hour_total")
    )
    return top_countries.join(overall_totals, "hour_start", "full").select(
        "hour_start", "place", "country", "total_amount", "hour_total"
    )


def day_to_date_totals(orders: DataFrame) -> DataFrame:
    """Return minute totals with day-to-date sums as of that time on the same and previous day.

    Each minute total is also copied one day forward, so one window computes both without a join.
    """
    window_start = col("window_start")
    total = col("total_amount")

    def build_entry(
        start: Column, current_total: Column, previous_day_total: Column
    ) -> Column:
        return struct(
            start.alias("window_start"),
            current_total.alias("total_amount"),
            previous_day_total.alias("yesterday"),
        )

    entries = array(
        build_entry(window_start, total, lit(0.0)),
        build_entry(window_start + DAY_MS, lit(None), total),
    )
    running_window = Window.partitionBy(
        "country", floor_to(window_start, DAY_MS)
    ).orderBy(window_start)
    return (
        window_totals(orders)
        .select("country", inline(entries))
        .select(
            "country",
            window_start,
            total,
            F.sum(total).over(running_window).alias("day_so_far"),
            F.sum("yesterday").over(running_window).alias("previous_day_so_far"),
        )
        .filter(total.isNotNull())
    )


def find_activity_gaps(orders: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Find gaps of at least ``min_minutes`` empty minutes between a country's orders.

    ``busy_minutes`` counts the minutes of a gap in which other countries had orders: close to the
    gap length for a local outage, close to 0 for a global one. It is the difference between the
    running counts at the gap's two ends, so the cost does not depend on the gap length.
    """
    minute = col("minute")
    previous_minute = col("previous")
    position_bits = span_bits(MINUTE_MS)
    active_minutes = materialize(
        orders.select(
            "country", floor_div("event_ms", MINUTE_MS).alias("minute")
        ).distinct()
    )
    gaps = with_prefix_aggregate(
        active_minutes, "previous", F.max, minute, minute, ["country"], position_bits
    ).filter(minute - previous_minute > min_minutes)
    global_active_minutes = active_minutes.select("minute").distinct()
    running_counts = materialize(
        with_prefix_aggregate(
            global_active_minutes,
            "busy_before",
            F.sum,
            lit(1),
            minute,
            position_bits=position_bits,
        ).fillna(0)
    )
    return (
        gaps.join(running_counts, "minute")
        .join(running_counts.toDF("previous", "busy_before_previous"), "previous")
        .select(
            "country",
            ((previous_minute + 1) * MINUTE_MS).alias("spell_start"),
            (minute * MINUTE_MS).alias("spell_end"),
            (minute - previous_minute - 1).alias("silent_minutes"),
            (col("busy_before") - col("busy_before_previous") - 1).alias(
                "busy_minutes"
            ),
        )
    )


def smooth_hourly_totals(orders: DataFrame, weight: float = 0.2) -> DataFrame:
    """Return hourly totals with an exponential moving average that decays through empty hours.

    The average is a sum of totals weighted by powers of the decay, so it becomes a running sum
    once all terms are decayed to a common hour. That hour is the end of a block over which the
    decay is about 1e-100, which can still be inverted in double precision. Contributions from more
    than three blocks back are too small to affect a double.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie between 0 and 1, not {weight}")
    decay = 1 - weight
    block_hours = max(1, int(math.log(1e-100) / math.log(decay)))
    hour_index = floor_div("hour_start", HOUR_MS)
    decay_to_block_end = F.pow(
        lit(decay), block_hours - 1 - pmod(hour_index, lit(block_hours))
    )

    country_window = Window.partitionBy("country")
    is_first = row_number().over(country_window.orderBy("block", "hour_start")) == 1
    term = (
        when(is_first, 1.0).otherwise(weight) * col("total_amount") * decay_to_block_end
    )
    scaled_ema = F.sum("term").over(
        Window.partitionBy("country", "block").orderBy("hour_start")
    )
    for block_lag in (1, 2, 3):
        prior_block_sum = F.sum("term").over(
            country_window.orderBy("block").rangeBetween(-block_lag, -block_lag)
        )
        scaled_ema += coalesce(prior_block_sum, lit(0.0)) * decay ** (
            block_lag * block_hours
        )
    return (
        hourly_totals(orders)
        .withColumn("block", floor_div(hour_index, block_hours))
        .withColumn("term", term)
        .select(
            "country",
            "hour_start",
            "total_amount",
            (scaled_ema / decay_to_block_end).alias("smoothed"),
        )
    )


def detect_hourly_anomalies(
    orders: DataFrame,
    threshold: float = 3.5,
    min_days: int = 7,
    min_mad: float = 0.0001,
) -> DataFrame:
    """Find hourly totals that are outliers for their country and hour of day.

    Uses a modified z-score based on the median and MAD, which are robust to the outliers.
    """
    hour_of_day_window = Window.partitionBy("country", "hour_of_day")
    deviation = col("total_amount") - col("usual_total")
    z_score = try_divide(deviation, _MAD_TO_DEVIATION * col("spread"))
    return (
        hourly_totals(orders)
        .withColumn("hour_of_day", utc_hour("hour_start"))
        .withColumn("days", count("*").over(hour_of_day_window))
        .withColumn("usual_total", median("total_amount").over(hour_of_day_window))
        .withColumn("spread", median(F.abs(deviation)).over(hour_of_day_window))
        .filter((col("days") >= min_days) & (col("spread") >= min_mad))
        .select(
            "country",
            "hour_start",
            "total_amount",
            "usual_total",
            z_score.alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )
