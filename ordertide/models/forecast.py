"""Day-ahead forecast of hourly totals per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    median,
    sequence,
    size,
    try_divide,
    unix_millis,
    weekday,
    when,
)

from ordertide.functions.times import DAY_MS, HOUR_MS, floor_div, utc_hour
from ordertide.operators.totals import hourly_totals
from ordertide.workspace import materialize

MAX_CHANGE = 0.45


def _is_weekend(day: Column) -> Column:
    return weekday(date_from_unix_date(day.cast("int"))) >= 5


def _trimmed_sum(values: Column, day_count: int) -> Column:
    """Sum daily values, excluding the minimum and maximum. Missing days count as 0."""
    padded = array_sort(
        concat(values, array_repeat(lit(0.0), day_count - size(values)))
    )
    trimmed = F.slice(padded, 2, day_count - 2) if day_count > 2 else padded
    return aggregate(trimmed, lit(0.0), lambda total, value: total + value)


def forecast_day(
    history: DataFrame, day: int, max_change: float | None = MAX_CHANGE
) -> DataFrame:
    """Return ``forecast_total`` for every country in ``history`` and every hour of ``day``.

    ``history`` holds earlier hourly totals, and ``day`` is in UTC days since the epoch. The daily
    total is the median over days of the same type (weekday or weekend). It is allocated by each
    country and hour's typical share of a day. The highest and lowest shares are trimmed, so spikes,
    outages and outlier orders don't skew the forecast.

    Args:
        max_change: maximum relative change from the previous day's total, so that the forecast
            tracks a level shift sooner than the median would. None disables the limit.
    """
    total = col("total_amount")
    hourly = history.withColumns(
        {"day": floor_div("hour_start", DAY_MS), "hour": utc_hour("hour_start")}
    )
    daily = hourly.groupBy("day").agg(
        F.sum(F.abs(total)).alias("volume"), F.sum(total).alias("net")
    )
    same_day_type_net = when(
        _is_weekend(col("day")) == _is_weekend(lit(day)), col("net")
    )
    day_count, expected_total, previous_total = daily.agg(
        count("*"),
        coalesce(median(same_day_type_net), median("net"), lit(0.0)),
        coalesce(F.sum(when(col("day") == day - 1, col("net"))), lit(0.0)),
    ).first()
    if max_change is not None:
        max_delta = max_change * abs(previous_total)
        expected_total = min(
            max(expected_total, previous_total - max_delta), previous_total + max_delta
        )

    shares = hourly.join(daily, "day").select(
        "country", "hour", try_divide(total, "volume").alias("share")
    )
    all_hours = explode(sequence(lit(0), lit(23)))
    grid = history.select("country").distinct().withColumn("hour", all_hours)
    # Keep weights above zero to fall back to a uniform distribution if all trimmed sums are 0.
    weight = greatest(_trimmed_sum(collect_list("share"), day_count), lit(1e-12))
    weights = materialize(
        shares.unionByName(grid, allowMissingColumns=True)
        .groupBy("country", "hour")
        .agg(weight.alias("weight"))
    )
    forecast = col("weight") * (
        expected_total / (weights.agg(F.sum("weight")).first()[0] or 1.0)
    )
    hour_start = day * DAY_MS + col("hour").cast("long") * HOUR_MS
    return weights.select(
        "country", hour_start.alias("hour_start"), forecast.alias("forecast_total")
    )


def backtest_last_full_day(
    orders: DataFrame, max_change: float | None = MAX_CHANGE
) -> DataFrame:
    """Forecast the last fully ingested day from earlier days and join it with the actual totals.

    History starts on the first ingestion day; earlier event times are late data or come from
    unset clocks.
    """
    arrival_day = floor_div(unix_millis("ingest_time"), DAY_MS)
    hourly = materialize(
        hourly_totals(
            orders, F.min(arrival_day).alias("first"), F.max(arrival_day).alias("last")
        )
    )
    first_day, last_day = (
        day or 0 for day in hourly.agg(F.min("first"), F.max("last")).first()
    )
    test_day = last_day - 1
    day = floor_div("hour_start", DAY_MS)

    history = hourly.filter(day.between(first_day, test_day - 1))
    forecasts = forecast_day(history, test_day, max_change)
    return forecasts.join(
        hourly.filter(day == test_day), ["country", "hour_start"], "left"
    ).select(
        "country",
        "hour_start",
        coalesce("total_amount", lit(0.0)).alias("actual_total"),
        "forecast_total",
    )
