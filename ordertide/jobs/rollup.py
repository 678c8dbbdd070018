"""Roll up published minute totals into hourly and daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordertide.functions.amounts import finite_or_zero, is_finite
from ordertide.functions.times import DAY_MS, HOUR_MS, floor_to, utc_date
from ordertide.operators.published import get_latest_totals
from ordertide.sources.tables import DailyTable, sum_by_key


def _store(periods: DataFrame, grain: str, grain_ms: int, output_dir: str) -> DataFrame:
    truncated = periods.withColumn("period_start", floor_to("period_start", grain_ms))
    totals = sum_by_key(["country", "period_start"])(truncated)
    table = DailyTable(periods.sparkSession, f"{output_dir}/{grain}")
    table.replace_days(totals.withColumn("event_date", utc_date("period_start")))
    return table.read().drop("event_date")


def roll_up(emissions: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``hour`` and ``day`` tables under ``output_dir`` and return their union.

    The ``grain`` column identifies the source table. Windows are deduplicated to their latest
    published total. NaN and infinite totals are excluded from the sums and counted in
    ``bad_windows``. Daily totals are aggregated from the hourly totals.
    """
    total = col("total_amount")
    windows = get_latest_totals(emissions).select(
        "country",
        col("window_start").alias("period_start"),
        lit(1).alias("windows"),
        (~is_finite(total)).cast("int").alias("bad_windows"),
        finite_or_zero(total).alias("total_amount"),
    )
    hourly_totals = _store(windows, "hour", HOUR_MS, output_dir)
    daily_totals = _store(hourly_totals, "day", DAY_MS, output_dir)
    return hourly_totals.select(lit("hour").alias("grain"), "*").unionByName(
        daily_totals.select(lit("day").alias("grain"), "*")
    )
