"""Identify late orders in the archive, measure their impact and correct the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs.corrections import LateCorrections, split_by_lateness
from ordertide.operators.lateness import filter_on_time
from ordertide.operators.totals import (
    as_orders,
    split_closed_and_open_totals,
    order_count,
)
from ordertide.plans import sql_views as sql
from ordertide.reports import lateness
from ordertide.sources.archive import Archive

_JUDGED = f"{sql.ORDERS_CTE}, {sql.lateness_cte('archived')}"

_CLOSERS = f"""{_JUDGED},
advances AS (
    SELECT event_ms AS reach_ms, arrival_no AS closed_by, ingest_time AS closed_at
    FROM judged WHERE newest_before IS NULL OR event_ms > newest_before
),
with_closer AS (
    SELECT * FROM (SELECT *, window_start + 65000 AS needed_ms FROM judged)
    ASOF LEFT JOIN advances ON needed_ms <= reach_ms
)"""

_ORDER_COLUMNS = ("arrival_no", "order_id", "event_ms", "country", "amount")


def _read_orders(spark: SparkSession, archive: str, finite: bool = True) -> DataFrame:
    return as_orders(Archive(spark, archive).read("order_records"), finite=finite)


def split_late_orders(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Write on-time orders separately from those a stream would drop as late."""
    orders = _read_orders(spark, archive, finite=False).select(*_ORDER_COLUMNS)
    folder = Archive(spark, archive).output_folder(output_dir, "order_records")
    classified_orders = split_by_lateness(orders, folder, label="archive")
    return classified_orders.select(
        "arrival_no", "window_start", "window_end", "closed_until_ms", "late"
    )


SPLIT_LATE_ORDERS_SQL = f"""
WITH {_JUDGED}
SELECT arrival_no, window_start, window_start + 60000 AS window_end,
       newest_before - 5000 AS closed_until_ms, late
FROM judged
"""


def on_time_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Compute closed minute totals excluding late orders, matching the exact stream's output."""
    orders = filter_on_time(_read_orders(spark, archive, finite=False))
    closed_totals, _ = split_closed_and_open_totals(orders, order_count())
    return closed_totals


ON_TIME_TOTALS_SQL = f"""
WITH {_JUDGED}
SELECT country, window_start, window_start + 60000 AS window_end, sum(amount) AS total_amount,
       count(*) AS orders
FROM judged WHERE NOT late AND window_start + 65000 <= (SELECT max(event_ms) FROM archived)
GROUP BY ALL
"""


def window_closings(spark: SparkSession, archive: str) -> DataFrame:
    """Report the order that closed each minute window and the publish delay after window end."""
    return lateness.summarize_window_closures(_read_orders(spark, archive))


WINDOW_CLOSINGS_SQL = f"""
WITH {_CLOSERS}
SELECT window_start, closed_by,
       {sql.millis("closed_at")} - window_start - 60000 AS publish_delay_ms,
       count(*) FILTER (NOT late) AS on_time_orders, count(*) FILTER (late) AS late_orders
FROM with_closer GROUP BY ALL
"""


def late_loss_by_day(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize the count and amount of orders dropped as late, per country and day."""
    return lateness.summarize_daily_late_loss(_read_orders(spark, archive))


LATE_LOSS_BY_DAY_SQL = f"""
WITH {_JUDGED}
SELECT country, {sql.utc_date("event_ms")} AS event_date, count(*) AS orders,
       sum(finite_amount) AS total_amount, count(*) FILTER (late) AS late_orders,
       sum(if(late, finite_amount, 0)) AS late_amount,
       count(DISTINCT window_start) - count(DISTINCT window_start) FILTER (NOT late) AS lost_windows
FROM judged GROUP BY ALL
"""


def future_order_damage(spark: SparkSession, archive: str) -> DataFrame:
    """Find future-dated orders and the late drops each caused by advancing the watermark."""
    return lateness.measure_future_order_impact(_read_orders(spark, archive))


FUTURE_ORDER_DAMAGE_SQL = f"""
WITH {_CLOSERS},
blame AS (
    SELECT closed_by AS arrival_no, count(*) AS orders, sum(finite_amount) AS lost
    FROM with_closer WHERE late GROUP BY closed_by
)
SELECT arrival_no, order_id, country, epoch_us(event_time) - epoch_us(ingest_time) AS lead_us,
       coalesce(orders, 0) AS blamed_orders, coalesce(lost, 0) AS blamed_amount
FROM archived LEFT JOIN blame USING (arrival_no) WHERE lead_us > 60000000
"""


def partition_watermark_lateness(spark: SparkSession, archive: str) -> DataFrame:
    """Measure how late drops change when each topic partition has its own watermark."""
    return lateness.lateness_by_partition(_read_orders(spark, archive))


PARTITION_WATERMARK_LATENESS_SQL = f"""
WITH {sql.ORDERS_CTE},
clocks AS (
    SELECT partition_no AS other, arrival_no AS as_of,
           max(event_ms) OVER (PARTITION BY partition_no ORDER BY arrival_no) AS reach_ms
    FROM archived
),
asked AS (
    SELECT *, unnest((SELECT list(DISTINCT partition_no) FROM archived)) AS other FROM archived
),
answers AS (
    SELECT asked.*, coalesce(reach_ms >= window_start + 65000, false) AS passed
    FROM asked ASOF LEFT JOIN clocks ON asked.other = clocks.other AND arrival_no > as_of
),
verdicts AS (
    SELECT partition_no, bool_or(passed) AS by_any, bool_and(passed) AS by_all,
           bool_or(passed AND other = partition_no) AS by_own
    FROM answers GROUP BY partition_no, arrival_no
)
SELECT partition_no, count(*) AS orders, count(*) FILTER (by_any) AS late_any,
       count(*) FILTER (by_own) AS late_own, count(*) FILTER (by_all) AS late_all
FROM verdicts GROUP BY ALL
"""


def watermark_delay_sweep(spark: SparkSession, archive: str) -> DataFrame:
    """Measure late drops for each combination of three window sizes and seven watermark delays."""
    return lateness.sweep_watermark_delays(_read_orders(spark, archive))


WATERMARK_DELAY_SWEEP_SQL = f"""
WITH {_JUDGED},
settings AS (
    SELECT window_seconds, unnest([0, 1, 5, 30, 60, 300, 3600]) AS delay_seconds
    FROM (SELECT unnest([60, 300, 3600]) AS window_seconds)
),
dropped AS (
    SELECT settings.*, arrival_no, country, finite_amount,
           {sql.floor_to("event_ms", "window_seconds * 1000")} AS span_start
    FROM settings LEFT JOIN judged
      ON {sql.floor_to("event_ms", "window_seconds * 1000")}
         + (window_seconds + delay_seconds) * 1000 <= newest_before
)
SELECT window_seconds, delay_seconds, count(arrival_no) AS late_orders,
       coalesce(sum(finite_amount), 0) AS late_amount,
       count(DISTINCT (country, span_start)) FILTER (arrival_no IS NOT NULL) AS affected_totals
FROM dropped GROUP BY ALL
"""


def event_vs_arrival_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Compare minute totals aggregated by event time and by arrival time."""
    return lateness.compare_event_and_arrival_totals(_read_orders(spark, archive))


EVENT_VS_ARRIVAL_TOTALS_SQL = f"""
WITH {sql.ORDERS_CTE},
placed AS (
    SELECT *, {sql.floor_to(sql.millis("ingest_time"), 60000)} AS arrival_start FROM archived
),
by_event AS (
    SELECT country, window_start AS minute, sum(finite_amount) AS total,
           count(*) FILTER (window_start <> arrival_start) AS moved
    FROM placed GROUP BY ALL
),
by_arrival AS (
    SELECT country, arrival_start AS minute, sum(finite_amount) AS total,
           count(*) FILTER (window_start <> arrival_start) AS moved
    FROM placed GROUP BY ALL
)
SELECT country, minute AS window_start,
       coalesce(by_event.total, 0) AS event_total, coalesce(by_arrival.total, 0) AS arrival_total,
       coalesce(by_event.moved, 0) AS moved_out, coalesce(by_arrival.moved, 0) AS moved_in
FROM by_event FULL JOIN by_arrival USING (country, minute)
"""


def late_corrections_merge(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the orders dropped as late into the stored totals and return the corrections."""
    folder = Archive(spark, archive).output_folder(output_dir, "order_records")
    corrections = LateCorrections(spark, folder)
    corrections.load(
        _read_orders(spark, archive, finite=False).select(*_ORDER_COLUMNS), "archive"
    )
    return corrections.merge("archive")


LATE_CORRECTIONS_MERGE_SQL = f"""
WITH {_JUDGED}
SELECT country, window_start, if(bool_and(late), 'insert', 'update') AS action,
       sum(amount) FILTER (NOT late) AS old_total, sum(amount) AS new_total,
       count(*) FILTER (late) AS late_orders
FROM judged GROUP BY country, window_start HAVING bool_or(late)
"""
