"""Rankings, running totals and anomaly detection for archived orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators.totals import as_orders
from ordertide.plans import sql_views as sql
from ordertide.reports import trends
from ordertide.sources.archive import Archive


def _read_orders(spark: SparkSession, archive: str) -> DataFrame:
    return as_orders(Archive(spark, archive).read("order_records"), finite=True)


def top_countries_by_hour(spark: SparkSession, archive: str) -> DataFrame:
    """Return the five countries with the highest totals in each hour."""
    return trends.rank_top_countries(_read_orders(spark, archive))


TOP_COUNTRIES_BY_HOUR_SQL = f"""
WITH {sql.HOURLY_CTE}
SELECT hour_start,
       row_number() OVER (
           PARTITION BY hour_start ORDER BY round(total_amount, 4) DESC, country
       )::INT AS place,
       country, total_amount, sum(total_amount) OVER (PARTITION BY hour_start) AS hour_total
FROM hourly QUALIFY place <= 5
"""


def running_daily_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each country's day-to-date total with the same time on the previous day."""
    return trends.day_to_date_totals(_read_orders(spark, archive))


RUNNING_DAILY_TOTALS_SQL = f"""
WITH {sql.ORDERS_CTE},
minutes AS (
    SELECT country, window_start, {sql.floor_to("window_start", 86400000)} AS day_start,
           sum(finite_amount) AS total_amount
    FROM archived GROUP BY ALL
),
running AS (
    SELECT *, sum(total_amount) OVER (PARTITION BY country, day_start ORDER BY window_start)
                  AS day_so_far
    FROM minutes
)
SELECT today.country, today.window_start, today.total_amount, today.day_so_far,
       coalesce(earlier.day_so_far, 0) AS previous_day_so_far
FROM running AS today ASOF LEFT JOIN running AS earlier
  ON today.country = earlier.country AND today.day_start - 86400000 = earlier.day_start
 AND today.window_start - 86400000 >= earlier.window_start
"""


def silent_spells(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps of an hour or more in which a country had no orders."""
    return trends.find_activity_gaps(_read_orders(spark, archive))


SILENT_SPELLS_SQL = f"""
WITH {sql.ORDERS_CTE},
active AS (
    SELECT DISTINCT country, window_start, dense_rank() OVER (ORDER BY window_start) AS busy_no
    FROM archived
),
spells AS (
    SELECT country, lag(window_start) OVER timeline + 60000 AS spell_start,
           window_start AS spell_end, (spell_end - spell_start) // 60000 AS silent_minutes,
           busy_no - 1 - lag(busy_no) OVER timeline AS busy_minutes
    FROM active WINDOW timeline AS (PARTITION BY country ORDER BY window_start)
)
SELECT * FROM spells WHERE silent_minutes >= 60
"""


def smoothed_hourly_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return each country's hourly totals with their exponential moving average."""
    return trends.smooth_hourly_totals(_read_orders(spark, archive))


SMOOTHED_HOURLY_TOTALS_SQL = f"""
WITH {sql.HOURLY_CTE},
histories AS (
    SELECT *, list({{'start': hour_start, 'total': total_amount}})
                  OVER (PARTITION BY country ORDER BY hour_start) AS history
    FROM hourly
)
SELECT country, hour_start, total_amount,
       list_reduce(history, lambda level, next: {{
           'start': next.start,
           'total': 0.2 * next.total + level.total * pow(0.8, (next.start - level.start) // 3600000)
       }}).total AS smoothed
FROM histories
"""


def unusual_hourly_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Find hourly totals that are outliers for their country and hour of day."""
    return trends.detect_hourly_anomalies(_read_orders(spark, archive))


UNUSUAL_HOURLY_TOTALS_SQL = f"""
WITH {sql.HOURLY_CTE},
centred AS (
    SELECT *, median(total_amount) OVER (PARTITION BY country, hour_of_day) AS usual_total
    FROM (SELECT *, hour_start - {sql.floor_to("hour_start", 86400000)} AS hour_of_day FROM hourly)
),
measured AS (
    SELECT *, median(abs(total_amount - usual_total)) OVER same_hour AS spread,
           count(*) OVER same_hour AS days
    FROM centred WINDOW same_hour AS (PARTITION BY country, hour_of_day)
)
SELECT country, hour_start, total_amount, usual_total,
       (total_amount - usual_total) / (1.4826 * spread) AS score
FROM measured WHERE days >= 7 AND spread >= 0.0001 AND abs(score) > 3.5
"""
