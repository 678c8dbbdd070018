"""Totals computed in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertide.config import DAY_WINDOWS, Windowing
from ordertide.functions.times import utc_date
from ordertide.jobs.backfill import backfill_totals
from ordertide.jobs.corrections import StoredTotals
from ordertide.jobs.rollup import roll_up
from ordertide.operators.totals import (
    as_orders,
    cent_totals,
    split_closed_and_open_totals,
    window_totals_with_lookup,
    window_totals,
)
from ordertide.plans import sql_views as sql
from ordertide.sources.archive import Archive
from ordertide.sources.topics import ParquetFolder
from ordertide.workspace import create_scratch_folder


def minute_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Sum archived order amounts per country and minute of event time."""
    return window_totals(as_orders(Archive(spark, archive).read("order_records")))


MINUTE_TOTALS_SQL = f"""
WITH {sql.ORDERS_CTE}
SELECT country, window_start, window_start + 60000 AS window_end, sum(amount) AS total_amount
FROM archived GROUP BY ALL
"""


def daily_totals_decimal(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily totals per country as decimals exact to the cent, for accounting."""
    totals = cent_totals(
        as_orders(Archive(spark, archive).read("order_records")), DAY_WINDOWS
    )
    event_date = utc_date("window_start").alias("event_date")
    return totals.select(
        "country", event_date, "total_amount", "summed_orders", "skipped_orders"
    )


DAILY_TOTALS_DECIMAL_SQL = f"""
WITH {sql.ORDERS_CTE},
exact AS (
    SELECT country, {sql.utc_date("event_ms")} AS event_date,
           CASE WHEN abs(amount) < 1e15
                THEN round(amount::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(38, 2) END AS cents
    FROM archived
)
SELECT country, event_date, coalesce(sum(cents), 0)::DECIMAL(38, 2) AS total_amount,
       count(cents) AS summed_orders, count(*) - count(cents) AS skipped_orders
FROM exact GROUP BY ALL
"""


def event_type_minute_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Compute closed minute totals for ``events`` by mapping its key, time and value columns."""
    events = Archive(spark, archive).read("events")
    orders = as_orders(events, key="event_type", time="ts", value="value")
    closed_totals, _ = split_closed_and_open_totals(
        orders, windowing=Windowing(size_ms=60_000, delay_ms=5_000)
    )
    return closed_totals.withColumnRenamed("country", "event_type")


EVENT_TYPE_MINUTE_TOTALS_SQL = f"""
WITH timed AS (
    SELECT event_type, coalesce(value, 0) AS amount, {sql.millis("ts")} AS event_ms,
           {sql.floor_to("event_ms", 60000)} AS window_start
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL
)
SELECT event_type, window_start, window_start + 60000 AS window_end, sum(amount) AS total_amount
FROM timed WHERE window_start + 65000 <= (SELECT max(event_ms) FROM timed) GROUP BY ALL
"""


def nation_daily_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily totals of warehouse orders by customer country."""
    tables = Archive(spark, archive)
    orders = as_orders(
        tables.read("orders"), "o_custkey", "o_orderdate", "o_totalprice"
    )
    country_lookup = (
        tables.read("customer")
        .join(tables.read("nation"), col("c_nationkey") == col("n_nationkey"))
        .select(col("c_custkey").alias("key"), col("n_name").alias("country"))
    )
    return window_totals_with_lookup(orders, country_lookup, DAY_WINDOWS)


NATION_DAILY_TOTALS_SQL = f"""
WITH placed AS (
    SELECT n_name AS country, coalesce(o_totalprice, 0) AS amount,
           {sql.floor_to(sql.millis("o_orderdate"), 86400000)} AS window_start
    FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    WHERE o_orderdate IS NOT NULL
)
SELECT country, window_start, window_start + 86400000 AS window_end, sum(amount) AS total_amount
FROM placed GROUP BY ALL
"""


def order_totals_backfill(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all minute totals from the orders topic in one run, partitioned by day."""
    topic = ParquetFolder(Archive(spark, archive).path("order_messages"))
    return backfill_totals(
        spark, topic, output_dir or create_scratch_folder(spark)
    ).drop("event_date")


ORDER_TOTALS_BACKFILL_SQL = (
    f"WITH {sql.MESSAGES_CTE} {sql.valid_totals_query('messages')}"
)


def rollup_published_totals(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up published minute totals to hours and days, counting each window once."""
    emissions = Archive(spark, archive).read("aggregate_records")
    return roll_up(emissions, output_dir or create_scratch_folder(spark))


ROLLUP_PUBLISHED_TOTALS_SQL = f"""
WITH {sql.LATEST_TOTALS_CTE},
grains AS (
    SELECT *, unnest(['hour', 'day']) AS grain, unnest([3600000, 86400000]) AS span FROM published
)
SELECT grain, country, {sql.floor_to("window_start", "span")} AS period_start,
       count(*) AS windows, count(*) FILTER (NOT isfinite(total_amount)) AS bad_windows,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_amount
FROM grains GROUP BY ALL
"""


def repair_totals_merge(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert totals recomputed from archived orders and return the updated stored totals."""
    tables = Archive(spark, archive)
    stored_totals = StoredTotals(
        spark, tables.output_folder(output_dir, "aggregate_records")
    )
    stored_totals.seed(tables.read("aggregate_records"))
    return stored_totals.repair(minute_totals(spark, archive))


REPAIR_TOTALS_MERGE_SQL = f"""
WITH {sql.PAIRED_TOTALS_CTE},
decided AS (
    SELECT *, CASE WHEN stored IS NULL THEN 'insert' WHEN recomputed IS NULL THEN 'keep'
                   WHEN {sql.totals_match("recomputed", "stored")} THEN 'same' ELSE 'update' END AS action
    FROM paired
)
SELECT country, window_start,
       if(action IN ('insert', 'update'), recomputed, stored) AS total_amount, action
FROM decided
"""
