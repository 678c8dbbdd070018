"""Approximate statistics and models for the archived orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.models.clipping import sigma_clip_amounts
from ordertide.models.clusters import cluster_daily_profiles
from ordertide.models.delay_risk import score_holdout_risk
from ordertide.models.forecast import backtest_last_full_day
from ordertide.operators.totals import as_orders
from ordertide.reports import estimates
from ordertide.sources.archive import Archive


def _read_records(spark: SparkSession, archive: str) -> DataFrame:
    return Archive(spark, archive).read("order_records")


def approx_distinct_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Return approximate distinct order ID counts and row counts per country, daily and overall."""
    return estimates.estimate_distinct_ids(as_orders(_read_records(spark, archive)))


def approx_amount_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate order amount quantiles per country and day."""
    return estimates.estimate_amount_quantiles(_read_records(spark, archive))


def approx_delay_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate per-country quantiles of order lag behind the maximum event time."""
    return estimates.estimate_lag_quantiles(as_orders(_read_records(spark, archive)))


def frequent_order_ids(spark: SparkSession, archive: str) -> DataFrame:
    """Find order IDs that account for at least 0.1% of the stream."""
    return estimates.find_frequent_ids(_read_records(spark, archive))


FREQUENT_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS estimated_rows FROM order_records WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) * 1000 >= (SELECT count(order_id) FROM order_records)
"""


def clipped_amount_stats(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each country's typical amount range after iteratively sigma-clipping outliers."""
    return sigma_clip_amounts(_read_records(spark, archive))


def forecast_hourly_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Backtest a day-ahead forecast of hourly totals on the last full day."""
    return backtest_last_full_day(as_orders(_read_records(spark, archive), finite=True))


def cluster_countries(spark: SparkSession, archive: str) -> DataFrame:
    """Group countries into four clusters by their daily order profile."""
    return cluster_daily_profiles(as_orders(_read_records(spark, archive)))


def delay_risk_model(spark: SparkSession, archive: str) -> DataFrame:
    """Predict the risk of an arrival delay over 5 seconds for the last three days of orders."""
    return score_holdout_risk(as_orders(_read_records(spark, archive)))
