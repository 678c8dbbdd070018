"""Processing outcomes of order messages and the impact of alternative settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_millis, when

from ordertide.config import (
    GUARDED,
    MINUTE_WINDOWS,
    TIME_FORMATS,
    OrderRules,
    Windowing,
)
from ordertide.functions.amounts import finite_or_zero
from ordertide.functions.times import HOUR_MS, floor_to, parse_time
from ordertide.operators.decode import decode_orders
from ordertide.operators.lateness import mark_late
from ordertide.operators.screen import validate_orders
from ordertide.operators.totals import order_count
from ordertide.workspace import materialize_parquet


def count_hourly_outcomes(
    messages: DataFrame,
    rules: OrderRules = GUARDED,
    windowing: Windowing = MINUTE_WINDOWS,
) -> DataFrame:
    """Count messages and sum their amounts by arrival hour and ``outcome``.

    Each message has one outcome in the exact totals job: ``published``, ``open`` (its window has
    not closed), ``late``, or its quarantine reason. The rows therefore reconcile with the topic
    and explain what the published totals omit. Unparseable or non-finite amounts count as 0.
    """
    reason = col("reason")
    hour_start = floor_to(unix_millis("ingest_time"), HOUR_MS).alias("hour_start")
    amount = finite_or_zero(col("amount")).alias("amount")
    parsed_orders = materialize_parquet(
        validate_orders(messages, rules).select(
            "arrival_no", "event_ms", hour_start, amount, reason
        )
    )
    valid_orders = mark_late(parsed_orders.filter(reason.isNull()), windowing)
    outcome = (
        when(reason.isNotNull(), reason)
        .when(col("late"), "late")
        .when(col("closed_by").isNull(), "open")
        .otherwise("published")
    )
    return (
        valid_orders.unionByName(
            parsed_orders.filter(reason.isNotNull()), allowMissingColumns=True
        )
        .groupBy("hour_start", outcome.alias("outcome"))
        .agg(count("*").alias("messages"), F.sum("amount").alias("total_amount"))
    )


def classify_time_formats(messages: DataFrame) -> DataFrame:
    """Count each country's orders by the strictest ``time_format`` that parses their timestamp.

    The format is ``none`` if nothing matches. A job configured with one format treats timestamps
    that need a more lenient one as invalid, so this shows which countries a setting affects.
    """
    timestamp_text = col("timestamp_text")
    format_matches = (
        when(parse_time(timestamp_text, name).isNotNull(), name)
        for name in TIME_FORMATS
    )
    return (
        decode_orders(messages)
        .filter(~col("malformed") & col("country").isNotNull())
        .groupBy("country", coalesce(*format_matches, lit("none")).alias("time_format"))
        .agg(order_count(), F.min("arrival_no").alias("first_arrival_no"))
    )
