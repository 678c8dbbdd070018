"""Serialize typed orders and window totals to JSON payloads for the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    rtrim,
    struct,
    to_json,
    when,
)

from ordertide.functions.amounts import is_finite, format_amount

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_UTC_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


def encode_orders(records: DataFrame) -> DataFrame:
    """Replace ``order_id``, ``event_time``, ``country`` and ``amount`` with a JSON ``payload``."""
    order = struct(
        "order_id",
        col("event_time").alias("timestamp"),
        "country",
        coalesce("amount", lit(0.0)).alias("amount"),
    )
    encoded = records.withColumn(
        "payload", to_json(order, _KEEP_NULLS_OPTIONS | _UTC_TIMESTAMP_OPTIONS)
    )
    return encoded.drop("order_id", "event_time", "country", "amount")


def encode_aggregates(totals: DataFrame) -> DataFrame:
    """Replace the four columns of a window total with a JSON ``payload``.

    The format is ``{"country":"FR","windowStart":1000,"windowEnd":2000,"totalAmount":123.45}``.
    JSON numbers can't represent NaN or infinity, so these are written as strings.
    """
    window = struct(
        "country",
        col("window_start").alias("windowStart"),
        col("window_end").alias("windowEnd"),
    )
    total = col("total_amount")
    quote = when(is_finite(total), "").otherwise('"')
    payload = concat(
        rtrim(to_json(window, _KEEP_NULLS_OPTIONS), lit("}")),
        lit(',"totalAmount":'),
        quote,
        format_amount(total),
        quote,
        lit("}"),
    )
    encoded = totals.withColumn("payload", payload)
    return encoded.drop("country", "window_start", "window_end", "total_amount")
