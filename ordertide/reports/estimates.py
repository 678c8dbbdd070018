"""Distinct counts, quantiles and heavy hitters computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    unix_millis,
    xxhash64,
)

from ordertide.functions.amounts import is_finite
from ordertide.functions.times import SECOND_MS, utc_date
from ordertide.operators.lateness import with_prior_max_event_time
from ordertide.operators.totals import has_valid_order_id, order_count
from ordertide.workspace import materialize


def estimate_distinct_ids(orders: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Count rows and estimate distinct order ids per country, for each UTC day and for ``all``.

    The daily HyperLogLog sketches are merged for the overall row, so the orders are read once.
    The standard error is about 1 / sqrt(2 ** sketch_bits): 0.6% by default.
    """
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("order_id"), sketch_bits)
    daily_sketches = (
        orders.filter(has_valid_order_id())
        .groupBy("country", utc_date("event_ms").alias("day"))
        .agg(count("*").alias("order_rows"), sketch.alias("sketch"))
    )
    periods = explode(array(col("day").cast("string"), lit("all")))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("country", "period")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            least(estimate, F.sum("order_rows")).alias("distinct_orders"),
        )
    )


def estimate_amount_quantiles(
    records: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 of finite amounts per country and UTC day."""
    valid_records = records.dropna(subset=["country", "event_time"]).filter(
        is_finite(col("amount"))
    )
    quantiles = percentile_approx("amount", [0.5, 0.9, 0.99], round(1 / rank_error))
    return valid_records.groupBy(
        "country", utc_date(unix_millis("event_time")).alias("event_date")
    ).agg(
        order_count(),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )


def estimate_lag_quantiles(orders: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate per-country quantiles of lag behind the stream's maximum event time so far."""
    lag = greatest(col("newest_before_ms") - col("event_ms"), lit(0))
    quantiles = percentile_approx(lag, [0.9, 0.95, 0.99], round(1 / rank_error))
    quantile_names = ("p90_ms", "p95_ms", "p99_ms")
    return (
        with_prior_max_event_time(orders)
        .groupBy("country")
        .agg(
            order_count(),
            count_if(lag > 5 * SECOND_MS).alias("over_5s"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(quantile_names)
            ),
        )
    )


def find_frequent_ids(records: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return exact counts for order ids that occur in at least 1 / ``inverse_support`` of rows.

    Counting every id would shuffle them all, so the first pass counts hash buckets instead. A
    frequent id makes its bucket frequent, and at most ``inverse_support`` buckets can be frequent,
    so the second pass only counts the ids in those few buckets.
    """
    records_with_id = records.filter(col("order_id").isNotNull())
    bucket = pmod(xxhash64("order_id"), lit(32 * inverse_support))
    bucket_counts = materialize(records_with_id.groupBy(bucket.alias("bucket")).count())
    total_rows = bucket_counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = col("count") * inverse_support >= total_rows
    frequent_buckets = [
        row.bucket for row in bucket_counts.filter(is_frequent).collect()
    ]
    return (
        records_with_id.filter(bucket.isin(frequent_buckets))
        .groupBy("order_id")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "estimated_rows")
    )
