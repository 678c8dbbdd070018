"""Iterative sigma clipping to estimate the typical range of order amounts per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    when,
)

from ordertide.functions.amounts import TOLERANCE, is_finite
from ordertide.operators.lookup import fits_broadcast, salted_join
from ordertide.workspace import materialize, materialize_parquet

_STATE_COLUMNS = ("country", "orders", "rounds", "pivot")

# Offsets are scaled down to about this magnitude so that their squares can't overflow.
_MAX_OFFSET = 1e100


def _half_range(low: Column, high: Column) -> Column:
    return high / 2 - low / 2


def _moments() -> list[Column]:
    """Build aggregate expressions for the amounts within a country's bounds.

    Moments are centered on the mode (``pivot``) to avoid catastrophic cancellation in the
    variance. They are in units of ``scale``, which is 1 for any realistic amount.
    """
    amount, count = col("amount"), col("count")
    offset = amount / col("scale") - col("pivot") / col("scale")
    return [
        F.sum(count).alias("kept_orders"),
        (F.sum(count * offset) / F.sum(count)).alias("shift"),
        (F.sum(count * offset * offset) / F.sum(count)).alias("square"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        max_by(amount, count).alias("commonest"),
    ]


def _next_clip_bounds(sigma: float, max_iterations: int) -> dict[str, Column]:
    """Derive the next bounds from ``_moments``. A stale pivot or scale updates without clipping."""
    min_amount = col("min_amount")
    max_amount = col("max_amount")
    pivot = col("pivot")
    shift = col("shift")
    scale = col("scale")
    mean = (pivot / scale + shift) * scale
    stddev = sqrt(greatest(col("square") - shift * shift, lit(0.0))) * scale
    threshold = sigma * stddev + TOLERANCE
    is_scale_valid = (scale == 1) | (_half_range(min_amount, max_amount) >= scale)
    is_well_conditioned = pivot.between(min_amount, max_amount) & is_scale_valid
    max_deviation = greatest(mean - min_amount, max_amount - mean)
    should_clip = (
        is_well_conditioned
        & (col("rounds") < max_iterations)
        & (max_deviation > threshold)
    )
    return {
        "mean_amount": mean,
        "low": when(should_clip, greatest(min_amount, mean - threshold)).otherwise(
            min_amount
        ),
        "high": when(should_clip, least(max_amount, mean + threshold)).otherwise(
            max_amount
        ),
        "pivot": col("commonest"),
        "rounds": col("rounds") + should_clip.cast("int"),
        "settled": is_well_conditioned & ~should_clip,
    }


def sigma_clip_amounts(
    records: DataFrame, sigma: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Iteratively remove amounts over ``sigma`` standard deviations from their country's mean.

    Each country is clipped at most ``max_iterations`` times. Orders are scanned once to build a
    histogram by country and amount. The inliers always form a contiguous range, so each iteration
    is a single aggregation of the histogram, filtered to each country's bounds.
    """
    valid_records = records.filter(
        col("country").isNotNull() & is_finite(col("amount"))
    )
    histogram = materialize_parquet(valid_records.groupBy("country", "amount").count())
    bounds = materialize(
        histogram.groupBy("country")
        .agg(
            F.sum("count").alias("orders"),
            max_by("amount", "count").alias("pivot"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
        )
        .withColumn("rounds", lit(0))
    )
    # The set of active countries only shrinks, so one size check covers every iteration.
    can_broadcast = fits_broadcast(bounds)
    in_range = col("amount").between(col("low"), col("high"))
    scale = greatest(_half_range(col("low"), col("high")) / _MAX_OFFSET, lit(1.0))
    moments = _moments()
    next_bounds = _next_clip_bounds(sigma, max_iterations)

    history = None
    while history is None or not bounds.isEmpty():
        if can_broadcast:
            joined = histogram.join(broadcast(bounds), "country")
        else:
            joined = salted_join(
                histogram, bounds, ["country"], "inner", spread_by=["amount"]
            )
        inliers = joined.filter(in_range).withColumn("scale", scale)
        stats = inliers.groupBy(*_STATE_COLUMNS, "scale").agg(*moments)
        state = materialize(stats.withColumns(next_bounds))
        history = state if history is None else history.unionByName(state)
        bounds = state.filter(~col("settled")).select(*_STATE_COLUMNS, "low", "high")

    return history.filter("settled").select(
        "country",
        "rounds",
        "kept_orders",
        (col("orders") - col("kept_orders")).alias("removed_orders"),
        "mean_amount",
        "min_amount",
        "max_amount",
    )
