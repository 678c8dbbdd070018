"""Deduplicate and reconcile published totals.

*Emissions* are window totals with an ``emit_no``, their publish sequence number. A restart without
a checkpoint republishes windows, and stored rows may be duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, when

from ordertide.functions.amounts import totals_match
from ordertide.schemas import WINDOW_KEY

WINDOW_JOIN_KEYS = ["country", "window_start"]


def deduplicate_emissions(emissions: DataFrame) -> DataFrame:
    """Drop duplicate emissions. Including the total in the key would normalize -0.0 to 0.0."""
    return emissions.dropDuplicates(["emit_no", *WINDOW_KEY])


def get_latest_totals(emissions: DataFrame) -> DataFrame:
    """Return the latest published ``total_amount`` for each country and window."""
    return (
        emissions.filter(col("country").isNotNull())
        .groupBy(*WINDOW_JOIN_KEYS)
        .agg(max_by("total_amount", "emit_no").alias("total_amount"))
    )


def compare_totals(recomputed: DataFrame, published: DataFrame) -> DataFrame:
    """Reconcile ``recomputed`` and ``published`` totals, each with one row per country and window.

    The ``outcome`` is ``matching``, ``differing``, ``unpublished`` (only recomputed) or
    ``unbacked`` (only published).
    """
    recomputed_total = col("recomputed")
    published_total = col("published")
    outcome = (
        when(published_total.isNull(), "unpublished")
        .when(recomputed_total.isNull(), "unbacked")
        .when(totals_match(recomputed_total, published_total), "matching")
        .otherwise("differing")
    )
    left = recomputed.select(*WINDOW_JOIN_KEYS, col("total_amount").alias("recomputed"))
    right = published.select(*WINDOW_JOIN_KEYS, col("total_amount").alias("published"))
    return left.join(right, WINDOW_JOIN_KEYS, "full").withColumn("outcome", outcome)
