"""Distributed prefix scan: running aggregates without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, shiftright

# A first-level block spans 2^20 positions; a higher-level one spans 2^22 blocks of the level below.
FIRST_BLOCK_BITS = 20
UPPER_BLOCK_BITS = 22

Combine = Callable[[str], Column]


def with_prefix_aggregate(
    rows: DataFrame,
    output_column: str,
    combine: Combine,
    value: Column,
    position: Column,
    keys: Sequence[str] = (),
    position_bits: int = 64,
    cheaper_rows: DataFrame | None = None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column``: ``combine(value)`` over rows with the same keys and a lower position.

    This is equivalent to a window over all preceding rows, which Spark would run in a single task
    per key. Instead, positions are split into blocks. Each block is aggregated, the results are
    scanned recursively, and each block's prefix is prepended to it as an extra row. As positions
    are unique, the block size bounds every window partition, regardless of key skew or gaps. The
    rows are read twice and shuffled once; there is no join.

    Args:
        combine: an aggregate that can merge its partial results: ``F.max``, ``F.min`` or ``F.sum``.
        position: a non-null integer, unique among the rows with the same keys.
        position_bits: the bit width of the positions. Fewer bits can save an aggregation level.
        cheaper_rows: the same keys, positions and values as ``rows``, without its expensive
            derived columns. If provided, it is used to compute the block aggregates.
        ties: tie-breaker columns for the few rows that do share a position.
    """
    scan_columns = {"_position": position.cast("long"), "_value": value}
    rows = rows.withColumns(scan_columns)
    agg_input = rows if cheaper_rows is None else cheaper_rows.withColumns(scan_columns)
    scanned = _prefix_scan(
        rows, agg_input, combine, keys, position_bits, FIRST_BLOCK_BITS, ties
    )
    return scanned.drop("_position", "_value").withColumnRenamed(
        "_before", output_column
    )


def _prefix_scan(
    rows: DataFrame,
    agg_input: DataFrame,
    combine: Combine,
    keys: Sequence[str],
    position_bits: int,
    block_bits: int,
    ties: Sequence[str] = (),
) -> DataFrame:
    def aggregate_preceding(*partition_columns: str) -> Column:
        window_spec = Window.partitionBy(*partition_columns).orderBy(
            asc_nulls_first("_position"), *ties
        )
        return combine("_value").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    if position_bits <= block_bits:
        return rows.withColumn("_before", aggregate_preceding(*keys))

    block_id = shiftright("_position", block_bits)
    block_aggs = agg_input.groupBy(*keys, block_id.alias("_position")).agg(
        combine("_value").alias("_value")
    )
    block_prefixes = _prefix_scan(
        block_aggs,
        block_aggs,
        combine,
        keys,
        position_bits - block_bits,
        UPPER_BLOCK_BITS,
    ).select(*keys, col("_position").alias("_block"), col("_before").alias("_value"))
    # With the block as the first sort key, the sort prefix resolves most comparisons on its own.
    return (
        rows.withColumn("_block", block_id)
        .unionByName(block_prefixes, allowMissingColumns=True)
        .withColumn("_before", aggregate_preceding("_block", *keys))
        .filter(col("_position").isNotNull())
        .drop("_block")
    )


def span_bits(span_ms: int) -> int:
    """Return ``position_bits`` for indexes of ``span_ms`` intervals. Timestamps cover 2^55 ms."""
    return 56 - span_ms.bit_length()
