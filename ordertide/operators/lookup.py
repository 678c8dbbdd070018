"""Lookup joins that broadcast small tables and fall back to a salted join for large ones."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ordertide.workspace import materialize

# Session config: the maximum size, in bytes, of a lookup table to broadcast.
BROADCAST_LIMIT_KEY = "spark.ordertide.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

_BYTES_PER_FIELD = 16

# Size salt buckets so that this many fit in a task, as several may hash to the same partition.
_SALT_BUCKETS_PER_TASK = 4


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's estimated size is within the broadcast limit. Runs a Spark job."""
    row_bytes = sum(
        (_estimate_bytes(table[f.name], f.dataType) for f in table.schema),
        _BYTES_PER_FIELD,
    )
    limit = int(
        table.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on a value's size in memory, including nested values."""
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (_estimate_bytes(value[f.name], f.dataType) for f in data_type), lit(0)
        )
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        content_bytes = aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
    else:
        return lit(_BYTES_PER_FIELD)
    return coalesce(content_bytes, lit(0)) + _BYTES_PER_FIELD


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("arrival_no",),
    fits: bool | None = None,
) -> DataFrame:
    """Join ``rows`` with a lookup table that has one row per key.

    The table should be stored or materialized, as its size is measured first unless ``fits``
    supplies an earlier ``fits_broadcast`` result. A small table is broadcast to avoid shuffling
    ``rows``. A larger one falls back to ``salted_join``.
    """
    if fits_broadcast(lookup) if fits is None else fits:
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, spread_by)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a shuffle join (inner, left or left semi), salting hot keys to avoid skew.

    Rows are counted per key. A hot key's rows are distributed across salt buckets, and its lookup
    row is replicated to each bucket. There are fewer hot keys than buckets regardless of the row
    count, which bounds the size of the hot-key broadcast. Rows with a null key never match, and
    are salted as well.

    Args:
        spread_by: columns that distinguish rows with the same key. Their hash determines the salt,
            since a random salt would send a row to a different partition on task retry.
    """
    key_counts = materialize(rows.groupBy(*on).count())
    total_rows, max_key_rows = (
        n or 0 for n in key_counts.agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = math.ceil(total_rows / (num_partitions * _SALT_BUCKETS_PER_TASK))
    if max_key_rows <= rows_per_bucket:
        return rows.join(lookup.hint("merge"), list(on), how)

    required_buckets = ceil(col("count") / rows_per_bucket).alias("_shares")
    hot_keys = broadcast(
        key_counts.filter(col("count") > rows_per_bucket).select(*on, required_buckets)
    )
    num_buckets = coalesce("_shares", lit(1))
    null_key_buckets = (
        when(isnull(key), num_partitions * _SALT_BUCKETS_PER_TASK) for key in on
    )
    salt = pmod(xxhash64(*spread_by), coalesce(*null_key_buckets, num_buckets))
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_rows = (
        rows.join(hot_keys, list(on), "left").withColumn("_share", salt).drop("_shares")
    )
    salted_lookup = (
        lookup.join(hot_keys, list(on), "left")
        .withColumn("_share", all_salts)
        .drop("_shares")
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*on, "_share"], how).drop(
        "_share"
    )
