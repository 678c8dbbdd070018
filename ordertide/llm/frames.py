"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 sequences replaced, since Python cannot decode them."""
    return make_valid_utf8(text_or_empty()).alias("text")


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct so ``columns`` can be added without name collisions."""
    return docs.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def first_packed_row_per_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Return the first packed row per key, breaking ties on all fields except ``text``.

    Safe for hot keys: Spark reduces each key to one row per task before the shuffle.
    """
    tiebreaker = col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*order_by, tiebreaker)
    )
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value strictly between 0 and 1, stable across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample about ``limit`` rows, never more. Inputs within the limit are returned unchanged.

    Rows are selected by the hash of ``keys``. They are filtered before sorting, so the sort
    processes about ``limit`` rows in total rather than that many per task.
    """
    row_count = df.count()
    if row_count <= limit:
        return df
    sample_key = uniform(*keys)
    return (
        df.filter(sample_key < 1.1 * limit / row_count).orderBy(sample_key).limit(limit)
    )
