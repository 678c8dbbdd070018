"""Two ways to have a costly value computed once per row, however often it is used."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, within one expression. It is interpreted, so keep it for rare branches."""
    return transform(array(value), use)[0]


def with_pinned_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``withColumn`` that holds whatever follows.

    The optimizer moves a filter below a projection by copying the projection's expressions into
    it, which would parse each message many times. It moves nothing below a generator.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))
