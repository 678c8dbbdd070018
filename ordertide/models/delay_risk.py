"""Estimate the probability that an order arrives late, without using event time as a feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    unix_micros,
)

from ordertide.config import MINUTE_WINDOWS
from ordertide.functions.times import HOUR_MS
from ordertide.operators.lookup import join_lookup
from ordertide.workspace import materialize

_CELL_KEYS = ["partition_no", "country", "no_amount"]

# Group effects, applied in order, as (grouping columns, prior weight). The prior weight is the
# order count at which half the mean residual is applied, so small groups have little effect.
_EFFECTS = (
    (["partition_no"], 1),
    (["country"], 150),
    (["partition_no", "country"], 500),
    (_CELL_KEYS, 1000),
)


def _is_delayed(allowed_lateness_ms: int) -> Column:
    return (
        unix_micros("ingest_time") - unix_micros("event_time")
        > allowed_lateness_ms * 1000
    )


def _fit_risk_model(cell_counts: DataFrame) -> DataFrame:
    """Add a ``risk`` estimate from each cell's ``trained`` and ``delayed`` order counts."""
    base_rate = cell_counts.agg(try_divide(F.sum("delayed"), F.sum("trained"))).first()[
        0
    ]
    fitted = cell_counts.withColumn(
        "risk", lit(0.5 if base_rate is None else base_rate)
    )
    for group_cols, prior_weight in _EFFECTS:
        window = Window.partitionBy(*group_cols)
        residual = F.sum(col("delayed") - col("risk") * col("trained")).over(window)
        risk = col("risk") + residual / (F.sum("trained").over(window) + prior_weight)
        fitted = fitted.withColumn("risk", least(greatest(risk, lit(0.0)), lit(1.0)))
    return fitted


def score_holdout_risk(
    orders: DataFrame,
    test_hours: int = 72,
    allowed_lateness_ms: int = MINUTE_WINDOWS.delay_ms,
) -> DataFrame:
    """Hold out the last ``test_hours`` of arrivals, train on the rest, and score the holdout.

    The model is additive with shrinkage: the overall delay rate is adjusted by partition, by
    country, and then by progressively finer interactions. It only needs counts per feature
    combination, so training takes a single aggregation of the orders.
    """
    ingest_us = unix_micros("ingest_time")
    max_ingest_us = orders.agg(F.max(ingest_us)).first()[0] or 0
    is_test = ingest_us > max_ingest_us - test_hours * HOUR_MS * 1000
    labeled = orders.withColumns(
        {"no_amount": col("amount") == 0, "delayed": _is_delayed(allowed_lateness_ms)}
    )
    cell_counts = labeled.groupBy(*_CELL_KEYS).agg(
        count_if(~is_test).alias("trained"),
        count_if(~is_test & col("delayed")).alias("delayed"),
    )
    risks = materialize(
        _fit_risk_model(materialize(cell_counts)).select(*_CELL_KEYS, "risk")
    )
    scored = join_lookup(labeled.filter(is_test), risks, _CELL_KEYS)
    return scored.select("arrival_no", "delayed", "risk")
