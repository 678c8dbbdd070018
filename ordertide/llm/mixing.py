"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. Among the rates that meet every
source's target word count, the closest to 1 in relative entropy are
``min(exp(tilt * size), max_copies)``, where ``tilt`` is the Lagrange multiplier of the source's
constraint. The tilts are found by Newton's method on the convex dual. Each iteration is a grouped
sum and an update of the sources table, so it scales to as many sources as documents. The rates are
then rounded to integer copy counts.

Short documents therefore stay closest to one copy, while long ones account for most of the
upsampling or downsampling. Null is treated as a separate source. A document with no words gets one
copy unless its source has zero weight. Rows with the same id and text are rounded identically.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from ordertide.llm.frames import pack_rows, uniform, text_or_empty
from ordertide.llm.text_features import word_count
from ordertide.operators.lookup import fits_broadcast, join_lookup
from ordertide.operators.scan import with_prefix_aggregate
from ordertide.workspace import materialize_parquet

# Newton's method stops when every source is within this relative tolerance of its target.
TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100
# Number of rank buckets per source, used to select the documents that get an extra copy.
NUM_RANKS = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        weights: a mapping from source to weight, where missing sources get 0. Alternatively, a
            function of two columns: the source and its zero-based index among all sources,
            sorted by code point with nulls last.
        share: the output size as a fraction of the total word count.
        max_copies: the maximum number of copies per document. Any resulting shortfall in a source
            is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Callable[[Column, Column], Column]
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share <= 0 or self.max_copies < 1:
            raise ValueError("share must be positive, and max_copies at least 1")

    def weight_of(self, source: Column, index: Column) -> Column:
        if callable(self.weights):
            weight_exprs = [self.weights(source, index)]
        else:
            weight_exprs = [
                when(source.eqNullSafe(name), w) for name, w in self.weights.items()
            ]
        return coalesce(*weight_exprs, lit(0)).cast("double")


def compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return doc_id, source, size, source_size, target, rate and copies for each input row.

    A source's sampled word count differs from its target by at most half a rank bucket: half a
    document for a small source, and a few parts in ten thousand for a large one.
    """
    plan = _MixPlan(docs, config)
    return plan.with_copies(plan.sized).select(
        "doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the resampled dataset, with one row per copy and all columns preserved.

    Text is shuffled only if the sources table is too large to broadcast.
    """
    rows = _MixPlan(docs, config).with_copies(
        pack_rows(docs, **_sampling_columns(config))
    )
    return rows.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def allocate_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by allocating ``share`` of the total ``source_size`` according to ``weight``.

    Each target is capped at ``max_copies`` times the source size. The excess is redistributed to
    the other sources, raising the words per unit of weight, until no more sources reach the cap.
    """
    weight = col("weight")
    limit = col("source_size") * float(max_copies)
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight > limit
        remaining = share * F.sum("source_size") - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        capped_count, next_words_per_weight, invalid_count = sources.agg(
            count_if(is_capped),
            try_divide(remaining, F.sum(when(~is_capped, weight))),
            count_if((weight < 0) | (weight >= math.inf)),
        ).first()
        if invalid_count:
            raise ValueError("Weights must be finite and not negative")
        if capped_count == prev_capped_count or next_words_per_weight is None:
            return sources.withColumn("target", least(weight * words_per_weight, limit))
        words_per_weight = max(next_words_per_weight, words_per_weight)
        prev_capped_count = capped_count


class _MixPlan:
    """Sampling plan holding document sizes and each source's target, tilt and rounding cutoff."""

    def __init__(self, docs: DataFrame, config: MixConfig) -> None:
        self._cap = config.max_copies
        sampling_cols = (
            column.alias(name) for name, column in _sampling_columns(config).items()
        )
        self.sized = materialize_parquet(docs.select("doc_id", *sampling_cols))
        histogram = materialize_parquet(self.sized.groupBy("key", "size").count())
        targets = allocate_targets(
            _assign_source_weights(histogram, config), config.share, self._cap
        )
        sources = materialize_parquet(targets.withColumns(self._starting_point()))
        # The row count and width are stable across iterations, so check the broadcast size once.
        self._fits = fits_broadcast(sources)
        self._sources = self._round_up(self._solve_dual(histogram, sources))

    def with_copies(self, rows: DataFrame) -> DataFrame:
        copies = floor("rate") + when(_pareto_rank() <= col("last_rank"), 1).otherwise(
            0
        )
        return self._with_rates(rows, self._sources).withColumn(
            "copies", copies.cast("int")
        )

    def _with_rates(
        self, rows: DataFrame, sources: DataFrame, spread: str = "draw"
    ) -> DataFrame:
        joined = join_lookup(rows, sources, ["key"], "inner", [spread], self._fits)
        rate = least(exp(col("tilt") * col("size")), lit(float(self._cap)))
        return joined.withColumn("rate", when(col("weight") > 0, rate).otherwise(0.0))

    def _starting_point(self) -> dict[str, Column]:
        """Return the initial solver state, including the bracket for each tilt.

        Nonzero sizes are at least 1, so a tilt of log(x) scales a source up or down at least as
        far as a factor of x.
        """
        target = col("target")
        source_size = col("source_size")
        is_capped = target >= source_size * float(self._cap)
        return {
            "tilt": when(is_capped, math.log(self._cap) + 1).otherwise(0.0),
            "low": least(log(try_divide(target, source_size)), lit(0.0)) - 1,
            "high": lit(math.log(self._cap)),
            "solved": is_capped | (target == 0),
        }

    def _solve_dual(self, histogram: DataFrame, sources: DataFrame) -> DataFrame:
        """Solve for the tilts using document counts per source and size.

        The gradient of the dual is ``sum(size * rate) - target``. Each document has one source,
        so the Hessian is diagonal: ``sum(size^2 * rate)`` over the uncapped rates. Newton steps are
        taken in log space, where the sum is nearly linear. A step that leaves the bracket falls
        back to bisection.
        """
        expected_words = col("count") * col("size") * col("rate")
        curvature = when(col("rate") < self._cap, expected_words * col("size"))
        agg_exprs = F.sum(expected_words).alias("reached"), F.sum(curvature).alias(
            "hessian"
        )

        tilt = col("tilt")
        total_words = col("reached")
        target = col("target")
        gradient = total_words - target
        converged = col("solved") | (F.abs(gradient) <= TOLERANCE * target)
        low = when(gradient < 0, tilt).otherwise(col("low"))
        high = when(gradient > 0, tilt).otherwise(col("high"))
        newton = tilt - (log(total_words) - log(target)) * try_divide(
            total_words, "hessian"
        )
        next_tilt = when(converged, tilt).when((low < newton) & (newton < high), newton)
        updates = {
            "tilt": next_tilt.otherwise((low + high) / 2),
            "low": low,
            "high": high,
        }

        for _ in range(MAX_NEWTON_STEPS):
            rates = self._with_rates(histogram, sources, spread="size")
            totals = rates.groupBy(sources.columns).agg(*agg_exprs)
            sources = materialize_parquet(
                totals.withColumns(updates | {"solved": converged}).select(
                    sources.columns
                )
            )
            if sources.filter(~col("solved")).isEmpty():
                return sources.drop("low", "high", "solved")
        raise ArithmeticError(f"The rates did not settle in {MAX_NEWTON_STEPS} steps")

    def _round_up(self, sources: DataFrame) -> DataFrame:
        """Add ``last_rank``, the round-up cutoff that brings each source closest to its target."""
        size, extra = col("size"), col("extra")
        ranks = (
            self._with_rates(self.sized, sources)
            .groupBy(*sources.columns, _pareto_rank().alias("rank"))
            .agg(F.sum(size * floor("rate")).alias("sure"), F.sum(size).alias("extra"))
        )
        source_window = Window.partitionBy("key")
        rank_window = source_window.orderBy(asc_nulls_last("rank"))
        midpoint = (
            F.sum("sure").over(source_window)
            + F.sum(extra).over(rank_window)
            - extra / 2
        )
        selected = ranks.withColumn(
            "served", when(midpoint <= col("target"), col("rank"))
        )
        return materialize_parquet(
            selected.groupBy(sources.columns).agg(F.max("served").alias("last_rank"))
        )


def _sampling_columns(config: MixConfig) -> dict[str, Column]:
    return {
        # Wrap the source in a struct to make the join key null-safe.
        "key": struct(col("source").cast("string").alias("source")),
        "size": word_count(col("text")),
        "draw": uniform(lit(config.seed), "doc_id", text_or_empty()),
    }


def _assign_source_weights(histogram: DataFrame, config: MixConfig) -> DataFrame:
    source_size = F.sum(col("size") * col("count")).alias("source_size")
    ordered = (
        histogram.groupBy("key").agg(source_size).orderBy(asc_nulls_last("key.source"))
    )
    numbered = materialize_parquet(
        ordered.withColumn("order", monotonically_increasing_id())
    )
    indexed = with_prefix_aggregate(numbered, "place", F.sum, lit(1), col("order"))
    weight = config.weight_of(col("key.source"), coalesce("place", lit(0)))
    return materialize_parquet(
        indexed.select("key", "source_size", weight.alias("weight"))
    )


def _pareto_rank() -> Column:
    """Return a document's one-based rank for an extra copy, or null if its rate is an integer.

    Uses Pareto sampling (Rosén, 1997): the inclusion probability is close to the fractional part
    of the rate, while the sample total is fixed rather than random.
    """
    fraction, draw = col("rate") % 1, col("draw")
    odds_num = draw * (1 - fraction)
    odds_denom = (1 - draw) * fraction
    return when(fraction > 0, ceil(NUM_RANKS * odds_num / (odds_num + odds_denom)))
