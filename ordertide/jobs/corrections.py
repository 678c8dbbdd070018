"""Batch jobs that correct streaming output for late orders, rejected orders and wrong totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ordertide.config import MINUTE_WINDOWS, Windowing
from ordertide.operators.lateness import explain_lateness, mark_late
from ordertide.operators.published import (
    WINDOW_JOIN_KEYS,
    compare_totals,
    get_latest_totals,
)
from ordertide.operators.screen import recover_bad_timestamps
from ordertide.operators.totals import order_count, window_totals
from ordertide.sources.tables import AppendTable, KeyedTable, sum_by_key, keep_latest
from ordertide.streaming.feeds import to_order_table_rows
from ordertide.workspace import materialize


def split_by_lateness(
    orders: DataFrame,
    path: str,
    windowing: Windowing = MINUTE_WINDOWS,
    label: str | None = None,
) -> DataFrame:
    """Write orders with their lateness status, partitioned into ``late=false`` and ``late=true``.

    Both partitions are written in one pass and one commit, and returned together. ``path`` holds a
    single order sequence: a second call with the same ``label`` returns the existing data, and any
    other call raises ``FileExistsError``.
    """
    table = AppendTable(orders.sparkSession, path, partition_by=["late"])
    if set(table.commits.labels()) - {label}:
        raise FileExistsError(f"{path} holds another split; use a new folder.")
    table.append(explain_lateness(orders, windowing), label)
    return table.read()


class LateCorrections:
    """Stores a stream's on-time totals and the late orders it drops, and merges the two."""

    def __init__(
        self, spark: SparkSession, folder: str, windowing: Windowing = MINUTE_WINDOWS
    ) -> None:
        self.windowing = windowing
        self.totals = KeyedTable(
            spark, f"{folder}/totals", sum_by_key(WINDOW_JOIN_KEYS)
        )
        self.late_orders = AppendTable(spark, f"{folder}/late_orders")
        self._log = AppendTable(spark, f"{folder}/corrections")

    def load(self, orders: DataFrame, label: str) -> None:
        """Write the on-time totals and late orders of one order sequence. Idempotent per label."""
        flagged_orders = mark_late(orders, self.windowing)
        on_time_totals = window_totals(
            flagged_orders.filter(~col("late")), windowing=self.windowing
        )
        self.totals.upsert(
            on_time_totals.select(*WINDOW_JOIN_KEYS, "total_amount"), f"on-time-{label}"
        )
        self.late_orders.append(
            flagged_orders.filter("late").select(orders.columns), label
        )

    def merge(self, label: str) -> DataFrame:
        """Idempotently merge one load's late orders into the totals and return the corrections.

        The deltas and previous totals are logged before the upsert, so that a retried or resumed
        merge reports the same corrections.
        """
        late_orders = self.late_orders.read([label])
        late_totals = window_totals(
            late_orders, order_count(), windowing=self.windowing
        ).withColumnsRenamed({"total_amount": "late_amount", "orders": "late_orders"})
        old_totals = self.totals.read().withColumnRenamed("total_amount", "old_total")
        self._log.append(late_totals.join(old_totals, WINDOW_JOIN_KEYS, "left"), label)

        corrections = self._log.read([label])
        deltas = corrections.select(
            *WINDOW_JOIN_KEYS, col("late_amount").alias("total_amount")
        )
        self.totals.upsert(deltas, f"late-{label}")
        return corrections.join(self.totals.read(), WINDOW_JOIN_KEYS).select(
            *WINDOW_JOIN_KEYS,
            when(col("old_total").isNull(), "insert")
            .otherwise("update")
            .alias("action"),
            "old_total",
            col("total_amount").alias("new_total"),
            "late_orders",
        )


class StoredTotals:
    """A table with one total per country and window, repairable from recomputed totals."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, keep_latest(WINDOW_JOIN_KEYS, "revision"))

    def seed(self, emissions: DataFrame) -> None:
        """Seed the table with each window's latest published total. Later calls are no-ops."""
        initial_totals = get_latest_totals(emissions).withColumns(
            {"action": lit("keep"), "revision": lit(0)}
        )
        self.table.upsert(initial_totals, "seed")

    def repair(self, recomputed: DataFrame) -> DataFrame:
        """Upsert recomputed totals in one commit and return the table with each row's action.

        The ``action`` is ``insert``, ``update``, ``same`` (the stored total already matches) or
        ``keep`` (the window was not recomputed). No rows are deleted.
        """
        stored = self.table.read()
        revision = (stored.agg(F.max("revision")).first()[0] or 0) + 1
        outcome = col("outcome")
        action = (
            when(outcome == "unpublished", "insert")
            .when(outcome == "differing", "update")
            .otherwise("same")
        )
        total = when(outcome == "matching", col("published")).otherwise(
            col("recomputed")
        )
        changes = (
            compare_totals(recomputed, stored)
            .filter(col("recomputed").isNotNull())
            .select(
                *WINDOW_JOIN_KEYS, total.alias("total_amount"), action.alias("action")
            )
        )
        self.table.upsert(changes.withColumn("revision", lit(revision)))

        current_action = when(col("revision") == revision, col("action")).otherwise(
            "keep"
        )
        return self.table.read().select(
            *WINDOW_JOIN_KEYS, "total_amount", current_action.alias("action")
        )


def redrive(messages: DataFrame, orders_table: AppendTable) -> DataFrame:
    """Recover orders rejected for a bad timestamp, insert them idempotently, and return them.

    ``messages`` can come from a quarantine table or from the source topic.
    """
    recovered = materialize(recover_bad_timestamps(messages))
    orders_table.insert_new(to_order_table_rows(recovered), ["arrival_no"])
    return recovered
