"""Totals job whose results are independent of micro-batch boundaries, stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, when

from ordertide.config import JobConfig
from ordertide.operators.lateness import aggregate_first_arrivals, mark_late
from ordertide.operators.screen import pack_validated, validate_orders, unpacked
from ordertide.operators.totals import is_closed, order_count, window_totals
from ordertide.schemas import TOTAL_COLUMNS, WINDOW_KEY
from ordertide.sources.tables import AppendTable, sum_by_key
from ordertide.streaming.runner import RunningJob, previous_label
from ordertide.streaming.totals_job import TotalsJob
from ordertide.workspace import materialize


class ExactTotalsJob(TotalsJob):
    """Totals job that drops every late order, matching record-at-a-time processing.

    Each micro-batch writes its closed windows, open windows and maximum event time in a single
    commit. The next batch resumes from that commit, and totals are published only from committed
    data, so batch retries are idempotent. One stream writes both the output and the quarantine
    table, so each message is read and parsed once.
    """

    _stream_name = "exact"

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        super().__init__(spark, config)
        self._windows = AppendTable(spark, f"{config.state_dir}/windows")

    def start(self) -> RunningJob:
        """Start from the earliest message, or resume from the checkpoint."""
        self._check_state_fits()
        validated_df = validate_orders(
            self.orders.read_stream(self.spark), self.config.rules
        )
        packed_df = pack_validated(
            validated_df, "arrival_no", "country", "event_ms", "amount", "fell_back"
        )
        return self._start(packed_df, self._process)

    def closed_windows(self) -> DataFrame:
        """Return the published totals. ``fallback_orders`` counts orders that used ingest time."""
        return self._windows.read().filter("closed").drop("closed")

    def open_totals(self) -> DataFrame:
        """Return the unpublished totals as of the last micro-batch, reading only saved state."""
        return self._open_after(self._windows.commits.labels()[-1]).select(
            *TOTAL_COLUMNS
        )

    def _open_after(self, label: str) -> DataFrame:
        return self._windows.read([label]).filter(~col("closed")).drop("closed")

    def _process(self, batch_df: DataFrame, label: str) -> None:
        if not self._windows.commits.has(label):
            with unpacked(batch_df) as (orders, rejects):
                self.quarantine.append(rejects, label)
                self._advance(orders, label)
        self.publish(self._windows.read([label]).filter("closed"), label)

    def _figures(self, label: str) -> dict[str, int | None]:
        return self._windows.commits.notes(label).get("figures", {})

    def _advance(self, orders: DataFrame, label: str) -> None:
        """Merge a micro-batch into the window state and commit the result.

        Makes two passes: one finds the orders that close windows, and the other aggregates
        on-time and late orders separately.
        """
        windowing = self.config.windowing
        prev_label = previous_label(label)
        prev_max_ms = (
            self._windows.commits.notes(prev_label)["newest_ms"] if prev_label else None
        )
        max_event = F.max("event_ms")
        first_arrivals = materialize(
            aggregate_first_arrivals(
                orders, max_event.alias("event_ms"), windowing=windowing
            )
        )
        batch_max_ms, running_max_ms = first_arrivals.agg(
            max_event, greatest(max_event, lit(prev_max_ms))
        ).first()

        count_exprs = count_if("fell_back").alias("fallback_orders"), order_count()
        flagged_df = mark_late(orders, windowing, first_arrivals)
        subtotals = window_totals(
            flagged_df, *count_exprs, windowing=windowing, also_by=["late"]
        )
        subtotals = subtotals.withColumn(
            "late", col("late") | is_closed(prev_max_ms, windowing)
        )
        if prev_label:
            open_windows = self._open_after(prev_label).withColumn("late", lit(False))
            subtotals = subtotals.unionByName(open_windows, allowMissingColumns=True)
        late = col("late")
        closed = is_closed(running_max_ms, windowing)
        totals = materialize(sum_by_key([*WINDOW_KEY, "late"])(subtotals))

        metrics = totals.agg(
            count_if(~late & ~closed).alias("open_totals"),
            count_if(~late & closed).alias("published_totals"),
            count_if(late).alias("late_totals"),
            coalesce(F.sum(when(late, col("orders"))), lit(0)).alias("late_orders"),
            lit(batch_max_ms).alias("newest_event_ms"),
            (lit(prev_max_ms).cast("long") - windowing.delay_ms).alias("watermark_ms"),
        )
        on_time_df = (
            totals.filter(~late).drop("late", "orders").withColumn("closed", closed)
        )
        self._windows.append(
            on_time_df,
            label,
            newest_ms=running_max_ms,
            figures=metrics.first().asDict(),
        )
