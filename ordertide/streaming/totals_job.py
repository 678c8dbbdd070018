"""Main job: read the orders topic and publish one JSON total per country and closed window."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from ordertide.config import JobConfig
from ordertide.operators.decode import decode_aggregates
from ordertide.operators.encode import encode_aggregates
from ordertide.operators.screen import (
    split_with_shared_shuffle,
    pack_validated,
    validate_orders,
    split_packed,
)
from ordertide.schemas import TOTAL_COLUMNS
from ordertide.sources.commits import CommitFolder
from ordertide.sources.filesystem import Location
from ordertide.sources.tables import AppendTable
from ordertide.sources.topics import orders_topic, output_topic
from ordertide.streaming.progress import ProgressLog
from ordertide.streaming.runner import (
    RunningJob,
    Sink,
    default_state_partitions,
    previous_label,
    start_stream,
)
from ordertide.streaming.windows import watermarked_totals, read_totals_from_state
from ordertide.workspace import cached


class TotalsJob:
    """Aggregates orders using Spark's watermark and quarantines records that fail validation.

    The state holds one sum per country and open window, regardless of order volume.
    """

    # Checkpoint directory name for the aggregation stream.
    _stream_name = "totals"

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        self.spark = spark
        self.config = config
        self.orders = orders_topic(spark, config)
        self.output = output_topic(spark, config)
        self.quarantine = AppendTable(spark, f"{config.state_dir}/quarantine")
        self.progress = ProgressLog(spark, f"{config.state_dir}/progress")
        self.drained = AppendTable(spark, f"{config.state_dir}/drained")

    def start(self) -> RunningJob:
        """Start from the earliest offset, or resume from the last checkpoint.

        Each message is read and parsed once. Rejected records bypass the aggregation and reach
        the sink together with the totals finalized in the same micro-batch.
        """
        self._check_state_fits()
        validated = validate_orders(
            self.orders.read_stream(self.spark), self.config.rules
        )
        shuffle_key = F.hash("arrival_no", "offset_no").alias("share")
        orders, rejects = split_with_shared_shuffle(
            pack_validated(validated, "country", "event_ms", "amount", shuffle_key),
            "share",
        )
        combined = watermarked_totals(orders, self.config.windowing).unionByName(
            rejects.select(struct("*").alias("reject")), allowMissingColumns=True
        )
        partitions = self.config.state_partitions or default_state_partitions(
            self.spark
        )
        return self._start(combined, self._store, partitions)

    def _store(self, batch_df: DataFrame, label: str) -> None:
        """Write totals and rejects, skipping the frequent empty outputs after the first batch."""
        is_first_batch = previous_label(label) is None
        with cached(batch_df):
            totals, rejects = split_packed(batch_df)
            row_count, reject_count = batch_df.agg(count("*"), count("reject")).first()
            if is_first_batch or reject_count:
                self.quarantine.append(rejects, label)
            if is_first_batch or row_count > reject_count:
                self.publish(totals, label)

    def run_once(self) -> None:
        """Process all currently available messages and stop, ignoring the configured trigger."""
        type(self)(
            self.spark, replace(self.config, trigger_seconds=None)
        ).start().wait()

    def _check_state_fits(self) -> None:
        """Reject drained state, or state from other windowing or job types, to avoid wrong totals."""
        if self.drained.commits.labels():
            raise ValueError(
                f"{self.config.state_dir} is drained: its open windows are published."
            )
        expected = {"job": self._stream_name, **asdict(self.config.windowing)}
        settings = CommitFolder(self.spark, f"{self.config.state_dir}/settings")
        settings.commit("first-start", lambda _path: None, notes=expected)
        if (saved := settings.notes("first-start")) != expected:
            raise ValueError(
                f"{self.config.state_dir} holds the state of {saved}, not {expected}."
            )

    def _checkpoint(self) -> str:
        return f"{self.config.state_dir}/checkpoints/{self._stream_name}"

    def _start(
        self, df: DataFrame, sink: Sink, partitions: int | None = None
    ) -> RunningJob:
        trigger = self.config.trigger_seconds
        query = start_stream(df, sink, self._checkpoint(), trigger, partitions)
        return RunningJob(
            query, watch=lambda: self.progress.record(query, self._figures)
        )

    def _figures(self, label: str) -> dict[str, int | None]:
        """Return extra micro-batch metrics that Spark's query progress does not report."""
        return {}

    def publish(self, totals: DataFrame, label: str) -> bool:
        """Publish window totals to the output topic, once per batch label."""
        return self.output.publish(
            encode_aggregates(totals.select(*TOTAL_COLUMNS)), label
        )

    def published(self) -> DataFrame:
        """Return the window totals published to the output topic across all runs."""
        decoded = decode_aggregates(self.output.read(self.spark))
        return decoded.filter(col("status") == "ok").select(*TOTAL_COLUMNS)

    def has_state(self) -> bool:
        """Return whether any run has committed a micro-batch."""
        commits_dir = Location(self.spark, self._checkpoint()) / "commits"
        return any(name.isdigit() for name in commits_dir.names())

    def open_totals(self) -> DataFrame:
        """Return unpublished totals as of the last micro-batch, reading only the state store."""
        return read_totals_from_state(self.spark, self._checkpoint())

    def progress_report(self) -> DataFrame:
        """See ``ProgressLog.report``. Kafka reports its topic size; file topics must be counted."""
        message_count = (
            self.orders.read(self.spark).count() if self.config.folder else None
        )
        return self.progress.report(message_count)
