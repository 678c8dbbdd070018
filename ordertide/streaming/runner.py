"""Helpers for starting streaming queries and managing their lifecycle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordertide.workspace import cached

# Writes a micro-batch under a commit label. Returns False if the label was already committed and
# the batch was not evaluated.
Sink = Callable[[DataFrame, str], bool | None]

_POLL_SECONDS = 5
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_COMPRESS_CACHE_KEY = "spark.sql.inMemoryColumnarStorage.compressed"


def batch_label(query_id: str, batch_id: int) -> str:
    return f"{query_id}-{batch_id:010d}"


def previous_label(label: str) -> str | None:
    """Return the label of the previous micro-batch, or None for the first batch."""
    query_id, _, batch_id = label.rpartition("-")
    return batch_label(query_id, int(batch_id) - 1) if int(batch_id) else None


def skip_empty_batches(sink: Sink) -> Sink:
    """Wrap ``sink`` to skip empty batches, for sparse output such as windowed aggregations.

    The first batch is always written to initialize the table schema.
    """

    def write_batch(batch_df: DataFrame, label: str) -> bool | None:
        if previous_label(label) is None:
            return sink(batch_df, label)
        with cached(batch_df):
            if batch_df.count():
                sink(batch_df, label)
        return None

    return write_batch


def default_state_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at one partition per core.

    Every micro-batch writes files for each state store partition, even empty ones, and AQE cannot
    coalesce them. Windowed sums have little state, so extra partitions only add overhead.
    """
    return min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        spark.sparkContext.defaultParallelism,
    )


def _in_isolated_session(df: DataFrame, state_partitions: int | None) -> DataFrame:
    """Rebind the stream to a cloned session so that its config does not affect other threads.

    Cache compression is disabled because micro-batches are read only a few times, then dropped.
    """
    spark = SparkSession(
        df.sparkSession.sparkContext, df._jdf.sparkSession().cloneSession()
    )
    spark.conf.set(_COMPRESS_CACHE_KEY, "false")
    if state_partitions:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, state_partitions)
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_cls.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def start_stream(
    df: DataFrame,
    sink: Sink,
    checkpoint: str,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``sink`` with a label for idempotent writes.

    A batch retried after a failure has the same rows and label. The label includes the query ID
    from the checkpoint, so a fresh start is never mistaken for a retry. Without
    ``trigger_seconds`` the query processes all available data and stops. ``state_partitions``
    applies only to the first run; later runs use the value stored in the checkpoint.
    """
    query_id: Future[str] = Future()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sink(batch_df, batch_label(query_id.result(), batch_id)) is False:
            # Force evaluation: Spark commits aggregation state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = _in_isolated_session(df, state_partitions).writeStream.foreachBatch(
        write_batch
    )
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
        )
    query = writer.option("checkpointLocation", checkpoint).outputMode("append").start()
    query_id.set_result(str(query.id))
    return query


class RunningJob:
    """Handle to a streaming query. Calls ``watch`` periodically while waiting, and on stop."""

    def __init__(
        self, query: StreamingQuery, watch: Callable[[], None] | None = None
    ) -> None:
        self.query = query
        self._watch = watch or (lambda: None)

    def wait(self) -> None:
        """Block until the query terminates, and raise if it failed."""
        try:
            while not self.query.awaitTermination(_POLL_SECONDS):
                self._watch()
        finally:
            self.stop()

    def catch_up(self) -> None:
        """Block until a long-running query has processed all available input."""
        self.query.processAllAvailable()
        self._watch()

    def work_through(self, input_batches: Iterable[object]) -> None:
        """Process all available data before and after each input batch, then stop the query."""
        try:
            self.catch_up()
            for _ in input_batches:
                # Wait twice: a poll started before the input arrived can end the first wait early.
                self.query.processAllAvailable()
                self.catch_up()
        finally:
            self.stop()

    def stop(self) -> None:
        if self.query.isActive:
            self.query.stop()
        self._watch()
