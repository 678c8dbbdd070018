"""Replay recorded order files to the orders topic, with timestamps shifted to the present."""

from __future__ import annotations

import logging
import time
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    greatest,
    length,
    lit,
    reflect,
    unix_micros,
    when,
)

from ordertide.config import JobConfig
from ordertide.functions.times import HOUR_US, SECOND_US, floor_div
from ordertide.operators.replay import (
    REPLAYED_MESSAGE_SCHEMA,
    EmptyReplayError,
    check_files,
    check_lines,
    next_full_minute_us,
    restamp,
    schedule_files,
)
from ordertide.sources.order_files import list_files, read_lines
from ordertide.sources.tables import AppendTable
from ordertide.sources.topics import SinglePartitionFolder, Topic
from ordertide.streaming.totals_job import TotalsJob
from ordertide.workspace import materialize, materialize_parquet

logger = logging.getLogger(__name__)

# Lead time between submitting a time slice's Spark job and its first order being due.
_START_DELAY_US = SECOND_US


@dataclass(frozen=True)
class ReplayPace:
    """Timing settings for a live replay.

    Attributes:
        speed: playback multiplier. 1 keeps the original spacing; 60 replays an hour in a minute.
        slice_seconds: length of the time slice submitted as one Spark write. Kafka receives each
            order at its scheduled time; a folder sink exposes the orders when the slice ends.
        align_seconds: the replay starts at the next wall-clock multiple of this interval.
    """

    speed: float = 1.0
    slice_seconds: float = 3.0
    align_seconds: int = 60

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value <= 0:
                raise ValueError(f"{name} must be positive, not {value}")


REAL_TIME = ReplayPace()


class Replay:
    """Replays validated order files, each time-shifted to start at the next full minute.

    All files are validated before anything is sent. An invalid or empty file is rejected entirely.

    Args:
        checked_lines: the materialized result of ``check_lines``.
        zone: the time zone of the rewritten timestamps.
        file_names: every ``file_name``; needed to also report files that have no lines.

    Attributes:
        files: the result of ``check_files``.

    Raises:
        EmptyReplayError: if no file passes validation.
    """

    def __init__(
        self, checked_lines: DataFrame, zone: str, file_names: DataFrame | None = None
    ) -> None:
        self.zone = zone
        self._lines = checked_lines
        files = check_files(checked_lines)
        if file_names is not None:
            empty_defaults = {
                "blank_lines": 0,
                "good_lines": 0,
                "bad_lines": 0,
                "verdict": "empty",
            }
            files = files.join(file_names, "file_name", "full").fillna(empty_defaults)
        self.files = materialize(files)

        is_valid = col("verdict") == "ok"
        num_valid, num_rejected = self.files.agg(
            count_if(is_valid), count_if(~is_valid)
        ).first()
        if not num_valid:
            raise EmptyReplayError(
                f"No orders to replay; {num_rejected} file(s) are bad or empty."
            )
        if num_rejected:
            logger.warning("Refused %d bad or empty order file(s).", num_rejected)

    @classmethod
    def from_lines(
        cls, lines: DataFrame, zone: str, time_format: str = "loose"
    ) -> Replay:
        """Build a replay by validating rows of ``file_name``, ``line_id`` and ``line_text``.

        ``time_format`` selects the ``TIME_FORMATS`` entry that recorded timestamps must match.
        """
        return cls(materialize_parquet(check_lines(lines, time_format)), zone)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        zone: str,
        time_format: str = "loose",
        relative_to: str | None = None,
    ) -> Replay:
        """Build a replay by validating JSON Lines files, given as files, directories or globs.

        ``line_id`` is the line number within the file. ``file_name`` is the full path, or the path
        relative to ``relative_to`` if given.
        """
        checked_lines = read_lines(
            spark, paths, relative_to, lambda df: check_lines(df, time_format)
        )
        return cls(checked_lines, zone, list_files(spark, paths, relative_to))

    def refused_files(self) -> DataFrame:
        """Return the rejected files, each with its validation result and first invalid line."""
        return self.files.filter(col("verdict") != "ok")

    def report_refused(self, path: str, label: str | None = None) -> None:
        """Append ``refused_files`` to the table at ``path`` so they can be reviewed and fixed."""
        AppendTable(self.files.sparkSession, path).append(self.refused_files(), label)

    def send(self, topic: Topic, now: datetime, label: str | None = None) -> None:
        """Publish all orders immediately, in send order, timestamped with their scheduled times."""
        schedule = schedule_files(self._lines, self.files, next_full_minute_us(now))
        topic.publish_in_order(restamp(schedule, col("send_us"), self.zone), label)

    def send_live(self, topic: Topic, pace: ReplayPace = REAL_TIME) -> int:
        """Publish each order when it is due, timestamped with the wall-clock send time.

        The schedule is submitted one time slice at a time. Within a slice, each file's orders run
        sequentially in one task that blocks until each is due, so none is sent early. If publishing
        lags, the next write covers all slices that have started. The driver holds only the slice
        start times, so its memory scales with the replay duration rather than the order count.

        Blocks until all orders are delivered, and returns the start time in epoch microseconds.
        """
        schedule = self._timetable(pace.speed)
        slice_us = round(pace.slice_seconds * SECOND_US)
        due_us = col("due_us")
        due_hour = col("due_hour")
        slices = schedule.groupBy(floor_div(due_us, slice_us)).agg(F.min(due_us))
        slice_starts = sorted(min_due_us for _, min_due_us in slices.collect())
        # A slice's tasks must all run concurrently, and should leave cores free for consumers.
        num_tasks = max(1, schedule.sparkSession.sparkContext.defaultParallelism // 2)

        align_us = pace.align_seconds * SECOND_US
        start_us = (_now_us() // align_us + 1) * align_us
        next_slice = 0
        while next_slice < len(slice_starts):
            first_us = slice_starts[next_slice]
            time.sleep(
                max(0, start_us + first_us - _START_DELAY_US - _now_us()) / SECOND_US
            )
            next_slice = bisect_right(
                slice_starts, _now_us() - start_us, lo=next_slice + 1
            )
            last_us = (slice_starts[next_slice - 1] // slice_us + 1) * slice_us - 1
            batch = (
                schedule.filter(
                    due_hour.between(first_us // HOUR_US, last_us // HOUR_US)
                )
                .filter(due_us.between(first_us, last_us))
                .repartition(num_tasks, "file_name")
                .sortWithinPartitions("send_us", "line_id")
                .withColumn("sent_us", _wait_until(due_us + start_us))
                .withColumn("send_us", col("send_us") + start_us)
            )
            topic.publish(restamp(batch, col("sent_us"), self.zone))
        return start_us

    def _timetable(self, speed: float) -> DataFrame:
        """Materialize the schedule from time 0, partitioned by hour and sorted for data skipping."""
        schedule = (
            schedule_files(self._lines, self.files, start_us=0)
            .select("file_name", "line_id", "line_text", "send_us")
            .withColumn("due_us", ceil(col("send_us") / speed))
            .withColumn("due_hour", floor_div("due_us", HOUR_US))
            .repartitionByRange("due_us", "line_id")
            .sortWithinPartitions("due_hour", "due_us", "line_id")
        )
        return materialize_parquet(schedule, partition_by=["due_hour"])


def _now_us() -> int:
    return time.time_ns() // 1000


def _wait_until(due_us: Column) -> Column:
    """Return a column that blocks until each row is due, then evaluates to the wall-clock time.

    ``current_timestamp`` is constant within a query, and a Python UDF would buffer rows, so this
    uses reflection to read the clock and sleep in the executor JVM.
    """

    def now_us() -> Column:
        return unix_micros(
            reflect(lit("java.time.Instant"), lit("now")).cast("timestamp")
        )

    wait_ms = greatest(ceil((due_us - now_us()) / 1000), lit(0))
    sleep_result = reflect(lit("java.lang.Thread"), lit("sleep"), wait_ms)
    return when(length(sleep_result) > 0, now_us())


def replay_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    now: datetime,
    zone: str = "UTC",
) -> DataFrame:
    """Replay a directory of order files to a single-partition topic and return its messages.

    The ``orders`` topic and the ``refused_files`` table are written under ``output_dir``. Send
    times are non-decreasing by offset, and each file's line order is preserved. Not idempotent:
    every call sends the files again.
    """
    replay = Replay.from_files(spark, [input_dir], zone, relative_to=input_dir)
    replay.report_refused(f"{output_dir}/refused_files")
    schema = f"{REPLAYED_MESSAGE_SCHEMA}, source_offset_no BIGINT"
    topic = SinglePartitionFolder(f"{output_dir}/orders", schema)
    replay.send(topic, now)
    column_mapping = {"source_offset_no": "line_no", "arrival_no": "send_us"}
    messages = topic.read(spark).withColumnsRenamed(column_mapping)
    return messages.select("file_name", "line_no", "send_us", "offset_no", "payload")


def replay_and_aggregate(
    replay: Replay, config: JobConfig, now: datetime, label: str | None = None
) -> DataFrame:
    """Send all orders, run the totals job once, and return the contents of the output topic."""
    job = TotalsJob(replay.files.sparkSession, config)
    replay.send(job.orders, now, label)
    job.run_once()
    return job.published()


def replay_and_aggregate_live(
    replay: Replay, config: JobConfig, pace: ReplayPace = REAL_TIME
) -> DataFrame:
    """Run the streaming totals job during a live replay and return the published totals."""
    trigger_seconds = config.trigger_seconds or pace.slice_seconds
    job = TotalsJob(
        replay.files.sparkSession, replace(config, trigger_seconds=trigger_seconds)
    )
    running_job = job.start()
    try:
        replay.send_live(job.orders, pace)
        running_job.catch_up()
    finally:
        running_job.stop()
    return job.published()
