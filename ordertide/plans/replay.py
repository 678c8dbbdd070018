"""Validate and replay the archived order files."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertide.config import JobConfig
from ordertide.jobs.replay import Replay, replay_and_aggregate
from ordertide.operators.replay import (
    REPLAYED_MESSAGE_SCHEMA,
    check_files,
    check_lines,
    number_lines,
    schedule_archive,
)
from ordertide.plans import sql_views as sql
from ordertide.sources.archive import Archive
from ordertide.sources.topics import ParquetFolder

# A fixed clock and time zone keep the plans deterministic. Both times start a replay at 09:31 UTC.
FILES_NOW = datetime(2025, 4, 1, 9, 30, tzinfo=UTC)
ARCHIVE_NOW = datetime(2025, 4, 1, 9, 30, 42, 500_000, tzinfo=UTC)
ZONE = "+03:00"

_START_US = "epoch_us(TIMESTAMP '2025-04-01 09:31:00')"

_CHECKED_LINES = f"""{sql.parsed_orders_cte("lines", "order_file_lines", "line_text")},
checked AS (
    SELECT line_id, file_name, country, amount, status AS order_status,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
           epoch_us({sql.parse_loose_time("timestamp_text")}) AS stated_us,
           CASE WHEN {sql.strip_whitespace("line_text")} = '' THEN 'blank'
                WHEN {sql.strip_whitespace("line_text")} IS DISTINCT FROM {sql.strip_whitespace("object")}
                    THEN 'not_json'
                WHEN stated_us IS NULL THEN 'bad_timestamp'
                WHEN NOT list_contains(names, 'order_id') THEN 'missing_id'
                ELSE 'ok' END AS line_status,
           if(line_status = 'ok', stated_us, NULL) AS time_us,
           line_status NOT IN ('blank', 'ok') AS bad
    FROM lines
)"""


def load_order_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Load non-blank order file lines with their line number, timestamp and validation status."""
    lines = Archive(spark, archive).read("order_file_lines")
    numbered_lines = number_lines(check_lines(lines), unchecked=lines)
    return numbered_lines.filter(col("status") != "blank").select(
        "line_id", "file_name", "line_no", "status", "time_us"
    )


LOAD_ORDER_LINES_SQL = f"""
WITH {_CHECKED_LINES}
SELECT line_id, file_name, line_no, line_status AS status, time_us
FROM checked WHERE line_status <> 'blank'
"""


def check_order_files(spark: SparkSession, archive: str) -> DataFrame:
    """Report each order file's validation result, first invalid line and replay duration."""
    return check_files(check_lines(Archive(spark, archive).read("order_file_lines")))


CHECK_ORDER_FILES_SQL = f"""
WITH {_CHECKED_LINES}
SELECT file_name, count(*) FILTER (line_status = 'blank') AS blank_lines,
       count(time_us) AS good_lines, count(*) FILTER (bad) AS bad_lines,
       min(line_id) FILTER (bad) AS first_bad_line_id, min(time_us) AS earliest_us,
       max(time_us) - min(time_us) AS duration_us,
       CASE WHEN bad_lines > 0 THEN 'bad' WHEN good_lines = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM checked GROUP BY file_name
"""


def replay_schedule(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each order's target and send times for replaying the archive as one sequence."""
    schedule = schedule_archive(
        Archive(spark, archive).read("order_records"), ARCHIVE_NOW
    )
    return schedule.select("arrival_no", "target_us", "send_us", "wait_us")


REPLAY_SCHEDULE_SQL = f"""
WITH targets AS (
    SELECT arrival_no,
           {_START_US} + epoch_us(event_time) - min(epoch_us(event_time)) OVER () AS target_us
    FROM order_records WHERE event_time >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
),
sends AS (SELECT *, max(target_us) OVER (ORDER BY arrival_no) AS send_us FROM targets)
SELECT *, send_us - lag(send_us, 1, {_START_US}) OVER (ORDER BY arrival_no) AS wait_us FROM sends
"""


def _prepare_replay(archive: Archive, output_dir: str | None) -> tuple[Replay, str]:
    """Write the rejected-files report and return the replay and its output folder."""
    folder = archive.output_folder(output_dir, "order_file_lines")
    replay = Replay.from_lines(archive.read("order_file_lines"), ZONE)
    replay.report_refused(f"{folder}/refused_files", "archive")
    return replay, folder


def replay_order_files(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid order files with timestamps rewritten to start at the next full minute."""
    replay, folder = _prepare_replay(Archive(spark, archive), output_dir)
    topic = ParquetFolder(f"{folder}/orders", REPLAYED_MESSAGE_SCHEMA)
    replay.send(topic, FILES_NOW, "archive")
    messages = topic.read(spark).withColumnsRenamed(
        {"offset_no": "line_id", "arrival_no": "send_us"}
    )
    return messages.select("line_id", "file_name", "send_us", "stamp", "payload")


def replay_to_totals(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Replay order files through the orders topic and totals job, then read the output topic."""
    replay, folder = _prepare_replay(Archive(spark, archive), output_dir)
    config = JobConfig(f"{folder}/state", folder=folder)
    return replay_and_aggregate(replay, config, FILES_NOW, "archive")


REPLAY_TO_TOTALS_SQL = f"""
WITH {_CHECKED_LINES},
sent AS (
    SELECT *, {_START_US} - min(time_us) OVER (PARTITION BY file_name)
              + max(time_us) OVER (PARTITION BY file_name ORDER BY line_id) AS send_us
    FROM checked
    WHERE line_status = 'ok' AND file_name NOT IN (SELECT file_name FROM checked WHERE bad)
),
counted AS (
    SELECT if(order_status = 'malformed', 'UNKNOWN', country) AS country,
           if(order_status = 'malformed', 0, amount) AS amount,
           send_us // 1000 AS event_ms, event_ms // 60000 * 60000 AS window_start
    FROM sent WHERE order_status <> 'missing_key'
)
SELECT country, window_start, window_start + 60000 AS window_end, sum(amount) AS total_amount
FROM counted WHERE window_start + 65000 <= (SELECT max(event_ms) FROM counted) GROUP BY ALL
"""
