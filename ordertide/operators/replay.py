"""Validate recorded orders and schedule their replay as live traffic.

*Lines* are rows of ``file_name``, ``line_id`` (unique and increasing per file) and ``line_text``.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    map_contains_key,
    shiftrightunsigned,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from ordertide.functions import json_text, plain_json
from ordertide.functions.once import let, with_pinned_column
from ordertide.functions.times import SECOND_US, parse_time, format_zoned_timestamp
from ordertide.operators.lookup import join_lookup
from ordertide.operators.scan import with_prefix_aggregate
from ordertide.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA

# Output schema of ``restamp``.
REPLAYED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, file_name STRING, stamp STRING"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Archived orders with an earlier event time come from a clock that was never set.
MIN_VALID_EVENT_TIME = datetime(2000, 1, 1, tzinfo=UTC)


class EmptyReplayError(ValueError):
    """Raised when the input contains no replayable orders."""


def next_full_minute_us(now: datetime) -> int:
    """Return the next full minute, so a replay fills its first window: 10:00:00 gives 10:01:00."""
    return ((now - _EPOCH) // timedelta(minutes=1) + 1) * 60 * SECOND_US


def number_lines(lines: DataFrame, unchecked: DataFrame | None = None) -> DataFrame:
    """Add ``line_no``: the 1-based position of each line in its file.

    The lines are counted before they are numbered. If they come from ``check_lines``, pass its
    input as ``unchecked`` to avoid parsing them twice.
    """
    counted = with_prefix_aggregate(
        lines,
        "line_no",
        F.sum,
        lit(1),
        col("line_id"),
        ["file_name"],
        cheaper_rows=unchecked,
    )
    return counted.withColumn("line_no", coalesce("line_no", lit(0)) + 1)


def check_lines(lines: DataFrame, time_format: str = "loose") -> DataFrame:
    """Add ``status`` and, where it is ``ok``, the line's timestamp as ``time_us``.

    The other statuses, in order of precedence, are ``blank``, ``not_json`` (not exactly one JSON
    object), ``bad_timestamp`` and ``missing_id``. Country and amount pass through unvalidated.
    """
    text = col("line_text")
    plain_time = col("_plain_time")
    fields = col("_members")
    is_plain = plain_time.isNotNull()
    is_blank = text.rlike(rf"^{json_text.WHITESPACE_PATTERN}\z")

    def extract_required_fields(json_object: Column) -> Column:
        timestamp = json_text.get_last_string_member(
            json_object, "timestamp", text
        ).alias("timestamp")
        has_id = map_contains_key(json_object, "order_id").alias("has_id")
        return when(json_object.isNotNull(), struct(timestamp, has_id))

    parsed_fields = let(json_text.parse_single_object(text), extract_required_fields)
    parsed = (
        lines.withColumn(
            "_plain_time",
            plain_json.extract_plain_string(text, ORDER_SCHEMA, "timestamp"),
        )
        .withColumn("_members", when(~is_plain & ~is_blank, parsed_fields))
        .withColumn("_timestamp", coalesce(plain_time, fields["timestamp"]))
    )
    time_us = col("time_us")
    has_id = is_plain | fields["has_id"]
    status = (
        when(time_us.isNotNull(), when(has_id, "ok").otherwise("missing_id"))
        .when(is_plain | fields.isNotNull(), "bad_timestamp")
        .when(is_blank, "blank")
        .otherwise("not_json")
    )
    timestamped = with_pinned_column(
        parsed, "time_us", unix_micros(parse_time(col("_timestamp"), time_format))
    )
    return timestamped.select(
        *lines.columns, status.alias("status"), when(has_id, time_us).alias("time_us")
    )


def check_files(checked_lines: DataFrame) -> DataFrame:
    """Aggregate ``check_lines`` output per file. Only files with ``verdict`` ``ok`` are replayed.

    A single invalid line makes a file ``bad``, since a partial replay is worse than none. A file
    with no orders is ``empty``.
    """
    status = col("status")
    is_invalid = ~status.isin("blank", "ok")
    file_stats = checked_lines.groupBy("file_name").agg(
        count_if(status == "blank").alias("blank_lines"),
        count_if(status == "ok").alias("good_lines"),
        count_if(is_invalid).alias("bad_lines"),
        F.min(when(is_invalid, col("line_id"))).alias("first_bad_line_id"),
        F.min("time_us").alias("earliest_us"),
        (F.max("time_us") - F.min("time_us")).alias("duration_us"),
    )
    file_status = (
        when(col("bad_lines") > 0, "bad")
        .when(col("good_lines") == 0, "empty")
        .otherwise("ok")
    )
    return file_stats.withColumn("verdict", file_status)


def _with_send_times(
    orders: DataFrame, start_us: int, earliest_us: Column
) -> DataFrame:
    """Add send times that preserve input order: an overdue row directly follows its predecessor."""
    offset_us = start_us - earliest_us
    previous_send_us = coalesce(col("latest_before_us") + offset_us, lit(start_us))
    target_us = col("time_us") + offset_us
    send_us = greatest(target_us, previous_send_us)
    scheduled = orders.withColumns(
        {
            "target_us": target_us,
            "send_us": send_us,
            "wait_us": send_us - previous_send_us,
        }
    )
    return scheduled.drop("latest_before_us")


def schedule_files(
    checked_lines: DataFrame, checked_files: DataFrame, start_us: int
) -> DataFrame:
    """Schedule the orders of each file that passed ``check_files`` as an independent replay.

    Adds ``target_us``, the start plus the order's offset from its file's earliest timestamp;
    ``send_us``, the running maximum of the targets; and ``wait_us``, the delay before sending. Both
    inputs are read twice, so they should be persisted.
    """
    orders = checked_lines.filter(col("status") == "ok").drop("status")
    valid_files = checked_files.filter(col("verdict") == "ok").select(
        "file_name", "earliest_us"
    )
    replayable_orders = join_lookup(
        orders, valid_files, ["file_name"], "inner", spread_by=["line_id"]
    )
    time_us = col("time_us")
    line_id = col("line_id")
    with_prior_max = with_prefix_aggregate(
        replayable_orders,
        "latest_before_us",
        F.max,
        time_us,
        line_id,
        ["file_name"],
        cheaper_rows=orders,
    )
    return _with_send_times(with_prior_max, start_us, col("earliest_us")).drop(
        "earliest_us"
    )


def schedule_archive(records: DataFrame, now: datetime) -> DataFrame:
    """Like ``schedule_files`` for archived orders, as one sequence in ``arrival_no`` order.

    Orders with no event time or from an unset clock are dropped; they would add decades of delay.
    """
    orders = records.filter(col("event_time") >= lit(MIN_VALID_EVENT_TIME)).withColumn(
        "time_us", unix_micros("event_time")
    )
    earliest_us = orders.agg(F.min("time_us")).first()[0]
    if earliest_us is None:
        raise EmptyReplayError("The archive holds no order with a usable time.")
    with_prior_max = with_prefix_aggregate(
        orders, "latest_before_us", F.max, col("time_us"), col("arrival_no")
    )
    return _with_send_times(with_prior_max, next_full_minute_us(now), lit(earliest_us))


def restamp(schedule: DataFrame, sent_us: Column, time_zone: str) -> DataFrame:
    """Convert scheduled lines to messages, setting ``timestamp`` to ``sent_us`` in ``time_zone``.

    Messages arrive in order of scheduled send time. Each file acts as one partition, with its line
    ids as offsets, which breaks ties between messages with the same send time.
    """
    sent_at = timestamp_micros(sent_us)
    payload = json_text.replace_string_member(
        col("line_text"), "timestamp", col("stamp")
    )
    return schedule.withColumn(
        "stamp", format_zoned_timestamp(sent_at, time_zone)
    ).select(
        col("send_us").alias("arrival_no"),
        shiftrightunsigned(xxhash64("file_name"), 1).alias("partition_no"),
        col("line_id").alias("offset_no"),
        sent_at.alias("ingest_time"),
        payload.alias("payload"),
        "file_name",
        "stamp",
    )
