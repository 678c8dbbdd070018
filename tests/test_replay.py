"""Tests for replay validation, scheduling and publishing, using synthetic order files."""

import json
import time
from collections import defaultdict
from datetime import timedelta, timezone
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, lit, substring_index, unix_micros

from ordertide.config import JobConfig, Windowing
from ordertide.functions.json_text import replace_string_member
from ordertide.jobs.replay import (
    ReplayPace,
    Replay,
    replay_and_aggregate_live,
    replay_folder,
)
from ordertide.operators.replay import (
    REPLAYED_MESSAGE_SCHEMA,
    EmptyReplayError,
    check_lines,
    next_full_minute_us,
    schedule_archive,
)
from ordertide.plans import replay as plans
from ordertide.schemas import ARCHIVE_SCHEMAS
from ordertide.sources.order_files import read_lines
from ordertide.sources.topics import ParquetFolder
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import time_at, make_df, order_json, generate_order_texts, read_table

EVENT_OFFSETS_SECONDS = (0, 30, 10, 70, 65)


def make_lines(spark, texts):
    rows = [(line_id, "orders.jsonl", text) for line_id, text in enumerate(texts)]
    return make_df(spark, rows, ARCHIVE_SCHEMAS["order_file_lines"])


@pytest.mark.parametrize("seconds", [0, 0.000001, 59.999999])
def test_replay_starts_at_the_next_full_minute(seconds):
    assert next_full_minute_us(time_at(seconds)) == brute_force.micros(time_at(60))


def test_out_of_order_record_is_scheduled_without_delay(spark):
    rows = [*enumerate(time_at(seconds - 9999) for seconds in EVENT_OFFSETS_SECONDS)]
    rows += [(7, None), (8, brute_force.EPOCH)]
    records_df = make_df(spark, rows, "arrival_no BIGINT, event_time TIMESTAMP")
    schedule = (
        schedule_archive(records_df, now=time_at(0)).orderBy("arrival_no").collect()
    )
    start_us = brute_force.micros(time_at(60))
    assert [(row.send_us - start_us) / 1e6 for row in schedule] == [0, 30, 30, 70, 70]
    assert [row.wait_us / 1e6 for row in schedule] == [0, 30, 0, 40, 0]


def test_line_validation_matches_reference_json_parser(spark):
    texts = generate_order_texts(20_000, seed=8)
    checked_df = check_lines(make_lines(spark, texts)).select(
        "line_id", "status", "time_us"
    )
    assert_rows(
        checked_df,
        [
            (line_id, *brute_force.parse_line(text))
            for line_id, text in enumerate(texts)
        ],
    )


def test_numeric_timestamp_is_rejected_even_if_valid_as_a_string(spark):
    timestamps = [
        '"20250608"',
        "20250608",
        "2025",
        '1,"timestamp":"2025"',
        '"2025","timestamp":2025',
    ]
    lines_df = make_lines(
        spark, [f'{{"order_id":"a","timestamp":{ts}}}' for ts in timestamps]
    )
    statuses = ["ok", "bad_timestamp", "bad_timestamp", "ok", "bad_timestamp"]
    assert_rows(
        check_lines(lines_df, "any_iso").select("line_id", "status"),
        enumerate(statuses),
    )


def test_replace_string_member_changes_only_the_top_level_timestamp(spark):
    texts = [
        text
        for text in generate_order_texts(20_000, seed=9)
        if brute_force.parse_line(text)[0] == "ok"
    ]
    rewritten_col = replace_string_member(col("line_text"), "timestamp", lit("new"))
    rows = make_lines(spark, texts).select("line_text", rewritten_col).collect()
    assert len(rows) > 5_000
    for before, after in rows:
        fields, padding = brute_force.parse_leading_object(before)
        assert brute_force.parse_leading_object(after) == (
            fields | {"timestamp": "new"},
            padding,
        )


def test_line_order_is_preserved_across_input_splits(spark, configure, tmp_path):
    files = {
        "a b.jsonl": [f"{'x' * (n % 7)}\r{n}" for n in range(900)],
        "c.jsonl": [""] * 3000,
    }
    for name, texts in files.items():
        (tmp_path / name).write_text("".join(f"{text}\n" for text in texts))
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines_df = read_lines(spark, [str(tmp_path)]).select("line_id", "line_text")
    assert_rows(
        lines_df, [line for texts in files.values() for line in enumerate(texts, 1)]
    )


def test_invalid_and_empty_files_are_fully_rejected_and_reported(spark, tmp_path):
    folder = tmp_path / "order files"
    folder.mkdir()
    files = {
        "good": f"{order_json(note='é')}\n\n",
        "bad": f"{order_json()}\n{order_json(timestamp='soon')}\n",
        "blank": "\n \n",
        "nothing": "",
    }
    for name, text in files.items():
        (folder / name).write_text(text)
    replay = Replay.from_files(spark, [str(folder)], "+03:00")
    replay.report_refused(str(tmp_path / "refused"))
    report_df = spark.read.parquet(str(tmp_path / "refused"))
    rejected_df = report_df.select(substring_index("file_name", "/", -1), "verdict")
    assert_rows(rejected_df, [("bad", "bad"), ("blank", "empty"), ("nothing", "empty")])

    topic = ParquetFolder(str(tmp_path / "orders"))
    for _ in range(2):
        replay.send(topic, time_at(0), label="monday")
    (message,) = topic.read(spark).collect()
    assert message.payload == order_json(
        timestamp="2025-06-08T13:01:00+03:00", note="é"
    ).replace('"timestamp": ', '"timestamp":')
    with pytest.raises(EmptyReplayError):
        Replay.from_files(spark, [str(folder / "bad")], "UTC")


def test_replay_folder_delivers_messages_in_send_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder = tmp_path / "order files"
    (folder / "shop+1").mkdir(parents=True)
    files = {
        "all é.jsonl": [n // 10 for n in range(300)],
        "shop+1/a.jsonl": EVENT_OFFSETS_SECONDS,
    }
    for name, event_offsets in files.items():
        (folder / name).write_text(
            "".join(f"\n{order_json(seconds)}" for seconds in event_offsets)
        )
    (folder / "empty.jsonl").touch()

    for _ in range(2):
        received_df = replay_folder(spark, str(folder), str(tmp_path), time_at(-1))
    rows = received_df.orderBy("offset_no").collect()
    assert len({row.offset_no for row in rows}) == len(rows) == 610
    for run_rows in (rows[:305], rows[305:]):
        assert all(a.send_us <= b.send_us for a, b in pairwise(run_rows))
        for name, event_offsets in files.items():
            due_us = [
                brute_force.micros(time_at(seconds))
                for seconds in accumulate(event_offsets, max)
            ]
            assert [row[1:3] for row in run_rows if row.file_name == name] == list(
                enumerate(due_us, 2)
            )
    rejected_df = spark.read.parquet(str(tmp_path / "refused_files")).select(
        "file_name"
    )
    assert_rows(rejected_df, [("empty.jsonl",)] * 2)


def run_live_replay(spark, topic, event_offsets, pace):
    """Replay in wall-clock time and return each message's timestamp as seconds since the start."""
    replay = Replay.from_lines(
        make_lines(spark, [order_json(s - 9999) for s in event_offsets]), "+03:00"
    )
    called_us = time.time_ns() // 1000
    start_us = replay.send_live(topic, pace)
    assert start_us > called_us and start_us % (pace.align_seconds * 1_000_000) == 0
    sent_df = (
        topic.read(spark)
        .orderBy("offset_no")
        .select(unix_micros("ingest_time"), "payload")
    )
    timestamps = [
        (sent_us, json.loads(payload)["timestamp"])
        for sent_us, payload in sent_df.collect()
    ]
    assert all(timestamp == format_stamp(sent_us) for sent_us, timestamp in timestamps)
    assert timestamps[-1][0] <= time.time_ns() // 1000
    return [(sent_us - start_us) / 1e6 for sent_us, _ in timestamps]


@pytest.mark.parametrize("speed", [1, 3000])
def test_live_replay_timestamps_orders_on_schedule(spark, tmp_path, speed):
    event_offsets = [0, 3, 3.4, 3.2, 3.8, 4.5, 6.5]
    topic = ParquetFolder(str(tmp_path), REPLAYED_MESSAGE_SCHEMA)
    pace = ReplayPace(speed, slice_seconds=5, align_seconds=2)
    send_offsets = run_live_replay(
        spark, topic, [seconds * speed for seconds in event_offsets], pace
    )
    assert all(
        due <= s < due + 5
        for s, due in zip(send_offsets, accumulate(event_offsets, max), strict=True)
    )
    gaps = [later - earlier for earlier, later in pairwise(send_offsets)]
    assert min(gaps) > 0 and gaps[1:5] == pytest.approx([0.4, 0, 0.4, 0.7], abs=0.25)


def test_lagging_live_replay_sends_overdue_orders_in_one_batch(spark, tmp_path):
    class SlowFirstPublishTopic(ParquetFolder):
        def publish(self, messages, label=None):
            time.sleep(0 if any(tmp_path.iterdir()) else 3)
            return super().publish(messages, label)

    topic = SlowFirstPublishTopic(str(tmp_path), REPLAYED_MESSAGE_SCHEMA)
    send_offsets = run_live_replay(
        spark, topic, [0, 0.5, 1, 1.5], ReplayPace(slice_seconds=0.25, align_seconds=1)
    )
    assert len(send_offsets) == 4 and send_offsets == sorted(send_offsets)
    assert len(list(tmp_path.iterdir())) == 2


def test_streaming_job_aggregates_live_replay(spark, tmp_path):
    texts = [order_json(0, 1), order_json(0, 2), order_json(5, 4)]
    config = JobConfig(
        str(tmp_path / "state"), folder=str(tmp_path), windowing=Windowing(500, 0)
    )
    replay = Replay.from_lines(make_lines(spark, texts), "+03:00")
    totals_df = replay_and_aggregate_live(
        replay, config, ReplayPace(slice_seconds=0.5, align_seconds=1)
    )
    assert sum(row.total_amount for row in totals_df.collect()) == 3
    assert spark.streams.active == []


def expected_messages(folder):
    """Map each line ID to its expected send offset from the start (microseconds) and JSON fields."""
    lines_by_file = defaultdict(list)
    for row in read_table(folder, "order_file_lines"):
        status, time_us = brute_force.parse_line(row["line_text"])
        if status != "blank":
            lines_by_file[row["file_name"]].append((time_us, row))
    expected = {}
    for lines in lines_by_file.values():
        times_us = [time_us for time_us, _ in lines]
        if None not in times_us:
            for latest_us, (_, row) in zip(
                accumulate(times_us, max), lines, strict=True
            ):
                fields, _ = brute_force.parse_leading_object(row["line_text"])
                expected[row["line_id"]] = (latest_us - min(times_us), fields)
    return expected


def format_stamp(epoch_us):
    time = brute_force.EPOCH + timedelta(microseconds=epoch_us)
    return time.astimezone(timezone(timedelta(hours=3))).isoformat()


@pytest.mark.parametrize("archive", ["sample_archive", "awkward_archive"])
def test_replay_plan_schedules_each_valid_file_independently(spark, request, archive):
    folder = request.getfixturevalue(archive)
    expected = expected_messages(folder)
    rows = plans.replay_order_files(spark, folder).collect()
    assert sorted(row.line_id for row in rows) == sorted(expected)
    for row in rows:
        offset_us, fields = expected[row.line_id]
        assert (
            row.send_us == brute_force.micros(plans.FILES_NOW) + 60_000_000 + offset_us
        )
        assert row.stamp == format_stamp(row.send_us)
        assert brute_force.parse_leading_object(row.payload)[0] == fields | {
            "timestamp": row.stamp
        }
