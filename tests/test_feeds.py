"""Tests that feed output is independent of micro-batch boundaries, input order and restarts."""

import math
from collections import defaultdict

import pytest

from ordertide.jobs.corrections import redrive
from ordertide.plans import feeds as plans
from ordertide.plans.messages import QUARANTINE_MESSAGES_SQL
from ordertide.schemas import ARCHIVE_SCHEMAS
from ordertide.sources.archive import DELIVERY_MS_KEY
from ordertide.sources.topics import JsonLinesFolder, ParquetFolder
from ordertide.streaming import feeds
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, assert_within_lateness
from tests.made_up import (
    BASE_TIME_MS,
    Inbox,
    time_at,
    uncommit_last_batch,
    make_message_rows,
    order_json,
    read_table,
    write_archive,
)


def run_feed(spark, work_dir, feed_class, table, batches):
    """Restart the feed for each batch, simulating a crash before the first checkpoint commit."""
    inbox = Inbox(work_dir / "inbox", ARCHIVE_SCHEMAS[table])
    source = ParquetFolder(str(inbox.folder), inbox.schema)
    for batch_index, rows in enumerate(batches):
        inbox.add(rows)
        feed = feed_class(spark, str(work_dir / "feed"))
        feed.start(source.read_stream(spark)).wait()
        if batch_index == 0:
            uncommit_last_batch(work_dir / "feed")
    return feed


def make_interleaved_parts(archive_dir, table):
    rows = [tuple(row.values()) for row in read_table(archive_dir, table)]
    return [rows[start::3] for start in (2, 0, 1)]


@pytest.mark.parametrize(
    ("feed_class", "table", "statement"),
    [
        (feeds.LiveTotals, "order_records", plans.LIVE_TOTALS_STREAM_SQL),
        (feeds.DeduplicatedTotals, "order_records", plans.DEDUP_TOTALS_STREAM_SQL),
        (feeds.LatestOrders, "order_records", plans.LATEST_ORDERS_STREAM_SQL),
        (feeds.CurrentTotals, "aggregate_messages", plans.AGGREGATE_TOPIC_UPSERT_SQL),
        (feeds.MessageQuality, "order_messages", plans.MESSAGE_QUALITY_STREAM_SQL),
    ],
    ids=["live", "distinct", "latest", "current", "quality"],
)
def test_incremental_output_matches_reference_sql(
    spark, tmp_path, awkward_archive, feed_class, table, statement
):
    feed = run_feed(
        spark,
        tmp_path,
        feed_class,
        table,
        make_interleaved_parts(awkward_archive, table),
    )
    table = feed.read().withColumnRenamed("place", "last_offset_no")
    assert_matches_sql(table, statement, awkward_archive)


def test_messages_are_ingested_or_quarantined_and_redrive_is_idempotent(
    spark, tmp_path, awkward_archive
):
    batches = make_interleaved_parts(awkward_archive, "order_messages")
    feed = run_feed(spark, tmp_path, feeds.OrderIngestion, "order_messages", batches)
    quarantined_df = feed.quarantine.read()
    projected_df = quarantined_df.select(
        "arrival_no", "partition_no", "offset_no", "reason", "payload"
    )
    assert_matches_sql(feed.read(), plans.LAND_ORDERS_STREAM_SQL, awkward_archive)
    assert_matches_sql(projected_df, QUARANTINE_MESSAGES_SQL, awkward_archive)

    expected = (
        feed.read().count() + quarantined_df.filter("reason = 'bad_timestamp'").count()
    )
    for _ in range(2):
        redrive(quarantined_df, feed.table)
        assert feed.read().count() == expected


def test_ingestion_writes_one_file_per_day_regardless_of_input_partitions(
    spark, tmp_path
):
    inbox = Inbox(tmp_path / "inbox")
    for _ in range(6):
        inbox.send(order_json(0), order_json(86_400))
    feed = feeds.OrderIngestion(spark, str(tmp_path / "feed"))
    feed.start(ParquetFolder(str(inbox.folder)).read_stream(spark)).wait()
    assert (feed.read().count(), len(feed.read().inputFiles())) == (12, 2)


def test_invalid_aggregates_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic messages, each invalid for a different reason.
    payloads = ['{"country":"US","trace":1}', '{"totalAmount":1}', "oops"]
    rows = [(i, time_at(0), payload) for i, payload in enumerate(payloads)]
    feed = run_feed(spark, tmp_path, feeds.CurrentTotals, "aggregate_messages", [rows])
    reasons = ("unknown_field", "missing_key", "malformed")
    assert_rows(
        feed.quarantine.read().select("payload", "reason"),
        zip(payloads, reasons, strict=True),
    )


def test_alert_requires_twenty_messages_and_over_ten_percent_invalid(spark, tmp_path):
    counts_per_minute = [(17, 3), (18, 2), (10, 9)]
    rows = [
        (*position, time_at(60 * minute), payload)
        for minute, (num_valid, num_invalid) in enumerate(counts_per_minute)
        for *position, _, payload in make_message_rows(
            [order_json()] * num_valid + [None] * num_invalid
        )
    ]
    feed = run_feed(spark, tmp_path, feeds.MessageQuality, "order_messages", [rows])
    assert [row.alert for row in sorted(feed.read().collect())] == [True, False, False]


def test_incoming_files_are_counted_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    # Synthetic exports with blank and malformed lines.
    files = {
        "a.jsonl": f"{order_json(10, 1)}\r\n \t\r\n\n{{broken\n{order_json(7200, 2)}",
        "b.jsonl": f"{order_json(20, 4)}\n",
    }
    for name, text in files.items():
        (input_dir / name).write_text(text)
        feed = feeds.FileTotals(spark, str(tmp_path / "feed"))
        feed.start(JsonLinesFolder(str(input_dir)).read_stream(spark)).wait()
        uncommit_last_batch(tmp_path / "feed")
    totals_df = feed.read().select("window_start", "total_amount", "orders")
    assert_rows(totals_df, [(BASE_TIME_MS, 5.0, 2), (BASE_TIME_MS + 7_200_000, 2.0, 1)])
    (quarantined_row,) = feed.quarantine.read().collect()
    assert (quarantined_row.payload, quarantined_row.reason) == ("{broken", "malformed")
    assert quarantined_row.file_name.endswith("a.jsonl")


def test_archived_files_are_ingested_incrementally_with_original_names(spark, tmp_path):
    file_names = [f"shop {n}/é+100%.jsonl" for n in range(6)]
    archive_dir = write_archive(
        tmp_path, order_file_lines=[(*e, "{broken") for e in enumerate(file_names)]
    )
    plans.order_files_totals_stream(spark, archive_dir, str(tmp_path / "feed"))
    quarantine = feeds.FileTotals(spark, str(tmp_path / "feed")).quarantine
    assert_rows(quarantine.read().select("file_name"), zip(file_names))
    assert len(quarantine.commits.labels()) == 2


def read_archived_orders(archive_dir, finite=False):
    for row in read_table(archive_dir, "order_records"):
        amount = row["amount"] or 0.0
        if row["country"] is not None and row["event_time"] is not None:
            event_ms = brute_force.micros(row["event_time"]) // 1000
            yield row["country"], event_ms, (
                0.0 if finite and not math.isfinite(amount) else amount
            )


@pytest.mark.parametrize("archive", ["awkward_archive", "small_archive"])
def test_sliding_totals_are_within_lateness_bounds(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    windows = brute_force.closed_windows(
        read_archived_orders(archive_dir), size=300_000, slide=60_000
    )
    assert_within_lateness(plans.sliding_totals_stream(spark, archive_dir), windows)


def make_records(*orders):
    return [
        (0, 0, time_at(0), "1", time_at(seconds), "US", amount)
        for seconds, amount in orders
    ]


def test_deduplication_reads_only_date_partitions_in_batch(spark, tmp_path):
    inbox = Inbox(tmp_path / "inbox", ARCHIVE_SCHEMAS["order_records"])
    feed = feeds.DeduplicatedTotals(spark, str(tmp_path / "feed"))

    def run_batch(*orders):
        inbox.add(make_records(*orders))
        feed.start(
            ParquetFolder(str(inbox.folder), inbox.schema).read_stream(spark)
        ).wait()

    run_batch((10, 1.0), (86_400, 2.0))
    (first_day_file,) = tmp_path.glob("feed/seen/*/event_date=2025-06-08/*.parquet")
    first_day_file.write_text("Corrupted for the test: reading this file fails.")
    run_batch((86_400, 2.0), (86_401, 4.0))
    assert_rows(feed.read().select("total_amount", "orders"), [(1.0, 1), (6.0, 2)])


def test_order_late_for_one_sliding_window_counts_in_the_others(spark, tmp_path):
    batches = [
        make_records((10, 1.0)),
        make_records((65, 0.0)),
        make_records((20, 2.0), (125, 0.0)),
    ]
    feed = run_feed(spark, tmp_path, feeds.SlidingTotals, "order_records", batches)
    totals_df = feed.read().select("window_end", "total_amount")
    assert_rows(
        totals_df, [(BASE_TIME_MS + 60_000, 1.0), (BASE_TIME_MS + 120_000, 3.0)]
    )


def test_hourly_rollup_is_emitted_once_with_minutes_from_all_runs(spark, tmp_path):
    batches = [
        make_records((10, 1.0), (20, 2.0), (30, math.nan)),
        make_records((3599, 2.5), (3604.999, 9.0)),
        make_records((40, 100.0), (3605, 9.0)),
        make_records((3700, 9.0)),
    ]
    feed = run_feed(spark, tmp_path, feeds.HourlyPeaks, "order_records", batches)
    assert_rows(feed.read(), [("US", BASE_TIME_MS, 2, 5.5, 3.0)])


@pytest.mark.parametrize("archive", ["awkward_archive", "small_archive"])
def test_single_batch_hourly_rollup_includes_every_order(
    spark, request, configure, archive
):
    configure(DELIVERY_MS_KEY, 2**50)
    archive_dir = request.getfixturevalue(archive)
    orders = list(read_archived_orders(archive_dir, finite=True))
    minute_totals = defaultdict(list)
    for (country, start), (on_time, late) in brute_force.closed_windows(orders).items():
        minute_totals[country, start - start % 3_600_000].append(sum(on_time + late))
    expected = [
        (
            *key,
            len(minute_totals[key]),
            sum(minute_totals[key]),
            max(minute_totals[key]),
        )
        for key in brute_force.closed_windows(orders, size=3_600_000)
    ]
    assert_rows(plans.minute_to_hour_stream(spark, archive_dir), expected)
