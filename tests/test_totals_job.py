"""Tests for the totals job with and without exact lateness handling, using synthetic messages."""

import json
import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from ordertide.config import GUARDED, JobConfig, OrderRules, Windowing
from ordertide.jobs.drain import drain
from ordertide.plans import streams
from ordertide.sources.archive import DELIVERY_MS_KEY
from ordertide.sources.topics import ParquetFolder
from ordertide.streaming.exact_totals import ExactTotalsJob
from ordertide.streaming.totals_job import TotalsJob
from tests import brute_force
from tests.compare import assert_rows, assert_within_lateness
from tests.made_up import (
    BASE_TIME_MS,
    Inbox,
    uncommit_last_batch,
    order_json,
    read_table,
)

BOTH_JOBS = pytest.mark.parametrize("job_class", [TotalsJob, ExactTotalsJob])


class JobHarness:
    """Sends messages to a folder-backed topic and restarts the job for each delivery."""

    def __init__(self, spark, folder, job_class=TotalsJob, **config_overrides):
        self.inbox = Inbox(folder / "orders")
        self.config = JobConfig(
            str(folder / "state"), folder=str(folder), **config_overrides
        )
        self.new_job = lambda: job_class(spark, self.config)

    def deliver(self, *payloads):
        if payloads:
            self.inbox.send(*payloads)
        self.job = self.new_job()
        self.job.start().wait()

    def totals(self):
        """Return sorted (country, window start in seconds after ``BASE_TIME_MS``, total) tuples."""
        rows = self.job.published().collect()
        return sorted(
            (r.country, (r.window_start - BASE_TIME_MS) // 1000, r.total_amount)
            for r in rows
        )


@BOTH_JOBS
def test_window_closes_exactly_five_seconds_after_its_end(spark, tmp_path, job_class):
    harness = JobHarness(spark, tmp_path, job_class)
    harness.deliver(order_json(10, 1.5), order_json(64.999, country="DE"))
    assert harness.totals() == []
    harness.deliver(order_json(59.999, 100), order_json(65, country="DE"))
    lines = [
        path.read_text() for path in (tmp_path / "processed-orders").rglob("part-*")
    ]
    expected = {
        "country": "US",
        "windowStart": BASE_TIME_MS,
        "windowEnd": BASE_TIME_MS + 60_000,
    }
    assert (
        "".join(lines)
        == json.dumps(expected | {"totalAmount": 101.5}).replace(" ", "") + "\n"
    )


@BOTH_JOBS
def test_late_order_does_not_reopen_a_published_window(spark, tmp_path, job_class):
    harness = JobHarness(spark, tmp_path, job_class)
    harness.deliver(order_json(10), order_json(65))
    harness.deliver(order_json(50, 100), order_json(66), order_json(180))
    assert harness.totals() == [("US", 0, 1.0), ("US", 60, 2.0)]


@BOTH_JOBS
def test_handles_placeholders_fallbacks_and_pre_epoch_first_order(
    spark, tmp_path, job_class
):
    harness = JobHarness(spark, tmp_path, job_class)
    null_key_order = order_json(9000, country=None)
    pre_epoch_order = order_json(amount=7, timestamp="1969-12-31T23:59:59.999Z")
    harness.deliver(
        pre_epoch_order,
        "oops",
        None,
        null_key_order,
        order_json(timestamp="soon"),
        order_json(65),
    )
    assert harness.totals() == [
        ("UNKNOWN", 0, 0.0),
        ("US", -60 - BASE_TIME_MS // 1000, 7.0),
        ("US", 0, 1.0),
    ]
    assert_rows(
        harness.job.quarantine.read().select("reason", "payload"),
        [("missing_key", null_key_order)],
    )


def test_guarded_rules_prevent_future_order_from_closing_windows(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, rules=GUARDED)
    harness.deliver(order_json(-50), order_json(86_400), "oops")
    assert harness.totals() == []
    harness.deliver(order_json(-40), order_json(5))
    assert harness.totals() == [("US", -60, 2.0)]
    reasons_df = harness.job.quarantine.read().select("offset_no", "reason")
    assert_rows(reasons_df, [(1, "future_timestamp"), (2, "malformed")])


@BOTH_JOBS
def test_each_message_is_read_once_for_both_outputs(
    spark, tmp_path, monkeypatch, job_class
):
    read_count = spark.sparkContext.accumulator(0)
    original_read_stream = ParquetFolder.read_stream
    tracked_payload = udf(lambda payload: read_count.add(1) or payload)("payload")
    monkeypatch.setattr(
        ParquetFolder,
        "read_stream",
        lambda *args: original_read_stream(*args).withColumn(
            "payload", tracked_payload
        ),
    )
    harness = JobHarness(spark, tmp_path, job_class, rules=GUARDED)
    harness.deliver(order_json(-50), order_json(86_400), "oops", order_json(5))
    assert (harness.totals(), harness.job.quarantine.read().count()) == (
        [("US", -60, 1.0)],
        2,
    )
    assert read_count.value == 4


@BOTH_JOBS
def test_reprocessed_batch_does_not_duplicate_totals_or_quarantined_rows(
    spark, tmp_path, job_class
):
    harness = JobHarness(spark, tmp_path, job_class)
    harness.deliver(order_json(10), order_json(country=None), order_json(65, 2))
    uncommit_last_batch(tmp_path / "state")
    harness.deliver(order_json(70, 4), order_json(125))
    assert harness.totals() == [("US", 0, 1.0), ("US", 60, 6.0)]
    assert harness.job.quarantine.read().count() == 1


@BOTH_JOBS
def test_recovers_from_publish_failure_without_data_loss(
    spark, tmp_path, monkeypatch, job_class
):
    def fail_publish(*_):
        raise ConnectionError("the output topic is down")

    harness = JobHarness(spark, tmp_path, job_class)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is down"
    ):
        patch.setattr(job_class, "publish", fail_publish)
        harness.deliver(order_json(10), order_json(65))
    assert spark.streams.active == []
    harness.deliver()
    assert harness.totals() == [("US", 0, 1.0)]


def test_batches_without_closed_windows_add_no_output_files(spark, tmp_path):
    harness = JobHarness(spark, tmp_path)
    harness.deliver(order_json(10))
    harness.deliver(order_json(20))
    for folder in ("processed-orders", "state/quarantine"):
        assert len(list((tmp_path / folder).iterdir())) == 1


def test_new_state_dir_reprocesses_from_the_earliest_message(spark, tmp_path):
    harness = JobHarness(spark, tmp_path)
    harness.deliver(order_json(10), order_json(65))
    harness.config = replace(harness.config, state_dir=str(tmp_path / "other-state"))
    harness.deliver()
    assert harness.totals() == [("US", 0, 1.0)] * 2


def test_rejects_state_from_different_windowing_or_job_type(spark, tmp_path):
    harness = JobHarness(spark, tmp_path)
    harness.deliver(order_json(10))
    wider_window_config = replace(harness.config, windowing=Windowing(size_ms=300_000))
    for job in (
        TotalsJob(spark, wider_window_config),
        ExactTotalsJob(spark, harness.config),
    ):
        with pytest.raises(ValueError, match="holds the state of"):
            job.start()


@pytest.mark.parametrize("wanted", [None, 3])
def test_state_partition_count_ignores_session_shuffle_partitions(
    spark, configure, tmp_path, wanted
):
    configure("spark.sql.shuffle.partitions", 2000)
    JobHarness(spark, tmp_path, state_partitions=wanted).deliver(order_json(10))
    partitions = list((tmp_path / "state/checkpoints/totals/state/0").glob("[0-9]*"))
    assert len(partitions) == (wanted or spark.sparkContext.defaultParallelism)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_malformed_message_stops_job_in_fail_mode(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, rules=OrderRules(on_malformed="fail"), trigger_seconds=0.1
    )
    with pytest.raises(StreamingQueryException, match="Malformed order message"):
        harness.deliver(order_json(), "oops")
    assert spark.streams.active == []


def make_out_of_order_events(count=90):
    """Generate orders with power-of-two amounts so each total identifies the orders it includes."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["US", "US", "DE"]),
            3 * i - rng.choice((0, 2, 5, 40)),
            2.0 ** (i % 28),
        )
        for i in range(count)
    ]


def run_in_parts(harness, orders, split_indices):
    for start, end in zip((0, *split_indices), (*split_indices, None), strict=True):
        harness.deliver(
            *(
                order_json(seconds, amount, country)
                for country, seconds, amount in orders[start:end]
            )
        )
    return [
        (country, BASE_TIME_MS + 1000 * seconds, amount)
        for country, seconds, amount in orders
    ]


@pytest.mark.parametrize("cuts", [(), (1, 33, 34)])
def test_exact_totals_are_independent_of_batch_boundaries(spark, tmp_path, cuts):
    harness = JobHarness(
        spark, tmp_path, ExactTotalsJob, windowing=Windowing(17_000, 3_000)
    )
    orders = run_in_parts(harness, make_out_of_order_events(), cuts)
    assert_rows(
        harness.job.published(), brute_force.exact_totals(orders, 17_000, 3_000)
    )


def test_watermarked_totals_include_all_on_time_orders(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, windowing=Windowing(17_000, 3_000))
    orders = run_in_parts(harness, make_out_of_order_events(), (20, 41, 70))
    assert_within_lateness(
        harness.job.published(), brute_force.closed_windows(orders, 17_000, 3_000)
    )


@BOTH_JOBS
def test_drain_publishes_the_open_windows_once(spark, tmp_path, job_class):
    harness = JobHarness(spark, tmp_path, job_class)
    harness.deliver(order_json(10), order_json(70, 2), order_json(124.999, 4, "DE"))
    assert [drain(harness.job).count() for _ in range(2)] == [2, 2]
    assert harness.totals() == [("DE", 120, 4.0), ("US", 0, 1.0), ("US", 60, 2.0)]
    with pytest.raises(ValueError, match="is drained"):
        harness.deliver(order_json(300))


@BOTH_JOBS
def test_drain_processes_backlog_without_rereading_expired_messages(
    spark, tmp_path, job_class
):
    harness = JobHarness(spark, tmp_path, job_class)
    harness.deliver(order_json(10), order_json(61, 2))
    (expired_file,) = harness.inbox.folder.iterdir()
    expired_file.unlink()
    harness.inbox.send(order_json(70, 4))
    drain(harness.job)
    assert harness.totals() == [("US", 0, 1.0), ("US", 60, 6.0)]


def test_progress_is_recorded_across_runs(spark, tmp_path):
    harness = JobHarness(spark, tmp_path)
    harness.deliver(order_json(10), order_json(65))
    harness.deliver(order_json(20))
    batches = (
        harness.job.progress.report(topic_messages=4).orderBy("batch_no").collect()
    )
    assert [
        (b.messages_read, b.backlog, b.published_totals, b.late_totals) for b in batches
    ] == [
        (2, 2, 0, 0),
        (0, 2, 1, 0),
        (1, 1, 0, 1),
    ]
    assert [b.watermark_ms for b in batches] == [
        None,
        BASE_TIME_MS + 60_000,
        BASE_TIME_MS + 60_000,
    ]
    assert batches[0].newest_event_ms == BASE_TIME_MS + 65_000


def test_progress_report_backlog_decreases_to_zero(spark, small_archive):
    batches = (
        streams.stream_progress_report(spark, small_archive)
        .orderBy("batch_no")
        .collect()
    )
    assert sum(b.messages_read for b in batches) == len(
        read_table(small_archive, "order_messages")
    )
    assert batches[0].backlog > batches[-1].backlog == 0
    assert len({b.run_id for b in batches}) == 1
    windows = brute_force.closed_windows(
        read_archived_orders(small_archive, guarded=False)
    )
    assert (
        sum(b.late_orders for b in batches)
        == sum(len(late) for _, late in windows.values())
        > 0
    )


def test_exact_job_reports_its_watermark_and_late_orders(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, ExactTotalsJob)
    harness.deliver(order_json(10), order_json(65), order_json(11))
    harness.deliver(
        order_json(20), order_json(21), order_json(22, 1, "DE"), order_json(61, 1, "DE")
    )
    column_names = "newest_event_ms watermark_ms open_totals published_totals late_totals late_orders"
    assert_rows(
        harness.job.progress_report().select(column_names.split()),
        [
            (BASE_TIME_MS + 65_000, None, 1, 1, 1, 1),
            (BASE_TIME_MS + 61_000, BASE_TIME_MS + 60_000, 2, 0, 2, 3),
        ],
    )


def read_archived_orders(folder, guarded):
    for message in read_table(folder, "order_messages"):
        parsed_order = brute_force.parse_order(message["payload"])
        _, timestamp, country, amount = parsed_order or (None, None, "UNKNOWN", 0.0)
        payload_time_us = brute_force.valid_time_us(timestamp)
        ingest_us = brute_force.micros(message["ingest_time"])
        event_ms = (ingest_us if payload_time_us is None else payload_time_us) // 1000
        is_valid = (
            payload_time_us is not None and event_ms * 1000 <= ingest_us + 60_000_000
        )
        if country is not None and (is_valid or not guarded):
            yield country, event_ms, amount


@pytest.mark.parametrize("guarded", [False, True])
@pytest.mark.parametrize(
    ("archive", "span_ms"), [("awkward_archive", 2**40), ("sample_archive", 7_200_000)]
)
def test_stream_plan_totals_stay_within_lateness_bounds(
    spark, request, configure, archive, span_ms, guarded
):
    configure(DELIVERY_MS_KEY, span_ms)
    folder = request.getfixturevalue(archive)
    plan = (
        streams.order_totals_guarded_stream if guarded else streams.order_totals_stream
    )
    windows = brute_force.closed_windows(read_archived_orders(folder, guarded))
    assert_within_lateness(plan(spark, folder), windows)
