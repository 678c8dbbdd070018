"""Rerun and idempotency tests for the batch jobs."""

import math

import pytest

from ordertide.jobs.backfill import backfill_totals
from ordertide.jobs.corrections import LateCorrections, StoredTotals, split_by_lateness
from ordertide.jobs.rollup import roll_up
from ordertide.schemas import ARCHIVE_SCHEMAS
from ordertide.sources.topics import ParquetFolder
from tests.compare import assert_rows
from tests.made_up import BASE_TIME_MS, Inbox, make_df, order_json

ORDERS_SCHEMA = "arrival_no BIGINT, country STRING, event_ms BIGINT, amount DOUBLE"
ORDERS_WITH_LATE_ARRIVALS = [
    (1, "US", 0, 1.0),
    (2, "US", 65_000, 2.0),
    (3, "US", 9, 4.0),
    (4, "DE", 9, 8.0),
]
EMISSIONS_SCHEMA = ARCHIVE_SCHEMAS["aggregate_records"]


def test_backfill_rerun_overwrites_days_without_duplicating_quarantined_rows(
    spark, tmp_path
):
    inbox = Inbox(tmp_path / "orders")
    output = tmp_path / "output"
    topic = ParquetFolder(str(inbox.folder))
    inbox.send(order_json(10, 1), None, order_json(86_400, 2))
    backfill_totals(spark, topic, str(output))
    inbox.send(order_json(20, 4), order_json(country=None))
    totals = backfill_totals(spark, topic, str(output))
    assert_rows(
        totals.select("window_start", "total_amount", "orders"),
        [(BASE_TIME_MS, 5.0, 2), (BASE_TIME_MS + 86_400_000, 2.0, 1)],
    )
    quarantine = spark.read.parquet(str(output / "quarantine")).select(
        "offset_no", "reason"
    )
    assert_rows(quarantine, [(1, "malformed"), (4, "missing_key")])


def test_late_orders_are_written_to_separate_partition(spark, tmp_path):
    for _ in range(2):
        split_by_lateness(
            make_df(spark, ORDERS_WITH_LATE_ARRIVALS, ORDERS_SCHEMA),
            str(tmp_path),
            label="monday",
        )
    with pytest.raises(FileExistsError):
        split_by_lateness(
            make_df(spark, ORDERS_WITH_LATE_ARRIVALS[:2], ORDERS_SCHEMA), str(tmp_path)
        )
    for partition, arrival_nos in {"late=false": [1, 2], "late=true": [3, 4]}.items():
        (partition_dir,) = tmp_path.rglob(partition)
        assert_rows(
            spark.read.parquet(str(partition_dir)).select("arrival_no"),
            zip(arrival_nos),
        )


def test_late_order_merge_is_idempotent(spark, tmp_path):
    for _ in range(2):
        job = LateCorrections(spark, str(tmp_path))
        job.load(make_df(spark, ORDERS_WITH_LATE_ARRIVALS, ORDERS_SCHEMA), "monday")
        corrections = [
            ("US", 0, "update", 1.0, 5.0, 1),
            ("DE", 0, "insert", None, 8.0, 1),
        ]
        assert_rows(job.merge("monday"), corrections)
    assert_rows(
        job.totals.read(), [("US", 0, 5.0), ("US", 60_000, 2.0), ("DE", 0, 8.0)]
    )


def test_repair_is_idempotent(spark, tmp_path):
    stored_totals = [
        ("A", 9.0),
        ("A", 1.00005),
        ("B", 2.0),
        ("C", math.nan),
        ("D", 4.0),
        (None, 5.0),
    ]
    emissions = [
        (emit_no, country, 0, 60_000, total)
        for emit_no, (country, total) in enumerate(stored_totals)
    ]
    recomputed_df = make_df(
        spark,
        [("A", 0, 1.0), ("B", 0, 2.5), ("C", 0, math.nan), ("E", 0, 6.0)],
        "country STRING, window_start BIGINT, total_amount DOUBLE",
    )
    expected_totals = (1.00005, 2.5, math.nan, 4.0, 6.0)
    for expected_actions in (
        "same update same keep insert",
        "same same same keep same",
    ):
        job = StoredTotals(spark, str(tmp_path))
        job.seed(make_df(spark, emissions, EMISSIONS_SCHEMA))
        repaired_df = job.repair(recomputed_df).drop("window_start")
        assert_rows(
            repaired_df,
            zip("ABCDE", expected_totals, expected_actions.split(), strict=True),
        )


def test_rollup_rerun_overwrites_previous_output(spark, tmp_path):
    emissions = [(1, "US", 0, 60_000, 1.0), (2, "US", 3_600_000, 3_660_000, math.inf)]
    roll_up(make_df(spark, emissions, EMISSIONS_SCHEMA), str(tmp_path))
    updated_df = make_df(
        spark, [*emissions, (3, "US", 0, 60_000, 2.0)], EMISSIONS_SCHEMA
    )
    assert_rows(
        roll_up(updated_df, str(tmp_path)).drop("country"),
        [("hour", 0, 1, 0, 2.0), ("hour", 3_600_000, 1, 1, 0.0), ("day", 0, 2, 1, 2.0)],
    )
