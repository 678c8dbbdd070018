"""Tests for rerunning plans in the same folder after a completed or failed run."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from ordertide.plans import streams
from ordertide.plans.catalog import PLANS
from ordertide.sources.archive import (
    BATCH_BYTES_KEY,
    DELIVERY_MS_KEY,
    InputChangedError,
)
from ordertide.streaming.totals_job import TotalsJob
from tests.compare import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    "name",
    [
        "order_totals_stream",
        "order_files_totals_stream",
        "live_totals_stream",
        "replay_to_totals",
    ]
    + [
        "replay_order_files",
        "encode_orders",
        "encode_aggregates",
        "quarantine_messages",
    ],
)
def test_rerun_is_idempotent(spark, tmp_path, small_archive, name):
    first_run_rows = PLANS[name](spark, small_archive, str(tmp_path)).collect()
    assert first_run_rows
    assert_rows(PLANS[name](spark, small_archive, str(tmp_path)), first_run_rows)


def append_table_copies(source, table, folder):
    """On each iteration, add a copy of the table's file under ``folder`` and yield that folder."""
    (folder / f"{table}.parquet").mkdir(parents=True)
    for name in ("first", "second"):
        shutil.copyfile(
            f"{source}/{table}.parquet", folder / f"{table}.parquet/{name}.parquet"
        )
        yield str(folder)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("late_corrections_merge", "order_records"),
        ("split_late_orders", "order_records"),
        ("encode_orders", "order_records"),
        ("sliding_totals_stream", "order_records"),
        ("encode_aggregates", "aggregate_records"),
        ("replay_order_files", "order_file_lines"),
        ("replay_to_totals", "order_file_lines"),
        ("order_files_totals_stream", "order_file_lines"),
        ("order_totals_stream", "order_messages"),
        ("drain_open_windows", "order_messages"),
    ],
)
def test_rerun_raises_when_archive_has_new_files(
    spark, tmp_path, small_archive, name, table
):
    archives = append_table_copies(small_archive, table, tmp_path / "archive")
    PLANS[name](spark, next(archives), str(tmp_path / "output"))
    with pytest.raises(InputChangedError):
        PLANS[name](spark, next(archives), str(tmp_path / "output"))


def test_live_stream_ingests_new_files_but_rejects_modified_files(
    spark, tmp_path, small_archive
):
    def run_and_count_orders(archive):
        totals_df = PLANS["live_totals_stream"](
            spark, archive, str(tmp_path / "output")
        )
        return sum(row.orders for row in totals_df.collect())

    first_count, second_count = map(
        run_and_count_orders,
        append_table_copies(small_archive, "order_records", tmp_path),
    )
    assert second_count == 2 * first_count > 0
    (tmp_path / "order_records.parquet/first.parquet").touch()
    with pytest.raises(InputChangedError):
        run_and_count_orders(str(tmp_path))


@pytest.mark.parametrize(
    "name",
    ["order_totals_stream", "order_totals_guarded_stream", "sliding_totals_stream"]
    + ["minute_to_hour_stream", "stream_progress_report"],
)
def test_late_order_handling_is_independent_of_batch_size(
    spark, configure, sample_archive, name
):
    def run_plan():
        result_df = PLANS[name](spark, sample_archive)
        return result_df.drop("run_id", "started_ms", "duration_ms").collect()

    baseline_rows = run_plan()
    configure(BATCH_BYTES_KEY, 50_000)
    assert_rows(run_plan(), baseline_rows)
    configure(DELIVERY_MS_KEY, 2**50)
    with pytest.raises(AssertionError):
        assert_rows(run_plan(), baseline_rows)


def test_multi_batch_run_resumes_after_failure(
    spark, configure, tmp_path, monkeypatch, small_archive
):
    configure(BATCH_BYTES_KEY, 15_000)
    original_publish, labels = TotalsJob.publish, []

    def fail_on_second_batch(job, totals, label):
        labels.append(label)
        if len(labels) == 2:
            raise ConnectionError("the output topic is down")
        return original_publish(job, totals, label)

    monkeypatch.setattr(TotalsJob, "publish", fail_on_second_batch)
    with pytest.raises(StreamingQueryException, match="is down"):
        streams.order_totals_resume(spark, small_archive, str(tmp_path))
    totals_df = streams.order_totals_resume(spark, small_archive, str(tmp_path))
    assert_matches_sql(totals_df, streams.ORDER_TOTALS_RESUME_SQL, small_archive)
    assert [label[-1] for label in labels] == ["0", "1", "1", "2"]
