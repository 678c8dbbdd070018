"""Tests for small-file compaction of a date-partitioned table, using synthetic rows."""

import math
import shutil
from datetime import date

import pytest

from ordertide.cli import main
from ordertide.sources import compaction
from ordertide.sources.compaction import CompactingTable, CompactionError
from tests.compare import assert_rows

SCHEMA = "order_id string, event_date date, amount double"
BUSY, QUIET = date(2025, 6, 8), date(1969, 12, 31)
DELIVERY = [
    ("a", BUSY, math.nan),
    ("a", BUSY, math.nan),
    (None, BUSY, 1.5),
    (" é", None, None),
]


@pytest.fixture
def table(spark, tmp_path):
    table = CompactingTable(spark, str(tmp_path / "a b"))
    for label, rows in enumerate([DELIVERY, DELIVERY, [*DELIVERY, ("q", QUIET, 2.0)]]):
        table.append(spark.createDataFrame(rows, SCHEMA).coalesce(1), str(label))
    return table


ROWS = [*DELIVERY * 3, ("q", QUIET, 2.0)]


def test_preserves_rows_and_skips_already_compact_partitions(spark, table):
    quiet_day_files = [file for file in table.read().inputFiles() if str(QUIET) in file]
    assert_rows(table.compact(), [(BUSY, 3, 1), (None, 3, 1), (QUIET, 1, 1)])
    files = table.read().inputFiles()
    assert len(files) == 3 and quiet_day_files[0] in files
    assert_rows(table.read(), ROWS)
    assert spark.read.parquet(table.commits.root.path).count() == len(ROWS)

    assert_rows(table.compact(), [(BUSY, 1, 1), (None, 1, 1), (QUIET, 1, 1)])
    assert sorted(table.read().inputFiles()) == sorted(files)


def test_compacted_table_accepts_appends_and_replaced_folders_can_be_deleted(
    spark, table
):
    table.compact()
    assert not table.append(spark.createDataFrame(DELIVERY, SCHEMA), "1")
    table.append(spark.createDataFrame([("b", BUSY, 3.0)], SCHEMA))
    assert_rows(table.read(), [*ROWS, ("b", BUSY, 3.0)])
    assert_rows(table.compact(), [(BUSY, 2, 1), (None, 1, 1), (QUIET, 1, 1)])
    replaced_folders = list(table.replaced_folders())
    assert len(replaced_folders) == 8
    for folder in replaced_folders:
        shutil.rmtree(folder)
    assert_rows(table.read(), [*ROWS, ("b", BUSY, 3.0)])


def test_splits_oversized_files(table):
    assert main(["compact", table.commits.root.path, "--max-file-rows", "2"]) == 0
    for day_stats in table.files_by_day().collect():
        min_files = math.ceil(day_stats.rows / 2)
        assert day_stats.largest <= 2 and min_files <= day_stats.files < 2 * min_files
    assert_rows(table.read(), ROWS)


def test_row_mismatch_aborts_compaction_and_keeps_original_files(table, monkeypatch):
    original_join = compaction.join_lookup
    original_files = sorted(table.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(
        CompactionError, match=str(BUSY)
    ):
        patch.setattr(
            compaction,
            "join_lookup",
            lambda *args, **kwargs: original_join(*args, **kwargs).fillna(""),
        )
        table.compact()
    assert sorted(table.read().inputFiles()) == original_files
    table.compact()
    assert_rows(table.read(), ROWS)
