"""Tests for table storage: idempotent writes, failure recovery and compaction."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error, when

from ordertide.sources.tables import (
    AppendTable,
    DailyTable,
    KeyedTable,
    sum_by_key,
    keep_latest,
)
from ordertide.workspace import create_scratch_folder
from tests.compare import assert_rows
from tests.made_up import make_df

COUNTS_SCHEMA = "key STRING, count BIGINT"


def fail_on_poison_key(df):
    """Return the same rows, but fail any task that processes the key ``poison``."""
    count_col = when(col("key") == "poison", raise_error("lost")).otherwise(
        col("count")
    )
    return df.withColumn("count", count_col)


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), partition_by=["key"])
    df = make_df(spark, [("a", 1), ("b", 2)], COUNTS_SCHEMA)
    assert [table.append(df, label) for label in ("one", "one", "two")] == [
        True,
        False,
        True,
    ]
    assert_rows(table.read(), [("a", 1), ("b", 2)] * 2)
    assert_rows(table.read(["two"]), [("a", 1), ("b", 2)])
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_failed_upsert_commits_no_rows_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), sum_by_key(["key"]))
    df = make_df(spark, [("a", 1), ("b", 2), ("poison", 3)], COUNTS_SCHEMA)
    table.upsert(df, "first")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(fail_on_poison_key(df), "second")
    assert_rows(table.read(), [("a", 1), ("b", 2), ("poison", 3)])
    table.upsert(df, "second")
    assert_rows(table.read(), [("a", 2), ("b", 4), ("poison", 6)])


def test_insert_new_skips_existing_keys(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.insert_new(make_df(spark, [("a", 1)], COUNTS_SCHEMA), ["key"])
    table.insert_new(make_df(spark, [("a", 9), ("b", 2)], COUNTS_SCHEMA), ["key"])
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_older_version_never_replaces_a_newer_one(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), keep_latest(["key"], "version"))
    schema = "key STRING, version BIGINT, text STRING"
    table.upsert(
        make_df(spark, [("a", 5, None), ("a", 4, "old"), ("b", 1, "old")], schema)
    )
    table.upsert(make_df(spark, [("a", 3, "older"), ("b", 2, "new")], schema))
    assert_rows(table.read(), [("a", 5, None), ("b", 2, "new")])


def test_compaction_preserves_rows_and_committed_labels(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), sum_by_key(["key"]), compact_every=2)
    df = make_df(spark, [("a", 1), ("a", 1), (None, 1)], COUNTS_SCHEMA)
    for label in "12345":
        assert table.upsert(df, label)
    assert (tmp_path / "generation=1").exists()
    assert not table.upsert(df, "1")
    assert_rows(table.read(), [("a", 10), (None, 5)])


def test_many_small_upserts_trigger_compaction_of_large_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), sum_by_key(["key"]), compact_every=2, max_changes=4
    )
    table.upsert(
        spark.range(50_000).selectExpr("md5(string(id)) AS key", "1L AS count")
    )
    table.compact()
    generation_counts = []
    for _ in range(3):
        table.upsert(make_df(spark, [("a", 1)], COUNTS_SCHEMA))
        generation_counts.append(len(list(tmp_path.glob("generation=*"))))
    assert generation_counts == [2, 2, 3]
    assert_rows(table.read().agg(count("*"), F.sum("count")), [(50_001, 50_003)])


def test_interrupted_compaction_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), sum_by_key(["key"]))
    df = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    table.upsert(df)
    (tmp_path / "generation=1" / "_staging-lost").mkdir(parents=True)
    table.upsert(df)
    assert_rows(table.read(), [("a", 2)])
    table.compact()
    assert_rows(table.read(), [("a", 2)])


def test_daily_table_overwrites_only_the_partitions_written(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path))
    initial_rows = [("2025-06-08", 1), ("2025-06-09", 2), ("2025-06-09", 3)]
    for rows in (initial_rows, [("2025-06-09", 4)], []):
        daily_df = make_df(spark, rows, COUNTS_SCHEMA)
        table.replace_days(
            daily_df.select(col("key").cast("date").alias("event_date"), "count")
        )
    assert_rows(table.read(), [(date(2025, 6, 8), 1), (date(2025, 6, 9), 4)])


def test_missing_table_and_unsafe_label_raise_errors(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")


def test_scratch_folder_is_created_in_configured_checkpoint_dir(
    spark, configure, tmp_path
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", tmp_path)
    assert create_scratch_folder(spark).startswith(f"{tmp_path}/")
    assert len(list(tmp_path.iterdir())) == 1
