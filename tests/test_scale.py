"""Tests for cluster-scale behavior: efficient query plans, skew handling and fault tolerance."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    repeat,
    spark_partition_id,
    struct,
)

from ordertide.jobs.corrections import split_by_lateness
from ordertide.operators.lateness import mark_late
from ordertide.operators.lookup import BROADCAST_LIMIT_KEY, join_lookup, salted_join
from ordertide.operators.scan import FIRST_BLOCK_BITS, with_prefix_aggregate
from ordertide.operators.screen import pack_validated, validate_orders, unpacked
from ordertide.operators.totals import as_orders, order_count, window_totals
from ordertide.plans.catalog import PLANS
from ordertide.reports.quality import find_duplicate_ids
from ordertide.sources.archive import DELIVERY_MS_KEY, Archive
from ordertide.sources.filesystem import Location
from ordertide.sources.tables import AppendTable, KeyedTable, sum_by_key
from ordertide.streaming.seen import SeenOrders
from ordertide.workspace import materialize_steps
from tests.compare import assert_rows
from tests.made_up import BASE_TIME_MS, time_at, make_df, make_messages, order_json

ROW_COUNT = 300_000


@pytest.fixture
def plan_of(capsys, configure):
    """Provide a function that returns a DataFrame's untruncated physical plan."""
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1_000)

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_records(spark):
    """Return skewed orders: a third share one ID, country and event time, and arrive late."""
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id * 100 AS arrival_no",
        "IF(id % 3 = 2, 'HOT', string(id)) AS order_id",
        f"timestamp_millis({BASE_TIME_MS} + IF(id % 3 = 2, -120000, id)) AS event_time",
        "IF(id % 3 = 2, 'US', string(id % 50)) AS country",
        "1D AS amount",
    )


def test_minute_totals_prune_columns_and_aggregate_before_shuffle(
    spark, small_archive, plan_of
):
    plan = plan_of(PLANS["minute_totals"](spark, small_archive))
    assert (
        "ReadSchema: struct<event_time:timestamp,country:string,amount:double>" in plan
    )
    assert "PushedFilters: [IsNotNull(country), IsNotNull(event_time)]" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_sum")


@pytest.mark.parametrize(
    "name",
    [
        "extract_event_times",
        "check_order_files",
        "load_order_lines",
        "decode_aggregates",
    ],
)
def test_filter_pushdown_does_not_duplicate_json_parsing(
    spark, small_archive, plan_of, name
):
    plan = plan_of(PLANS[name](spark, small_archive))
    (parse_node,) = (node for node in plan.split("+- ") if "from_json(" in node)
    assert parse_node.startswith("Project")


@pytest.mark.parametrize(
    "name", ["duplicate_orders", "reemitted_windows", "daily_totals_decimal"]
)
def test_plan_uses_hash_aggregation_without_sorting(
    spark, small_archive, plan_of, name
):
    assert "Sort" not in plan_of(PLANS[name](spark, small_archive))


@pytest.mark.parametrize(
    "name",
    [
        "replay_delivery_audit",
        "watermark_delay_sweep",
        "silent_spells",
        "running_daily_totals",
    ]
    + ["partition_watermark_lateness", "forecast_hourly_totals", "nation_daily_totals"],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_archive, plan_of, name):
    plan = plan_of(PLANS[name](spark, small_archive))
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)


def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_LIMIT_KEY, 10_000)
    df = spark.range(100)
    for width, expect_broadcast in ((10, True), (1000, False)):
        text_col = repeat(lit("x"), width)
        for value_col in (text_col, struct(text_col), array(text_col)):
            plan = plan_of(join_lookup(df, df.withColumn("value", value_col), ["id"]))
            assert ("BroadcastHashJoin" in plan) is expect_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = (
        ["hot"] * 90 + ["hot but unknown"] * 60 + [None] * 60 + ["rare", "", "unknown"]
    )
    df = make_df(spark, enumerate(keys), "number BIGINT, key STRING")
    lookup_rows = [("hot", 1), ("rare", 2), ("", 3), ("unused", 4), (None, 5)]
    lookup_df = make_df(spark, lookup_rows, "key STRING, value BIGINT")
    salted_df = salted_join(df, lookup_df, ["key"], how, spread_by=["number"])
    assert_rows(salted_df, df.join(lookup_df, ["key"], how).collect())


@pytest.mark.parametrize("hot", ["US", None])
def test_large_lookup_join_spreads_hot_key_across_partitions(
    configure, hot_records, hot
):
    configure(BROADCAST_LIMIT_KEY, 0)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    records_df = hot_records.replace("US", hot, "country")
    joined_df = join_lookup(
        records_df, records_df.groupBy("country").count(), ["country"]
    )
    count_exprs = count("*").alias("rows"), count("count").alias("matched")
    partition_stats = (
        joined_df.groupBy(spark_partition_id()).agg(*count_exprs).collect()
    )
    assert sum(stats.rows for stats in partition_stats) == ROW_COUNT
    assert sum(stats.matched for stats in partition_stats) == (
        ROW_COUNT if hot else ROW_COUNT * 2 // 3
    )
    assert max(stats.rows for stats in partition_stats) < ROW_COUNT / 10


def test_prefix_aggregate_spreads_long_sequence_across_partitions(
    configure, hot_records
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 64)
    prefix_counts_df = with_prefix_aggregate(
        hot_records, "before", F.sum, lit(1), col("arrival_no")
    )
    mismatch_count = count_if(coalesce("before", lit(0)) * 100 != col("arrival_no"))
    partition_stats = (
        prefix_counts_df.groupBy(spark_partition_id())
        .agg(order_count(), mismatch_count)
        .collect()
    )
    assert sum(stats.orders for stats in partition_stats) == ROW_COUNT
    assert not any(stats[2] for stats in partition_stats)
    assert (
        max(stats.orders for stats in partition_stats) < 5 * 2**FIRST_BLOCK_BITS / 100
    )


def test_mark_late_preserves_partitioning_of_skewed_orders(hot_records):
    marked_df = mark_late(as_orders(hot_records))
    partition_stats_df = marked_df.groupBy(spark_partition_id()).agg(
        order_count(), count_if("late")
    )
    assert_rows(
        [stats[1:] for stats in partition_stats_df.collect()],
        [(ROW_COUNT // 8, ROW_COUNT // 24)] * 8,
    )


def test_duplicate_report_counts_all_copies_of_hot_order_id(hot_records):
    copy_count = ROW_COUNT // 3
    expected = (
        "HOT",
        copy_count,
        200,
        (ROW_COUNT - 1) * 100,
        "retry",
        copy_count - 1.0,
    )
    assert_rows(find_duplicate_ids(hot_records), [expected])


def with_transient_task_failures(df):
    """Return the same rows, but fail each odd partition's first task attempt after one batch."""

    def inject_failure(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch
            if task_context.attemptNumber() == 0 and task_context.partitionId() % 2:
                raise ConnectionError("executor lost")

    return df.mapInArrow(inject_failure, df.schema)


def test_task_retries_do_not_double_count_or_duplicate_rows(
    spark, tmp_path, hot_records
):
    orders_df = with_transient_task_failures(as_orders(hot_records))
    stored_df = split_by_lateness(orders_df, str(tmp_path / "split"))
    assert_rows(
        stored_df.groupBy("late").count(),
        [(False, ROW_COUNT * 2 // 3), (True, ROW_COUNT // 3)],
    )

    table = KeyedTable(
        spark, str(tmp_path / "totals"), sum_by_key(["country", "window_start"])
    )
    table.upsert(window_totals(orders_df).drop("window_end"))
    assert table.read().agg(F.sum("total_amount")).first()[0] == ROW_COUNT


def test_batch_is_recomputed_after_cache_eviction(spark):
    packed_df = pack_validated(
        validate_orders(make_messages(spark, [order_json(amount=2), None])), "amount"
    )
    with unpacked(packed_df) as (orders_df, rejected_df):
        assert_rows(orders_df, [(2.0,)])
        spark.catalog.clearCache()
        assert_rows(rejected_df.select("offset_no", "reason"), [(1, "malformed")])


@pytest.mark.parametrize(
    "arrival_no", ["id", "id * 37 % 800"], ids=["in order", "scattered"]
)
def test_archive_is_delivered_in_order_and_in_few_files(
    spark, configure, tmp_path, arrival_no
):
    configure(DELIVERY_MS_KEY, 160)
    # Every seventh message has an ingest time that lags far behind its arrival order.
    ingest_time_expr = (
        "timestamp_millis(IF(arrival_no % 7 = 1, 0, arrival_no)) AS ingest_time"
    )
    ids_df = spark.range(800, numPartitions=8)
    records_df = ids_df.selectExpr(f"{arrival_no} AS arrival_no", ingest_time_expr)
    records_df.write.parquet(str(tmp_path / "order_records.parquet"))
    parts = Archive(spark, str(tmp_path)).in_arrival_order(
        "order_records", str(tmp_path)
    )
    summary_exprs = (count("*"), F.max("arrival_no"))
    delivery_stats = [
        tuple(spark.read.parquet(parts.path).agg(*summary_exprs).first()) for _ in parts
    ]
    assert delivery_stats == [
        (160 * part_count, 160 * part_count - 1) for part_count in range(1, 6)
    ]
    file_counts = [
        len(list(part.glob("*.parquet"))) for part in tmp_path.glob("delivered/part=*")
    ]
    assert max(file_counts) <= 3


def test_deduplication_scan_size_does_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    seen_orders = SeenOrders(spark, str(tmp_path))
    scanned_files = []
    original_read_folders = AppendTable.read_folders

    def track_reads(table, paths, label):
        scanned_files.extend(
            file for path in paths for file in Path(path).rglob("*.parquet")
        )
        return original_read_folders(table, paths, label)

    monkeypatch.setattr(AppendTable, "read_folders", track_reads)
    scan_costs = []
    for batch_id in range(50):
        # Ten minutes of new orders, plus a duplicate of the very first order.
        event_times = [
            time_at(60 * minute)
            for minute in (0, *range(10 * batch_id, 10 * batch_id + 10))
        ]
        batch_df = make_df(spark, zip(event_times), "event_time TIMESTAMP")
        scanned_files.clear()
        new_orders_df = seen_orders.add(batch_df, f"batch-{batch_id}")
        scan_costs.append(
            (len(scanned_files), sum(file.stat().st_size for file in scanned_files))
        )
    assert new_orders_df.count() == 10
    assert scan_costs[49] == pytest.approx(scan_costs[4], rel=0.1)


def test_materialize_steps_deletes_intermediate_results(spark, tmp_path):
    def double_ids(df):
        input_files.extend(df.inputFiles()[:1])
        return df.selectExpr("2 * id AS id")

    input_files = []
    spark.range(3).write.parquet(str(tmp_path / "given"))
    result_df = materialize_steps(
        spark.read.parquet(str(tmp_path / "given")), [double_ids] * 3
    )
    assert_rows(result_df, [(0,), (8,), (16,)])
    assert [Location(spark, file).exists() for file in input_files] == [
        True,
        False,
        False,
    ]
