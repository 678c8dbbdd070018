"""Tests comparing approximate aggregations and models with exact results and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean, mean, pstdev

import numpy as np
import pytest

from ordertide.models.clipping import sigma_clip_amounts
from ordertide.models.clusters import cluster_daily_profiles
from ordertide.models.forecast import backtest_last_full_day, forecast_day
from ordertide.operators.lookup import BROADCAST_LIMIT_KEY
from ordertide.operators.totals import as_orders
from ordertide.plans import estimates as plans
from ordertide.reports.estimates import (
    estimate_amount_quantiles,
    estimate_distinct_ids,
    find_frequent_ids,
)
from ordertide.reports.trends import smooth_hourly_totals
from tests.brute_force import micros
from tests.compare import assert_rows
from tests.made_up import time_at, make_df, read_table, write_archive

HOUR_MS, DAY_MS = 3_600_000, 86_400_000


@pytest.fixture(params=["sample_archive", "awkward_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_archive", "sample_archive"])
def realistic_archive(request):
    return request.getfixturevalue(request.param)


def read_archived_orders(archive_dir):
    rows = read_table(archive_dir, "order_records")
    valid_rows = [
        row
        for row in rows
        if row["country"] is not None and row["event_time"] is not None
    ]
    return [row | {"event_ms": micros(row["event_time"]) // 1000} for row in valid_rows]


def is_finite(row):
    return row["amount"] is not None and math.isfinite(row["amount"])


def assert_quantiles(estimates, values, quantiles, rank_error):
    values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(1, math.floor((quantile - rank_error) * count))
        max_rank = min(count, math.ceil((quantile + rank_error) * count) + 1)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_distinct_counts_are_within_five_percent(spark, archive):
    groups = defaultdict(list)
    for row in read_archived_orders(archive):
        if row["order_id"] not in (None, "ERROR"):
            for period in (str(row["event_time"].date()), "all"):
                groups[row["country"], period].append(row["order_id"])
    rows = plans.approx_distinct_orders(spark, archive).collect()
    assert_rows(
        [row[:3] for row in rows], [(*key, len(ids)) for key, ids in groups.items()]
    )
    for row in rows:
        assert row.distinct_orders == pytest.approx(
            len(set(groups[row[:2]])), rel=0.05, abs=2
        )


def test_amount_quantiles_are_within_their_rank_error(spark, archive):
    groups = defaultdict(list)
    for row in filter(is_finite, read_archived_orders(archive)):
        groups[row["country"], row["event_time"].date()].append(row["amount"])
    rows = plans.approx_amount_quantiles(spark, archive).collect()
    assert_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in groups.items()]
    )
    for row in rows:
        assert_quantiles(row[3:], groups[row[:2]], (0.5, 0.9, 0.99), 0.005)


def test_lag_quantiles_are_within_their_rank_error(spark, archive):
    lags, max_event_ms = defaultdict(list), -math.inf
    for row in read_archived_orders(archive):
        max_event_ms = max(max_event_ms, row["event_ms"])
        lags[row["country"]].append(max_event_ms - row["event_ms"])
    rows = plans.approx_delay_quantiles(spark, archive).collect()
    counts = [
        (key, len(group), sum(lag > 5000 for lag in group))
        for key, group in lags.items()
    ]
    assert_rows([row[:3] for row in rows], counts)
    for row in rows:
        assert_quantiles(row[3:], lags[row.country], (0.9, 0.95, 0.99), 0.002)


def test_estimates_are_accurate_for_large_group_across_partitions(spark):
    records_df = spark.range(600_000, numPartitions=40).selectExpr(
        "'US' AS country",
        "timestamp_millis(id * 400) AS event_time",
        "CAST(id * 7919 % 216000 AS DOUBLE) AS amount",
        "CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id < 900 THEN '' ELSE string(id) END AS order_id",
    )
    overall = (
        estimate_distinct_ids(as_orders(records_df)).filter("period = 'all'").first()
    )
    assert overall.distinct_orders == pytest.approx(399_402, rel=0.03)
    first_day = estimate_amount_quantiles(records_df).orderBy("event_date").first()
    assert_quantiles(first_day[3:], range(216_000), (0.5, 0.9, 0.99), 0.005)
    assert_rows(find_frequent_ids(records_df), [("HOT", 200_000), ("", 600)])


def reference_clipped_stats(amounts):
    retained, passes = amounts, 0
    while passes < 10:
        mean_amount, threshold = mean(retained), 3 * pstdev(retained) + 0.0001
        inliers = [
            amount for amount in retained if abs(amount - mean_amount) <= threshold
        ]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    return (
        passes,
        len(retained),
        len(amounts) - len(retained),
        mean(retained),
        min(retained),
        max(retained),
    )


def test_sigma_clipping_matches_iterative_reference(spark, archive):
    groups = defaultdict(list)
    for row in filter(is_finite, read_table(archive, "order_records")):
        groups[row["country"]].append(row["amount"])
    expected = [
        (key, *reference_clipped_stats(group))
        for key, group in groups.items()
        if key is not None
    ]
    assert_rows(plans.clipped_amount_stats(spark, archive), expected)


def test_sigma_clipping_matches_reference_without_broadcast(spark, configure):
    configure(BROADCAST_LIMIT_KEY, 0)
    groups = {"hot": [*map(float, range(99)), 1e4], "rare": [1.0]}
    rows = [(key, amount) for key, group in groups.items() for amount in group]
    stats_df = sigma_clip_amounts(make_df(spark, rows, "country STRING, amount DOUBLE"))
    assert_rows(
        stats_df,
        [(key, *reference_clipped_stats(group)) for key, group in groups.items()],
    )


def test_sigma_clipping_is_numerically_stable_with_extreme_amounts(spark):
    groups = {
        "single": [5.0],
        "far from zero": [1e9 + cents / 100 for cents in (*range(50), 900)],
        "commonest is an outlier": [1e15, 1e15, 300.0, *map(float, range(60))],
        "square overflows": [*map(float, range(100)), 1e200],
        "outlier behind outliers": [*map(float, range(100)), 900.0, -1e300, 1e307],
        "never settles": [0.0] * 30 + [10.0**power for power in range(1, 15)],
    }
    rows = [(key, amount) for key, group in groups.items() for amount in group]
    stats_df = sigma_clip_amounts(make_df(spark, rows, "country STRING, amount DOUBLE"))
    assert_rows(
        stats_df,
        [(key, *reference_clipped_stats(group)) for key, group in groups.items()],
    )


@pytest.mark.parametrize("weight", [0.2, 0.999])
def test_exponential_smoothing_matches_reference_over_multi_year_range(spark, weight):
    hours = [*range(-5, 2200, 3), 2300, 9000, 500_000]
    rows = [
        ("US", hour * HOUR_MS, 1e9 if hour == 1024 else float(hour % 17))
        for hour in hours
    ]
    expected, level, prev_start = [], rows[0][2], None
    for country, start, total in rows:
        if prev_start is not None:
            level = weight * total + level * (1 - weight) ** (
                (start - prev_start) // HOUR_MS
            )
        expected.append((country, start, total, level))
        prev_start = start
    orders_df = make_df(spark, rows, "country STRING, event_ms BIGINT, amount DOUBLE")
    assert_rows(smooth_hourly_totals(orders_df, weight), expected)


def assert_clusters_converged(rows, orders):
    hours_by_country = defaultdict(list)
    for country, event_ms in orders:
        hours_by_country[country].append(event_ms // HOUR_MS % 24)
    profiles = {
        country: np.bincount(hours, minlength=24) / len(hours)
        for country, hours in hours_by_country.items()
        if len(hours) >= 24
    }
    rows = sorted(rows)
    assert [row[:2] for row in rows] == [
        (key, len(hours_by_country[key])) for key in sorted(profiles)
    ]
    cluster_ids = list(dict.fromkeys(row.cluster_no for row in rows))
    assert cluster_ids == list(
        range(1, min(4, len(set(map(tuple, profiles.values())))) + 1)
    )
    centroids = [
        np.mean(
            [profiles[row.country] for row in rows if row.cluster_no == cluster_id],
            axis=0,
        )
        for cluster_id in cluster_ids
    ]
    for row in rows:
        distances = [
            math.dist(profiles[row.country], centroid) for centroid in centroids
        ]
        assert row.distance == pytest.approx(distances[row.cluster_no - 1], abs=1e-9)
        assert row.distance <= min(distances) + 1e-9


def test_each_country_is_assigned_to_nearest_centroid(spark, archive):
    orders = [
        (row["country"], row["event_ms"]) for row in read_archived_orders(archive)
    ]
    assert_clusters_converged(plans.cluster_countries(spark, archive).collect(), orders)


@pytest.mark.parametrize("peaks", [(3,), (3, 3, 3, 4, 4), (3, 4, 5, 6, 7, 3)])
def test_similar_profiles_leave_no_empty_clusters(spark, peaks):
    orders = [
        (f"C{i}", hour * HOUR_MS)
        for i, peak in enumerate(peaks)
        for hour in (*[5] * 20, *[peak] * 7)
    ]
    rows = cluster_daily_profiles(
        make_df(spark, orders, "country STRING, event_ms BIGINT")
    ).collect()
    assert_clusters_converged(rows, orders)


def write_modified_archive(target_dir, source_dir, get_overrides):
    rows = [
        tuple((row | get_overrides(row)).values())
        for row in read_table(source_dir, "order_records")
    ]
    return write_archive(target_dir, order_records=rows)


def test_forecast_beats_seasonal_naive_baseline(spark, realistic_archive):
    orders = read_archived_orders(realistic_archive)
    ingest_days = [micros(row["ingest_time"]) // 1000 // DAY_MS for row in orders]
    test_day, totals = max(ingest_days) - 1, Counter()
    for row in filter(is_finite, orders):
        totals[row["country"], row["event_ms"] // HOUR_MS * HOUR_MS] += row["amount"]
    training_days = range(min(ingest_days), test_day)
    countries = {
        row["country"] for row in orders if row["event_ms"] // DAY_MS in training_days
    }
    keys = [
        (country, test_day * DAY_MS + hour * HOUR_MS)
        for country in countries
        for hour in range(24)
    ]

    rows = plans.forecast_hourly_totals(spark, realistic_archive).collect()
    records_df = spark.read.parquet(f"{realistic_archive}/order_records.parquet")
    assert_rows(
        backtest_last_full_day(as_orders(records_df, finite=True), max_change=None),
        rows,
    )
    assert_rows([row[:3] for row in rows], [(*key, float(totals[key])) for key in keys])
    prev_day_totals = [totals[row.country, row.hour_start - DAY_MS] for row in rows]
    naive_error = sum(
        abs(r.actual_total - b) for r, b in zip(rows, prev_day_totals, strict=True)
    )
    assert (
        sum(abs(row.actual_total - row.forecast_total) for row in rows)
        < 0.9 * naive_error
    )
    assert sum(row.forecast_total for row in rows) == pytest.approx(
        sum(prev_day_totals), rel=0.5
    )


@pytest.mark.parametrize(("max_change", "expected"), [(None, 10.0), (0.25, 75.0)])
def test_forecast_after_spike_is_clamped_by_max_change(spark, max_change, expected):
    rows = [("US", day * DAY_MS, 100.0 if day == 6 else 10.0) for day in range(7)]
    history_df = make_df(
        spark, rows, "country STRING, hour_start BIGINT, total_amount DOUBLE"
    )
    forecasts = [
        ("US", 7 * DAY_MS + h * HOUR_MS, 0.0 if h else expected) for h in range(24)
    ]
    assert_rows(forecast_day(history_df, 7, max_change), forecasts)


def test_forecast_has_no_leakage_from_test_day(spark, tmp_path, small_archive):
    expected = (
        plans.forecast_hourly_totals(spark, small_archive)
        .drop("actual_total")
        .collect()
    )
    test_start_us = min(row.hour_start for row in expected) * 1000

    def inflate_test_amount(row):
        in_test_set = row["event_time"] and micros(row["event_time"]) >= test_start_us
        return {"amount": 1e6} if in_test_set else {}

    actual_df = plans.forecast_hourly_totals(
        spark, write_modified_archive(tmp_path, small_archive, inflate_test_amount)
    )
    assert_rows(actual_df.drop("actual_total"), expected)


def test_delay_risk_brier_score_is_on_par_with_partition_baseline(
    spark, realistic_archive
):
    orders = read_archived_orders(realistic_archive)
    split_time = max(row["ingest_time"] for row in orders) - timedelta(hours=72)
    train_labels, test_set = defaultdict(list), {}
    for row in orders:
        delayed = row["ingest_time"] - row["event_time"] > timedelta(seconds=5)
        if row["ingest_time"] > split_time:
            test_set[row["arrival_no"]] = (delayed, row["partition_no"])
        else:
            train_labels[row["partition_no"]].append(delayed)
    delay_rates = {
        partition: fmean(labels) for partition, labels in train_labels.items()
    }

    rows = plans.delay_risk_model(spark, realistic_archive).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(arrival_no, delayed) for arrival_no, (delayed, _) in test_set.items()],
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    baseline = fmean(
        (delayed - delay_rates[partition]) ** 2
        for delayed, partition in test_set.values()
    )
    assert fmean((row.delayed - row.risk) ** 2 for row in rows) <= 1.02 * baseline


def test_delay_risk_has_no_leakage_from_test_event_times(
    spark, tmp_path, small_archive
):
    expected = plans.delay_risk_model(spark, small_archive).drop("delayed").collect()
    test_arrivals = {row.arrival_no for row in expected}

    def override_test_time(row):
        return {"event_time": time_at(0)} if row["arrival_no"] in test_arrivals else {}

    actual_df = plans.delay_risk_model(
        spark, write_modified_archive(tmp_path, small_archive, override_test_time)
    )
    assert_rows(actual_df.drop("delayed"), expected)


def test_delay_risk_defaults_to_half_without_training_data(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path, order_records=[(1, 0, time_at(6), None, time_at(0), "US", None)]
    )
    assert_rows(plans.delay_risk_model(spark, archive_dir), [(1, True, 0.5)])
