"""Tests for event timestamps that are off by thousands of years, using synthetic orders."""

from datetime import UTC, datetime

import pytest

from ordertide.plans.catalog import PLANS
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, assert_within_lateness
from tests.made_up import BASE_TIME, make_message_rows, order_json, write_archive
from tests.test_plans import STATEMENTS

TIMES = [
    datetime(1, 1, 1, tzinfo=UTC),
    # A date skipped by the Julian-to-Gregorian calendar cutover.
    datetime(1582, 10, 10, 0, 0, 0, 1, tzinfo=UTC),
    BASE_TIME,
    datetime(9999, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    BASE_TIME,
]
ORDERS = [("US", brute_force.micros(ts) // 1000, 2.0**i) for i, ts in enumerate(TIMES)]


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    payloads = [
        order_json(amount=2**i, timestamp=ts.isoformat()) for i, ts in enumerate(TIMES)
    ]
    return write_archive(
        tmp_path_factory.mktemp("distant"),
        order_messages=make_message_rows(payloads),
        order_records=[
            (i, 0, BASE_TIME, "1", ts, "US", 2.0**i) for i, ts in enumerate(TIMES)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "land_orders_stream",
        "order_totals_backfill",
        "dedup_totals_stream",
        "drain_stopped_job",
    ]
    + [
        "watermark_delay_sweep",
        "window_closings",
        "silent_spells",
        "smoothed_hourly_totals",
    ],
)
def test_plan_matches_reference_sql(spark, archive, name):
    assert_matches_sql(PLANS[name](spark, archive), STATEMENTS[name], archive)


def test_watermark_advances_from_year_1_to_9999(spark, archive):
    totals_df = PLANS["order_totals_stream"](spark, archive)
    assert_within_lateness(totals_df, brute_force.closed_windows(ORDERS))


def test_timestamps_are_encoded_with_four_digit_years(spark, archive):
    encoded_df = PLANS["encode_orders"](spark, archive).select("timestamp_text")
    expected = (
        ts.isoformat(timespec="microseconds").replace("+00:00", "Z") for ts in TIMES
    )
    assert_rows(encoded_df, zip(expected))
