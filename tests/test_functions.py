"""Tests for timestamp and amount column functions."""

import math
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, unix_micros

from ordertide.functions import times
from ordertide.operators.totals import as_orders, cent_totals, window_totals
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import BASE_TIME_MS, TIMES, make_df

INSTANTS = [
    datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    datetime(2025, 10, 26, 0, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 10, 26, 1, 0, 0, 1_000, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=UTC),
]


def test_timestamp_parsers_match_reference(spark):
    texts, text_col = [*TIMES, None], col("text")
    parsed_cols = (
        times.parse_time(text_col),
        times.parse_time(text_col, "utc_only"),
        times.parse_loose_time(text_col),
    )
    parsed_df = make_df(spark, zip(texts), "text STRING").select(
        text_col, *map(unix_micros, parsed_cols)
    )
    expected = [
        (
            text,
            brute_force.valid_time_us(text),
            brute_force.valid_time_us(text) if str(text).endswith("Z") else None,
            brute_force.loose_time_us(text),
        )
        for text in texts
    ]
    assert_rows(parsed_df, expected)


@pytest.mark.parametrize(
    ("name", "zone"),
    [
        ("UTC", UTC),
        ("+03:00", timezone(timedelta(hours=3))),
        ("-00:30", timezone(timedelta(minutes=-30))),
        ("Europe/Berlin", ZoneInfo("Europe/Berlin")),
    ],
)
def test_formats_timestamps_in_given_time_zone(spark, name, zone):
    formatted_df = make_df(spark, zip(INSTANTS), "t TIMESTAMP").select(
        times.format_zoned_timestamp(col("t"), name)
    )
    assert_rows(formatted_df, [(ts.astimezone(zone).isoformat(),) for ts in INSTANTS])


def test_utc_format_truncates_fractional_seconds(spark):
    formatted_df = make_df(spark, zip(INSTANTS), "t TIMESTAMP").select(
        times.format_utc_timestamp(col("t"), 3)
    )
    assert_rows(
        formatted_df, [(f"{ts:%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z",) for ts in INSTANTS]
    )


def test_ntz_timestamps_and_dates_are_interpreted_as_utc(spark):
    rows = [("a", ts.replace(tzinfo=None), 1.0) for ts in INSTANTS]
    records_df = make_df(
        spark, rows, "country STRING, event_time TIMESTAMP_NTZ, amount DOUBLE"
    )
    expected = [brute_force.micros(ts) // 1000 for ts in INSTANTS]
    assert_rows(as_orders(records_df).select("event_ms"), zip(expected))
    dates_df = records_df.withColumn("event_time", col("event_time").cast("date"))
    assert_rows(
        as_orders(dates_df).select("event_ms"),
        [(ms - ms % 86_400_000,) for ms in expected],
    )
    with pytest.raises(TypeError):
        as_orders(records_df, time="amount")


def test_windows_are_half_open_and_aligned_to_the_epoch(spark):
    event_times = (-1, BASE_TIME_MS, BASE_TIME_MS + 59_999, BASE_TIME_MS + 60_000)
    rows = [("US", event_ms, 1.0) for event_ms in event_times]
    totals_df = window_totals(
        make_df(spark, rows, "country STRING, event_ms BIGINT, amount DOUBLE")
    )
    expected = [(-60_000, 1.0), (BASE_TIME_MS, 2.0), (BASE_TIME_MS + 60_000, 1.0)]
    assert_rows(
        totals_df, [("US", start, start + 60_000, total) for start, total in expected]
    )


def test_cent_rounding_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    values = [1.005, -1.005, 2.675, 0.004999, 1e-300, 999999999999999.9]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.uniform(0, 15), 3) for _ in range(4000)
    ]
    values += [round(value, 2) for value in values]
    rows = [(repr(value), 0, value) for value in {*values, 1e15, math.nan, -math.inf}]
    totals_df = cent_totals(
        make_df(spark, rows, "country STRING, event_ms BIGINT, amount DOUBLE")
    )
    actual = {
        row.country: (row.total_amount, row.skipped_orders)
        for row in totals_df.collect()
    }
    assert actual == {
        text: (
            (Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP), 0)
            if abs(value) < 1e15
            else (0, 1)
        )
        for text, _, value in rows
    }
