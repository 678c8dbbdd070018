"""Test plans on small synthetic datasets, with hand-computed results on both sides of each boundary."""

import json
import math
from datetime import date, datetime

import pytest

from ordertide.plans.catalog import PLANS
from tests.compare import assert_rows
from tests.made_up import (
    BASE_TIME_MS,
    time_at,
    make_message_rows,
    order_json,
    write_archive,
)

MINUTE, HOUR, DAY = 60, 3600, 86_400
MIDNIGHT = -10 * HOUR
NAN, INF = math.nan, math.inf


def ms_at(seconds):
    return BASE_TIME_MS + round(1000 * seconds)


def record(seconds, amount=1.0, country="US", ingest=None, order_id="1"):
    """Build an order record with an event time `seconds` after 10:00. Ingest time defaults to event time."""
    return (
        time_at(seconds if ingest is None else ingest),
        order_id,
        time_at(seconds),
        country,
        amount,
    )


def make_emission(offset, minute, total, country="US"):
    return offset, country, ms_at(minute * MINUTE), ms_at((minute + 1) * MINUTE), total


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on order records (numbered from 0 in arrival order) or other tables."""

    def run_plan(plan_name, *records, **tables):
        rows = [(arrival_seq, 0, *values) for arrival_seq, values in enumerate(records)]
        return PLANS[plan_name](
            spark, write_archive(tmp_path, order_records=rows, **tables)
        )

    return run_plan


# The order at 64.999 s leaves the first one-minute window open, and the one at 65 s closes it.
WINDOW_CLOSING_RECORDS = [
    record(10, 1.0),
    record(64.999, 2.0),
    record(20, 4.0, ingest=65),
    record(65, 8.0, "DE", ingest=66.0009),
    record(59.999, 16.0, ingest=70),
    record(30, 32.0, "FR", ingest=71),
]


def test_window_closings(run):
    expected = [(ms_at(0), 3, 6000, 2, 2), (ms_at(60), None, None, 2, 0)]
    assert_rows(run("window_closings", *WINDOW_CLOSING_RECORDS), expected)


def test_on_time_totals(run):
    assert_rows(
        run("on_time_totals", *WINDOW_CLOSING_RECORDS),
        [("US", ms_at(0), ms_at(60), 5.0, 2)],
    )


def test_late_loss_by_day(run):
    day = date(2025, 6, 8)
    assert_rows(
        run("late_loss_by_day", *WINDOW_CLOSING_RECORDS, record(MIDNIGHT - 0.001, NAN)),
        [
            ("US", day, 4, 23.0, 1, 16.0, 0),
            ("DE", day, 1, 8.0, 0, 0.0, 0),
            ("FR", day, 1, 32.0, 1, 32.0, 1),
            ("US", date(2025, 6, 7), 1, 0.0, 1, 0.0, 1),
        ],
    )


def test_future_order_damage(run):
    result_df = run(
        "future_order_damage",
        record(60, ingest=0),
        record(65.000001, ingest=5, order_id="ahead"),
        record(6, 2.0),
        record(200, ingest=7, order_id="far ahead"),
        record(8, 4.0),
        record(70, 8.0),
        record(180, 16.0),
    )
    expected = [
        (1, "ahead", "US", 60_000_001, 2, 6.0),
        (3, "far ahead", "US", 193_000_000, 1, 8.0),
    ]
    assert_rows(result_df, expected)


def test_event_vs_arrival_totals(run):
    orders = record(0, 1.0, ingest=59.999), record(59.9, 2.0, ingest=60)
    result_df = run("event_vs_arrival_totals", *orders)
    assert_rows(
        result_df, [("US", ms_at(0), 3.0, 1.0, 1, 0), ("US", ms_at(60), 0.0, 2.0, 0, 1)]
    )


def test_topic_offset_audit(run):
    partition_offsets = [(0, 61), (0, 63), (0, 64), (0, 200), (0, 204), (1, 7)]
    rows = [
        (seq, *position, time_at(0), None)
        for seq, position in enumerate(partition_offsets)
    ]
    expected = [(0, 5, 61, 205, 3, 139, 135), (1, 1, 7, 8, 0, 0, 0)]
    assert_rows(run("topic_offset_audit", order_messages=rows), expected)


def test_top_countries_by_hour(run):
    totals = {"a": 5.00004, "Z": 5.0, "b": 5.00006, "C": 1.0, "D": 1.0, "E": 1.0}
    result_df = run(
        "top_countries_by_hour",
        *(record(HOUR - 1, total, country) for country, total in totals.items()),
    )
    expected = [
        (ms_at(0), rank, country, totals[country], 18.0001)
        for rank, country in enumerate("bZaCD", 1)
    ]
    assert_rows(result_df, expected)


def test_running_daily_totals(run):
    result_df = run(
        "running_daily_totals",
        record(-DAY - MINUTE, 1.0),
        record(-DAY + 59.999, 2.0),
        record(-DAY + MINUTE, 4.0),
        record(MIDNIGHT, 8.0),
        record(0, 16.0),
    )
    assert_rows(
        result_df,
        [
            ("US", ms_at(-DAY - MINUTE), 1.0, 1.0, 0.0),
            ("US", ms_at(-DAY), 2.0, 3.0, 0.0),
            ("US", ms_at(-DAY + MINUTE), 4.0, 7.0, 0.0),
            ("US", ms_at(MIDNIGHT), 8.0, 8.0, 0.0),
            ("US", ms_at(0), 16.0, 24.0, 3.0),
        ],
    )


def test_silent_spells_reports_inactivity_gaps(run):
    us_orders = [record(minute * MINUTE) for minute in (0, 60, 121)]
    de_orders = [
        record(seconds, country="DE") for seconds in (3600, 3660, 3670, 7200, 7260)
    ]
    expected = [("US", ms_at(61 * MINUTE), ms_at(121 * MINUTE), 60, 2)]
    assert_rows(run("silent_spells", *us_orders, *de_orders), expected)


def test_unusual_hourly_totals(run):
    # The median is 10 and the median absolute deviation is 1, so totals outside 10 +- 5.1891 are outliers.
    series = {
        "seven": [4.82, 9.0, 10.0, 10.0, 11.0, 11.0, 15.2],
        "six": [9.0, 10.0, 10.0, 11.0, 11.0, 99.0],
        "flat": [10.0] * 6 + [99.0],
    }
    orders = [
        record(i * DAY, total, country)
        for country, totals in series.items()
        for i, total in enumerate(totals)
    ]
    expected = [("seven", ms_at(6 * DAY), 15.2, 10.0, 5.2 / 1.4826)]
    assert_rows(run("unusual_hourly_totals", *orders), expected)


def test_event_type_minute_totals(run):
    events = [(124.999, "a", 9.0), (0, "a", 1.0), (59.999, "a", 2.0), (60, "a", 4.0)]
    events += [(1, "A", None), (999, None, 8.0)]
    rows = [
        (1, time_at(seconds).replace(tzinfo=None), *rest) for seconds, *rest in events
    ]
    expected = [("a", ms_at(0), ms_at(60), 3.0), ("A", ms_at(0), ms_at(60), 0.0)]
    assert_rows(run("event_type_minute_totals", events=rows), expected)


def test_nation_daily_totals(run):
    day_start = datetime(2025, 6, 8)
    day_end = datetime(2025, 6, 8, 23, 59, 59, 999_999)
    orders = [
        (1, 1, 5.0, day_start),
        (2, 2, -1.0, day_end),
        (3, 1, None, datetime(2025, 6, 9)),
    ]
    orders += [(4, 3, 9.0, day_start), (5, 4, 9.0, day_start), (6, 1, 9.0, None)]
    result_df = run(
        "nation_daily_totals",
        orders=orders,
        customer=[(1, 7), (2, 7), (3, 8)],
        nation=[(7, "PERU")],
    )
    start_ms, boundary_ms, end_ms = (ms_at(MIDNIGHT + days * DAY) for days in range(3))
    assert_rows(
        result_df,
        [("PERU", start_ms, boundary_ms, 4.0), ("PERU", boundary_ms, end_ms, 0.0)],
    )


def test_country_spellings(run):
    spellings = ["us", "us", "US", "US", "\tUs ", "é", "É", "DE", "DE\n"]
    result_df = run(
        "country_spellings",
        *(record(0, INF if s == "us" else 1.0, s) for s in spellings),
    )
    expected = [("us", 2, 0.0), ("US", 2, 2.0), ("\tUs ", 1, 1.0)]
    assert_rows(
        result_df, [(spelling, "US", "US", *rest) for spelling, *rest in expected]
    )


def test_replay_delivery_audit(run):
    def make_payload(order_id):
        return json.dumps({"order_id": order_id})

    file_orders = zip(
        "aaaabc", ["lost", "once", "once", "again", "again", None], strict=True
    )
    result_df = run(
        "replay_delivery_audit",
        order_file_lines=[
            (i, name, make_payload(order_id))
            for i, (name, order_id) in enumerate(file_orders)
        ],
        order_messages=make_message_rows(
            [
                r'{"order_id":"once"}',
                make_payload("again"),
                make_payload("again"),
                make_payload("LOST"),
                make_payload(None),
            ]
        ),
    )
    assert_rows(result_df, [("a", 3, 1, 1, 1), ("b", 1, 0, 0, 1), ("c", 0, 0, 0, 0)])


def test_reconcile_totals(run):
    recomputed = [1.0, 1.0, NAN, INF, 1.0]
    published = [(0, 9.0), (0, 1.00009), (1, 1.00011), (2, NAN), (3, -INF), (5, 1.0)]
    result_df = run(
        "reconcile_totals",
        *(record(minute * MINUTE, amount) for minute, amount in enumerate(recomputed)),
        aggregate_records=[
            make_emission(offset, *emission)
            for offset, emission in enumerate(published)
        ],
    )
    assert_rows(result_df, [("US", ms_at(MIDNIGHT), 2, 2, 1, 1)])


def test_live_totals_stream(run):
    assert_rows(
        run(
            "live_totals_stream",
            *WINDOW_CLOSING_RECORDS[:5],
            record(61, None),
            record(0, 1.0, None),
        ),
        [
            ("US", ms_at(0), ms_at(60), 21.0, 3, 4),
            ("US", ms_at(60), ms_at(120), 2.0, 2, 5),
            ("DE", ms_at(60), ms_at(120), 8.0, 1, 3),
        ],
    )


def test_latest_orders_stream(run):
    edge_case_orders = [
        record(0.0019, order_id=order_id) for order_id in ("", "ERROR", None)
    ]
    result_df = run(
        "latest_orders_stream",
        record(50, 9.0),
        record(10, None, None),
        *edge_case_orders,
    )
    assert_rows(
        result_df, [("1", 1, ms_at(10), None, 0.0), ("", 2, ms_at(0.001), "US", 1.0)]
    )


# Excluding a very large or infinite amount must not corrupt the sum of the remaining amounts.
LEADING_OUTLIER_CASES = [
    [1e300, 2e18],
    [1e300, 0.01, 0.02],
    [1e15, 0.01],
    [NAN, 1.0, 2.0],
    [NAN, NAN],
    [INF, 5.0, -INF],
    [1.0, INF, -INF],
    [1.00009, 1.0],
    [1.00011, 1.0],
]


def test_reemitted_windows(run):
    emissions = [
        (minute, total)
        for minute, totals in enumerate(LEADING_OUTLIER_CASES)
        for total in totals[::-1]
    ]
    rows = [
        make_emission(offset, *emission) for offset, emission in enumerate(emissions)
    ]
    duplicate_rows = [rows[0], make_emission(99, 99, 1.0), make_emission(99, 99, 1.0)]
    result_df = run("reemitted_windows", aggregate_records=rows + duplicate_rows)
    expected = [
        (
            *make_emission(0, i, 0)[1:4],
            len(totals),
            totals[-1],
            totals[0],
            i not in (4, 7),
            sum(totals[1:]),
        )
        for i, totals in enumerate(LEADING_OUTLIER_CASES)
    ]
    assert_rows(result_df, expected)


def test_duplicate_orders(run):
    orders = [
        record(0, v, order_id=str(i))
        for i, amounts in enumerate(LEADING_OUTLIER_CASES)
        for v in amounts
    ]
    extra_amounts = [2e18, 0.03, 0.01, 3.0, 0.0, 5.0, 0.0, 1.0, 1.0]
    result_df = run("duplicate_orders", *orders).select("order_id", "extra_amount")
    assert_rows(result_df, [(str(i), amount) for i, amount in enumerate(extra_amounts)])


def test_check_order_files(run):
    files = {
        "sound": [order_json(5), " \t\r", order_json(2.5), order_json(2.5)],
        "broken": [order_json(1), "{", '{"order_id":1}'],
        "blank": [""],
    }
    lines = [(name, text) for name, file_lines in files.items() for text in file_lines]
    assert_rows(
        run(
            "check_order_files",
            order_file_lines=[(i, *line) for i, line in enumerate(lines)],
        ),
        [
            ("sound", 1, 3, 0, None, 1000 * ms_at(2.5), 2_500_000, "ok"),
            ("broken", 0, 1, 2, 5, 1000 * ms_at(1), 0, "bad"),
            ("blank", 1, 0, 0, None, None, None, "empty"),
        ],
    )


def test_order_totals_utc_only(run):
    payloads = [
        order_json(1, 1),
        order_json(amount=2, timestamp="2025-06-08T12:00:00+00:00"),
        "oops",
        order_json(65),
        order_json(amount=4, timestamp="soon"),
    ]
    expected = [
        ("US", ms_at(0), ms_at(60), 3.0, 1),
        ("UNKNOWN", ms_at(0), ms_at(60), 0.0, 1),
    ]
    assert_rows(
        run("order_totals_utc_only", order_messages=make_message_rows(payloads)),
        expected,
    )


def test_message_ledger(run):
    payload_by_outcome = {
        "published": order_json(-10, 1),
        "open": order_json(60, 2),
        "late": order_json(-20, 3),
        "future_timestamp": order_json(60.001, 4),
        "missing_key": order_json(0, 5, None),
        "bad_timestamp": order_json(0, 6, timestamp="soon"),
    }
    result_df = run(
        "message_ledger",
        order_messages=make_message_rows([*payload_by_outcome.values(), "oops"]),
    )
    expected = enumerate(["malformed", *payload_by_outcome])
    assert_rows(
        result_df,
        [(ms_at(0), outcome, 1, float(amount)) for amount, outcome in expected],
    )
