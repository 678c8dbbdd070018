"""Tests for message decoding and validation, using synthetic valid and corrupted payloads."""

import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from ordertide.config import GUARDED, LENIENT, STRICT, UTC_ONLY, OrderRules, Windowing
from ordertide.operators.decode import decode_aggregates, decode_orders
from ordertide.operators.screen import (
    accepted,
    to_order_records,
    recover_bad_timestamps,
    rejected,
    validate_orders,
)
from ordertide.reports.quality import profile_json_fields
from ordertide.schemas import TOTAL_COLUMNS
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import (
    BASE_TIME_MS,
    generate_aggregate_texts,
    make_messages,
    order_json,
    generate_order_texts,
)

ORDER_COLUMNS = ("order_id", "timestamp_text", "country", "amount")
PLACEHOLDER_ORDER = ("ERROR", "2025-06-08T10:00:00.000Z", "UNKNOWN", 0.0)


def assert_decodes(spark, cases):
    decoded_df = decode_orders(make_messages(spark, cases)).select(
        "arrival_no", *ORDER_COLUMNS
    )
    assert_rows(
        decoded_df,
        [(arrival_no, *order) for arrival_no, order in enumerate(cases.values())],
    )


def test_decodes_all_order_fields(spark):
    payload = '{"order_id":"123","timestamp":"2025-06-08T10:00:00Z","country":"US","amount":42.5}'
    assert_decodes(spark, {payload: ("123", "2025-06-08T10:00:00Z", "US", 42.5)})


def test_decodes_edge_case_orders(spark):
    cases = {
        "{}": (None, None, None, 0.0),
        '{"order_id":17,"country":true}': ("17", None, "true", 0.0),
        '{"order_id":1.50,"timestamp":1E2,"country":-0}': ("1.50", "1E2", "-0", 0.0),
        '{"country":"{\\"a\\":1}"}': (None, None, '{"a":1}', 0.0),
        '{"country":"US","country":"DE"}': (None, None, "DE", 0.0),
        '{"country":{"a":1},"country":null}': (None, None, None, 0.0),
        '{"COUNTRY":"US","shipping":{"country":"MX","amount":7}}': (
            None,
            None,
            None,
            0.0,
        ),
        ' \n{"amount":" 12.5\\t"} and then some': (None, None, None, 12.5),
        '{"amount":""}': (None, None, None, 0.0),
        '{"amount":null}': (None, None, None, 0.0),
        '{"amount":"NaN"}': (None, None, None, math.nan),
        '{"amount":-1e999}': (None, None, None, -math.inf),
    }
    assert_decodes(spark, cases)


def test_malformed_messages_decode_to_placeholder_order(spark):
    payloads = [
        None,
        "",
        "  ",
        "null",
        "5",
        "[{}]",
        "{'country':'US'}",
        '{"country":"US"',
    ]
    payloads += [
        '{"country":"US",}',
        '{"country":{"a":1}}',
        '{"order_id":[1]}',
        '{"timestamp":{}}',
    ]
    payloads += [
        f'{{"amount":{value}}}'
        for value in ("NaN", "01", "true", '"abc"', '"1d"', "[1]")
    ]
    assert_decodes(spark, dict.fromkeys(payloads, PLACEHOLDER_ORDER))


def test_decodes_large_and_deeply_nested_payloads(spark):
    notes = {
        "plain": '"' + "x" * 300_000 + '"',
        "escapes": '"' + "\\u00e9\\n" * 50_000 + '"',
        "wide": "[" + ",".join(['{"n":1.0}'] * 20_000) + "]",
        "deep": "[" * 3_000 + "]" * 3_000,
        "many": "1" + ',"k":"v"' * 20_000,
    }
    cases = {
        f'{{"order_id":{order_id},"note":{note},"country":"{name}"}}': (
            expected_id,
            None,
            name,
            0.0,
        )
        for name, note in notes.items()
        for order_id, expected_id in (('"a"', "a"), ("2.50", "2.50"))
    }
    assert_decodes(spark, cases)


def test_decoded_orders_match_reference_parser(spark):
    payloads = generate_order_texts(20_000)
    assert_decodes(
        spark,
        {text: brute_force.parse_order(text) or PLACEHOLDER_ORDER for text in payloads},
    )


def test_decoded_aggregates_match_reference_parser(spark):
    payloads = generate_aggregate_texts(20_000)
    decoded_df = decode_aggregates(make_messages(spark, payloads))
    expected = [
        (i, *brute_force.parse_aggregate(text)) for i, text in enumerate(payloads)
    ]
    assert {row[1] for row in expected} == {"ok", "malformed", "unknown_field"}
    assert_rows(decoded_df.select("arrival_no", "status", *TOTAL_COLUMNS), expected)


def test_field_profile_matches_reference_parser(spark):
    payloads = generate_order_texts(20_000, seed=6)
    counts = Counter(
        (name, brute_force.json_type(value))
        for text in payloads
        for name, value in (brute_force.parse_leading_object(text)[0] or {}).items()
    )
    profile_df = profile_json_fields(make_messages(spark, payloads)).select(
        "member_name", "json_type", "messages"
    )
    assert_rows(profile_df, [(*field, count) for field, count in counts.items()])


VALIDATION_PAYLOADS = (
    order_json(10),
    order_json(timestamp="2025-06-08T13:00:20+03:00"),
    order_json(timestamp="soon"),
    order_json(country=None, timestamp="soon"),
    "not json",
    order_json(60.0009),
    order_json(60.001),
)


@pytest.mark.parametrize(
    ("rules", "outcomes"),
    [
        (
            STRICT,
            [
                10_000,
                20_000,
                "bad_timestamp",
                "missing_key",
                "malformed",
                60_000,
                60_001,
            ],
        ),
        (LENIENT, [10_000, 20_000, 0, "missing_key", 0, 60_000, 60_001]),
        (UTC_ONLY, [10_000, 0, 0, "missing_key", 0, 60_000, 60_001]),
        (
            GUARDED,
            [10_000, 20_000, "bad_timestamp", "missing_key", "malformed", 60_000]
            + ["future_timestamp"],
        ),
    ],
)
def test_validation_assigns_event_time_or_rejection_reason(spark, rules, outcomes):
    rows = (
        validate_orders(make_messages(spark, VALIDATION_PAYLOADS), rules)
        .orderBy("arrival_no")
        .collect()
    )
    assert [row.reason or row.event_ms - BASE_TIME_MS for row in rows] == outcomes


def test_rejected_messages_keep_payload_partition_and_offset(spark):
    rejected_df = rejected(
        validate_orders(make_messages(spark, [order_json(), None, "oops"]))
    ).drop("ingest_time")
    assert_rows(
        rejected_df, [(1, 0, 1, None, "malformed"), (2, 0, 2, "oops", "malformed")]
    )


def test_fail_rule_raises_only_on_malformed_messages(spark):
    rules = OrderRules(on_malformed="fail")
    assert (
        accepted(
            validate_orders(make_messages(spark, VALIDATION_PAYLOADS[:4]), rules)
        ).count()
        == 2
    )
    for filter_fn in (accepted, rejected):
        with pytest.raises(PySparkException, match="Malformed order message: not json"):
            filter_fn(
                validate_orders(make_messages(spark, VALIDATION_PAYLOADS), rules)
            ).collect()


@pytest.mark.parametrize("rules", [LENIENT, GUARDED])
def test_rejected_returns_same_rows_with_and_without_rules(spark, rules):
    payloads = [*generate_order_texts(10_000, seed=7), None, '{} "country":"US"}']
    validated_df = validate_orders(make_messages(spark, payloads), rules)
    assert_rows(rejected(validated_df, rules), rejected(validated_df).collect())


def test_recovers_bad_timestamps_from_text_or_ingest_time(spark):
    cases = {
        " 2025-06-08T10:00:01Z\n": (1_000, "text"),
        "2025-06-08 13:00:02+03:00": (2_000, "text"),
        "2025-06-08T10:00:03.9999": (3_999, "text"),
        "20250608T100004Z": (4_000, "text"),
        "2025-06-08": (-36_000_000, "text"),
        "08/06/2025 10:00": (0, "ingest"),
        None: (0, "ingest"),
    }
    payloads = [
        *(order_json(timestamp=text) for text in cases),
        *VALIDATION_PAYLOADS[3:],
    ]
    rows = (
        recover_bad_timestamps(make_messages(spark, payloads))
        .orderBy("arrival_no")
        .collect()
    )
    assert [(row.event_ms - BASE_TIME_MS, row.time_source) for row in rows] == list(
        cases.values()
    )


def test_to_order_records_keeps_every_message(spark):
    records_df = to_order_records(make_messages(spark, VALIDATION_PAYLOADS[1:5]))
    relative_times_df = records_df.selectExpr(
        "country", f"unix_millis(event_time) - {BASE_TIME_MS}"
    )
    assert_rows(
        relative_times_df, [("US", 20_000), ("US", None), (None, None), ("UNKNOWN", 0)]
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: OrderRules(on_malformed="skip"),
        lambda: Windowing(0),
        lambda: Windowing(1, -1),
    ],
)
def test_invalid_config_raises_value_error(build):
    with pytest.raises(ValueError):
        build()
