"""Tests for encoding orders and window totals as JSON."""

import json
import math
import random
from decimal import Decimal

import pytest

from ordertide.operators.decode import decode_aggregates
from ordertide.operators.encode import encode_aggregates
from ordertide.plans import messages
from ordertide.schemas import TOTAL_COLUMNS
from tests.compare import assert_rows, close
from tests.made_up import make_df, read_table, write_archive

TOTAL_SCHEMA = (
    "country STRING, window_start BIGINT, window_end BIGINT, total_amount DOUBLE"
)


def format_json_number(value):
    if not math.isfinite(value):
        return f'"{json.dumps(value)}"'
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    sign, digits, _ = (normalized := Decimal(repr(value)).normalize()).as_tuple()
    first, *rest = map(str, digits)
    return f"{'-' * sign}{first}.{''.join(rest) or 0}E{normalized.adjusted()}"


def format_aggregate_json(country, start, end, total):
    country_json = json.dumps(country, ensure_ascii=False)
    bounds = f'"windowStart":{start},"windowEnd":{end}'
    return f'{{"country":{country_json},{bounds},"totalAmount":{format_json_number(total)}}}'


def test_aggregate_encodes_to_exact_json_and_round_trips(spark):
    aggregate = ("FR", 1000, 2000, 123.45)
    encoded_df = encode_aggregates(make_df(spark, [aggregate], TOTAL_SCHEMA))
    expected_json = (
        '{"country":"FR","windowStart":1000,"windowEnd":2000,"totalAmount":123.45}'
    )
    assert_rows(encoded_df, [(expected_json,)])
    assert_rows(decode_aggregates(encoded_df).select(*TOTAL_COLUMNS), [aggregate])


def test_only_quotes_backslashes_and_control_characters_are_escaped(spark):
    encoded_df = encode_aggregates(
        make_df(spark, [('"\\/\t\x1f\x7fé🌐}', -1, 0, 0.0)], TOTAL_SCHEMA)
    )
    assert encoded_df.first().payload.startswith(
        '{"country":"\\"\\\\/\\t\\u001F\x7fé🌐}",'
    )


def test_totals_use_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    values = [0.0, -0.0, 12.0, 1e7, 9999999.5, 0.001, 5e-4, 0.1 + 0.2, 2e23, 2.0**-44]
    values += [math.nan, math.inf, -math.inf]
    values += [rng.uniform(-1, 1) * 10 ** rng.uniform(-30, 30) for _ in range(3000)]
    aggregates = [(None, 0, 1, value) for value in values]
    encoded_df = encode_aggregates(make_df(spark, aggregates, TOTAL_SCHEMA))
    assert_rows(
        encoded_df, [(format_aggregate_json(*aggregate),) for aggregate in aggregates]
    )


@pytest.mark.parametrize("archive", ["sample_archive", "awkward_archive"])
def test_each_stored_aggregate_is_encoded_once(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    expected = {
        (
            row["emit_no"],
            format_aggregate_json(*(row[column] for column in TOTAL_COLUMNS)),
        )
        for row in read_table(archive_dir, "aggregate_records")
    }
    assert_rows(messages.encode_aggregates(spark, archive_dir), expected)


def test_deduplication_preserves_negative_zero(spark, tmp_path):
    archive_dir = write_archive(tmp_path, aggregate_records=[(7, "US", 0, 1, -0.0)] * 2)
    assert_rows(
        messages.encode_aggregates(spark, archive_dir),
        [(7, format_aggregate_json("US", 0, 1, -0.0))],
    )


@pytest.mark.parametrize("archive", ["sample_archive", "awkward_archive"])
def test_orders_round_trip_through_json(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    rows = messages.encode_orders(spark, archive_dir).orderBy("arrival_no").collect()
    for row, record in zip(rows, read_table(archive_dir, "order_records"), strict=True):
        timestamp = (
            record["event_time"] and f"{record['event_time']:%Y-%m-%dT%H:%M:%S.%fZ}"
        )
        expected = {
            "order_id": record["order_id"],
            "timestamp": timestamp,
            "country": record["country"],
        }
        fields = json.loads(row.payload, parse_constant=pytest.fail)
        amounts = (float(fields.pop("amount")), row.amount)
        assert "\n" not in row.payload
        assert fields == expected
        assert [row.order_id, row.timestamp_text, row.country] == list(
            expected.values()
        )
        assert repr(amounts[0]) == repr(amounts[1])
        assert close(row.amount, record["amount"] or 0.0)
