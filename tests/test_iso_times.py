"""Tests comparing ISO 8601 parsing with dateutil, using synthetic valid and invalid strings."""

from collections import defaultdict
from datetime import UTC
from itertools import product

import pytest
from dateutil.parser import isoparse
from pyspark.sql.functions import col, unix_micros

from ordertide.functions.times import parse_time
from ordertide.plans.audits import timestamp_formats
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import make_df, read_table

DATES = "2025-06-08 19691231 2024-02-29 2025-W01-1 2020W537 2024-366 2025001".split()
TIMES_OF_DAY = (
    "10 10:30 1030 23:59:59 235959 10:00:00,5 100000.1234567891 24:00".split()
)
ZONES = ["", "Z", "z", "+03", "-0330", "+23:59", "-00:00"]
PERIODS = ["2025", "2025-06", "2025-W23", "2025W23"]

OUT_OF_RANGE_TIMES = """
    2025-02-29 2025-13 2025-366 2025-000 2025-W00-1 2025-W54-1 2025-W23-8 2025-06-08T24:00:01
    2025-06-08T25:00 2025-06-08T10:60 2025-06-08T10:00:60 2025-06-08T10:00+24:00
""".split()
MALFORMED_TIMES = """
    202506 2025-0608 202506-08 2025T10 2025-06T10 2025-06-08T 2025-06-08Z 2025-06-08T10:0000
    2025-06-08T10:00.5 2025-06-08T10:00+3 1749376800 1749376800000 08/06/2025 12:00:00 soon
""".split()


def iso_us(text):
    parsed = isoparse(text)
    return brute_force.micros(parsed.replace(tzinfo=parsed.tzinfo or UTC))


def parse_timestamps(spark, texts):
    timestamp_col = parse_time(col("text"), "any_iso")
    return make_df(spark, zip(texts), "text STRING").select(
        "text", unix_micros(timestamp_col)
    )


def test_all_iso_formats_match_dateutil(spark):
    texts = [
        *map("".join, product(DATES, "Tt ", TIMES_OF_DAY, ZONES)),
        *DATES,
        *PERIODS,
    ]
    assert_rows(
        parse_timestamps(spark, texts), [(text, iso_us(text)) for text in texts]
    )


def test_invalid_timestamps_parse_to_null(spark):
    texts = [*OUT_OF_RANGE_TIMES, *MALFORMED_TIMES, "", " 2025", "2025\n", None]
    assert_rows(parse_timestamps(spark, texts), [(text, None) for text in texts])


def strictest_format(text):
    if brute_force.valid_time_us(text) is not None:
        return "utc_only" if text.endswith("Z") else "offset"
    if brute_force.loose_time_us(text) is not None:
        return "loose"
    try:
        iso_us(text or "")
    except ValueError:
        return "none"
    return "any_iso"


@pytest.mark.parametrize("archive", ["sample_archive", "awkward_archive"])
def test_orders_are_counted_by_strictest_matching_format(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    arrivals = defaultdict(list)
    for message in read_table(archive_dir, "order_messages"):
        _, timestamp, country, _ = (
            brute_force.parse_order(message["payload"]) or [None] * 4
        )
        if country is not None:
            arrivals[country, strictest_format(timestamp)].append(message["arrival_no"])
    expected = [
        (*key, len(arrival_nos), min(arrival_nos))
        for key, arrival_nos in arrivals.items()
    ]
    assert_rows(timestamp_formats(spark, archive_dir), expected)
