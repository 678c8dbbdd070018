"""Test data helpers. All data is synthetic, including the deliberately corrupted payloads."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordertide.schemas import ARCHIVE_SCHEMAS, MESSAGE_SCHEMA
from tests.brute_force import EPOCH

BASE_TIME = datetime(2025, 6, 8, 10, tzinfo=UTC)
BASE_TIME_MS = 1_749_376_800_000

TABLE_SCHEMAS = ARCHIVE_SCHEMAS | {
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING, value DOUBLE",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ",
    "customer": "c_custkey BIGINT, c_nationkey INT",
    "nation": "n_nationkey INT, n_name STRING",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame, adding a shuffle so the rows go through codegen like real input."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema).repartition(3)


def write_archive(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every archive table as Parquet, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(archive: str, name: str) -> list[dict]:
    """Return the rows of an archive table, sorted by its first column."""
    table = pq.read_table(f"{archive}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def time_at(seconds: float) -> datetime:
    """Return BASE_TIME plus the given number of seconds."""
    return BASE_TIME + timedelta(seconds=seconds)


def order_json(
    seconds: float = 0, amount: object = 1, country: object = "US", **overrides
) -> str:
    timestamp = time_at(seconds).isoformat().replace("+00:00", "Z")
    fields = {
        "order_id": "1",
        "timestamp": timestamp,
        "country": country,
        "amount": amount,
    }
    return json.dumps(fields | overrides)


def make_message_rows(
    payloads: Iterable[str | None], start_offset: int = 0
) -> list[tuple]:
    """Build message rows for a single partition, all arriving at BASE_TIME."""
    return [
        (offset, 0, offset, BASE_TIME, payload)
        for offset, payload in enumerate(payloads, start_offset)
    ]


def make_messages(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    return make_df(spark, make_message_rows(payloads), MESSAGE_SCHEMA)


class Inbox:
    """A landing directory that receives one Parquet file per batch of rows."""

    def __init__(self, folder: Path, schema: str = MESSAGE_SCHEMA) -> None:
        folder.mkdir(parents=True, exist_ok=True)
        self.folder = folder
        self.schema = schema
        self.rows = 0

    def add(self, rows: Sequence[Sequence]) -> None:
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"{self.rows:06d}.parquet",
        )
        self.rows += len(rows)

    def send(self, *payloads: str | None) -> None:
        self.add(make_message_rows(payloads, self.rows))


def uncommit_last_batch(folder: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the batch output is written."""
    for commits_dir in folder.rglob("commits"):
        latest_commit = max(
            (path for path in commits_dir.iterdir() if path.name.isdigit()),
            key=_batch_id,
        )
        for path in commits_dir.glob(f"*{latest_commit.name}*"):
            path.unlink()


def _batch_id(path: Path) -> int:
    return int(path.name)


TIMES = (
    "2025-06-08T10:00:00Z",
    "2025-06-08T10:01:05.123456789Z",
    "2025-06-08T13:00:59.9999+03:00",
    "2025-06-08T10:02:00+00:00",
    "2025-06-07T16:03:00-18:00",
    "1969-12-31T23:59:59.9995Z",
    "2024-02-29T02:30:00-00:00",
    "2025-03-09T02:30:00",
    "2025-06-08T10:00:00.1234567",
    "20250608T100000Z",
    "2025-06-08",
    "2025-06-08T10:00:00+18:01",
    "2025-06-08T10:00:00+03:60",
    "2025-06-08T10:00:00+0300",
    "2025-02-30T10:00:00Z",
    "2025-06-08T24:00:00Z",
    "2025-06-08T10:00:60Z",
    "2025-06-08T10:00:00.Z",
    "2025-06-08T10:00:00.1234567890Z",
    "2025-06-08t10:00:00z",
    "2025-06-08 10:00:00Z",
    " 2025-06-08T10:00:00Z",
    "2025-06-08T10:00:00Z\n",
    "2025-6-8T1:0:0Z",
    "٢٠٢٥-06-08T10:00:00Z",
    "2025",
    "12:00:00",
    "",
)

# Raw JSON literals, separated by whitespace.
_VALUES = r"""
    null true false 0 -0 -0.0 17 1.50 1E2 2.5e-3 1e999 -1e999 1e-999 -7.9 0.99999999999999999999
    9223372036854775807 9223372036854775808 -9223372036854775808.9 1.7493768E12 17493768000009e-1
    "" "US" "us" "0" "12.5" "+3" "-.5" "5." "007" "1e3" "\t4.5\n" "\u0020" "12,50" "1d" "0x10" "inf"
    "NaN" "Infinity" "-Infinity" "+Infinity" "true" "null" "\"Infinity\"" "{\"a\":1}" "[1]" "\u007b"
    "a\\" "a:" "}" "$1" "é注📦" "\ud83d\udce6" "\/\b\f" "\"country\":\"ZZ\""
    {} [] [3.5] {"iso":"CH"} {"country":"MX","amount":7.5} [{"timestamp":"2001-01-01"},{"qty":2}]
""".split()
_INVALID_VALUES = (
    r"""NaN Infinity 07 +1 .5 1. - tru 'US' "\q" "\u12" [1,] {"a"} /**/1""".split()
)
_TRAILING_TEXTS = (
    " ",
    "\r",
    "\t \r",
    " #resent",
    ",",
    "}",
    "]",
    '{"a":1}',
    ',{"a":1}',
    '],"x":[{}',
    '"',
)
_EXTRA_FIELD_NAMES = (
    "note",
    "Country",
    "",
    "_corrupt",
    "seal",
    r"x\"timestamp",
    r"time\u0073tamp",
)


def _corrupt_text(text: str, rng: random.Random) -> str:
    position = rng.randrange(len(text))
    noise_char = rng.choice("\"\\{}[],:'0 \t\x01\u00a0\ufeff")
    return rng.choice(
        (
            text[:position],
            text[:position] + noise_char + text[position:],
            text[:position] + text[position + 1 :],
            f"[{text}]",
            rng.choice(("", " ", "\r", "null", "404", '""', "{}")),
        )
    )


def generate_json_texts(
    values_by_field: dict[str, Sequence[str]], count: int, seed: int
) -> list[str]:
    """Generate fuzzed JSON objects from the given fields, mixing in edge cases and malformed input."""
    rng = random.Random(seed)

    def sample_value(name: str) -> str:
        pools = (values_by_field.get(name, _VALUES), _VALUES, _INVALID_VALUES)
        return rng.choice(rng.choices(pools, (78, 20, 2))[0])

    def generate_text() -> str:
        names = [name for name in values_by_field if rng.random() < 0.94]
        names += rng.choices(
            [*values_by_field, *_EXTRA_FIELD_NAMES], k=rng.choice((0, 0, 0, 1, 3))
        )
        if rng.random() < 0.4:
            rng.shuffle(names)
        colon, comma = rng.choice(
            ((":", ","), (":", ","), (": ", ", "), ("\t: ", " ,\r"))
        )
        body = (
            "{"
            + comma.join(f'"{name}"{colon}{sample_value(name)}' for name in names)
            + "}"
        )
        if rng.random() < 0.15:
            body = rng.choice(("", " \t")) + body + rng.choice(_TRAILING_TEXTS)
        return _corrupt_text(body, rng) if rng.random() < 0.2 else body

    return [generate_text() for _ in range(count)]


def generate_order_texts(count: int, seed: int = 1) -> list[str]:
    values_by_field = {
        "order_id": ['"A"', '"B"', '"C"', '"\\u0041"'],
        "timestamp": [json.dumps(time) for time in (*TIMES[:5] * 8, *TIMES)],
        "country": ['"US"', '"DE"'],
        "amount": ["1", "2.25", "-9.99"],
    }
    return generate_json_texts(values_by_field, count, seed)


def generate_aggregate_texts(count: int, seed: int = 2) -> list[str]:
    values_by_field = {
        "country": ['"US"', '"DE"'],
        "windowStart": ["0", "-60000", '"60000"'],
        "windowEnd": ["60000"],
        "totalAmount": ["1.5", "7.2E7"],
    }
    return generate_json_texts(values_by_field, count, seed)


_AMOUNTS = (*[1.0, 2.5, 19.99, 250.0] * 9, None, 0.0, -0.0, -7.25, 1.005, -1.005, 2.675)
_AMOUNTS_WITH_NON_FINITE = (*_AMOUNTS, math.nan, math.inf, -math.inf)
_COUNTRIES = (*["US"] * 8, "DE", "DE", "us", " US", "DE\t", "", "ß", "ＵＳ", "🌐", None)


def make_edge_case_records(count: int = 900, seed: int = 3) -> list[tuple]:
    """Build order records with hot keys, duplicates, nulls, clock skew and times on window boundaries."""
    rng = random.Random(seed)
    rows = []
    arrival_time = datetime(2025, 3, 1, tzinfo=UTC)
    arrival_no = -(2**43)
    for index in range(count):
        arrival_no += rng.choice((1, 1, 400, 2**21, 2**38))
        arrival_time += timedelta(
            seconds=rng.choice((0, 5, 5, 20, 60, 60, 3600, 3660, 7200))
        )
        lag_seconds = rng.choice(
            (*[0] * 9, 0.000001, 0.001, 5, 5.001, 65, 4000, 90_000, -60, -61)
        )
        event_time = rng.choices(
            (
                arrival_time - timedelta(seconds=lag_seconds),
                EPOCH - timedelta(microseconds=1),
                EPOCH,
                None,
            ),
            (94, 2, 1, 3),
        )[0]
        order_id = rng.choice(
            (f"id-{index}", f"id-{index}", "HOT", "HOT", "ERROR", "", None)
        )
        order = (
            order_id,
            event_time,
            rng.choice(_COUNTRIES),
            rng.choice(_AMOUNTS_WITH_NON_FINITE),
        )
        if rows and rng.random() < 0.2:
            earlier_order = list(rng.choice(rows)[3:])
            changed_field = rng.randrange(1, 8)
            order = [
                order[i] if i == changed_field else earlier_order[i] for i in range(4)
            ]
        partition_no = rng.choice((0, 0, 1, 700) if index > 40 else (0, 1))
        rows.append((arrival_no, partition_no, arrival_time, *order))
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small edge-case tables that satisfy only the invariants an archive guarantees."""
    rng = random.Random(4)
    records = make_edge_case_records()

    offsets = sorted(rng.sample(range(-70, 1500), 700)) + [2**40]
    order_messages = [
        (index * 2**19, index % 2, offsets[index], time_at(index / 3), payload)
        for index, payload in enumerate([*generate_order_texts(700), None])
    ]

    well_formed_lines = [
        order_json(rng.uniform(0, 400), country=country) for country in _COUNTRIES * 3
    ]
    files = {
        "sound.jsonl": [
            *well_formed_lines,
            "",
            order_json(amount="free"),
            order_json(900, country=None),
        ],
        "Sound.jsonl": [f"{text}\r" for text in well_formed_lines[:9]],
        "blank.jsonl": ["", " \t\r"],
    }
    file_lines = [(name, text) for name, texts in files.items() for text in texts]
    file_lines += [
        (f"odd-{n % 150}.jsonl", text)
        for n, text in enumerate(generate_order_texts(300, 5))
    ]

    emissions = []
    for emit_no, (*_, event_time, country, amount) in enumerate(
        records[:150] * 2 + records[:40]
    ):
        window_start = (event_time or EPOCH).timestamp() // 60 * 60_000
        total = (
            rng.choice((amount, amount, rng.choice(_AMOUNTS_WITH_NON_FINITE), 1e17))
            or 0.0
        )
        emissions.append(
            (emit_no, country, int(window_start), int(window_start) + 60_000, total)
        )

    naive_times = [time and time.replace(tzinfo=None) for *_, time, _, _ in records]
    aggregate_payloads = [*generate_aggregate_texts(500), None]
    return {
        "order_records": records,
        "order_messages": order_messages,
        "order_file_lines": [(n * 2**18, *line) for n, line in enumerate(file_lines)],
        "aggregate_messages": [
            (n, time_at(n), text) for n, text in enumerate(aggregate_payloads)
        ],
        "aggregate_records": emissions + emissions[::7],
        "events": [
            (n // 2, naive_times[n], row[5], row[6]) for n, row in enumerate(records)
        ],
        "orders": [
            (n, rng.choice((1, 1, 2, 3, 4, 9, None)), row[6], naive_times[n])
            for n, row in enumerate(records)
        ],
        "customer": [(1, 0), (2, 1), (3, None), (4, 0), (5, 7)],
        "nation": [(0, "PERU"), (1, "KENYA")],
    }
