"""Row-by-row reference implementations in plain Python, used to verify the Spark code."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SPACE = " \t\r\n"

Order = tuple[str, int, float]


class Number(str):
    """A JSON number preserved as its source text."""


def _reject_constant(constant: str) -> None:
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_float=Number, parse_int=Number, parse_constant=_reject_constant
)


def parse_leading_object(text: str | None) -> tuple[dict | None, str]:
    """Parse the leading JSON object and return it with the remaining text."""
    body = (text or "").lstrip(SPACE)
    try:
        value, end = _DECODER.raw_decode(body)
    except ValueError:
        return None, ""
    return (value if isinstance(value, dict) else None), body[end:]


def json_type(value: object) -> str:
    names = {
        Number: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return names.get(type(value), "null")


def _parse_text(value: object) -> str | None:
    if isinstance(value, dict | list):
        raise ValueError(value)
    if isinstance(value, bool):
        return str(value).lower()
    return None if value is None else str(value)


def _parse_amount(value: object) -> float:
    text = (_parse_text(value) or "").strip(SPACE) or "0"
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity", text, re.ASCII
    ):
        raise ValueError(text)
    return float(text)


def _parse_window_bound(value: object) -> int:
    text = "0" if value is None else _parse_text(value)
    if not isinstance(value, Number) and not re.fullmatch(r"[+-]?\d+", text, re.ASCII):
        raise ValueError(text)
    if not -(2**63) - 1 < Decimal(text) < 2**63:
        raise ValueError(text)
    return int(Decimal(text))


def parse_order(
    payload: str | None,
) -> tuple[str | None, str | None, str | None, float] | None:
    """Return the order ID, timestamp, country and amount, or None if the payload is malformed."""
    fields, _ = parse_leading_object(payload)
    if fields is None:
        return None
    try:
        texts = [
            _parse_text(fields.get(name))
            for name in ("order_id", "timestamp", "country")
        ]
        return *texts, _parse_amount(fields.get("amount"))
    except ValueError:
        return None


def parse_aggregate(payload: str | None) -> tuple:
    """Return the parse status, country, window start, window end and total amount."""
    fields, _ = parse_leading_object(payload)
    parsers = {
        "country": _parse_text,
        "windowStart": _parse_window_bound,
        "windowEnd": _parse_window_bound,
        "totalAmount": _parse_amount,
    }
    nulls = (None,) * len(parsers)
    if fields is None:
        return "malformed", *nulls
    try:
        values = [parse(fields.get(name)) for name, parse in parsers.items()]
    except ValueError:
        return "malformed", *nulls
    return (
        ("unknown_field", *nulls) if fields.keys() - parsers.keys() else ("ok", *values)
    )


def micros(time: datetime) -> int:
    return (time - EPOCH) // timedelta(microseconds=1)


def valid_time_us(text: str | None) -> int | None:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)"
    )
    if not re.fullmatch(pattern, text or "", re.ASCII):
        return None
    try:
        time = datetime.fromisoformat(text)
    except ValueError:
        return None
    return micros(time) if abs(time.utcoffset()) <= timedelta(hours=18) else None


def loose_time_us(text: object) -> int | None:
    if type(text) is not str:
        return None
    extended_iso = re.sub(
        r"\A(\d{4})(\d\d)(\d\dT\d\d)(\d\d)(\d\dZ)\Z", r"\1-\2-\3:\4:\5", text
    )
    times = map(valid_time_us, (extended_iso, f"{text}Z", f"{text}T00:00:00Z"))
    return next((time for time in times if time is not None), None)


def parse_line(text: str) -> tuple[str, int | None]:
    """Return the parse status and event time for one line of an order file."""
    if not text.strip(SPACE):
        return "blank", None
    fields, remainder = parse_leading_object(text)
    if fields is None or remainder.strip(SPACE):
        return "not_json", None
    time_us = loose_time_us(fields.get("timestamp"))
    if time_us is None:
        return "bad_timestamp", None
    return ("ok", time_us) if "order_id" in fields else ("missing_id", None)


def closed_windows(
    orders: Iterable[Order],
    size: int = 60_000,
    delay: int = 5_000,
    slide: int | None = None,
) -> dict[tuple[str, int], tuple[list[float], list[float]]]:
    """Return the on-time and late amounts of each closed window, given orders in arrival order."""
    slide = slide or size
    windows = defaultdict(lambda: ([], []))
    max_event_ms = -float("inf")
    for country, event_ms, amount in orders:
        for start in range(event_ms // slide * slide, event_ms - size, -slide):
            windows[country, start][start + size + delay <= max_event_ms].append(amount)
        max_event_ms = max(max_event_ms, event_ms)
    return {
        key: amounts
        for key, amounts in windows.items()
        if key[1] + size + delay <= max_event_ms
    }


def exact_totals(
    orders: Iterable[Order], size: int = 60_000, delay: int = 5_000
) -> list[tuple]:
    """Return the expected published totals when every late order is dropped."""
    return [
        (country, start, start + size, sum(on_time))
        for (country, start), (on_time, _) in closed_windows(
            orders, size, delay
        ).items()
        if on_time
    ]
