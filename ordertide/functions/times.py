"""Timestamp parsing, formatting and bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    from_csv,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_millis,
    when,
    year,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from ordertide.functions.once import let

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
SECOND_US = 1_000_000
HOUR_US = 1_000 * HOUR_MS
DAY_US = 1_000 * DAY_MS

# ISO 8601 timestamp components. Spark's cast accepts far more, such as "2025" or "12:00:00", so
# the format is validated first. The cast then rejects nonexistent dates and offsets over 18:00.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_ZONE_PATTERNS = {"offset": r"(?:Z|[+-]\d\d:\d\d)", "utc_only": "Z"}
_COMPACT_ISO_PATTERN = r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z"

# All ISO 8601 forms, with or without separators. Missing components default to their minimum.
_ANY_ISO_PATTERN = r"""(?x:
    (?<year>\d{4})
    (?: \z
      | (?<dash>-?)
        (?: (?<month>\d\d) (?: \k<dash> (?<day>\d\d) | (?<=-\d\d) \z )
          | W (?<week>0[1-9]|[1-4]\d|5[0-3]) (?: \k<dash> (?<weekday>[1-7]) | \z )
          | (?<ordinal>\d{3}) ) )
    (?: [Tt\x20] (?<hour>\d\d)
        (?: (?<colon>:?) (?<minute>[0-5]\d)
            (?: \k<colon> (?<second>[0-5]\d) (?: [.,] (?<fraction>\d{1,6}) \d* )? )? )?
        (?: [Zz] | (?<sign>[+-]) (?<zoneHour>[01]\d|2[0-3]) (?: :? (?<zoneMinute>[0-5]\d) )? )? )?
)"""
_ISO_STRING_GROUPS = ("year", "month", "day", "fraction", "sign")
_ISO_NUMERIC_GROUPS = (
    "week",
    "weekday",
    "ordinal",
    "hour",
    "minute",
    "second",
    "zoneHour",
    "zoneMinute",
)

_LOCAL_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def parse_time(text: Column, time_format: str = "offset") -> Column:
    """Parse a timestamp in one of ``config.TIME_FORMATS``, returning null if it is invalid."""
    if time_format == "any_iso":
        return coalesce(parse_loose_time(text), _parse_any_iso(text))
    if time_format == "loose":
        return parse_loose_time(text)
    return when(
        _full_match(text, _DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERNS[time_format]),
        text.try_cast("timestamp"),
    )


def parse_loose_time(text: Column) -> Column:
    """Reads a full time with a zone, ``20250608T100000Z``, a zoneless time and a bare date.

    The last two are taken as UTC.
    """
    normalized = (
        when(
            _full_match(text, _DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERNS["offset"]),
            text,
        )
        .when(_full_match(text, _DATE_PATTERN + _TIME_PATTERN), concat(text, lit("Z")))
        .when(_full_match(text, _DATE_PATTERN), concat(text, lit("T00:00:00Z")))
        .when(
            _full_match(text, _COMPACT_ISO_PATTERN),
            regexp_replace(text, _COMPACT_ISO_PATTERN, "$1-$2-$3T$4:$5:$6Z"),
        )
    )
    return normalized.try_cast("timestamp")


def _parse_any_iso(text: Column) -> Column:
    """Parse any ISO 8601 timestamp by extracting and combining its components.

    Spark's casts and datetime patterns don't support week dates, 24:00 or a decimal comma.
    """
    csv_template = ",".join(
        f"${{{name}}}" for name in (*_ISO_STRING_GROUPS, *_ISO_NUMERIC_GROUPS)
    )
    fields = [f"{name} STRING" for name in _ISO_STRING_GROUPS] + [
        f"{name} INT" for name in _ISO_NUMERIC_GROUPS
    ]
    parts = from_csv(
        regexp_replace(text, rf"^{_ANY_ISO_PATTERN}\z", csv_template), ", ".join(fields)
    )
    return when(_full_match(text, _ANY_ISO_PATTERN), let(parts, _timestamp_from_parts))


def _timestamp_from_parts(parts: Column) -> Column:
    def get_part(name: str, default: int | str = 0) -> Column:
        return coalesce(parts[name], lit(default))

    base_date = concat_ws(
        "-", parts["year"], get_part("month", "1"), get_part("day", "1")
    ).try_cast("date")
    first_monday = trunc(base_date + 3, "week")
    week_date = first_monday + (7 * (parts["week"] - 1) + get_part("weekday", 1) - 1)
    ordinal_date = base_date + (get_part("ordinal", 1) - 1)
    resolved_date = coalesce(
        week_date, when(year(ordinal_date) == year(base_date), ordinal_date)
    )

    seconds = (
        (get_part("hour") * 60 + get_part("minute")) * 60 + get_part("second")
    ).cast("long")
    time_of_day_us = seconds * SECOND_US + rpad(get_part("fraction", ""), 6, "0").cast(
        "long"
    )
    offset_minutes = (get_part("zoneHour") * 60 + get_part("zoneMinute")).cast("long")
    offset_us = (
        when(parts["sign"] == "-", -60).otherwise(60) * offset_minutes * SECOND_US
    )
    micros = unix_date(resolved_date).cast("long") * DAY_US + time_of_day_us - offset_us
    return when(time_of_day_us <= DAY_US, timestamp_micros(micros))


def epoch_ms(timestamp: Column, data_type: DataType) -> Column:
    """Convert a timestamp or date to floored epoch milliseconds, assuming UTC if it has no zone."""
    if isinstance(data_type, TimestampType):
        return unix_millis(timestamp)
    if isinstance(data_type, DateType):
        return unix_date(timestamp).cast("long") * DAY_MS
    if isinstance(data_type, TimestampNTZType):
        elapsed = timestamp - expr(_LOCAL_EPOCH)
        micros = call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))
        return unix_millis(timestamp_micros(micros))
    raise TypeError(
        f"Expected a timestamp or date column, not {data_type.simpleString()}"
    )


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``: -1 ms floored to the minute is -60000."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(step))


def floor_div(value: Column | str, step: int) -> Column:
    """Floor-divide ``value`` by ``step`` to get its bucket index."""
    return call_function("div", floor_to(value, step), lit(step))


def utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch milliseconds."""
    return pmod(floor_div(ms, HOUR_MS), lit(24)).cast("int")


def _format_to_seconds(micros: Column) -> Column:
    timestamp_ntz = timestamp_add(
        "SECOND", floor_div(micros, SECOND_US), expr(_LOCAL_EPOCH)
    )
    return replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))


def _zero_pad(number: Column, digits: int) -> Column:
    return lpad(number.cast("string"), digits, "0")


def format_utc_timestamp(timestamp: Column, digits: int) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss.fZ``, truncated to ``digits`` (1 to 6) fractional digits."""
    micros = unix_micros(timestamp)
    fraction = substring(_zero_pad(pmod(micros, lit(SECOND_US)), 6), 1, digits)
    return concat(_format_to_seconds(micros), lit("."), fraction, lit("Z"))


def format_zoned_timestamp(timestamp: Column, zone: str) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss.ffffff+hh:mm``, omitting the fraction if it is zero.

    ``zone`` is an offset such as ``+03:00`` or a region such as ``Europe/Berlin``.
    """
    local_micros = unix_micros(from_utc_timestamp(timestamp, zone))
    fraction = pmod(unix_micros(timestamp), lit(SECOND_US))
    offset_minutes = floor_div(local_micros - unix_micros(timestamp), 60 * SECOND_US)
    return concat(
        _format_to_seconds(local_micros),
        when(fraction > 0, concat(lit("."), _zero_pad(fraction, 6))).otherwise(""),
        when(offset_minutes < 0, "-").otherwise("+"),
        _zero_pad(floor_div(F.abs(offset_minutes), 60), 2),
        lit(":"),
        _zero_pad(F.abs(offset_minutes) % 60, 2),
    )
