"""Decode JSON messages into typed orders and window totals, in batch or streaming queries."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    greatest,
    json_object_keys,
    least,
    length,
    lit,
    regexp_extract,
    rpad,
    size,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from ordertide.functions import json_text, plain_json
from ordertide.functions.json_text import WHITESPACE_PATTERN, STRING_MARKER
from ordertide.functions.once import let, with_pinned_column
from ordertide.functions.times import format_utc_timestamp
from ordertide.schemas import (
    AGGREGATE_SCHEMA,
    ORDER_SCHEMA,
    PLACEHOLDER_AMOUNT,
    PLACEHOLDER_COUNTRY,
    PLACEHOLDER_ID,
    TOTAL_COLUMNS,
)

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_AMOUNT_PATTERN = (
    rf"^{WHITESPACE_PATTERN}(?:{_DECIMAL_PATTERN}|NaN|-?Infinity){WHITESPACE_PATTERN}\z"
)
_BLANK_PATTERN = rf"^{WHITESPACE_PATTERN}\z"
_INTEGER_PATTERN = rf"^{STRING_MARKER}?[+-]?\d++\z"


def _parse_amount(token: Column) -> Column:
    """Parse a number or numeric string. Return 0 for null or blank input, and null if invalid."""
    text = json_text.token_to_text(token)
    is_empty = token.isNull() | text.rlike(_BLANK_PATTERN)
    return when(text.rlike(_AMOUNT_PATTERN), text.cast("double")).when(is_empty, 0.0)


def _truncate_fraction(number: Column) -> Column:
    """Truncate a JSON number to its integer part, using string operations to avoid rounding."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, r"(-?)(\d+)\.?(\d*)[eE]?(.*)", group)
        for group in (1, 2, 3, 4)
    )
    decimal_position = length(integer_part) + coalesce(
        exponent.try_cast("double"), lit(0.0)
    )
    digit_count = least(greatest(decimal_position, lit(0)), length(number) + 20).cast(
        "int"
    )
    return concat(
        sign, lit("0"), rpad(concat(integer_part, fraction), digit_count, "0")
    )


def _parse_integer(token: Column) -> Column:
    """Parse a number (truncating any fraction) or an integer string. Null becomes 0."""
    return (
        when(token.isNull(), "0")
        .when(token.rlike(_INTEGER_PATTERN), json_text.token_to_text(token))
        .when(token.rlike(r"^[\d-]"), _truncate_fraction(token))
        .try_cast("long")
    )


def _tokens_to_record(tokens: Column, schema: StructType) -> Column:
    """Convert tokens to a struct matching ``schema``, or null if any field fails to convert."""
    values, is_valid = [], json_text.is_object(tokens)
    for field in schema:
        token = tokens[field.name]
        if field.dataType == StringType():
            value = json_text.token_to_text(token)
            is_valid &= ~json_text.is_nested(token)
        else:
            value = (
                _parse_amount(token)
                if field.dataType == DoubleType()
                else _parse_integer(token)
            )
            is_valid &= value.isNotNull()
        values.append(value.alias(field.name))
    return when(is_valid, struct(*values))


@cache
def _build_payload_expr(schema: StructType) -> Column:
    """Build the decoding expression. Cached per schema, as it takes a few thousand JVM calls."""
    tokens = json_text.parse_schema_tokens(col("payload"), schema)
    return let(tokens, lambda parsed_tokens: _tokens_to_record(parsed_tokens, schema))


def with_decoded_record(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add ``record``: ``payload`` decoded with ``schema``, or null if it is malformed.

    The payload must start with a strict JSON object, and no schema field may hold an object or
    array. String fields accept numbers and booleans verbatim. Numeric fields also accept numeric
    strings, and default to 0 if missing or null.
    """
    parsed = plain_json.with_plain_record(messages, "_plain", col("payload"), schema)
    return with_pinned_column(
        parsed, "record", coalesce("_plain", _build_payload_expr(schema))
    ).drop("_plain")


def decode_orders(messages: DataFrame) -> DataFrame:
    """Add ``order_id``, ``timestamp_text``, ``country``, ``amount`` and ``malformed``.

    A malformed message becomes a placeholder order timestamped with its ``ingest_time``, so that
    every message yields one order and reruns are deterministic.
    """
    record = col("record")
    malformed = record.isNull()

    def field_or_placeholder(name: str, placeholder: Column | str | float) -> Column:
        return when(malformed, placeholder).otherwise(record[name])

    order_columns = {
        "order_id": field_or_placeholder("order_id", PLACEHOLDER_ID),
        "timestamp_text": field_or_placeholder(
            "timestamp", format_utc_timestamp(col("ingest_time"), digits=3)
        ),
        "country": field_or_placeholder("country", PLACEHOLDER_COUNTRY),
        "amount": field_or_placeholder("amount", PLACEHOLDER_AMOUNT),
        "malformed": malformed,
    }
    return (
        with_decoded_record(messages, ORDER_SCHEMA)
        .withColumns(order_columns)
        .drop("record")
    )


def decode_aggregates(messages: DataFrame) -> DataFrame:
    """Add ``status`` and, where it is ``ok``, the four columns of the published window total.

    Unlike an order, a total may not have fields outside the schema. Extra fields give the status
    ``unknown_field``, a sign that another producer writes to the topic. Payloads that can't be
    decoded are ``malformed``.
    """
    payload = col("payload")
    record = col("record")
    extra_fields = array_except(json_object_keys(payload), lit(AGGREGATE_SCHEMA.names))
    has_only_known_fields = plain_json.is_plain_json(
        payload, AGGREGATE_SCHEMA, other_members=False
    ) | (size(extra_fields) == 0)
    status = (
        when(record.isNull(), "malformed")
        .when(has_only_known_fields, "ok")
        .otherwise("unknown_field")
    )
    total_columns = {
        column: when(col("status") == "ok", record[name])
        for column, name in zip(TOTAL_COLUMNS, AGGREGATE_SCHEMA.names, strict=True)
    }
    validated = with_pinned_column(
        with_decoded_record(messages, AGGREGATE_SCHEMA), "status", status
    )
    return validated.withColumns(total_columns).drop("record")
