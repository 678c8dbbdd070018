"""Validate messages, assign event times, and split accepted from rejected rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    raise_error,
    regexp_replace,
    shuffle,
    struct,
    unix_millis,
    when,
)

from ordertide.config import STRICT, OrderRules
from ordertide.functions import json_text
from ordertide.functions.once import with_pinned_column
from ordertide.functions.times import parse_loose_time, parse_time
from ordertide.operators.decode import decode_aggregates, decode_orders
from ordertide.schemas import TOTAL_COLUMNS
from ordertide.workspace import cached

# Columns that decoding and validation add to a message, for orders and for published totals.
_ORDER_COLUMNS = (
    "order_id",
    "timestamp_text",
    "amount",
    "malformed",
    "event_ms",
    "fell_back",
)
_DECODED_COLUMNS = (*_ORDER_COLUMNS, *TOTAL_COLUMNS)


def validate_orders(messages: DataFrame, rules: OrderRules = STRICT) -> DataFrame:
    """Decode messages and apply the rules. No row is dropped; see ``accepted`` and ``rejected``.

    Adds the columns of ``decode_orders`` and:
        event_ms: the event time in epoch milliseconds.
        fell_back: true if ``ingest_time`` was used because the message has no valid timestamp.
        reason: null for an accepted order, otherwise the first match among ``malformed``,
            ``missing_key``, ``bad_timestamp`` and ``future_timestamp``.
    """
    malformed = col("malformed")
    parsed_ms = col("_stated_ms")
    ingest_ms = unix_millis("ingest_time")

    error_message = concat(
        lit("Malformed order message: "), coalesce("payload", lit("null"))
    )
    malformed_policies = {
        "quarantine": lit("malformed"),
        "stand_in": lit(None),
        "fail": raise_error(error_message),
    }
    reason = when(malformed, malformed_policies[rules.on_malformed])
    reason = reason.when(col("country").isNull(), "missing_key")
    if rules.on_bad_time == "quarantine":
        reason = reason.when(parsed_ms.isNull(), "bad_timestamp")
    if rules.max_lead_ms is not None:
        reason = reason.when(
            parsed_ms - ingest_ms > rules.max_lead_ms, "future_timestamp"
        )

    parsed_time = when(~malformed, parse_time(col("timestamp_text"), rules.time_format))
    validation_columns = {
        "event_ms": coalesce(parsed_ms, ingest_ms),
        "fell_back": parsed_ms.isNull(),
        "reason": reason,
    }
    timestamped = with_pinned_column(
        decode_orders(messages), "_stated_ms", unix_millis(parsed_time)
    )
    return timestamped.withColumns(validation_columns).drop("_stated_ms")


def validate_totals(messages: DataFrame) -> DataFrame:
    """Like ``validate_orders``, for messages from the output topic.

    The ``reason`` is ``malformed``, ``unknown_field`` or ``missing_key``.
    """
    status = col("status")
    reason = when(status != "ok", status).when(col("country").isNull(), "missing_key")
    return decode_aggregates(messages).withColumn("reason", reason).drop("status")


def accepted(screened: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return screened.filter(col("reason").isNull()).drop("reason", "payload")


def rejected(screened: DataFrame, rules: OrderRules | None = None) -> DataFrame:
    """Return the raw messages that failed validation, each with its ``reason``.

    If the ``rules`` used to validate them only reject a missing country, most messages are
    filtered out by a text search, which Spark runs before the parser.
    """
    if rules is not None and rules.refuse_only_missing_keys:
        screened = screened.filter(
            ~json_text.definitely_has_value(col("payload"), "country")
        )
    return screened.filter(col("reason").isNotNull()).drop(*_DECODED_COLUMNS)


def pack_validated(screened: DataFrame, *columns: str | Column) -> DataFrame:
    """Pack messages into narrow rows for ``split_packed``, so one parse serves two outputs.

    An accepted message keeps only ``columns``. A rejected one is kept in full in ``reject``.
    """
    reject = when(col("reason").isNotNull(), struct(*rejected(screened).columns))
    return screened.select(*columns, reject.alias("reject"))


def split_packed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``pack_validated`` output into accepted and rejected rows. Each side reads ``rows``."""
    is_accepted = col("reject").isNull()
    return rows.filter(is_accepted).drop("reject"), rows.filter(~is_accepted).select(
        "reject.*"
    )


def split_with_shared_shuffle(
    rows: DataFrame, partition_column: str
) -> tuple[DataFrame, DataFrame]:
    """Like ``split_packed``, for two branches of one query that reads and parses its source once.

    The narrow rows are shuffled, and Spark reuses identical exchanges. To keep them identical, each
    row passes as one struct through a generator that blocks predicate pushdown and column pruning.
    """
    shuffled = rows.repartition(partition_column).select(
        array(struct("*")).alias("rows")
    )
    return split_packed(shuffled.select(inline(shuffle("rows"))))


@contextmanager
def unpacked(rows: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``split_packed`` output with ``rows`` cached, for a micro-batch with two sinks."""
    with cached(rows):
        yield split_packed(rows)


def to_order_records(messages: DataFrame) -> DataFrame:
    """Convert messages to typed archive order records, with placeholders but no cleaning."""
    orders = with_pinned_column(
        decode_orders(messages), "event_time", parse_time(col("timestamp_text"))
    )
    return orders.drop("payload", "timestamp_text", "malformed")


def recover_bad_timestamps(messages: DataFrame) -> DataFrame:
    """Recover orders rejected only for their timestamp by reparsing it leniently.

    Whitespace is trimmed, a space may replace the ``T``, and loose formats are accepted. If parsing
    still fails, the ingest time is used. ``time_source`` is ``text`` or ``ingest``.
    """
    text = json_text.strip(col("timestamp_text"))
    normalized = regexp_replace(text, r"^(.{10}) ", "$1T")
    recovered_ms = unix_millis(parse_loose_time(normalized))
    time_columns = {
        "event_ms": coalesce(recovered_ms, unix_millis("ingest_time")),
        "time_source": when(recovered_ms.isNull(), "ingest").otherwise("text"),
    }
    rejected_orders = validate_orders(messages).filter(col("reason") == "bad_timestamp")
    return rejected_orders.withColumns(time_columns).drop(
        "reason", "payload", "fell_back"
    )
