"""Data quality audits of the order stream and its published totals."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_max,
    array_position,
    bit_or,
    btrim,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_keys,
    max_by,
    min_by,
    pmod,
    posexplode,
    reverse,
    shiftright,
    size,
    split,
    struct,
    transform,
    translate,
    unix_micros,
    when,
    xxhash64,
)

from ordertide.functions import json_text, plain_json
from ordertide.functions.amounts import finite_or_zero, sum_where, totals_match
from ordertide.functions.once import with_pinned_column
from ordertide.functions.times import DAY_MS, floor_to
from ordertide.operators.decode import with_decoded_record
from ordertide.operators.lookup import join_lookup
from ordertide.operators.published import (
    compare_totals,
    get_latest_totals,
    deduplicate_emissions,
)
from ordertide.operators.scan import with_prefix_aggregate
from ordertide.operators.totals import has_valid_order_id, order_count
from ordertide.schemas import ORDER_SCHEMA, WINDOW_KEY
from ordertide.workspace import materialize_parquet

_NULL_TIME_SENTINEL = -(2**63)


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Find duplicate order ids and the amount by which they inflate the totals.

    ``kind`` is ``conflict`` if the duplicates differ in country or amount, ``restamped`` if only in
    time, else ``retry``. A first pass over few columns finds duplicate ids and their first
    arrivals; a second aggregates only their rows. The excess is summed directly, because
    subtracting a very large first amount from the total would lose precision. Countries are
    compared by 64-bit hash, because min/max on strings would force a sort aggregate instead of a
    hash aggregate.
    """

    def has_multiple_values(column: Column) -> Column:
        return F.min(column) != F.max(column)

    amount = coalesce("amount", lit(0.0))
    event_us = coalesce(unix_micros("event_time"), lit(_NULL_TIME_SENTINEL))
    kind = (
        when(
            has_multiple_values(xxhash64("country")) | has_multiple_values(amount),
            "conflict",
        )
        .when(has_multiple_values(event_us), "restamped")
        .otherwise("retry")
    )
    records_with_id = records.filter(has_valid_order_id())
    id_counts = records_with_id.groupBy("order_id").agg(
        count("*").alias("copies"), F.min("arrival_no").alias("first_arrival_no")
    )
    duplicate_ids = materialize_parquet(id_counts.filter(col("copies") > 1))
    is_duplicate = col("arrival_no") > col("first_arrival_no")
    return (
        join_lookup(records_with_id, duplicate_ids, ["order_id"], "inner")
        .groupBy(*duplicate_ids.columns)
        .agg(
            F.max("arrival_no").alias("last_arrival_no"),
            kind.alias("kind"),
            sum_where(is_duplicate, finite_or_zero(amount)).alias("extra_amount"),
        )
    )


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Find country spellings that differ only in surrounding spaces and tabs or in ASCII case."""
    spellings = (
        records.filter(col("country").isNotNull())
        .groupBy("country")
        .agg(order_count(), F.sum(finite_or_zero(col("amount"))).alias("total_amount"))
    )
    trimmed = btrim("country", lit(" \t"))
    normalized = translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    variant_window = Window.partitionBy("folded")
    main_spelling = min_by("country", struct(-col("orders"), "country")).over(
        variant_window
    )
    return (
        spellings.withColumn("folded", normalized)
        .withColumns(
            {
                "main_spelling": main_spelling,
                "variants": count("*").over(variant_window),
            }
        )
        .filter(col("variants") > 1)
        .select("country", "folded", "main_spelling", "orders", "total_amount")
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level message fields by name and JSON type, with first and last arrivals.

    Plain JSON messages without extra fields skip parsing, because their field names and types
    match the declared schema.
    """
    payload = col("payload")
    field_name = col("member_name")
    schema_tokens = json_text.parse_all_tokens(
        lit('{"order_id":"","timestamp":"","country":"","amount":0}')
    )
    matches_schema = plain_json.is_plain_json(
        payload, ORDER_SCHEMA, other_members=False
    )
    tokens = when(matches_schema, schema_tokens).otherwise(
        json_text.parse_all_tokens(payload)
    )

    keys = map_keys("tokens")
    reversed_keys_if_duplicated = when(
        size(array_distinct(keys)) < size(keys), reverse(keys)
    )
    fields = (
        with_pinned_column(messages, "tokens", tokens)
        .withColumn("backwards", reversed_keys_if_duplicated)
        .select("*", posexplode("tokens").alias("place", "member_name", "token"))
    )
    last_position = size("backwards") - array_position("backwards", field_name)
    return (
        fields.filter(col("backwards").isNull() | (col("place") == last_position))
        .groupBy(
            field_name,
            json_text.get_json_type(col("token")).alias("json_type"),
            field_name.isin(ORDER_SCHEMA.fieldNames()).alias("known"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("arrival_no").alias("first_arrival_no"),
            F.max("arrival_no").alias("last_arrival_no"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Report the consumed offsets, resume offset and offset gaps for each partition.

    Offsets are first packed into 64-bit bitmaps, so only the bitmaps are shuffled and sorted.
    Gaps within a bitmap are runs of zero bits; all other gaps lie between consecutive bitmaps.
    """
    offset = col("offset_no")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(offset, lit(64)).cast("int")
    )
    bitmaps = messages.groupBy("partition_no", shiftright(offset, 6).alias("word")).agg(
        count("*").alias("messages"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
        bit_or(bit_mask).alias("bits"),
    )
    bitmaps_with_previous = with_prefix_aggregate(
        bitmaps, "previous", F.max, col("last"), col("word"), ["partition_no"]
    )
    zero_runs = split(btrim(F.bin("bits"), lit("0")), "1+")
    internal_gaps = transform(zero_runs, lambda run: F.length(run).cast("long"))
    preceding_gap = col("first") - col("previous") - 1
    gap_lengths = F.filter(
        array_append(internal_gaps, preceding_gap), lambda length: length > 0
    )
    zero = lit(0).cast("long")
    return (
        bitmaps_with_previous.withColumn("lengths", gap_lengths)
        .groupBy("partition_no")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_offset_no"),
            (F.max("last") + 1).alias("next_offset_no"),
            F.sum(size("lengths")).alias("gaps"),
            F.sum(aggregate("lengths", zero, lambda acc, x: acc + x)).alias(
                "missing_offsets"
            ),
            coalesce(F.max(array_max("lengths")), zero).alias("longest_gap"),
        )
    )


def audit_file_delivery(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each file's order ids that were lost, delivered to the topic once, or redelivered.

    Both sides are deduplicated before the join, so placeholder ids cannot cause a join explosion.
    An id present in every file is spread across tasks to avoid skew.
    """
    order_id = col("record.order_id").alias("order_id")
    file_messages = lines.withColumnRenamed("line_text", "payload")
    sent_ids = (
        with_decoded_record(file_messages, ORDER_SCHEMA)
        .select("file_name", order_id)
        .distinct()
    )
    delivery_counts = (
        with_decoded_record(messages, ORDER_SCHEMA)
        .groupBy(order_id)
        .agg(count("*").alias("deliveries"))
    )
    deliveries = col("deliveries")
    return (
        join_lookup(
            materialize_parquet(sent_ids),
            materialize_parquet(delivery_counts),
            ["order_id"],
            spread_by=["file_name"],
        )
        .groupBy("file_name")
        .agg(
            count("order_id").alias("order_ids"),
            count_if(col("order_id").isNotNull() & deliveries.isNull()).alias("lost"),
            count_if(deliveries == 1).alias("delivered_once"),
            count_if(deliveries > 1).alias("delivered_again"),
        )
    )


def find_republished_windows(emissions: DataFrame) -> DataFrame:
    """Find windows published more than once and the overcount from summing all their emissions."""
    total = col("total_amount")
    emit_no = col("emit_no")
    first_total = min_by(total, emit_no)
    last_total = max_by(total, emit_no)
    keyed_emissions = emissions.filter(col("country").isNotNull())
    last_emit_no = when(F.min(emit_no) < F.max(emit_no), F.max(emit_no)).alias(
        "last_emit_no"
    )
    republished_windows = materialize_parquet(
        keyed_emissions.groupBy(*WINDOW_KEY)
        .agg(last_emit_no)
        .dropna(subset="last_emit_no")
    )
    return (
        deduplicate_emissions(
            join_lookup(
                keyed_emissions,
                republished_windows,
                WINDOW_KEY,
                "inner",
                spread_by=["emit_no"],
            )
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            count("*").alias("emissions"),
            first_total.alias("first_total"),
            last_total.alias("last_total"),
            (~totals_match(first_total, last_total)).alias("changed"),
            sum_where(emit_no < col("last_emit_no"), total).alias("overcount"),
        )
    )


def summarize_reconciliation(recomputed: DataFrame, emissions: DataFrame) -> DataFrame:
    """Count windows by ``compare_totals`` outcome, per country and UTC day."""
    outcomes = ("matching", "differing", "unpublished", "unbacked")
    return (
        compare_totals(recomputed, get_latest_totals(emissions))
        .groupBy("country", floor_to("window_start", DAY_MS).alias("day_start"))
        .agg(
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            )
        )
    )
