"""Read and write messages on the orders and output topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ordertide.config import LENIENT, MINUTE_WINDOWS
from ordertide.jobs.backfill import quarantine_rejects
from ordertide.jobs.corrections import redrive
from ordertide.operators import decode, encode
from ordertide.operators.lateness import window_start
from ordertide.operators.published import deduplicate_emissions
from ordertide.operators.screen import validate_orders
from ordertide.plans import sql_views as sql
from ordertide.schemas import TOTAL_COLUMNS
from ordertide.sources.archive import Archive
from ordertide.sources.tables import AppendTable
from ordertide.sources.topics import ParquetFolder
from ordertide.workspace import create_scratch_folder


def peek_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first six raw messages from the orders topic."""
    preview = ParquetFolder(Archive(spark, archive).path("order_messages")).peek(spark)
    return preview.select("arrival_no", "partition_no", "offset_no", "payload")


PEEK_ORDERS_SQL = """
SELECT arrival_no, partition_no, offset_no, payload FROM order_messages ORDER BY arrival_no LIMIT 6
"""


def decode_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Decode messages into typed orders, using a placeholder order for malformed messages."""
    orders = decode.decode_orders(Archive(spark, archive).read("order_messages"))
    return orders.select(
        "arrival_no", "order_id", "timestamp_text", "country", "amount", "malformed"
    )


DECODE_ORDERS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT arrival_no,
       if(status = 'malformed', 'ERROR', order_id) AS order_id,
       if(status = 'malformed',
          strftime(make_timestamp(epoch_us(ingest_time)), '%Y-%m-%dT%H:%M:%S.%gZ'),
          timestamp_text) AS timestamp_text,
       if(status = 'malformed', 'UNKNOWN', country) AS country,
       if(status = 'malformed', 0, amount) AS amount,
       status = 'malformed' AS malformed
FROM messages
"""


def extract_event_times(spark: SparkSession, archive: str) -> DataFrame:
    """Extract each well-formed order's event time (arrival time if invalid) and window."""
    time_format = (
        when(col("fell_back"), "invalid")
        .when(col("timestamp_text").endswith("Z"), "utc")
        .otherwise("offset")
    )
    orders = validate_orders(Archive(spark, archive).read("order_messages"), LENIENT)
    return orders.filter(~col("malformed")).select(
        "arrival_no",
        time_format.alias("time_form"),
        "event_ms",
        window_start(MINUTE_WINDOWS),
    )


EXTRACT_EVENT_TIMES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT arrival_no,
       CASE WHEN stated_time IS NULL THEN 'invalid'
            WHEN timestamp_text LIKE '%Z' THEN 'utc' ELSE 'offset' END AS time_form,
       {sql.millis("coalesce(stated_time, ingest_time)")} AS event_ms,
       {sql.floor_to("event_ms", 60000)} AS window_start
FROM messages WHERE status <> 'malformed'
"""


def quarantine_messages(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid order messages with their rejection reason, partition and offset."""
    messages = Archive(spark, archive).read("order_messages")
    quarantine = quarantine_rejects(
        messages, output_dir or create_scratch_folder(spark)
    )
    return quarantine.select(
        "arrival_no", "partition_no", "offset_no", "reason", "payload"
    )


QUARANTINE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT arrival_no, partition_no, offset_no, status AS reason, payload
FROM messages WHERE status <> 'ok'
"""


def redrive_bad_timestamps(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess orders rejected for invalid timestamps and append them to an orders table."""
    table = AppendTable(
        spark, output_dir or create_scratch_folder(spark), partition_by=["event_date"]
    )
    recovered_orders = redrive(Archive(spark, archive).read("order_messages"), table)
    return recovered_orders.select(
        "arrival_no", "order_id", "country", "amount", "event_ms", "time_source"
    )


REDRIVE_BAD_TIMESTAMPS_SQL = f"""
WITH {sql.MESSAGES_CTE},
mended AS (
    SELECT *, {sql.strip_whitespace("timestamp_text")} AS bare,
           if(bare[11] = ' ', bare[:10] || 'T' || bare[12:], bare) AS mended_text,
           {sql.parse_loose_time("mended_text")} AS recovered
    FROM messages WHERE status = 'bad_timestamp'
)
SELECT arrival_no, order_id, country, amount,
       {sql.millis("coalesce(recovered, ingest_time)")} AS event_ms,
       if(recovered IS NULL, 'ingest', 'text') AS time_source
FROM mended
"""


def encode_orders(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archived orders as JSON messages, then read them back and decode them."""
    tables = Archive(spark, archive)
    topic = ParquetFolder(tables.output_folder(output_dir, "order_records"))
    messages = encode.encode_orders(tables.read("order_records"))
    topic.publish(messages.withColumn("offset_no", col("arrival_no")), "archive")
    return decode.decode_orders(topic.read(spark)).select(
        "arrival_no", "payload", "order_id", "timestamp_text", "country", "amount"
    )


def encode_aggregates(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored window totals and publish them in the output topic's exact JSON format."""
    tables = Archive(spark, archive)
    folder = tables.output_folder(output_dir, "aggregate_records")
    topic = ParquetFolder(folder, "emit_no BIGINT, payload STRING")
    totals = deduplicate_emissions(tables.read("aggregate_records"))
    topic.publish(encode.encode_aggregates(totals), "archive")
    return topic.read(spark)


def decode_aggregates(spark: SparkSession, archive: str) -> DataFrame:
    """Decode output topic messages into typed totals, with an error status for invalid ones."""
    messages = Archive(spark, archive).read("aggregate_messages")
    return decode.decode_aggregates(messages).select(
        "offset_no", "status", *TOTAL_COLUMNS
    )


def _window_bound_sql(name: str) -> str:
    return rf"""
        CASE WHEN {sql.member_token(name)} IS NULL THEN 0
             WHEN regexp_full_match({sql.text_member(name)}, '[+-]?\d+')
                 THEN try_cast({sql.text_member(name)} AS BIGINT)
             WHEN regexp_full_match({sql.member_token(name)}, '-?\d+\.\d+')
                 THEN try_cast(split_part({sql.member_token(name)}, '.', 1) AS BIGINT)
             ELSE try_cast(trunc(try_cast({sql.member_token(name)} AS DECIMAL(38, 18))) AS BIGINT) END"""


DECODE_AGGREGATES_SQL = f"""
WITH {sql.json_members_cte("parsed", "aggregate_messages", "payload")},
typed AS (
    SELECT offset_no,
           {sql.text_member("country")} AS country,
           {_window_bound_sql("windowStart")} AS window_start,
           {_window_bound_sql("windowEnd")} AS window_end,
           {sql.amount_member("totalAmount")} AS total_amount,
           CASE WHEN object IS NULL OR {sql.is_nested("country")} OR window_start IS NULL
                     OR window_end IS NULL OR total_amount IS NULL THEN 'malformed'
                WHEN list_has_all(['country', 'windowStart', 'windowEnd', 'totalAmount'], names)
                    THEN 'ok'
                ELSE 'unknown_field' END AS status
    FROM parsed
)
SELECT offset_no, status,
       if(status = 'ok', country, NULL) AS country,
       if(status = 'ok', window_start, NULL) AS window_start,
       if(status = 'ok', window_end, NULL) AS window_end,
       if(status = 'ok', total_amount, NULL) AS total_amount
FROM typed
"""
