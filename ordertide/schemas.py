"""Explicit schemas. Message schemas are never inferred."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructType

# JSON fields of an order and of a published window total.
ORDER_SCHEMA = (
    StructType()
    .add("order_id", StringType())
    .add("timestamp", StringType())
    .add("country", StringType())
    .add("amount", DoubleType())
)
AGGREGATE_SCHEMA = (
    StructType()
    .add("country", StringType())
    .add("windowStart", LongType())
    .add("windowEnd", LongType())
    .add("totalAmount", DoubleType())
)

# Columns of a window total, in the same order as its JSON fields.
WINDOW_KEY = ("country", "window_start", "window_end")
TOTAL_COLUMNS = (*WINDOW_KEY, "total_amount")

# Values of the placeholder order that replaces a malformed message.
PLACEHOLDER_ID = "ERROR"
PLACEHOLDER_COUNTRY = "UNKNOWN"
PLACEHOLDER_AMOUNT = 0.0

# A message with its topic partition and offset. arrival_no orders messages across partitions.
MESSAGE_SCHEMA = (
    "arrival_no BIGINT, partition_no BIGINT, offset_no BIGINT, ingest_time TIMESTAMP, "
    "payload STRING"
)

# Archive table schemas, by table name.
ARCHIVE_SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "order_records": (
        "arrival_no BIGINT, partition_no BIGINT, ingest_time TIMESTAMP, order_id STRING, "
        "event_time TIMESTAMP, country STRING, amount DOUBLE"
    ),
    "order_file_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "aggregate_messages": "offset_no BIGINT, ingest_time TIMESTAMP, payload STRING",
    "aggregate_records": (
        "emit_no BIGINT, country STRING, window_start BIGINT, window_end BIGINT, "
        "total_amount DOUBLE"
    ),
}
