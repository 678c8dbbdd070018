"""Streaming plans that incrementally update tables from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans import sql_views as sql
from ordertide.plans.messages import DECODE_AGGREGATES_SQL
from ordertide.schemas import ARCHIVE_SCHEMAS
from ordertide.sources.archive import Archive
from ordertide.sources.topics import JsonLinesFolder, ParquetFolder
from ordertide.streaming import feeds
from ordertide.streaming.recorder import OrderRecorder


def _run_feed(
    feed_class: type[feeds.Feed], archive: Archive, table: str, output_dir: str | None
) -> DataFrame:
    """Run a feed that is independent of arrival order. Later runs process the table's new files."""
    feed = feed_class(
        archive.spark, archive.output_folder(output_dir, table, may_grow=True)
    )
    feed.start(archive.stream(table)).wait()
    return feed.read()


def _run_feed_in_arrival_order(
    feed_class: type[feeds.Feed], archive: Archive, output_dir: str | None
) -> DataFrame:
    feed = feed_class(archive.spark, archive.output_folder(output_dir, "order_records"))
    batches = archive.in_arrival_order("order_records", feed.folder)
    topic = ParquetFolder(batches.path, ARCHIVE_SCHEMAS["order_records"])
    feed.start(topic.read_stream(archive.spark), trigger_seconds=0).work_through(
        batches
    )
    return feed.read()


def land_orders_stream(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic into a typed orders table, quarantining invalid messages."""
    return _run_feed(
        feeds.OrderIngestion, Archive(spark, archive), "order_messages", output_dir
    )


LAND_ORDERS_STREAM_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT arrival_no, order_id, {sql.millis("stated_time")} AS event_ms,
       {sql.utc_date("event_ms")} AS event_date, country, amount
FROM messages WHERE status = 'ok'
"""


def record_topic_to_files(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic to order files, quarantining rejects, and return the recorded lines."""
    tables = Archive(spark, archive)
    feed = OrderRecorder(spark, tables.output_folder(output_dir, "order_messages"))
    batches = tables.in_arrival_order("order_messages", feed.folder, even_parts=2)
    feed.start(
        ParquetFolder(batches.path).read_stream(spark), trigger_seconds=0
    ).work_through(batches)
    return feed.read()


RECORD_TOPIC_TO_FILES_SQL = f"""
WITH {sql.MESSAGES_CTE},
timed AS (
    SELECT *, epoch_us({sql.parse_loose_time("timestamp_text")}) AS time_us,
           partition_no || strftime(make_timestamp(epoch_us(ingest_time)), '/%Y-%m-%dT%H.jsonl')
               AS file_name
    FROM messages WHERE list_contains(names, 'order_id')
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY arrival_no) AS line_no,
       time_us, translate({sql.strip_whitespace("object")}, chr(10) || chr(13), '') AS line_text
FROM timed WHERE time_us >= epoch_us(TIMESTAMP '2000-01-01')
"""


def order_files_totals_stream(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Compute minute totals from order files that land in a watched folder in two batches."""
    tables = Archive(spark, archive)
    feed = feeds.FileTotals(spark, tables.output_folder(output_dir, "order_file_lines"))
    files = tables.as_text_files(feed.folder)
    file_source = JsonLinesFolder(files.path, tables.batch_bytes())
    feed.start(file_source.read_stream(spark), trigger_seconds=0).work_through(files)
    return feed.read()


ORDER_FILES_TOTALS_STREAM_SQL = f"""
WITH {sql.parsed_orders_cte("lines", "order_file_lines", "line_text")} {sql.valid_totals_query("lines")}
"""


def aggregate_topic_upsert(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest total for each window from the output topic."""
    totals = _run_feed(
        feeds.CurrentTotals, Archive(spark, archive), "aggregate_messages", output_dir
    )
    return totals.withColumnRenamed("place", "last_offset_no")


AGGREGATE_TOPIC_UPSERT_SQL = f"""
SELECT country, window_start, window_end, arg_max(total_amount, offset_no) AS total_amount,
       max(offset_no) AS last_offset_no
FROM ({DECODE_AGGREGATES_SQL}) WHERE country IS NOT NULL GROUP BY ALL
"""


def live_totals_stream(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Update minute totals as orders arrive, including open windows and late orders."""
    return _run_feed(
        feeds.LiveTotals, Archive(spark, archive), "order_records", output_dir
    )


LIVE_TOTALS_STREAM_SQL = f"""
WITH {sql.ORDERS_CTE}
SELECT country, window_start, window_start + 60000 AS window_end, sum(amount) AS total_amount,
       count(*) AS orders, max(arrival_no) AS last_arrival_no
FROM archived GROUP BY ALL
"""


def dedup_totals_stream(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Compute minute totals after deduplicating redelivered orders."""
    return _run_feed(
        feeds.DeduplicatedTotals, Archive(spark, archive), "order_records", output_dir
    )


DEDUP_TOTALS_STREAM_SQL = f"""
WITH {sql.ORDERS_CTE},
once AS (
    SELECT * FROM archived
    QUALIFY coalesce(order_id, 'ERROR') = 'ERROR'
         OR row_number() OVER (PARTITION BY order_id, event_time, country, amount) = 1
)
SELECT country, window_start, window_start + 60000 AS window_end, sum(amount) AS total_amount,
       count(*) AS orders
FROM once GROUP BY ALL
"""


def latest_orders_stream(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the most recently received version of each order from the stream."""
    return _run_feed(
        feeds.LatestOrders, Archive(spark, archive), "order_records", output_dir
    )


LATEST_ORDERS_STREAM_SQL = f"""
SELECT order_id, arrival_no, {sql.millis("event_time")} AS event_ms, country,
       coalesce(amount, 0) AS amount
FROM order_records WHERE order_id <> 'ERROR'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_no DESC) = 1
"""


def message_quality_stream(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Count messages by status per arrival minute and flag spikes in invalid messages."""
    return _run_feed(
        feeds.MessageQuality, Archive(spark, archive), "order_messages", output_dir
    )


MESSAGE_QUALITY_STREAM_SQL = f"""
WITH {sql.MESSAGES_CTE},
counts AS (
    SELECT {sql.floor_to(sql.millis("ingest_time"), 60000)} AS minute_start, count(*) AS messages,
           count(*) FILTER (status = 'ok') AS ok,
           count(*) FILTER (status = 'malformed') AS malformed,
           count(*) FILTER (status = 'missing_key') AS missing_key,
           count(*) FILTER (status = 'bad_timestamp') AS bad_timestamp
    FROM messages GROUP BY ALL
)
SELECT *, messages >= 20 AND (messages - ok) * 10 > messages AS alert FROM counts
"""


def sliding_totals_stream(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-country totals over five-minute windows that slide every minute."""
    return _run_feed_in_arrival_order(
        feeds.SlidingTotals, Archive(spark, archive), output_dir
    )


def minute_to_hour_stream(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up closed minute totals into hourly totals, each with its peak minute."""
    return _run_feed_in_arrival_order(
        feeds.HourlyPeaks, Archive(spark, archive), output_dir
    )
