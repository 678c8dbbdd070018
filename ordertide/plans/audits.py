"""Audits of the archived topics and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans import sql_views as sql
from ordertide.plans.totals import minute_totals
from ordertide.reports import ledger, quality
from ordertide.sources.archive import Archive


def duplicate_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Find duplicate order IDs and classify them as retries, replays or conflicts."""
    return quality.find_duplicate_ids(Archive(spark, archive).read("order_records"))


DUPLICATE_ORDERS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrival_no) AS copy_no
    FROM order_records WHERE order_id <> 'ERROR'
)
SELECT order_id, count(*) AS copies, min(arrival_no) AS first_arrival_no,
       max(arrival_no) AS last_arrival_no,
       CASE WHEN count(DISTINCT (country, coalesce(amount, 0))) > 1 THEN 'conflict'
            WHEN count(DISTINCT [event_time]) > 1 THEN 'restamped' ELSE 'retry' END AS kind,
       coalesce(sum(amount) FILTER (copy_no > 1 AND isfinite(amount)), 0) AS extra_amount
FROM numbered GROUP BY order_id HAVING count(*) > 1
"""


def country_spellings(spark: SparkSession, archive: str) -> DataFrame:
    """Find countries whose totals are split across spelling variants."""
    return quality.find_spelling_variants(Archive(spark, archive).read("order_records"))


COUNTRY_SPELLINGS_SQL = """
WITH spellings AS (
    SELECT country,
           translate(trim(country, ' ' || chr(9)),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded,
           count(*) AS orders, coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
    FROM order_records WHERE country IS NOT NULL GROUP BY country
)
SELECT country, folded,
       first_value(country) OVER (PARTITION BY folded ORDER BY orders DESC, country)
           AS main_spelling,
       orders, total_amount
FROM spellings QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""


def payload_field_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the JSON fields and types of order messages to detect drift hidden by decoding."""
    return quality.profile_json_fields(Archive(spark, archive).read("order_messages"))


PAYLOAD_FIELD_PROFILE_SQL = f"""
WITH {sql.json_members_cte("parsed", "order_messages", "payload")},
listed AS (
    SELECT arrival_no, unnest(names) AS member_name, unnest(tokens) AS token,
           generate_subscripts(names, 1) AS place
    FROM parsed
),
members AS (SELECT arrival_no, member_name, arg_max(token, place) AS token FROM listed GROUP BY ALL)
SELECT member_name,
       CASE token[1] WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            ELSE 'number' END AS json_type,
       member_name IN ('order_id', 'timestamp', 'country', 'amount') AS known,
       count(*) AS messages, min(arrival_no) AS first_arrival_no, max(arrival_no) AS last_arrival_no
FROM members GROUP BY ALL
"""


def message_ledger(spark: SparkSession, archive: str) -> DataFrame:
    """Count messages by hour and outcome (published, open, late, rejected) under guarded rules."""
    return ledger.count_hourly_outcomes(Archive(spark, archive).read("order_messages"))


MESSAGE_LEDGER_SQL = f"""
WITH {sql.MESSAGES_CTE},
screened AS (
    SELECT arrival_no, {sql.floor_to(sql.millis("ingest_time"), 3600000)} AS hour_start,
           if(status <> 'malformed' AND isfinite(amount), amount, 0) AS counted_amount,
           {sql.millis("stated_time")} AS event_ms,
           {sql.floor_to("event_ms", 60000)} AS window_start,
           CASE WHEN status <> 'ok' THEN status
                WHEN event_ms * 1000 > epoch_us(ingest_time) + 60000000 THEN 'future_timestamp'
           END AS reason
    FROM messages
),
{sql.lateness_cte("(FROM screened WHERE reason IS NULL)")},
outcomes AS (FROM judged UNION ALL BY NAME FROM screened WHERE reason IS NOT NULL),
named AS (
    SELECT *, CASE WHEN reason IS NOT NULL THEN reason WHEN late THEN 'late'
                   WHEN window_start + 65000 > (SELECT max(event_ms) FROM judged) THEN 'open'
                   ELSE 'published' END AS outcome
    FROM outcomes
)
SELECT hour_start, outcome, count(*) AS messages, sum(counted_amount) AS total_amount
FROM named GROUP BY ALL
"""


def timestamp_formats(spark: SparkSession, archive: str) -> DataFrame:
    """Classify each country's orders by the strictest timestamp format that parses them."""
    return ledger.classify_time_formats(Archive(spark, archive).read("order_messages"))


def topic_offset_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report offset gaps and the offset to resume from for each topic partition."""
    return quality.find_offset_gaps(Archive(spark, archive).read("order_messages"))


TOPIC_OFFSET_AUDIT_SQL = """
WITH steps AS (
    SELECT partition_no, offset_no,
           offset_no - 1 - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) AS gap
    FROM order_messages
)
SELECT partition_no, count(*) AS messages, min(offset_no) AS first_offset_no,
       max(offset_no) + 1 AS next_offset_no, count(*) FILTER (gap > 0) AS gaps,
       sum(greatest(gap, 0))::BIGINT AS missing_offsets, max(greatest(gap, 0)) AS longest_gap
FROM steps GROUP BY ALL
"""


def replay_delivery_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count each file's orders that were lost, delivered once or redelivered to the topic."""
    tables = Archive(spark, archive)
    lines = tables.read("order_file_lines")
    messages = tables.read("order_messages")
    return quality.audit_file_delivery(lines, messages)


REPLAY_DELIVERY_AUDIT_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.parsed_orders_cte("lines", "order_file_lines", "line_text")},
sent AS (SELECT DISTINCT file_name, if(status = 'malformed', NULL, order_id) AS id FROM lines),
received AS (
    SELECT order_id AS id, count(*) AS deliveries
    FROM messages WHERE status <> 'malformed' GROUP BY ALL
)
SELECT file_name, count(id) AS order_ids, count(id) FILTER (deliveries IS NULL) AS lost,
       count(id) FILTER (deliveries = 1) AS delivered_once,
       count(id) FILTER (deliveries > 1) AS delivered_again
FROM sent LEFT JOIN received USING (id) GROUP BY ALL
"""


def reemitted_windows(spark: SparkSession, archive: str) -> DataFrame:
    """Find windows published more than once and the overcount from summing all emissions."""
    return quality.find_republished_windows(
        Archive(spark, archive).read("aggregate_records")
    )


REEMITTED_WINDOWS_SQL = f"""
WITH emitted AS (
    SELECT *, max(emit_no) OVER (PARTITION BY country, window_start, window_end) AS last_no
    FROM (SELECT DISTINCT * FROM aggregate_records WHERE country IS NOT NULL)
)
SELECT country, window_start, window_end, count(*) AS emissions,
       arg_min(total_amount, emit_no) AS first_total, arg_max(total_amount, emit_no) AS last_total,
       NOT {sql.totals_match("first_total", "last_total")} AS changed,
       sum(total_amount) FILTER (emit_no < last_no) AS overcount
FROM emitted GROUP BY country, window_start, window_end HAVING count(*) > 1
"""


def reconcile_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile published totals against totals recomputed from the archived orders."""
    emissions = Archive(spark, archive).read("aggregate_records")
    return quality.summarize_reconciliation(minute_totals(spark, archive), emissions)


RECONCILE_TOTALS_SQL = f"""
WITH {sql.PAIRED_TOTALS_CTE}
SELECT country, {sql.floor_to("window_start", 86400000)} AS day_start,
       count(*) FILTER ({sql.totals_match("recomputed", "stored")}) AS matching,
       count(*) FILTER (NOT {sql.totals_match("recomputed", "stored")}) AS differing,
       count(*) FILTER (stored IS NULL) AS unpublished,
       count(*) FILTER (recomputed IS NULL) AS unbacked
FROM paired GROUP BY ALL
"""
