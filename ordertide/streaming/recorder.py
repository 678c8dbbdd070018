"""Record the orders topic to replay-compatible files so that real traffic can be replayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    struct,
    substring_index,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType

from ordertide.functions import json_text, plain_json
from ordertide.functions.once import with_pinned_column
from ordertide.functions.times import format_utc_timestamp
from ordertide.operators.replay import MIN_VALID_EVENT_TIME, check_lines
from ordertide.operators.screen import unpacked
from ordertide.schemas import ORDER_SCHEMA
from ordertide.sources.line_files import LineFiles
from ordertide.sources.order_files import read_lines
from ordertide.streaming.feeds import Feed


def validate_for_replay(messages: DataFrame) -> DataFrame:
    """Add the payload's leading JSON object as single-line ``line_text``, or a reject ``reason``.

    Reasons are those from ``check_lines``, plus ``unset_clock`` for timestamps so old that a
    replay would wait for decades. Country and amount are not validated.
    """
    payload = col("payload")
    status = col("status")
    plain_payload = when(plain_json.is_plain_json(payload, ORDER_SCHEMA), payload)
    extracted_df = with_pinned_column(
        messages,
        "line_text",
        plain_payload.otherwise(json_text.extract_leading_object(payload)),
    )
    is_clock_unset = col("time_us") < unix_micros(lit(MIN_VALID_EVENT_TIME))
    reason = when(status != "ok", status).when(is_clock_unset, "unset_clock")
    # Strip line breaks only after validation, since one inside a string makes the JSON invalid.
    single_line = replace(replace("line_text", lit("\n")), lit("\r"))
    line_text = when(reason.isNull(), single_line).alias("line_text")
    return check_lines(extracted_df).select(
        *messages.columns, line_text, reason.alias("reason")
    )


class OrderRecorder(Feed):
    """Write messages to ``files/PARTITION/YYYY-MM-DDThh.jsonl`` by UTC ingest hour.

    Invalid messages are quarantined. Duplicate, late and future-dated orders are retained. Lines
    are written in arrival order, provided that micro-batches are also in arrival order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, random_access: bool | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.files = LineFiles(spark, folder, random_access)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Kafka has no global sequence number, but offsets give the order within a partition.
        has_sequence_no = stream_df.schema["arrival_no"].dataType == LongType()
        position = col("arrival_no" if has_sequence_no else "offset_no").alias(
            "position"
        )
        reject = when(col("reason").isNotNull(), struct(*stream_df.columns, "reason"))
        return validate_for_replay(stream_df).select(
            _file_name(), position, "offset_no", "line_text", reject.alias("reject")
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        with unpacked(batch_df) as (lines, rejects):
            self.quarantine.append(rejects, label)
            self.files.append(lines, ["position", "offset_no"], label)

    def read(self) -> DataFrame:
        """Read file_name, line_no, time_us and line_text from the files, as a replay would."""
        root = self.files.root
        lines = read_lines(root.spark, [root.path], root.path, check_lines)
        return lines.select(
            "file_name", col("line_id").alias("line_no"), "time_us", "line_text"
        )


def _file_name() -> Column:
    hour = substring_index(format_utc_timestamp(col("ingest_time"), 3), ":", 1)
    partition = col("partition_no").cast("string")
    return concat(partition, lit("/"), hour, lit(".jsonl")).alias("file_name")
