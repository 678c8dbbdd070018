"""Topic implementations: Kafka, or file-backed for running without a broker and reading archives."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    ltrim,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    spark_partition_id,
    struct,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ordertide.config import JobConfig
from ordertide.schemas import MESSAGE_SCHEMA
from ordertide.sources.commits import CommitFolder, new_commit_label
from ordertide.sources.filesystem import Location, percent_decode_path
from ordertide.workspace import materialize_parquet

# By default Spark reads each Kafka partition in a single task, regardless of its size.
MESSAGES_PER_TASK = 1_000_000

PEEK_COUNT = 6

# Sort columns that define the message delivery order.
_SEND_ORDER = ("arrival_no", "partition_no", "offset_no")


class Topic(Protocol):
    """A message log whose rows have a ``payload``, an ``ingest_time`` and a log position."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""

    def peek(self, spark: SparkSession, count: int = PEEK_COUNT) -> DataFrame:
        """Return the first ``count`` raw messages without a full scan."""

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        """Publish messages unless ``label`` is already committed. Return True if published."""

    def publish_in_order(self, messages: DataFrame, label: str | None = None) -> bool:
        """Like ``publish``, but consumers receive messages ordered by their position columns."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with UTF-8 values. Requires Spark's Kafka connector.

    Messages with a ``file_name`` use it as the record key, which keeps each file in one partition,
    and use ``ingest_time`` as the record timestamp. Other messages have no key.

    Kafka does not guarantee ordering across partitions, so ``arrival_no`` is a struct of timestamp,
    partition and offset. Set ``message.timestamp.type=LogAppendTime`` on the topic to use the
    broker's timestamp.

    Attributes:
        group_id: consumer group ID that identifies the job to the brokers. Spark tracks offsets in
            the checkpoint. Concurrent streams must not share a group ID.
        receipts: directory that records published labels. Spark's Kafka sink is not transactional,
            so a failure mid-write can still produce duplicates.
        max_batch_messages: maximum number of messages per micro-batch.
        options: passed through to the connector for reads and writes; override all other settings.
        writers: number of concurrent write tasks in ``publish_in_order``. One preserves ordering
            across files. More preserve only per-file ordering, for topics with many partitions.
    """

    bootstrap_servers: str
    name: str
    group_id: str | None = None
    receipts: str | None = None
    max_batch_messages: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    writers: int = 1

    connector: ClassVar[str] = "kafka"

    def read_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": MESSAGES_PER_TASK,
            "kafka.group.id": self.group_id,
            "maxOffsetsPerTrigger": self.max_batch_messages,
        }
        return {name: str(value) for name, value in options.items() if value} | dict(
            self.options
        )

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
            **self.options,
        }

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        records = reader.format(self.connector).options(**self.read_options()).load()
        return records.select(
            struct("timestamp", "partition", "offset").alias("arrival_no"),
            col("partition").cast("long").alias("partition_no"),
            col("offset").alias("offset_no"),
            col("timestamp").alias("ingest_time"),
            col("value").cast("string").alias("payload"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream)

    def peek(self, spark: SparkSession, count: int = PEEK_COUNT) -> DataFrame:
        """Return the first messages of an arbitrary partition, like Kafka's console consumer."""
        return self.read(spark).limit(count)

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        columns = [col("payload").cast("binary").alias("value")]
        if "file_name" in messages.columns:
            columns += [
                col("file_name").alias("key"),
                col("ingest_time").alias("timestamp"),
            ]
        writer = messages.select(*columns).write.format(self.connector).mode("append")
        return self._once(
            messages.sparkSession, label, writer.options(**self.write_options()).save
        )

    def publish_in_order(self, messages: DataFrame, label: str | None = None) -> bool:
        """Range-partition messages into slices, writing each once the previous is acknowledged.

        Each slice has about ``MESSAGES_PER_TASK`` messages per writer, so large files are split
        across tasks.
        """
        return self._once(
            messages.sparkSession,
            label,
            lambda: self._send_slices(materialize_parquet(messages)),
        )

    def _send_slices(self, messages: DataFrame) -> None:
        num_slices = (
            math.ceil(messages.count() / (self.writers * MESSAGES_PER_TASK)) or 1
        )
        partitioned_df = messages.repartitionByRange(num_slices, *_SEND_ORDER)
        slices = materialize_parquet(
            partitioned_df.withColumn("slice", spark_partition_id()),
            partition_by=["slice"],
        )
        for slice_id in range(num_slices):
            slice_df = slices.filter(col("slice") == slice_id).repartition(
                self.writers, "partition_no"
            )
            self.publish(slice_df.sortWithinPartitions(*_SEND_ORDER))

    def _once(
        self, spark: SparkSession, label: str | None, send: Callable[[], object]
    ) -> bool:
        if label and self.receipts:
            return CommitFolder(spark, self.receipts).commit(
                label, lambda _path: send()
            )
        send()
        return True


def _stream_files(
    spark: SparkSession, path: str, max_batch_bytes: int | None
) -> tuple[DataStreamReader, str]:
    reader = spark.readStream.option("recursiveFileLookup", "true")
    # By default Spark ignores files more than a week older than the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    location = Location(spark, path)
    if location.is_file():
        # The file stream source requires a directory or glob, so match a single file with a glob.
        return reader, f"{location.path[:-1]}[{location.path[-1]}]"
    return reader, path


@dataclass(frozen=True)
class ParquetFolder:
    """A Parquet-backed topic that stores each message's log position and ingest time.

    Attributes:
        max_batch_bytes: maximum bytes per micro-batch. Streams process files in write order, so
            set this only for jobs that do not depend on arrival order.
    """

    path: str
    schema: str = MESSAGE_SCHEMA
    max_batch_bytes: int | None = None

    @classmethod
    def holding(cls, spark: SparkSession, path: str, *schemas: str) -> ParquetFolder:
        """Open ``path`` with the first schema that matches its files, or ``schemas[0]`` if empty.

        Without this check Spark would read missing columns as null, and a job would silently
        process nothing.
        """
        try:
            columns = spark.read.parquet(path, recursiveFileLookup=True).columns
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return cls(path, schemas[0])
        for schema in schemas:
            if set(StructType.fromDDL(schema).names) <= set(columns):
                return cls(path, schema)
        raise ValueError(
            f"{path} has the columns {columns}, but needs: {'; or '.join(schemas)}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader, path = _stream_files(spark, self.path, self.max_batch_bytes)
        return reader.schema(self.schema).parquet(path)

    def peek(self, spark: SparkSession, count: int = PEEK_COUNT) -> DataFrame:
        """Return the earliest messages, using an ``arrival_no`` cutoff to limit payload reads."""
        messages = self.read(spark)
        first_arrivals = (
            messages.select("arrival_no").orderBy("arrival_no").limit(count)
        )
        cutoff = first_arrivals.agg(F.max("arrival_no")).first()[0]
        candidates = messages.filter(col("arrival_no") <= cutoff)
        return candidates.orderBy("arrival_no", "partition_no", "offset_no").limit(
            count
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        commits = CommitFolder(messages.sparkSession, self.path)
        return commits.commit(label or new_commit_label(), messages.write.parquet)

    def publish_in_order(self, messages: DataFrame, label: str | None = None) -> bool:
        """Publish without sorting, since each row stores its own log position."""
        return self.publish(messages, label)


class SinglePartitionFolder(ParquetFolder):
    """A Parquet-backed topic that assigns its own offsets, like a single Kafka partition.

    Offsets increase in send order but are not consecutive. The files of each write, and their
    rows, follow the same order. The original offset is preserved as ``source_offset_no``.
    """

    def publish_in_order(self, messages: DataFrame, label: str | None = None) -> bool:
        Location(messages.sparkSession, self.path).make_folder()
        max_offset = self.read(messages.sparkSession).agg(F.max("offset_no")).first()[0]
        position_cols = {
            "partition_no": lit(0).cast("long"),
            "offset_no": monotonically_increasing_id()
            + (0 if max_offset is None else max_offset + 1),
            "source_offset_no": col("offset_no"),
        }
        return self.publish(
            messages.orderBy(*_SEND_ORDER).withColumns(position_cols), label
        )


@dataclass(frozen=True)
class JsonLinesFolder:
    """A topic backed by UTF-8 text files with one message per line, for use with external tools.

    Blank lines are skipped. Messages arrive with their file, so ``arrival_no`` is a struct of the
    file's modification time and path. ``file_name`` is that path, or NAME for files under a
    ``file_name=NAME`` partition directory.
    """

    path: str
    max_batch_bytes: int | None = None

    @staticmethod
    def _messages(lines: DataFrame) -> DataFrame:
        path = col("_metadata.file_path")
        mtime = col("_metadata.file_modification_time")
        partition_value = nullif(
            regexp_extract(path, "/file_name=([^/]+)/", 1), lit("")
        )
        return lines.select(
            struct(mtime, path).alias("arrival_no"),
            percent_decode_path(
                coalesce(percent_decode_path(partition_value), path)
            ).alias("file_name"),
            mtime.alias("ingest_time"),
            col("value").alias("payload"),
        ).filter(ltrim("payload", lit(" \t\r")) != "")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(
            spark.read.text(self.path, lineSep="\n", recursiveFileLookup=True)
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader, path = _stream_files(spark, self.path, self.max_batch_bytes)
        return self._messages(reader.text(path, lineSep="\n"))

    def peek(self, spark: SparkSession, count: int = PEEK_COUNT) -> DataFrame:
        """Return the first messages of an arbitrary file, since files are unordered."""
        return self.read(spark).limit(count)

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        commits = CommitFolder(messages.sparkSession, self.path)
        return commits.commit(
            label or new_commit_label(), messages.select("payload").write.text
        )

    def publish_in_order(self, messages: DataFrame, label: str | None = None) -> bool:
        """Sort and publish messages so that file name and line order match the send order."""
        return self.publish(messages.orderBy(*_SEND_ORDER), label)


def _ensure_topic_folder(spark: SparkSession, folder: str, topic: str) -> str:
    """Return the topic directory, creating it if missing, like broker topic auto-creation."""
    location = Location(spark, folder) / topic
    if not location.exists():
        location.make_folder()
    return location.path


def orders_topic(spark: SparkSession, config: JobConfig) -> Topic:
    """Return the topic that the replay writes to and the totals job reads from."""
    if config.folder:
        return ParquetFolder(
            _ensure_topic_folder(spark, config.folder, config.orders_topic)
        )
    return KafkaTopic(
        config.bootstrap_servers,
        config.orders_topic,
        config.group_id,
        max_batch_messages=config.max_batch_messages,
        options=config.kafka_options,
        writers=config.replay_writers,
    )


def output_topic(spark: SparkSession, config: JobConfig) -> Topic:
    """Return the topic that the totals job writes to."""
    if config.folder:
        return JsonLinesFolder(
            _ensure_topic_folder(spark, config.folder, config.output_topic)
        )
    return KafkaTopic(
        config.bootstrap_servers,
        config.output_topic,
        receipts=f"{config.state_dir}/receipts",
        options=config.kafka_options,
    )
