"""Parquet tables that stay consistent when a job fails or is retried.

Each commit is a new folder of Parquet files (see ``CommitFolder``), so write cost scales with the
size of the change, not the size of the table. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.types import StringType, StructType

from ordertide.sources.commits import CommitFolder, new_commit_label
from ordertide.sources.filesystem import Location

MergeStrategy = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table that can also be read with ``spark.read.parquet(path)``."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.commits = CommitFolder(spark, path)
        self.partition_by = tuple(partition_by)

    def append(self, df: DataFrame, label: str | None = None, **metadata: Any) -> bool:
        """Append rows unless the label is already committed. Return True if they were written."""

        def write(path: str) -> None:
            df.write.partitionBy(*self.partition_by).parquet(path)

        metadata["schema"] = df.schema.jsonValue()
        return self.commits.commit(label or new_commit_label(), write, metadata)

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert only the rows whose keys are not already in the table."""
        if self.commits.labels():
            df = df.join(self.read(), list(keys), "left_anti").select(df.columns)
        self.append(df)

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of all current commits, or only those in ``labels``."""
        root = self.commits.root.path
        selected = self.commits.labels() if labels is None else labels
        if not selected:
            raise FileNotFoundError(f"Nothing has been written to {root}")
        folders = (
            [root] if labels is None else [f"{root}/commit={label}" for label in labels]
        )
        return self.read_folders(folders, selected[0])

    def read_folders(self, paths: Sequence[str], schema_label: str) -> DataFrame:
        """Read the given table folders using the schema of the ``schema_label`` commit."""
        schema = StructType.fromJson(self.commits.notes(schema_label)["schema"])
        columns = schema.fieldNames()
        reader = self.spark.read.schema(schema.add("commit", StringType()))
        return (
            reader.option("basePath", self.commits.root.path)
            .parquet(*paths)
            .select(columns)
        )


class DailyTable:
    """A table partitioned by ``event_date``, with dynamic partition overwrite semantics."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._runs = AppendTable(spark, path, partition_by=["event_date"])

    def replace_days(self, df: DataFrame) -> None:
        """Atomically replace the partitions present in ``df``, leaving the others unchanged."""
        next_version = max(map(int, self._runs.commits.labels()), default=0) + 1
        self._runs.append(df.hint("rebalance", "event_date"), f"{next_version:08d}")

    def read(self) -> DataFrame:
        """Read each partition from the latest commit that contains it."""
        labels = self._runs.commits.labels()
        paths_by_day = {}
        for label in labels:
            commit = self._runs.commits.location(label)
            paths_by_day |= {
                day: f"{commit.path}/event_date={day}"
                for day in commit.values_of("event_date")
            }
        if len(labels) < 2 or not paths_by_day:
            return self._runs.read()
        return self._runs.read_folders(list(paths_by_day.values()), labels[-1])


def keep_latest(keys: Sequence[str], version_col: str) -> MergeStrategy:
    """Return a merge strategy that keeps the entire row with the highest ``version_col`` per key.

    Spark uses sort-based aggregation if the rows contain strings. The grouping starts with a hash
    of the keys, because keys such as order ids share a prefix, which makes them slow to compare.
    """

    def merge(df: DataFrame) -> DataFrame:
        value_cols = (
            column for column in df.columns if column not in (*keys, version_col)
        )
        aggs = (max_by(column, version_col).alias(column) for column in value_cols)
        grouped = df.groupBy(F.hash(*keys), *keys)
        return grouped.agg(F.max(version_col).alias(version_col), *aggs).select(
            df.columns
        )

    return merge


def sum_by_key(
    keys: Sequence[str], **agg_overrides: Callable[[str], Column]
) -> MergeStrategy:
    """Return a merge strategy that sums each column by key, unless given another aggregate."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = (column for column in df.columns if column not in keys)
        aggs = (
            agg_overrides.get(column, F.sum)(column).alias(column)
            for column in value_cols
        )
        return df.groupBy(*keys).agg(*aggs).select(df.columns)

    return merge


class KeyedTable:
    """A merge-on-read table with one row per key, updated through upserts.

    An upsert writes only a delta, which is merged with the existing rows at read time.
    Copy-on-write would instead rewrite nearly all of a table keyed by order id on every
    micro-batch. Once the deltas outgrow the base data, or are too numerous to read efficiently,
    they are compacted into a new ``generation=<n>`` folder. Files from older generations are no
    longer read, but their folder names still record which upserts were committed.

    Args:
        merge_strategy: reduces rows to one per key, regardless of input order and batching:
            ``keep_latest`` or ``sum_by_key``.
        compact_every: number of upserts between checks for whether compaction is due.
        max_changes: compact after about this many upserts, regardless of their size.
    """

    _BASE = "base"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_strategy: MergeStrategy,
        compact_every: int = 16,
        max_changes: int = 1024,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.resolve = merge_strategy
        self.compact_every = compact_every
        self.max_changes = max_changes

    def _generation(self, generation: int) -> AppendTable:
        return AppendTable(self.spark, f"{self.root.path}/generation={generation}")

    def _numbers(self) -> list[int]:
        """Return generation numbers, oldest first, excluding one with an incomplete compaction."""
        generations = sorted(map(int, self.root.values_of("generation"))) or [0]
        if generations[-1] > 0 and not self._generation(generations[-1]).commits.has(
            self._BASE
        ):
            generations.pop()
        return generations

    def exists(self) -> bool:
        """Return whether the table has any commits, including empty upserts."""
        return bool(self._generation(self._numbers()[-1]).commits.labels())

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return any(
            self._generation(n).commits.has(f"upsert-{label}") for n in self._numbers()
        )

    def upsert(self, changes: DataFrame, label: str | None = None) -> bool:
        """Upsert rows unless the label is already committed. Return True if they were written."""
        if label and self.has(label):
            return False
        current = self._generation(self._numbers()[-1])
        current.append(self.resolve(changes), f"upsert-{label or new_commit_label()}")
        if self._is_due(current.commits):
            self.compact()
        return True

    def _is_due(self, commits: CommitFolder) -> bool:
        num_commits = len(commits.labels())
        if num_commits % self.compact_every:
            return False
        base_bytes = (
            commits.location(self._BASE).size() if commits.has(self._BASE) else 0
        )
        return num_commits >= self.max_changes or commits.root.size() >= 2 * base_bytes

    def compact(self) -> None:
        """Compact the table into a new generation with exactly one row per key."""
        self._generation(self._numbers()[-1] + 1).append(self.read(), self._BASE)

    def read(self) -> DataFrame:
        """Read the current snapshot, with one row per key."""
        current = self._generation(self._numbers()[-1])
        labels = current.commits.labels()
        return self.resolve(current.read()) if len(labels) > 1 else current.read(labels)
