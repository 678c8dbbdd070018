"""Small-file compaction for date-partitioned tables, where every write adds one or more files."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from ordertide.operators.lookup import join_lookup
from ordertide.sources.filesystem import percent_decode_path
from ordertide.sources.tables import AppendTable
from ordertide.workspace import materialize

MAX_FILE_ROWS = 1_000_000

_MERGED = "_merged"
_DAY_FOLDER = rf"/((?:{_MERGED}/)?commit=[^/]+/event_date=[^/]+)/[^/]+$"


class CompactionError(RuntimeError):
    """The compacted rows do not match the original rows, so the table was left unchanged."""


class CompactingTable(AppendTable):
    """An ``AppendTable`` partitioned by ``event_date`` that supports compaction.

    Each compaction is a single commit under ``_merged``. Its metadata lists the commits it covers
    and the partitions it did not rewrite, so ``read`` switches to the new files atomically.
    Replaced files are retained for queries that are still reading them; see ``replaced_folders``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ["event_date"])
        self._merged = AppendTable(
            spark, f"{self.commits.root.path}/{_MERGED}", ["event_date"]
        )

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read all rows, preferring compacted files, or the given commits as originally written."""
        return self._rows_with() if labels is None else super().read(labels)

    def files_by_day(self) -> DataFrame:
        """Return the row count, file count and ``largest`` file's row count per ``event_date``."""
        file_path = col("_metadata.file_path").alias("_file")
        rows_per_file = (
            self._rows_with(file_path).groupBy("event_date", "_file").count()
        )
        return rows_per_file.groupBy("event_date").agg(
            F.sum("count").alias("rows"),
            count("*").alias("files"),
            F.max("count").alias("largest"),
        )

    def compact(self, max_file_rows: int = MAX_FILE_ROWS) -> DataFrame:
        """Compact the partitions that need it and return event_date, files_before and files_after.

        A partition is skipped if no file exceeds ``max_file_rows`` and it has fewer than twice the
        minimum number of files. Rows appended concurrently are left for the next compaction.
        """
        if max_file_rows < 1:
            raise ValueError("max_file_rows must be positive")
        labels = self.commits.labels()
        min_files = ceil(col("rows") / max_file_rows)
        stats = materialize(self.files_by_day())
        to_compact = stats.filter(
            (col("files") >= 2 * min_files) | (col("largest") > max_file_rows)
        )
        if not to_compact.isEmpty():
            self._rewrite(
                labels,
                to_compact.select(_day(), min_files.alias("_shares")),
                max_file_rows,
            )
        combined_stats = stats.withColumnRenamed("files", "files_before").unionByName(
            self.files_by_day().withColumnRenamed("files", "files_after"),
            allowMissingColumns=True,
        )
        file_counts = (
            F.max(name).alias(name) for name in ("files_before", "files_after")
        )
        return combined_stats.groupBy("event_date").agg(*file_counts)

    def replaced_folders(self) -> Iterator[str]:
        """Yield the folders that ``read`` no longer uses, which the table's owner may delete."""
        covered_labels, active_folders = self._last_compaction()
        commits = [f"commit={label}" for label in sorted(covered_labels)]
        commits += [
            f"{_MERGED}/commit={label}" for label in self._merged.commits.labels()[:-1]
        ]
        for commit in commits:
            for day in (self.commits.root / commit).values_of("event_date"):
                if (folder := f"{commit}/event_date={day}") not in active_folders:
                    yield posixpath.join(self.commits.root.path, folder)

    def _rewrite(
        self, labels: list[str], partitions: DataFrame, max_file_rows: int
    ) -> None:
        """Rewrite partitions, salted into one bucket per required file to parallelize large ones.

        Only a bucket's last file can be underfilled, so the file count is below twice the minimum.
        """
        is_selected = _day().isin([day for day, _ in partitions.collect()])
        file_path = col("_metadata.file_path")
        folder = percent_decode_path(regexp_extract(file_path, _DAY_FOLDER, 1)).alias(
            "_folder"
        )
        salt = xxhash64(file_path, "_metadata.row_index").alias("_draw")
        retained = self._rows_with(folder, labels=labels).filter(~is_selected)
        retained_folders = sorted(
            name for (name,) in retained.select("_folder").distinct().collect()
        )

        source = self._rows_with(labels=labels).filter(is_selected)
        salted = self._rows_with(_day(), salt, labels=labels).filter(is_selected)
        joined = join_lookup(salted, partitions, ["_day"], "inner", spread_by=["_draw"])
        shuffled = joined.repartition("_day", pmod("_draw", "_shares")).select(
            source.columns
        )

        def write(path: str) -> None:
            writer = shuffled.write.option("maxRecordsPerFile", max_file_rows)
            writer.partitionBy("event_date").parquet(path)
            _check_same_rows(
                source, self.spark.read.schema(source.schema).parquet(path)
            )

        metadata = {
            "schema": source.schema.jsonValue(),
            "seen": labels,
            "kept": retained_folders,
        }
        next_version = max(map(int, self._merged.commits.labels()), default=0) + 1
        self._merged.commits.commit(f"{next_version:08d}", write, metadata)

    def _last_compaction(self) -> tuple[set[str], set[str]]:
        """Return the labels the last compaction covers and the folders that now hold their rows."""
        if not (labels := self._merged.commits.labels()):
            return set(), set()
        metadata = self._merged.commits.notes(labels[-1])
        return set(metadata["seen"]), {
            *metadata["kept"],
            f"{_MERGED}/commit={labels[-1]}",
        }

    def _rows_with(
        self, *extra_cols: Column, labels: list[str] | None = None
    ) -> DataFrame:
        """Read the table as of the commits in ``labels``, adding columns such as file metadata."""
        covered_labels, folders = self._last_compaction()
        labels = labels or self.commits.labels()
        if not labels:
            raise FileNotFoundError(
                f"Nothing has been written to {self.commits.root.path}"
            )
        folders |= {
            f"commit={label}" for label in labels if label not in covered_labels
        }
        compacted = {folder for folder in folders if folder.startswith(_MERGED)}
        dfs = []
        for table, table_folders in (
            (self, folders - compacted),
            (self._merged, compacted),
        ):
            if table_folders:
                paths = [
                    f"{self.commits.root.path}/{folder}"
                    for folder in sorted(table_folders)
                ]
                df = table.read_folders(paths, table.commits.labels()[0])
                dfs.append(df.select("*", *extra_cols))
        return dfs[0].union(dfs[1]) if dfs[1:] else dfs[0]


def _day() -> Column:
    """Return ``event_date`` as a non-null string. Filters on it still allow partition pruning."""
    return coalesce(col("event_date").cast("string"), lit("")).alias("_day")


def _check_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Compare row counts and row hash sums per partition. Summing accounts for duplicate rows."""
    row_hash = xxhash64(*old.columns, *map(isnull, old.columns)).cast("decimal(28,0)")
    aggs = count("*").alias("rows"), F.sum(row_hash).alias("digests")
    checksums = old.groupBy(_day()).agg(*aggs).union(new.groupBy(_day()).agg(*aggs))
    if (
        mismatch := checksums.groupBy(checksums.columns)
        .count()
        .filter(col("count") == 1)
        .first()
    ):
        raise CompactionError(f"The rows of the day {mismatch[0]} would change")
