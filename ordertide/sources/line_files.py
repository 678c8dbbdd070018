"""Append lines to named text files with exactly-once semantics.

Spark's built-in sink generates its own file names and never appends to a file. Here each line is
first assigned a byte offset, starting from its file's size as recorded in a table. A retried task
or write puts the same bytes at the same offsets, so no rollback is needed after a failure.
"""

from __future__ import annotations

import os
import posixpath
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import TYPE_CHECKING

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length

from ordertide.operators.scan import with_prefix_aggregate
from ordertide.sources.filesystem import Location
from ordertide.sources.tables import KeyedTable, sum_by_key

if TYPE_CHECKING:
    from pyarrow import RecordBatch
    from pyarrow.fs import FileSystem

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_POSITION = -(2**63)


class LineFiles:
    """Append-only UTF-8 files under ``folder``/files. Concurrent writers are not supported.

    Files may have incomplete tails while a write is in progress, or after a failure until the write
    is retried. Tasks access the files through PyArrow.

    Args:
        random_access: whether tasks may write at any offset, and so write a large file in parallel.
            Enabled by default only on mounted file systems. Otherwise, as on HDFS, a single task
            appends all of a file's new lines. Object stores support neither mode.
    """

    def __init__(
        self, spark: SparkSession, folder: str, random_access: bool | None = None
    ) -> None:
        self.root = Location(spark, folder) / "files"
        self.root.make_folder()
        is_mounted = self.root.absolute().startswith("file:")
        self.random_access = is_mounted if random_access is None else random_access
        self._sizes = KeyedTable(spark, f"{folder}/sizes", sum_by_key(["file_name"]))

    def append(self, lines: DataFrame, order_by: Sequence[str], label: str) -> None:
        """Append each ``line_text`` to its ``file_name``, unless the label is already committed.

        Args:
            lines: evaluated three times, so it should be cached or materialized.
            order_by: sort columns within each file. The first must be a high-cardinality integer.
        """
        if self._sizes.has(label):
            return
        size = (octet_length("line_text") + 1).cast("long").alias("bytes")
        lines_with_size = lines.select("file_name", *order_by, "line_text", size)
        self._write(self._placed(lines_with_size, *order_by))
        self._sizes.upsert(lines_with_size.select("file_name", "bytes"), label)

    def _placed(
        self, lines: DataFrame, position_col: str, *tiebreakers: str
    ) -> DataFrame:
        """Add the ``start`` byte offset. Each file's committed size seeds its running sum."""
        if self._sizes.exists():
            committed_sizes = self._sizes.read().withColumn(
                position_col, lit(_MIN_POSITION)
            )
            lines = lines.unionByName(committed_sizes, allowMissingColumns=True)
        size = col("bytes")
        position = col(position_col)
        tie_cols = [*tiebreakers, "line_text"]
        with_offsets = with_prefix_aggregate(
            lines, "start", F.sum, size, position, ["file_name"], ties=tie_cols
        )
        return with_offsets.filter(col("line_text").isNotNull()).fillna(0, "start")

    def _write(self, lines_with_offsets: DataFrame) -> None:
        system, root = self.root.in_pyarrow()
        write_chunk = _write_at if self.random_access else _append_from

        def write_batches(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
            for batch in batches:
                for name, start, data in _runs(batch):
                    system.create_dir(posixpath.dirname(f"{root}/{name}"))
                    write_chunk(system, f"{root}/{name}", start, data)
            yield from ()

        data = concat("line_text", lit("\n")).cast("binary").alias("data")
        df = lines_with_offsets.select("file_name", "start", data)
        if not self.random_access:
            df = df.repartition("file_name").sortWithinPartitions("file_name", "start")
        df.mapInArrow(write_batches, "nothing int").write.format("noop").mode(
            "append"
        ).save()


def _runs(batch: RecordBatch) -> Iterator[tuple[str, int, bytes]]:
    """Yield the file name, start offset and bytes of each run of contiguous lines."""
    names, starts, lines = (column.to_pylist() for column in batch.columns)
    ends = [
        None,
        *((name, start + len(line)) for name, start, line in zip(names, starts, lines)),
    ]
    run_starts = [
        i for i, position in enumerate(zip(names, starts)) if position != ends[i]
    ]
    for first, stop in pairwise([*run_starts, len(lines)]):
        yield names[first], starts[first], b"".join(lines[first:stop])


def _write_at(_system: FileSystem, path: str, start: int, data: bytes) -> None:
    with open(os.open(path, os.O_RDWR | os.O_CREAT, 0o666), "r+b") as file:
        file.seek(start)
        file.write(data)
        file.flush()
        os.fsync(file)


def _append_from(system: FileSystem, path: str, start: int, data: bytes) -> None:
    """Append ``data``, skipping any bytes already written by an earlier attempt."""
    size = system.get_file_info(path).size
    bytes_written = (size or 0) - start
    if bytes_written < 0:
        raise OSError(f"{path} has lost lines that were written to it")
    if bytes_written < len(data):
        open_stream = (
            system.open_output_stream if size is None else system.open_append_stream
        )
        with open_stream(path, compression=None) as file:
            file.write(data[bytes_written:])
