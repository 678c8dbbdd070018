"""Replay recorded data, one part at a time, into a stream's source folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

from ordertide.sources.commits import CommitFolder
from ordertide.sources.filesystem import Location


class Deliveries:
    """An iterable that moves one pending part into ``path`` per step, using a single rename.

    A stream that catches up after each step therefore reads each part as one micro-batch.

    Args:
        write: writes ``part=<n>`` folders under the given path. Called once per ``folder``; later
            instances resume with the parts that are still pending.
    """

    def __init__(
        self, spark: SparkSession, folder: str, write: Callable[[str], object]
    ) -> None:
        staging = CommitFolder(spark, f"{folder}/waiting")
        staging.commit("parts", write)
        self._waiting = staging.location("parts")
        self._delivered = Location(spark, f"{folder}/delivered")
        self._delivered.make_folder()
        self.path = self._delivered.absolute()

    def __iter__(self) -> Iterator[int]:
        for part_no in sorted(map(int, self._waiting.values_of("part"))):
            (self._waiting / f"part={part_no}").rename_to(
                self._delivered / f"part={part_no}"
            )
            yield part_no
