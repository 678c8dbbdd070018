"""Persistent order deduplication store that micro-batches can query without a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, call_function, col, lit, pmod, unix_millis

from ordertide.functions.times import DAY_MS, MINUTE_MS, floor_div, floor_to, utc_date
from ordertide.operators.lookup import join_lookup
from ordertide.sources.filesystem import Location
from ordertide.sources.tables import AppendTable
from ordertide.workspace import materialize

# A day has 48 slots, so its occupied slots fit in a 64-bit bitmask.
SLOT_MS = 30 * MINUTE_MS


class SeenOrders:
    """Store of distinct rows with an ``event_time``, partitioned by date and sorted by minute.

    Duplicates have the same event time, so each commit adds an index marker,
    ``<slot mask>.<label>``, under every date it writes to. A batch lists the markers for its dates,
    reads only commits with overlapping slots, and deduplicates only against rows from the same
    minutes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(spark, path, ["event_date"])
        self._notes = Location(spark, f"{path}/_days")

    def add(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Store and return previously unseen rows. Retrying a label returns the same rows."""
        if not self.table.commits.has(label):
            minute = floor_to(unix_millis("event_time"), MINUTE_MS)
            minutes = batch_df.select(minute.alias("minute")).distinct()
            new_df = batch_df.distinct()
            if (
                self._notes.exists()
                and (seen_df := self._near(_slots_by_day(minutes))) is not None
            ):
                minutes = materialize(minutes)
                seen_df = join_lookup(
                    seen_df, minutes, ["minute"], "left_semi", batch_df.columns
                )
                new_df = new_df.join(
                    seen_df,
                    [new_df[c].eqNullSafe(seen_df[c]) for c in new_df.columns],
                    "anti",
                )
            indexed_df = new_df.withColumn("minute", minute).withColumns(
                {"slot": _slot(), "event_date": utc_date("minute")}
            )
            rebalanced_df = indexed_df.hint("rebalance", "event_date")
            self.table.append(
                rebalanced_df.sortWithinPartitions("event_date", "minute"), label
            )
        inserted_df = self.table.read([label])
        for day, mask in _slots_by_day(inserted_df).items():
            (self._notes / f"{day}/{mask:x}.{label}").make_folder()
        return inserted_df.select(batch_df.columns)

    def _near(self, slot_masks: dict[str, int]) -> DataFrame | None:
        """Return a superset of the stored rows in each day's slots, or None if none match."""
        partition_labels, combined_mask = {}, 0
        for day, mask in slot_masks.items():
            combined_mask |= mask
            for marker in (self._notes / day).names():
                hex_mask, _, label = marker.partition(".")
                if int(hex_mask, 16) & mask:
                    partition_labels[
                        f"{self.table.commits.location(label).path}/event_date={day}"
                    ] = label
        if not partition_labels:
            return None
        df = self.table.read_folders(
            list(partition_labels), next(iter(partition_labels.values()))
        )
        return df.filter(
            col("slot").isin([n for n in range(64) if combined_mask >> n & 1])
        )


def _slot() -> Column:
    return floor_div(pmod("minute", lit(DAY_MS)), SLOT_MS).cast("int")


def _slots_by_day(df: DataFrame) -> dict[str, int]:
    slot_bit = call_function("shiftleft", lit(1).cast("long"), _slot())
    return dict(
        df.groupBy(utc_date("minute").cast("string")).agg(bit_or(slot_bit)).collect()
    )
