"""Exact deduplication that avoids shuffling the largest duplicate groups.

Misra-Gries sketches find candidate frequent digests. An exact count then verifies them and selects
the row to keep for each. The result is broadcast, so frequent texts are deduplicated map-side and
only the remaining digests are shuffled. Only built-in SQL functions are used.

Texts must match exactly, with null treated as the empty string. The row with the largest
``doc_id`` is kept, and null IDs rank lowest. If several rows share that ID, one of them is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from ordertide.llm.frames import pack_rows, first_packed_row_per_key, text_or_empty
from ordertide.workspace import materialize, materialize_parquet

# Digests are hash-partitioned across this many sketches, which are merged in as many tasks.
NUM_SKETCHES = 16
# Counters per sketch. With NUM_SKETCHES, this caps the broadcast at 2^19 rows of about 100 bytes.
MIN_COUNTERS, MAX_COUNTERS = 64, 2**15


def find_exact_duplicates(
    docs: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each row of ``docs``.

    Args:
        num_counters: size of each sketch; see ``find_frequent_digests``. Never affects the result.
    """
    digests = _materialize_digests(docs)
    frequent_groups = broadcast(resolve_frequent_groups(digests, num_counters))
    digest_window = Window.partitionBy("digest")
    infrequent_rows = digests.join(frequent_groups, "digest", "left_anti").withColumns(
        {
            "winner": F.max(_dedup_sort_key()).over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return (
        digests.join(frequent_groups, "digest")
        .unionByName(infrequent_rows)
        .select(
            "doc_id",
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            (col("row_no") == col("winner.row_no")).alias("kept"),
            col("digest").alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Deduplicate by text, keeping all columns. Duplicates of frequent texts are not shuffled."""
    frequent_groups = resolve_frequent_groups(_materialize_digests(docs), num_counters)
    doc_id = col("row.doc_id")
    candidates = (
        pack_rows(docs, digest=_text_digest())
        .join(broadcast(frequent_groups), "digest", "left")
        .filter(col("winner").isNull() | doc_id.eqNullSafe(col("winner.doc_id")))
    )
    return first_packed_row_per_key(candidates, "digest", doc_id.desc()).select("row.*")


def find_frequent_digests(
    digests: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return up to ``NUM_SKETCHES * num_counters`` candidates, including every frequent digest.

    ``approx_top_k`` implements the mergeable Misra-Gries sketch of Anderson et al. (2017): each
    task keeps a fixed number of counters and, when they are all in use, decrements them and evicts
    those that reach zero. A digest with more than about ``4 / num_counters`` of a sketch's rows is
    always retained. The default size covers every digest that would fill half of an average shuffle
    partition.
    """
    if num_counters is None:
        num_partitions = int(
            digests.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_counters = min(
            max(8 * num_partitions // NUM_SKETCHES, MIN_COUNTERS), MAX_COUNTERS
        )
    if not 1 <= num_counters <= MAX_COUNTERS:
        raise ValueError(f"counters must lie between 1 and {MAX_COUNTERS}")
    top_k = call_function(
        "approx_top_k", col("digest"), lit(num_counters), lit(num_counters)
    )
    return (
        digests.groupBy(pmod(xxhash64("digest"), lit(NUM_SKETCHES)))
        .agg(top_k.alias("summary"))
        .select(explode("summary.item").alias("digest"))
    )


def resolve_frequent_groups(
    digests: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return the exact group size and the row to keep for each candidate digest with duplicates."""
    duplicate_groups = (
        digests.join(
            broadcast(find_frequent_digests(digests, num_counters)),
            "digest",
            "left_semi",
        )
        .groupBy("digest")
        .agg(F.max(_dedup_sort_key()).alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return materialize(duplicate_groups.coalesce(NUM_SKETCHES))


def _materialize_digests(docs: DataFrame) -> DataFrame:
    """Hash each text once and materialize the result, so ``row_no`` is a stable, unique row ID."""
    row_no = monotonically_increasing_id().alias("row_no")
    return materialize_parquet(
        docs.select("doc_id", row_no, _text_digest().alias("digest"))
    )


def _text_digest() -> Column:
    return sha2(text_or_empty(), 256)


def _dedup_sort_key() -> Column:
    return struct("doc_id", "row_no")
