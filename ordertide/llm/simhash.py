"""Near-duplicate detection with SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints within a small Hamming distance share an edge, and each connected component is a
duplicate group. The search runs on distinct fingerprints, so exact duplicates add no search cost.
It is exact, with no false negatives.

Null texts and texts with no words have fingerprint zero and are matched like any other. Ids may
be duplicated or null, so rows are also distinguished by their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ordertide.llm.batches import map_texts
from ordertide.llm.components import connected_components
from ordertide.llm.frames import pack_rows, first_packed_row_per_key, text_or_empty
from ordertide.llm.golay import bit_flip_masks, fuzzy_keys
from ordertide.operators.lookup import join_lookup
from ordertide.workspace import materialize_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Maximum bucket size for pairwise comparison.
BUCKET_LIMIT = 64

_SEED = 42
# Long texts are split into words in chunks of about 1 MB.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint (a long) and component_id for each row of ``docs``.

    ``component_id`` is the minimum ``doc_id`` in the connected component, or null if all are null.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per component, preserving all columns.

    Rows to drop are looked up by id. If the lookup's measured size allows a broadcast, no text is
    shuffled, except for canonical rows that occur more than once.
    """
    is_canonical = col("wins")
    is_first = col("identity") == col("first")
    assignments = _assign_components(docs, shingle_words, max_distance)
    counts = assignments.groupBy("identity", is_first.alias("wins")).count()
    duplicates = materialize_parquet(
        counts.filter(~is_canonical | (col("count") > 1)).drop("count")
    )
    rows = pack_rows(docs, identity=_row_identity(), origin=spark_partition_id())
    flagged = join_lookup(rows, duplicates, ["identity"], spread_by=["origin"])
    deduped = flagged.filter(is_canonical.isNull())
    if not duplicates.filter(is_canonical).isEmpty():
        deduped = deduped.union(
            first_packed_row_per_key(flagged.filter(is_canonical), "identity")
        )
    return deduped.select("row.*")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the XXH64 shingle hashes.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle is
    ``shingle_words`` words joined by spaces, weighted by frequency. A shorter text is one shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in raw_texts], pa.int64()
        )

    return map_texts(compute_fingerprints, "long", text)


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct fingerprints within ``max_distance``.

    Candidates come from a self-join on fuzzy keys and are verified by Hamming distance. To avoid a
    quadratic join, buckets larger than ``bucket_limit`` use ``_find_edges_meet_in_middle``.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must lie between 0 and 4")

    @arrow_udf("array<long>")
    def golay_keys(values: pa.Array) -> pa.Array:
        return fuzzy_keys(values.to_numpy(), max(max_distance, 1))

    keyed = fingerprints.select(
        "fingerprint", explode(golay_keys("fingerprint")).alias("key")
    )
    hot_keys = materialize_parquet(
        keyed.groupBy("key").count().filter(col("count") > bucket_limit)
    )
    keyed = join_lookup(keyed, hot_keys, ["key"], spread_by=["fingerprint"])
    small_buckets = keyed.filter(col("count").isNull()).select("key", "fingerprint")
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    verified = (
        small_buckets.toDF("key", "a")
        .join(small_buckets.toDF("key", "b").hint("merge"), "key")
        .filter((col("a") < col("b")) & (distance <= max_distance))
    )
    hot_fingerprints = (
        keyed.filter(col("count").isNotNull()).select("fingerprint").distinct()
    )
    return verified.select("a", "b").union(
        _find_edges_meet_in_middle(hot_fingerprints, max_distance)
    )


def _find_edges_meet_in_middle(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges with work linear in the number of fingerprints, regardless of their density.

    Each fingerprint probes all values within ceil(max_distance / 2) bits, so any matching pair
    shares a probe value. Fingerprints sharing a value are linked to one hub within
    floor(max_distance / 2) bits of it, which is therefore within ``max_distance`` of them all.
    For a distance of 2, at most 65 fingerprints share a value.
    """
    masks = np.array(bit_flip_masks(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    fingerprint = col("fingerprint")
    mask = col("mask")
    probe_window = Window.partitionBy(fingerprint.bitwiseXOR(mask))
    hub = F.min(when(bit_count(mask) <= max_distance // 2, fingerprint)).over(
        probe_window
    )
    probes = fingerprints.withColumn("mask", explode(lit(masks)))
    return probes.select(hub.alias("a"), fingerprint.alias("b")).filter(
        col("a") != col("b")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's doc_id, fingerprint, identity and component-minimum identity, ``first``."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    row_no = monotonically_increasing_id().alias("row_no")
    rows = materialize_parquet(
        docs.select(_row_identity().alias("identity"), fingerprint).select("*", row_no)
    )
    min_identity = F.min("identity").alias("identity")
    nodes = materialize_parquet(
        rows.groupBy("fingerprint").agg(min_identity, F.count("*").alias("rows"))
    )
    components = connected_components(
        find_similarity_edges(nodes.select("fingerprint"), max_distance)
    )

    # Most rows are singletons, so the lookup only needs fingerprints of rows with duplicates.
    members = materialize_parquet(
        nodes.join(components.toDF("fingerprint", "component"), "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical = materialize_parquet(
        members.groupBy("component").agg(F.min("identity").alias("first"))
    )
    with_canonical = join_lookup(
        members, canonical, ["component"], spread_by=["fingerprint"]
    )
    lookup = materialize_parquet(with_canonical.select("fingerprint", "first"))
    return join_lookup(rows, lookup, ["fingerprint"], spread_by=["row_no"]).select(
        "identity.doc_id",
        "fingerprint",
        "identity",
        coalesce("first", "identity").alias("first"),
    )


def _row_identity() -> Column:
    """Build a row key that sorts by id, nulls last, with the text hash as a tiebreaker."""
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(
        is_null_id, col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    votes, num_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * votes > num_shingles), "little", signed=True)


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield each chunk's shingles, carrying trailing words over to cover chunk boundaries."""
    words, count = [], 0
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        words, count = words[max(len(words) - size + 1, 0) :] + new_words, count + len(
            new_words
        )
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < count < size:
        yield iter([b" ".join(words)])
