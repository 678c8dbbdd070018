"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ordertide.operators.lookup import fits_broadcast, join_lookup
from ordertide.workspace import materialize_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    ``edges`` has long columns ``a`` and ``b``. Each iteration reseeds the hash, relabels every node
    with the lowest-hashing ID among itself and its neighbours, and merges nodes that share a label.
    This removes a constant fraction of the nodes regardless of topology, so the graph shrinks and
    the number of iterations is logarithmic. Each iteration is materialized. A component is
    identified by one of its node IDs.
    """
    relabelings: list[_NodeRelabeling] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        relabeling = _NodeRelabeling(edges, seed=len(relabelings))
        edges = _normalize_edges(
            relabeling.apply(relabeling.apply(edges, "a", "b"), "b", "a")
        )
        relabelings.append(relabeling)
    if not relabelings:
        return edges.toDF("node", "component")
    components = relabelings[0].names.toDF("node", "component")
    for relabeling in relabelings[1:]:
        components = relabeling.apply(components, "component", "node")
    return components


class _NodeRelabeling:
    """Mapping from old to new node labels for one contraction iteration."""

    def __init__(self, edges: DataFrame, seed: int) -> None:
        def hash_node(column: str) -> Column:
            return xxhash64(lit(seed), column)

        min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(
            col("b")
        )
        candidates = edges.select(
            explode(array("a", "b")).alias("old"), min_hash_node.alias("new")
        )
        self.names = materialize_parquet(
            candidates.groupBy("old").agg(min_by("new", hash_node("new")).alias("new"))
        )
        self._small = fits_broadcast(self.names)

    def apply(self, df: DataFrame, column: str, salt_column: str) -> DataFrame:
        """Relabel the nodes in ``column``, salting high-degree nodes by ``salt_column``."""
        labels = self.names.toDF(column, "new")
        # Materialize the input for a salted join, which reads it twice.
        df = df if self._small else materialize_parquet(df)
        joined = join_lookup(df, labels, [column], "left", [salt_column], self._small)
        return joined.withColumn(column, coalesce("new", column)).select(df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_parquet(canonical_edges.filter(col("a") != col("b")).distinct())
