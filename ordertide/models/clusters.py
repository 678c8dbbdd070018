"""Cluster countries by their hourly order distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    zip_with,
)

from ordertide.functions.times import utc_hour
from ordertide.workspace import materialize

_HOURS = range(24)
_MAX_ITERATIONS = 500

# Profiles within this distance are treated as equal, allowing for floating-point error.
_TOLERANCE = 1e-12

Centroid = Sequence[float]


def build_daily_profiles(orders: DataFrame, min_orders: int = 24) -> DataFrame:
    """Return each country's ``orders`` count and ``profile`` (fraction of orders per UTC hour)."""
    hourly_counts = orders.groupBy(
        "country", utc_hour("event_ms").alias("hour")
    ).count()
    countries = hourly_counts.groupBy("country").agg(
        F.sum("count").alias("orders"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    profile = transform(
        sequence(lit(_HOURS[0]), lit(_HOURS[-1])),
        lambda hour: coalesce(col("by_hour")[hour], lit(0)) / col("orders"),
    )
    eligible_countries = countries.filter(col("orders") >= min_orders)
    return eligible_countries.select("country", "orders", profile.alias("profile"))


def _initial_centroid(peak_hour: float) -> Centroid:
    """Return a sinusoidal daily profile that peaks at ``peak_hour``."""
    return [
        (1 + math.cos((hour - peak_hour) * math.tau / 24) / 2) / 24 for hour in _HOURS
    ]


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the 1-based index of the nearest centroid and the Euclidean distance to it."""
    distances = transform(
        from_json(
            lit(repr([list(centroid) for centroid in centroids])),
            "ARRAY<ARRAY<DOUBLE>>",
        ),
        lambda centroid: aggregate(
            zip_with("profile", centroid, lambda a, b: (a - b) * (a - b)),
            lit(0.0),
            lambda acc, x: acc + x,
            lambda acc: sqrt(acc),
        ),
    )
    assignment_cols = {
        "cluster_no": array_position("distances", array_min("distances")).cast("int"),
        "distance": array_min("distances"),
    }
    return profiles.withColumn("distances", distances).withColumns(assignment_cols)


def cluster_daily_profiles(
    orders: DataFrame, k: int = 4, min_orders: int = 24
) -> DataFrame:
    """Run k-means on the daily profiles until the cluster assignments converge.

    Profiles differ mostly by time zone, so the initial centroids peak at evenly spaced hours and
    no random seed is needed. An empty cluster is reinitialized at the country farthest from its
    centroid; MLlib's k-means would leave it empty. Only per-cluster summaries are collected to the
    driver. Clusters are numbered in the sort order of their first country.
    """
    profiles = materialize(build_daily_profiles(orders, min_orders))
    first_country = F.min("country").alias("first")
    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias(
        "centre"
    )
    farthest = F.max(struct("distance", "country", "profile")).alias("farthest")

    centroids = [_initial_centroid(24 * i / k) for i in range(k)]
    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_clusters(profiles, centroids)
        summary = assignments.groupBy("cluster_no").agg(
            first_country, mean_profile, farthest
        )
        clusters = sorted(summary.collect(), key=lambda cluster: cluster.first)
        new_centroids = [cluster.centre for cluster in clusters]
        outlier = max((cluster.farthest for cluster in clusters), default=None)
        if outlier and len(new_centroids) < k and outlier.distance > _TOLERANCE:
            new_centroids.append(outlier.profile)
        converged = (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) <= _TOLERANCE
        )
        if not clusters or (converged and len(clusters) == len(new_centroids)):
            return assignments.select("country", "orders", "cluster_no", "distance")
        centroids = new_centroids
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes.")
