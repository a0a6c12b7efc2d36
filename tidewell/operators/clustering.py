"""Cluster sources by the shape of their time series."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.times import timestamp_lit, micros_between, step_micros
from tidewell.operators.numbering import with_rank
from tidewell.sources import storage


def build_profiles(
    points: DataFrame,
    keys: Sequence[str],
    start: datetime,
    bin_width: timedelta,
    n_bins: int,
) -> DataFrame:
    """Build a ``profile`` per source: its means in ``n_bins`` bins from ``start``, divided by their ``mean_level``.

    Sources with an empty bin or a non-positive mean level cannot be normalized and are excluded.
    """
    bin_index = F.floor(
        micros_between(timestamp_lit(start), "time") / step_micros(bin_width)
    )
    means = [
        F.avg(F.when(F.col("slot") == index, F.col("value"))) for index in range(n_bins)
    ]
    return (
        points.filter(
            (F.col("time") >= timestamp_lit(start))
            & (F.col("time") < timestamp_lit(start + n_bins * bin_width))
        )
        .withColumn("slot", bin_index)
        .groupBy(*keys)
        .agg(F.array(*means).alias("means"), (sum(means) / n_bins).alias("mean_level"))
        .filter(F.col("mean_level") > 0)
        .select(
            *keys,
            "mean_level",
            F.transform("means", lambda mean: mean / F.col("mean_level")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    df: DataFrame,
    keys: Sequence[str],
    n_bins: int,
    clusters: int,
    min_stable_ratio: float = 0.99,
    max_steps: int = 300,
) -> DataFrame:
    """Run k-means, adding each profile's ``cluster_no`` and its squared ``distance`` to the centroid.

    Initialization is deterministic: profiles are ranked by net change and split into equal-sized groups.
    Lloyd's algorithm then runs, with one aggregation per step, until at least ``min_stable_ratio`` of the
    profiles are nearest to their own centroid. Raises ``RuntimeError`` if it does not converge within
    ``max_steps``.
    """
    net_change = F.col("profile")[n_bins - 1] - F.col("profile")[0]
    ranked_df = storage.materialize(with_rank(df, [net_change, *keys], "rank"))
    n_profiles = ranked_df.count()
    assignment = F.expr(f"CAST(rank * {clusters} DIV {max(n_profiles, 1)} AS INT)")
    centroids, _ = _update_centroids(ranked_df, assignment, assignment, n_bins)
    for step in count() if centroids else ():
        if step == max_steps:
            raise RuntimeError(f"the clusters have not settled in {max_steps} steps")
        candidates = [
            F.struct(_squared_distance(centroid), F.lit(label).alias("number"))
            for label, centroid in centroids.items()
        ]
        nearest_cluster = F.array_min(F.array(*candidates))["number"]
        next_centroids, n_reassigned = _update_centroids(
            ranked_df, assignment, nearest_cluster, n_bins
        )
        if n_reassigned <= (1 - min_stable_ratio) * n_profiles:
            break
        assignment, centroids = nearest_cluster, next_centroids
    distances = [
        F.when(F.col("cluster_no") == label, _squared_distance(centroid))
        for label, centroid in centroids.items()
    ]
    clustered_df = ranked_df.withColumn("cluster_no", assignment).drop("rank")
    return clustered_df.withColumn("distance", F.coalesce(*distances, F.lit(0.0)))


def _squared_distance(centroid: Sequence[float]) -> Column:
    centroid_sql = ", ".join(f"double('{value!r}')" for value in centroid)
    squared_diffs_sql = (
        f"zip_with(profile, array({centroid_sql}), (a, b) -> (a - b) * (a - b))"
    )
    return F.expr(
        f"aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)"
    ).alias("distance")


def _update_centroids(
    df: DataFrame, old_label: Column, new_label: Column, n_bins: int
) -> tuple[dict[int, list[float]], int]:
    """Return the centroid of each non-empty cluster under ``new_label``, and the number of reassigned rows."""
    # Round to 12 decimal places so that floating-point summation order does not affect cluster assignment.
    centroid = F.array(
        *[F.expr(f"round(avg(profile[{index}]), 12)") for index in range(n_bins)]
    )
    cluster_stats = (
        df.withColumns({"before": old_label, "after": new_label})
        .groupBy("after")
        .agg(
            centroid.alias("centre"),
            F.count_if(F.col("before") != F.col("after")).alias("moved"),
        )
        .collect()
    )
    return {row["after"]: row["centre"] for row in cluster_stats}, sum(
        row["moved"] for row in cluster_stats
    )
