"""K-means initialised from the best of many restarts on a sample, then fitted on all points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standledger.functions.columns import aggregate
from standledger.sources.files import Materializer

#: Maximum number of distinct points sampled for initialisation, regardless of input size.
SAMPLE_POINTS = 1000

_MAX_ITERATIONS = 50


def assign_clusters(
    points_df: DataFrame,
    num_clusters: int,
    num_restarts: int,
    materialize: Materializer,
) -> DataFrame:
    """Cluster by the ``profile`` array and add ``cluster_id``. Equal profiles share a cluster."""
    distinct_df = aggregate(points_df, ["profile"], copies="count(*)")
    rounded_expr = "transform(profile, share -> float(share))"
    sample = distinct_df.orderBy(F.expr(f"xxhash64({rounded_expr})"), "profile").take(
        SAMPLE_POINTS
    )
    if not sample:
        return points_df.withColumn("cluster_id", F.lit(0))
    centroids = find_initial_centroids(
        *map(np.array, zip(*sample)), num_clusters, num_restarts
    )
    for _ in range(_MAX_ITERATIONS):
        sq_distances = F.array(
            [_squared_distance(F.lit(centroid)) for centroid in centroids.tolist()]
        )
        nearest_id = F.array_position(sq_distances, F.array_min(sq_distances)) - 1
        assigned_df = points_df.withColumn("cluster_id", nearest_id.cast("int"))
        centroid_rows = sorted(_compute_centroids(assigned_df).collect())
        prev_centroids, centroids = centroids, np.array(
            [row.mean for row in centroid_rows]
        )
        if prev_centroids.shape == centroids.shape and np.allclose(
            prev_centroids, centroids, atol=1e-4
        ):
            break
    return fill_empty_clusters(
        materialize("assigned", assigned_df), num_clusters, materialize
    )


def find_initial_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, num_restarts: int
) -> np.ndarray:
    """Return the centroids with the lowest cost across ``num_restarts`` weighted k-means trials.

    Every second trial starts from the best centroids so far, with one replaced by a random point.
    """
    rng = np.random.default_rng(0)
    k = min(num_clusters, len(points))
    best_centroids, best_cost = points[:k], np.inf
    for trial in range(num_restarts):
        centroids = points[rng.choice(len(points), k, replace=False)]
        if trial % 2:
            centroids[1:] = rng.permutation(best_centroids)[1:]
        cost = np.inf
        while True:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            prev_cost = cost
            cost = weights @ sq_distances.min(axis=1)
            if cost >= prev_cost:
                break
            member_weights = (
                sq_distances.argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            non_empty = member_weights.any(axis=1)
            centroids[non_empty] = (
                member_weights[non_empty]
                @ points
                / member_weights[non_empty].sum(axis=1, keepdims=True)
            )
        if cost < best_cost * (1 - 1e-9):
            best_centroids, best_cost = centroids, cost
    return best_centroids


def fill_empty_clusters(
    assigned_df: DataFrame, num_clusters: int, materialize: Materializer
) -> DataFrame:
    """Reseed empty clusters, then renumber the cluster IDs to be contiguous.

    Each empty cluster gets the profile farthest from its centroid, taken from the clusters that
    have more than one distinct profile.
    """
    while True:
        cluster_rows = aggregate(
            assigned_df, ["cluster_id"], mixed="min(profile) != max(profile)"
        ).collect()
        used_ids = sorted(row.cluster_id for row in cluster_rows)
        splittable_ids = [row.cluster_id for row in cluster_rows if row.mixed]
        if len(used_ids) == num_clusters or not splittable_ids:
            break
        candidates_df = assigned_df.where(
            F.col("cluster_id").isin(splittable_ids)
        ).join(_compute_centroids(assigned_df), "cluster_id")
        farthest_profile = (
            candidates_df.orderBy(_squared_distance(F.col("mean")).desc(), "profile")
            .first()
            .profile
        )
        empty_id = min(set(range(num_clusters)) - set(used_ids))
        updated_id = F.when(
            F.col("profile") == F.lit(farthest_profile), empty_id
        ).otherwise(F.col("cluster_id"))
        assigned_df = materialize(
            f"assigned-{empty_id}", assigned_df.withColumn("cluster_id", updated_id)
        )
    contiguous_id = F.array_position(F.lit(used_ids), F.col("cluster_id")) - 1
    return assigned_df.withColumn("cluster_id", contiguous_id.cast("int"))


def _compute_centroids(assigned_df: DataFrame) -> DataFrame:
    """Return one row per cluster, with its centroid in ``mean``."""
    shares_df = assigned_df.selectExpr(
        "cluster_id", "posexplode(profile) AS (place, share)"
    )
    mean_shares_df = aggregate(shares_df, ["cluster_id", "place"], share="avg(share)")
    return aggregate(
        mean_shares_df,
        ["cluster_id"],
        mean="array_sort(collect_list((place, share))).share",
    )


def _squared_distance(centroid: Column) -> Column:
    sq_diffs = F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
    return F.aggregate(sq_diffs, F.lit(0.0), lambda acc, x: acc + x)
