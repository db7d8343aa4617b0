"""Clustering of strata into typical forest types by their carbon distribution across pools."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.functions.columns import aggregate, join_on, select_columns
from standledger.models.kmeans import assign_clusters
from standledger.sources.files import (
    Materializer,
    ManagedFolder,
    broadcast_if_small,
    scratch_folder,
)
from standledger.sources.runs import FlatRun
from standledger.sources.store import TableStore

log = logging.getLogger(__name__)

#: Number of most frequent pools that get their own dimension in the initial clustering. The rest
#: are hashed into as many extra dimensions. The final clusters, centroids and distances are
#: computed exactly over all pools.
_DEDICATED_DIMENSIONS = 64

#: Distances are compared to this many decimal places to ignore floating-point error.
_DECIMAL_PLACES = 12


def cluster_profiles(
    run: FlatRun, output_path: str, clusters: int = 6, num_restarts: int = 400
) -> TableStore:
    """Cluster the strata in a run's final year with k-means, by each pool's share of their carbon.

    Stores each stratum's cluster and distance to its centroid in ``strata``, and the centroids in
    ``cluster_profiles``. No cluster is empty, and there are fewer than ``clusters`` only if there
    are fewer distinct profiles. The ``unexplained`` metadata entry is the within-cluster sum of
    squares divided by the total sum of squares.
    """
    with scratch_folder(run.spark, "profiles") as scratch:
        stocks_df = scratch.keep("stocks", _get_final_stocks(run))
        strata_df, shares_df = _shares(stocks_df, run.classifiers, scratch.keep)
        points_df = scratch.keep(
            "points", _build_profile_vectors(shares_df, scratch.keep)
        )
        assigned_df = assign_clusters(
            points_df, clusters, num_restarts, scratch.keep
        ).drop("profile")
        if shares_df.select("pool").distinct().count() > _DEDICATED_DIMENSIONS:
            assigned_df = _refine_clusters(shares_df, assigned_df, clusters, scratch)
        shares_df = shares_df.join(assigned_df, "_stratum")
        cluster_sizes = list(_count_cluster_members(assigned_df).values())
        centroids_df = scratch.keep(
            "means", _compute_mean_shares(shares_df, cluster_sizes)
        )
        distances_df = scratch.keep(
            "distances", _compute_distances(shares_df, centroids_df)
        )

        unexplained_ratio = _unexplained_variance_ratio(
            distances_df, shares_df, sum(cluster_sizes)
        )
        log.info(
            "the clusters leave a share of %s of the squared distances",
            unexplained_ratio,
        )
        columns = [*run.classifiers, "total_tc", "cluster_id", "distance"]
        tables = {
            "strata": select_columns(strata_df.join(distances_df, "_stratum"), columns),
            "cluster_profiles": centroids_df,
        }
        return TableStore(run.spark, output_path).replace(
            tables, {"unexplained": unexplained_ratio}
        )


def _get_final_stocks(run: FlatRun) -> DataFrame:
    pools_df = run["raw_pools"]
    last_year = pools_df.selectExpr("max(year)").first()[0]
    stocks_df = pools_df.where(F.col("year") == last_year).where(
        "pool IS NOT NULL AND pool_tc > 0"
    )
    return aggregate(
        stocks_df, ["year", *run.classifiers, "pool"], pool_tc="double(sum(pool_tc))"
    )


def _shares(
    stocks_df: DataFrame, classifiers: Sequence[str], materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the strata with surrogate keys and totals, and each pool's ``share`` per stratum."""
    keys = ["year", *classifiers]
    totals_df = aggregate(stocks_df, keys, total_tc="sum(pool_tc)")
    strata_df = materialize(
        "strata", totals_df.withColumn("_stratum", F.monotonically_increasing_id())
    )
    shares_df = select_columns(
        join_on(stocks_df, strata_df, keys),
        ["_stratum", "pool"],
        share="pool_tc / total_tc",
    )
    return strata_df, materialize("shares", shares_df)


def _build_profile_vectors(
    shares_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Build a bounded-length ``profile`` array for each stratum."""
    pool_counts_df = aggregate(shares_df, ["pool"], strata="count(*)").orderBy(
        F.desc("strata"), "pool"
    )
    top_pools_df = pool_counts_df.limit(_DEDICATED_DIMENSIONS).selectExpr(
        "array_sort(collect_list(pool)) AS pools"
    )
    pool_indices_df = materialize(
        "places", top_pools_df.selectExpr("posexplode(pools) AS (place, pool)")
    )
    num_dedicated = pool_indices_df.count()
    vector_size = (
        num_dedicated if num_dedicated < _DEDICATED_DIMENSIONS else 2 * num_dedicated
    )
    indexed_df = select_columns(
        shares_df.join(broadcast_if_small(pool_indices_df), "pool", "left"),
        ["_stratum"],
        place=f"coalesce(place, {num_dedicated} + pmod(hash(pool), {_DEDICATED_DIMENSIONS}))",
        share="if(place IS NULL AND xxhash64(pool) < 0, -share, share)",
    )
    components_df = aggregate(indexed_df, ["_stratum", "place"], share="sum(share)")
    share_maps_df = aggregate(
        components_df,
        ["_stratum"],
        held="map_from_entries(collect_list((place, share)))",
    )
    profile_expr = f"transform(sequence(0, {vector_size - 1}), at -> coalesce(try_element_at(held, at), 0))"
    return select_columns(share_maps_df, ["_stratum"], profile=profile_expr)


def _refine_clusters(
    shares_df: DataFrame, assigned_df: DataFrame, clusters: int, scratch: ManagedFolder
) -> DataFrame:
    """Reassign strata to the nearest centroid, using all pools, until the assignments converge.

    While there are too few clusters, the profile farthest from its centroid seeds a new one.
    """
    for iteration in count():
        cluster_sizes = _count_cluster_members(assigned_df)
        contiguous_id = (
            F.array_position(F.lit(list(cluster_sizes)), F.col("cluster_id")) - 1
        )
        assigned_df = assigned_df.select(
            "_stratum", contiguous_id.cast("int").alias("cluster_id")
        )
        members_df = shares_df.join(assigned_df, "_stratum")
        centroids_df = scratch.keep(
            f"pass-{iteration}/means",
            _compute_mean_shares(members_df, list(cluster_sizes.values())),
        )
        if len(cluster_sizes) < clusters:
            centroids_df = scratch.keep(
                f"pass-{iteration}/more",
                centroids_df,
                _find_farthest_profile(members_df, centroids_df, len(cluster_sizes)),
            )
        candidates_df = shares_df.withColumn(
            "cluster_id", F.explode(F.lit(list(range(clusters))))
        )
        prev_assigned_df = assigned_df.withColumnRenamed("cluster_id", "earlier")
        sort_key = (
            f"(round(distance, {_DECIMAL_PLACES}), cluster_id != earlier, cluster_id)"
        )
        nearest_df = aggregate(
            _compute_distances(candidates_df, centroids_df).join(
                prev_assigned_df, "_stratum"
            ),
            ["_stratum", "earlier"],
            cluster_id=f"min_by(cluster_id, {sort_key})",
        )
        assigned_df = scratch.keep(f"pass-{iteration}/assigned", nearest_df)
        if iteration:
            scratch.remove(f"pass-{iteration - 1}")
        if assigned_df.where("cluster_id != earlier").isEmpty():
            return assigned_df.drop("earlier")


def _find_farthest_profile(
    members_df: DataFrame, centroids_df: DataFrame, cluster_id: int
) -> DataFrame:
    """Return the profile farthest from its centroid as a new centroid.

    The result is empty if every profile equals its centroid.
    """
    # Break ties by profile hash, since stratum IDs depend on the partitioning.
    hashes_df = aggregate(
        members_df, ["_stratum"], mark="bit_xor(xxhash64(pool, float(share)))"
    )
    distances_df = _compute_distances(members_df, centroids_df).join(
        hashes_df, "_stratum"
    )
    distance = F.round("distance", _DECIMAL_PLACES)
    farthest_row = (
        distances_df.where(distance > 0).orderBy(distance.desc(), "mark").first()
    )
    if not farthest_row:
        return centroids_df.limit(0)
    share_expr = f"sum(if(_stratum = {farthest_row['_stratum']}, share, 0))"
    return aggregate(members_df, ["pool"], mean_share=share_expr).withColumn(
        "cluster_id", F.lit(cluster_id)
    )


def _count_cluster_members(assigned_df: DataFrame) -> dict[int, int]:
    return dict(sorted(assigned_df.groupBy("cluster_id").count().collect()))


def _compute_mean_shares(
    shares_df: DataFrame, cluster_sizes: Sequence[int]
) -> DataFrame:
    """Compute the ``mean_share`` of every pool in each cluster."""
    mean_exprs = (
        f"sum(if(cluster_id = {i}, share, 0)) / {size}"
        for i, size in enumerate(cluster_sizes or [1])
    )
    pool_means_df = aggregate(
        shares_df, ["pool"], means=f"array({', '.join(mean_exprs)})"
    )
    exploded_df = pool_means_df.selectExpr(
        "pool", "posexplode(means) AS (cluster_id, mean_share)"
    )
    return exploded_df.select("cluster_id", "pool", "mean_share")


def _compute_distances(shares_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Compute Euclidean distances from strata to centroids, treating missing pools as zero."""
    centroid_aggs = {
        "pools": "count_if(mean_share > 0)",
        "norm": "sum(mean_share * mean_share)",
    }
    overlap_df = aggregate(
        shares_df.join(broadcast_if_small(centroids_df), ["cluster_id", "pool"]),
        ["_stratum", "cluster_id"],
        apart="sum(pow(share - mean_share, 2))",
        **{f"own_{name}": expr for name, expr in centroid_aggs.items()},
    )
    return select_columns(
        overlap_df.join(
            aggregate(centroids_df, ["cluster_id"], **centroid_aggs), "cluster_id"
        ),
        ["_stratum", "cluster_id"],
        distance="sqrt(apart + if(own_pools = pools, 0, greatest(norm - own_norm, 0)))",
    )


def _unexplained_variance_ratio(
    distances_df: DataFrame, shares_df: DataFrame, num_strata: int
) -> float | None:
    sum_squares_expr = (
        f"sum(share * share) - try_divide(pow(sum(share), 2), {num_strata})"
    )
    total_ss = (
        aggregate(shares_df, ["pool"], spread=sum_squares_expr)
        .selectExpr("sum(spread)")
        .scalar()
    )
    within_ss_df = distances_df.selectExpr("sum(distance * distance) AS squares")
    return within_ss_df.select(F.try_divide("squares", total_ss)).first()[0]
