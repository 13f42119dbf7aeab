"""Peer groups: users clustered by spending level and channel mix."""

import warnings
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.clean import require_fields
from tillwatch.sources.scratch import materialize

FEATURES = ("meanLogAmount", "ecomShare", "atmShare")

# A feature with a standard deviation below this is constant, apart from floating-point error.
_MIN_STDDEV = 1e-12


@dataclass(frozen=True)
class PeerGroups:
    """Clustering result: `members` has one row per user; `centres` has one per cluster, with the scaling statistics."""

    members: DataFrame
    centres: DataFrame


def build_spending_features(silver: DataFrame, min_payments: int = 5) -> DataFrame:
    """Build the clustering features for every user with at least `min_payments` payments."""
    channel_shares = [
        F.avg(F.col("channel").eqNullSafe(name).cast("int")).alias(f"{name}Share")
        for name in ("ecom", "atm")
    ]
    return (
        require_fields(silver, ["userId"])
        .groupBy("userId")
        .agg(
            F.count("*").alias("payments"),
            F.avg(F.log1p("amount")).alias("meanLogAmount"),
            *channel_shares,
        )
        .filter(F.col("payments") >= min_payments)
        .drop("payments")
    )


def find_peer_groups(
    silver: DataFrame, num_clusters: int = 5, seed: int = 0, max_iterations: int = 200
) -> PeerGroups:
    """Cluster users with k-means on standardised features, and compute each user's distance to their centroid.

    Warns if k-means has not converged after `max_iterations`.
    """
    user_features = materialize(build_spending_features(silver))
    scaling_stats = _compute_scaling_stats(user_features)
    standardised = [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, mean, stddev in zip(
            FEATURES,
            scaling_stats["featureMeans"],
            scaling_stats["featureDeviations"],
            strict=True,
        )
    ]
    points = user_features.withColumn("point", F.array(standardised))
    if max(scaling_stats["featureDeviations"]) > _MIN_STDDEV:
        assignments = _assign_clusters(points, num_clusters, seed, max_iterations)
    else:
        assignments = points.withColumn("clusterId", F.lit(0))

    axes = range(len(FEATURES))
    centroid = F.array([F.avg(F.col("point")[axis]) for axis in axes])
    centroids = assignments.groupBy("clusterId").agg(
        F.count("*").alias("userCount"), centroid.alias("centre")
    )
    distance = F.sqrt(
        sum(F.pow(F.col("point")[axis] - F.col("centre")[axis], 2) for axis in axes)
    )
    # Safe to broadcast: there are at most `num_clusters` centroids.
    members = assignments.join(F.broadcast(centroids), "clusterId")
    return PeerGroups(
        members.select("userId", *FEATURES, "clusterId", distance.alias("distance")),
        centroids.withColumns(
            {name: F.lit(values) for name, values in scaling_stats.items()}
        ),
    )


def _compute_scaling_stats(user_features: DataFrame) -> dict[str, list]:
    agg_funcs = {"featureMeans": F.avg, "featureDeviations": F.stddev_pop}
    aggregates = [
        F.array(
            [F.coalesce(agg_func(feature), F.lit(0.0)) for feature in FEATURES]
        ).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    return {
        "featureNames": list(FEATURES),
        **user_features.agg(*aggregates).first().asDict(),
    }


def _assign_clusters(
    points: DataFrame, num_clusters: int, seed: int, max_iterations: int
) -> DataFrame:
    vectors = points.withColumn("features", array_to_vector("point"))
    model = KMeans(
        k=num_clusters,
        seed=seed,
        predictionCol="clusterId",
        maxIter=max_iterations,
        tol=0.01,
    ).fit(vectors)
    if model.summary.numIter >= max_iterations:
        warnings.warn(
            f"the peer groups had not converged after {max_iterations} iterations",
            stacklevel=3,
        )
    return model.transform(vectors)
