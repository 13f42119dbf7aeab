"""Graph analysis of fraud risk among users connected by shared devices and merchants."""

from datetime import timedelta
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from tillwatch.functions.codes import is_non_empty
from tillwatch.functions.rules import is_labelled_anomaly
from tillwatch.functions.times import WEEK, to_micros
from tillwatch.operators.clean import require_fields
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import SkewedRows, lookup_join
from tillwatch.operators.skew import materialize_if_needed
from tillwatch.schemas import record
from tillwatch.sources.scratch import (
    materialize,
    release,
    releasing,
    create_scratch_directory,
)
from tillwatch.sources.tables import Table, read_table, store

_VISITED_SCHEMA = record(
    userId=StringType(), hops=IntegerType(), nearestSource=StringType()
)


def aggregate_device_usage(silver: DataFrame) -> DataFrame:
    """Count labelled anomalies per known user and device, including payments without a device."""
    by_user_device = silver.filter(is_non_empty("userId")).groupBy("userId", "deviceId")
    return materialize(
        by_user_device.agg(F.count_if(is_labelled_anomaly()).alias("anomalies"))
    )


def find_shared_devices(device_usage: DataFrame) -> DataFrame:
    """Return the user-device pairs of devices with multiple users, with the device's smallest user ID as `anchor`.

    Linking each user to the anchor gives the same connected components as linking every pair.
    """
    edges = device_usage.filter(is_non_empty("deviceId")).select("userId", "deviceId")
    devices = edges.groupBy("deviceId").agg(
        F.min("userId").alias("anchor"), F.count("*").alias("users")
    )
    return lookup_join(
        edges,
        materialize_if_needed(devices.filter(F.col("users") > 1).drop("users")),
        ["deviceId"],
        ["userId"],
    )


def find_device_rings(silver: DataFrame) -> DataFrame:
    """Return each user's ring (connected component over shared devices) with its size and labelled anomaly count."""
    with releasing() as keep:
        device_usage = aggregate_device_usage(silver)
        edges = find_shared_devices(device_usage).select(
            F.col("userId").alias("node"), F.col("anchor").alias("neighbour")
        )
        components = connected_components(edges).withColumnRenamed("node", "userId")
        members = keep(
            device_usage.groupBy("userId")
            .agg(F.sum("anomalies").alias("anomalies"))
            .join(components, "userId", "left")
            .withColumn("component", F.coalesce("component", "userId"))
        )
    rings = members.groupBy("component").agg(
        F.min("userId").alias("ringId"),
        F.count("*").alias("ringSize"),
        F.sum("anomalies").alias("ringAnomalies"),
    )
    return lookup_join(members, rings, ["component"], ["userId"]).drop(
        "anomalies", "component"
    )


def get_recently_alerted_users(
    alerts: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Return the users with an alert less than `lookback` before the latest alert overall."""
    start = F.unix_micros("windowStart")
    latest_start = alerts.agg(F.max(start)).scalar()
    return (
        alerts.filter(start > latest_start - to_micros(lookback))
        .select("userId")
        .distinct()
    )


def compute_device_hops(silver: DataFrame, sources: DataFrame) -> DataFrame:
    """Count the shared-device hops from each reachable user to the nearest of `sources`; ties go to the smallest ID.

    Runs a multi-source breadth-first search over user-device edges rather than pairs of users,
    until the frontier is empty. Each hop prunes the edges of traversed devices, which also removes
    the users already visited. Sources without a payment are ignored.
    """
    spark = silver.sparkSession
    visited = Table(
        create_scratch_directory(spark, "hops").path,
        schema=_VISITED_SCHEMA,
        partition_by="hops",
    )
    # Double-buffer the edges: each hop reads one table and writes the other.
    edges_dir = create_scratch_directory(spark, "links")
    with releasing():
        device_usage = aggregate_device_usage(silver)
        frontier = (
            device_usage.select("userId")
            .distinct()
            .join(sources, "userId")
            .withColumn("nearestSource", F.col("userId"))
        )
        edges = find_shared_devices(device_usage).drop("anchor")
        for hops in count():
            with releasing():
                if hops:
                    frontier, edges = _expand_frontier(edges)
                frontier = store(
                    frontier.select("userId", "nearestSource"),
                    Table(f"{visited.path}/hops={hops}"),
                )
                if frontier.isEmpty():
                    break
                marked_edges = lookup_join(
                    edges, frontier, ["userId"], ["deviceId"], "left"
                )
                edges = store(marked_edges, Table(f"{edges_dir.path}/{hops % 2}"))
    edges_dir.discard()
    return read_table(spark, visited)


def _expand_frontier(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the next frontier and the edges of unvisited devices; `nearestSource` marks the current frontier in `edges`."""
    has_source = F.isnotnull("nearestSource")
    nearest = F.min("nearestSource").alias("nearestSource")
    devices = materialize_if_needed(
        edges.filter(has_source).groupBy("deviceId").agg(nearest)
    )
    candidates = lookup_join(
        edges.filter(~has_source).drop("nearestSource"),
        devices,
        ["deviceId"],
        ["userId"],
        "left",
    )
    return candidates.filter(has_source).groupBy("userId").agg(
        nearest
    ), candidates.filter(~has_source).drop("nearestSource")


def propagate_risk(
    silver: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalized PageRank over users and merchants, restarting at the users with labelled anomalies.

    The graph is bipartite, so a single pass over the edges can compute two consecutive steps:
    after pass n, the receiving side holds its step n score in `score` and its step n + 1 score
    in `next`. This halves the work compared with updating both sides at every step.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, got {steps}")
    edges = materialize(
        require_fields(silver, ["userId", "merchantId"])
        .groupBy(F.col("userId").alias("user"), F.col("merchantId").alias("merchant"))
        .agg(
            F.count("*").alias("weight"),
            F.count_if(is_labelled_anomaly()).alias("anomalies"),
        )
    )
    total_anomalies = edges.agg(F.sum("anomalies")).first()[0] or 1
    personalization = {
        "user": F.sum("anomalies") / total_anomalies,
        "merchant": F.lit(0.0),
    }
    edges_by_side = {
        side: SkewedRows(edges, [side], list(personalization))
        for side in personalization
    }

    def restart_score(side: str) -> Column:
        return (1 - damping) * personalization[side]

    def incoming_score(score_col: str) -> Column:
        return damping * F.sum(F.col(score_col) * F.col("weight") / F.col("strength"))

    weighted_degree = F.sum("weight").alias("strength")
    src, dst = "user", "merchant"
    scores = {
        src: edges.groupBy(src).agg(
            weighted_degree,
            personalization[src].alias("score"),
            restart_score(src).alias("next"),
        )
    }
    for _ in range(steps):
        scores[src] = materialize(scores[src])
        if dst in scores:
            release(scores[dst])
        scored_edges = edges_by_side[src].join(scores[src])
        updated_scores = [
            (restart_score(dst) + incoming_score(score_col)).alias(score_col)
            for score_col in ("score", "next")
        ]
        scores[dst] = scored_edges.groupBy(dst).agg(weighted_degree, *updated_scores)
        src, dst = dst, src

    final_scores = [
        scores[side].select(
            F.lit(side).alias("nodeType"),
            F.col(side).alias("nodeId"),
            F.col(score_col).alias("score"),
        )
        for side, score_col in {src: "score", dst: "next"}.items()
    ]
    return reduce(DataFrame.unionByName, final_scores)
