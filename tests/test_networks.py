"""Tests that compare the graph jobs with in-memory reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest

from tests.support import (
    alert,
    assert_same_rows,
    at,
    group_rows,
    payment,
    read_export,
    collect_rows,
    list_scratch_dirs,
    write_archive,
)
from tillwatch.queries import networks


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Archive with a shuffled chain, a cycle with equidistant sources, a high-degree device, and isolated users."""
    chain = [f"chain{index:03d}" for index in random.Random(2).sample(range(60), 60)]
    cycle = ["～", "b", "\U0001f600", "c", "d", "e"]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
    ]
    user_devices = [
        (user, f"device{index}") for index, edge in enumerate(edges) for user in edge
    ]
    user_devices += [(f"crowd{index}", "default") for index in range(150)] + [
        (chain[-1], "default")
    ]
    user_devices += [
        ("loner", None),
        ("blank", ""),
        ("other blank", ""),
        (None, "device0"),
        ("", "device0"),
        ("", "device70"),
    ]
    silver = []
    for index, (user, device) in enumerate(user_devices):
        entity_ids = {
            "userId": user,
            "deviceId": device,
            "merchantId": ["big", f"shop{index % 40}", None][index % 3],
        }
        labels = [None, True] if index % 7 == 0 else [False]
        silver += [payment(**entity_ids, isInjectedAnomaly=label) for label in labels]
    recent_alerts = [
        alert("10:00", user)
        for user in (
            chain[0],
            chain[9],
            "～",
            "\U0001f600",
            "loner",
            "stranger",
            "",
            None,
        )
    ]
    expired_alert = alert(at("10:00") - timedelta(days=7), chain[30])
    folder = tmp_path_factory.mktemp("tangled")
    return write_archive(
        folder,
        silver_transactions=silver,
        alert_history=[*recent_alerts, expired_alert],
    )


@pytest.fixture(params=["sample_dir", "tangled_dir", "awkward_dir"])
def folder(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def build_adjacency(silver):
    neighbours = {row["userId"]: set() for row in silver if row["userId"]}
    for device, rows in group_rows(silver, itemgetter("deviceId")).items():
        users = {row["userId"] for row in rows if device and row["userId"]}
        for user in users:
            neighbours[user] |= users
    return neighbours


def compute_shortest_distances(source, neighbours):
    distances, queue = {source: 0}, [source]
    for user in queue:
        for neighbour in neighbours[user] - distances.keys():
            distances[neighbour] = distances[user] + 1
            queue.append(neighbour)
    return distances


def test_device_rings(spark, folder):
    silver = read_export(folder, "silver_transactions")
    neighbours = build_adjacency(silver)
    anomalies = Counter(row["userId"] for row in silver if row["isInjectedAnomaly"])
    rings = {user: compute_shortest_distances(user, neighbours) for user in neighbours}

    def count_anomalies(ring):
        return sum(anomalies[user] for user in ring)

    expected = [
        {
            "userId": user,
            "ringId": min(ring),
            "ringSize": len(ring),
            "ringAnomalies": count_anomalies(ring),
        }
        for user, ring in rings.items()
    ]
    original_dirs = list_scratch_dirs(spark)
    assert_same_rows(
        collect_rows(networks.device_sharing_rings(spark, folder)), expected
    )
    assert len(list_scratch_dirs(spark) - original_dirs) <= 2


def test_hops_to_nearest_recently_alerted_user(spark, folder):
    neighbours = build_adjacency(read_export(folder, "silver_transactions"))
    alerts = read_export(folder, "alert_history")
    cutoff = max(row["windowStart"] for row in alerts) - timedelta(days=7)
    paths_by_user = {}
    for source in {
        row["userId"] for row in alerts if row["windowStart"] > cutoff
    } & neighbours.keys():
        for user, hops in compute_shortest_distances(source, neighbours).items():
            paths_by_user.setdefault(user, []).append((hops, source))
    shortest_paths = {user: min(paths) for user, paths in paths_by_user.items()}
    expected = [
        {"userId": user, "hops": hops, "nearestSource": source}
        for user, (hops, source) in shortest_paths.items()
    ]
    original_dirs = list_scratch_dirs(spark)
    assert_same_rows(
        collect_rows(networks.alert_proximity_hops(spark, folder)), expected
    )
    assert len(list_scratch_dirs(spark) - original_dirs) == 1


def test_risk_propagation(spark, folder):
    payments = [
        row
        for row in read_export(folder, "silver_transactions")
        if None not in (row["userId"], row["merchantId"])
    ]
    forward_edges = [
        (("user", row["userId"]), ("merchant", row["merchantId"])) for row in payments
    ]
    edges = forward_edges + [edge[::-1] for edge in forward_edges]
    out_degree = Counter(src for src, _ in edges)
    anomalies = Counter(
        ("user", row["userId"]) for row in payments if row["isInjectedAnomaly"]
    )
    scores = seed_scores = {
        node: anomalies[node] / anomalies.total() for node in out_degree
    }
    for _ in range(10):
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 * seed_scores[node] + 0.85 * contributions[node]
            for node in out_degree
        }

    expected = [
        {"nodeType": node_type, "nodeId": node_id, "score": score}
        for (node_type, node_id), score in scores.items()
    ]
    assert_same_rows(collect_rows(networks.risk_propagation(spark, folder)), expected)
