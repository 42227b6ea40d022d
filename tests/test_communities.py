"""Communities and shortest-path shares against plain re-computations on small graphs."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from linkweave.operators import communities, components

from tests.helpers import adjacency, bfs_labels

EDGES = "src long, dst long"


def modularity(edges, label):
    inside = sum(label[a] == label[b] for a, b in edges) / len(edges)
    ends = Counter(label[v] for e in edges for v in e)
    return inside - sum((n / (2 * len(edges))) ** 2 for n in ends.values())


def divisions(vertices):
    """Every way to divide ``vertices`` into groups, as labels."""
    if not vertices:
        yield {}
        return
    for rest in divisions(vertices[1:]):
        for group in {*rest.values(), vertices[0]}:
            yield {**rest, vertices[0]: group}


@pytest.mark.parametrize("last_edges", [communities.LAST_EDGES, 40])
def test_planted_groups_are_found(spark, last_edges, monkeypatch):
    monkeypatch.setattr(communities, "LAST_EDGES", last_edges)
    rng = random.Random(5)
    group = {v: v // 12 * 12 for v in range(96)}
    edges = {(a, b) for a in group for b in group if a < b and group[a] == group[b] and rng.random() < 0.6}
    edges |= {(v, v + 12) for v in range(0, 84, 12)} | {(5, 90), (17, 60)}
    edges |= {(200, 201)}
    got = communities.communities(spark, spark.createDataFrame(sorted(edges), EDGES)).collect()
    label = {r.vertex: r.community for r in got}
    assert len(got) == len(label) and label == group | {200: 200, 201: 200}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_division_is_near_the_best_one(spark, seed):
    rng = random.Random(seed)
    edges = sorted({tuple(sorted(rng.sample(range(9), 2))) for _ in range(13)})
    best = max(modularity(edges, label) for label in divisions(sorted({v for e in edges for v in e})))
    got = communities.communities(spark, spark.createDataFrame(edges, EDGES)).collect()
    label = {r.vertex: r.community for r in got}
    assert modularity(edges, label) >= best - 0.02
    # Edges inside a community join all of it, and it is named after its smallest vertex.
    assert {**{v: v for v in label}, **bfs_labels([e for e in edges if label[e[0]] == label[e[1]]])} == label


def test_rounds_leave_the_links_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(communities, "LAST_EDGES", 40)
    rng = random.Random(8)
    edges = {(a, b) for a in range(60) for b in range(a + 1, 60) if a // 12 == b // 12 and rng.random() < 0.6}
    table = spark.createDataFrame(sorted(edges | {(0, v) for v in range(12, 60, 2)}), EDGES).localCheckpoint()

    def found(group):
        spark.sparkContext.setJobGroup(group, group)
        rows = communities.communities(spark, table).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return {r.vertex: r.community for r in rows}, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    label, n_jobs = found("plain")
    # Counting all links anew for each look-up of a round took 335 jobs.
    assert n_jobs < 270
    # The hub may belong anywhere.
    groups = {frozenset(v for v in label if v and label[v] == c) for c in label.values()}
    assert groups == {frozenset(range(max(a, 1), a + 12)) for a in range(0, 60, 12)}
    # The hub's links take another way, to the same result.
    for module in (communities, components):
        monkeypatch.setattr(module, "HOT_SHARE", 20)
    assert found("hub apart")[0] == label


def exact_shares(edges):
    """Path shares from the paths between each pair of vertices, counted from both ends."""
    near, steps, paths = adjacency(edges), {}, {}
    for s in near:
        steps[s], paths[s], last = {s: 0}, defaultdict(int, {s: 1}), [s]
        while last:
            ahead = defaultdict(int)
            for v in last:
                for w in near[v]:
                    if w not in steps[s]:
                        ahead[w] += paths[s][v]
            steps[s] |= dict.fromkeys(ahead, steps[s][last[0]] + 1)
            paths[s] |= ahead
            last = list(ahead)
    pairs = [(s, t) for s in near for t in steps[s] if s < t]
    share = dict.fromkeys(near, 0.0)
    for s, t in pairs:
        for v in steps[s].keys() - {s, t}:
            if steps[s][v] + steps[v][t] == steps[s][t]:
                share[v] += paths[s][v] * paths[v][t] / paths[s][t] / len(pairs)
    return share
