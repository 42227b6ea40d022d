"""Forests and splitting edges against plain re-computations on small random graphs."""

import random

import pytest

from linkweave.operators import forest

from tests.helpers import bfs_labels


def graph(seed):
    rng = random.Random(seed)
    edges = {(rng.randrange(60), rng.randrange(60)) for _ in range(45)} | {(i, i + 1) for i in range(100, 125)}
    edges |= {(200, i) for i in range(201, 230)} | {(201, 202), (210, 300), (300, 301), (210, 301)}
    return sorted({(min(e), max(e)): rng.randrange(4) for e in edges if e[0] != e[1]}.items())


def kruskal(edges):
    kept = []
    for (a, b), strength in sorted(edges, key=lambda e: (-e[1], e[0])):
        label = bfs_labels(kept)
        if label.get(a, a) != label.get(b, b):
            kept.append((a, b))
    return kept


@pytest.mark.parametrize("last_edges", [forest.LAST_EDGES, 10])
def test_strongest_forest_equals_edge_by_edge(spark, last_edges, monkeypatch):
    monkeypatch.setattr(forest, "LAST_EDGES", last_edges)
    edges = graph(1)
    table = spark.createDataFrame([(a, b, s) for (a, b), s in edges], forest.FOREST)
    got = [tuple(r) for r in forest.strongest_forest(spark, table).collect()]
    assert len(got) == len(set(got)) and {(a, b) for a, b, _ in got} == set(kruskal(edges))
    assert all(dict(edges)[a, b] == s for a, b, s in got)


@pytest.mark.parametrize("seed", [2, 3])
def test_splitting_edges_equal_removal_of_each(spark, seed):
    edges = [e for e, _ in graph(seed)]
    expected = {}
    for i, (a, b) in enumerate(edges):
        label = bfs_labels(edges[:i] + edges[i + 1 :] + [(a, a), (b, b)])
        if label[a] != label[b]:
            expected[a, b] = tuple(sum(v == label[end] for v in label.values()) for end in (a, b))
    got = forest.splitting_edges(spark, spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(got) == len(expected) > 20 and {(r.src, r.dst): (r.size_src, r.size_dst) for r in got} == expected


def test_no_edges(spark):
    none = spark.createDataFrame([], forest.FOREST)
    assert forest.strongest_forest(spark, none).count() == 0
    assert forest.splitting_edges(spark, none).count() == 0
