"""Clusters and hard negatives against plain re-computations, on small invented vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from linkweave.llm import centroids, hard_negatives
from linkweave.llm.fixed_point import fixed_point

TABLE = "vec_id long, embedding array<double>, label int, cluster string, distance string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "a", "b") for row in rows], TABLE)


@pytest.fixture(scope="module")
def vectors():
    """Vectors around a few centres, with ties, equal rows and rows that cannot be compared."""
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [round(x + rng.gauss(0, 0.3), 1) for x in centres[i % 4]], i % 3) for i in range(150)]
    rows += [(200 + i, rows[i][1], rows[i][2]) for i in range(10)] + rows[:5]
    odd = [None, [], [1.0] * 5, [math.nan] * 6, [1.0, math.inf, 0.0, 0.0, 0.0, 0.0], [None] * 6]
    return rows, [(300 + i, v, 0) for i, v in enumerate(odd)]


def test_clusters_equal_plain_rounds(spark, vectors):
    rows, odd = vectors
    whole = np.array([[math.floor(16 * x) for x in v] for _, v, _ in rows])
    ids = [r[0] for r in rows]
    first = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest(), whole[i].tolist()))
    places = whole[first[:5]]
    for _ in range(4):
        nearest = ((whole[:, None] - places) ** 2).sum(axis=2).argmin(axis=1)
        places = np.array([whole[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else p
                           for k, p in enumerate(places)])
    distances = ((whole[:, None] - places) ** 2).sum(axis=2)
    found = centroids.cluster_vectors(spark, table(spark, rows + odd), 5, 4, dimensions=6, scale=16, seed=2)
    assert (found.centroids == places).all()
    assert sorted(map(tuple, found.assigned.collect())) == sorted(zip(ids, distances.argmin(axis=1), distances.min(axis=1)))


def test_few_or_no_vectors_to_cluster(spark, vectors):
    rows, odd = vectors
    found = centroids.cluster_vectors(spark, table(spark, rows[:2] + odd), dimensions=6)
    assert sorted(r.distance for r in found.assigned.collect()) == [0, 0] and len(found.centroids) == 2
    assert centroids.cluster_vectors(spark, table(spark, odd), dimensions=6).assigned.count() == 0


def test_components_too_large_are_refused(spark):
    large = spark.createDataFrame([([1e300],)], "v array<double>")
    with pytest.raises(Exception, match="too large"):
        large.select(fixed_point(large.v, 1)).collect()


def plain_negatives(rows, positives, negatives):
    rows = {(i, label): [math.floor(256 * x) for x in v] for i, v, label in rows}
    result = set()
    for (anchor, label), vector in rows.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for (i, other), v in rows.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            fits = [(s, i) for s, i, same in scored if not same and 30 * -score <= 100 * -s <= 90 * -score][:negatives]
            result |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits, 1)}
    return result


@pytest.mark.parametrize("anchor_rows", [hard_negatives.ANCHOR_ROWS, 4])
def test_negatives_equal_all_pairs(spark, vectors, anchor_rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", anchor_rows)
    monkeypatch.setattr(hard_negatives, "TILE_PAIRS", 64)
    rows = vectors[0]
    unusable = [r for r in vectors[1] if len(r[1] or []) not in (0, 5)] + [(310, [1.0] * 6, None), (320, None, 1)]
    source = table(spark, rows + unusable)
    got = [tuple(r) for r in hard_negatives.mine_negatives(spark, source, source.vec_id % 10 == 0, 3, 4).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, 3, 4)
    assert hard_negatives.mine_negatives(spark, source.limit(0), source.vec_id % 10 == 0).count() == 0


@pytest.mark.parametrize("width", [1, 5, 16, 70])
def test_summaries_bound_the_score(width):
    rng = np.random.default_rng(width)
    left, right = rng.integers(-300, 300, (2, 40, width))
    right[:10] = left[:10]
    scores, at, reaches = left @ right.T, 0, []
    a, b = hard_negatives.summarise(left), hard_negatives.summarise(right)
    for n in (min(n, width) for n in hard_negatives.SEGMENTS):
        middle = a[:, at : at + n] @ b[:, at : at + n].T
        reach = a[:, at + n : at + 2 * n] @ b[:, at + n : at + 2 * n].T
        assert (np.abs(scores - middle) <= reach).all()
        reaches.append(reach)
        at += 2 * n
    assert at == a.shape[1] and (reaches[1] <= reaches[0] + 1).all()
