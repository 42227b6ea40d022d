"""Structure measures against plain re-computations on small random graphs."""

import random

import pytest
from linkweave.plans import updates


def steps_from(start, ahead):
    """Fewest edges from ``start`` to everything it leads to."""
    steps, last = {start: 0}, [start]
    while last:
        last = [w for w in dict.fromkeys(w for v in last for w in ahead.get(v, ())) if w not in steps]
        steps |= {w: max(steps.values()) + 1 for w in last}
    return steps


@pytest.fixture(scope="module", params=[1, 2])
def graph(spark, request):
    """A random directed graph with a tail, a cycle of its own and a hub."""
    rng = random.Random(request.param)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(70)}
    edges |= {(50, 51), (51, 52), (52, 50), (52, 53), (53, 54), *((v, 60) for v in range(20))}
    edges = sorted((a, b) for a, b in edges if a != b)
    ahead = {}
    for a, b in edges:
        ahead.setdefault(a, []).append(b)
    return edges, ahead, spark.createDataFrame(edges, "src long, dst long")


def test_growth_names_new_joined_and_enlarged_components(spark):
    labels = "vertex long, component long"
    before = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 5)], labels)
    after = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5), (7, 7), (8, 7)], labels)
    assert sorted(tuple(r) for r in updates.growth(before, after).collect()) == [(1, 2, 0, 4), (7, 0, 2, 2)]
