"""Releases that change in one step, and graphs updated from stored results."""

import itertools

import pytest

from linkweave.plans import withdrawals
from linkweave.plans.graph import WikiGraph
from linkweave.sources.releases import Releases

from tests.helpers import bfs_labels, wiki


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_release_replaces_adds_and_keeps(spark):
    store = Releases.fresh(spark, "releases-test")
    assert store.current == 0
    with pytest.raises(FileNotFoundError):
        store.read("a")
    store.publish({"a": spark.range(3), "b": spark.range(2)})
    store.publish({"a": spark.range(1, 5)}, added={"b": spark.range(7, 8)})
    assert (rows(store.read("a")), rows(store.read("b"))) == ([(1,), (2,), (3,), (4,)], [(0,), (1,), (7,)])
    assert rows(store.read("a", release=1)) == [(0,), (1,), (2,)]
    assert store.changes("a", 1, 2) == (4, 2, 1) and store.changes("b", 1, 2) == (3, 1, 0)
    store.restore(1)
    assert store.current == 3 and rows(store.read("b")) == [(0,), (1,)]


def test_a_job_that_stops_leaves_the_earlier_release(spark):
    store = Releases.fresh(spark, "releases-test")
    store.publish({"a": spark.range(3), "b": spark.range(3)})
    broken = spark.range(5).selectExpr("if(id < 9, raise_error('stopped'), id) AS id")
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            store.publish({"a": spark.range(9), "b": broken})
        assert store.current == 1 and store.read("a").count() == store.read("b").count() == 3
    store.publish({"a": spark.range(9), "b": spark.range(9)})
    assert store.read("a").count() == store.read("b").count() == 9


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_withdrawn_links_split_components_in_any_order(spark, order):
    pages = range(1, 13)
    # A ring of eight pages, a chain from it, and a pair of its own; some rows occur twice.
    pairs = [(i, i % 8 + 1) for i in range(1, 9)] + [(8, 9), (9, 10), (11, 12)]
    links = [link for a, b in pairs for link in ((a, b), (b, a))] + [(1, 2), (9, 10)]
    batches = [[(1, 2), (4, 5), (11, 12)], [(6, 5), (10, 9), (9, 10)]]

    def graph(pagelinks):
        targets = [(i, f"P{i}", 0) for i in pages]
        return WikiGraph(wiki(spark, [(i, f"P{i}", 0) for i in pages], targets, [], pagelinks))

    store = Releases.fresh(spark, "withdrawal-test")
    withdrawals.store_counted_graph(graph(links), store)
    assert dict(rows(store.read("components"))) == bfs_labels(pairs)
    for batch in (batches[i] for i in order):
        for link in batch:
            links.remove(link)
        left = [(a, b) for a, b in itertools.combinations(pages, 2) if (a, b) in links and (b, a) in links]
        found = withdrawals.withdraw_links(graph(links), graph(batch).tables.pagelinks, store)
        assert dict(rows(found)) == bfs_labels(left)
