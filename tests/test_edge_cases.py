"""Hand-made cases for redirect, namespace, null and repeat rules, and for the components loop."""

import warnings

import pytest

from linkweave.operators import components as cc
from linkweave.operators import links
from linkweave.plans.graph import WikiGraph
from linkweave.schemas import EDGES

from tests.helpers import wiki

# Pages (id, title, namespace); every page has link target 100 + id, plus target 900 titled "l".
PAGES = [
    (1, "A", 0), (2, "B", 0), (3, "Rb", 0),
    (4, "C", 0), (5, "D", 0), (6, "Rc", 0),
    (7, "E", 0), (8, "F", 0), (9, "R1", 0), (10, "R2", 0),
    (11, "G", 0), (12, "Rx", 0),
    (13, "H", 0), (14, "H", 1),
    (15, "I", 0), (16, "J", 4), (17, "Rj", 0),
    (18, "K", 0), (19, "Rk", 0),
    (20, "X", 0), (21, "Y", 0),
    (22, "L", 0), (23, "M", 0),
    (24, "N", 0), (25, "O", 0), (26, "P", 0), (27, "Rf", 0),
]
REDIRECTS = [
    (3, 0, "B"), (6, 0, "C"), (9, 0, "R2"), (10, 0, "F"), (12, 0, "Nope"), (17, 4, "J"),
    (19, 0, "K"), (20, 0, "Y"), (21, 0, "X"), (27, 0, "O"), (27, 0, "P"),
]
LINKS = [
    (1, 103), (2, 101),                       # a: target is a redirect
    (6, 105), (5, 104),                       # b: source is a redirect
    (7, 109), (8, 107),                       # c: double redirect stops after one hop
    (11, 112), (12, 111),                     # d: broken redirect stays a page
    (13, 114), (14, 113),                     # e: one title in two namespaces
    (15, 117), (16, 115),                     # f: redirect leaves namespace 0
    (18, 119), (19, 118),                     # g: self-loop appears on resolution
    (20, 121), (21, 120),                     # h: redirect cycle
    (22, 123), (22, 123), (23, 900), (23, 999), (None, 122),  # i: repeat, wrong case, unknown, null
    (24, 127), (25, 124), (26, 124),          # j: two redirect rows for one page
]
RESOLVED = sorted([
    (1, 2), (2, 1), (4, 5), (5, 4), (7, 10), (8, 7), (11, 12), (12, 11), (14, 13),
    (15, 16), (16, 15), (20, 21), (21, 20), (22, 23), (24, 25), (24, 26), (25, 24), (26, 24),
])
PAIRS = [(1, 2), (4, 5), (11, 12), (15, 16), (20, 21), (24, 25), (24, 26)]


@pytest.fixture(scope="module")
def graph(spark):
    targets = [(100 + i, t, ns) for i, t, ns in PAGES] + [(900, "l", 0)]
    return WikiGraph(wiki(spark, PAGES, targets, REDIRECTS, LINKS))


def test_resolved_links(graph):
    assert sorted(map(tuple, graph.resolved.collect())) == RESOLVED


def test_mutual_pairs(graph):
    assert sorted(map(tuple, graph.mutual.collect())) == PAIRS


def test_reciprocal_is_both_orientations(graph):
    got = sorted(map(tuple, graph.reciprocal.collect()))
    assert got == sorted(PAIRS + [(b, a) for a, b in PAIRS])


def test_null_source_kept_in_page_links(graph):
    rows = graph.page_links.collect()
    assert any(r["src"] is None and r["dst"] == 22 for r in rows)
    assert sum(1 for r in rows if (r["src"], r["dst"]) == (22, 23)) == 2


def test_namespace_parameter(spark, graph):
    talk = WikiGraph(graph.tables, namespace=1)
    # Only page 14 is in namespace 1, and only page 13 links to it.
    assert sorted(map(tuple, talk.resolved.collect())) == [(13, 14)]


def test_none_table_rejected(graph):
    t = graph.tables
    with pytest.raises(ValueError):
        links.mutual_links(t.linktarget, t.page, None, t.pagelinks)


def test_repeated_rows_change_nothing(spark, graph):
    t = graph.tables
    doubled = WikiGraph(type(t)(t.page, t.linktarget.union(t.linktarget), t.redirect.union(t.redirect),
                                t.pagelinks.union(t.pagelinks)))
    assert sorted(map(tuple, doubled.mutual.collect())) == PAIRS


def _edges(spark, rows):
    return spark.createDataFrame(rows, EDGES)


def test_components_of_edge_cases(spark, graph):
    labels = cc.connected_components(spark, graph.mutual.selectExpr("page_a AS src", "page_b AS dst"))
    got = {r["vertex"]: r["component"] for r in labels.collect()}
    assert len(got) == 13 and len(set(got.values())) == 6
    assert got[26] == 24 and got[25] == 24


def test_empty_edges(spark):
    run = cc.label_components(spark, _edges(spark, []))
    assert run.labels.count() == 0 and run.converged and run.changes == [0]


def test_self_loop_alone(spark):
    labels = cc.connected_components(spark, _edges(spark, [(7, 7)]))
    assert [tuple(r) for r in labels.collect()] == [(7, 7)]


def test_repeats_and_reversals(spark):
    labels = cc.connected_components(spark, _edges(spark, [(2, 1), (1, 2), (1, 2), (None, 3), (4, None)]))
    assert sorted(map(tuple, labels.collect())) == [(1, 1), (2, 1)]


def test_path_plain_rounds(spark):
    run = cc.label_components(spark, _edges(spark, [(1, 2), (2, 3), (3, 4), (4, 5)]), shortcut_labels=False)
    assert run.rounds == 5 and run.changes[-1] == 0
    assert sorted(map(tuple, run.labels.collect())) == [(v, 1) for v in range(1, 6)]


def test_round_limit_returns_partial_labels(spark):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        run = cc.label_components(
            spark, _edges(spark, [(1, 2), (2, 3), (3, 4), (4, 5)]), shortcut_labels=False, max_rounds=2
        )
    assert any(issubclass(w.category, cc.RoundLimitWarning) for w in caught)
    assert not run.converged
    assert sorted(map(tuple, run.labels.collect())) == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 3)]


def test_rejects_bad_limits(spark):
    with pytest.raises(ValueError):
        cc.label_components(spark, _edges(spark, [(1, 2)]), max_rounds=0)
    with pytest.raises(ValueError):
        cc.label_components(spark, _edges(spark, [(1, 2)]), checkpoint_every=0)


def test_columns_selected_by_name(spark):
    swapped = spark.createDataFrame([(2, 1), (3, 2)], "dst long, src long")
    labels = cc.connected_components(spark, swapped)
    assert sorted(map(tuple, labels.collect())) == [(1, 1), (2, 1), (3, 1)]
