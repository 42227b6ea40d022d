"""A small wiki end to end: a club's pages with redirects, two namespaces and own target ids."""

from linkweave.operators import components as cc
from linkweave.operators import links
from linkweave.operators.edges import pairs_to_edges
from linkweave.plans.graph import WikiGraph

from tests.helpers import wiki

PAGES = [
    (110, "Rowing", 0), (120, "Oar", 0), (130, "Boat", 0), (140, "Skiff", 0), (150, "Rower", 0),
    (210, "Chess", 0), (220, "Rook", 0), (230, "Castle_(chess)", 0), (310, "Tea", 0), (320, "Club_rules", 4),
]
# Target ids differ from page ids; 7 names no page.
TARGETS = [
    (1, "Rowing", 0), (2, "Oar", 0), (3, "Boat", 0), (4, "Skiff", 0), (5, "Rower", 0), (6, "Chess", 0),
    (7, "Sailing", 0), (8, "Castle_(chess)", 0), (9, "Club_rules", 4), (10, "Tea", 0),
]
REDIRECTS = [(150, 0, "Rowing"), (230, 0, "Rook")]
LINKS = [
    (110, 2), (120, 5),            # Rowing and Oar, answered through the redirect Rower
    (120, 3), (130, 2),            # Oar and Boat
    (130, 4), (140, 3), (140, 3),  # Boat and Skiff, one link twice
    (210, 8), (230, 6),            # Chess and Rook, both ways through the redirect Castle
    (310, 9), (320, 10),           # Tea and the club's rules: one target is no article
    (310, 7), (310, 1), (110, 5),  # a missing page, an unanswered link, a link to itself
]


def test_mutual_links_and_components(spark):
    graph = WikiGraph(wiki(spark, PAGES, TARGETS, REDIRECTS, LINKS))
    t = graph.tables
    pairs = links.mutual_links(t.linktarget, t.page, t.redirect, t.pagelinks)
    assert sorted(map(tuple, pairs.collect())) == [(110, 120), (120, 130), (130, 140), (210, 220)]
    run = cc.label_components(spark, pairs_to_edges(pairs), shortcut_labels=False)
    assert dict(map(tuple, run.labels.collect())) == {110: 110, 120: 110, 130: 110, 140: 110, 210: 210, 220: 210}
    assert run.changes == [4, 2, 1, 0]
