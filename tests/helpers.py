"""Shared test helpers: building tiny wiki tables and a brute-force components oracle."""

from __future__ import annotations

from collections import defaultdict, deque

from linkweave import schemas
from linkweave.sources.tables import WikiTables


def wiki(spark, pages, linktargets, redirects, pagelinks) -> WikiTables:
    """Tables from Python rows; pages are (id, title, namespace) and redirects (from, ns, title)."""
    page_rows = [(i, t, ns, "wikitext", None) for i, t, ns in pages]
    rd_rows = [(f, ns, t, None) for f, ns, t in redirects]
    pl_rows = [(f, 0, t) for f, t in pagelinks]
    return WikiTables(
        page=spark.createDataFrame(page_rows, schemas.PAGE),
        linktarget=spark.createDataFrame(linktargets, schemas.LINKTARGET),
        redirect=spark.createDataFrame(rd_rows, schemas.REDIRECT),
        pagelinks=spark.createDataFrame(pl_rows, schemas.PAGELINKS),
    )


def adjacency(edges):
    adj = defaultdict(set)
    for s, d in edges:
        if s is None or d is None:
            continue
        adj[s].add(d)
        adj[d].add(s)
    return adj


def bfs_labels(edges) -> dict[int, int]:
    """Smallest id of each vertex's component, by plain breadth-first search."""
    adj = adjacency(edges)
    label = {}
    for start in sorted(adj):
        if start in label:
            continue
        queue = deque([start])
        label[start] = start
        while queue:
            v = queue.popleft()
            for w in adj[v]:
                if w not in label:
                    label[w] = start
                    queue.append(w)
    return label


def hop_labels(edges, k: int) -> dict[int, int]:
    """Smallest id within ``k`` hops of each vertex (the vertex included)."""
    adj = adjacency(edges)
    label = {v: v for v in adj}
    for _ in range(k):
        label = {v: min([label[v]] + [label[w] for w in adj[v]]) for v in adj}
    return label


def changes_per_round(edges) -> list[int]:
    adj = adjacency(edges)
    label = {v: v for v in adj}
    trace = []
    while True:
        nxt = {v: min([label[v]] + [label[w] for w in adj[v]]) for v in adj}
        n = sum(1 for v in adj if nxt[v] != label[v])
        trace.append(n)
        label = nxt
        if n == 0:
            return trace
