"""Communities of an undirected graph: many edges inside, few between them.

The measure is modularity: the share of edges inside communities, less the share that
would lie there if every vertex kept its number of edges but chose its partners at random.

Every vertex starts alone. In each round communities are dealt at random into givers and
takers, and a vertex of a giver moves to the neighbouring taker that raises modularity most.
Nobody leaves a taker meanwhile, so two vertices never just change places. After some
rounds each community becomes one vertex, edges between the same two are added up, and
the smaller graph goes through the same steps. Its last edges are settled by one task,
vertex by vertex. A level that doesn't raise modularity is dropped and ends the run.

Vertices and communities that very many rows name are looked up apart from the rest, so
their rows are spread over tasks (see ``contraction.look_up``).
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkweave.operators.components import Neighbours
from linkweave.operators.contraction import HOT_SHARE, LAST_EDGES, connected_components, look_up
from linkweave.session import run_folder

log = logging.getLogger(__name__)

ROUNDS = 12  # rounds of moves before communities become vertices
LEAST_GAIN = 1e-4  # modularity that a level must add


def _renamed(rows: DataFrame, column: str, names: DataFrame, vertices: DataFrame, n_edges: int) -> DataFrame:
    """``rows`` with the vertex in ``column`` replaced by its name in ``names``, or kept if it has none.

    ``vertices`` ``(vertex, degree)`` are those that ``column`` names, each in ``degree`` rows at most.
    """
    often = vertices.where(F.col("degree") > max(2 * n_edges // HOT_SHARE, HOT_SHARE))
    often = [r["vertex"] for r in often.collect()]
    known = names.where(F.col("vertex").isin(often)).select("vertex", "name").collect() if often else []
    return look_up(rows, column, names, dict(zip(often, often)) | dict(known))


def _moved(near: Neighbours, members: DataFrame, n_edges: int, number: int) -> DataFrame:
    """``(vertex, degree, name)`` after the moves of round ``number``; ``name`` is the community.

    ``members`` has these columns and ``total``, the degrees in the community added up. It is dealt out
    as the links of ``near`` are, so only what vertices tell their neighbours is shuffled.
    """
    told = near.messages(members.select("vertex", F.col("name").alias("near"), "total"), "near", "total")
    gives, takes = (F.xxhash64(F.lit(number), c) % 2 == 0 for c in ("name", "near"))

    def chosen(told: DataFrame, members: DataFrame) -> DataFrame:
        options = told.groupBy("vertex", "near").agg(F.sum("weight").alias("weight"), F.min("total").alias("near_total"))
        options = options.join(members.where(gives), "vertex")
        stays = F.col("near") == F.col("name")
        others = F.col("near_total") - F.when(stays, F.col("degree")).otherwise(0)
        gain = F.col("weight") - F.col("degree") * others / (2.0 * n_edges)
        order = F.struct(gain.alias("gain"), stays.alias("stays"), (-F.col("near")).alias("order"), "near")
        best = options.where(stays | ~takes).groupBy("vertex").agg(F.max(order).alias("best"))
        # A vertex may have no neighbour in its own community.
        alone = F.lit(0) - F.col("degree") * (F.col("total") - F.col("degree")) / (2.0 * n_edges)
        name = F.when(F.col("best.gain") > alone, F.col("best.near")).otherwise(F.col("name"))
        return members.join(best, "vertex", "left").select("vertex", "degree", name.alias("name"))

    is_hot = F.col("vertex").isin(near.hot)
    moved = chosen(told.where(~is_hot).repartition(near.parts, "vertex"), members.where(~is_hot))
    # What a hub is told is added up before it is brought together.
    return moved.unionByName(chosen(told.where(is_hot), F.broadcast(members.where(is_hot)))) if near.hot else moved


def _move_singly(near: list[dict[int, int]], degree: np.ndarray, n_edges: int) -> list[int]:
    """The community of each vertex once no move of a single one raises modularity."""
    name, total, k = list(range(len(near))), degree.tolist(), degree.tolist()
    waiting = dict.fromkeys(name)
    while waiting:
        v = next(iter(waiting))
        del waiting[v]
        shared = defaultdict(int, {name[v]: 0})
        for w, weight in near[v].items():
            shared[name[w]] += weight
        total[name[v]] -= k[v]
        rate = k[v] / (2 * n_edges)
        old = name[v]
        gain, best = shared[old] - rate * total[old], old
        for community, weight in shared.items():
            if weight - rate * total[community] > gain + 1e-9:
                gain, best = weight - rate * total[community], community
        name[v] = best
        total[best] += k[v]
        if best != old:
            waiting |= dict.fromkeys(w for w in near[v] if name[w] != best)
    return name


def _settle(n_edges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Communities ``(vertex, name)`` of a graph that fits into one task."""
    fields = ("src", "dst", "weight", "src_degree", "dst_degree")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.empty((len(fields), 0), np.int64), *(np.stack([b[f].to_numpy() for f in fields]) for b in batches)]
        src, dst, weight, *degrees = np.concatenate(rows, axis=1)
        vertices, first, places = np.unique(np.concatenate([src, dst]), return_index=True, return_inverse=True)
        degree, label = np.concatenate(degrees)[first], np.arange(len(vertices))
        a, b = places[: len(src)], places[len(src) :]
        while True:
            near: list[dict[int, int]] = [defaultdict(int) for _ in degree]
            for v, w, n in zip(a.tolist(), b.tolist(), weight.tolist()):
                if v != w:
                    near[v][w] += n
                    near[w][v] += n
            kept, name = np.unique(_move_singly(near, degree, n_edges), return_inverse=True)
            if len(kept) == len(degree):
                break
            label, a, b = name[label], name[a], name[b]
            degree = np.bincount(name, degree, len(kept)).astype(np.int64)
        # A community is named after one of its vertices.
        _, first = np.unique(label, return_index=True)
        yield pa.record_batch([vertices, vertices[first][label]], ["vertex", "name"])

    return settle


def communities(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(vertex, community)``: every vertex with the smallest one of its community.

    ``edges`` has columns ``src`` and ``dst``, each pair of ends once, without loops and
    nulls. Edges inside a community join all of its vertices.
    """
    folder = run_folder(spark, "communities")

    def stored(rows: DataFrame, name: str, *counts) -> tuple[DataFrame, dict]:
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("n"), *counts).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}"), seen.get

    edges, seen = stored(edges.select("src", "dst"), "edges")
    n_edges = n_links = seen["n"]
    links = edges.withColumn("weight", F.lit(1).cast("bigint"))
    degree = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).groupBy("vertex").agg(F.count("*").alias("degree"))
    squares = F.sum(F.col("degree").cast("double") ** 2).alias("squares")
    vertices, seen = stored(degree, "vertices_0", squares)
    level, modularity = 0, -(seen["squares"] or 0) / (2 * max(n_edges, 1)) ** 2
    while n_links > LAST_EDGES:
        near = Neighbours(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")))
        members, grown = vertices.withColumn("name", F.col("vertex")), vertices
        for number in range(ROUNDS):
            totals = grown.select("vertex", F.col("degree").alias("name"))
            known = near.dealt_out(_renamed(members.withColumn("total", F.col("name")), "total", totals, grown, n_edges))
            members = stored(_moved(near, known, n_edges, number), f"members_{level + 1}_{number}")[0]
            known.unpersist()
            grown = members.groupBy(F.col("name").alias("vertex")).agg(F.sum("degree").alias("degree"))
            grown, seen = stored(grown, f"vertices_{level + 1}_{number}", squares)
        near.dealt.unpersist()
        names = members.select("vertex", "name")
        merged = _renamed(_renamed(links, "src", names, vertices, n_edges), "dst", names, vertices, n_edges).where("src != dst")
        merged = merged.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.sum("weight").alias("weight"))
        merged, between = stored(merged, f"links_{level + 1}", F.sum("weight").alias("weight"))
        reached = 1 - (between["weight"] or 0) / n_edges - seen["squares"] / (2 * n_edges) ** 2
        log.info("communities level %d: modularity %.4f, %d of %d links left", level + 1, reached, between["n"], n_links)
        if reached < modularity + LEAST_GAIN:
            break
        level, modularity, links, vertices, n_links = level + 1, reached, merged, grown, between["n"]

    labels = vertices.select("vertex", F.col("vertex").alias("name"))
    if n_links <= LAST_EDGES:
        for end in ("src", "dst"):
            links = links.join(vertices.select(F.col("vertex").alias(end), F.col("degree").alias(f"{end}_degree")), end)
        last = links.select("src", "dst", "weight", "src_degree", "dst_degree").repartition(1)
        labels = stored(last.mapInArrow(_settle(n_edges), "vertex long, name long"), "settled")[0]
    for earlier in range(level, 0, -1):
        names = spark.read.parquet(f"{folder}/members_{earlier}_{ROUNDS - 1}").select("vertex", "name")
        named = spark.read.parquet(f"{folder}/vertices_{earlier}_{ROUNDS - 1}")
        labels = stored(_renamed(names, "name", labels, named, n_edges), f"labels_{earlier}")[0]

    # Moves can leave a community in parts that no edge joins; each part is better off by itself.
    vertices = spark.read.parquet(f"{folder}/vertices_0")
    inside = edges.select("src", "dst", F.col("src").alias("a"), F.col("dst").alias("b"))
    for end in ("a", "b"):
        inside = _renamed(inside, end, labels, vertices, n_edges)
    parts = connected_components(spark, inside.where("a = b").select("src", "dst"))
    whole = vertices.join(parts, "vertex", "left")
    return whole.select("vertex", F.coalesce("component", "vertex").alias("community"))
