"""Spanning forests of undirected graphs, and the edges whose loss would split a component.

**Strongest forest** (Borůvka). Each component so far takes the strongest edge that
leaves it. These edges join the forest, what they connect becomes one component, and
edges inside a component go. At least half of the components go each time. The
last few edges are settled by one task.

**Splitting edges.** An edge outside the forest gets a random 64-bit number, which its two
ends share. A forest edge splits its component if the numbers on one side of it cancel
out under exclusive or, since then no other edge leaves that side. The sides
are read from a tour that passes each forest edge once in either direction: what a
step leads into is visited before the step back. Totals along the tour come from
doubling: each step knows the total of the next 1, 2, 4, ... steps. So the number of
rounds grows with the logarithm of the graph, however deep its trees are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from linkweave.operators.contraction import LAST_EDGES, connected_components, look_up
from linkweave.operators.edges import both_ways
from linkweave.session import run_folder

FOREST = "src long, dst long, strength long"


def strongest(*columns: str) -> Column:
    """The ``columns`` of the strongest edge; of equally strong ones that with the smaller ends."""
    order = F.struct("strength", (-F.col("src")).alias("a"), (-F.col("dst")).alias("b"))
    return F.max_by(F.struct(*columns), order).alias("e")


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strongest forest of edges ``(a, b, src, dst, strength)`` between components ``a`` and ``b``."""
    edges = [e for batch in batches for e in zip(*(c.to_pylist() for c in batch.columns))]
    joined: dict[int, int] = {}

    def root(vertex: int) -> int:
        while (above := joined.get(vertex, vertex)) != vertex:
            joined[vertex] = joined.get(above, above)
            vertex = above
        return vertex

    kept = []
    for a, b, src, dst, strength in sorted(edges, key=lambda e: (-e[4], e[2], e[3])):
        if (low := root(a)) != (high := root(b)):
            joined[high] = low
            kept.append((src, dst, strength))
    columns = zip(*kept) if kept else ([], [], [])
    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["src", "dst", "strength"])


def strongest_forest(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The edges ``(src, dst, strength)`` whose ends no chain of stronger edges joins.

    ``edges`` has these columns, without nulls, each pair of ends once and with ``src < dst``. Of
    equally strong edges the one with the smaller ``src``, then ``dst``, counts as stronger.
    """
    folder, number = run_folder(spark, "forest"), 0

    def stored(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}"), seen.get["n"]

    ends = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), "src", "dst", "strength")
    left, n_left = stored(ends, "edges_0")
    while n_left > LAST_EDGES:
        number += 1
        leaving = left.select(F.explode(F.array("a", "b")).alias("component"), "a", "b", "src", "dst", "strength")
        best = leaving.groupBy("component").agg(strongest("a", "b", "src", "dst", "strength"))
        best = stored(best.select("e.*").distinct(), f"chosen_{number}")[0]
        names = connected_components(spark, best.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        names = names.withColumnRenamed("component", "name")
        # A component that very many edges name is looked up apart from the rest.
        counts = left.select(F.explode(F.array("a", "b")).alias("vertex")).groupBy("vertex").count()
        hot = names.join(counts.where(F.col("count") > n_left // 1000), "vertex").select("vertex", "name")
        hot = dict(hot.collect())
        left = look_up(look_up(left, "a", names, hot), "b", names, hot).where("a != b")
        # Of several edges between two components only the strongest can join the forest.
        between = left.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        left, n_left = stored(between.agg(strongest("src", "dst", "strength")).select("a", "b", "e.*"), f"edges_{number}")
    forest = left.repartition(1).mapInArrow(_settle, FOREST)
    for earlier in range(1, number + 1):
        chosen = spark.read.parquet(f"{folder}/chosen_{earlier}")
        forest = forest.unionByName(chosen.select("src", "dst", "strength"))
    return stored(forest, "forest")[0]


def _tour(forest: DataFrame, begins: DataFrame) -> DataFrame:
    """Steps ``(src, dst, next_src, next_dst, counted)`` round each tree; the last one has no next.

    After a step into a vertex comes the step out to the neighbour after the one it came from.
    ``counted`` marks one step into every vertex. A tour begins at each ``vertex`` of ``begins``.
    """
    neighbours = Window.partitionBy("src").orderBy("dst")
    seen = both_ways(forest).select(
        "src", "dst", F.lead("dst").over(neighbours).alias("after"), F.first("dst").over(neighbours).alias("lowest")
    )
    seen = seen.join(begins.select(F.col("vertex").alias("src"), F.lit(True).alias("begin")), "src", "left")
    after = F.coalesce("after", F.when(F.col("begin").isNull(), F.col("lowest")))
    return seen.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), F.when(after.isNotNull(), F.col("src")).alias("next_src"),
        after.alias("next_dst"), (F.col("dst") == F.col("lowest")).alias("counted"),
    )


def splitting_edges(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(src, dst, size_src, size_dst)``: edges that alone join their ends, and the vertices on either side.

    ``edges`` has each pair of ends once, with ``src < dst`` and without nulls.
    """
    folder = run_folder(spark, "splitting")

    def stored(rows: DataFrame, name: str, *counts) -> tuple[DataFrame, dict]:
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("n"), *counts).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}"), seen.get

    edges = stored(edges.select("src", "dst"), "edges")[0]
    forest = strongest_forest(spark, edges.withColumn("strength", F.lit(0).cast("bigint"))).select("src", "dst")
    labels = connected_components(spark, forest)
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    others = edges.join(forest, ["src", "dst"], "left_anti").select(
        F.explode(F.array("src", "dst")).alias("vertex"), F.xxhash64("src", "dst").alias("number")
    )
    numbers = others.groupBy("vertex").agg(F.bit_xor("number").alias("number"))

    steps = _tour(forest, labels.where("vertex = component")).join(numbers, (F.col("dst") == F.col("vertex")) & F.col("counted"), "left")
    steps = steps.select(
        "src", "dst", "next_src", "next_dst", F.lit(1).cast("bigint").alias("steps"),
        F.col("counted").cast("bigint").alias("size"), F.coalesce("number", F.lit(0)).alias("number"),
    )
    is_open = F.count_if(F.col("next_src").isNotNull()).alias("open")
    steps, seen = stored(steps, "steps_0", is_open)
    number = 0
    while seen["open"]:
        number += 1
        ahead = steps.select(
            F.col("src").alias("next_src"), F.col("dst").alias("next_dst"), F.col("next_src").alias("then_src"),
            F.col("next_dst").alias("then_dst"), F.col("steps").alias("more"), F.col("size").alias("more_size"),
            F.col("number").alias("more_number"),
        )
        doubled = steps.where("next_src IS NOT NULL").join(ahead, ["next_src", "next_dst"]).select(
            "src", "dst", F.col("then_src").alias("next_src"), F.col("then_dst").alias("next_dst"),
            (F.col("steps") + F.col("more")).alias("steps"),
            (F.col("size") + F.col("more_size")).alias("size"), F.col("number").bitwiseXOR(F.col("more_number")).alias("number"),
        )
        steps, seen = stored(steps.where("next_src IS NULL").unionByName(doubled), f"steps_{number}", is_open)

    # From the earlier step over an edge to just before the later one, the tour visits all that the earlier one leads to.
    step = F.struct("dst", "size", "number")
    pair = steps.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.max_by(step, "steps").alias("into"), F.min_by(step, "steps").alias("back")
    )
    split = pair.where("into.number = back.number").select(
        "a", "b", (F.col("into.dst") == F.col("b")).alias("b_inside"), (F.col("into.size") - F.col("back.size")).alias("n")
    )
    whole = labels.join(sizes, "component").select(F.col("vertex").alias("a"), "size")
    return split.join(whole, "a").select(
        F.col("a").alias("src"),
        F.col("b").alias("dst"),
        F.when(F.col("b_inside"), F.col("size") - F.col("n")).otherwise(F.col("n")).alias("size_src"),
        F.when(F.col("b_inside"), F.col("n")).otherwise(F.col("size") - F.col("n")).alias("size_dst"),
    )
