"""Connected components by contracting edges, for graphs of any size.

In each round every vertex joins the first vertex of its neighbourhood, itself
included, in a random order that is new for the round. Edges are rewritten to the
vertices joined; those that repeat or have become loops go. So the edge list shrinks
by a constant share on average, and the original edges are read in the first round
only. The last few edges are settled by one task. Reading the rounds backwards then
gives every vertex its component.

* **Hot vertices.** Rows that name one vertex would meet in one task when they are
  joined with its new name. A vertex that more than one in ``HOT_SHARE`` edges name is
  looked up in a broadcast table instead. There are at most ``2 * HOT_SHARE`` such
  vertices, whatever the size of the graph, and their rows are dealt out at random.
* **Failures.** The tables of every round are stored and recorded once complete. A lost
  executor costs at most the current job, and a stopped run resumes after its last round.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkweave.operators.checkpoints import edges_key, latest_checkpoint, record_checkpoint
from linkweave.operators.edges import both_ways, clean_edges
from linkweave.session import run_folder

log = logging.getLogger(__name__)

LAST_EDGES = 1 << 16  # edges that one task settles
HOT_SHARE = 1000


def look_up(rows: DataFrame, column: str, names: DataFrame, hot: dict[int, int]) -> DataFrame:
    """``rows`` with the vertex in ``column`` replaced by its name, or kept if it has none.

    ``names`` has one row ``(vertex, name)`` per named vertex. ``hot`` holds the names of the
    vertices that many rows may share; it must be small enough to be broadcast.
    """
    names = names.select(F.col("vertex").alias("_key"), F.col("name").alias("_name"))
    key, name = F.col(column), F.coalesce("_name", column)
    if hot:
        few = rows.sparkSession.createDataFrame(list(hot.items()), f"{column} long, _hot long")
        key, name = F.when(F.col("_hot").isNull(), key).otherwise(F.xxhash64(*rows.columns)), F.coalesce("_hot", name)
        rows = rows.join(F.broadcast(few), column, "left")
    return rows.withColumn("_key", key).join(names, "_key", "left").withColumn(column, name).drop("_key", "_name", "_hot")


def unordered(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` with the smaller end first."""
    return edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def first_neighbours(edges: DataFrame, number: int) -> DataFrame:
    """``(vertex, name, degree)``: the first vertex of each neighbourhood in the order of round ``number``."""

    def place(vertex: str):
        return F.struct(F.xxhash64(F.lit(number), vertex).alias("place"), F.col(vertex).alias("vertex"))

    found = both_ways(edges).groupBy("src").agg(F.min(place("dst")).alias("first"), F.count("*").alias("degree"))
    return found.select(F.col("src").alias("vertex"), F.least("first", place("src"))["vertex"].alias("name"), "degree")


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(vertex, name)`` with the smallest vertex of each component, for edges that fit into one task."""
    table = pa.Table.from_batches(batches, pa.schema([("src", pa.int64()), ("dst", pa.int64())]))
    ends = np.concatenate([table["src"].to_numpy(), table["dst"].to_numpy()])
    vertices, places = np.unique(ends, return_inverse=True)
    a, b = places[: len(table)], places[len(table) :]
    label, before = np.arange(len(vertices)), None
    while before is None or not np.array_equal(label, before):
        before = label.copy()
        lower = np.minimum(label[a], label[b])
        for end in (a, b, before[a], before[b]):  # labels fall for the ends and for what they were labelled with
            np.minimum.at(label, end, lower)
        label = label[label]
    yield pa.record_batch([vertices, vertices[label]], ["vertex", "name"])


def connected_components(
    spark: SparkSession, edges: DataFrame, *, checkpoint_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """``(vertex, component)``: every vertex with the smallest id of its component.

    ``edges`` is any ``(src, dst)`` list. Direction, repeats and rows with a null end do
    not matter, and a self-loop makes a component of one. With ``resume`` a run that
    was stopped continues after the last complete round for the same edges under ``checkpoint_dir``.
    """
    folder = checkpoint_dir or run_folder(spark, "components")

    def stored(rows: DataFrame, name: str, *counts) -> tuple[DataFrame, dict]:
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("n"), *counts).write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}"), seen.get

    left, seen = stored(unordered(clean_edges(edges)), "edges")
    number, n_edges, key = 0, seen["n"], edges_key(left) if checkpoint_dir else ""
    start = latest_checkpoint(spark, folder, key) if resume else None
    if start:
        number, left = start[0], spark.read.parquet(start[1])
        n_edges = left.count()
    while n_edges > LAST_EDGES:
        number += 1
        named = first_neighbours(left, number).withColumn("hot", F.col("degree") > max(n_edges // HOT_SHARE, 1))
        names = stored(named, f"names_{number}")[0]
        hot = dict(names.where("hot").select("vertex", "name").collect())
        left = look_up(look_up(left, "src", names, hot), "dst", names, hot)
        left, seen = stored(unordered(left.where("src != dst")), f"edges_{number}")
        log.info("components round %d: %d of %d edges left", number, seen["n"], n_edges)
        n_edges = seen["n"]
        if checkpoint_dir:
            record_checkpoint(spark, folder, number, f"{folder}/edges_{number}", key)

    labels, seen = stored(left.select("src", "dst").repartition(1).mapInArrow(settle, "vertex long, name long"), "settled")
    for earlier in range(number, 0, -1):
        names = spark.read.parquet(f"{folder}/names_{earlier}")
        # A name shared by many vertices has as many neighbours, so it is among the hot ones.
        hot = {r["vertex"]: r["vertex"] for r in names.where("hot").select("vertex").collect()}
        if hot:
            hot |= dict(labels.where(F.col("vertex").isin([*hot])).select("vertex", "name").collect())
        labels, seen = stored(look_up(names.select("vertex", "name"), "name", labels, hot), f"labels_{earlier}")
    if number:  # so far components are named after any of their vertices
        smallest = labels.groupBy("name").agg(F.min("vertex").alias("smallest"), F.count("*").alias("size"))
        smallest = stored(smallest.select(F.col("name").alias("vertex"), F.col("smallest").alias("name"), "size"), "smallest")[0]
        large = smallest.where(F.col("size") > seen["n"] // HOT_SHARE)
        labels = stored(look_up(labels, "name", smallest, dict(large.select("vertex", "name").collect())), "labels")[0]
    return labels.select("vertex", F.col("name").alias("component"))
