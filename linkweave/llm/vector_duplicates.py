"""Near-duplicate embeddings by counting collisions of projections.

Vectors are normalised and projected on many random lines. Close vectors lie
close on every line: within a window around one of them, nearly all lines show
the other, while unrelated vectors share few windows. Pairs that share as many
windows as a close pair almost surely does are verified by their exact cosine.

Counting for all pairs would grow with the square of the table, so pairs meet
only in cells. A table of cells cuts a few of the lines into intervals; two
vectors meet if they share all of its intervals, and independent tables repeat
that until the target recall is reached. The number of lines for each table
follows from the largest group of equal labels, which keeps cells small as data
grows. A pair is counted in the first table where it meets.

Cells that hold a large group of close vectors are cut into blocks, and each
pair of blocks is one piece of work, so no task holds the group. A task returns
a row for each vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm.groups import block_pairs, group_bounds, smallest_reachable, whole_groups
from linkweave.operators.components import connected_components
from linkweave.session import run_folder

INTERVAL = 1.2  # width of a cell on each line; unrelated unit vectors spread with deviation 1
CELL_ROWS = 32  # unrelated vectors in a cell, about
BLOCK_ROWS = 512  # most vectors of a cell in one block
MISSED = 1e-4  # share of close pairs that may never meet, and of those that collide too rarely


def _binomial(n: int, k: int, chance: float) -> float:
    """The chance of ``k`` hits in ``n`` trials, from logarithms so that large ``n`` do not overflow."""
    ways = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    return math.exp(ways + k * math.log(chance) + (n - k) * math.log1p(-chance))


@lru_cache(maxsize=4)
def _draw(seed: int, dimensions: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``n`` random lines, where each one's intervals start, and an odd factor for each; once per task."""
    random = np.random.default_rng([seed, dimensions])
    lines = random.standard_normal((dimensions, n))
    return lines, random.uniform(0, INTERVAL, n), random.integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Lines(NamedTuple):
    """The random lines and how many collisions a pair needs."""

    similarity: float
    tables: int
    lines_per_table: int
    window: float
    needed: int
    seed: int

    @classmethod
    def plan(cls, similarity: float, largest_group: int, seed: int = 0) -> Lines:
        """Lines that find pairs with a cosine of at least ``similarity`` among ``largest_group`` vectors."""
        distance = max(math.sqrt(2 - 2 * similarity), 1e-3)
        far = INTERVAL / (2 * math.sqrt(math.pi))
        per_table = max(1, math.ceil(math.log(max(largest_group / CELL_ROWS, 1)) / -math.log(far)))
        near = (1 - min(0.9, distance * math.sqrt(2 / math.pi) / INTERVAL)) ** per_table
        tables = math.ceil(math.log(MISSED) / math.log(1 - near))
        # On each line a close pair is within two deviations with a chance of 0.9545.
        n, chance = tables * per_table, math.erf(math.sqrt(2))
        below, needed = 0.0, 0
        while (below := below + _binomial(n, needed, chance)) < MISSED:
            needed += 1
        return cls(similarity, tables, per_table, 2 * distance, needed, seed)

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places on all lines, and the cell (a 64-bit hash) in each table."""
        lines, starts, factors = _draw(self.seed, vectors.shape[1], self.tables * self.lines_per_table)
        places = vectors @ lines
        intervals = np.floor((places + starts) / INTERVAL).astype(np.int64).view(np.uint64)
        hashed = (intervals * factors).reshape(len(vectors), self.tables, self.lines_per_table).sum(axis=2)
        return places, hashed.view(np.int64)


def _unit_vectors(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions of the usable vectors and these, normalised, in double precision."""
    at, units = [], []
    for i, vector in enumerate(column):
        if not vector.is_valid or vector.values.null_count or not len(vector.values):
            continue
        values = vector.values.to_numpy().astype(np.float64)
        largest = np.abs(values).max()
        if np.isfinite(largest) and largest > 0:
            values = values / largest  # so that squares neither overflow nor vanish
            at.append(i)
            units.append(values / np.sqrt(values @ values))
    return np.array(at, dtype=np.int64), units


def _linked(lines: Lines, vectors: np.ndarray, table: int, left: np.ndarray, right: np.ndarray) -> tuple:
    """Positions ``(a, b, first)`` of verified pairs between two sets of rows; ``first``: this is their first cell."""
    places, cells = lines.project(vectors)
    order = right[np.argsort(places[right, table * lines.lines_per_table], kind="stable")]
    on_line = places[order, table * lines.lines_per_table]
    found_a, found_b = [], []
    for row in left:
        # The rows near it on this table's own line, then a count of shared windows over all lines.
        reach = [-2 * lines.window, 2 * lines.window]
        low, high = np.searchsorted(on_line, places[row, table * lines.lines_per_table] + reach)
        near = order[low:high]
        near = near[near > row] if left is right else near
        hits = (np.abs(places[near] - places[row]) <= lines.window).sum(axis=1)
        near = near[hits >= lines.needed]
        near = near[vectors[near] @ vectors[row] >= lines.similarity]
        found_a.append(np.full(len(near), row))
        found_b.append(near)
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    return a, b, (cells[a] == cells[b]).argmax(axis=1) == table


def _compare(lines: Lines, rows: pa.Table) -> pa.RecordBatch:
    """``(id, n_links, root)`` of the linked vectors in each group of ``rows``."""
    ids, table, side = (rows[c].to_numpy() for c in ("id", "cell_table", "side"))
    column = rows["vector"].combine_chunks()
    out: list[tuple[np.ndarray, ...]] = []
    for start, end in group_bounds(rows["group"].to_numpy()):
        sides, every = side[start:end], np.arange(end - start)
        left, right = (every[sides < 0], every[sides > 0]) if sides.any() else (every, every)
        if not len(left) or not len(right):
            continue  # the other block got no rows
        vectors = np.stack(_unit_vectors(column.slice(start, end - start))[1])
        a, b, first = _linked(lines, vectors, int(table[start]), left, right)
        others = ids[start:end][a] != ids[start:end][b]
        a, b, first = a[others], b[others], first[others]
        linked = np.unique(np.concatenate([a, b]))
        n_links = np.bincount(np.concatenate([a[first], b[first]]), minlength=end - start)
        roots = smallest_reachable(ids[start:end], a, b)
        out.append((ids[start:end][linked], n_links[linked], roots[linked]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.array([], np.int64)] * 3
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["id", "n_links", "root"])


def link_vectors(
    spark: SparkSession,
    table: DataFrame,
    similarity: float = 0.98,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Each vector's links to vectors with the same label and a cosine of at least ``similarity``.

    Columns: the id (long), ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links, its own included) and
    ``kept`` (whether that is its own). A vector links with nothing if its label
    or id is null, or if it is null, empty or zero or holds a null or a number that is
    not finite. Rows that repeat an id are reported as one vector: equal ones
    count once, and different ones are each compared with the vectors of other ids.
    """
    folder = run_folder(spark, "vector-links")
    rows = table.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.when(F.col(id_col).isNotNull(), F.col(label_col)).alias("label"),
        F.col(vector_col).alias("vector"),
    )
    largest = rows.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    lines = Lines.plan(similarity, largest)

    @F.arrow_udf("array<bigint>")
    def cells(vectors: pa.Array) -> pa.Array:
        result: list[np.ndarray | None] = [None] * len(vectors)
        at, units = _unit_vectors(vectors)
        sizes = np.array([len(u) for u in units])
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for i, found in zip(at[same], lines.project(np.stack([units[j] for j in same]))[1]):
                result[i] = found
        return pa.array(result, pa.list_(pa.int64()))

    # Equal rows could not be told apart when a full cell is dealt to blocks.
    distinct = rows.where("label is not null").dropDuplicates(["id", "label", "vector"])
    distinct.withColumn("cells", cells("vector")).where("cells is not null").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed").select("*", F.posexplode("cells").alias("cell_table", "cell"))
    in_cell = placed.withColumn("cell", F.xxhash64("label", F.size("vector"), "cell_table", "cell")).drop("cells", "label")
    spread = block_pairs(in_cell, "cell", ["id", "vector"], BLOCK_ROWS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, "group"):
            yield _compare(lines, groups)

    spread.mapInArrow(compare, "id long, n_links long, root long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    edges = links.select(F.col("id").alias("src"), F.col("root").alias("dst")).distinct()
    components = connected_components(spark, edges)
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n"))
    found = counts.join(components, F.col("id") == F.col("vertex")).select(F.col("id").alias("linked"), "n", "component")
    return (
        rows.select("id")
        .distinct()
        .join(found, F.col("id") == F.col("linked"), "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n", F.lit(0)).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
