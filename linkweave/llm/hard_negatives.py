"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

The score of two vectors is the inner product of their components as whole
numbers. Every vector is stored with a summary of its segments, the mean and the
deviation of each. The means' products, plus or minus the deviations' products,
bound a score, first with few long segments and then with more short ones. Only
pairs whose bounds reach a place that is still open are scored exactly.

Anchors are searched for in blocks of bounded size, each against all rows, twice:
for the positives, and then for the negatives in the score range that each positive
sets. A task keeps the best rows of each range, whose last score becomes the next
bound, and returns no more than these. No group of rows is gathered, so it does
not matter how many share a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkweave.llm.fixed_point import as_matrix, fixed_point
from linkweave.session import run_folder

SEGMENTS = (4, 16)  # of a vector, from the coarse summary to the fine one
ANCHOR_ROWS = 1 << 14  # anchors searched for at once
TILE_PAIRS = 1 << 20  # pairs of rows and anchors with bounds in memory at once

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def summarise(vectors: np.ndarray) -> np.ndarray:
    """For each number of segments, their means and then their deviations, side by side.

    Both are scaled by the root of a segment's length, so that the inner product of
    two rows of means is that of the vectors with each segment levelled out, and that
    of their deviations is the most that the rest can add or take away.
    """
    columns = []
    for n in SEGMENTS:
        edges = np.unique(np.arange(n) * vectors.shape[1] // n)
        lengths = np.diff([*edges, vectors.shape[1]])
        means = np.add.reduceat(vectors, edges, axis=1) / np.sqrt(lengths)
        squares = np.add.reduceat(vectors.astype(float) ** 2, edges, axis=1)
        # Slightly too large, so that rounding never makes a bound too tight.
        columns += [means, np.sqrt(np.maximum(squares - means**2, 0)) + 1e-6 * np.sqrt(squares)]
    return np.hstack(columns)


class Rows(NamedTuple):
    """Vectors with their ids, labels and summaries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summary: np.ndarray

    def take(self, chosen: np.ndarray | slice) -> Rows:
        return Rows(*(column[chosen] for column in self))

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, width: int, dtype: type) -> Rows:
        summary = np.stack(batch["summary"].to_numpy(zero_copy_only=False))
        labels = batch["label"].to_numpy(zero_copy_only=False)
        return cls(batch["id"].to_numpy(), labels, as_matrix(batch["vector"], width, dtype), summary)


def possible(rows: Rows, anchors: Rows, same_label: bool, low: np.ndarray, high: np.ndarray) -> tuple:
    """Positions of rows and anchors, and which pairs of these may score from ``low`` to ``high`` (one per anchor)."""
    left, right = np.arange(len(rows.ids)), np.arange(len(anchors.ids))
    pairs = ((rows.labels[:, None] == anchors.labels) == same_label) & (rows.ids[:, None] != anchors.ids)
    at = 0
    for n in [*SEGMENTS, 0]:
        kept, met = pairs.any(axis=1), pairs.any(axis=0)
        left, right, pairs = left[kept], right[met], pairs[kept][:, met]
        if n:
            n = min(n, rows.vectors.shape[1])
            means, deviations = slice(at, at + n), slice(at + n, at + 2 * n)
            middle = rows.summary[left, means] @ anchors.summary[right, means].T
            reach = rows.summary[left, deviations] @ anchors.summary[right, deviations].T
            pairs &= (middle + reach >= low[right]) & (middle - reach <= high[right])
            at += 2 * n
    return left, right, pairs


class Search:
    """The best ``k`` rows for each place: a score range from ``low`` to ``high`` of an anchor.

    ``low`` and ``high`` have a row for each anchor and a column for each of its ranges.
    """

    def __init__(self, anchors: Rows, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        self.anchors, self.low, self.high, self.k, self.same_label = anchors, low.copy(), high, k, same_label
        self.best = np.empty((3, 0), np.int64)  # place, score, id
        self.found: list[np.ndarray] = []

    def add(self, rows: Rows) -> None:
        """Look at ``rows`` and keep those that enter a place."""
        left, right, pairs = possible(rows, self.anchors, self.same_label, self.low.min(axis=1), self.high.max(axis=1))
        scores = (rows.vectors[left] @ self.anchors.vectors[right].T).astype(np.int64)
        ranges = self.low.shape[1]
        for i in range(ranges):
            row, anchor = np.nonzero(pairs & (scores >= self.low[right, i]) & (scores <= self.high[right, i]))
            self.found.append(np.stack([right[anchor] * ranges + i, scores[row, anchor], rows.ids[left[row]]]))
        if sum(f.shape[1] for f in self.found) > max(1 << 16, self.best.shape[1]):
            self.settle()

    def settle(self) -> np.ndarray:
        """``(place, score, id)`` of the best rows so far; others must now score as high as the last of a full place."""
        place, score, id_ = found = np.hstack([self.best, *self.found])
        found = found[:, np.lexsort((id_, -score, place))]
        repeated = (found[:, 1:] == found[:, :-1]).all(axis=0)
        found = np.delete(found, np.flatnonzero(repeated), axis=1)
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        last = found[:, rank == self.k - 1]
        self.low.reshape(-1)[last[0]] = last[1]
        self.best, self.found = found[:, rank < self.k], []
        return self.best


def best_rows(stored: DataFrame, anchors: Rows, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """``(place, score, id, rank)`` of the best ``k`` rows of ``stored`` for each range of each anchor."""
    width, dtype = anchors.vectors.shape[1], anchors.vectors.dtype
    tile = max(1, TILE_PAIRS // len(anchors.ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(anchors, low, high, k, same_label)
        for batch in batches:
            if batch.num_rows:
                rows = Rows.of(batch, width, dtype)
                rows = rows.take(np.argsort(rows.labels, kind="stable"))  # so that a tile has few labels
                for start in range(0, batch.num_rows, tile):
                    found.add(rows.take(slice(start, start + tile)))
        yield pa.record_batch(list(found.settle()), ["place", "score", "id"])

    found = stored.mapInArrow(search, "place long, score long, id long").distinct()
    order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def store_summaries(spark: SparkSession, vectors: DataFrame, width: int, path: str) -> DataFrame:
    """``vectors`` with a summary of each, written once."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                summary = summarise(as_matrix(batch["vector"], width))
                ends = np.arange(len(summary) + 1, dtype=np.int32) * summary.shape[1]
                yield batch.append_column("summary", pa.ListArray.from_arrays(ends, summary.ravel()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    vectors.mapInArrow(add, f"{schema}, summary array<double>").write.parquet(path)
    return spark.read.parquet(path)


def anchor_blocks(anchors: DataFrame, width: int, dtype: type) -> Iterator[Rows]:
    """The anchors in blocks of bounded size; equal rows are one anchor."""
    rows = anchors.select("id", "label", "vector").distinct().toLocalIterator()
    while block := list(islice(rows, ANCHOR_ROWS)):
        ids, labels, vectors = zip(*block)
        matrix = as_matrix(pa.array(vectors, pa.list_(pa.int32())), width, dtype)
        yield Rows(np.array(ids), np.array(labels), matrix, summarise(matrix))


def mine_negatives(
    spark: SparkSession,
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    *,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives the rows of other labels that score almost as high.

    Positives are an anchor's first ``positives`` other rows of its label, by score and then
    by smaller id. Negatives are the first ``negatives`` rows of other labels whose score is
    within ``percent`` of the positive's. There are fewer where fewer exist. A component ``x`` counts as
    ``floor(scale * x)``, and a short vector as if it ended in zeros. Rows take no part if
    id, label or vector is null or the vector holds a null or a number that is not finite.
    Equal rows count once, and a row is never matched with another of its own id.
    """
    folder = run_folder(spark, "hard-negatives")
    vectors = table.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).alias("label"),
        is_anchor.alias("anchor"),
        fixed_point(F.col(vector_col), scale).alias("vector"),
    ).dropna(subset=["id", "label", "vector"])
    sizes = F.array_max(F.transform("vector", F.abs))
    width, largest = vectors.agg(F.max(F.size("vector")), F.max(sizes)).first()
    result = spark.createDataFrame([], RESULT)
    if not width:
        return result
    # Doubles hold products exactly up to 2^53 and are multiplied much faster.
    dtype = np.float64 if width * largest**2 < 2**53 else np.int64
    stored = store_summaries(spark, vectors, width, f"{folder}/vectors")
    lowest, highest = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    for anchors in anchor_blocks(stored.where("anchor"), width, dtype):
        every = np.full((len(anchors.ids), 1), lowest), np.full((len(anchors.ids), 1), highest)
        low = np.full((len(anchors.ids), positives), highest)
        high = np.full((len(anchors.ids), positives), lowest)
        places = []
        for row in best_rows(stored, anchors, *every, positives, same_label=True).collect():
            at, i = row["place"], row["rank"] - 1
            low[at, i], high[at, i] = -(-percent[0] * row["score"] // 100), percent[1] * row["score"] // 100
            places.append((at * positives + i, int(anchors.ids[at]), row["id"], row["score"]))
        named = spark.createDataFrame(places, "place long, anchor_id long, positive_id long, positive_score long")
        found = best_rows(stored, anchors, low, high, negatives, same_label=False)
        found = found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        found.join(F.broadcast(named), "place").select(*result.columns).write.mode("append").parquet(f"{folder}/found")
        result = spark.read.parquet(f"{folder}/found")
    return result
