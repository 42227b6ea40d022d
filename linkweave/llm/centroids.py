"""Clustering embeddings around centroids, with the same result on any cluster.

Components are turned into whole numbers once and stored. Distances and means
are then exact, so neither the number of tasks nor their order changes a label.

In each round a task looks at one dimension at a time: it tabulates the squared
difference of every value that occurs there to every centroid, and the distances
of its vectors are sums of entries looked up in these tables. It returns one sum
for each centroid and dimension, whatever the number of its vectors; the new
centroids are all that passes through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm.fixed_point import as_matrix, fixed_point
from linkweave.session import run_folder


class Clustering(NamedTuple):
    """``(id, cluster, distance)`` of every vector, and the centroids by number."""

    assigned: DataFrame
    centroids: np.ndarray


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The squared distance of each vector to each centroid, from one table per dimension."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, places in zip(vectors.T, centroids.T):
        codes, values = pd.factorize(column)
        total += ((values[:, None] - places) ** 2)[codes]
    return total


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = as_matrix(batch["vector"], centroids.shape[1])
            nearest = squared_distances(rows, centroids).argmin(axis=1)
            np.add.at(total, nearest, rows)
            members += np.bincount(nearest, minlength=len(centroids))
        cluster, dimension = np.indices(total.shape)
        columns = [cluster.ravel(), dimension.ravel(), total.ravel(), members.repeat(total.shape[1])]
        yield pa.record_batch(columns, ["cluster", "dimension", "total", "n"])

    partial = vectors.select("vector").mapInArrow(sums, "cluster long, dimension long, total long, n long")
    moved = centroids.copy()
    for row in partial.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if row["n"]:
            moved[row["cluster"], row["dimension"]] = row["total"] // row["n"]
    return moved


def cluster_vectors(
    spark: SparkSession,
    table: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    *,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clustering:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    A component ``x`` counts as ``floor(scale * x)``, and distances are squared. The
    first centroids are the vectors whose id and ``seed`` have the smallest hashes;
    ties go to the smaller vector. A vector as near to several centroids belongs to
    the one with the smallest number. Vectors that are null, do not have exactly
    ``dimensions`` components or hold a null or a number that is not finite are left
    out. Repeated rows count as often as they occur. Fewer vectors than ``clusters``
    give as many centroids as there are vectors; an empty table gives none.
    """
    folder = run_folder(spark, "centroids")
    usable = table.where(F.size(vector_col) == dimensions)
    whole = usable.select(F.col(id_col).alias("id"), fixed_point(F.col(vector_col), scale).alias("vector"))
    whole.where("vector is not null").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if first else 0):
        moved = next_centroids(vectors, centroids)
        if np.array_equal(moved, centroids):
            break  # further rounds would change nothing
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = squared_distances(as_matrix(batch["vector"], dimensions), centroids)
                columns = [batch["id"], found.argmin(axis=1).astype(np.int32), found.min(axis=1)]
                yield pa.record_batch(columns, ["id", "cluster", "distance"])

    schema = f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long"
    vectors.mapInArrow(assign, schema).write.parquet(f"{folder}/assigned")
    return Clustering(spark.read.parquet(f"{folder}/assigned").withColumnRenamed("id", id_col), centroids)
