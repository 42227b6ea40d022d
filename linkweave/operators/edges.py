"""Generic edge-list helpers, independent of the wiki schema.

Edges are ``(src, dst)`` rows selected by column name; rows with a null end
are dropped. Undirected graphs are handled by listing each edge in both
orientations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst)`` as bigint, by name, without rows that have a null end."""
    return edges.select(
        F.col(src).cast("bigint").alias("src"), F.col(dst).cast("bigint").alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def reverse(edges: DataFrame) -> DataFrame:
    """Swap the ends of each edge."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def pairs_to_edges(pairs: DataFrame, a: str = "page_a", b: str = "page_b") -> DataFrame:
    """Turn a pair table into a generic ``(src, dst)`` edge list."""
    return pairs.select(F.col(a).alias("src"), F.col(b).alias("dst"))


def both_ways(edges: DataFrame) -> DataFrame:
    """Each ``(src, dst)`` row in both orientations; a self-loop twice."""
    # One scan emits both orientations; a union of two projections would scan twice.
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src"), F.col("dst")),
                F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
            )
        ).alias("e")
    ).select("e.src", "e.dst")


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` closed under swapping the ends; self-loops appear once."""
    return both_ways(clean_edges(edges)).distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """Distinct directed neighbour pairs of the undirected graph, without self-loops."""
    e = clean_edges(edges)
    return both_ways(e.where(F.col("src") != F.col("dst"))).distinct()


def vertex_set(edges: DataFrame) -> DataFrame:
    """Distinct ids occurring at either end of an edge (self-loops included)."""
    e = clean_edges(edges)
    return e.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
