"""Statistics over component labels ``(vertex, component)``.

Sizes are one aggregation that combines map-side, so a giant component costs
one row per partition in the shuffle. Top-k uses Spark's bounded top-k
(each partition keeps only its best k rows). Ties are broken by the smaller
id so every ranking is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(component, size)``: number of vertices per label."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def largest(sizes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest components, size descending then smaller id."""
    return sizes.orderBy(F.col("size").desc(), F.col("component").asc()).limit(k)


def ranked(top: DataFrame) -> DataFrame:
    """Number the rows of an already bounded ranking 1, 2, ... in size order."""
    # The input is a top-k result of at most k rows, so one window partition is fine.
    order = Window.orderBy(F.col("size").desc(), F.col("component").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "component", "size")


def preview(labels: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` lowest vertex ids with their labels."""
    return labels.orderBy("vertex").limit(n).select("vertex", "component")


def members(labels: DataFrame) -> DataFrame:
    """``(component, members)`` with member ids ascending.

    The output format puts a whole component into one row, so the row for a
    giant component is as large as the component itself.
    """
    return labels.groupBy("component").agg(F.sort_array(F.collect_list("vertex")).alias("members"))


def totals(sizes: DataFrame) -> DataFrame:
    """One row ``(n_components, n_vertices, largest)``; zeros for no components."""
    return sizes.agg(
        F.count(F.lit(1)).alias("n_components"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_vertices"),
        F.coalesce(F.max("size"), F.lit(0)).cast("bigint").alias("largest"),
    )


def size_histogram(sizes: DataFrame) -> DataFrame:
    """``(size, n_components)``: how many components have each size."""
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n_components"))


def titled(sizes: DataFrame, page: DataFrame) -> DataFrame:
    """``(component, size, namespace, title)`` named after the component's smallest page."""
    p = page.select(F.col("page_id"), F.col("page_namespace").alias("namespace"), F.col("page_title").alias("title"))
    return sizes.join(p, F.col("component") == F.col("page_id"), "left").select(
        "component", "size", "namespace", "title"
    )


def with_singletons(labels: DataFrame, vertices: DataFrame) -> DataFrame:
    """Extend labels to every id of ``vertices`` (column ``vertex``); unlabelled ids label themselves."""
    v = vertices.select("vertex").distinct()
    return v.join(labels, "vertex", "full").select(
        "vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component")
    )
