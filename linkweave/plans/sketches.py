"""Approximate statistics of the link graph.

Distinct counts use HyperLogLog sketches (``approx_count_distinct``), which
merge map-side, so repeated rows cannot raise them and no exact distinct is
shuffled. Quantiles use Spark's bounded-error percentile sketch. Sampling is
Bernoulli with a fixed seed, so a rerun over the same input repeats the
estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import links
from linkweave.plans.graph import WikiGraph
from linkweave.sources.workspace import Workspace

# Relative standard error of the distinct-count sketches: 1%, well inside a 5% budget.
DISTINCT_RSD = 0.01
QUANTILES = (0.5, 0.9, 0.99)
# Rank error of the quantile sketch is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240917


def approx_distinct_targets(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct pages receiving at least one resolved link."""
    bag = WikiGraph.load(spark, root).link_bag
    return bag.agg(F.approx_count_distinct("dst", DISTINCT_RSD).cast("double").alias("n_targets"))


def _in_degree(g: WikiGraph) -> DataFrame:
    return g.resolved.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("n_in"))


def approx_in_degree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of page in-degree."""
    deg = _in_degree(WikiGraph.load(spark, root))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    one = deg.agg(F.percentile_approx("n_in", qs, QUANTILE_ACCURACY).alias("v"))
    return one.select(F.posexplode("v").alias("i", "n_in")).select(
        F.element_at(qs, F.col("i") + 1).cast("double").alias("q"), F.col("n_in").cast("bigint")
    )


def approx_top_linked_pages(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Pages receiving at least ``share`` of all resolved links, with their counts.

    Counts come from a map-side combined aggregation over distinct links, so
    they are exact (within any estimate's tolerance); they are stored once and
    read again for their total.
    """
    deg = Workspace.fresh(spark, "in-degree").materialize(_in_degree(WikiGraph.load(spark, root)), "counts")
    total = deg.agg(F.coalesce(F.sum("n_in"), F.lit(0)).alias("t")).first()["t"]
    return deg.where(F.col("n_in") >= F.lit(share * total)).select(
        "page_id", F.col("n_in").cast("double").alias("n_in_estimate")
    )


def sampled_reciprocity(
    spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Reciprocity estimated from a sample of resolved links: those whose ends hash low enough with ``seed``.

    The same links are chosen in every run, however rows are dealt to tasks.
    """
    g = WikiGraph.load(spark, root)
    place = F.pmod(F.xxhash64("src", "dst", F.lit(seed)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    sample = links.links_with_return(g.link_bag).where(place < fraction)
    return sample.agg(
        F.count(F.lit(1)).alias("n_sampled"), F.avg(F.col("returned").cast("double")).alias("reciprocity")
    )


def approx_distinct_linkers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct linking pages per target namespace, from raw links."""
    g = WikiGraph.load(spark, root)
    rows = g.tables.pagelinks.select("pl_from", "pl_target_id").where(F.col("pl_from").isNotNull()).join(
        g.targets.select("lt_id", "page_namespace"), F.col("pl_target_id") == F.col("lt_id")
    )
    return rows.groupBy(F.col("page_namespace").alias("target_namespace")).agg(
        F.approx_count_distinct("pl_from", DISTINCT_RSD).cast("double").alias("n_linkers")
    )
