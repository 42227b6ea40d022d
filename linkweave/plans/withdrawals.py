"""Taking links back out of a stored graph without computing it again.

Stored are the number of ``pagelinks`` rows behind each resolved link, the mutual
pairs, a spanning forest of them and the component labels. Rows that are withdrawn
lower the counts; a link without rows is lost, and with it its mutual pair. Labels can
only change where the forest lost an edge. There the rest of the forest falls into
parts, and the remaining pairs between two parts join them again where they can.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave import schemas
from linkweave.operators import links
from linkweave.operators.components import connected_components
from linkweave.operators.edges import pairs_to_edges
from linkweave.operators.forest import strongest_forest
from linkweave.plans.graph import WikiGraph
from linkweave.plans.updates import ALL_LINK_CTES
from linkweave.sources.releases import Releases
from linkweave.sources.tables import load_wiki, read_table
from linkweave.sources.workspace import Workspace

FAULTY_SINCE = datetime.datetime(2026, 3, 8)

LINKS_WITHDRAWN_JOB_SQL = ALL_LINK_CTES.replace(
    "FROM pagelinks_added", f"FROM pagelinks_added WHERE added_at IS NULL OR added_at < TIMESTAMP '{FAULTY_SINCE}'"
) + "\nSELECT vertex, component FROM label"


def _counted(graph: WikiGraph, pagelinks: DataFrame) -> DataFrame:
    """``(src, dst, n)``: the number of rows behind each resolved link."""
    bag = links.resolved_link_bag(pagelinks, graph.targets, graph.hop, graph.namespace)
    return bag.groupBy("src", "dst").agg(F.count("*").alias("n"))


def _forest(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """A spanning forest of ``(src, dst)`` edges, with ``src < dst``."""
    return strongest_forest(spark, edges.select("src", "dst", F.lit(0).cast("bigint").alias("strength"))).select("src", "dst")


def store_counted_graph(graph: WikiGraph, store: Releases) -> None:
    """Publish what ``withdraw_links`` needs for the links of ``graph``."""
    spark, ws = store.spark, Workspace.fresh(store.spark, "counted-links")
    found = ws.materialize(_counted(graph, graph.tables.pagelinks), "links")
    pairs = ws.materialize(pairs_to_edges(links.mutual_pairs(found)), "pairs")
    forest = _forest(spark, pairs)
    store.publish({"links": found, "pairs": pairs, "forest": forest, "components": connected_components(spark, forest)})


def withdraw_links(graph: WikiGraph, withdrawn: DataFrame, store: Releases) -> DataFrame:
    """Publish the stored graph without the ``pagelinks`` rows ``withdrawn``; returns the labels.

    The rows must be part of the stored graph, and each can be withdrawn once. A job
    that stops on the way changes nothing and can be repeated.
    """
    spark, ws = store.spark, Workspace.fresh(store.spark, "withdrawn-links")
    ends = ["src", "dst"]
    # Counts are kept as rows that add up, so the stored ones are not written again.
    taken = ws.materialize(_counted(graph, withdrawn).withColumn("n", -F.col("n")), "taken")
    counts = store.read("links").join(taken, ends, "left_semi").unionByName(taken)
    gone = counts.groupBy(*ends).agg(F.sum("n").alias("n")).where("n <= 0")
    lost = gone.select(F.least(*ends).alias("src"), F.greatest(*ends).alias("dst")).distinct()
    pairs, forest, labels = store.read("pairs"), store.read("forest"), store.read("components")
    lost = ws.materialize(pairs.join(lost, ends, "left_semi"), "lost")
    pairs = pairs.join(lost, ends, "left_anti")

    broken = forest.join(lost, ends, "left_semi").select(F.col("src").alias("vertex"))
    affected = ws.materialize(labels.join(broken, "vertex").select("component").distinct(), "affected")
    members = labels.join(affected, "component", "left_semi").select(F.col("vertex").alias("src"))
    rest = ws.materialize(forest.join(members, "src", "left_semi").join(lost, ends, "left_anti"), "rest")
    parts = connected_components(spark, rest)
    between = pairs.join(members, "src", "left_semi")
    for end in ends:
        part = parts.select(F.col("vertex").alias(end), F.col("component").alias(f"{end}_part"))
        between = between.join(part, end, "left").withColumn(f"{end}_part", F.coalesce(f"{end}_part", end))
    between = between.where("src_part != dst_part").groupBy(
        F.least("src_part", "dst_part").alias("a"), F.greatest("src_part", "dst_part").alias("b")
    )
    between = ws.materialize(between.agg(F.min(F.struct("src", "dst")).alias("pair")), "between")
    joining = _forest(spark, between.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    joining = between.join(joining, (F.col("a") == F.col("src")) & (F.col("b") == F.col("dst")), "left_semi").select("pair.*")
    mended = ws.materialize(rest.unionByName(joining), "mended")
    store.publish(
        {
            "pairs": pairs,
            "forest": forest.join(members, "src", "left_anti").unionByName(mended),
            # A page whose last pair is gone is in no edge of the forest and has no label any more.
            "components": labels.join(affected, "component", "left_anti")
            .select("vertex", "component")
            .unionByName(connected_components(spark, mended)),
        },
        added={"links": taken},
    )
    return store.read("components")


def links_withdrawn_job(spark: SparkSession, root: str, since: datetime.datetime = FAULTY_SINCE) -> DataFrame:
    """Labels of the stored graph after the links made at or after ``since`` are taken out again."""
    tables, added = load_wiki(spark, root), read_table(spark, root, "pagelinks_added")
    both = tables.pagelinks.unionByName(schemas.conform("pagelinks", added))
    tables = type(tables)(tables.page, tables.linktarget, tables.redirect, both)
    graph, store = WikiGraph(tables), Releases.fresh(spark, "withdrawal")
    store_counted_graph(graph, store)
    faulty = added.where(F.col("added_at").cast("timestamp_ntz") >= F.lit(since.isoformat(" ")).cast("timestamp_ntz"))
    return withdraw_links(graph, schemas.conform("pagelinks", faulty), store)
