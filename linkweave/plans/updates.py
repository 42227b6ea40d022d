"""Jobs that bring stored results up to date with newly added links.

New rows have the columns of ``pagelinks`` and come from the table
``pagelinks_added``. Adding rows again changes nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave import schemas
from linkweave.operators import components as cc
from linkweave.operators import links
from linkweave.operators.edges import pairs_to_edges, reverse
from linkweave.plans.components import CONNECTED_COMPONENTS_SQL, LABEL_CTES
from linkweave.plans.graph import WikiGraph
from linkweave.plans.links import LINK_CTES, MUTUAL_LINKS_SQL
from linkweave.sources.releases import Releases
from linkweave.sources.tables import load_wiki, read_table
from linkweave.sources.workspace import Workspace

PAGELINKS_MERGE_JOB_SQL = """
WITH every AS (
  SELECT pl_from, pl_target_id, false AS added FROM pagelinks
  UNION ALL SELECT pl_from, pl_target_id, true FROM pagelinks_added),
merged AS (
  SELECT pl_from, pl_target_id, bool_and(added) AS is_new FROM every
  WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL GROUP BY 1, 2)
SELECT m.pl_from, p.page_namespace AS pl_from_namespace, m.pl_target_id, m.is_new
FROM merged m LEFT JOIN page p ON p.page_id = m.pl_from"""
# The links and labels of the old and the new rows together.
ALL_LINK_CTES = """WITH RECURSIVE
all_links AS (SELECT pl_from, pl_target_id FROM pagelinks UNION ALL SELECT pl_from, pl_target_id FROM pagelinks_added),
""" + LINK_CTES.replace("FROM pagelinks", "FROM all_links") + "," + LABEL_CTES
COMPONENTS_INCREMENTAL_SQL = ALL_LINK_CTES + "\nSELECT vertex, component FROM label"
RELEASE_JOB_SQL = f"""
WITH old_pair AS ({MUTUAL_LINKS_SQL}), new_pair AS ({ALL_LINK_CTES} SELECT page_a, page_b FROM pair),
old_label AS ({CONNECTED_COMPONENTS_SQL}), new_label AS ({COMPONENTS_INCREMENTAL_SQL})
SELECT 'mutual_links' AS dataset, (SELECT count(*) FROM new_pair) AS n_rows,
       (SELECT count(*) FROM (FROM new_pair EXCEPT FROM old_pair)) AS n_new,
       (SELECT count(*) FROM (FROM old_pair EXCEPT FROM new_pair)) AS n_gone
UNION ALL SELECT 'components', (SELECT count(*) FROM new_label),
       (SELECT count(*) FROM (FROM new_label EXCEPT FROM old_label)),
       (SELECT count(*) FROM (FROM old_label EXCEPT FROM new_label))"""


def added_links(spark: SparkSession, root: str) -> DataFrame:
    """The newly arrived rows under ``root``, with the columns of ``pagelinks``."""
    return schemas.conform("pagelinks", read_table(spark, root, "pagelinks_added"))


def merge_pagelinks(pagelinks: DataFrame, added: DataFrame, page: DataFrame, ws: Workspace) -> DataFrame:
    """Store each link once as ``pagelinks``, with its page's namespace and whether it is new.

    Rows without a source or target are stored as ``pagelinks_incomplete``.
    """
    ends = ["pl_from", "pl_target_id"]
    every = pagelinks.select(*ends, F.lit(False).alias("is_new")).union(added.select(*ends, F.lit(True)))
    complete = F.col("pl_from").isNotNull() & F.col("pl_target_id").isNotNull()
    ws.write(every.where(~complete), "pagelinks_incomplete")
    merged = every.where(complete).groupBy(*ends).agg(F.bool_and("is_new").alias("is_new"))
    namespaces = page.select(F.col("page_id").alias("pl_from"), F.col("page_namespace").cast("bigint").alias("pl_from_namespace"))
    return ws.materialize(
        merged.join(namespaces, "pl_from", "left").select("pl_from", "pl_from_namespace", "pl_target_id", "is_new"), "pagelinks"
    )


def store_graph(graph: WikiGraph, store: Releases) -> None:
    """Publish the resolved links and the component labels that later updates start from."""
    spark = store.spark
    found = Workspace.fresh(spark, "links").materialize(graph.resolved, "links")
    store.publish({"links": found, "components": cc.connected_components(spark, pairs_to_edges(links.mutual_pairs(found)))})


def add_links(graph: WikiGraph, added: DataFrame, store: Releases) -> DataFrame:
    """Publish links and labels updated with the rows ``added``; returns the labels.

    Of the old links only those that return a new one are used. Links and labels change
    in one step, so an update that stops on the way can be repeated.
    """
    bag = links.resolved_link_bag(added, graph.targets, graph.hop, graph.namespace)
    new = Workspace.fresh(store.spark, "links-added").materialize(links.distinct_links(bag), "links")
    stored = store.read("links")
    returning = stored.join(reverse(new), ["src", "dst"], "left_semi")
    pairs = links.mutual_pairs(new.unionByName(returning))
    labels = store.read("components")
    changes = cc.merge_edges(store.spark, labels, pairs_to_edges(pairs))
    updated = labels.unionByName(changes).groupBy("vertex").agg(F.min("component").alias("component"))
    store.publish({"components": updated}, added={"links": new.join(stored, ["src", "dst"], "left_anti")})
    return store.read("components")


def growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """The components of ``after`` that no component of ``before`` equals, and what they are made of."""
    earlier = before.withColumnRenamed("component", "earlier")
    return (
        after.join(earlier, "vertex", "left")
        .groupBy("component")
        .agg(
            F.countDistinct("earlier").alias("n_joined"),
            F.count_if(F.col("earlier").isNull()).alias("n_new_pages"),
            F.count("*").alias("size"),
        )
        .where((F.col("n_joined") != 1) | (F.col("n_new_pages") > 0))
    )


def pagelinks_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """The link table with the newly arrived links merged in."""
    tables = load_wiki(spark, root)
    return merge_pagelinks(tables.pagelinks, added_links(spark, root), tables.page, Workspace.fresh(spark, "merge"))


def components_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Component labels of the stored graph, updated with the newly arrived links."""
    graph, store = WikiGraph.load(spark, root), Releases.fresh(spark, "update")
    store_graph(graph, store)
    return add_links(graph, added_links(spark, root), store)


def component_growth(spark: SparkSession, root: str) -> DataFrame:
    """Components that the newly arrived links created, enlarged or joined."""
    graph, store = WikiGraph.load(spark, root), Releases.fresh(spark, "growth")
    store_graph(graph, store)
    before = store.read("components")
    return growth(before, add_links(graph, added_links(spark, root), store))


def release_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish mutual links and components before and after the new links; report what changed."""
    tables, store = load_wiki(spark, root), Releases.fresh(spark, "release")
    both = tables.pagelinks.unionByName(added_links(spark, root))
    for pagelinks in (tables.pagelinks, both):
        pairs = WikiGraph(replace(tables, pagelinks=pagelinks)).mutual
        pairs = Workspace.fresh(spark, "mutual-links").materialize(pairs, "mutual_links")
        store.publish({"mutual_links": pairs, "components": cc.connected_components(spark, pairs_to_edges(pairs))})
    rows = [(name, *store.changes(name, store.current - 1, store.current)) for name in ("mutual_links", "components")]
    return spark.createDataFrame(rows, "dataset string, n_rows bigint, n_new bigint, n_gone bigint")
