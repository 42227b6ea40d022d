"""Batch jobs: the stages of the link-graph job and their (spark, root) queries.

A job reads its inputs, writes named datasets into a workspace (replacing
earlier copies) and continues from what it wrote, so a later stage never
recomputes an earlier one and a restarted stage starts from stored data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import components as cc
from linkweave.operators import links, stats
from linkweave.operators.edges import pairs_to_edges
from linkweave.plans.components import LABEL_CTES, report_rows
from linkweave.plans.graph import WikiGraph
from linkweave.plans.links import LINK_CTES, PAGE_LINKS_SQL, REDIRECT_MAP_SQL
from linkweave.session import small_tasks
from linkweave.sources import schemas_io
from linkweave.sources.tables import load_edges, load_wiki, store_by_key
from linkweave.sources.workspace import Workspace

log = logging.getLogger(__name__)

CHECKPOINT_EVERY = 3
MAX_ROUNDS = 1000

PARQUET_ROUNDTRIP_SQL = """
SELECT page_id, page_title, page_namespace, page_content_model, page_is_redirect FROM page"""
BACKLINKS_JOB_SQL = f"""
WITH named AS (SELECT DISTINCT src, dst FROM ({PAGE_LINKS_SQL}) WHERE src IS NOT NULL), aliases AS ({REDIRECT_MAP_SQL})
SELECT dst AS page_id, src AS from_id, dst AS linked_id FROM named
UNION SELECT a.page_id, n.src, n.dst FROM named n JOIN aliases a ON a.alias_id = n.dst"""
JSON_LINES_ROUNDTRIP_SQL = "SELECT lt_id, lt_title, lt_namespace FROM linktarget"
ARTICLE_PROFILE_JOB_SQL = "WITH RECURSIVE" + LINK_CTES + "," + LABEL_CTES + """
SELECT p.page_id, p.page_title,
       (SELECT count(*) FROM link WHERE dst = p.page_id) AS n_in, (SELECT count(*) FROM link WHERE src = p.page_id) AS n_out,
       (SELECT count(*) FROM edge WHERE src = p.page_id) AS n_mutual,
       (SELECT count(DISTINCT alias_id) FROM hop WHERE page_id = p.page_id) AS n_aliases,
       l.component, s.size AS component_size
FROM page p LEFT JOIN label l ON l.vertex = p.page_id LEFT JOIN sizes s ON s.component = l.component
WHERE p.page_namespace = 0 AND p.page_id NOT IN (SELECT rd_from FROM redirect WHERE rd_from IS NOT NULL)"""


def run_mutual_links(spark: SparkSession, root: str, ws: Workspace) -> DataFrame:
    """Compute mutual links from the tables under ``root``, store them, return the stored copy."""
    graph = WikiGraph(load_wiki(spark, root))
    ws.write(graph.mutual, "mutual_links")
    return ws.read("mutual_links")


def run_components(
    spark: SparkSession,
    edges: DataFrame,
    ws: Workspace,
    name: str = "components",
    resume: bool = False,
    max_rounds: int | None = None,
    shortcut_labels: bool = True,
) -> DataFrame:
    """Label ``edges`` with checkpoints under ``<workspace>/checkpoint``; store and return the labels."""
    run = cc.label_components(
        spark,
        edges,
        max_rounds=max_rounds,
        shortcut_labels=shortcut_labels,
        checkpoint_every=CHECKPOINT_EVERY,
        checkpoint_dir=ws.path("checkpoint"),
        resume=resume,
    )
    ws.write(run.labels, name)
    return ws.read(name)


def run_link_graph(spark: SparkSession, root: str, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """The whole job: mutual links, components, and the size report.

    Returns ``(labels, report)``, both read from the stored datasets
    ``wikipedia_components`` and ``component_report``.
    """
    mutual = run_mutual_links(spark, root, ws)
    # Every round is a checkpoint; a job started again continues after the last one for the same links.
    labels = cc.connected_components(spark, pairs_to_edges(mutual), checkpoint_dir=ws.path("checkpoint"), resume=True)
    labels = ws.materialize(labels, "wikipedia_components")
    report = report_rows(stats.component_sizes(labels))
    ws.write(report, "component_report")
    report = ws.read("component_report")
    rows = report.collect()
    if rows:
        log.info(
            "components: %d, vertices: %d; largest: %s",
            rows[0]["n_components"],
            rows[0]["n_vertices"],
            ", ".join(f"{r['component']}({r['size']})" for r in rows),
        )
    else:
        log.info("components: 0, vertices: 0")
    return labels, report


def run_article_profile(graph: WikiGraph, ws: Workspace) -> DataFrame:
    """Store one row per article that is no redirect, with its link counts, aliases and component.

    Counts are 0 where nothing links; the component is null without a mutual link.
    """
    found = ws.materialize(links.links_with_return(graph.link_bag), "links")
    mutual = F.count_if("returned").alias("n_mutual")
    outgoing = found.groupBy(F.col("src").alias("page_id")).agg(F.count("*").alias("n_out"), mutual)
    incoming = found.groupBy(F.col("dst").alias("page_id")).agg(F.count("*").alias("n_in"))
    aliases = graph.hop.groupBy("page_id").agg(F.countDistinct("alias_id").alias("n_aliases"))
    labels = cc.connected_components(ws.spark, found.where("returned")).withColumnRenamed("vertex", "page_id")
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    redirecting = graph.tables.redirect.select(F.col("rd_from").alias("page_id"))
    profile = graph.page.where("page_namespace = 0").select("page_id", "page_title").join(redirecting, "page_id", "left_anti")
    for part in (incoming, outgoing, aliases, labels.join(sizes, "component")):
        profile = profile.join(part, "page_id", "left")
    counts = ("n_in", "n_out", "n_mutual", "n_aliases")
    return ws.materialize(
        profile.select(
            "page_id", "page_title", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "component", "component_size"
        ),
        "article_profile",
    )


def article_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Everything the link graph says about each article, as one stored table."""
    return run_article_profile(WikiGraph.load(spark, root), Workspace.fresh(spark, "article-profile"))


def store_backlinks(graph: WikiGraph, ws: Workspace, table: str = "backlinks") -> DataFrame:
    """Store ``(page_id, from_id, linked_id)``: each page with the pages that link to it, also by way of a redirect.

    ``linked_id`` is the page that the link names: the page itself, or a redirect to it.
    """
    named = graph.targets.where(F.col("page_namespace") == graph.namespace).select("lt_id", F.col("page_id").alias("linked_id"))
    redirected = named.join(graph.hop, F.col("linked_id") == F.col("alias_id")).select("lt_id", "page_id", "linked_id")
    counted = named.select("lt_id", F.col("linked_id").alias("page_id"), "linked_id").union(redirected)
    links_from = graph.tables.pagelinks.select("pl_target_id", F.col("pl_from").alias("from_id")).where("from_id IS NOT NULL")
    found = links_from.join(counted, F.col("pl_target_id") == F.col("lt_id")).select("page_id", "from_id", "linked_id")
    with small_tasks(ws.spark, graph.tables.pagelinks.count()) as n_tasks:
        return store_by_key(found.distinct(), table, ws.path(table), "page_id", "from_id", n_tasks)


def backlinks_job(spark: SparkSession, root: str) -> DataFrame:
    """What links to each page, stored so that one page's rows are read without the rest."""
    return store_backlinks(WikiGraph.load(spark, root), Workspace.fresh(spark, "backlinks"))


def mutual_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage one: mutual links written to a fresh workspace and read back."""
    return run_mutual_links(spark, root, Workspace.fresh(spark, "mutual-links-job"))


def components_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage two on the ``link_edges`` list: checkpointed labels written and read back."""
    ws = Workspace.fresh(spark, "components-job")
    # Under the plain rule a run that reaches the limit has the labels of exactly that round.
    return run_components(spark, load_edges(spark, root), ws, max_rounds=MAX_ROUNDS, shortcut_labels=False)


def link_graph_job(spark: SparkSession, root: str) -> DataFrame:
    """The end-to-end job; returns the stored component labels."""
    labels, _ = run_link_graph(spark, root, Workspace.fresh(spark, "link-graph-job"))
    return labels


def parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The page table written as a named Parquet dataset and read back."""
    return schemas_io.roundtrip(spark, root, "page", "parquet")


def json_lines_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The linktarget table written as a named JSON Lines dataset and read back."""
    return schemas_io.roundtrip(spark, root, "linktarget", "json")
