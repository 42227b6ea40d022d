"""Component queries over the wiki mutual-link graph.

Each function takes ``(spark, root)``. Component labelling runs its rounds
when the function is called (a driver loop of Spark jobs); the returned
DataFrame reads the final labels. Intermediate labels go to a fresh folder
under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import components as cc
from linkweave.operators import stats
from linkweave.plans.graph import WikiGraph
from linkweave.plans.links import LINK_CTES

# Components in SQL: every vertex collects the smaller ids it can reach through
# vertices with larger ids than the one collected, and keeps the smallest.
LABEL_CTES = """
edge AS (SELECT page_a AS src, page_b AS dst FROM pair UNION SELECT page_b, page_a FROM pair),
reach(vertex, seen) AS (
  SELECT DISTINCT src, src FROM edge
  UNION
  SELECT e.dst, r.seen FROM reach r JOIN edge e ON e.src = r.vertex WHERE r.seen < e.dst),
label AS (SELECT vertex, min(seen) AS component FROM reach GROUP BY vertex),
sizes AS (SELECT component, count(*) AS size FROM label GROUP BY component)"""

_WITH = "WITH RECURSIVE" + LINK_CTES + "," + LABEL_CTES

CONNECTED_COMPONENTS_SQL = _WITH + "\nSELECT vertex, component FROM label"
COMPONENT_SIZES_SQL = _WITH + "\nSELECT component, size FROM sizes"
TOP_COMPONENTS_SQL = _WITH + "\nSELECT component, size FROM sizes ORDER BY size DESC, component LIMIT 20"
COMPONENT_PREVIEW_SQL = _WITH + "\nSELECT vertex, component FROM label ORDER BY vertex LIMIT 20"
COMPONENT_MEMBERS_SQL = _WITH + """
SELECT component, list(vertex ORDER BY vertex) AS members FROM label GROUP BY component"""
COMPONENT_MEMBER_ROWS_SQL = _WITH + "\nSELECT component, vertex AS member FROM label"
COMPONENT_SUMMARY_SQL = _WITH + """
SELECT count(*) AS n_components, coalesce(sum(size), 0) AS n_vertices, coalesce(max(size), 0) AS largest
FROM sizes"""
COMPONENT_SIZE_HISTOGRAM_SQL = _WITH + "\nSELECT size, count(*) AS n_components FROM sizes GROUP BY size"
COMPONENT_TITLES_SQL = _WITH + """
SELECT s.component, s.size, p.page_namespace AS namespace, p.page_title AS title
FROM sizes s LEFT JOIN page p ON p.page_id = s.component"""
COMPONENTS_WITH_SINGLETONS_SQL = _WITH + """,
article AS (SELECT page_id AS vertex FROM page WHERE page_namespace = 0 UNION SELECT vertex FROM label)
SELECT a.vertex, coalesce(l.component, a.vertex) AS component
FROM article a LEFT JOIN label l ON l.vertex = a.vertex"""
COMPONENT_REPORT_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY size DESC, component) AS INTEGER) AS rank, component, size,
       (SELECT count(*) FROM sizes) AS n_components, (SELECT sum(size) FROM sizes) AS n_vertices
FROM sizes ORDER BY size DESC, component LIMIT 20"""
LINK_GRAPH_COMPONENTS_SQL = "WITH RECURSIVE" + LINK_CTES + """,
edge AS (SELECT src, dst FROM link UNION SELECT dst, src FROM link),
reach(vertex, seen) AS (
  SELECT DISTINCT src, src FROM edge
  UNION
  SELECT e.dst, r.seen FROM reach r JOIN edge e ON e.src = r.vertex WHERE r.seen < e.dst)
SELECT vertex, min(seen) AS component FROM reach GROUP BY vertex"""


def mutual_link_labels(spark: SparkSession, graph: WikiGraph, **options) -> DataFrame:
    """Final component labels of ``graph``'s mutual links."""
    return cc.connected_components(spark, graph.mutual_edges(), **options)


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Each page in a mutual pair labelled with the smallest page id of its component."""
    return mutual_link_labels(spark, WikiGraph.load(spark, root))


def component_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Number of pages in each component."""
    return stats.component_sizes(connected_components(spark, root))


def top_components(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest components, ties broken by smaller id."""
    return stats.largest(component_sizes(spark, root), 20)


def component_preview(spark: SparkSession, root: str) -> DataFrame:
    """The 20 lowest vertex ids with their labels."""
    return stats.preview(connected_components(spark, root), 20)


def component_members(spark: SparkSession, root: str) -> DataFrame:
    """Each component with its member pages ascending."""
    return stats.members(connected_components(spark, root))


def component_member_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each component and member page as one row, so that no component must fit into a row."""
    return connected_components(spark, root).select("component", F.col("vertex").alias("member"))


def component_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of components, labelled vertices and the largest size."""
    return stats.totals(component_sizes(spark, root))


def component_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many components have each size."""
    return stats.size_histogram(component_sizes(spark, root))


def component_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each component named by the title of its smallest-id page, with its size."""
    g = WikiGraph.load(spark, root)
    return stats.titled(stats.component_sizes(mutual_link_labels(spark, g)), g.page)


def components_with_singletons(spark: SparkSession, root: str) -> DataFrame:
    """Labels extended to every article page; pages without mutual links label themselves."""
    g = WikiGraph.load(spark, root)
    articles = g.page.where(F.col("page_namespace") == 0).select(F.col("page_id").alias("vertex"))
    return stats.with_singletons(mutual_link_labels(spark, g), articles)


def link_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Weakly connected components of all resolved links, direction ignored."""
    g = WikiGraph.load(spark, root)
    return cc.connected_components(spark, g.resolved)


def component_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per component: greatest hop distance from its smallest page, and its size."""
    g = WikiGraph.load(spark, root)
    run = cc.label_components(spark, g.mutual_edges(), shortcut_labels=False)
    return cc.component_depths(run)


def component_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest components ranked, each row with the overall totals."""
    sizes = stats.component_sizes(connected_components(spark, root))
    return report_rows(sizes)


def report_rows(sizes: DataFrame, k: int = 20) -> DataFrame:
    """Top-``k`` ranking with ``n_components`` and ``n_vertices`` on every row."""
    total = stats.totals(sizes).first()
    return stats.ranked(stats.largest(sizes, k)).select(
        "rank",
        "component",
        "size",
        F.lit(total["n_components"]).cast("bigint").alias("n_components"),
        F.lit(total["n_vertices"]).cast("bigint").alias("n_vertices"),
    )

