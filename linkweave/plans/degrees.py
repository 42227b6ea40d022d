"""Degree, reciprocity and coverage reports over the resolved link graph.

Counting is skew-safe: per-page counts run over already distinct links and
combine map-side, so a page that a tenth of all pages link to costs one row
per partition in the shuffle, not a tenth of the links in one task. Anti-joins
against link ends use the distinct ends, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import links
from linkweave.plans.graph import WikiGraph
from linkweave.plans.links import LINK_CTES

IN_DEGREE_SQL = "WITH" + LINK_CTES + "\nSELECT dst AS page_id, count(*) AS n_in FROM link GROUP BY dst"
OUT_DEGREE_SQL = "WITH" + LINK_CTES + "\nSELECT src AS page_id, count(*) AS n_out FROM link GROUP BY src"
MOST_LINKED_PAGES_SQL = "WITH" + LINK_CTES + """
SELECT d.page_id, p.page_title, d.n_in
FROM (SELECT dst AS page_id, count(*) AS n_in FROM link GROUP BY dst) d
LEFT JOIN page p ON p.page_id = d.page_id
ORDER BY d.n_in DESC, d.page_id LIMIT 20"""
_MUTUAL_DEGREE = """,
mdeg AS (SELECT page_id, count(*) AS degree FROM
  (SELECT page_a AS page_id FROM pair UNION ALL SELECT page_b FROM pair) GROUP BY page_id)"""
DEGREE_DISTRIBUTION_SQL = "WITH" + LINK_CTES + _MUTUAL_DEGREE + """
SELECT degree, count(*) AS n_pages FROM mdeg GROUP BY degree"""
HUB_PAGES_SQL = "WITH" + LINK_CTES + _MUTUAL_DEGREE + """
SELECT page_id, degree FROM mdeg ORDER BY degree DESC, page_id LIMIT 20"""
PAGE_RECIPROCITY_SQL = "WITH" + LINK_CTES + _MUTUAL_DEGREE + """,
odeg AS (SELECT src AS page_id, count(*) AS n_out FROM link GROUP BY src)
SELECT o.page_id, o.n_out, coalesce(m.degree, 0) AS n_mutual,
       CAST(coalesce(m.degree, 0) AS DOUBLE) / o.n_out AS reciprocity
FROM odeg o LEFT JOIN mdeg m ON m.page_id = o.page_id"""
RECIPROCITY_SUMMARY_SQL = "WITH" + LINK_CTES + """
SELECT (SELECT count(*) FROM raw_link) AS n_page_links, (SELECT count(*) FROM link) AS n_resolved,
       (SELECT count(*) FROM pair) AS n_pairs,
       CASE WHEN (SELECT count(*) FROM link) = 0 THEN NULL
            ELSE 2.0 * (SELECT count(*) FROM pair) / (SELECT count(*) FROM link) END AS reciprocity"""
LINKS_BY_NAMESPACE_SQL = "WITH" + LINK_CTES + """
SELECT pl.pl_from_namespace AS from_namespace, t.page_namespace AS target_namespace, count(*) AS n_rows
FROM pagelinks pl JOIN target t ON pl.pl_target_id = t.lt_id GROUP BY 1, 2"""
SELF_LINKS_SQL = "WITH" + LINK_CTES + """
SELECT coalesce(s.page_id, r.src) AS page_id, count(*) AS n_rows
FROM raw_link r LEFT JOIN hop s ON s.alias_id = r.src LEFT JOIN hop d ON d.alias_id = r.dst
WHERE r.src IS NOT NULL AND coalesce(s.page_id, r.src) = coalesce(d.page_id, r.dst)
GROUP BY 1"""
REDIRECT_LINK_USAGE_SQL = "WITH" + LINK_CTES + """
SELECT h.page_id, count(*) AS n_links, count(DISTINCT h.alias_id) AS n_aliases
FROM raw_link r JOIN hop h ON h.alias_id = r.dst GROUP BY h.page_id"""
ORPHAN_PAGES_SQL = "WITH" + LINK_CTES + """
SELECT page_id, page_title FROM page
WHERE page_namespace = 0
  AND page_id NOT IN (SELECT rd_from FROM redirect WHERE rd_from IS NOT NULL)
  AND page_id NOT IN (SELECT dst FROM link)"""
DEAD_END_PAGES_SQL = "WITH" + LINK_CTES + """
SELECT page_id, page_title FROM page
WHERE page_namespace = 0
  AND page_id NOT IN (SELECT rd_from FROM redirect WHERE rd_from IS NOT NULL)
  AND page_id NOT IN (SELECT src FROM link)"""


def _in_degree(g: WikiGraph) -> DataFrame:
    return g.resolved.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("n_in"))


def _out_degree(g: WikiGraph) -> DataFrame:
    return g.resolved.groupBy(F.col("src").alias("page_id")).agg(F.count(F.lit(1)).alias("n_out"))


def _mutual_degree(g: WikiGraph) -> DataFrame:
    ends = g.mutual.select(F.explode(F.array("page_a", "page_b")).alias("page_id"))
    return ends.groupBy("page_id").agg(F.count(F.lit(1)).alias("degree"))


def in_degree(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages linking to each page after redirect resolution."""
    return _in_degree(WikiGraph.load(spark, root))


def out_degree(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages each page links to after redirect resolution."""
    return _out_degree(WikiGraph.load(spark, root))


def most_linked_pages(spark: SparkSession, root: str) -> DataFrame:
    """The 20 pages with the most distinct incoming links, with their titles."""
    g = WikiGraph.load(spark, root)
    top = _in_degree(g).orderBy(F.col("n_in").desc(), F.col("page_id").asc()).limit(20)
    # Every link ends at a row of ``page``; the 20 ids go to its tasks, so the table is not shuffled.
    return g.page.join(F.broadcast(top), "page_id").select("page_id", "page_title", "n_in")


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many pages have each number of mutual-link partners."""
    deg = _mutual_degree(WikiGraph.load(spark, root))
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("n_pages"))


def hub_pages(spark: SparkSession, root: str) -> DataFrame:
    """The 20 pages with the most mutual-link partners."""
    deg = _mutual_degree(WikiGraph.load(spark, root))
    return deg.orderBy(F.col("degree").desc(), F.col("page_id").asc()).limit(20)


def page_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    """Per linking page: out-links, returned out-links and their share."""
    g = WikiGraph.load(spark, root)
    counts = links.links_with_return(g.link_bag).groupBy(F.col("src").alias("page_id")).agg(
        F.count(F.lit(1)).alias("n_out"), F.count_if("returned").alias("n_mutual")
    )
    return counts.withColumn("reciprocity", F.col("n_mutual") / F.col("n_out"))


def reciprocity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Link counts at each stage and the overall reciprocity of resolved links."""
    g = WikiGraph.load(spark, root)
    n_page_links = g.page_links.agg(F.count(F.lit(1)).alias("n_page_links"))
    directions = F.col("forward").cast("int") + F.col("back").cast("int")
    resolved = links.linked_pairs(g.link_bag).agg(
        F.coalesce(F.sum(directions), F.lit(0)).alias("n_resolved"), F.count_if(directions == 2).alias("n_pairs")
    )
    # Both sides are one row.
    return n_page_links.join(resolved, F.lit(True)).withColumn(
        "reciprocity", F.when(F.col("n_resolved") > 0, 2.0 * F.col("n_pairs") / F.col("n_resolved"))
    )


def links_by_namespace(spark: SparkSession, root: str) -> DataFrame:
    """Link rows between namespaces, before the article filter and redirects."""
    g = WikiGraph.load(spark, root)
    t = g.targets.select("lt_id", "page_namespace")
    rows = g.tables.pagelinks.select("pl_from_namespace", "pl_target_id").join(
        t, F.col("pl_target_id") == F.col("lt_id")
    )
    return rows.groupBy(
        F.col("pl_from_namespace").alias("from_namespace"), F.col("page_namespace").alias("target_namespace")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def self_links(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose links come back to themselves once redirects are resolved."""
    g = WikiGraph.load(spark, root)
    bag = links.resolved_link_bag(g.tables.pagelinks, g.targets, g.hop, drop_self=False)
    loops = bag.where(F.col("src") == F.col("dst"))
    return loops.groupBy(F.col("src").alias("page_id")).agg(F.count(F.lit(1)).alias("n_rows"))


def redirect_link_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per page reached through redirects: links arriving via an alias, and how many aliases."""
    g = WikiGraph.load(spark, root)
    # Links are counted per target first, so a hot alias reaches the join as one row.
    arriving = g.page_links.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    via = arriving.join(g.hop, F.col("dst") == F.col("alias_id"))
    return via.groupBy("page_id").agg(F.sum("n").alias("n_links"), F.count("alias_id").alias("n_aliases"))


def _articles_not_redirecting(g: WikiGraph) -> DataFrame:
    sources = g.tables.redirect.select(F.col("rd_from").alias("page_id")).where(F.col("page_id").isNotNull())
    articles = g.page.where(F.col("page_namespace") == 0).select("page_id", "page_title")
    return articles.join(sources.distinct(), "page_id", "left_anti")


def orphan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Article pages no other page links to once redirects are resolved."""
    g = WikiGraph.load(spark, root)
    linked = g.link_bag.select(F.col("dst").alias("page_id")).distinct()
    return _articles_not_redirecting(g).join(linked, "page_id", "left_anti")


def dead_end_pages(spark: SparkSession, root: str) -> DataFrame:
    """Article pages with no resolved outgoing link."""
    g = WikiGraph.load(spark, root)
    linking = g.link_bag.select(F.col("src").alias("page_id")).distinct()
    return _articles_not_redirecting(g).join(linking, "page_id", "left_anti")
