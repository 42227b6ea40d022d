"""Link-resolution queries over a folder of wiki tables.

Each function takes ``(spark, root)``, reads the tables under ``root`` and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over views named after the tables; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.plans.graph import WikiGraph


def _link_ctes(namespace: int) -> str:
    return f"""
hop AS (
  SELECT DISTINCT r.rd_from AS alias_id, p.page_id
  FROM redirect r JOIN page p ON r.rd_namespace = p.page_namespace AND r.rd_title = p.page_title
  WHERE r.rd_from IS NOT NULL),
target AS (
  SELECT lt.lt_id, p.page_id, p.page_namespace
  FROM linktarget lt JOIN page p ON lt.lt_namespace = p.page_namespace AND lt.lt_title = p.page_title),
raw_link AS (
  SELECT pl.pl_from AS src, t.page_id AS dst
  FROM pagelinks pl JOIN target t ON pl.pl_target_id = t.lt_id
  WHERE t.page_namespace = {namespace}),
link AS (
  SELECT DISTINCT coalesce(s.page_id, r.src) AS src, coalesce(d.page_id, r.dst) AS dst
  FROM raw_link r LEFT JOIN hop s ON s.alias_id = r.src LEFT JOIN hop d ON d.alias_id = r.dst
  WHERE coalesce(s.page_id, r.src) <> coalesce(d.page_id, r.dst)),
pair AS (
  SELECT least(src, dst) AS page_a, greatest(src, dst) AS page_b
  FROM link GROUP BY 1, 2 HAVING count(*) = 2)"""


# Common table expressions for the article namespace, shared by the SQL below.
LINK_CTES = _link_ctes(0)

REDIRECT_MAP_SQL = "WITH" + LINK_CTES + "\nSELECT alias_id, page_id FROM hop"
LINK_TARGETS_SQL = "WITH" + LINK_CTES + "\nSELECT lt_id, page_id, page_namespace FROM target"
PAGE_LINKS_SQL = "WITH" + LINK_CTES + "\nSELECT src, dst FROM raw_link"
RESOLVED_LINKS_SQL = "WITH" + LINK_CTES + "\nSELECT src, dst FROM link"
RECIPROCAL_LINKS_SQL = "WITH" + LINK_CTES + """
SELECT page_a AS src, page_b AS dst FROM pair
UNION ALL SELECT page_b, page_a FROM pair"""
MUTUAL_LINKS_SQL = "WITH" + LINK_CTES + "\nSELECT page_a, page_b FROM pair"
CATEGORY_MUTUAL_LINKS_SQL = "WITH" + _link_ctes(14) + "\nSELECT page_a, page_b FROM pair"
MUTUAL_LINKS_TITLED_SQL = "WITH" + LINK_CTES + """
SELECT q.page_a, a.page_namespace AS namespace_a, a.page_title AS title_a,
       q.page_b, b.page_namespace AS namespace_b, b.page_title AS title_b
FROM pair q LEFT JOIN page a ON a.page_id = q.page_a LEFT JOIN page b ON b.page_id = q.page_b"""
ARTICLE_MUTUAL_LINKS_SQL = "WITH" + LINK_CTES + """
SELECT q.page_a, q.page_b FROM pair q
JOIN page a ON a.page_id = q.page_a AND a.page_namespace = 0
JOIN page b ON b.page_id = q.page_b AND b.page_namespace = 0"""
CROSS_NAMESPACE_MUTUAL_LINKS_SQL = "WITH" + LINK_CTES + """
SELECT q.page_a, q.page_b, a.page_namespace AS namespace_a, b.page_namespace AS namespace_b
FROM pair q LEFT JOIN page a ON a.page_id = q.page_a LEFT JOIN page b ON b.page_id = q.page_b
WHERE a.page_namespace IS DISTINCT FROM 0 OR b.page_namespace IS DISTINCT FROM 0"""


def redirect_map(spark: SparkSession, root: str) -> DataFrame:
    """Each redirecting page with the page its redirect names (one hop, exact titles)."""
    return WikiGraph.load(spark, root).hop


def link_targets(spark: SparkSession, root: str) -> DataFrame:
    """Link target ids resolved to page ids by namespace and exact title."""
    return WikiGraph.load(spark, root).targets


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """pagelinks rows as page-to-page links to article targets, before redirects."""
    return WikiGraph.load(spark, root).page_links


def resolved_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct links after one-hop redirect resolution of both ends, no self-links."""
    return WikiGraph.load(spark, root).resolved


def reciprocal_links(spark: SparkSession, root: str) -> DataFrame:
    """Resolved links whose reverse also exists, in both orientations."""
    return WikiGraph.load(spark, root).reciprocal


def mutual_links(spark: SparkSession, root: str) -> DataFrame:
    """Unordered page pairs linking each other once redirects are resolved."""
    return WikiGraph.load(spark, root).mutual


def mutual_links_in_namespace(spark: SparkSession, root: str, namespace: int = 14) -> DataFrame:
    """Mutual links with the target-namespace test set to ``namespace`` (categories by default)."""
    return WikiGraph.load(spark, root, namespace=namespace).mutual


def mutual_links_titled(spark: SparkSession, root: str) -> DataFrame:
    """Mutual links with namespace and title of both pages, for review."""
    g = WikiGraph.load(spark, root)
    df = g.with_page(g.mutual, "page_a", "namespace_a", "title_a")
    df = g.with_page(df, "page_b", "namespace_b", "title_b")
    return df.select("page_a", "namespace_a", "title_a", "page_b", "namespace_b", "title_b")


def _pair_namespaces(g: WikiGraph) -> DataFrame:
    df = g.with_page(g.mutual, "page_a", "namespace_a", None)
    return g.with_page(df, "page_b", "namespace_b", None)


def article_mutual_links(spark: SparkSession, root: str) -> DataFrame:
    """Mutual links whose two pages are both in the article namespace."""
    df = _pair_namespaces(WikiGraph.load(spark, root))
    return df.where((F.col("namespace_a") == 0) & (F.col("namespace_b") == 0)).select("page_a", "page_b")


def cross_namespace_mutual_links(spark: SparkSession, root: str) -> DataFrame:
    """Mutual links with an end outside the article namespace (or without a page row)."""
    df = _pair_namespaces(WikiGraph.load(spark, root))
    outside = ~F.col("namespace_a").eqNullSafe(0) | ~F.col("namespace_b").eqNullSafe(0)
    return df.where(outside).select("page_a", "page_b", "namespace_a", "namespace_b")
