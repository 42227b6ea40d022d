"""Redirect maintenance reports and multi-hop redirect resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import links
from linkweave.operators.redirects import final_destinations
from linkweave.plans.graph import WikiGraph
from linkweave.plans.links import LINK_CTES
from linkweave.sources.tables import read_table

DOUBLE_REDIRECTS_SQL = "WITH" + LINK_CTES + """
SELECT DISTINCT a.alias_id, a.page_id AS via_id, b.page_id
FROM hop a JOIN hop b ON b.alias_id = a.page_id"""
BROKEN_REDIRECTS_SQL = """
SELECT DISTINCT r.rd_from, r.rd_namespace, r.rd_title FROM redirect r
WHERE NOT EXISTS (SELECT 1 FROM page p WHERE p.page_namespace = r.rd_namespace AND p.page_title = r.rd_title)"""
REDIRECT_FANOUT_SQL = """
SELECT rd_from, count(*) AS n_destinations
FROM (SELECT DISTINCT rd_from, rd_namespace, rd_title FROM redirect)
GROUP BY rd_from HAVING count(*) >= 2"""
REDIRECT_FLAG_MISMATCH_SQL = """
SELECT p.page_id, p.page_is_redirect, r.rd_from IS NOT NULL AS has_redirect_row
FROM page p LEFT JOIN (SELECT DISTINCT rd_from FROM redirect) r ON r.rd_from = p.page_id
WHERE p.page_is_redirect IS NULL OR p.page_is_redirect <> (r.rd_from IS NOT NULL)"""
_CHAIN_CTES = """,
walk(alias_id, page_id, hops, path) AS (
  SELECT alias_id, page_id, 1, [alias_id, page_id] FROM hop
  UNION ALL
  SELECT w.alias_id, h.page_id, w.hops + 1, list_append(w.path, h.page_id)
  FROM walk w JOIN hop h ON h.alias_id = w.page_id
  WHERE NOT list_contains(w.path, h.page_id)),
final AS (
  SELECT alias_id, page_id, min(hops) AS hops FROM walk
  WHERE page_id NOT IN (SELECT alias_id FROM hop) GROUP BY alias_id, page_id)"""
MULTI_HOP_REDIRECTS_SQL = "WITH RECURSIVE" + LINK_CTES + _CHAIN_CTES + """
SELECT alias_id, page_id, CAST(hops AS INTEGER) AS hops FROM final"""
REDIRECT_CYCLES_SQL = "WITH RECURSIVE" + LINK_CTES + _CHAIN_CTES + """
SELECT DISTINCT alias_id FROM hop WHERE alias_id NOT IN (SELECT alias_id FROM final)"""
MUTUAL_LINKS_MULTI_HOP_SQL = "WITH RECURSIVE" + LINK_CTES + _CHAIN_CTES + """,
mlink AS (
  SELECT DISTINCT coalesce(s.page_id, r.src) AS src, coalesce(d.page_id, r.dst) AS dst
  FROM raw_link r LEFT JOIN final s ON s.alias_id = r.src LEFT JOIN final d ON d.alias_id = r.dst
  WHERE coalesce(s.page_id, r.src) <> coalesce(d.page_id, r.dst))
SELECT least(src, dst) AS page_a, greatest(src, dst) AS page_b FROM mlink GROUP BY 1, 2 HAVING count(*) = 2"""


def double_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Redirects whose destination is itself a redirect: ``(alias_id, via_id, page_id)``."""
    hop = WikiGraph.load(spark, root).hop
    first = hop.select("alias_id", F.col("page_id").alias("via_id"))
    second = hop.select(F.col("alias_id").alias("via_id"), "page_id")
    return first.join(second, "via_id").select("alias_id", "via_id", "page_id").distinct()


def broken_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Redirect rows whose destination names no existing page (null destinations included)."""
    redirect = read_table(spark, root, "redirect").select("rd_from", "rd_namespace", "rd_title")
    page = read_table(spark, root, "page").select("page_namespace", "page_title")
    missing = redirect.join(
        page,
        (F.col("rd_namespace") == F.col("page_namespace")) & (F.col("rd_title") == F.col("page_title")),
        "left_anti",
    )
    return missing.distinct()


def redirect_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Pages with two or more distinct redirect destinations."""
    redirect = read_table(spark, root, "redirect")
    dests = redirect.select("rd_from", "rd_namespace", "rd_title").distinct()
    return (
        dests.groupBy("rd_from")
        .agg(F.count(F.lit(1)).alias("n_destinations"))
        .where(F.col("n_destinations") >= 2)
    )


def redirect_flag_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose redirect flag disagrees with the redirect table."""
    page = read_table(spark, root, "page").select("page_id", "page_is_redirect")
    sources = read_table(spark, root, "redirect").select(F.col("rd_from").alias("_src")).distinct()
    flagged = page.join(sources, F.col("page_id") == F.col("_src"), "left").select(
        "page_id", "page_is_redirect", F.col("_src").isNotNull().alias("has_redirect_row")
    )
    return flagged.where(
        F.col("page_is_redirect").isNull() | (F.col("page_is_redirect") != F.col("has_redirect_row"))
    )


def multi_hop_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Each alias with the final pages its redirect chains reach and the fewest hops."""
    return final_destinations(spark, WikiGraph.load(spark, root).hop)


def redirect_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Aliases from which every redirect chain loops without reaching a real page."""
    hop = WikiGraph.load(spark, root).hop
    resolved = final_destinations(spark, hop).select("alias_id").distinct()
    return hop.select("alias_id").distinct().join(resolved, "alias_id", "left_anti")


def mutual_links_multi_hop(spark: SparkSession, root: str) -> DataFrame:
    """Mutual links with redirects followed through whole chains instead of one hop."""
    g = WikiGraph.load(spark, root)
    final = final_destinations(spark, g.hop).select("alias_id", "page_id")
    return links.mutual_pairs(links.resolved_link_bag(g.tables.pagelinks, g.targets, final))
