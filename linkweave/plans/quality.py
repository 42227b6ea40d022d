"""Input validation and link-quality reports.

These queries explain where links are lost between the raw tables and the
resolved graph: unknown target ids, titles naming no page (red links and
near-miss spellings), non-article targets and links that resolve onto
themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave import schemas
from linkweave.functions.titles import normalize_title
from linkweave.operators import links
from linkweave.plans.graph import WikiGraph
from linkweave.plans.links import LINK_CTES
from linkweave.session import small_tasks
from linkweave.sources import tables
from linkweave.sources.workspace import Workspace

DUPLICATE_TITLES_SQL = """
SELECT page_namespace, page_title, count(*) AS n_pages, list(page_id ORDER BY page_id) AS page_ids
FROM page GROUP BY page_namespace, page_title HAVING count(*) >= 2"""
UNKNOWN_LINK_TARGETS_SQL = """
SELECT pl_target_id, count(*) AS n_rows, count(DISTINCT pl_from) AS n_sources
FROM pagelinks WHERE pl_target_id IS NOT NULL AND pl_target_id NOT IN (SELECT lt_id FROM linktarget)
GROUP BY pl_target_id"""
WANTED_PAGES_SQL = """
WITH wanted AS (
  SELECT lt_id, lt_namespace, lt_title FROM linktarget lt
  WHERE lt_namespace IS NOT NULL AND lt_title IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM page p WHERE p.page_namespace = lt.lt_namespace AND p.page_title = lt.lt_title))
SELECT w.lt_namespace AS namespace, w.lt_title AS title, count(DISTINCT pl.pl_from) AS n_linking_pages
FROM wanted w JOIN pagelinks pl ON pl.pl_target_id = w.lt_id
WHERE pl.pl_from IS NOT NULL GROUP BY 1, 2"""
NEAR_MISS_TARGETS_SQL = """
WITH unmatched AS (
  SELECT lt_id, lt_title, lt_namespace FROM linktarget lt
  WHERE lt_namespace IS NOT NULL AND lt_title IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM page p WHERE p.page_namespace = lt.lt_namespace AND p.page_title = lt.lt_title)),
normed AS (
  SELECT *, nfc_normalize(replace(regexp_replace(lt_title, '^\\s+|\\s+$', '', 'g'), ' ', '_')) AS t FROM unmatched)
SELECT n.lt_id, n.lt_title, n.lt_namespace, p.page_id
FROM normed n JOIN page p ON p.page_namespace = n.lt_namespace
 AND p.page_title = upper(substring(n.t, 1, 1)) || substring(n.t, 2)"""
INPUT_KEY_CHECK_SQL = """
SELECT 'page' AS table_name, 'page_id' AS key_name, count(*) AS n_rows,
       count(*) FILTER (WHERE page_id IS NULL) AS n_null_keys,
       count(page_id) - count(DISTINCT page_id) AS n_repeated FROM page
UNION ALL
SELECT 'page', 'namespace_title', count(*),
       count(*) FILTER (WHERE page_namespace IS NULL OR page_title IS NULL),
       count(*) FILTER (WHERE page_namespace IS NOT NULL AND page_title IS NOT NULL)
         - count(DISTINCT (page_namespace, page_title)) FILTER (WHERE page_namespace IS NOT NULL AND page_title IS NOT NULL)
FROM page
UNION ALL
SELECT 'linktarget', 'lt_id', count(*), count(*) FILTER (WHERE lt_id IS NULL),
       count(lt_id) - count(DISTINCT lt_id) FROM linktarget
UNION ALL
SELECT 'linktarget', 'namespace_title', count(*),
       count(*) FILTER (WHERE lt_namespace IS NULL OR lt_title IS NULL),
       count(*) FILTER (WHERE lt_namespace IS NOT NULL AND lt_title IS NOT NULL)
         - count(DISTINCT (lt_namespace, lt_title)) FILTER (WHERE lt_namespace IS NOT NULL AND lt_title IS NOT NULL)
FROM linktarget
UNION ALL
SELECT 'redirect', 'rd_from', count(*), count(*) FILTER (WHERE rd_from IS NULL),
       count(rd_from) - count(DISTINCT rd_from) FROM redirect
UNION ALL
SELECT 'pagelinks', 'from_target', count(*),
       count(*) FILTER (WHERE pl_from IS NULL OR pl_target_id IS NULL),
       count(*) FILTER (WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL)
         - count(DISTINCT (pl_from, pl_target_id)) FILTER (WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL)
FROM pagelinks"""
LINK_QUARANTINE_SQL = "WITH" + LINK_CTES + """,
lt_status AS (
  SELECT lt.lt_id, count(t.page_id) > 0 AS any_page, coalesce(bool_or(t.page_namespace = 0), false) AS any_article
  FROM linktarget lt LEFT JOIN target t ON t.lt_id = lt.lt_id GROUP BY lt.lt_id),
resolved_ok AS (
  SELECT pl.pl_from, pl.pl_target_id,
         bool_or(coalesce(s.page_id, pl.pl_from) <> coalesce(d.page_id, t.page_id)) AS ok
  FROM (SELECT DISTINCT pl_from, pl_target_id FROM pagelinks WHERE pl_from IS NOT NULL) pl
  JOIN target t ON t.lt_id = pl.pl_target_id AND t.page_namespace = 0
  LEFT JOIN hop s ON s.alias_id = pl.pl_from LEFT JOIN hop d ON d.alias_id = t.page_id
  GROUP BY 1, 2),
keyed AS (
  SELECT pl.pl_from, pl.pl_target_id, count(*) AS n_rows FROM pagelinks pl GROUP BY 1, 2),
classified AS (
  SELECT k.pl_from, k.pl_target_id, k.n_rows,
    CASE WHEN k.pl_from IS NULL THEN 'null_source'
         WHEN k.pl_target_id IS NULL THEN 'null_target'
         WHEN s.lt_id IS NULL THEN 'unknown_target'
         WHEN NOT s.any_page THEN 'missing_page'
         WHEN NOT s.any_article THEN 'not_article'
         WHEN NOT coalesce(o.ok, false) THEN 'self_link' END AS reason
  FROM keyed k LEFT JOIN lt_status s ON s.lt_id = k.pl_target_id
  LEFT JOIN resolved_ok o ON o.pl_from = k.pl_from AND o.pl_target_id = k.pl_target_id)
SELECT pl_from, pl_target_id, reason, n_rows FROM classified WHERE reason IS NOT NULL"""
TABLE_PROFILE_SQL = """
SELECT 'page' AS table_name, count(*) AS n_rows, 5 AS n_columns FROM page
UNION ALL SELECT 'linktarget', count(*), 3 FROM linktarget
UNION ALL SELECT 'redirect', count(*), 4 FROM redirect
UNION ALL SELECT 'pagelinks', count(*), 3 FROM pagelinks"""


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """(namespace, title) pairs held by two or more pages, with their page ids."""
    page = tables.read_table(spark, root, "page")
    return (
        page.groupBy("page_namespace", "page_title")
        .agg(F.count(F.lit(1)).alias("n_pages"), F.sort_array(F.collect_list("page_id")).alias("page_ids"))
        .where(F.col("n_pages") >= 2)
    )


def unknown_link_targets(spark: SparkSession, root: str) -> DataFrame:
    """Target ids in pagelinks that linktarget lacks, with row and source counts."""
    pagelinks = tables.read_table(spark, root, "pagelinks").select("pl_from", "pl_target_id")
    known = tables.read_table(spark, root, "linktarget").select(F.col("lt_id").alias("pl_target_id"))
    unknown = pagelinks.where(F.col("pl_target_id").isNotNull()).join(known, "pl_target_id", "left_anti")
    # Rows per (target, source) first, so that no task counts all sources of a hot target.
    per_source = unknown.groupBy("pl_target_id", "pl_from").agg(F.count(F.lit(1)).alias("n"))
    counted = per_source.groupBy("pl_target_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count("pl_from").alias("n_sources")
    )
    with small_tasks(spark, pagelinks.count()):
        return Workspace.fresh(spark, "unknown-targets").materialize(counted, "unknown_targets")


def _unmatched_targets(linktarget: DataFrame, page: DataFrame) -> DataFrame:
    lt = linktarget.select("lt_id", "lt_title", "lt_namespace").where(
        F.col("lt_title").isNotNull() & F.col("lt_namespace").isNotNull()
    )
    p = page.select("page_namespace", "page_title")
    return lt.join(
        p,
        (F.col("lt_namespace") == F.col("page_namespace")) & (F.col("lt_title") == F.col("page_title")),
        "left_anti",
    )


def wanted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Red-link titles ranked by the number of distinct pages linking to them."""
    g = WikiGraph.load(spark, root)
    wanted = _unmatched_targets(g.tables.linktarget, g.page)
    rows = g.tables.pagelinks.select("pl_from", "pl_target_id").where(F.col("pl_from").isNotNull()).join(
        wanted, F.col("pl_target_id") == F.col("lt_id")
    )
    linkers = rows.select(
        F.col("lt_namespace").alias("namespace"), F.col("lt_title").alias("title"), "pl_from"
    ).distinct()
    return linkers.groupBy("namespace", "title").agg(F.count(F.lit(1)).alias("n_linking_pages"))


def near_miss_targets(spark: SparkSession, root: str) -> DataFrame:
    """Link targets that match a page only after title normalisation."""
    g = WikiGraph.load(spark, root)
    unmatched = _unmatched_targets(g.tables.linktarget, g.page).withColumn(
        "_norm", normalize_title("lt_title")
    )
    p = g.page.select("page_id", "page_namespace", "page_title")
    return unmatched.join(
        p, (F.col("lt_namespace") == F.col("page_namespace")) & (F.col("_norm") == F.col("page_title"))
    ).select("lt_id", "lt_title", "lt_namespace", "page_id")


# Keys the jobs rely on: (table, key name, key columns).
KEYS = [
    ("page", "page_id", ["page_id"]),
    ("page", "namespace_title", ["page_namespace", "page_title"]),
    ("linktarget", "lt_id", ["lt_id"]),
    ("linktarget", "namespace_title", ["lt_namespace", "lt_title"]),
    ("redirect", "rd_from", ["rd_from"]),
    ("pagelinks", "from_target", ["pl_from", "pl_target_id"]),
]


def key_check(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows, null keys and repeated keys for each key in ``KEYS``."""
    parts = []
    for table, key_name, cols in KEYS:
        df = frames[table]
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(any_null).alias("n_null_keys"),
                F.count_distinct(*[F.col(c) for c in cols]).alias("_distinct"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(key_name).alias("key_name"),
                "n_rows",
                "n_null_keys",
                (F.col("n_rows") - F.col("n_null_keys") - F.col("_distinct")).alias("n_repeated"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def input_key_check(spark: SparkSession, root: str) -> DataFrame:
    """For each key the jobs rely on: rows, null keys and repeated keys."""
    return key_check(tables.load_wiki(spark, root, raw=True).as_dict())


def schema_check(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per required column: stored type and whether the jobs can use it."""
    rows = [r for name, df in frames.items() for r in schemas.schema_report(name, df.schema)]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("stored_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def input_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Required columns of the four tables with their stored types and usability."""
    return schema_check(spark, tables.load_wiki(spark, root, raw=True).as_dict())


def classify_links(g: WikiGraph) -> DataFrame:
    """Each distinct pagelinks row with the first reason why it yields no resolved link.

    Grouped by ``(pl_from, pl_target_id)`` with ``n_rows`` counting input rows;
    ``reason`` is null for clean rows. Repeated rows share their fate, so
    grouping first shrinks every later join.
    """
    pl = g.tables.pagelinks
    keyed = pl.groupBy("pl_from", "pl_target_id").agg(F.count(F.lit(1)).alias("n_rows"))

    p = g.page.select("page_id", "page_namespace", "page_title")
    same_title = (F.col("lt_namespace") == F.col("page_namespace")) & (F.col("lt_title") == F.col("page_title"))
    lt_status = (
        g.tables.linktarget.join(p, same_title, "left")
        .groupBy(F.col("lt_id").alias("_lt"))
        .agg(
            (F.count("page_id") > 0).alias("any_page"),
            F.coalesce(F.bool_or(F.col("page_namespace") == links.ARTICLE_NAMESPACE), F.lit(False)).alias(
                "any_article"
            ),
        )
    )
    # Per row key: does any (source, target) resolution give two different pages?
    rt = links.resolved_targets(g.targets, g.hop)
    with_dst = keyed.where(F.col("pl_from").isNotNull()).select("pl_from", "pl_target_id").join(
        rt, F.col("pl_target_id") == F.col("lt_id")
    )
    h = g.hop.select(F.col("alias_id").alias("_alias"), F.col("page_id").alias("_dest"))
    resolved = with_dst.join(h, F.col("pl_from") == F.col("_alias"), "left").select(
        "pl_from", "pl_target_id", (F.coalesce(F.col("_dest"), F.col("pl_from")) != F.col("dst")).alias("_ok")
    )
    ok = resolved.groupBy("pl_from", "pl_target_id").agg(F.bool_or("_ok").alias("ok"))

    return (
        keyed.join(lt_status, F.col("pl_target_id") == F.col("_lt"), "left")
        .join(ok, ["pl_from", "pl_target_id"], "left")
        .select(
            "pl_from",
            "pl_target_id",
            F.when(F.col("pl_from").isNull(), "null_source")
            .when(F.col("pl_target_id").isNull(), "null_target")
            .when(F.col("_lt").isNull(), "unknown_target")
            .when(~F.col("any_page"), "missing_page")
            .when(~F.col("any_article"), "not_article")
            .when(~F.coalesce(F.col("ok"), F.lit(False)), "self_link")
            .alias("reason"),
            "n_rows",
        )
    )


def link_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """pagelinks rows that yield no resolved link, with the first reason each fails.

    One job writes clean and quarantined rows to folders of their own in a fresh
    workspace; the quarantined rows are returned from the written copy.
    """
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    g = WikiGraph.load(spark, root)
    classified = classify_links(g).withColumn("status", status)
    ws = Workspace.fresh(spark, "quarantine")
    with small_tasks(spark, g.tables.pagelinks.count()):
        ws.write(classified, "checked_links", partition_by=("status",))
    return ws.read("checked_links").where(F.col("status") == "quarantined").drop("status")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the four tables, each registered as a view by name."""
    registered = tables.register(tables.load_wiki(spark, root, raw=True))
    return tables.profile(registered.as_dict())
