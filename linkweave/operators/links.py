"""From raw wiki tables to page-to-page links and mutual links.

Terms used throughout:

* **redirect map** (``alias_id -> page_id``): a redirect row's source page and
  the page its destination (namespace, exact title) names. One hop only.
* **link targets** (``lt_id -> page_id``): a link target row and the page its
  (namespace, exact title) names. Link-target ids are their own id space.
* **page links**: ``pagelinks`` rows turned into ``(src, dst)`` page ids for
  targets in the chosen namespace (article namespace 0 by default). The test
  applies to the target as named, before redirects.
* **resolved links**: page links with both ends replaced by their redirect
  destinations (the page itself when it has none), without self-links.
* **mutual links**: unordered pairs ``page_a < page_b`` resolved in both
  directions.

Plan shape. ``pagelinks`` is by far the largest table, so the redirect map is
applied to the *targets* first, where the data is the size of the page table.
The big table then passes through two joins (by target id, then by source
page) and a single aggregation over the unordered pair, which both removes
repeats and tests for the two directions. Hot keys (a page every other page
links to) sit on the large side of inner and left joins, where adaptive
execution splits skewed partitions; the aggregation combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARTICLE_NAMESPACE = 0


def redirect_map(redirect: DataFrame, page: DataFrame) -> DataFrame:
    """Distinct ``(alias_id, page_id)``: each redirect source and its destination page.

    Destinations are matched by namespace and exact title; null namespaces or
    titles match nothing and destinations naming no page drop out. A page with
    several redirect rows, or a title held by several pages, gives several
    rows. Repeated redirect rows collapse.
    """
    r = redirect.select("rd_from", "rd_namespace", "rd_title").where(F.col("rd_from").isNotNull())
    p = page.select("page_id", "page_namespace", "page_title")
    joined = r.join(
        p,
        (F.col("rd_namespace") == F.col("page_namespace")) & (F.col("rd_title") == F.col("page_title")),
    )
    # Distinct id pairs are shuffled apart from the join, which leaves adaptive execution
    # free to split the join where very many redirects name one destination.
    return joined.select(F.col("rd_from").alias("alias_id"), "page_id").distinct()


def link_targets(linktarget: DataFrame, page: DataFrame) -> DataFrame:
    """``(lt_id, page_id, page_namespace)`` for each link target naming an existing page."""
    lt = linktarget.select("lt_id", "lt_namespace", "lt_title")
    p = page.select("page_id", "page_namespace", "page_title")
    return lt.join(
        p,
        (F.col("lt_namespace") == F.col("page_namespace")) & (F.col("lt_title") == F.col("page_title")),
    ).select("lt_id", "page_id", "page_namespace")


def page_links(pagelinks: DataFrame, targets: DataFrame, namespace: int = ARTICLE_NAMESPACE) -> DataFrame:
    """``(src, dst)`` per pagelinks row and matching target page in ``namespace``.

    A bag: repeated input rows give repeated output rows. Rows with a null
    source are kept (``src`` null); redirects are not applied.
    """
    t = targets.where(F.col("page_namespace") == F.lit(namespace)).select("lt_id", "page_id")
    return pagelinks.select("pl_from", "pl_target_id").join(
        t, F.col("pl_target_id") == F.col("lt_id")
    ).select(F.col("pl_from").alias("src"), F.col("page_id").alias("dst"))


def _resolve(ids: DataFrame, id_col: str, hop: DataFrame, out_col: str) -> DataFrame:
    """Replace ``id_col`` by each redirect destination of it, or keep it when it has none."""
    h = hop.select(F.col("alias_id").alias("_alias"), F.col("page_id").alias("_dest"))
    joined = ids.join(h, F.col(id_col) == F.col("_alias"), "left")
    rest = [c for c in ids.columns if c != id_col]
    return joined.select(*rest, F.coalesce(F.col("_dest"), F.col(id_col)).alias(out_col))


def resolved_targets(targets: DataFrame, hop: DataFrame, namespace: int = ARTICLE_NAMESPACE) -> DataFrame:
    """``(lt_id, dst)``: each link target in ``namespace`` with its redirect applied."""
    t = targets.where(F.col("page_namespace") == F.lit(namespace)).select("lt_id", "page_id")
    return _resolve(t, "page_id", hop, "dst")


def resolved_link_bag(
    pagelinks: DataFrame,
    targets: DataFrame,
    hop: DataFrame,
    namespace: int = ARTICLE_NAMESPACE,
    drop_self: bool = True,
) -> DataFrame:
    """Resolved ``(src, dst)`` links with repeats kept and self-links dropped.

    Deduplicating is left to the consumer, which usually aggregates anyway.
    With ``drop_self=False`` links whose ends resolve to the same page stay.
    """
    rt = resolved_targets(targets, hop, namespace)
    pl = pagelinks.select("pl_from", "pl_target_id").where(F.col("pl_from").isNotNull())
    with_dst = pl.join(rt, F.col("pl_target_id") == F.col("lt_id")).select("pl_from", "dst")
    resolved = _resolve(with_dst, "pl_from", hop, "src").select("src", "dst")
    return resolved.where(F.col("src") != F.col("dst")) if drop_self else resolved


def distinct_links(bag: DataFrame) -> DataFrame:
    """Collapse repeated ``(src, dst)`` rows."""
    return bag.select("src", "dst").distinct()


def unordered_pair(src: str = "src", dst: str = "dst") -> tuple[Column, Column]:
    """The pair ``(least, greatest)`` of two endpoint columns."""
    return (
        F.least(F.col(src), F.col(dst)).alias("page_a"),
        F.greatest(F.col(src), F.col(dst)).alias("page_b"),
    )


def linked_pairs(links: DataFrame) -> DataFrame:
    """``(page_a < page_b, forward, back)``: each linked pair and the directions that ``links`` has.

    ``links`` may hold repeats: one aggregation over the unordered pair both
    deduplicates and checks which directions occur, so no self-join and no
    separate distinct are needed.
    """
    page_a, page_b = unordered_pair()
    return (
        links.where(F.col("src") != F.col("dst"))
        .groupBy(page_a, page_b)
        .agg(
            F.bool_or(F.col("src") < F.col("dst")).alias("forward"),
            F.bool_or(F.col("src") > F.col("dst")).alias("back"),
        )
    )


def mutual_pairs(links: DataFrame) -> DataFrame:
    """Unordered pairs ``(page_a < page_b)`` present in both directions of ``links``."""
    return linked_pairs(links).where(F.col("forward") & F.col("back")).select("page_a", "page_b")


def links_with_return(links: DataFrame) -> DataFrame:
    """``(src, dst, returned)``: each distinct link and whether its reverse exists too."""
    ends = F.array(
        F.struct(F.col("page_a").alias("src"), F.col("page_b").alias("dst"), F.col("forward").alias("exists")),
        F.struct(F.col("page_b").alias("src"), F.col("page_a").alias("dst"), F.col("back").alias("exists")),
    )
    both = (F.col("forward") & F.col("back")).alias("returned")
    return linked_pairs(links).select(F.explode(ends).alias("e"), both).where("e.exists").select("e.src", "e.dst", "returned")


def both_orientations(pairs: DataFrame) -> DataFrame:
    """``(src, dst)`` rows for both orientations of each distinct unordered pair."""
    return pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("page_a").alias("src"), F.col("page_b").alias("dst")),
                F.struct(F.col("page_b").alias("src"), F.col("page_a").alias("dst")),
            )
        ).alias("e")
    ).select("e.src", "e.dst")


def mutual_links(
    linktarget: DataFrame,
    page: DataFrame,
    redirect: DataFrame,
    pagelinks: DataFrame,
    namespace: int = ARTICLE_NAMESPACE,
) -> DataFrame:
    """Mutual links ``(page_a, page_b)`` straight from the four raw tables."""
    for name, df in (("linktarget", linktarget), ("page", page), ("redirect", redirect), ("pagelinks", pagelinks)):
        if df is None:
            raise ValueError(f"input table {name} is None")
    hop = redirect_map(redirect, page)
    targets = link_targets(linktarget, page)
    return mutual_pairs(resolved_link_bag(pagelinks, targets, hop, namespace))
