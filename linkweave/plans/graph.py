"""The stages of the wiki link graph over one set of input tables.

``WikiGraph`` builds each stage lazily and once, so several reports over the
same tables share one logical plan per stage; within a single query Spark
reuses identical exchanges (for instance the redirect map, applied to both
ends of every link).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import links
from linkweave.operators.edges import pairs_to_edges
from linkweave.sources.tables import WikiTables, load_wiki


class WikiGraph:
    """Link-graph stages for ``tables`` with targets tested against ``namespace``."""

    def __init__(self, tables: WikiTables, namespace: int = links.ARTICLE_NAMESPACE):
        self.tables = tables
        self.namespace = namespace

    @classmethod
    def load(cls, spark: SparkSession, root: str, namespace: int = links.ARTICLE_NAMESPACE) -> WikiGraph:
        return cls(load_wiki(spark, root), namespace)

    @property
    def page(self) -> DataFrame:
        return self.tables.page

    @cached_property
    def hop(self) -> DataFrame:
        """Redirect map ``(alias_id, page_id)``."""
        return links.redirect_map(self.tables.redirect, self.tables.page)

    @cached_property
    def targets(self) -> DataFrame:
        """Link targets ``(lt_id, page_id, page_namespace)``, any namespace."""
        return links.link_targets(self.tables.linktarget, self.tables.page)

    @cached_property
    def page_links(self) -> DataFrame:
        """Page links ``(src, dst)`` before redirects, repeats kept."""
        return links.page_links(self.tables.pagelinks, self.targets, self.namespace)

    @cached_property
    def link_bag(self) -> DataFrame:
        """Resolved links with repeats kept, self-links dropped."""
        return links.resolved_link_bag(self.tables.pagelinks, self.targets, self.hop, self.namespace)

    @cached_property
    def resolved(self) -> DataFrame:
        """Distinct resolved links ``(src, dst)``."""
        return links.distinct_links(self.link_bag)

    @cached_property
    def mutual(self) -> DataFrame:
        """Mutual links ``(page_a, page_b)``."""
        return links.mutual_pairs(self.link_bag)

    @cached_property
    def reciprocal(self) -> DataFrame:
        """Resolved links whose reverse exists, both orientations."""
        return links.both_orientations(self.mutual)

    def mutual_edges(self) -> DataFrame:
        """Mutual links as a generic ``(src, dst)`` edge list."""
        return pairs_to_edges(self.mutual)

    def with_page(self, df: DataFrame, id_col: str, ns_alias: str, title_alias: str | None) -> DataFrame:
        """Attach namespace (and title) of the page whose id is in ``id_col``; nulls when absent."""
        cols = [F.col("page_id").alias(f"_{id_col}"), F.col("page_namespace").alias(ns_alias)]
        if title_alias:
            cols.append(F.col("page_title").alias(title_alias))
        p = self.page.select(*cols)
        return df.join(p, F.col(id_col) == F.col(f"_{id_col}"), "left").drop(f"_{id_col}")
