"""Redirect chains: from every alias to the pages that end its chains.

``final_destinations`` walks backwards from the final pages as a loop of Spark
joins. Each round adds the aliases that lead to the pages or aliases found in
the last one, so a chain of any length is followed and cycles are never entered.
Every round stores only its new rows, which keeps plans small and makes a lost
executor cost at most one round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.session import run_folder

log = logging.getLogger(__name__)


def final_destinations(spark: SparkSession, hop: DataFrame) -> DataFrame:
    """``(alias_id, page_id, hops)`` to the pages that end each alias's chains.

    A final page is reachable in one or more steps and is not itself an alias;
    ``hops`` is the fewest steps. Aliases whose chains all end in cycles have no
    row.
    """
    folder = run_folder(spark, "redirect-chains")
    hop.select("alias_id", "page_id").distinct().write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")
    aliases = steps.select(F.col("alias_id").alias("page_id")).distinct()
    found = steps.join(aliases, "page_id", "left_anti").select("alias_id", "page_id", F.lit(1).alias("hops"))
    paths: list[str] = []
    while True:
        paths.append(f"{folder}/hops_{len(paths) + 1}")
        found.write.parquet(paths[-1])
        latest, reached = spark.read.parquet(paths[-1]), spark.read.parquet(*paths)
        if latest.isEmpty():
            return reached
        log.info("redirect chains: %d hops followed", len(paths))
        found = (
            steps.select("alias_id", F.col("page_id").alias("via"))
            .join(latest.select(F.col("alias_id").alias("via"), "page_id"), "via")
            .select("alias_id", "page_id")
            .distinct()
            .join(reached.select("alias_id", "page_id"), ["alias_id", "page_id"], "left_anti")
            .select("alias_id", "page_id", F.lit(len(paths) + 1).alias("hops"))
        )
