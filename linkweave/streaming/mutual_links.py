"""Mutual links maintained while ``pagelinks`` arrives as a stream.

``page``, ``linktarget`` and ``redirect`` are static: what they say about link
targets and redirects is stored once when the stream starts. Each arriving link
row is resolved by joins with these tables, and a streaming aggregation remembers
which directions of each page pair have been seen. A batch writes the pairs that
are mutual by then and were not written before; late, reordered or repeated rows
change nothing. Rows of a repeated batch count once, so a restart neither
loses nor repeats a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkweave import schemas
from linkweave.operators import links
from linkweave.sources.tables import read_table
from linkweave.sources.workspace import Workspace
from linkweave.streaming.batch_log import BatchLog

PAIR_SCHEMA = "page_a long, page_b long"


def read_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    """The pairs written so far by the stream."""
    return BatchLog(spark, output_path, PAIR_SCHEMA).read()


def add_pairs(spark: SparkSession, batch: DataFrame, output_path: str, batch_id: int) -> None:
    """Store the pairs of one batch that no earlier batch has stored."""
    log = BatchLog(spark, output_path, PAIR_SCHEMA)
    log.write(batch.join(log.start_batch(batch_id), ["page_a", "page_b"], "left_anti"), batch_id)


def start_mutual_links_stream(
    spark: SparkSession,
    pagelinks_dir: str,
    static_root: str,
    output_path: str,
    checkpoint_path: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream: Parquet files appearing under ``pagelinks_dir`` feed the pairs.

    Pairs are added to the Parquet dataset at ``output_path``;
    ``checkpoint_path`` holds source offsets and the links seen, so a restart
    resumes without losing or repeating input.
    """
    source = (
        spark.readStream.schema(schemas.PAGELINKS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(pagelinks_dir)
    )
    static = {n: schemas.conform(n, read_table(spark, static_root, n)) for n in ("page", "linktarget", "redirect")}
    lookups = Workspace.fresh(spark, "stream-lookups")
    hop = lookups.materialize(links.redirect_map(static["redirect"], static["page"]), "redirects")
    targets = lookups.materialize(links.link_targets(static["linktarget"], static["page"]), "targets")
    pairs = links.mutual_pairs(links.resolved_link_bag(source, targets, hop))
    writer = (
        pairs.writeStream.foreachBatch(lambda df, batch_id: add_pairs(spark, df, output_path, batch_id))
        .option("checkpointLocation", checkpoint_path)
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
