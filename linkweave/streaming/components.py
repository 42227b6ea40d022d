"""Connected-component labels maintained while edges arrive as a stream.

Labels are kept as a log of ``(vertex, component)`` rows, written per
micro-batch; a vertex's current label is the smallest it has been given, so
appending a smaller label is an upsert and labels only ever decrease.

For each micro-batch the new edges are lifted to the current labels of their
ends (a new vertex is its own label), components of that small label graph
are found with the batch components operator, and every vertex whose label
was merged into a smaller one gets a new row. A repeated batch adds the
same rows again, and the query checkpoint records source progress, so a restart
neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkweave import schemas
from linkweave.operators import components as cc
from linkweave.operators.edges import clean_edges
from linkweave.streaming.batch_log import BatchLog

LABEL_SCHEMA = "vertex long, component long"


def _label_log(spark: SparkSession, labels_path: str) -> BatchLog:
    return BatchLog(spark, labels_path, LABEL_SCHEMA, lambda log: log.groupBy("vertex").agg(F.min("component").alias("component")))


def current_labels(spark: SparkSession, labels_path: str) -> DataFrame:
    """Each vertex with its smallest label so far (empty before the first batch)."""
    return _label_log(spark, labels_path).read()


def merge_batch(spark: SparkSession, batch: DataFrame, labels_path: str, batch_id: int) -> None:
    """Fold one micro-batch of edges into the label table."""
    edges = clean_edges(batch)
    if edges.isEmpty():
        return
    log = _label_log(spark, labels_path)
    log.write(cc.merge_edges(spark, log.start_batch(batch_id), edges), batch_id)


def start_components_stream(
    spark: SparkSession,
    edges_dir: str,
    labels_path: str,
    checkpoint_path: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream: edge files appearing under ``edges_dir`` update the labels at ``labels_path``."""
    source = (
        spark.readStream.schema(schemas.EDGES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(edges_dir)
    )
    writer = (
        source.writeStream.foreachBatch(lambda df, batch_id: merge_batch(spark, df, labels_path, batch_id))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
