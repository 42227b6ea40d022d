"""Newly made links, counted by hour while they arrive.

A link edit is on time if it arrives within an hour of being made. Deliveries
are repeated, so on-time rows pass a streaming deduplication whose state is
dropped once no repeat can be on time any more. Each edit is stored once with
its hour; rows that are late or incomplete go to a dataset of their own. Both
datasets and the progress are recorded in checkpoints, so a restart neither
loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

EDIT_SCHEMA = "day date, hour int"


def on_time() -> Column:
    """Whether a row is complete and arrived at most an hour after its link was made."""
    age_ok = (F.col("arrived_at") >= F.col("added_at")) & (F.col("arrived_at") <= F.col("added_at") + F.expr("INTERVAL 1 HOUR"))
    return F.coalesce(age_ok, F.lit(False)) & F.col("pl_from").isNotNull() & F.col("pl_target_id").isNotNull()


def _made_at() -> Column:
    # Stored times may have no zone, which a watermark needs; reading the clock as UTC keeps their order.
    parts = [part("added_at") for part in (F.year, F.month, F.day, F.hour, F.minute)]
    return F.make_timestamp(*parts, F.expr("extract(SECOND FROM added_at)"), F.lit("UTC"))


def start_new_links_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the stream over files that appear under ``source_dir`` in order of arrival.

    On-time edits are stored under ``<out_dir>/edits`` and all other rows under
    ``<out_dir>/set_apart``, each by a query of its own.
    """
    rows = spark.readStream.schema(schema).parquet(source_dir)
    # A little more than an hour, since a row exactly at the watermark counts as late.
    edits = (
        rows.where(on_time())
        .withColumn("made_at", _made_at())
        .withWatermark("made_at", "61 minutes")
        .dropDuplicates(["pl_from", "pl_target_id", "made_at"])
        .select(F.to_date("added_at").alias("day"), F.hour("added_at").alias("hour"))
    )
    queries = []
    for name, found in (("edits", edits), ("set_apart", rows.where(~on_time()))):
        writer = found.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/progress/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(f"{out_dir}/{name}"))
    return queries


def links_per_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(day, hour, n_links)`` for each clock hour in which links were made, so far."""
    edits = spark.read.schema(EDIT_SCHEMA).parquet(f"{out_dir}/edits")
    return edits.groupBy("day", "hour").agg(F.count("*").alias("n_links"))
