"""Assigning records to weighted shards by rendezvous hashing.

Each record scores every shard from a hash of its key and the shard number,
scaled by the shard's weight, and goes to the shard with the highest score. The
key and the shards alone decide, so any task computes the same answer without
coordination. Adding a shard moves records only into that shard, and removing
one moves only its own records.

``number_slots`` numbers the records of each shard without gaps. A shard can be
far larger than one task, so no shard is gathered: the assigned rows are stored
sorted by shard, each stored file counts its rows per shard, and a record's
slot is the count in earlier files plus its place in its own file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkweave.llm.names import unused
from linkweave.session import run_folder


def shard_of(key: Column, weights: int | Sequence[float]) -> Column:
    """The shard (int, from 0) of ``key``.

    ``weights`` is a number of equal shards or one positive weight per shard;
    a shard receives records in proportion to its weight. A null key counts as
    a key of its own, so all records without one share a shard.
    """
    shares = [1.0] * weights if isinstance(weights, int) else [float(w) for w in weights]
    if not shares or min(shares) <= 0:
        raise ValueError("shards need positive weights")

    def score(weight: Column, shard: Column) -> Column:
        # The upper 52 bits of the hash as a number strictly between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + F.lit(0.5)) / F.lit(2.0**52)
        return F.struct((-weight / F.log(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.array(*[F.lit(w) for w in shares]), score))["shard"]


def number_slots(spark: SparkSession, records: DataFrame, shard_col: str = "shard") -> DataFrame:
    """``records`` with ``slot`` (long): each shard's records numbered from 0 without gaps.

    The rows are written once under the session's checkpoint folder and read
    back, so the numbers stay the same when tasks are repeated. Their order
    within a shard has no meaning.
    """
    file_col, row_col, first_col, count_col, offset_col = unused(records, "file", "row", "first", "n", "offset")
    path = run_folder(spark, "shards")
    records.sortWithinPartitions(shard_col).write.parquet(path)
    stored = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_path").alias(file_col), F.col("_metadata.row_index").alias(row_col)
    )
    runs = stored.groupBy(shard_col, file_col).agg(F.min(row_col).alias(first_col), F.count("*").alias(count_col))
    earlier = Window.partitionBy(shard_col).orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        F.col(shard_col).alias(count_col),
        F.col(file_col).alias(offset_col),
        (F.coalesce(F.sum(count_col).over(earlier), F.lit(0)) - F.col(first_col)).alias(first_col),
    )
    same_run = (F.col(shard_col) == F.col(count_col)) & (F.col(file_col) == F.col(offset_col))
    return stored.join(offsets, same_run).select(
        *[F.col(c) for c in records.columns], (F.col(row_col) + F.col(first_col)).alias("slot")
    )
