"""A table that a stream adds rows to, batch by batch, and reads again in each batch.

Every batch has a folder named after its id. A batch that is repeated after a failure
starts from what earlier batches stored and adds the same rows again, which merging
makes one. So that a batch need not open the folders of all batches since the stream
began, the rows so far are merged into a snapshot every ``SPAN`` batches. A reader takes
the latest snapshot that is fully written and the few batches after it. Nothing is
overwritten or deleted: a reader that has begun keeps the files it started with.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators.checkpoints import latest_checkpoint, record_checkpoint

SPAN = 50  # batches between two snapshots


class BatchLog:
    """The rows of ``schema`` that batches have added under ``path``; ``merge`` drops repeated and outdated ones."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame] = DataFrame.distinct):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge

    def read(self, before_batch: int | None = None) -> DataFrame:
        """The merged rows so far (none before the first batch).

        With ``before_batch`` only earlier batches count, so a batch that is
        repeated does not start from the rows of its earlier attempt.
        """
        first, snapshot = latest_checkpoint(self.spark, self.path) or (0, None)
        rows = self.spark.read.schema(self.schema).parquet(snapshot) if snapshot else self.spark.createDataFrame([], self.schema)
        try:
            added = self.spark.read.schema(f"{self.schema}, batch_id long").parquet(f"{self.path}/since_{first}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return rows
        if before_batch is not None:
            added = added.where(F.col("batch_id") < before_batch)
        return self.merge(rows.unionByName(added.drop("batch_id")))

    def start_batch(self, batch_id: int) -> DataFrame:
        """The merged rows of all batches before ``batch_id``, which is about to be written."""
        latest, _ = latest_checkpoint(self.spark, self.path) or (0, None)
        if batch_id - latest >= SPAN:
            snapshot = f"{self.path}/snapshot_{batch_id}-{uuid.uuid4().hex[:12]}"  # not that of a job that stopped half-way
            self.read(before_batch=batch_id).write.parquet(snapshot)
            record_checkpoint(self.spark, self.path, batch_id, snapshot, "")
        return self.read(before_batch=batch_id)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that ``batch_id`` adds."""
        latest, _ = latest_checkpoint(self.spark, self.path) or (0, None)
        rows.write.mode("append").parquet(f"{self.path}/since_{latest}/batch_id={batch_id}")
