"""Session settings and shared storage locations.

The engine never creates its own ``SparkSession``; callers pass one in.
``configure`` applies the settings the jobs rely on at scale, and
``checkpoint_root`` finds the shared folder where iterative jobs write
their intermediate tables.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings for large inputs. Adaptive execution re-plans each stage from
# runtime sizes: it coalesces small shuffle partitions, turns a join into a
# broadcast only when the measured side is small, and splits skewed join
# partitions (one link target can hold a tenth of all links).
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join even where the next aggregation could have reused its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}

# A task keeps the rows that it sorts or groups in memory. With these settings their number doesn't grow with the tables.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}
ROWS_PER_TASK = 1_000_000


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply the runtime settings the jobs are tuned for; returns ``spark``."""
    for key, value in {**SCALE_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int) -> Iterator[int]:
    """Jobs started inside divide ``n_rows`` rows among as many tasks as it takes to keep each small.

    Gives that number of tasks, which is at least ``spark.sql.shuffle.partitions``. Earlier settings come back at the end.
    """
    n_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROWS_PER_TASK))
    settings = {**SMALL_TASKS, "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_tasks)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield n_tasks
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). On a cluster it must be set, because executors
    anywhere must be able to read what others wrote. With a local master the
    driver's disk is the only storage, so an unset folder is replaced by a
    fresh temporary one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="linkweave-ckpt-")
        sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() or root).rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
        "that every executor can read"
    )


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/linkweave/{purpose}-{uuid.uuid4().hex[:12]}"
