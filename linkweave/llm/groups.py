"""Helpers for tasks that compare the rows of many small groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of ``batches``, which are sorted by ``key``, in tables that split no group."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        others = np.flatnonzero(keys != keys[-1])
        start = others[-1] + 1 if len(others) else 0  # of the last group, which may go on
        if start:
            waiting.append(batch.slice(0, start))
        if waiting and (start or waiting[-1][key][-1].as_py() != keys[-1]):
            yield pa.Table.from_batches(waiting)
            waiting = []
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def group_bounds(keys: np.ndarray, least: int = 2) -> list[tuple[int, int]]:
    """Start and end of each run of equal keys with at least ``least`` rows."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.r_[0, edges], np.r_[edges, len(keys)]
    large = ends - starts >= least
    return list(zip(starts[large].tolist(), ends[large].tolist()))


def smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each position the smallest id that links reach; ``a`` and ``b`` hold the linked positions."""
    label = ids.copy()
    while True:
        lower = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, lower)
        np.minimum.at(label, b, lower)
        if np.array_equal(before, label):
            return label


def block_pairs(rows: DataFrame, key: str, identity: list[str], block_rows: int) -> DataFrame:
    """``rows`` as groups of bounded size in which any two rows with the same ``key`` meet.

    Adds ``group`` (long) and leaves out rows whose key no other row has. Rows
    with a rare key form one group. The rows of a larger one are dealt to blocks of about ``block_rows`` by a hash of the
    ``identity`` columns, and each pair of blocks is a group, so that several
    tasks share the work. ``side`` is -1 for the rows of its first block, 1 for
    those of its second and 0 where a block is paired with itself.
    Rows come partitioned and sorted by ``group``.
    """
    shared = rows.groupBy(key).count().where(F.col("count") > 1)
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    return (
        rows.join(shared, key)
        .withColumn("block", F.pmod(F.xxhash64(*identity), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("group", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("side", F.signum(F.col("block") - F.col("other")).cast("int"))
        .drop("count", "block", "other", key)
        .repartition("group")
        .sortWithinPartitions("group")
    )
