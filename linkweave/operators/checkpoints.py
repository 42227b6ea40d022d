"""Records of the finished rounds of an iterative job, from which a stopped job resumes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "committed"
MANIFEST_SCHEMA = "round int, path string, edges string"


def edges_key(edges: DataFrame) -> str:
    """A key for a set of ``(src, dst)`` rows that does not depend on their order."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.xxhash64("dst", F.lit(1), "src"))).first()
    return ":".join(map(str, row))


def record_checkpoint(spark: SparkSession, folder: str, round_no: int, path: str, key: str) -> None:
    """Note that the table of round ``round_no`` at ``path`` is fully written."""
    row = spark.createDataFrame([(round_no, path, key)], MANIFEST_SCHEMA)
    row.coalesce(1).write.mode("overwrite").json(f"{folder}/{MANIFEST}/round_{round_no}")


def latest_checkpoint(spark: SparkSession, folder: str, key: str | None = None) -> tuple[int, str] | None:
    """The latest fully written ``(round, path)`` under ``folder``, if any.

    Partly written checkpoints have no manifest entry and are never returned.
    With ``key`` (see ``edges_key``) checkpoints of other edges are passed over.
    """
    try:
        manifest = (
            spark.read.schema(MANIFEST_SCHEMA)
            .option("recursiveFileLookup", "true")
            .json(f"{folder}/{MANIFEST}")
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = manifest.where(F.lit(key is None) | (F.col("edges") == key)).orderBy(F.col("round").desc()).first()
    return (row["round"], row["path"]) if row else None
