"""Named datasets under one root folder, in Parquet or JSON Lines.

A ``Workspace`` writes each dataset to ``<root>/<name>``, replacing an earlier
dataset of that name, and reads it back with a declared schema when one is
given. Errors from the underlying reader or writer propagate unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkweave.session import run_folder

FORMATS = ("parquet", "json")


class Workspace:
    """Datasets stored by name under ``root`` in ``fmt`` (``parquet`` or ``json``)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        if fmt not in FORMATS:
            raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str, fmt: str = "parquet") -> Workspace:
        """A workspace in a new folder under the session's checkpoint root."""
        return cls(spark, run_folder(spark, purpose), fmt)

    def path(self, name: str) -> str:
        if not name or name.startswith("/") or ".." in name.split("/"):
            raise ValueError(f"invalid dataset name {name!r}")
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as dataset ``name``, replacing any earlier one; returns its path.

        Rows go to one folder for each value of the ``partition_by`` columns.
        """
        path = self.path(name)
        writer = df.write.mode("overwrite").partitionBy(*partition_by)
        if self.fmt == "json":
            # Keep nulls as explicit fields so every column survives the round trip.
            writer.option("ignoreNullFields", "false").json(path)
        else:
            writer.parquet(path)
        return path

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """Read dataset ``name``; with ``schema`` columns come back in that order and type."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if self.fmt == "json":
            return reader.option("mode", "FAILFAST").json(self.path(name))
        return reader.parquet(self.path(name))

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and continue from the stored copy, cutting its lineage."""
        self.write(df, name)
        return self.read(name, df.schema if self.fmt == "json" else None)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read files that each hold one multi-line JSON array of records.

    The declared ``schema`` fixes column order and types; a field missing from
    every record comes back as a null column. Malformed files raise an error
    instead of yielding null rows. Files are found recursively under ``path``
    and folder names are not read as columns.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .json(path)
    )
