"""Round trips of a wiki table through a workspace with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkweave import schemas
from linkweave.sources.tables import read_table
from linkweave.sources.workspace import Workspace


def roundtrip(spark: SparkSession, root: str, name: str, fmt: str) -> DataFrame:
    """Write table ``name`` from ``root`` to a fresh workspace in ``fmt`` and read it back."""
    df = schemas.conform(name, read_table(spark, root, name))
    ws = Workspace.fresh(spark, f"{name}-{fmt}", fmt)
    ws.write(df, name)
    return ws.read(name, schemas.WIKI_SCHEMAS[name])
