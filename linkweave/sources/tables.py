"""Loading the wiki link tables and the generic edge list.

A table named ``t`` is read from ``<root>/t.parquet`` (a file or a folder of
part files) or, failing that, from the folder ``<root>/t``. A missing table
raises an error before any stage runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave import schemas

WIKI_TABLES = ("page", "linktarget", "redirect", "pagelinks")


class MissingTableError(FileNotFoundError):
    """An input table is absent under the given root."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    root = root.rstrip("/")
    errors = []
    for path in (f"{root}/{name}.parquet", f"{root}/{name}"):
        try:
            return spark.read.parquet(path)
        except AnalysisException as exc:
            errors.append(str(exc).splitlines()[0])
    raise MissingTableError(f"table {name} not found under {root}: {'; '.join(errors)}")


@dataclass(frozen=True)
class WikiTables:
    """The four raw tables of a wiki link dump, conformed to their schemas."""

    page: DataFrame
    linktarget: DataFrame
    redirect: DataFrame
    pagelinks: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WIKI_TABLES}


def load_wiki(spark: SparkSession, root: str, raw: bool = False) -> WikiTables:
    """Load page, linktarget, redirect and pagelinks from ``root``.

    With ``raw`` the tables keep their stored columns and types; otherwise
    required columns are checked and cast (see ``schemas.conform``).
    """
    frames = {}
    for name in WIKI_TABLES:
        df = read_table(spark, root, name)
        frames[name] = df if raw else schemas.conform(name, df)
    return WikiTables(**frames)


def load_edges(spark: SparkSession, root: str, name: str = "link_edges") -> DataFrame:
    """Load a generic edge list with ``src`` and ``dst`` columns, by name."""
    df = read_table(spark, root, name)
    return df.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))


def store_by_key(df: DataFrame, name: str, path: str, key: str, spread: str, n_tasks: int = 0) -> DataFrame:
    """Store ``df`` as table ``name`` under ``path``, bucketed and sorted by ``key``; replaces a table of that name.

    Joins and aggregations on ``key`` then need no shuffle, and a filter on one key
    reads one bucket. The rows of a frequent key are written by several tasks, by ranges of ``spread``.
    There are as many tasks as buckets, or ``n_tasks`` if that is more.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.hash(key), F.lit(buckets))  # as Spark assigns them, so that a task writes few files
    dealt = df.repartitionByRange(max(buckets, n_tasks), bucket, spread)
    dealt.write.mode("overwrite").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)


def register(tables: WikiTables, cache: bool = False) -> WikiTables:
    """Register each table as a temporary view under its own name.

    With ``cache`` each table is also persisted (memory, spilling to disk), as
    a job does when several stages reread the same inputs. Caching is opt-in:
    it stores every column, while the stages read only a few.
    """
    registered = {}
    for name, df in tables.as_dict().items():
        if cache:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
        df.createOrReplaceTempView(name)
        registered[name] = df
    return WikiTables(**registered)


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table, one row per table.

    Each count is one aggregation over its table; the four are unioned into
    one small result, so Spark runs them as a single job.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name.lower()).alias("table_name"),
            F.col("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
