"""Mixing document sources to target weights by Poisson replication.

A source that should supply ``t`` documents and has ``n`` repeats each of them
``t / n`` times on average. How often a given document occurs is a Poisson
number with that mean, found by inverting the distribution at a uniform number
hashed from the document's key and a seed. Every task therefore draws the same
number for a document again, and no document has to know about the others.
The copies are then shuffled globally: a hash of key and copy number decides
partition and order, which also spreads a large source over all partitions.

Only built-in functions run. Sources may be as many as the documents: their
counts and weights are a table that is joined to the documents, and the driver
sees its totals only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm.names import unused
from linkweave.session import run_folder


def tempered_weights(docs: DataFrame, source_col: str = "source", exponent: float = 0.7) -> DataFrame:
    """``(source, weight)`` with each source's document count to the power ``exponent``.

    An exponent below 1 raises the share of small sources.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    return counts.select("source", F.pow("n", F.lit(exponent)).alias("weight"))


def poisson_number(mean: Column, uniform: Column) -> Column:
    """The Poisson number with this mean at a place in [0, 1): how many k have ``P(X <= k) <= uniform``."""
    # Beyond the last k the rest is below double precision.
    last = F.ceil(mean + 9 * F.sqrt(mean) + 12).cast("int")
    start = F.struct((-mean).alias("log_chance"), F.lit(0.0).alias("total"), F.lit(0).alias("n"))

    def step(state: Column, k: Column) -> Column:
        total = state["total"] + F.exp(state["log_chance"])
        return F.struct(
            (state["log_chance"] + F.log(mean / (k + 1))).alias("log_chance"),
            total.alias("total"),
            (state["n"] + (total <= uniform).cast("int")).alias("n"),
        )

    return F.aggregate(F.sequence(F.lit(0), last), start, step, lambda state: state["n"])


def _hash(docs: DataFrame, key_col: str, *salts: Column) -> Column:
    # Rows without a key are told apart by their other columns.
    hashable = [f.name for f in docs.schema.fields if "map" not in f.dataType.simpleString()]
    return F.when(F.col(key_col).isNull(), F.xxhash64(*salts, *hashable)).otherwise(F.xxhash64(*salts, key_col))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    size: int | None = None,
    *,
    key_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Documents repeated so that each source holds its share of ``weights``, in random order.

    ``weights`` is a mapping or a table ``(source, weight)`` with one row for each source.
    ``size`` is the expected number of rows (default: as many as the named
    sources have). Sources without a positive weight are left out; None names
    the rows whose source is null. The columns are those of ``docs``. Rows that
    share a key are repeated equally often.
    """
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        kind = docs.schema[source_col].dataType
        fields = [T.StructField("source", kind), T.StructField("weight", T.DoubleType())]
        weights = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], T.StructType(fields))
    name_col, mean_col, copy_col, order_col = unused(docs, "name", "mean", "copy", "order")
    counts = docs.groupBy(F.col(source_col).alias(name_col)).agg(F.count("*").alias("n"))
    # Stored, so that its size is known when the join with the documents is planned.
    path = f"{run_folder(spark, 'source-mix')}/sources"
    named = counts.join(weights.where("weight > 0"), F.col(name_col).eqNullSafe(F.col("source")))
    named.select(name_col, "n", "weight").write.parquet(path)
    sources = spark.read.parquet(path)
    n_docs, total_weight = sources.agg(F.sum("n"), F.sum("weight")).first()
    target = n_docs if size is None else size
    if not n_docs or not target:
        return docs.limit(0)
    means = sources.select(name_col, (F.lit(float(target)) * F.col("weight") / total_weight / F.col("n")).alias(mean_col))

    uniform = F.shiftrightunsigned(_hash(docs, key_col, F.lit(seed)), 11) / F.lit(2.0**53)
    repeated = (
        docs.join(means, F.col(source_col).eqNullSafe(F.col(name_col)))
        .withColumn(copy_col, poisson_number(F.col(mean_col), uniform))
        .where(F.col(copy_col) > 0)
        .withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col(copy_col))))
        .withColumn(order_col, _hash(docs, key_col, F.lit(seed + 1), F.col(copy_col)))
    )
    return repeated.repartition(order_col).sortWithinPartitions(order_col).select(*docs.columns)
