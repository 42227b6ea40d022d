"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which ``run``
stores and reads again as the next stage's documents. All but the last return
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm import mixing, near_duplicates, quality, secret_scan, sentencepiece_codec
from linkweave.llm.names import unused
from linkweave.session import run_folder
from linkweave.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near-duplicates.

    Ids may repeat or be null, so rows are linked and removed by a key of their
    own. It is stored with them, because a second reading could number them
    differently.
    """
    (key,) = unused(docs, "row_key")
    path = f"{run_folder(spark, 'keyed-rows')}/documents"
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    links = near_duplicates.link_documents(spark, rows.select(key, "text"), id_col=key)
    # Nulls come first in the order of structs, so rows with an id are put before them.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    members = links.join(rows.select(key, "doc_id"), key)
    kept = members.groupBy("component_id").agg(F.min(order)[key].alias(key)).select(key)
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with their secrets replaced and their lengths brought up to date."""
    redacted = docs.withColumn("text", secret_scan.redact("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated to raise the share of small sources, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document."""
    return sentencepiece_codec.encode_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``; returns the stored result."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
