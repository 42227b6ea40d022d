"""The training-data operators applied to whole tables, with production settings.

Each function takes ``(spark, root)`` and reads its table under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm import (
    centroids,
    chat,
    decontamination,
    hard_negatives,
    lattice_model,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    sentencepiece_codec,
    sharding,
    token_counts,
    vector_duplicates,
)
from linkweave.llm.vocabulary import read_model
from linkweave.sources.tables import read_table

SHARDS = 40


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents with small sources repeated more often, in random order."""
    docs = read_table(spark, root, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's counts, the quality rules it breaks and whether it is kept."""
    return quality.apply_rules(quality.measure(read_table(spark, root, "documents")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secret_scan.scan(read_table(spark, root, "documents"))
    base = secret_scan.KINDS[:3]

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(secret_scan.KINDS)],
        F.sha2(secret_scan.describe(F.col("spans"), base), 256).alias("base_sha256"),
        secret_scan.describe(F.col("spans")).alias("spans"),
    )


def held_out(id_col: str = "doc_id"):
    """Whether a document is in the fifth that models do not learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log-probability under a lattice model of the documents not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    learned = lattice_model.learn(spark, docs, ~held_out(), read_model())
    return lattice_model.score_documents(docs, learned).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(learned.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score",
    )


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Each document's component of near-duplicates, on shingles of four words."""
    return near_duplicates.link_documents(spark, read_table(spark, root, "documents"), n_words=4)


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's near-duplicates within its label, as link count and component."""
    return vector_duplicates.link_vectors(spark, read_table(spark, root, "embeddings"))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """The number of subword tokens in each document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), read_model())


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token ids, checked against the reference encoder and decoded again."""
    return sentencepiece_codec.encode_documents(read_table(spark, root, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and slot, and its shard if one more is added."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    records = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
    return sharding.number_slots(spark, records)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Each conversation of ``turns`` formatted for training and read back as a digest."""
    return chat.conversation_digest(chat.prefix_examples(turns))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_passages(spark, docs, read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("overlap.passages", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    return found.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's cluster and squared distance, with the inertia of the cluster and of all."""
    found = centroids.cluster_vectors(spark, read_table(spark, root, "embeddings"), seed=3)
    inertia = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = inertia.collect()  # one row per centroid
    named = spark.createDataFrame(
        [(r[0], r[1], sum(t[1] for t in totals), ",".join(map(str, found.centroids[r[0]].tolist()))) for r in totals],
        "cluster int, cluster_inertia long, inertia long, places string",
    )
    return found.assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("places", 256).alias("centroid_sha256")
    )


def hard_negatives_of(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Hard negatives for one in a hundred of the labelled ``vectors``."""
    return hard_negatives.mine_negatives(spark, vectors, F.col("vec_id") % 100 == 0)
