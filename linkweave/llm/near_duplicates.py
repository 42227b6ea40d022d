"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles, and two documents are linked if
their sets' Jaccard similarity reaches a threshold. Equal sets are one document
from the start. For the others the join looks for pairs that meet:

1. Every set gets minwise tokens: for each of ``COORDINATES`` hash functions the
   token with the smallest hash. Two sets agree on one with a chance equal to
   their similarity.
2. A tree branches documents recursively. At each node a hash of the path
   selects about ``1 / similarity`` of the coordinates, and a document moves to
   one child for each, named by its minwise token there. Unlike documents part
   after a few levels; similar ones stay together in some leaf with constant
   probability. Independent trees repeat this until the target recall. Each
   doubling of a large corpus adds a level, which keeps leaves small where many
   documents share some of their text.
3. Inside a leaf all documents are compared by short bit sketches, which leaves
   clusters of probable duplicates.
4. Inside a cluster, links are confirmed on the full shingle sets. Every
   document is compared with all others until those left are known to belong
   together, so a group of thousands of copies takes about one pass.

Leaves and clusters of any size are split into pairs of blocks over many tasks.
Tasks return one row for each document, never the pairs, and texts are read
again only for the documents of clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm.groups import block_pairs, group_bounds, smallest_reachable, whole_groups
from linkweave.llm.words import words_of
from linkweave.operators.components import connected_components
from linkweave.session import run_folder

COORDINATES = 128
DEPTH, SHALLOW_DOCS = 3, 1 << 18  # levels of a tree, and the documents up to which they suffice
MISSED = 1e-4  # chance that a pair at the threshold shares no leaf
LEAF_ROWS, CLUSTER_ROWS = 512, 128  # most documents in a block of a leaf or a cluster
DOCS_AT_ONCE, TOKENS_AT_ONCE = 256, 4096  # bound the arrays that a task holds

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEPS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64)
SHINGLE_FACTORS = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each element (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, n_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``n_words`` words.

    A shorter text is one shingle, and one without words has none.
    """
    words = words_of(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n_words, len(words))
    if not size:
        return hashes
    n = len(words) - size + 1
    joined = np.full(n, size, np.uint64)
    for i in range(size):
        joined = _mix(joined * SHINGLE_FACTORS[i % 64] + hashes[i : i + n])
    return np.unique(joined)


def minwise_tokens(tokens: np.ndarray) -> np.ndarray:
    """For each coordinate the smallest hash of any token."""
    parts = [tokens[i : i + TOKENS_AT_ONCE] for i in range(0, len(tokens), TOKENS_AT_ONCE)]
    return np.min([(part[:, None] * FACTORS).min(axis=0) for part in parts], axis=0)


def tree_depth(n_docs: int) -> int:
    """Levels of the trees for ``n_docs`` documents."""
    return DEPTH + max(0, math.ceil(math.log2(max(n_docs, 1) / SHALLOW_DOCS)))


def n_trees(depth: int) -> int:
    """Trees after which a pair at the threshold has met in a leaf, but for a chance of ``MISSED``."""
    survives = 1.0
    for _ in range(depth):
        # The children that both documents reach are about Poisson distributed with mean 1.
        survives = 1 - math.exp(-survives)
    return math.ceil(math.log(MISSED) / math.log(1 - survives))


def leaves(minwise: np.ndarray, similarity: float, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """``(row, leaf)`` for every leaf that each row of minwise tokens reaches in all trees."""
    chosen = np.uint64(2**64 / (similarity * COORDINATES))
    trees = n_trees(depth)
    row = np.repeat(np.arange(len(minwise)), trees)
    path = np.tile(_mix(np.arange(1, trees + 1, dtype=np.uint64)), len(minwise))
    for _ in range(depth):
        at, coordinate = np.nonzero(_mix(path[:, None] + STEPS) < chosen)
        row = row[at]
        path = _mix(path[at] ^ _mix(minwise[row, coordinate] + STEPS[coordinate]))
    return row, path


def allowed_difference(similarity: float) -> int:
    """Sketch bits in which a linked pair differs at most, but for a chance of one in a million."""
    chance, below, bits = (1 - similarity) / 2, 0.0, -1
    while below < 1 - 1e-6:
        bits += 1
        below += math.comb(COORDINATES, bits) * chance**bits * (1 - chance) ** (COORDINATES - bits)
    return bits


def _signatures(docs: DataFrame, n_words: int, similarity: float, depth: int) -> DataFrame:
    """Per document: set size, a 128-bit key of the set, a sketch and its leaves."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(start, DOCS_AT_ONCE)
                sets = [shingles(t.as_py(), n_words) for t in batch[1]]
                filled = [i for i, s in enumerate(sets) if len(s)]
                minwise = np.array([minwise_tokens(sets[i]) for i in filled], np.uint64).reshape(-1, COORDINATES)
                bits = np.packbits(_mix(minwise + STEPS) >> np.uint64(63) == 1, axis=1)
                row, leaf = leaves(minwise, similarity, depth)
                paths = np.split(leaf.view(np.int64), np.searchsorted(row, np.arange(1, len(filled))))
                keys, sketches, found = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                for i, sketch, own in zip(filled, bits, paths):
                    keys[i], sketches[i], found[i] = xxhash.xxh3_128_digest(sets[i]), sketch.tobytes(), own
                yield pa.record_batch(
                    [
                        batch[0],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(sketches, pa.binary()),
                        pa.array(found, pa.list_(pa.int64())),
                    ],
                    ["id", "size", "set_key", "sketch", "leaves"],
                )

    return docs.mapInArrow(signed, "id long, size long, set_key binary, sketch binary, leaves array<long>")


def _roots(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], np.int64)] * 2
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["id", "root"])


def _alike_in_leaves(rows: pa.Table, similarity: float) -> pa.RecordBatch:
    """``(id, root)`` of documents whose sketches and sizes allow a link with another in their leaf."""
    ids, sizes = rows["id"].to_numpy(), rows["size"].to_numpy()
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(-1, COORDINATES // 64)
    limit = allowed_difference(similarity)

    def alike(a: np.ndarray | slice, b: np.ndarray | slice) -> np.ndarray:
        close = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=-1, dtype=np.int32) <= limit
        return close & (np.minimum(sizes[a], sizes[b]) >= similarity * np.maximum(sizes[a], sizes[b]))

    bounds = np.array(group_bounds(rows["group"].to_numpy()), np.int64).reshape(-1, 2)
    pairs = bounds[bounds[:, 1] - bounds[:, 0] == 2, 0]
    pairs = pairs[alike(pairs, pairs + 1)]
    found = [(np.maximum(ids[pairs], ids[pairs + 1]), np.minimum(ids[pairs], ids[pairs + 1]))]
    for start, end in bounds[bounds[:, 1] - bounds[:, 0] > 2]:
        every = np.arange(start, end)
        a, b = np.nonzero(alike(every[:, None], every[None, :]))
        roots = smallest_reachable(ids[start:end], a, b)
        linked = roots != ids[start:end]
        found.append((ids[start:end][linked], roots[linked]))
    return _roots(found)


def exact_roots(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest id that links reach from each set, a link being a similarity of ``percent`` or more.

    One set at a time is compared with all others. Sets of small components go
    first, and the search ends when all sets not compared yet are in one.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    roots, waiting = ids.copy(), np.ones(len(ids), bool)
    while len(np.unique(roots[waiting])) > 1:
        values, counts = np.unique(roots, return_counts=True)
        size_of_root = counts[np.searchsorted(values, roots)]
        row = np.flatnonzero(waiting)[size_of_root[waiting].argmin()]
        waiting[row] = False
        place = np.minimum(np.searchsorted(sets[row], tokens), sizes[row] - 1)
        common = np.add.reduceat(sets[row][place] == tokens, starts, dtype=np.int64)
        linked = np.unique(roots[100 * common >= percent * (sizes + sizes[row] - common)])
        roots[np.isin(roots, linked)] = linked[0]
    return roots


def link_documents(
    spark: SparkSession,
    docs: DataFrame,
    *,
    n_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's component of near-duplicates.

    Columns: the id (long), ``n_shingles``, ``component_id`` (the smallest id
    that links reach, the document's own included) and ``kept`` (whether that is
    its own). Documents are linked if ``percent`` of their shingles or more are
    common to both. A text that is null, has no words or has no id links with
    nothing. Rows that repeat an id are each reported.
    """
    similarity = percent / 100
    folder = run_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    named = F.col(id_col).isNotNull()
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.when(named, F.col(text_col)).alias("text"))
    signatures = _signatures(texts, n_words, similarity, tree_depth(docs.count())).withColumn("row", F.monotonically_increasing_id())
    signatures = stored(signatures, "signatures")

    # One row stands for each set of shingles, also where equal rows repeat an id.
    smallest = F.min(F.struct("id", "row"))
    copies = signatures.where("set_key is not null").groupBy("set_key").agg(smallest.alias("s"), F.count("*").alias("n"))
    copies = stored(copies.where("n > 1").select("set_key", F.col("s.id").alias("first"), F.col("s.row").alias("first_row")), "copies")
    members = signatures.join(copies, "set_key", "left").withColumn("first", F.coalesce("first", "id"))
    standing = members.where(F.coalesce("first_row", "row") == F.col("row"))
    leaf_rows = standing.select("id", "row", "size", "sketch", F.explode("leaves").alias("leaf"))

    def compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "group"):
            yield _alike_in_leaves(rows, similarity)

    leaf_groups = block_pairs(leaf_rows, "leaf", ["row"], LEAF_ROWS).drop("row")
    alike = leaf_groups.mapInArrow(compare_leaves, "id long, root long").distinct()
    clusters = connected_components(spark, alike.select(F.col("id").alias("src"), F.col("root").alias("dst")))

    def compare_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "group"):
            ids, column = rows["id"].to_numpy(), rows["text"]
            for start, end in group_bounds(rows["group"].to_numpy()):
                sets = [shingles(t, n_words) for t in column.slice(start, end - start).to_pylist()]
                yield _roots([(ids[start:end], exact_roots(ids[start:end], sets, percent))])

    # Clusters grow with the corpus, so they are merged with the texts and never broadcast.
    clustered = clusters.select(F.col("vertex").alias("id"), F.col("component").alias("cluster"))
    candidates = texts.join(clustered.hint("merge"), "id").dropDuplicates(["id", "text"])
    confirmed = block_pairs(candidates, "cluster", ["id", "text"], CLUSTER_ROWS).mapInArrow(compare_texts, "id long, root long")
    links = confirmed.where("id != root").distinct().select(F.col("id").alias("src"), F.col("root").alias("dst"))
    components = connected_components(spark, links)
    component = F.coalesce("component", "first")
    return members.join(components, F.col("first") == F.col("vertex"), "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
