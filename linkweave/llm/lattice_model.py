"""Scoring texts with a subword lattice language model.

A text is a sequence of words and an end. Each word can be segmented into the
pieces of an existing vocabulary in many ways; its probability is the sum over
all of them, computed by a forward recursion in log space. The vocabulary's own
unigram scores weight the segmentations of the training words first, and the
piece counts that result, smoothed by the same scores, give the weights of the
pieces. A word of the training documents has one more edge that spans it whole,
weighted by its count; so the model goes on learning as documents are added, and
pieces are left for what is new. The share of new words among the training tokens
divides the probability between the two, and all words and the end sum to one.

A word's probability is the same wherever it occurs. So distinct words are
counted and scored once, in a table distributed by word. To bring the scores
back to the documents, words that make up more than one in ``FREQUENT`` of the
training tokens go to every task - there can be no more than ``FREQUENT`` of
them - and the others are joined. None of those is frequent enough to make a
join partition large.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A null text is an empty one: only its end is scored. Rows with the same
id count as one document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm.vocabulary import MARKER, unigram_scores
from linkweave.llm.words import words_of
from linkweave.session import run_folder

FREQUENT = 1 << 20
# Size of the distinct words that a task counts before it passes their counts on, with ENTRY bytes for each one
# besides its characters. Text without spaces makes long ones.
COUNTED_BYTES, ENTRY = 48 << 20, 160
END = "</s>"
IMPOSSIBLE = float("-inf")


def _log_add(a: float, b: float) -> float:
    if a < b:
        a, b = b, a
    return a if b == IMPOSSIBLE else a + math.log1p(math.exp(b - a))


class Lattice:
    """The segmentations of words into pieces with the given natural log-probabilities."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # Every ending of a piece, so that a search to the left stops where no piece can match.
        self.endings = {p[i:] for p in scores for i in range(len(p))}

    def edges(self, word: str) -> list[tuple[int, int, float, tuple[str, ...]]]:
        """``(start, end, score, pieces)`` of each piece in the marked word, ordered by end.

        A character outside the vocabulary is one edge made of its byte pieces.
        """
        text = MARKER + word
        found = []
        for end in range(1, len(text) + 1):
            if text[end - 1] not in self.scores:
                pieces = tuple(f"<0x{b:02X}>" for b in text[end - 1].encode())
                found.append((end - 1, end, sum(self.scores[p] for p in pieces), pieces))
            for start in range(end - 1, -1, -1):
                piece = text[start:end]
                if piece not in self.endings:
                    break
                if piece in self.scores:
                    found.append((start, end, self.scores[piece], (piece,)))
        return found

    def forward(self, edges: list, length: int) -> list[float]:
        """The log-probability of each prefix, summed over its segmentations."""
        total = [0.0] + [IMPOSSIBLE] * length
        for start, end, score, _ in edges:
            total[end] = _log_add(total[end], total[start] + score)
        return total

    def log_probability(self, word: str) -> float:
        return self.forward(self.edges(word), len(word) + 1)[-1]

    def expect(self, word: str, times: int, expected: dict[str, float]) -> None:
        """Add to ``expected`` how often each piece occurs in ``times`` occurrences of ``word``."""
        edges = self.edges(word)
        before = self.forward(edges, len(word) + 1)
        after = [IMPOSSIBLE] * (len(word) + 1) + [0.0]
        for start, end, score, _ in reversed(edges):
            after[start] = _log_add(after[start], after[end] + score)
        for start, end, score, pieces in edges:
            share = times * math.exp(before[start] + score + after[end] - before[-1])
            for piece in pieces:
                expected[piece] = expected.get(piece, 0.0) + share


class WordModel(NamedTuple):
    """What the model learned: a table of words and a few totals."""

    words: DataFrame  # word, n (occurrences in training documents), base, score (log10)
    n_tokens: int  # training tokens, ends included
    end_base: float
    end_score: float
    end_known: bool


def _count_words(docs: DataFrame, training: Column, text_col: str) -> DataFrame:
    """``(word, n)`` with partial counts from the training documents; other words have 0."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            return pa.record_batch([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        held = 0
        for batch in batches:
            for learn, text in zip(batch[0], batch[1]):
                words, before = words_of(text.as_py()), len(counts)
                if learn.as_py():
                    counts.update(words)
                else:
                    counts.update(dict.fromkeys(words, 0))
                # No more than all words of the text can be new.
                held += sum(map(len, words)) + ENTRY * (len(counts) - before)
                if held >= COUNTED_BYTES:
                    yield flush()
                    counts.clear()
                    held = 0
        yield flush()

    return docs.select(training, text_col).mapInArrow(counted, "word string, n long")


def _learn_pieces(words: DataFrame, n_ends: int, scores: dict[str, float]) -> dict[str, float]:
    """Piece weights from the words' segmentations under ``scores``, with a weight for the end."""

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, counts = Lattice(scores), {}
        for batch in batches:
            for word, n in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                lattice.expect(word, n, counts)
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.float64())], ["piece", "n"])

    found = words.where("n > 0").select("word", "n").mapInArrow(expected, "piece string, n double")
    # One row for each piece of the vocabulary at most.
    counts = {r["piece"]: r["n"] for r in found.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    prior = len(scores)
    total = sum(counts.values()) + prior + n_ends + 1
    mass = sum(map(math.exp, scores.values()))
    learned = {p: math.log((counts.get(p, 0.0) + prior * math.exp(s) / mass) / total) for p, s in scores.items()}
    return learned | {END: math.log((n_ends + 1) / total)}


def learn(
    spark: SparkSession, docs: DataFrame, training: Column, model: bytes, text_col: str = "text"
) -> WordModel:
    """Learn word counts and piece weights from the rows of ``docs`` where ``training`` holds.

    The words of the other rows are scored too, but add nothing to the model.
    """
    folder = run_folder(spark, "lattice-model")
    counted = _count_words(docs, training, text_col).groupBy("word").agg(F.sum("n").alias("n"))
    counted.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    n_ends = docs.where(training).count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    n_tokens, distinct = totals["n"] + n_ends, totals["distinct"] + (n_ends > 0)
    weights = _learn_pieces(counts, n_ends, unigram_scores(model))
    end = math.exp(weights.pop(END))
    starts = sum(math.exp(s) for p, s in weights.items() if p.startswith(MARKER))
    # The share of tokens that were not new when they came, and what pieces say about the next token being the end.
    seen = n_tokens / max(n_tokens + distinct, 1)
    end_score = math.log10(seen * n_ends / max(n_tokens, 1) + (1 - seen) * end / (starts + end))
    all_weight = n_tokens + 0.5 * (distinct + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(weights)
        for batch in batches:
            score = []
            for word, n in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                spelled = math.log(1 - seen) + lattice.log_probability(word)
                whole = math.log(seen * n / n_tokens) if n else IMPOSSIBLE
                score.append(_log_add(spelled, whole) / math.log(10))
            yield pa.record_batch([batch[0], batch[1], pa.array(score, pa.float64())], ["word", "n", "score"])

    counts.select("word", "n").mapInArrow(scored, "word string, n long, score double").withColumn(
        "base", F.log10((F.col("n") + 0.5) / F.lit(all_weight))
    ).write.parquet(f"{folder}/words")
    return WordModel(
        spark.read.parquet(f"{folder}/words"),
        n_tokens,
        math.log10((n_ends + 0.5) / all_weight),
        end_score,
        n_ends > 0,
    )


def score_documents(docs: DataFrame, learned: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_tokens``, ``n_known`` and the log10 scores ``base_score`` and ``score``.

    ``base_score`` weights whole words by their smoothed training frequency,
    ``score`` is the lattice model's. ``docs`` must be the rows given to ``learn``.
    """
    frequent = learned.words.where(F.col("n") > learned.n_tokens / FREQUENT).select("word", "base", "score").collect()
    table = docs.sparkSession.sparkContext.broadcast({r[0].encode(): (r[1], r[2]) for r in frequent})
    ends = (int(learned.end_known), learned.end_base, learned.end_score)
    names = ["id", "word", "times", "n_tokens", "n_known", "base_score", "score"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums over each document's frequent words, and one for each of its other words."""
        known = table.value
        for batch in batches:
            ids, words, times, sums = [], [], [], []
            for i, text in enumerate(batch[1]):
                counts = Counter(words_of(text.as_py()))
                n, n_known, base, score = 1 + counts.total(), *ends
                rest = []
                for word, k in counts.items():
                    if word in known:
                        n_known += k
                        base += k * known[word][0]
                        score += k * known[word][1]
                    else:
                        rest.append(word)
                # No word holds a space, so this row joins nothing, and such rows do not share a key.
                ids += [i] * (len(rest) + 1)
                words += [b" %d" % i, *rest]
                times += [1, *map(counts.__getitem__, rest)]
                sums += [(n, n_known, base, score)] + [(None,) * 4] * len(rest)
            columns = list(zip(*sums)) or [()] * 4
            yield pa.record_batch(
                [
                    batch[0].take(pa.array(ids, pa.int64())),
                    pa.array(words, pa.binary()).cast(pa.string()),
                    pa.array(times, pa.int64()),
                    *[pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64(), pa.float64()])],
                ],
                names,
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, word string, times long, n_tokens long, n_known long, base_score double, score double"
    rows = docs.select(id_col, text_col).mapInArrow(summed, schema)
    words = learned.words.select("word", "n", F.col("base").alias("word_base"), F.col("score").alias("word_score"))
    joined = rows.join(words, "word", "left").select(
        "id",
        F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        F.coalesce("n_known", F.when(F.col("n") > 0, F.col("times")), F.lit(0)).alias("n_known"),
        F.coalesce("base_score", F.col("times") * F.col("word_base")).alias("base_score"),
        F.coalesce("score", F.col("times") * F.col("word_score")).alias("score"),
    )
    return joined.groupBy(F.col("id").alias(id_col)).agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    )
