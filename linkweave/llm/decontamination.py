"""Finding passages of benchmark items in documents by Wu-Manber search.

Texts count as sequences of words, with ASCII upper case lowered and ASCII
punctuation as white space. The patterns are all windows of ten consecutive item
words; an item with fewer words is one shorter pattern. All are searched at once:

* A block is the last three words of a window's place in the document. The shift
  table says how far the search can jump on from a block before a pattern could
  end, which is eight words for a block that no pattern holds.
* Where the shift is zero, the block and the window's first word choose a bucket of
  patterns, and these are compared with the document word by word.

Patterns of different lengths have tables of their own, so that a short item does
not shorten the jumps for the rest. A task holds tables for ``PART_BYTES`` of items
at most. A larger benchmark is searched part by part, with the documents and what
was found so far stored in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.session import run_folder

WINDOW = 10
BLOCK = 3
PART_BYTES = 128 << 20  # of item words in a task, with what Python needs to hold them
WORD_BYTES = 64  # what a task holds for each item word besides its letters
SLICE_BYTES = 1 << 20  # of a document split into words at once

# What each byte of a text counts as: letters of words, lower-cased, or a space.
_LETTERS = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_PLAIN = bytes(b if b in _LETTERS else 32 for b in bytes(range(256)).lower())

FOUND = "struct<n_words: bigint, passages: array<struct<start: bigint, end: bigint>>, items: array<string>>"
ARROW_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


class Piece(NamedTuple):
    """Consecutive words of an item."""

    item: str | None
    words: list[bytes]


def plain(text: str | None) -> bytes:
    """``text`` in lower-case words and white space only."""
    return text.encode().translate(_PLAIN) if text else b""


class Patterns:
    """All windows of ``length`` words in ``pieces``, ready to be searched for."""

    def __init__(self, pieces: list[Piece], length: int):
        self.length, self.block = length, min(BLOCK, length)
        self.words = [word for piece in pieces for word in piece.words]
        sizes = np.array([len(piece.words) for piece in pieces])
        self.items, self.ends = [piece.item for piece in pieces], sizes.cumsum()
        place = np.arange(len(self.words)) - (self.ends - sizes).repeat(sizes)  # of each word in its piece
        left = sizes.repeat(sizes) - place  # words from here to the piece's end
        self.mask = (1 << max(10, int(4 * len(self.words)).bit_length())) - 1
        hashes = np.array([self.slot(i + self.block) for i in range(len(self.words))], np.int64)

        # A block that ends k words into a piece can end a window after length - k more words, or at once.
        whole = left >= self.block
        to_go = np.maximum(length - self.block - place, 0)
        shift = np.full(self.mask + 1, length - self.block + 1, np.uint8)
        np.minimum.at(shift, hashes[whole], to_go[whole].astype(np.uint8))
        self.shift = shift.tobytes()

        starts = np.flatnonzero(left >= length)
        buckets = np.array([self.bucket(self.words, s + length) for s in starts], np.int64)
        self.starts = starts[np.argsort(buckets, kind="stable")].tolist()
        self.first = np.searchsorted(np.sort(buckets), np.arange(self.mask + 2)).astype(np.int32)

    def slot(self, end: int) -> int:
        return hash(tuple(self.words[end - self.block : end])) & self.mask

    def bucket(self, words: list[bytes], end: int) -> int:
        """Where the patterns with the last block and the first word of the window before ``end`` are kept."""
        return hash((words[end - self.length], *words[end - self.block : end])) & self.mask

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """``(end, start)`` of each occurrence: its end in ``words`` and the pattern's start in the items."""
        length, block, mask, shift = self.length, self.block, self.mask, self.shift
        end = length
        while end <= len(words):
            step = shift[hash(tuple(words[end - block : end])) & mask]
            if step:
                end += step
                continue
            bucket = self.bucket(words, end)
            for start in self.starts[self.first[bucket] : self.first[bucket + 1]]:
                if self.words[start : start + length] == words[end - length : end]:
                    yield end, start
            end += 1

    def item(self, start: int) -> str | None:
        return self.items[int(np.searchsorted(self.ends, start, side="right"))]


def word_slices(text: bytes, overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """The words of ``text`` in lists of bounded size, each with the number of its first word.

    A list begins with the last ``overlap`` words of the one before it.
    """
    first, at, carried = 0, 0, []
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES)
        end = len(text) if end < 0 else end
        words = carried + text[at:end].split()
        yield first, words
        carried = words[len(words) - min(overlap, len(words)) :]
        first, at = first + len(words) - len(carried), end


def merged(passages: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``passages`` in order, those that overlap or touch as one."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(passages):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def find_items(text: str | None, patterns: list[Patterns]) -> tuple[int, list[tuple[int, int]], set[str | None]]:
    """Number of words in ``text``, its passages (first word, word after the last) and the items they are from."""
    n_words, passages, items = 0, [], set()
    for first, words in word_slices(plain(text), WINDOW - 1):
        n_words = first + len(words)
        for searched in patterns:
            for end, start in searched.search(words):
                items.add(searched.item(start))
                begin = first + end - searched.length
                if passages and passages[-1][0] <= begin <= passages[-1][1]:
                    passages[-1] = (passages[-1][0], max(passages[-1][1], first + end))
                else:
                    passages.append((begin, first + end))
    return n_words, merged(passages), items


def benchmark_parts(items: DataFrame, item_col: str, text_col: str, part_bytes: int) -> Iterator[list[Piece]]:
    """The items in parts of about ``part_bytes``; a long item is cut so that each window stays whole in one piece."""
    part, held = [], 0
    piece_words = max(WINDOW, part_bytes // (4 * WORD_BYTES))
    for row in items.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        words = plain(row[1]).split()
        for start in range(0, max(len(words) - WINDOW, 0) + 1, piece_words) if words else ():
            piece = Piece(row[0], words[start : start + piece_words + WINDOW - 1])
            part.append(piece)
            held += sum(len(w) + WORD_BYTES for w in piece.words)
            if held >= part_bytes:
                yield part
                part, held = [], 0
    if part:
        yield part


def find_passages(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    column: str = "overlap",
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``docs`` with a struct ``column`` that says which passages stand in ``items`` too.

    Its fields are ``n_words``, ``passages`` (number of the first word, from 0, and of
    the word after the last; passages that touch are one) and ``items`` (ids as
    strings, sorted). An item of fewer than ten words must occur whole. A text that is null
    or has no words has no passages, and such an item is never found. An item
    without an id marks passages but is not named. Rows may repeat; an existing
    column of that name is replaced.
    """
    none = F.struct(F.lit(0).alias("n_words"), F.array().alias("passages"), F.array().alias("items")).cast(FOUND)
    found, folder = docs.withColumn(column, none), None
    parts = benchmark_parts(items, item_col, item_text_col, part_bytes)
    part = next(parts, [])
    for number in count(1):
        found = found.withColumn(column, _searcher(part)(F.col(text_col), F.col(column)))
        part = next(parts, None)
        if part is None:
            return found
        folder = folder or run_folder(spark, "passages")
        found.write.parquet(f"{folder}/part-{number}")
        found = spark.read.parquet(f"{folder}/part-{number}")


def _searcher(part: list[Piece]):
    """A column function that adds the passages of ``part`` to those found before."""
    tables: list[Patterns] = []

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        if part and not tables:  # once per task
            lengths = [min(len(piece.words), WINDOW) for piece in part]
            for length in sorted(set(lengths)):
                tables.append(Patterns([p for p, n in zip(part, lengths) if n == length], length))
        result = []
        for text, known in zip(texts, before.to_pylist()):
            n_words, passages, items = find_items(text.as_py(), tables)
            passages = merged(passages + [(p["start"], p["end"]) for p in known["passages"]])
            named = {*items, *known["items"]} - {None}
            result.append({
                "n_words": n_words,
                "passages": [{"start": start, "end": end} for start, end in passages],
                "items": sorted(named),
            })
        return pa.array(result, ARROW_FOUND)

    return search
