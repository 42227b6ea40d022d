"""Counting subword tokens by dynamic programming over a trie of pre-tokens.

A text is cut before each run of spaces into pre-tokens, with the vocabulary's word
marker for every space. A pre-token's best segmentation under a unigram vocabulary is
the one with the highest sum of piece scores. The best score of a prefix does
not depend on what follows, so pre-tokens with a common prefix share its
scores: the distinct pre-tokens of a batch are visited in the order of a trie,
each prefix is scored once, and the token count is stored where a pre-token
ends. Frequent words thus cost one look-up per occurrence.

Batches are bounded in bytes and independent of each other; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.vocabulary import MARKER, unigram_scores

BYTE_PIECE = re.compile("<0x[0-9A-F]{2}>")
PRE_TOKEN = re.compile(" *[^ ]+| +")
# Size of the pre-tokens whose counts a task remembers before it starts afresh, with ENTRY bytes for each one besides
# its characters. Text without spaces makes long ones.
REMEMBERED_BYTES, ENTRY = 64 << 20, 120
CHARS_AT_ONCE = 8 << 20  # of the texts whose pre-tokens are counted together
IMPOSSIBLE = float("-inf")


class TokenCounter:
    """Token counts of pre-tokens under the unigram scores of a vocabulary."""

    def __init__(self, scores: dict[str, float]):
        pieces = {p: s for p, s in scores.items() if not BYTE_PIECE.fullmatch(p)}
        # Every ending of a piece, so that a search to the left stops where no piece can match.
        self.endings = {p[i:]: IMPOSSIBLE for p in pieces for i in range(len(p))} | pieces
        # A character outside the vocabulary is spelled in bytes, at the lowest score for each.
        self.byte_score = min(scores.values())
        self.counts: dict[str, int] = {}
        self.held = 0

    def add(self, words: Iterable[str]) -> None:
        """Store the token count of each word of ``words`` that is not known yet."""
        ending_score = self.endings.get
        best, tokens = [0.0], [0]  # of each prefix of the current trie path
        path = ""
        for word in sorted(words):
            text = word.replace(" ", MARKER)
            shared = 0
            for a, b in zip(path, text):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                top, count = IMPOSSIBLE, 0
                for start in range(end - 1, -1, -1):
                    score = ending_score(text[start:end])
                    if score is None:
                        break
                    if best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                if ending_score(text[end - 1], IMPOSSIBLE) == IMPOSSIBLE:
                    n_bytes = len(text[end - 1].encode())
                    if best[end - 1] + n_bytes * self.byte_score > top:
                        top, count = best[end - 1] + n_bytes * self.byte_score, tokens[end - 1] + n_bytes
                best.append(top)
                tokens.append(count)
            path = text
            self.counts[word] = tokens[-1]
            self.held += ENTRY + 2 * len(word)

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens in each text; none in a null or empty one."""
        result: list[int] = []
        while len(result) < len(texts):
            if self.held > REMEMBERED_BYTES:
                self.counts, self.held = {}, 0
            size, part = 0, []
            for text in texts[len(result) :]:
                # Encoding puts a space before the first word.
                part.append(PRE_TOKEN.findall(f" {text}") if text else [])
                size += len(text or "")
                if size > CHARS_AT_ONCE:
                    break
            self.add(set(chain.from_iterable(part)).difference(self.counts))
            result += [sum(map(self.counts.__getitem__, words)) for words in part]
        return result


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``n_tokens`` (long) for each document, under the vocabulary of ``model``."""

    @F.arrow_udf("bigint")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(unigram_scores(model))
        for batch in batches:
            yield pa.array(counter.count(batch.to_pylist()), pa.int64())

    return docs.select(id_col, tokens(text_col).alias("n_tokens"))
