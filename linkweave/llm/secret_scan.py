"""Finding secrets in texts: known shapes and strings of high entropy.

Three patterns catch secrets by shape: assignments to names such as
``password``, cloud access keys and long hexadecimal strings. Other secrets are
random strings. Candidates are long runs of one character class; a window
slides over each, and the Shannon entropy inside it is kept up to date from the
counts of the character that enters and the one that leaves. The parts of a
candidate that windows above the class's threshold cover are reported unless
the allow list knows it. Where a candidate holds a secret of known shape or a
placeholder such as ``example``, the parts beside them are candidates of their
own. The allow list never suppresses the three patterns.

Spans are counted in code points, their end is exclusive, and a null text has
none. Texts are scanned whole, in Arrow batches, one text at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")
MIN_ASSIGNED, MIN_ACCESS = 6, 20


class CharacterClass(NamedTuple):
    """Candidate strings of one alphabet and the entropy (bits a character) that marks them as random."""

    candidate: re.Pattern
    window: int
    threshold: float


# A random window of 24 letters and digits has 4.2 bits on average, words of a language below 3.7.
CLASSES = (
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 24, 3.9),
    CharacterClass(re.compile(r"[0-9A-F]{32,}"), 32, 3.2),
)
# Strings that look random but are public: UUIDs, rows of digits, and paths and names made of plain words.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9=_/+-]+"
    r"|[=_/+-]*(([A-Z]?[a-z]{3,}|[A-Z]{3,}|[A-Za-z]{1,3}(?![A-Za-z]))[=_/+-]*)+"
)
# A placeholder makes the segment of a path or the side of an assignment around it public, not its neighbours.
PLACEHOLDER = re.compile(r"EXAMPLE|example|XXXX|xxxx")
SEGMENT = re.compile(r"[^/=]+")


def random_spans(text: str, window: int, threshold: float) -> list[tuple[int, int]]:
    """The parts of ``text`` covered by windows whose entropy reaches ``threshold``, as ``(start, end)``.

    With ``n`` counts ``c`` in a window of ``w`` characters the entropy is
    ``log2(w) - sum(c * log2(c)) / w``, and a step changes two of the counts.
    """
    if len(text) < window:
        return []
    weight = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    counts = Counter(text[:window])
    total = sum(weight[c] for c in counts.values())
    limit = (log2(window) - threshold) * window
    spans = [(0, window)] if total <= limit else []
    for i in range(window, len(text)):
        gone, new = text[i - window], text[i]
        if gone != new:
            total += weight[counts[gone] - 1] - weight[counts[gone]] + weight[counts[new] + 1] - weight[counts[new]]
            counts[gone] -= 1
            counts[new] += 1
        if total <= limit:
            start = i - window + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, overlapping ones as one."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start < result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def open_parts(text: str, start: int, end: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a candidate outside the ``known`` spans (as ``joined`` gives them) and its placeholders."""
    taken = known[bisect_right(known, start, key=lambda s: s[1]) : bisect_left(known, end, key=lambda s: s[0])]
    if PLACEHOLDER.search(text, start, end):
        segments = (m.span() for m in SEGMENT.finditer(text, start, end))
        taken = joined(taken + [s for s in segments if PLACEHOLDER.search(text, *s)])
    for a, b in taken:
        # The separators next to a cut belong to neither side.
        yield start, a - (a > start and text[a - 1] in "/=")
        start = b + (b < end and text[b] in "/=")
    yield start, end


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret in ``text``, sorted; ``kind`` is an index into ``KINDS``."""
    if not text:
        return []
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = joined((start, end) for start, _, end in spans)
    random = []
    for candidate, window, threshold in CLASSES:
        for m in candidate.finditer(text):
            for start, end in open_parts(text, *m.span(), known):
                part = text[start:end]
                if not ALLOWED.fullmatch(part):
                    random += [(start + a, start + b) for a, b in random_spans(part, window, threshold)]
    return sorted(spans + [(start, 3, end) for start, end in joined(random)])


def redacted(text: str | None) -> str | None:
    """``text`` with every secret replaced by ``[SECRET]``; overlapping secrets are replaced together."""
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


SPANS = T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in ("start", "kind", "end")]))
ARROW_SPANS = pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "kind", "end")]))


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Column of the secrets in each text, as ``find_secrets`` gives them."""
    return pa.array([find_secrets(t.as_py()) for t in texts], ARROW_SPANS)


@F.arrow_udf(T.StringType())
def redact(texts: pa.Array) -> pa.Array:
    """Column of the texts with their secrets replaced; a null text stays null."""
    return pa.array([redacted(t.as_py()) for t in texts], pa.string())


def describe(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of the given kinds as ``kind:start:end``, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin([KINDS.index(k) for k in kinds]))
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(chosen, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` for each document."""
    return docs.select(id_col, secret_spans(text_col).alias("spans"))
