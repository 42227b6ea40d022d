"""Passages of benchmark items against a plain search of every window, on small invented texts."""

from __future__ import annotations

import random
import re

import pytest

from linkweave.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, overlap string"  # a column that the result replaces
ITEMS = "item_id long, text string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    """Number of words, numbers of the words in passages, and the items they are from."""
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        length = min(len(item_words), 10)
        windows = {tuple(item_words[i : i + length]) for i in range(len(item_words) - length + 1)} if length else set()
        for i in range(len(doc) - length + 1):
            if tuple(doc[i : i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(item)
    return len(doc), hit, sorted(str(i) for i in found if i is not None)


@pytest.fixture(scope="module")
def tables():
    """Texts of few different words, so that blocks of words are shared and windows overlap."""
    rng = random.Random(11)
    prose = [" ".join(rng.choices(["ab", "cd", "É", "日本", "x1", "Of"], k=n)) for n in (25, 40, 12, 10, 9, 3, 1)]
    items = [*enumerate(prose), (7, prose[0]), (None, "quite another short one"), (8, None), (9, " .,; "), (10, "")]
    texts = [" ".join(rng.choices(prose, k=4)) for _ in range(20)]
    texts += [prose[1].upper().replace(" ", "--"), " ".join(rng.choices(prose[0].split(), k=3000)), "quite another short one!"]
    texts += [" ".join(prose[0].split()[3:12]), None, "", " \n", "word" * 1000, texts[0], texts[0]]
    return texts, items


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 4000])
def test_passages_equal_plain_search(spark, tables, part_bytes, monkeypatch):
    monkeypatch.setattr(decontamination, "SLICE_BYTES", 50)
    texts, items = tables
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOCS).coalesce(2)
    found = decontamination.find_passages(spark, docs, spark.createDataFrame(items, ITEMS), part_bytes=part_bytes)
    assert found.columns == docs.columns
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        passages = [(p.start, p.end) for p in row.overlap.passages]
        assert all(a[1] < b[0] for a, b in zip(passages, passages[1:]))
        hit = {i for start, end in passages for i in range(start, end)}
        assert (row.overlap.n_words, hit, row.overlap["items"]) == expected(row.text, items)


def test_slices_keep_every_window_whole(monkeypatch):
    monkeypatch.setattr(decontamination, "SLICE_BYTES", 7)
    text = b" ".join(b"%d" % i for i in range(200))
    slices = list(decontamination.word_slices(text, 9))
    assert len(slices) > 10 and all(part == text.split()[first : first + len(part)] for first, part in slices)
    seen = {(first + i) for first, part in slices for i in range(len(part) - 9)}
    assert seen == set(range(191))


def test_long_items_are_cut_without_losing_a_window(spark):
    text = " ".join(map(str, range(500)))
    items = spark.createDataFrame([(1, text)], ITEMS)
    parts = list(decontamination.benchmark_parts(items, "item_id", "text", 2560))
    windows = {tuple(p.words[i : i + 10]) for part in parts for p in part for i in range(len(p.words) - 9)}
    every = text.encode().split()
    assert len(parts) > 5 and windows == {tuple(every[i : i + 10]) for i in range(491)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c", "old")], DOCS), spark.createDataFrame([], ITEMS)
    row = decontamination.find_passages(spark, docs, items).first().overlap
    assert (row.n_words, row.passages, row["items"]) == (3, [], [])
    assert decontamination.find_passages(spark, docs.limit(0), items).count() == 0
