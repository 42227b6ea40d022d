"""Queries over whole tables against plain definitions that share no code with the library."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest

from linkweave.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: prose with near copies, odd characters, and keys that open nothing."""
    rng = random.Random(11)
    known = [a + b for a in ("Ba", "ru", "É", "so", "ti") for b in ("lan", "Me", "dor", "ß", "vik", "na")]
    prose = [" ".join(rng.choices(known, k=rng.randrange(40, 120))) for _ in range(25)]
    copies = []
    for text in prose[:12]:
        changed = text.split(" ")
        for _ in range(rng.randrange(1, 4)):
            changed[rng.randrange(len(changed))] = rng.choice(known)
        copies.append(" ".join(changed).swapcase() if rng.random() < 0.3 else " ".join(changed))
    lines = [f"{a}\n\n \n{b}\n{a}\n{a} \n{b}" for a, b in itertools.pairwise(prose[:6])]
    secrets = [
        "PassWord: 'abcdef' and token=short, api_key = \"a.b/c+d=e_f-g\" apikey:123456 secret  :  zzzzzz",
        "AKIA" + "A1" * 7 + " AKIA" + "B2" * 8 + " AKIA" + "C3" * 30 + " passwd=AKIA" + "D4" * 8,
        "x" + "0af9" * 6 + " " + "0af9" * 5 + " token=" + "deadbeef" * 4 + "é🙂 " + "1234567890" * 3,
        "password=password=abcdefg secret=token:123456 ſecret=abcdefgh toKen=abcdefgh",
    ]
    odd = [None, "", " \t\n", "one", "ONE", "one two three", "# * $ % & | < > ##", "a\x0bb\x0cc d e\x1cf", "日本語" * 50]
    return dict(enumerate([*prose, *copies, *lines, *secrets, *odd, "a b c d e f " * 3000, prose[0], prose[0]]))


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def rows_by_id(found, texts):
    rows = found.collect()
    assert len(rows) == len(texts)
    return {r.doc_id: r for r in rows}


def test_components_of_near_duplicates(spark, root, texts):
    sets = {}
    for i, text in texts.items():
        found = words((text or "").translate(LETTERS))
        sets[i] = {tuple(found[k : k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    got = rows_by_id(queries.document_links(spark, root), texts)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert sum(i != c for i, c in component.items()) > 8


def test_quality_counts(spark, root, texts):
    got = rows_by_id(queries.quality_verdicts(spark, root), texts)
    for i, text in texts.items():
        text, found = text or "", words(text)
        windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        failed = len(found) < 10 or 100 * len(repeated) > 20 * len(found)
        expected = (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected, text[:80]
        assert not (r.kept and failed)


def test_secrets_of_known_shape(spark, root, texts):
    names = "password|passwd|secret|token|api_?key"
    either_case = re.sub("[a-z]", lambda c: f"[{c[0]}{c[0].upper()}]", names)
    shapes = [
        ("assign", rf"""(?:{either_case})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    got = rows_by_id(queries.document_secrets(spark, root), texts)
    total = Counter()
    for i, text in texts.items():
        spans = [(m.start(), k, m.end()) for k, (_, shape, least) in enumerate(shapes)
                 for m in re.finditer(shape, text or "") if len(m[1]) >= least]
        counts = Counter(shapes[k][0] for _, k, _ in spans)
        described = ",".join(f"{shapes[k][0]}:{start}:{end}" for start, k, end in sorted(spans))
        r = got[i]
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"]), text
        assert r.base_sha256 == hashlib.sha256(described.encode()).hexdigest()
        assert set(described.split(",")) - {""} <= set(r.spans.split(","))
        total += counts
    assert min(total[name] for name, _, _ in shapes) >= 3


def test_frequency_scores(spark, root, texts):
    tokens = {i: [*words((t or "").translate(LETTERS)), None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(t for i, found in tokens.items() if not held_out[i] for t in found)
    n = sum(counts.values())
    got = rows_by_id(queries.document_scores(spark, root), texts)
    for i, found in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (len(counts) + 1))) for t in found)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(found), sum(t in counts for t in found), n)
        assert r.base_score == pytest.approx(base) and -math.inf < r.score < 0


def test_shard_records(spark, root, texts):
    got = rows_by_id(queries.document_shards(spark, root), texts)
    for i, text in texts.items():
        raw = (text or "").encode()
        assert (got[i]["size"], got[i].text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        assert 0 <= got[i].shard < 40 and got[i].grown_shard in (got[i].shard, 40)
    slots = Counter(r.shard for r in got.values())
    assert {(r.shard, r.slot) for r in got.values()} == {(s, k) for s, n in slots.items() for k in range(n)}


def test_empty_tables_give_empty_results(spark, tmp_path):
    tables = {
        "documents": DOCUMENTS,
        "benchmark": "item_id string, text string",
        "embeddings": "vec_id long, embedding array<float>, label int",
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (
        queries.mixed_documents, queries.document_links, queries.quality_verdicts, queries.document_secrets,
        queries.document_scores, queries.vector_links, queries.token_totals, queries.encoded_documents,
        queries.document_shards, queries.benchmark_overlap, queries.vector_clusters,
    ):
        assert query(spark, str(tmp_path)).count() == 0, query.__name__
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.chat_digests(turns).count() == 0
    assert queries.hard_negatives_of(spark, spark.read.parquet(f"{tmp_path}/embeddings.parquet")).count() == 0
