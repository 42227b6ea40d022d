"""The training-data operators against plain re-computations, on small invented tables."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import pytest

import corpus_pipeline
from linkweave.llm import (
    chat,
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
from linkweave.llm.vocabulary import read_model, unigram_scores

DOCS = "doc_id long, text string, source string, steps string, row string"
# Column names that the operators might use themselves.
EXTRA = ("steps", "row")


def documents(spark, texts, source="web"):
    return spark.createDataFrame([(i, t, source, *EXTRA) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def prose():
    """Invented sentences; every fourth text is a near copy of the one before it."""
    rng = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mi", "ter", "sun") for b in ("ra", "ne", "tol", "vi", "den", "po")]
    texts = []
    for i in range(60):
        text = texts[-1].split() if i % 4 == 3 else [rng.choice(words) for _ in range(80)]
        if i % 4 == 3:
            text[rng.randrange(len(text))] = "changed"
        texts.append(" ".join(text))
    return [*texts, texts[0], texts[0].upper(), None, "", " \n\t", "one", "one", "two words"]


def test_near_duplicates_equal_all_pairs(spark, prose):
    sets = [set(near_duplicates.shingles(t, 3).tolist()) for t in prose]
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = near_duplicates.link_documents(spark, documents(spark, prose), n_words=3).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}
    assert near_duplicates.link_documents(spark, documents(spark, []), n_words=3).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark, prose):
    same, other, third = prose[0], prose[4], prose[8]
    rows = [(7, same), (7, same), (3, same), (7, other), (None, third), (None, third), (None, same), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "web", *EXTRA) for i, t in rows], DOCS)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(
        [(3, same), (7, other), (None, third), (5, None), (5, None)], key=str)


def test_vector_links_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(30)]
    rows = [(i, v, i % 2) for i, v in enumerate(base)]
    rows += [(100 + i, [x + rng.gauss(0, 0.02) for x in v], i % 2) for i, v in enumerate(base) for _ in range(1)]
    rows += [(200, base[0], None), (201, None, 0), (202, [0.0] * 16, 0), (203, [math.nan] * 16, 0), (204, [], 0)]
    got = {r.vec_id: r for r in vector_duplicates.link_vectors(
        spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    for i in range(30):
        assert (got[i].n_links, got[100 + i].component_id, got[100 + i].kept) == (1, i, False)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 205))


def test_repeated_vectors_count_once(spark):
    rows = [(1, [1.0, 0.0, 0.0], 0)] * 1500 + [(2, [0.0, 1.0, 0.0], 0)] * 2 + [(3, [0.0, 1.0, 0.001], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vector_duplicates.link_vectors(spark, table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 0, 1), (2, 1, 2), (3, 1, 2)]


def test_repeated_documents_stand_for_one(spark, prose, monkeypatch):
    sizes = []
    whole = near_duplicates.block_pairs

    def counted(rows, key, *rest):
        sizes.append(rows.groupBy(key).count().agg({"count": "max"}).first()[0])
        return whole(rows, key, *rest)

    monkeypatch.setattr(near_duplicates, "block_pairs", counted)
    rows = [(7, prose[2])] * 300 + [(8, prose[3]), (9, prose[3].upper())]
    docs = spark.createDataFrame([(i, t, "web", *EXTRA) for i, t in rows], DOCS)
    got = near_duplicates.link_documents(spark, docs, n_words=3).collect()
    assert len(got) == 302 and {r.component_id for r in got} == {7}
    assert max(sizes) <= 3


def test_quality_counts_and_verdicts(spark):
    texts = ["the cat and the dog sat on a mat in the sun", "# # $ % word " * 5, "a b c d e x a b c d e", None, ""]
    got = {r.doc_id: r for r in quality.apply_rules(quality.measure(documents(spark, texts))).collect()}
    assert [got[i].kept for i in range(5)] == [True, False, False, False, False]
    assert (got[2].n_words, got[2].n_repeat_words, got[2].base_failed) == (11, 10, True)
    assert [tuple(r) for r in quality.passing(documents(spark, texts)).collect()] == [(0, texts[0], "web", *EXTRA)]


def test_secret_spans_and_redaction(spark):
    # Invented credentials: none of them opens anything.
    random_string = "q7Zp2LmX9vKc4RtB8nWd5HsJ3yGf"
    texts = [f"é password = hunter22, id {random_string}.", "token: abc", "AKIA" + "Q1" * 8, "ab12" * 6, None, ""]
    got = {r.doc_id: r for r in secret_scan.scan(documents(spark, texts)).select(
        "doc_id", secret_scan.describe(secret_scan.F.col("spans")).alias("spans")).collect()}
    assert [got[i].spans for i in range(6)] == ["assign:2:21,entropy:26:54", "", "access:0:20", "hex:0:24", "", ""]
    assert secret_scan.redacted(texts[0]) == "é [SECRET], id [SECRET]."
    assert secret_scan.find_secrets("id 123e4567-e89b-12d3-a456-426614174000 and internationalisation") == []


def test_secrets_beside_known_shapes_and_placeholders():
    # Invented credentials: none of them opens anything.
    key, access = "q7Zp2LmX9vKc4RtB8nWd5HsJ3yGf", "AKIA" + "Q1" * 8
    assert secret_scan.redacted(f"{access}/{key}") == "[SECRET]/[SECRET]"
    assert secret_scan.redacted(f"{key}/{access}/{key}") == "[SECRET]/[SECRET]/[SECRET]"
    assert secret_scan.redacted(f"repos/example-app/{key}") == "repos/example-app/[SECRET]"
    assert secret_scan.redacted(f"{key}/example={key}") == "[SECRET]/example=[SECRET]"
    assert secret_scan.find_secrets(f"id/example-{key} example/123e4567-e89b-12d3-a456-426614174000") == []


def test_incremental_entropy_equals_direct():
    text = "".join(random.Random(1).choices("abcdefghijklmnop0123456789", k=60)) + "a" * 40

    def entropy(s):
        return -sum(s.count(c) / len(s) * math.log2(s.count(c) / len(s)) for c in set(s))

    high = [i for i in range(len(text) - 23) if entropy(text[i : i + 24]) >= 3.8]
    covered = {i for start in high for i in range(start, start + 24)}
    spans = secret_scan.random_spans(text, 24, 3.8)
    assert {i for start, end in spans for i in range(start, end)} == covered
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_lattice_sums_all_segmentations():
    scores = {"▁": -2.0, "a": -1.5, "b": -2.5, "▁a": -1.0, "ab": -2.0, "ba": -3.0, "▁ab": -4.0}

    def total(text):
        return 1.0 if not text else sum(
            math.exp(scores[text[:i]]) * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in scores)

    lattice = lattice_model.Lattice(scores)
    for word in ("a", "ab", "abba", "bababa"):
        assert lattice.log_probability(word) == pytest.approx(math.log(total("▁" + word)))


def test_document_scores_prefer_the_language_learned(spark, prose):
    docs = documents(spark, [*prose, "zzxq qxzz xqzq"])
    learned = lattice_model.learn(spark, docs, docs.doc_id < 60, read_model())
    got = {r.doc_id: r for r in lattice_model.score_documents(docs, learned).collect()}
    assert len(got) == docs.count() and got[62].n_tokens == 1
    assert got[60].score / got[60].n_tokens > got[len(prose)].score / got[len(prose)].n_tokens
    assert got[len(prose)].n_known == 1


def test_token_counts_equal_best_segmentation(spark):
    scores = {"▁": -2.0, "a": -1.5, "b": -2.5, "▁a": -1.0, "ab": -2.0, "<0x00>": -9.0}

    def best(text):
        return (0.0, 0) if not text else max(
            (scores[text[:i]] + s, n - 1) for i in range(1, len(text) + 1) if text[:i] in scores
            for s, n in [best(text[i:])])

    words = ["", "a", "ab", "abab", "bab", "baab"]
    scores["▁▁▁"] = -3.0
    counter = token_counts.TokenCounter(scores)
    assert counter.count([*words, None]) == [0, *[-best("▁" + w)[1] for w in words[1:]], 0]
    assert counter.count([" ".join(words[1:])]) == [sum(-best("▁" + w)[1] for w in words[1:])]
    for text in ("a   ab", "  a", "a    ", "    "):
        assert counter.count([text]) == [-best("▁" + text.replace(" ", "▁"))[1]]
    assert counter.count(["é"]) == [3]
    assert len(unigram_scores(read_model())) > 30_000


def test_encoding_agrees_with_the_reference_and_decodes(spark):
    texts = ["Hello  world", " a\n\nb ", "x" + " " * 37 + "y", "日本 🙂 é\x00", "<s> </s>", "", None, "12345 " * 3000]
    encoded = sentencepiece_codec.encode_documents(documents(spark, texts))
    got = sentencepiece_codec.decode_documents(encoded).orderBy("doc_id").collect()
    assert all(r.parity and r.lossless for r in got)
    assert [r.decoded for r in got] == [t or "" for t in texts]


def test_mixing_reaches_the_target_shares(spark):
    docs = documents(spark, ["t"] * 4000, "a").union(documents(spark, ["t"] * 400, "b")).union(
        documents(spark, ["t"] * 50, None))
    got = mixing.mix_sources(docs, {"a": 1, "b": 1, "missing": 5}, 4000)
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert got.columns == docs.columns and set(counts) == {"a", "b"}
    assert all(abs(n - 2000) < 350 for n in counts.values())
    assert mixing.mix_sources(docs.limit(0), {"a": 1}).count() == 0


def test_poisson_numbers_invert_the_distribution(spark):
    cases = []
    for mean in (0.01, 2.5, 900.0):
        total = 0.0
        for k in range(int(mean + 4 * math.sqrt(mean)) + 1):
            chance = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            if chance > 1e-6:  # just below and just above the step to k + 1
                cases += [(mean, total + 1e-9, k), (mean, total + chance - 1e-9, k)]
            total += chance
    table = spark.createDataFrame(cases, "mean double, place double, k int")
    got = table.select("k", mixing.poisson_number(table.mean, table.place).alias("n")).collect()
    assert [r.n for r in got] == [r.k for r in got]


def test_mixing_takes_any_number_of_sources(spark):
    docs = spark.range(24_000).selectExpr(
        "id as doc_id", "'t' as text", "if(id < 12000, 'large', concat('site', id)) as source", "0 as name")
    got = mixing.mix_sources(docs, mixing.tempered_weights(docs))
    large = 12_000**0.7 / (12_000**0.7 + 12_000) * 24_000
    counts = {r[0]: r[1] for r in got.groupBy(got.source == "large").count().collect()}
    assert got.columns == docs.columns
    assert abs(counts[True] - large) < 6 * math.sqrt(large) and abs(sum(counts.values()) - 24_000) < 1000


def test_shards_are_stable_and_slots_gapless(spark):
    rows = spark.range(3000).select("id", sharding.shard_of(sharding.F.col("id"), [1, 1, 2]).alias("shard"),
                                    sharding.shard_of(sharding.F.col("id"), [1, 1, 2, 1]).alias("grown"))
    got = sharding.number_slots(spark, rows.repartition(5)).collect()
    sizes = [sum(r.shard == s for r in got) for s in range(3)]
    assert all(r.grown in (r.shard, 3) for r in got) and abs(sizes[2] - 1500) < 150
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(3) for i in range(sizes[s])]


def test_chat_examples_round_trip(spark):
    # Invented turns that quote the template's own markers.
    turns = [(1, 0, "user", r"<|end|> <\|"), (1, 1, "assistant", "<|turn|>hi<"), (1, 2, "user", None), (2, 0, None, "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.prefix_examples(table)
    assert examples.count() == 3
    got = {r.conv_id: r for r in chat.conversation_digest(examples).collect()}
    whole = "".join(f"{role or ''}\n{text or ''}\n" for c, _, role, text in turns if c == 1)
    assert got[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"<|turn|>hi<").hexdigest()
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)
