"""Other languages, texts without spaces, unusual models and large numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from linkweave.llm import lattice_model, near_duplicates, quality, secret_scan, sentencepiece_codec, token_counts, vector_duplicates
from linkweave.llm.vocabulary import read_model


def test_clean_texts_in_other_scripts_pass(spark):
    # Invented sentences of ordinary words.
    russian = "Утром мы вышли из дома и долго шли вдоль реки пока солнце не поднялось над старым мостом "
    greek = "Το πρωί φύγαμε από το σπίτι και περπατήσαμε δίπλα στο ποτάμι μέχρι το παλιό γεφύρι της πόλης"
    more = " ".join(f"{w}{i}" for i in range(5) for w in russian.split())
    listing = " ".join(f"item{i} colour size weight" for i in range(30))
    docs = spark.createDataFrame([(0, russian), (1, greek), (2, more), (3, listing)], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in quality.apply_rules(quality.measure(docs)).collect()}
    assert kept == {0: True, 1: True, 2: True, 3: False}
    longer = quality.apply_rules(quality.measure(docs, stop_words=[*quality.STOP_WORDS, "size"])).where("doc_id = 3")
    assert longer.first().kept


def test_collision_threshold_exists_for_any_number_of_vectors():
    for n in (1, 10**5, 10**8, 10**10):
        lines = vector_duplicates.Lines.plan(0.98, n)
        assert 0 <= lines.needed <= lines.tables * lines.lines_per_table


def test_links_near_the_threshold_equal_all_pairs(spark):
    rng = np.random.default_rng(9)
    base = rng.standard_normal((1200, 16))
    near = base[:300] + rng.standard_normal((300, 16)) * np.linspace(0.1, 0.3, 300)[:, None]
    vectors = np.vstack([base, near])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = units @ units.T - 2 * np.eye(len(units))
    assert 50 < (cosine[1200:] >= 0.98).sum() < 250
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in vector_duplicates.link_vectors(spark, table).collect()}
    assert got == dict(enumerate((cosine >= 0.98).sum(axis=1).tolist()))


def test_trees_keep_unlike_documents_apart_as_the_corpus_grows(monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHALLOW_DOCS", 500)
    rng, met = np.random.default_rng(2), []
    for n in (500, 1000, 2000):
        # A third of the minwise tokens are those of a passage that all documents share.
        minwise = rng.integers(0, 2**63, (n, near_duplicates.COORDINATES), dtype=np.uint64)
        shared = rng.random(minwise.shape) < 0.33
        minwise[shared] = np.broadcast_to(np.arange(minwise.shape[1], dtype=np.uint64), minwise.shape)[shared]
        depth = near_duplicates.tree_depth(n)
        _, leaf = near_duplicates.leaves(minwise, 0.8, depth)
        sizes = np.unique(leaf, return_counts=True)[1]
        met.append((sizes * (sizes - 1)).sum() / 2 / n)
    assert met[2] < 1.5 * met[0]


def test_text_without_spaces_stays_within_the_bound(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_BYTES", 20_000)
    monkeypatch.setattr(token_counts, "CHARS_AT_ONCE", 2000)
    counter = token_counts.TokenCounter({"▁": -1.0, "日": -2.0, "本": -2.0, "日本": -2.5, "<0x00>": -9.0})
    texts = ["日本" * (500 + i) for i in range(60)]
    assert counter.count(texts) == [501 + i for i in range(60)] and counter.held < 30_000


def test_unigram_model_agrees_with_the_library_on_whole_texts(spark):
    # A small model written by hand: nothing is trained.
    model, kinds = model_pb2.ModelProto(), model_pb2.ModelProto.SentencePiece
    pieces = [("<unk>", 0.0, kinds.UNKNOWN), ("<s>", 0.0, kinds.CONTROL), ("</s>", 0.0, kinds.CONTROL)]
    pieces += [(f"<0x{b:02X}>", 0.0, kinds.BYTE) for b in range(256)]
    normal = ["▁", "a", "b", "<", ">", "s", "/", "0", "x", "A", "▁a", "ab", "▁ab", "ba", "▁▁"]
    pieces += [(p, -2.0 - i / 7, kinds.NORMAL) for i, p in enumerate(normal)]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = True
    texts = ["ab ba", "<s> a </s>", "<0x0A>", "trailing ", "  a  b ", "é a\nb", "aab" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for trims in (False, True):
        model.normalizer_spec.remove_extra_whitespaces = trims
        made = model.SerializeToString()
        expected = sentencepiece.SentencePieceProcessor(model_proto=made).encode(texts)
        got = {r.doc_id: r for r in sentencepiece_codec.encode_documents(docs, made).collect()}
        assert [got[i]["ids"] for i in range(len(texts))] == expected and all(r.parity for r in got.values())


def test_whole_texts_encode_as_in_the_library(spark):
    texts = ["def f(x):\n    return  x" + " " * 40 + "# é", "<s> ▁ </s>", " lead and trail  ", "日本語の文章" * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = sentencepiece.SentencePieceProcessor(model_proto=read_model()).encode(texts)
    got = {r.doc_id: r["ids"] for r in sentencepiece_codec.encode_documents(docs).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_text_between_secrets_stays():
    # Invented keys: none of them opens anything.
    key, letters = "q7Zp2LmX9vKc4RtB8nWd5HsJ3yGf", "qWzXpLmKvTcRtBgNyWdHhsJJfyGfUeQa"
    path = "/docs/reference/guide/of/the/common/tools/and/their/settings/"
    cut = secret_scan.redacted(f"{key}{path}{key}")
    assert cut.count("[SECRET]") == 2 and "/guide/of/the/common/tools/" in cut
    assert secret_scan.redacted(f"use {letters} here") == "use [SECRET] here"
    for name in ("getCustomerAccountBalanceByQuarter", "state-of-the-art/machine-learning_toolkit", "A/B/see/also/internationalisation"):
        assert secret_scan.find_secrets(name) == []


def test_word_and_end_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["aa b", "b b aa", "", "cc"])], "doc_id long, text string")
    learned = lattice_model.learn(spark, docs, docs.doc_id < 3, read_model())
    words = {r.word: r for r in learned.words.collect()}
    assert {w: r.n for w, r in words.items()} == {"aa": 2, "b": 3, "cc": 0} and learned.n_tokens == 8
    total = sum(10**r.score for r in words.values()) + 10**learned.end_score
    # 8 tokens of 3 kinds: their share is 8 / 11, and the rest is for all other words.
    assert 8 / 11 < total < 1
    assert words["b"].base == pytest.approx(math.log10(3.5 / (8 + 0.5 * 4)))
    assert words["cc"].score < words["aa"].score < words["b"].score


def test_scores_stay_close_to_plain_frequencies(spark):
    rng = random.Random(6)
    known = [f"{a}{b}" for a in ("sun", "rain", "wind", "snow") for b in ("day", "fall", "light", "storm", "drift")]
    texts = [" ".join(rng.choices(known, k=40) + [rng.choice(known) + rng.choice("sxyz")]) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = lattice_model.score_documents(docs, lattice_model.learn(spark, docs, docs.doc_id < 60, read_model()))
    base, score = scores.where("doc_id >= 60").selectExpr("sum(base_score)", "sum(score)").first()
    assert score > 1.15 * base
