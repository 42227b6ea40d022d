"""Random small graphs checked against a brute-force breadth-first search."""

import random
import warnings

import pyarrow.parquet as pq
import pytest

from linkweave.operators import components as cc
from linkweave.schemas import EDGES

from tests.helpers import bfs_labels, changes_per_round, hop_labels


def random_edges(seed: int, n: int = 40, m: int = 45):
    rng = random.Random(seed)
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    # Odd rows: a null end, a repeat, a reversed repeat and a self-loop.
    return edges + [(None, 3), (edges[0][0], None), edges[1], edges[2][::-1], (99, 99)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fixpoint_matches_bfs(spark, seed):
    edges = random_edges(seed)
    df = spark.createDataFrame(edges, EDGES)
    expected = bfs_labels(edges)
    for labels in (
        cc.connected_components(spark, df),
        cc.label_components(spark, df).labels,
        cc.label_components(spark, df, shortcut_labels=False).labels,
    ):
        assert {r["vertex"]: r["component"] for r in labels.collect()} == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_plain_rounds_follow_hop_rule(spark, seed):
    edges = random_edges(seed, n=60, m=55)
    df = spark.createDataFrame(edges, EDGES)
    run = cc.label_components(spark, df, shortcut_labels=False)
    assert run.changes == changes_per_round(edges)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", cc.RoundLimitWarning)
        capped = cc.label_components(spark, df, shortcut_labels=False, max_rounds=2)
    assert {r["vertex"]: r["component"] for r in capped.labels.collect()} == hop_labels(edges, 2)


def test_resume_from_checkpoint(spark, tmp_path):
    edges = [(i, i + 1) for i in range(1, 12)]
    df = spark.createDataFrame(edges, EDGES)
    folder = str(tmp_path / "ckpt")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", cc.RoundLimitWarning)
        first = cc.label_components(spark, df, shortcut_labels=False, max_rounds=4, checkpoint_dir=folder)
    assert first.checkpoints == [f"{folder}/iteration_3"]
    again = cc.label_components(spark, df, shortcut_labels=False, checkpoint_dir=folder, resume=True)
    assert again.first_round == 4
    assert {r["vertex"]: r["component"] for r in again.labels.collect()} == bfs_labels(edges)


def test_depth_is_hop_distance(spark):
    edges = [(5, 2), (2, 9), (9, 7), (7, 3), (10, 11)]
    run = cc.label_components(spark, spark.createDataFrame(edges, EDGES), shortcut_labels=False)
    got = {r["component"]: (r["depth"], r["size"]) for r in cc.component_depths(run).collect()}
    # Component {2, 3, 5, 7, 9}: 2 is smallest; 3 is three hops away via 9 and 7.
    assert got == {2: (3, 5), 10: (1, 2)}


@pytest.mark.parametrize("plain", [True, False])
def test_labels_of_hubs_reach_all_neighbours(spark, monkeypatch, plain):
    monkeypatch.setattr(cc, "HOT_SHARE", 3)
    edges = [(50, v) for v in range(20, 50)] + [(7, v) for v in range(30, 60)] + [(100, 101), (101, 102)]
    run = cc.label_components(spark, spark.createDataFrame(edges, EDGES), shortcut_labels=not plain)
    assert dict(map(tuple, run.labels.collect())) == bfs_labels(edges)
    assert not plain or run.changes == changes_per_round(edges)


def test_plain_rounds_store_only_labels_that_fell(spark, tmp_path):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10)] + [(i, 100) for i in range(101, 140)], EDGES)
    run = cc.label_components(spark, edges, shortcut_labels=False, checkpoint_dir=str(tmp_path), max_rounds=20)
    stored = [spark.read.parquet(f"{tmp_path}/rounds/round_{n + 1}").count() for n in range(run.rounds)]
    assert stored == run.changes == [49, 9, 8, 7, 6, 5, 4, 3, 2, 1, 0]


def test_first_round_needs_no_join(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (3, 3), (4, 4), (None, 5)], EDGES)
    assert dict(map(tuple, cc.propagate_once(edges).collect())) == {1: 1, 2: 1, 3: 2, 4: 4}
    assert cc.first_round_changes(edges).first().n_changed == 2
    for rows in (cc.propagate_once(edges), cc.first_round_changes(edges)):
        assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_plain_rounds_store_settled_labels_seldom(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cc, "run_folder", lambda *_: str(tmp_path / "run"))
    chain = [(v, v + 1) for v in range(16)]
    pairs = [(v, v + 1) for v in range(100, 4100, 2)]
    run = cc.label_components(spark, spark.createDataFrame(chain + pairs, "src long, dst long"), shortcut_labels=False)
    assert run.changes == [2016, *range(15, -1, -1)]
    got = {r.vertex: (r.component, r.settled) for r in run.state.collect()}
    assert got == {v: (0, v) for v in range(17)} | {v: (v - v % 2, v % 2) for v in range(100, 4100)}
    # Both directions of the edges, the first labels that fell, and two complete tables.
    stored = sum(pq.read_metadata(f).num_rows for f in tmp_path.rglob("*.parquet"))
    assert stored < 4 * len(got)
