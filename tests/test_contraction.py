"""Components by edge contraction, with every round and hot vertices forced on small graphs."""

import random

import pytest

from linkweave.operators import contraction
from linkweave.operators.checkpoints import latest_checkpoint
from linkweave.session import run_folder

from tests.helpers import bfs_labels

EDGES = "src long, dst long"


def labels(df):
    rows = df.collect()
    assert len({r.vertex for r in rows}) == len(rows)
    return {r.vertex: r.component for r in rows}


@pytest.fixture
def more_rounds(monkeypatch):
    """Few edges are left to a single task, and a vertex with a twentieth of the edges is hot."""
    monkeypatch.setattr(contraction, "LAST_EDGES", 8)
    monkeypatch.setattr(contraction, "HOT_SHARE", 20)


def graphs():
    rng = random.Random(8)
    yield [(i, i + 1) for i in range(60)]
    yield [(1000, i) for i in range(80)] + [(2000, i) for i in range(79, 120)] + [(5, 5), (6000, 6000)]
    yield [(rng.randrange(90), rng.randrange(90)) for _ in range(75)] + [(None, 1), (2, None), (99, 99), (-5, -7)]
    yield []


@pytest.mark.parametrize("edges", list(graphs()))
def test_rounds_keep_components(spark, more_rounds, edges):
    assert labels(contraction.connected_components(spark, spark.createDataFrame(edges, EDGES))) == bfs_labels(edges)


def test_long_chains_settle_in_one_task():
    chain = list(range(5000))
    random.Random(1).shuffle(chain)
    batch = contraction.pa.record_batch([chain[:-1], chain[1:]], ["src", "dst"])
    (found,) = contraction.settle(iter([batch]))
    assert found["vertex"].to_pylist() == list(range(5000)) and set(found["name"].to_pylist()) == {0}


def test_edge_list_shrinks_and_run_resumes(spark, more_rounds, monkeypatch):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(400)]
    table, folder = spark.createDataFrame(edges, EDGES), run_folder(spark, "contraction-test")
    contraction.connected_components(spark, table, checkpoint_dir=folder)
    last, _ = latest_checkpoint(spark, folder)
    sizes = [spark.read.parquet(f"{folder}/edges_{n}").count() for n in range(1, last + 1)]
    assert sizes == sorted(sizes, reverse=True) and sizes[0] < 0.8 * len(edges) and sizes[-1] <= 8

    # A second run finds every round complete and starts none.
    monkeypatch.setattr(contraction, "first_neighbours", None)
    found = contraction.connected_components(spark, table, checkpoint_dir=folder, resume=True)
    assert labels(found) == bfs_labels(edges)
    with pytest.raises(TypeError):
        contraction.connected_components(spark, table.limit(350), checkpoint_dir=folder, resume=True)


def test_rows_of_a_hub_are_dealt_to_several_tasks(spark):
    rows = spark.range(4000).selectExpr("1 AS src", "id AS dst")
    names = spark.createDataFrame([(1, 7), (2, 8)], "vertex long, name long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = contraction.look_up(rows, "src", names, {1: 7})
        sizes = [r["count"] for r in found.selectExpr("spark_partition_id() AS task", "src").groupBy("task", "src").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(sizes) == 8 and max(sizes) < 700 and sum(sizes) == 4000
