"""Chains of any length, and runs that are repeated or resumed."""

import random

import pytest

from linkweave.operators import components as cc
from linkweave.operators.redirects import final_destinations
from linkweave.plans.links import mutual_links
from linkweave.session import run_folder
from linkweave.sources.tables import read_table
from linkweave.streaming import batch_log
from linkweave.streaming.components import current_labels, merge_batch
from linkweave.streaming.mutual_links import read_pairs, start_mutual_links_stream
from tests.helpers import bfs_labels


def edges(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long")


def test_long_redirect_chain(spark):
    chain = [(i, i + 1) for i in range(70)] + [(200, 201), (201, 200), (202, 201)]
    got = final_destinations(spark, spark.createDataFrame(chain, "alias_id long, page_id long")).collect()
    assert sorted(map(tuple, got)) == [(i, 70, 70 - i) for i in range(70)]


def test_repeated_stream_batch_changes_nothing(spark):
    path = run_folder(spark, "labels")
    merge_batch(spark, edges(spark, [(1, 2), (2, 3), (5, 6)]), path, 0)
    expected = {1: 1, 2: 1, 3: 1, 5: 1, 6: 1, 8: 8, 9: 8}
    for _ in range(2):
        merge_batch(spark, edges(spark, [(3, 5), (8, 9)]), path, 1)
        assert dict(map(tuple, current_labels(spark, path).collect())) == expected


def test_streams_read_a_snapshot_and_the_batches_after_it(spark, monkeypatch):
    monkeypatch.setattr(batch_log, "SPAN", 3)
    path, rng, rows = run_folder(spark, "labels"), random.Random(8), []
    for batch in range(8):
        new = [(rng.randrange(60), rng.randrange(60)) for _ in range(6)]
        rows += new
        for _ in range(1 + (batch in (3, 4))):  # the first batch after a snapshot and a later one are repeated
            merge_batch(spark, edges(spark, new), path, batch)
        assert dict(map(tuple, current_labels(spark, path).collect())) == bfs_labels(rows)
    files = current_labels(spark, path).inputFiles()
    assert any("/snapshot_6-" in f for f in files) and all("/snapshot_6-" in f or "/since_6/" in f for f in files)


def test_resume_passes_over_checkpoints_of_other_edges(spark):
    folder = run_folder(spark, "shared-checkpoints")
    cc.label_components(spark, edges(spark, [(i, i + 1) for i in range(12)]), shortcut_labels=False, checkpoint_dir=folder)
    other = edges(spark, [(i, i + 1) for i in range(100, 108)])
    cc.label_components(spark, other, shortcut_labels=False, checkpoint_dir=folder, max_rounds=4)
    run = cc.label_components(spark, other, checkpoint_dir=folder, resume=True)
    assert run.first_round == 4 and set(map(tuple, run.labels.collect())) == {(v, 100) for v in range(100, 109)}


@pytest.mark.parametrize("span", [1, batch_log.SPAN])
def test_restarted_link_stream_adds_each_pair_once(spark, small, span, monkeypatch):
    monkeypatch.setattr(batch_log, "SPAN", span)
    folder = run_folder(spark, "arriving")
    rows = read_table(spark, small, "pagelinks")
    for part in (rows.where("pl_from % 2 = 0"), rows.where("pl_from % 2 = 1"), rows):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/links")
        start_mutual_links_stream(spark, f"{folder}/links", small, f"{folder}/pairs", f"{folder}/checkpoint").awaitTermination()
    got = read_pairs(spark, f"{folder}/pairs").collect()
    assert sorted(got) == sorted(mutual_links(spark, small).collect()) and len(got) > 100
