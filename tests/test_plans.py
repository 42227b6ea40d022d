"""Physical plans: no cartesian products or Python evaluation, and pruned scans."""

import pytest

from linkweave import session
from linkweave.session import run_folder
from linkweave.sources.tables import store_by_key
from linkweave.sources.workspace import Workspace
from linkweave.plans import degrees, jobs, links, quality


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [links.mutual_links, links.resolved_links, degrees.in_degree])
def test_no_cartesian_or_python(spark, small, query):
    text = plan_text(query(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_pagelinks_scan_reads_two_columns(spark, small):
    text = plan_text(links.mutual_links(spark, small))
    assert "ReadSchema: struct<pl_from:bigint,pl_target_id:bigint>" in text


def test_namespace_filter_reaches_scan(spark, small):
    text = plan_text(links.mutual_links(spark, small))
    assert "EqualTo(page_namespace,0)" in text


def test_table_stored_by_key_needs_no_shuffle(spark):
    path = f"{run_folder(spark, 'by-key')}/rows"
    rows = spark.range(5000).selectExpr("if(id < 2000, 7, id) AS page", "id AS other")  # one frequent key
    stored = store_by_key(rows, "rows_by_page", path, "page", "other")
    assert stored.count() == 5000 and stored.where("page = 7").count() == 2000
    assert "Exchange" not in plan_text(stored.groupBy("page").count())
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # plans name the buckets only then
    try:
        assert "SelectedBucketsCount: 1 out of" in plan_text(stored.where("page = 7"))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    store_by_key(rows.limit(10), "rows_by_page", f"{path}-new", "page", "other")
    assert spark.table("rows_by_page").count() == 10


@pytest.mark.parametrize("query", [quality.unknown_link_targets, quality.link_quarantine, jobs.backlinks_job])
def test_number_of_tasks_grows_with_the_links(spark, small, query, monkeypatch):
    setting, seen = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", []
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    for owner, name in ((Workspace, "write"), (jobs, "store_by_key")):

        def noted(*args, _store=getattr(owner, name), **kwargs):
            seen.append(int(spark.conf.get(setting, "1")))
            return _store(*args, **kwargs)

        monkeypatch.setattr(owner, name, noted)
    query(spark, small)
    n_rows = spark.read.parquet(f"{small}/pagelinks.parquet").count()
    assert n_rows > 1000 and seen == [-(-n_rows // 100)]
    assert spark.conf.get(setting, "1") == "1"
