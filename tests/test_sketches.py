"""Approximate queries stay within their stated error of the exact answers."""

import duckdb
import pytest

from linkweave.plans import links, sketches


@pytest.fixture(scope="module")
def exact(data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in ["page", "linktarget", "redirect", "pagelinks"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_distinct_targets(spark, exact):
    folder, con = exact
    truth = con.execute("WITH" + links.LINK_CTES + " SELECT count(DISTINCT dst) FROM link").fetchall()[0][0]
    est = sketches.approx_distinct_targets(spark, folder).first()["n_targets"]
    assert abs(est - truth) <= 0.05 * truth


def test_in_degree_quantiles(spark, exact):
    folder, con = exact
    degs = sorted(r[0] for r in con.execute(
        "WITH" + links.LINK_CTES + " SELECT count(*) FROM link GROUP BY dst").fetchall())
    n = len(degs)
    for row in sketches.approx_in_degree_quantiles(spark, folder).collect():
        q, v = row["q"], row["n_in"]
        assert v in degs
        assert sum(1 for d in degs if d <= v) >= (q - 0.01) * n
        assert sum(1 for d in degs if d < v) <= (q + 0.01) * n


def test_top_linked_pages(spark, exact):
    folder, con = exact
    rows = con.execute("WITH" + links.LINK_CTES + " SELECT dst, count(*) FROM link GROUP BY dst").fetchall()
    total = sum(c for _, c in rows)
    truth = dict(rows)
    got = {r["page_id"]: r["n_in_estimate"] for r in sketches.approx_top_linked_pages(spark, folder).collect()}
    assert {p for p, c in truth.items() if c >= 0.01 * total} <= set(got)
    for p, est in got.items():
        assert truth[p] >= 0.009 * total and abs(est - truth[p]) <= 0.001 * total


def test_sampled_reciprocity(spark, exact):
    folder, con = exact
    n_links, n_pairs = con.execute(
        "WITH" + links.LINK_CTES + " SELECT (SELECT count(*) FROM link), (SELECT count(*) FROM pair)").fetchall()[0]
    row = sketches.sampled_reciprocity(spark, folder).first()
    assert abs(row["reciprocity"] - 2 * n_pairs / n_links) <= 0.02
    assert abs(row["n_sampled"] - 0.1 * n_links) <= 0.1 * 0.1 * n_links


def test_distinct_linkers(spark, exact):
    folder, con = exact
    truth = dict(con.execute(
        "WITH" + links.LINK_CTES + " SELECT t.page_namespace, count(DISTINCT pl.pl_from) FROM pagelinks pl "
        "JOIN target t ON pl.pl_target_id = t.lt_id WHERE pl.pl_from IS NOT NULL GROUP BY 1").fetchall())
    got = {r["target_namespace"]: r["n_linkers"] for r in sketches.approx_distinct_linkers(spark, folder).collect()}
    assert set(got) == set(truth)
    for ns, v in truth.items():
        assert abs(got[ns] - v) <= 0.05 * v
