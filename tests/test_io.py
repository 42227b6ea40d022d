"""Sources and sinks: table loading, schema checks, workspace round trips, JSON arrays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linkweave import schemas
from linkweave.plans import quality
from linkweave.sources import tables
from linkweave.sources.workspace import Workspace, read_json_array


def test_missing_table_raises(spark):
    with pytest.raises(tables.MissingTableError):
        tables.read_table(spark, tempfile.mkdtemp(), "page")


def test_load_and_register(spark, small):
    t = tables.register(tables.load_wiki(spark, small))
    assert spark.table("pagelinks").count() == t.pagelinks.count()
    profile = {r["table_name"]: (r["n_rows"], r["n_columns"]) for r in tables.profile(t.as_dict()).collect()}
    assert profile["page"][1] == 5 and profile["pagelinks"][1] == 3


def test_schema_check_flags_unusable_columns(spark):
    bad = spark.createDataFrame([(1.5, "x")], "page_id double, page_title string")
    rows = {r[1]: r for r in schemas.schema_report("page", bad.schema)}
    assert rows["page_id"][3] is False
    assert rows["page_namespace"][2] is None and rows["page_namespace"][3] is False
    with pytest.raises(schemas.SchemaError):
        schemas.conform("page", bad)


def test_string_namespace_is_usable(spark):
    df = spark.createDataFrame([(1, "A", "0", "wikitext", False)],
                               "page_id long, page_title string, page_namespace string, "
                               "page_content_model string, page_is_redirect boolean")
    assert schemas.conform("page", df).schema["page_namespace"].dataType.simpleString() == "bigint"
    report = quality.schema_check(spark, {"page": df}).collect()
    assert all(r["ok"] for r in report)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_workspace_overwrites(spark, fmt):
    ws = Workspace(spark, tempfile.mkdtemp(prefix="ws-"), fmt)
    # Made-up titles covering spaces, decomposed accents and non-Latin scripts.
    rows = [(1, " Lead", 0), (2, "Café", 0), (3, "東京", 4), (4, None, None)]
    df = spark.createDataFrame(rows, schemas.LINKTARGET)
    ws.write(df, "lt")
    ws.write(df, "lt")
    back = ws.read("lt", schemas.LINKTARGET)
    assert back.schema == schemas.LINKTARGET
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])


def test_json_empty_roundtrip_keeps_columns(spark):
    ws = Workspace(spark, tempfile.mkdtemp(prefix="ws-"), "json")
    ws.write(spark.createDataFrame([], schemas.LINKTARGET), "empty")
    back = ws.read("empty", schemas.LINKTARGET)
    assert back.columns == ["lt_id", "lt_title", "lt_namespace"] and back.count() == 0


def test_json_array_scan_applies_schema(spark):
    folder = tempfile.mkdtemp(prefix="arr-")
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write('[\n{"rd_title": "B", "rd_from": 3},\n{"rd_from": 4, "rd_namespace": 0, "rd_title": "Ä"}\n]\n')
    df = read_json_array(spark, folder, schemas.REDIRECT)
    assert df.columns == ["rd_from", "rd_namespace", "rd_title", "rd_fragment"]
    assert sorted(map(tuple, df.collect())) == [(3, None, "B", None), (4, 0, "Ä", None)]


def test_json_array_scan_rejects_broken_files(spark):
    folder = tempfile.mkdtemp(prefix="arr-")
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        # Deliberately truncated file, made up for the test.
        fh.write('[\n{"rd_from": 3,\n')
    with pytest.raises(Exception):
        read_json_array(spark, folder, schemas.REDIRECT).collect()


def test_materialize_cuts_lineage(spark):
    ws = Workspace(spark, tempfile.mkdtemp(prefix="ws-"))
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    back = ws.materialize(df, "numbers")
    assert "Range" not in back._jdf.queryExecution().analyzed().toString()
    assert back.count() == 10
