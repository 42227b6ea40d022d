"""Declared schemas of the wiki link tables and checks of stored schemas.

Namespaces are compared as numbers everywhere; a string-typed namespace
column (as some dumps store it) is cast to ``bigint`` on load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_namespace", T.LongType()),
    T.StructField("page_content_model", T.StringType()),
    T.StructField("page_is_redirect", T.BooleanType()),
])

LINKTARGET = T.StructType([
    T.StructField("lt_id", T.LongType()),
    T.StructField("lt_title", T.StringType()),
    T.StructField("lt_namespace", T.LongType()),
])

REDIRECT = T.StructType([
    T.StructField("rd_from", T.LongType()),
    T.StructField("rd_namespace", T.LongType()),
    T.StructField("rd_title", T.StringType()),
    T.StructField("rd_fragment", T.StringType()),
])

PAGELINKS = T.StructType([
    T.StructField("pl_from", T.LongType()),
    T.StructField("pl_from_namespace", T.LongType()),
    T.StructField("pl_target_id", T.LongType()),
])

EDGES = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])

WIKI_SCHEMAS = {
    "page": PAGE,
    "linktarget": LINKTARGET,
    "redirect": REDIRECT,
    "pagelinks": PAGELINKS,
}

# Columns each job stage reads, with the kind of value it needs:
# "id" and "namespace" must be integers, "title" must be a string.
REQUIRED_COLUMNS = {
    "page": [("page_id", "id"), ("page_title", "title"), ("page_namespace", "namespace")],
    "linktarget": [("lt_id", "id"), ("lt_title", "title"), ("lt_namespace", "namespace")],
    "redirect": [("rd_from", "id"), ("rd_namespace", "namespace"), ("rd_title", "title")],
    "pagelinks": [("pl_from", "id"), ("pl_target_id", "id")],
}

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaError(ValueError):
    """An input table lacks a required column or stores it with an unusable type."""


def column_usable(kind: str, data_type: T.DataType | None) -> bool:
    """Whether a stored column type serves the given kind of value."""
    if data_type is None:
        return False
    if kind == "title":
        return isinstance(data_type, T.StringType)
    if kind == "namespace":
        return isinstance(data_type, (*_INTEGER_TYPES, T.StringType))
    return isinstance(data_type, _INTEGER_TYPES)


def schema_report(name: str, schema: T.StructType) -> list[tuple[str, str, str | None, bool]]:
    """One ``(table, column, stored_type, ok)`` tuple per required column."""
    stored = {f.name: f.dataType for f in schema.fields}
    rows = []
    for column, kind in REQUIRED_COLUMNS[name]:
        data_type = stored.get(column)
        rows.append((
            name,
            column,
            data_type.simpleString().lower() if data_type is not None else None,
            column_usable(kind, data_type),
        ))
    return rows


def conform(name: str, df: DataFrame) -> DataFrame:
    """Cast a table's required columns to the declared types.

    Raises ``SchemaError`` before any stage runs when a required column is
    missing or stored with an unusable type. Columns outside the declared
    schema are dropped; declared optional columns that are absent become
    typed nulls, so downstream plans see one fixed layout.
    """
    problems = [r for r in schema_report(name, df.schema) if not r[3]]
    if problems:
        detail = ", ".join(f"{c} ({t or 'missing'})" for _, c, t, _ in problems)
        raise SchemaError(f"table {name}: unusable columns {detail}")
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in WIKI_SCHEMAS[name].fields
    ])
