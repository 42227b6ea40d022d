"""Database dumps: text with INSERT statements, as wikis publish their link tables.

Each statement stands on one line and holds any number of rows. Comments and table
definitions between them are passed over. A dump ends with the comment ``-- Dump completed``,
and a statement with a semicolon; where either is missing the dump was cut off and the
import fails. Compressed dumps are read as they are, each by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave import schemas
from linkweave.sources.releases import Releases

# A string in single quotes, in which a backslash protects the next character, or anything without quotes.
VALUE = r"(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|[^'(),]++)"
# What a backslash and a letter stand for; before other characters the backslash is dropped.
ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\0", "Z": "\x1a"}


class IncompleteDumpError(ValueError):
    """A dump file doesn't end with the comment that completes it."""


def _plain(text: Column) -> Column:
    """``text`` without its escapes."""

    def part(text: Column) -> Column:
        for letter, meaning in ESCAPES.items():
            text = F.replace(text, F.lit(f"\\{letter}"), F.lit(meaning))
        return F.replace(text, F.lit("\\"), F.lit(""))

    # Escaped backslashes are set aside first, so that what follows them isn't taken for an escape.
    return F.array_join(F.transform(F.split(text, r"\\\\"), part), "\\")


def read_dump(spark: SparkSession, path: str, table: str, schema: T.StructType, seen: Observation | None = None) -> DataFrame:
    """The rows of ``table`` in the dump files at ``path``, whose values stand in the order of ``schema``.

    A statement that is cut off or has another number of values raises an error once it is read. ``seen`` counts
    the ``completed`` dumps among those read.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select("value")
    if seen:
        lines = lines.observe(seen, F.count_if(F.col("value").startswith("-- Dump completed")).alias("completed"))
    start = f"INSERT INTO `{table}` VALUES "
    line = F.rtrim("value")
    body = line.substr(F.lit(len(start) + 1), F.length(line) - len(start) - 1)
    row = r"(?s)\(" + ",".join([VALUE] * len(schema)) + r"\)"
    statements = lines.where(F.col("value").startswith(start)).select(
        "value", body.alias("body"), F.regexp_extract_all(body, F.lit(row), F.lit(0)).alias("rows")
    )
    whole = F.rtrim("value").endswith(";") & (F.array_join("rows", ",") == F.col("body"))
    problem = F.concat(F.lit("cut off or malformed statement: "), F.substring("value", 1, 200))
    rows = statements.select(F.explode(F.when(whole, F.col("rows")).otherwise(F.raise_error(problem))).alias("row"))
    values = rows.select(F.regexp_extract_all("row", F.lit("(?s)" + VALUE), F.lit(0)).alias("values"))

    def column(place: int, field: T.StructField) -> Column:
        value = F.col("values")[place]
        text = F.when(value.startswith("'"), _plain(value.substr(F.lit(2), F.length(value) - 2))).otherwise(value)
        return F.when(value != "NULL", text).cast(field.dataType).alias(field.name)

    return values.select([column(i, field) for i, field in enumerate(schema)])


def import_dumps(spark: SparkSession, folder: str, store: Releases) -> int:
    """Publish the four wiki tables from the dumps ``<folder>/<table>.sql*``; returns the release.

    Each is a file, compressed or not, or a folder of files. The new tables replace the earlier
    ones together. If any dump is cut off, the earlier ones stay.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}.sql*" for name in schemas.WIKI_SCHEMAS}
    seen = {name: Observation() for name in paths}

    def check() -> None:
        for name, path in paths.items():
            files = spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
            if seen[name].get["completed"] < len(files):
                raise IncompleteDumpError(f"{seen[name].get['completed']} of {len(files)} dump files at {path} are complete")

    tables = {name: read_dump(spark, path, name, schemas.WIKI_SCHEMAS[name], seen[name]) for name, path in paths.items()}
    return store.publish(tables, check=check)
