"""Datasets that change together, switched to a new release in one step.

A release names the folders that hold each of its datasets. Publishing writes new
folders beside the current ones and then appends one small file that lists the new
release. Until that file is complete readers see the earlier release, so a job that
stops at any point leaves either all old or all new datasets. Nothing is overwritten
or deleted, and an earlier release can be read or restored at any time. One job may
publish at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linkweave.session import run_folder

RECORDS = "release int, dataset string, paths array<string>"


class Releases:
    """The releases under ``root``, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Releases:
        """No releases yet, in a new folder under the session's checkpoint root."""
        return cls(spark, run_folder(spark, purpose))

    def _paths(self, release: int | None = None) -> tuple[int, dict[str, list[str]]]:
        """The number of ``release`` (by default the current one) and the folders of its datasets."""
        try:
            rows = self.spark.read.schema(RECORDS).json(f"{self.root}/published").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        number = release or max((r["release"] for r in rows), default=0)
        return number, {r["dataset"]: r["paths"] for r in rows if r["release"] == number}

    @property
    def current(self) -> int:
        """The number of the current release; 0 before the first one."""
        return self._paths()[0]

    def read(self, name: str, release: int | None = None) -> DataFrame:
        """Dataset ``name`` of the current release or of an earlier one."""
        number, paths = self._paths(release)
        if name not in paths:
            raise FileNotFoundError(f"release {number} under {self.root} has no dataset {name}")
        return self.spark.read.parquet(*paths[name])

    def publish(
        self,
        datasets: dict[str, DataFrame],
        added: dict[str, DataFrame] | None = None,
        check: Callable[[], None] | None = None,
    ) -> int:
        """Publish a release with new ``datasets`` and with the rows ``added`` to others; returns its number.

        Datasets of the current release that neither names are part of the new one as they are.
        ``check`` is called once all rows are written; if it raises an error nothing is published.
        """
        number, paths = self._paths()
        folder = f"{self.root}/{number + 1}-{uuid.uuid4().hex[:12]}"  # not that of a job that stopped half-way
        for name, rows in {**datasets, **(added or {})}.items():
            rows.write.parquet(f"{folder}/{name}")
            paths[name] = ([] if name in datasets else paths.get(name, [])) + [f"{folder}/{name}"]
        if check:
            check()
        return self._record(number + 1, paths)

    def restore(self, release: int) -> int:
        """Publish the datasets of an earlier release again; returns the new release's number."""
        return self._record(self.current + 1, self._paths(release)[1])

    def _record(self, number: int, paths: dict[str, list[str]]) -> int:
        rows = self.spark.createDataFrame([(number, name, folders) for name, folders in paths.items()], RECORDS)
        rows.coalesce(1).write.mode("append").json(f"{self.root}/published")
        return number

    def changes(self, name: str, before: int, after: int) -> tuple[int, int, int]:
        """Rows of ``name`` in release ``after``, those that ``before`` lacks, and those of ``before`` gone since.

        Rows are compared over all columns; repeats count once.
        """
        sides = [self.read(name, release).selectExpr("*", f"{i} AS side") for i, release in enumerate((before, after))]
        rows = sides[0].unionByName(sides[1])
        found = rows.groupBy(*[c for c in rows.columns if c != "side"]).agg({"side": "avg"}).toDF(*sides[0].columns)
        counts = dict(found.groupBy("side").count().collect())
        return counts.get(0.5, 0) + counts.get(1.0, 0), counts.get(1.0, 0), counts.get(0.0, 0)
