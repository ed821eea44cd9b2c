"""Stored tables that change in place: a change rewrites only the partitions it touches.

Every change writes the partitions it touches to a folder of its own, and then a manifest that
says in which change each partition was written last.  Readers take the newest manifest, so they
see all of a change or nothing of it, and an interrupted one leaves the table as it was.  One
job at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.session import checkpoint, list_names, matching_paths


def _number(name: str) -> int:
    return int(name.rpartition("=")[2])


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path`` with the columns of ``schema``; ``part`` gives the partition of a row."""

    path: str
    schema: str
    part: Column

    def manifest(self, spark: SparkSession) -> dict[str, int]:
        """The change that each partition was written in last."""
        done = [p.removesuffix("/_SUCCESS") for p in matching_paths(spark, f"{self.path}/manifest=*/_SUCCESS")]
        if not done:
            return {}
        return {r["part"]: r["change"] for r in spark.read.schema("part string, change long").parquet(max(done, key=_number)).collect()}

    def parts_of(self, rows: DataFrame) -> set[str]:
        """The partitions that rows belong to."""
        return {r[0] for r in rows.select(self.part.cast("string")).distinct().collect()}

    def read(self, spark: SparkSession, parts: Iterable[str] | None = None) -> DataFrame:
        """The whole table, or only some partitions."""
        wanted = None if parts is None else set(parts)
        folders = [f"{self.path}/change={n}/part={p}" for p, n in self.manifest(spark).items() if wanted is None or p in wanted]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, parts: Iterable[str]) -> None:
        """Make ``rows`` the whole content of the partitions ``parts``, which they must belong to."""
        spark = rows.sparkSession
        change = max((_number(n) for n in list_names(spark, self.path)), default=0) + 1
        columns = spark.createDataFrame([], self.schema).columns
        folder = f"{self.path}/change={change}"
        rows.select(*columns, self.part.cast("string").alias("part")).write.partitionBy("part").parquet(folder)
        gone = set(parts)
        left = {p: n for p, n in self.manifest(spark).items() if p not in gone}
        left |= {n.removeprefix("part="): change for n in list_names(spark, folder) if n.startswith("part=")}
        spark.createDataFrame(list(left.items()), "part string, change long").coalesce(1).write.parquet(f"{self.path}/manifest={change}")

    def merge(self, new: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], also: Iterable[str] = ()) -> None:
        """Replace the partitions of ``new``, and those of ``also``, by what ``combine`` makes of their stored and new rows."""
        new = checkpoint(new)
        parts = self.parts_of(new) | set(also)
        if parts:
            self.replace(combine(self.read(new.sparkSession, parts), new), parts)


def all_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored and new rows, equal ones once."""
    return stored.unionByName(new.select(stored.columns)).distinct()
