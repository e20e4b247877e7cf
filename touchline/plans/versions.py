"""Stored tables whose rows are replaced part by part, several tables at once.

Every change writes its rows under a new version and then appends one small file to the list of commits. Only that last
step makes the rows visible, in all tables together. A change that stops before it leaves the tables as they were, and
running it again completes it. Rows of older versions stay in storage and are not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.plans.stored import read_if_stored

COMMITS = "commit bigint, batch string, table_name string, part bigint, version string"


def growing_runs(batches: list) -> Iterator[list]:
    """Cut a backlog of batches, in order, into runs of 1, 2, 4, 8 ... to be taken in together.

    Every change of stored tables has a cost of its own and reads again what is stored. With runs that double, a backlog
    of any length needs few changes, and each stored row is read again few times.
    """
    taken = 0
    while taken < len(batches):
        yield batches[taken : 2 * taken + 1]
        taken = 2 * taken + 1


class VersionedStore:
    """Tables under one folder. Each row belongs to a part, for example a match id, given in the column ``part``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self) -> DataFrame:
        """What was committed: per batch and table the parts replaced, or one row without a part for rows added."""
        stored = read_if_stored(self.spark, f"{self.path}/commits", COMMITS)
        return self.spark.createDataFrame([], COMMITS) if stored is None else stored

    def has_batch(self, batch: str) -> bool:
        return batch in self.committed([batch])

    def committed(self, batches: list[str]) -> set[str]:
        """Those of ``batches`` that were committed."""
        found = self.commits().where(F.col("batch").isin(batches)).select("batch").distinct()
        return {row["batch"] for row in found.collect()}

    def replaced_parts(self, table: str) -> DataFrame:
        """The parts of a table that were ever replaced, each with its latest version."""
        commits = self.commits().where((F.col("table_name") == table) & F.col("part").isNotNull())
        return commits.groupBy("part").agg(F.max_by("version", "commit").alias("version"))

    def _rows(self, table: str, schema: T.StructType) -> DataFrame:
        whole = T.StructType([*schema.fields, T.StructField("part", T.LongType()), T.StructField("version", T.StringType())])
        stored = read_if_stored(self.spark, f"{self.path}/{table}", whole)
        return self.spark.createDataFrame([], whole) if stored is None else stored

    def current(self, table: str, schema: T.StructType) -> DataFrame:
        """The rows of the latest version of each part."""
        return self._rows(table, schema).join(self.replaced_parts(table), ["part", "version"], "left_semi").select(*schema.names)

    def added(self, table: str, schema: T.StructType) -> DataFrame:
        """All rows ever added to a table whose rows are not replaced."""
        versions = self.commits().where((F.col("table_name") == table) & F.col("part").isNull()).select("version").distinct()
        return self._rows(table, schema).join(versions, "version", "left_semi").select(*schema.names)

    def commit(
        self, batch: str | list[str], replaced: dict[str, tuple[DataFrame, DataFrame]], added: dict[str, DataFrame]
    ) -> None:
        """Store the rows of one batch, or of several taken in together, and make them visible together.

        ``replaced`` gives per table the parts to replace and their new rows; a part without rows ends up empty.
        ``added`` gives rows that join those already there.
        """
        version = uuid.uuid4().hex
        for table, rows in [*((table, rows) for table, (_, rows) in replaced.items()), *added.items()]:
            rows.write.parquet(f"{self.path}/{table}/version={version}")
        entries = self.spark.createDataFrame([(table, None) for table in added], "table_name string, part bigint")
        for table, (parts, _) in replaced.items():
            entries = entries.union(parts.select(F.lit(table), "part").distinct())
        number = (self.commits().agg(F.max("commit")).first()[0] or 0) + 1
        last, *others = reversed([batch] if isinstance(batch, str) else batch)
        entries = entries.withColumn("batch", F.lit(last))
        if others:
            names = self.spark.createDataFrame([(None, None, name) for name in others], "table_name string, part bigint, batch string")
            entries = entries.unionByName(names)
        columns = [F.lit(number).cast("long").alias("commit"), "batch", "table_name", "part", F.lit(version).alias("version")]
        # One task writes one file, which appears whole or not at all.
        entries.select(*columns).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
