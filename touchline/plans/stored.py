"""Stored tables: whether they exist, and which of their rows could share an id with new ones."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import facts
from touchline.session import new_work_dir


def read_if_stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """The table at ``path``, or None when nothing was stored there yet. Any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _parts(matches: DataFrame) -> DataFrame:
    """Each match id with every beginning and every ending of its digits."""
    digits = F.col("match_id").cast("string")
    cuts = F.sequence(F.lit(1), F.length(digits))
    endings = F.transform(cuts, lambda cut: F.substring(digits, cut, F.length(digits)))
    beginnings = F.transform(cuts, lambda cut: F.substring(digits, F.lit(1), cut))
    return matches.select("match_id", F.explode(F.array_union(endings, beginnings)).alias("part"))


def matches_that_could_clash(old: DataFrame, new: DataFrame) -> DataFrame:
    """Those match ids of ``old`` whose fact rows could have the id of a row of a match in ``new``.

    Fact ids hash values joined without a separator, so rows of two matches can share an id, but only where the
    digits of one match id begin or end with those of the other.
    """
    inside_new = old.join(_parts(new).select(F.col("part").cast("long").alias("match_id")), "match_id", "left_semi")
    around_new = _parts(old).join(new.select(F.col("match_id").cast("string").alias("part")), "part", "left_semi")
    return inside_new.union(around_new.select("match_id")).distinct()


def rows_that_could_clash(stored: DataFrame, matches: DataFrame) -> DataFrame:
    """Stored fact rows that could have the id of a row of one of ``matches``; only those matches' partitions are read.

    The match ids, one number per match, are sent to every task, so that the stored rows stay where they are read.
    """
    new = matches.select("match_id").where(F.col("match_id").isNotNull()).distinct()
    related = matches_that_could_clash(stored.select("match_id").distinct(), new)
    return stored.join(F.broadcast(related), "match_id", "left_semi")


def append_positions(rows: DataFrame, path: str, written: Observation | None = None, ids: bool = True) -> None:
    """Append rows of ``facts.first_positions`` to stored positions, partitioned by match; ``written`` counts them.

    Rebalancing on match_id lets adaptive execution split a large match over several tasks and merge small ones, so each
    task writes few match folders. The ids of the spatial fact are added after it, and zstd halves their hexadecimal text,
    which snappy can't. They still take most of the room, so tables that never show them go without (``ids`` false).
    """
    rows = rows.hint("rebalance", "match_id")
    if ids:
        rows = facts.with_spatial_ids(rows)
    if written is not None:
        rows = rows.observe(written, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("append").option("compression", "zstd").partitionBy("match_id").parquet(path)


def settled(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a new folder of the shared work folder and read them back.

    Later steps then start from a plain table: its size is known, and nothing before it is planned or run again.
    """
    path = f"{new_work_dir(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
