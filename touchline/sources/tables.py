"""Landed tables, read by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_LINES = "feed_lines"
MATCH_DOCUMENTS = "match_documents"
PITCH_ENDS = "pitch_ends"
WAREHOUSE_TEAMS = "warehouse_teams"
WAREHOUSE_PLAYERS = "warehouse_players"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; column selection and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_scan(spark: SparkSession, df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A file written as one row group is read by one task; the feed parse that
    follows is CPU-bound, so such a scan is hash-partitioned on ``keys`` first
    (a later deduplication on the same keys then needs no further shuffle).
    Large inputs already have many splits and are left as they are.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, FEED_LINES).select("source_file", "line_no", "received_at", "line")
    return spread_scan(spark, lines, "source_file", "line_no")


def match_documents(spark: SparkSession, folder: str) -> DataFrame:
    from touchline.sources.documents import DOCUMENT_COLUMNS

    return read_table(spark, folder, MATCH_DOCUMENTS).select(*DOCUMENT_COLUMNS)


def warehouse_teams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WAREHOUSE_TEAMS).select("id", "name", "short_name", "acronym")


def warehouse_players(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WAREHOUSE_PLAYERS).select(
        "id", "first_name", "last_name", "short_name", "birthday", "gender", "trackable_object"
    )
