"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.session import new_work_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows and read them back.

    This cuts the lineage, survives lost executors, and lets Spark see the table's size and split a hot key when it
    is joined.
    """
    path = new_work_dir(rows.sparkSession, purpose) + "/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
