"""Warehouse tables over JDBC.

Reads are split into ``num_partitions`` ranges of a numeric column, so each
executor reads its own slice; writes append in batches, one connection per
partition, with the stored column types used when the table is created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import STORED, ddl


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table; with a partition column and bounds the read runs in parallel slices."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )


def append_table_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    stored_table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    max_connections: int = 16,
) -> None:
    """Append rows to a JDBC table, creating it with the stored column types if absent."""
    columns = [f.name for f in STORED[stored_table].fields]
    options = dict(properties)
    options["batchsize"] = str(batch_size)
    options["numPartitions"] = str(max_connections)
    options["createTableColumnTypes"] = ddl(stored_table).replace(" NOT NULL", "")
    rows.select(*columns).write.mode("append").jdbc(url, table, properties=options)
