"""Ordered scans that stay parallel when one key holds a large share of the rows.

A window partitioned by match (or by feed file) sends every row of that key
to one task. One match or file may hold a third of all rows, so these scans
split each key into blocks: a block column that grows with the order
(a clock minute, a range of line numbers) and bounds the rows per block.

* Within a block an ordinary window does the work.
* Each block's summary (its last row, its total) is a small table with one
  row per block. A window over it, ordered by block, carries values across
  block boundaries.
* The summaries are joined back on (key, block), the same keys the block
  windows are partitioned by, so the large side is not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle rows by ``keys`` into the session's own number of partitions.

    Left to adaptive execution, partitions would be merged by their compressed size. Positions take more than ten times
    that in memory, so that sorting the merged ones would spill to disk.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _order(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def lag_across_blocks(
    df: DataFrame, keys: list[str], order: list[str], block: str, values: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prev_<value>``: the value of the previous row in ``order`` within ``keys``.

    ``block`` must not decrease along ``order`` within a key. The first row of a
    key gets nulls, and ``has_prev`` tells it apart from a previous null value.
    """
    within = Window.partitionBy(*keys, block).orderBy(*_order(order))
    rows = df.withColumn("_rn", F.row_number().over(within))
    for v in values:
        rows = rows.withColumn(f"_lag_{v}", F.lag(v).over(within))

    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order))
    summary = df.groupBy(*keys, block).agg(last.alias("_last"))
    across = Window.partitionBy(*keys).orderBy(block)
    summary = summary.select(
        *keys, block, F.lag("_last").over(across).alias("_before"), F.lag(F.lit(1)).over(across).alias("_has_before")
    )
    joined = rows.join(summary, [*keys, block], "left")
    first = F.col("_rn") == 1
    out = joined
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(first, F.col(f"_before.{v}")).otherwise(F.col(f"_lag_{v}")))
    has_prev = F.when(first, F.col("_has_before").isNotNull()).otherwise(F.lit(True))
    return out.withColumn("has_prev", has_prev).drop("_rn", "_before", "_has_before", *[f"_lag_{v}" for v in values])


def running_across_blocks(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    block: str,
    value: str,
    how: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` along ``order`` within ``keys``.

    With ``inclusive=False`` the current row is left out (rows strictly before it).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, block).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, end)
    rows = df.withColumn("_within", agg(value).over(within))

    summary = df.groupBy(*keys, block).agg(agg(value).alias("_total"))
    across = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, block, agg("_total").over(across).alias("_before"))
    joined = rows.join(summary, [*keys, block], "left")
    if how == "sum":
        combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))
        combined = F.when(F.col("_before").isNull() & F.col("_within").isNull(), F.lit(None)).otherwise(combined)
    else:
        combined = F.greatest(F.col("_before"), F.col("_within"))
    return joined.withColumn(out, combined).drop("_within", "_before")
