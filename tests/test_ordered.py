"""Block-split ordered scans against plain windows over each whole key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.operators.ordered import lag_across_blocks, running_across_blocks


def sample(spark, seed=7, n=600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice([1, 1, 1, 2, 3])  # key 1 holds most rows
        t = rng.randrange(0, 5000)
        value = None if rng.random() < 0.1 else rng.randrange(-50, 50)
        rows.append((key, t, i, value))
    return spark.createDataFrame(rows, "k long, t long, seq long, v long").withColumn("b", F.floor(F.col("t") / 97))


def test_lag_across_blocks_equals_window_lag(spark):
    df = sample(spark)
    got = lag_across_blocks(df, ["k"], ["t", "seq"], "b", ["v"])
    whole = Window.partitionBy("k").orderBy("t", "seq")
    want = df.withColumn("prev_v", F.lag("v").over(whole)).withColumn("has_prev", F.row_number().over(whole) > 1)
    cols = ["k", "t", "seq", "prev_v", "has_prev"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_running_sum_and_max_equal_window_aggregates(spark):
    df = sample(spark, seed=11)
    whole = Window.partitionBy("k").orderBy("t", "seq")
    for how, agg in (("sum", F.sum), ("max", F.max)):
        for inclusive in (True, False):
            got = running_across_blocks(df, ["k"], ["t", "seq"], "b", "v", how, "r", inclusive=inclusive)
            frame = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
            want = df.withColumn("r", agg("v").over(frame))
            cols = ["k", "t", "seq", "r"]
            assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(
                tuple(r) for r in want.select(*cols).collect()
            ), (how, inclusive)
