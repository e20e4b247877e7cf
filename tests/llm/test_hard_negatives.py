import math

import numpy as np
import pytest

from touchline.llm import hard_negatives as negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, every=100):
    """All pairs, scored one by one in whole numbers."""
    usable = [
        (number, label, [math.floor(256 * x) for x in vector])
        for number, vector, label in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = []
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, other)), number, kind) for number, kind, other in usable if number != anchor)
        for score, positive, _ in [each for each in scored if each[2] == label][:5]:
            window = [each for each in scored if each[2] != label and 30 * -score <= 100 * -each[0] <= 90 * -score][:10]
            out += [(anchor, positive, rank + 1, number, -score, -other) for rank, (other, number, _) in enumerate(window)]
    return sorted(out)


def mined(table, **options):
    return sorted(map(tuple, negatives.mine_hard_negatives(table, **options).collect()))


def test_equals_all_pairs(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    rows = [tuple(row) for row in table.select("vec_id", "embedding", "label").collect()]
    found = mined(table.selectExpr("*", "1 AS vector", "2 AS window", "3 AS score"), anchor_every=20)
    assert found == expected(rows, 20) and found


def test_made_vectors(spark):
    """Copies, ties, opposite and empty vectors, lengths that differ, and values that take no part."""
    draw = np.random.default_rng(5)
    rows = [(number, draw.normal(size=8).round(2).tolist(), int(draw.integers(3))) for number in range(400)]
    rows += [(1000 + number, [0.5] * 8, number % 2) for number in range(300)]
    rows += [(2000, [-0.5] * 8, 0), (2100, [], 1), (2101, [1.0, 2.0], 2), (2200, [0.0] * 8, 1), (2201, None, 1)]
    rows += [(2300, [float("nan")] * 8, 1), (2301, [None] * 8, 1), (2400, [float("inf")] * 8, 1), (2500, [1.0] * 8, None)]
    assert mined(spark.createDataFrame(rows, SCHEMA)) == expected([(n, v if v is None else v + [0.0] * (8 - len(v)), k) for n, v, k in rows])


def test_large_values_stay_exact(spark):
    rows = [(number, [2.0**20 + number, 2.0**19 - number, -3.0 * number], number % 2) for number in range(120)]
    assert mined(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


def test_blocks_of_queries(spark, odd_dir, monkeypatch):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    whole = mined(table, anchor_every=50)
    monkeypatch.setattr(negatives, "QUERIES", 4)
    monkeypatch.setattr(negatives, "CELLS", 64)
    assert mined(table, anchor_every=50) == whole


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(100, [1.0], 1)]])
def test_nothing_to_find(spark, rows):
    assert mined(spark.createDataFrame(rows, SCHEMA)) == []


def test_index_prunes_without_loss():
    draw = np.random.default_rng(2)
    queries, rows = draw.integers(-60, 60, (20, 32)), draw.integers(-60, 60, (500, 32))
    queries[:, 8:] //= 8
    index = negatives.PrunedIndex(queries, float(np.linalg.norm(rows, axis=1).max()))
    scores = rows @ queries.T
    thresholds = np.sort(scores, axis=0)[-10].astype(float)
    index.cut(thresholds)
    assert index.cuts.mean() < 32
    row, query, found = index.join(rows)
    assert {*zip(row, query)} == {*zip(*np.nonzero(scores >= thresholds))}
    assert (found == scores[row, query]).all()
