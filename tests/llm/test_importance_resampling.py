import random

import pytest

from touchline.llm.importance_resampling import highest, resample


def made_up_texts():
    """Prose of common words; the last quarter is littered with words that good texts lack."""
    draw = random.Random(8)
    common = [f"word{i}" for i in range(200)]
    prose = [" ".join(draw.choices(common, k=80)) for _ in range(400)]
    return prose[:300] + [text.replace("word1", "rubbish") for text in prose[300:]]


def test_junk_is_rarely_drawn(documents, labels):
    outcomes = labels([(i, int(i < 300), 0) for i in range(0, 400, 2)])
    rows = resample(documents(made_up_texts(), "1 AS id"), outcomes).collect()
    kept = {row["doc_id"] for row in rows if row["kept"]}
    assert len(rows) == 400 and len(kept) == 300
    assert len([number for number in kept if number < 300]) >= 290


def test_highest_finds_the_exact_place(spark):
    values = [random.Random(1).gauss(0, 1) ** 5 for _ in range(2000)] + [3.0] * 50
    table = spark.createDataFrame([(value,) for value in values], "value double")
    for count in (1, 17, 900, 2050):
        assert highest(table, "value", count) == sorted(values, reverse=True)[count - 1]
    assert highest(table, "value", 0) == float("inf")


@pytest.mark.parametrize("texts", [[], [None, "", "one"]])
def test_without_labels_all_stay(documents, labels, texts):
    rows = resample(documents(texts).limit(len(texts)), labels([])).collect()
    assert len(rows) == len(texts) and all(row["kept"] and row["log_weight"] == 0 for row in rows)
