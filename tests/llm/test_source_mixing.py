import re

import numpy as np
import pytest

from touchline.llm import source_mixing as mixing


def expected_targets(sizes: dict) -> dict:
    """Targets by resharing the excess until no source is above its limit."""
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: place % 3 + 1 for place, name in enumerate(order)}
    held = {}
    while True:
        rest = sum(sizes.values()) - sum(held.values())
        open_weights = sum(weights[name] for name in order if name not in held)
        targets = {name: held.get(name, rest * weights[name] / max(open_weights, 1)) for name in order}
        above = [name for name in order if name not in held and targets[name] > 3 * sizes[name]]
        if not above:
            return targets
        held |= {name: 3 * sizes[name] for name in above}


def check(table):
    rows = table.select("doc_id", "text", "source").collect()
    found = mixing.mix_sources(table).collect()
    assert sorted(row["doc_id"] for row in found) == sorted(row["doc_id"] for row in rows)
    words = {row["doc_id"]: len(re.findall(r"[^ \t-\r]+", row["text"] or "")) for row in rows}
    assert all(row["size"] == words[row["doc_id"]] for row in found)
    sizes, taken, smallest = {}, {}, {}
    for row in found:
        name = row["source"]
        sizes[name] = sizes.get(name, 0) + row["size"]
        taken[name] = taken.get(name, 0) + row["taken"]
        if row["size"]:
            smallest[name] = min(row["size"], smallest.get(name, row["size"]))
        assert 0 <= row["taken"] <= 3 * row["size"]
    targets = expected_targets(sizes)
    for row in found:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    return {name: (taken[name], targets[name], smallest.get(name, 0)) for name in sizes}


def test_sources_meet_their_targets(spark, odd_documents):
    for taken, target, smallest in check(odd_documents).values():
        assert abs(taken - target) <= max(smallest, 0.01 * target)


def test_made_sources(spark):
    """One source with most words, one at its limit, one empty, one without a name, and repeated rows."""
    draw = np.random.default_rng(1)
    rows = [(number, "word " * int(size), "big") for number, size in enumerate(draw.lognormal(3, 1, 2000))]
    rows += [(5000 + number, "a b c", "c limit") for number in range(7)]
    rows += [(6000, None, "empty"), (6001, " ", "empty"), (6002, "x y", None), (6003, "x", None)]
    rows += [(7000 + number, "same text here", "dup") for number in range(300)] + [(7000, "same text here", "dup")]
    result = check(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert result["c limit"][0] == 63
    assert all(abs(taken - target) <= max(smallest, 1) for taken, target, smallest in result.values())


def test_reruns_agree_and_clashing_columns_stay_out(spark, odd_documents):
    more = odd_documents.selectExpr("*", "1 AS place", "2 AS size", "3 AS copies", "'x' AS target").repartition(7)
    first, again = (sorted(map(tuple, mixing.mix_sources(table).collect())) for table in (odd_documents, more))
    assert first == again


def test_empty_table(empty):
    assert mixing.mix_sources(empty).collect() == []


def test_tilts_solve_the_dual(spark):
    """The rates equal those of a bisection on the same equation."""
    sizes, counts = np.array([1, 5, 20, 400]), np.array([50, 20, 10, 2])
    total = int(sizes @ counts)
    groups = spark.createDataFrame([(place, int(s), int(c)) for place in range(3) for s, c in zip(sizes, counts)], "place int, size long, documents long")
    targets = [0.3 * total, 1.4 * total, 2.9 * total]
    sources = spark.createDataFrame([(place, total, 1, target) for place, target in enumerate(targets)], "place int, source_size long, least long, target double")
    for row in mixing.solve_tilts(groups, sources).collect():
        low, high = -10.0, 10.0
        for _ in range(200):
            middle = (low + high) / 2
            taken = float((sizes * counts * np.minimum(3, np.exp(np.minimum(middle * sizes, 50)))).sum())
            low, high = (middle, high) if taken < targets[row["place"]] else (low, middle)
        rates = [np.minimum(3, np.exp(np.minimum(tilt * sizes, 50))) for tilt in (row["tilt"], low)]
        assert np.allclose(*rates, atol=1e-4)


def test_large_groups_are_dealt_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 10)
    rows = mixing.mix_sources(documents(["one two"] * 400 + ["three"] * 30, "doc_id % 3 AS part").drop("source").withColumnRenamed("part", "source")).collect()
    assert len(rows) == 430
    for source in range(3):
        some = [row for row in rows if row["source"] == source]
        assert abs(sum(row["taken"] for row in some) - some[0]["target"]) <= 2
