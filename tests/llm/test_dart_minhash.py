"""Near duplicates against a comparison of all pairs of word-run sets."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from touchline.llm.dart_minhash import (
    dart_signatures,
    keep_first_of_class,
    link_candidates,
    near_duplicate_classes,
    parity_sketches,
    share_rare_runs,
)
from touchline.llm.text_arrays import scramble


def runs(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_classes(texts):
    """Lowest linked id for each id, from the sets that share a run."""
    sets = {number: runs(text) for number, text in texts.items()}
    holders = defaultdict(list)
    for number, each in sets.items():
        for run in each:
            holders[run].append(number)
    root = {number: number for number in texts}

    def find(number):
        while root[number] != number:
            number = root[number]
        return number

    for a, b in {pair for group in holders.values() for pair in combinations(sorted(group), 2)}:
        common = len(sets[a] & sets[b])
        if common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
            first, second = sorted((find(a), find(b)))
            root[second] = first
    return {number: find(number) for number in texts}


def found_classes(table):
    return {row["doc_id"]: row["class_id"] for row in near_duplicate_classes(table).collect()}


def test_made_up_copies(documents):
    draw = random.Random(4)
    base = [f"w{draw.randint(0, 500)}" for _ in range(150)]
    texts = [" ".join(base)] * 3 + [None, "", " ", "That it.", "That it.", "That is."]
    for _ in range(60):
        words = base.copy()
        words[draw.randrange(150)] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{draw.randint(0, 500)}" for _ in range(150)) for _ in range(20)]
    assert found_classes(documents(texts, "1 AS id")) == expected_classes(dict(enumerate(texts)))


def test_chain_of_edits_is_one_class(documents):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[3 * step :], *(f"n{i}" for i in range(3 * step))]) for step in range(12)]
    assert set(found_classes(documents(texts)).values()) == {0}


def test_links_between_inner_members_of_a_band_are_found(spark, documents):
    """All texts share one band, but only texts in the middle are alike, some of them over a third one."""
    words = [[f"w{number}-{place}" for place in range(100)] for number in range(40)]
    for copy, original, changed in ((21, 7, 4), (22, 21, 9), (30, 12, 2)):
        words[copy] = [*words[original][:-changed], *(f"new{copy}-{place}" for place in range(changed))]
    texts = [" ".join(each) for each in words]
    table = documents(texts)
    groups = link_candidates(table.selectExpr("doc_id AS id", "array(1L) AS bands"), table)
    assert {row["id"]: row["root"] for row in groups.collect()} == {7: 7, 21: 7, 22: 7, 12: 12, 30: 12}


def test_all_documents(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    assert found_classes(table) == expected_classes({row["doc_id"]: row["text"] for row in table.collect()})


def test_signatures_agree_as_often_as_weights_overlap():
    keys = scramble(np.arange(1, 61, dtype=np.uint64))
    one, two = np.full(40, 1.5), np.concatenate([np.full(20, 0.5), np.full(20, 2.0)])
    bounds = np.array([0, 40, 80])
    signatures = dart_signatures(np.concatenate([keys[:40], keys[20:]]), np.concatenate([one, two]), bounds, size=4096)
    overlap = 20 * 0.5 / (40 * 1.5 + 20 * 0.5 + 20 * 2.0 - 20 * 0.5)
    assert np.isfinite(signatures).all()
    assert abs((signatures[0] == signatures[1]).mean() - overlap) < 0.02


def test_one_of_each_class_stays(documents, empty):
    table = documents(["a b c d e f", "x", "a b c d e f", None, None], "1 AS dropped")
    kept = keep_first_of_class(table)
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 3, 4]
    assert kept.columns == table.columns
    assert keep_first_of_class(empty).count() == 0


def test_rare_runs_bring_similar_sets_together(spark):
    """Made-up sets: 300 with one long passage in common and runs of their own, some of them altered copies."""
    draw = random.Random(8)
    passage = list(range(60))
    sets = {number: {*passage, *(1000 * number + own for own in range(1, draw.randint(10, 40)))} for number in range(1, 301)}
    for copy in range(301, 341):
        runs = sorted(sets[copy - 300])
        sets[copy] = {*runs[draw.randint(0, 12) :], *(1000 * copy + own for own in range(draw.randint(0, 6)))}
    table = spark.createDataFrame([(number, sorted(each)) for number, each in sets.items()], "id long, runs array<long>")
    bands = defaultdict(list)
    for band, number, leads in share_rare_runs(table.select("id"), table).collect():
        bands[band].append((number, leads))
    together = {frozenset((a, b)) for members in bands.values() for a, leads in members if leads for b, _ in members if a != b}
    alike = {frozenset((a, b)) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(alike) >= 10
    assert alike <= together
    assert len(together) < 0.1 * len(sets) ** 2 / 2


def test_sketches_bound_the_difference():
    draw = np.random.default_rng(8)
    sets = [np.unique(draw.integers(0, 300 * (1 + number % 5), size)).astype(np.uint64) for number, size in enumerate(draw.integers(0, 400, 60))]
    sketches = parity_sketches(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(one) for one in sets])]))
    for one, a in zip(sets, sketches):
        for two, b in zip(sets, sketches):
            assert np.bitwise_count(a ^ b).sum() <= len({*one.tolist()} ^ {*two.tolist()})
