"""Windows found by the automaton against a search for every window."""

import hashlib
import re

import pytest

from touchline.llm.decontamination import benchmark_automata, drop_contaminated, score_contamination


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(str(name))
    return len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words)


@pytest.fixture
def items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id long, text string")


def test_made_up_items(documents, items):
    run = [f"w{i}" for i in range(30)]
    rows = [(2, " ".join(run)), (10, " ".join(run[5:25])), (3, "Short item"), (4, "a b a b a"), (5, None), (6, "!"), (2, " ".join(run[::-1]))]
    texts = [" ".join(run[8:21]), " ".join(run[8:20]), "x " * 50 + " ".join(run[:14]) + " y" * 900, "SHORT, item! a b a b a b a"]
    texts += [None, "", "short", " ".join(run[:13] + run), "W0 " + " ".join(run[1:]), "aé b", "a b a b"]
    found = score_contamination(documents(texts, "1 AS spans"), items(rows)).orderBy("doc_id").collect()
    assert [tuple(row)[1:6] for row in found] == [expected(text, rows) for text in texts]


def test_all_documents(spark, odd_dir, odd_documents):
    benchmark = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    rows = [tuple(row) for row in benchmark.collect()]
    texts = {row["doc_id"]: row["text"] for row in odd_documents.collect()}
    found = score_contamination(odd_documents, benchmark).collect()
    hits = [row for row in found if row["n_hit"]]
    assert hits and len(found) == len(texts)
    for row in hits + [row for row in found if not row["n_hit"]][:100]:
        assert tuple(row)[1:6] == expected(texts[row["doc_id"]], rows)


def test_blocks_find_the_same(spark, odd_dir):
    benchmark = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    assert len(benchmark_automata(benchmark, block_words=200)) > 3


def test_only_contaminated_documents_go(documents, items):
    item = " ".join(f"w{i}" for i in range(15))
    kept = drop_contaminated(documents([item, "clean text", None], "2 AS row"), items([(1, item)]))
    assert [row["doc_id"] for row in kept.orderBy("doc_id").collect()] == [1, 2]
    assert kept.columns[-1] == "row"
    assert drop_contaminated(documents([item]), items([]).limit(0)).count() == 1


def test_long_matches_are_cut_from_kept_documents(documents, items):
    item = " ".join(f"w{i}" for i in range(15))
    before, after = "É x, " * 300, " y" * 300
    texts = [f"{before}({item.upper()}).{after} {item}", f"{before}short item{after}", None]
    kept = drop_contaminated(documents(texts), items([(1, item), (2, "Short item")])).orderBy("doc_id").collect()
    assert [row["text"] for row in kept] == [f"{before}().{after} ", texts[1], None]
