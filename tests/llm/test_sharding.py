import zlib
from collections import Counter, defaultdict

import pytest

from touchline.llm.sharding import granted_waves, shard_documents


def shards_of(table, shards=8):
    rows = shard_documents(table, shards).collect()
    places = defaultdict(list)
    for row in rows:
        places[row["shard"]].append(row["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    sizes = [len(places[shard]) for shard in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize("count", [0, 1, 7, 8, 50])
def test_even_sizes(documents, count):
    assert len(shards_of(documents([f"text {i}" for i in range(count)]).limit(count))) == count


def test_copies_move_together(documents):
    texts = [f"copy {i % 20}" for i in range(100)] + [f"single {i}" for i in range(200)] + [None, "é"]
    found = shards_of(documents(texts))
    split = sum(len({found[i]["shard"] for i in range(group, 100, 20)}) - 1 for group in range(20))
    assert split <= 2
    assert found[300]["size"] == 1 and found[300]["text_crc32"] == 0
    assert found[301]["size"] == 3 and found[301]["text_crc32"] == zlib.crc32("é".encode())


def test_group_larger_than_a_shard_and_only_copies(documents):
    found = shards_of(documents(["same"] * 120 + [f"other {i}" for i in range(200)]))
    largest = Counter(found[i]["shard"] for i in range(120)).most_common(3)
    assert sum(count for _, count in largest) >= 90
    shards_of(documents([f"pair {i // 2}" for i in range(160)]))


def spread(found, texts):
    """For each text, the number of shards that hold its copies."""
    held = defaultdict(set)
    for number, text in enumerate(texts):
        held[text].add(found[number]["shard"])
    return {text: len(shards) for text, shards in held.items()}


@pytest.mark.parametrize("count", [160, 4000])
def test_pairs_alone_are_never_split(documents, count):
    texts = [f"pair {i // 2}" for i in range(count)]
    assert set(spread(shards_of(documents(texts)), texts).values()) == {1}


def test_group_with_a_third_of_all_rows_among_pairs(documents):
    texts = ["same"] * 1500 + [f"pair {i // 2}" for i in range(3000)]
    held = spread(shards_of(documents(texts)), texts)
    assert held.pop("same") == 3
    assert sum(shards > 1 for shards in held.values()) <= 7


def test_all_documents(odd_documents):
    assert len(shards_of(odd_documents)) == odd_documents.count()


def test_waves_swap_and_fill_the_room():
    wanted = {(0, 1): {0: 5, 1: 5, 2: 5}, (1, 0): {0: 4, 7: 4}}
    assert granted_waves(wanted, {0: 0, 1: 2}) == {(0, 1): 2, (1, 0): 256}
