"""Text counts against plain Python, and rules learned from made-up texts."""

import re
from collections import Counter

from touchline.llm.quality_rules import count_text, judge_quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + step for i, window in enumerate(windows) if often[window] > 1 for step in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_counts(documents, odd_documents):
    made = documents([None, "", " \n\t", "a b c d e a b c d e", "x\nx\n x\n\nx", "é\u00a0ü\x0b#\x1c|", "a " * 3000])
    for table in (made, odd_documents):
        found = {row["doc_id"]: row.asDict() for row in count_text(table.select("doc_id", "text")).collect()}
        for row in table.collect():
            expected = counts(row["text"])
            assert {name: found[row["doc_id"]][name] for name in expected} == expected


def test_learned_rules_reject_junk_and_keep_prose(documents, labels):
    prose = [" ".join(f"word{i * j % 97}" for j in range(60)) for i in range(1, 41)]
    junk = [" ".join(f"word{i * j % 89}%%%" for j in range(60)) for i in range(1, 41)]
    table = documents(prose + junk, "1 AS quality")
    judged = judge_quality(table, labels([(i, int(i < 40), 0) for i in range(0, 80, 2)])).collect()
    by_id = {row["doc_id"]: row for row in judged}
    assert all(by_id[i]["kept"] for i in range(40) if not by_id[i]["base_failed"])
    assert not any(by_id[i]["kept"] for i in range(40, 80))


def test_no_labels_and_no_documents(documents, labels, empty):
    assert judge_quality(documents(["one two three four five six seven eight nine ten"]), labels([])).first()["kept"]
    assert judge_quality(empty, labels([])).count() == 0
