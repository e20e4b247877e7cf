import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from touchline.llm import token_alignment as alignment

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def codecs(files):
    return alignment.read_byte_codec(files[0]), alignment.read_piece_codec(files[1])


def ranges(tokens):
    """(id, first byte, byte behind the last) of each token."""
    out, place = [], 0
    for number, spelled in tokens:
        out.append((number, place, place + len(spelled)))
        place += len(spelled)
    return out


def expected(rows, files):
    """The measures by the tokenizers' own libraries and a comparison of all byte ranges."""
    a_model, b_model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    letters = alignment.byte_letters()
    linked, corpus = {}, Counter()
    for doc_id, text in rows:
        if not text:
            continue
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i in b_model.encode(text) for p in [b_model.id_to_piece(i)]]
        if any(b"".join(s for _, s in side) != (" " + text).encode() for side in (a, b)):
            continue
        a, b = ranges(a), ranges(b)
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [
            "|".join(",".join(str(i) for i, _, end in side if first < end <= last) for side in (a, b))
            for first, last in zip([0, *cuts], cuts)
        ]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        linked[doc_id] = len(a), len(b), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
        corpus.update(links)
    most = {}
    for (_, j), count in corpus.items():
        most[j] = max(most.get(j, 0), count)
    out = []
    for doc_id, _ in rows:
        n_a, n_b, cuts, links, digest = linked.get(doc_id, (0, 0, 0, [], ""))
        best = sum(corpus[link] == most[link[1]] for link in links)
        out.append((doc_id, n_a, n_b, cuts, len(links), best, sum(corpus[link] for link in links), digest))
    return sorted(out)


def measured(table, codecs):
    return sorted(tuple(row) for row in alignment.measure_documents(table, *codecs).select(COLUMNS).collect())


ODD = [
    None, "", " ", "a", "  two  spaces ", "Ein längerer Satz, mit Umlauten!", "日本語と English 🙂 mixed 🙂🙂", "\n\n\tcode();\r\n",
    "a" * 900, "the cat the cat", "the cat the cat", "▁ odd mark", "null\0byte", "<|endoftext|></s><0x0A>", "é " * 50, "  x", " " * 500,
]


def test_equals_a_comparison_of_all_tokens(documents, codecs, files):
    assert measured(documents(ODD, "1 AS copies"), codecs) == expected(list(enumerate(ODD)), files)


def test_whole_table(odd_documents, codecs, files):
    rows = [(row["doc_id"], row["text"]) for row in odd_documents.select("doc_id", "text").collect()]
    rows = [row for row in rows if len(row[1] or "") < 700]
    table = odd_documents.where("text IS NULL OR length(text) < 700")
    assert measured(table, codecs) == expected(rows, files)


def test_texts_of_a_block_do_not_touch_each_other(documents, codecs):
    texts = [f"{word} text number {number} " * 20 for number, word in enumerate(["one", "zwei", "trois"] * 5)]
    whole = measured(documents(texts), codecs)
    aligner = alignment.Aligner(*codecs)
    parts = [aligner([text])[0][0].tolist() for text in texts]
    assert parts == [list(row[1:5]) for row in whole]


def test_empty_table(empty, codecs):
    assert measured(empty, codecs) == []


def test_counts_name_the_usual_counterpart(documents, codecs):
    blocks = alignment.align_texts(documents(["the cat", "the cat", "the dog"]), *codecs).persist()
    counts = {(row["a_id"], row["b_id"]): (row["links"], row["best"]) for row in alignment.count_links(blocks).collect()}
    the = alignment.Aligner(*codecs)(["the"])[3].tolist()
    assert counts[the[0] % alignment.PAIR_BASE, the[0] // alignment.PAIR_BASE] == (3, True)
