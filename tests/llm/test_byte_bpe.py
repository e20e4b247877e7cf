"""Tokens against the tiktoken library, and exact round trips."""

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from touchline.llm.byte_bpe import Encoder, round_trip
from touchline.llm.queries import VOCABULARY, read_vocabulary
from touchline.llm.text_arrays import ASCII_SPACE, WordHasher, text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def codec():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library():
    with open(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_library_on_random_texts(codec, library):
    draw = random.Random(3)
    letters = "ab'sstrellvedm  \n\t1é!ß'\u3000٣中\0\x1c\x85\U0001f600"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(3000)]
    texts += ["a" * 3000, " " * 2000, "!?" * 1500, "abcabd" * 400, "", "it's we'll 'tis 's's"]
    ids, ends = Encoder(codec)(texts)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [library.encode_ordinary(text) for text in texts]


def test_round_trip_digests(codec, library, odd_documents):
    found = {row["doc_id"]: row for row in round_trip(odd_documents, codec).collect()}
    for row in odd_documents.collect():
        text = row["text"] or ""
        ids = library.encode_ordinary(text)
        assert found[row["doc_id"]]["n_tokens"] == len(ids)
        assert found[row["doc_id"]]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[row["doc_id"]]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(codec, empty):
    assert round_trip(empty, codec).count() == 0


def regular_word(length, swapped=False):
    """A made word of two letters, by the parity of the ones in each position's number."""
    return "".join("ab"[(bin(place).count("1") + swapped) % 2] for place in range(length))


@pytest.mark.parametrize("length", [1024, 2048])
def test_long_words_with_equal_hashes(codec, library, length):
    words = [regular_word(length), regular_word(length, True), "plain", regular_word(length)]
    encoder = Encoder(codec)
    for texts in (words, [" ".join(words)], words[::-1]):
        ids, ends = encoder(texts)
        assert [part.tolist() for part in np.split(ids, ends[:-1])] == [library.encode_ordinary(text) for text in texts]
    hashes, *_ = WordHasher(ASCII_SPACE, fold_case=False)(*text_bytes(pa.array(words)))
    assert len({*hashes.tolist()}) == 3
