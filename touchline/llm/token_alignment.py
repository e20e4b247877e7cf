"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as which tokens of the other.

Each different text is tokenized once by a byte-level BPE vocabulary (A) and a piece model (B), both over the text with
a space before it. Byte offsets where tokens of both end cut a text into groups. An A token and a B token that share a
byte are linked. Corpus-wide link counts, with copies of a text counted as often as they occur, show which token of A
stands for a token of B; each text is then measured against them.

Texts are handled in blocks of bounded size. A block keeps its links as places in a list of its different id pairs, so
that only such lists, not all links, are exchanged to sum up the counts and to bring them back.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from touchline.llm.byte_bpe import BytePairCodec, Encoder
from touchline.llm.storage import stored
from touchline.llm.text_arrays import join_ranges, text_bytes, text_ranges

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK = f"""block long, texts array<struct<key binary, {", ".join(f"{name} long" for name in MEASURES)}, groups_sha256 string>>,
    pairs array<long>, links array<long>, uses array<int>"""
PAIR_BASE = 1 << 32
SPACE_MARK = "▁"


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable bytes for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(others)}


def read_byte_codec(vocabulary_file: str) -> BytePairCodec:
    """Read a byte-level BPE vocabulary in the JSON form on the driver. Its ids must follow the order of its merges."""
    with open(vocabulary_file, encoding="utf-8") as lines:
        content = json.load(lines)
    special, of_letter = {added["content"] for added in content["added_tokens"]}, byte_letters()
    tokens = sorted((number, token) for token, number in content["model"]["vocab"].items() if token not in special)
    ids = {token: number for number, token in tokens}
    merged = [ids["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in content["model"]["merges"]]
    if [number for number, _ in tokens] != list(range(len(tokens))) or merged != sorted(merged):
        raise ValueError(f"{vocabulary_file}: token ids do not follow the order of merges")
    return BytePairCodec([bytes(map(of_letter.__getitem__, token)) for _, token in tokens])


class PieceCodec:
    """A sentencepiece model, sent to the executors as its bytes."""

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def processor(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces in one array, and the end of each piece in it."""
        pieces = []
        for number in range(len(self.processor)):
            piece = self.processor.id_to_piece(number)
            pieces.append(bytes([int(piece[1:-1], 16)]) if self.processor.is_byte(number) else piece.replace(SPACE_MARK, " ").encode())
        return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([len(piece) for piece in pieces])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids up to the end of each text."""
        lists = self.processor.encode(texts, num_threads=1)
        ends = np.cumsum([len(ids) for ids in lists], dtype=np.int64)
        return np.fromiter(chain.from_iterable(lists), np.int64, int(ends[-1])), ends


def read_piece_codec(model_file: str) -> PieceCodec:
    with open(model_file, "rb") as model:
        return PieceCodec(model.read())


def decimal_table(size: int) -> np.ndarray:
    """For each id its decimal digits after leading zero bytes, and a last byte for a separator."""
    width = len(str(size))
    return np.frombuffer("".join(f"{number:>{width}} " for number in range(size)).replace(" ", "\0").encode(), np.uint8).reshape(size, -1)


class Side:
    """The tokens of one tokenizer in some texts: ids, and the place behind the last byte of each, over all texts."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, spelling: tuple[np.ndarray, np.ndarray]):
        self.ids, self.ends = ids, ends
        letters, stops = spelling
        self.lengths = np.diff(stops, prepend=0)[ids]
        self.stops = np.cumsum(self.lengths)
        self.letters = letters[join_ranges(stops[ids] - self.lengths, self.lengths)]
        self.bytes = np.concatenate([[0], self.stops])[ends]

    def spells(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the tokens of each text join to its bytes."""
        sizes = np.diff(self.bytes, prepend=0)
        same = sizes == np.diff(offsets)
        if same.all():
            wrong = np.flatnonzero(self.letters != data)
            same[np.searchsorted(offsets, wrong, "right") - 1] = False
            return same
        for text in np.flatnonzero(same):
            same[text] = np.array_equal(self.letters[self.bytes[text] - sizes[text] : self.bytes[text]], data[offsets[text] : offsets[text + 1]])
        return same


class Aligner:
    """Aligns the tokens of both tokenizers in a list of texts."""

    def __init__(self, byte_codec: BytePairCodec, piece_codec: PieceCodec):
        self.encoder, self.pieces = Encoder(byte_codec), piece_codec
        self.spelling = byte_codec.letters, byte_codec.ends
        self.digits = decimal_table(byte_codec.size), decimal_table(len(piece_codec.processor))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Measures of each text (a column each), digests of its groups, and per link its text and id pair.

        A text whose tokens do not join to its bytes has no tokens.
        """
        spaced = [" " + text for text in texts]
        data, offsets = text_bytes(pa.array(spaced, pa.large_string()))
        one, two = Side(*self.encoder(spaced), self.spelling), Side(*self.pieces(texts), self.pieces.spelling)
        exact = one.spells(data, offsets) & two.spells(data, offsets)
        if not exact.all():
            measures, digests = np.zeros((len(texts), len(MEASURES)), np.int64), [""] * len(texts)
            kept = np.flatnonzero(exact)
            if not len(kept):
                return measures, digests, np.empty(0, np.int64), np.empty(0, np.int64)
            measures[kept], found, owners, pairs = self([texts[place] for place in kept])
            for place, digest in zip(kept, found):
                digests[place] = digest
            return measures, digests, kept[owners], pairs
        # The B token that holds the last byte of each A token; both end there where groups end.
        last = np.searchsorted(two.stops, one.stops)
        shared = two.stops[last] == one.stops
        first = np.concatenate([[0], (last + shared)[:-1]])
        counts = last - first + 1
        links = join_ranges(first, counts)
        text_of = np.repeat(np.arange(len(texts)), np.diff(one.ends, prepend=0))
        owners = np.repeat(text_of, counts)
        pairs = two.ids[links] * PAIR_BASE + np.repeat(one.ids, counts)
        closed = np.flatnonzero(shared)
        groups = np.bincount(text_of[closed], minlength=len(texts))
        sizes = np.diff(one.ends, prepend=0), np.diff(two.ends, prepend=0)
        measures = np.stack([*sizes, groups, np.bincount(owners, minlength=len(texts))], axis=1)
        return measures, self._digests(one, two, closed, last[closed], groups), owners, pairs

    def _digests(self, one: Side, two: Side, a_last: np.ndarray, b_last: np.ndarray, groups: np.ndarray) -> list[str]:
        """SHA-256 of the groups of each text, written as decimal ids: `a1,a2|b1;a3|b2,b3`."""
        width = max(table.shape[1] for table in self.digits)
        out = np.zeros((len(one.ids) + len(two.ids), width), np.uint8)
        a_counts, b_counts = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        a_places = np.arange(len(one.ids)) + np.repeat(b_last + 1 - b_counts, a_counts)
        b_places = np.arange(len(two.ids)) + np.repeat(a_last + 1, b_counts)
        for places, ids, table in ((a_places, one.ids, self.digits[0]), (b_places, two.ids, self.digits[1])):
            out[places, width - table.shape[1] :] = table[ids]
        out[:, -1] = ord(",")
        out[a_places[a_last], -1] = ord("|")
        out[b_places[b_last], -1] = ord(";")
        out[b_places[b_last[np.cumsum(groups) - 1]], -1] = 0
        ends = np.concatenate([[0], np.cumsum(np.count_nonzero(out, axis=1))])[one.ends + two.ends]
        written = out[out != 0].tobytes()
        return [hashlib.sha256(written[start:end]).hexdigest() for start, end in zip([0, *ends], ends)]


def align_texts(documents: DataFrame, byte_codec: BytePairCodec, piece_codec: PieceCodec) -> DataFrame:
    """Align each different text of a table with a text column once, in blocks (schema BLOCK).

    `texts` names each text by the SHA-256 of its bytes. `pairs` are the block's different id pairs, B id * 2**32 + A
    id, and `links` their links with all copies counted. `uses` holds for each link its place in `pairs`, text by text.
    """
    shared = documents.sparkSession.sparkContext.broadcast((byte_codec, piece_codec))
    texts = documents.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = None, TaskContext.get().partitionId() << 32
        for batch in batches:
            aligner = aligner or Aligner(*shared.value)
            _, offsets = text_bytes(batch["text"])
            for start, end in text_ranges(offsets):
                part = batch.slice(start, end - start)
                measures, digests, owners, pairs = aligner(part["text"].to_pylist())
                different, uses = np.unique(pairs, return_inverse=True)
                links = np.bincount(uses, part["copies"].to_numpy()[owners], minlength=len(different)).astype(np.int64)
                columns = [part["key"], *map(pa.array, measures.T), pa.array(digests, pa.string())]
                lists = [pa.StructArray.from_arrays(columns, ["key", *MEASURES, "groups_sha256"]), different, links, uses.astype(np.int32)]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists]
                yield pa.RecordBatch.from_arrays([pa.array([block]), *lists], ["block", "texts", "pairs", "links", "uses"])
                block += 1

    return texts.select("text", "copies", text_key().alias("key")).mapInArrow(align, BLOCK)


def text_key() -> Column:
    return F.unhex(F.sha2("text", 256))


def count_links(blocks: DataFrame) -> DataFrame:
    """How often each A token and B token are linked in the corpus: a_id, b_id, links, and whether no A id has more with that B id."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "links")).alias("one")).select("one.*")
    counts = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("links").alias("links"))
    counts = stored(counts.select("pair", F.expr("pair % 4294967296 AS a_id"), F.expr("pair DIV 4294967296 AS b_id"), "links"), "alignment")
    most = counts.groupBy("b_id").agg(F.max("links").alias("most"))
    return counts.join(most, "b_id").select("pair", "a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("best"))


@F.arrow_udf(ArrayType(StructType([StructField("n_best", LongType()), StructField("count_sum", LongType())])))
def weigh_texts(texts: pa.Array, uses: pa.Array, counts: pa.Array) -> pa.Array:
    """Per text of each block: its links that are the best of their B token, and the sum of the counts of its links."""
    blocks = []
    for block, places, pairs in zip(texts, uses, counts):
        sizes = block.values.field("n_links").to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = places.values.to_numpy()
        sums = []
        for name in ("best", "links"):
            values = pairs.values.field(name).cast(pa.int64()).to_numpy()
            total = np.zeros(len(ends), np.int64)
            used = np.flatnonzero(sizes)
            if len(used):
                total[used] = np.add.reduceat(values[places], ends[used])
            sums.append(pa.array(total[:-1]))
        blocks.append(pa.StructArray.from_arrays(sums, ["n_best", "count_sum"]))
    bounds = np.concatenate([[0], np.cumsum([len(block) for block in blocks])]).astype(np.int32)
    kind = pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])
    return pa.ListArray.from_arrays(bounds, pa.concat_arrays(blocks) if blocks else pa.array([], kind))


def measure_texts(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per different text: its key, MEASURES, groups_sha256, n_best and count_sum."""
    places = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    weights = places.join(counts.select("pair", "links", "best"), "pair").groupBy("block")
    weights = weights.agg(F.array_sort(F.collect_list(F.struct("place", "links", "best"))).alias("counts"))
    both = blocks.select("block", "texts", "uses").join(weights, "block", "left")
    both = both.select("texts", weigh_texts("texts", "uses", F.coalesce("counts", F.expr("array()"))).alias("sums"))
    return both.select(F.explode(F.arrays_zip("texts", "sums")).alias("one")).select("one.texts.*", "one.sums.*")


def measure_documents(documents: DataFrame, byte_codec: BytePairCodec, piece_codec: PieceCodec) -> DataFrame:
    """Per document: numbers of tokens, groups and links, links that are the best of their B token, the sum of the
    corpus-wide counts of all links, and a digest of the groups.

    Null and empty texts, and texts that a tokenizer does not reproduce, have zeros and an empty digest. Repeated rows
    each give a row and count as copies.
    """
    blocks = stored(align_texts(documents, byte_codec, piece_codec), "alignment")
    texts = stored(measure_texts(blocks, stored(count_links(blocks), "alignment")), "alignment")
    found = documents.select("doc_id", text_key().alias("key")).join(texts, "key", "left")
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in (*MEASURES, "n_best", "count_sum")]
    return found.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
