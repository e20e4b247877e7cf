"""Byte-level BPE: texts to token ids and back, with any vocabulary given as a .tiktoken rank file.

Splitting: each character gets a class; each class is a function on the states of a small automaton. These
functions compose associatively, so a scan over a whole batch finds the state, and with it every piece boundary,
without regular expressions or a loop over characters. The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Merging: each different piece is merged once, all new pieces of a batch together, and kept in a bounded cache.
Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from touchline.llm.text_arrays import HashIndex, join_ranges, text_bytes, text_ranges

CACHED_PIECES = 200_000
ENCODED_BYTES = 1 << 18
DECODED_IDS = 1 << 16
BATCH_PIECE_BYTES = 64
NO_PAIR = np.int64(2**62)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Character classes. GLUE is a blank before a character that is no white space, and joins the next piece; LONE is
# other white space there. ONE and TWO are apostrophes before a short form of one or two letters.
OTHER, LETTER, NUMBER, SPACE, GLUE, LONE, ONE, TWO, BREAK = range(9)
# States after a character: the piece is over, is a run of some class, is a joined blank, or needs 1 or 2 letters.
OVER, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, JOINED, NEED_1, NEED_2 = range(8)


def _next_state(kind: int, state: int) -> tuple[int, bool]:
    """State after a character of class `kind`, and whether a piece starts at it."""
    if kind == LETTER and state in (NEED_1, NEED_2):
        return (OVER if state == NEED_1 else NEED_1), False
    if kind in (ONE, TWO) and state not in (JOINED, IN_OTHER):
        return (NEED_1 if kind == ONE else NEED_2), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SPACE: IN_SPACE, GLUE: JOINED, LONE: OVER, BREAK: OVER}.get(kind, IN_OTHER)
    goes_on = state == run != OVER and run != JOINED or state == JOINED and run in (IN_LETTERS, IN_NUMBERS, IN_OTHER)
    return run, not goes_on


class Splitter:
    """Finds piece boundaries by scanning compositions of state functions."""

    def __init__(self):
        self.kinds = np.full(0x110000, OTHER, np.uint8)
        characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        self.kinds[[ord(letter) for letter in regex.findall(r"\p{L}", characters)]] = LETTER
        self.kinds[[ord(number) for number in regex.findall(r"\p{N}", characters)]] = NUMBER
        self.kinds[WHITE_SPACE] = SPACE
        steps = [tuple(_next_state(kind, state)[0] for state in range(8)) for kind in range(9)]
        functions = list(dict.fromkeys([tuple(range(8)), *steps]))
        known = {function: number for number, function in enumerate(functions)}
        for function in functions:
            for step in steps:
                both = tuple(step[state] for state in function)
                if both not in known:
                    known[both] = len(functions)
                    functions.append(both)
        self.of_kind = np.array([known[step] for step in steps], np.int32)
        self.result = np.array(functions, np.uint8)
        self.count = len(functions)
        self.composed = np.array(
            [known[tuple(g[state] for state in f)] for f, g in product(functions, functions)], np.int32
        )
        self.opens = np.array([[_next_state(kind, state)[1] for state in range(8)] for kind in range(9)]).ravel()

    def _scan(self, steps: np.ndarray, width: int = 128) -> np.ndarray:
        """Composition of all functions up to and including each place."""
        if len(steps) <= width:
            out = steps.copy()
            for place in range(1, len(out)):
                out[place] = self.composed[out[place - 1] * self.count + out[place]]
            return out
        rows = -(-len(steps) // width)
        table = np.zeros(rows * width, np.int32)
        table[: len(steps)] = steps
        table = np.ascontiguousarray(table.reshape(rows, width).T)
        for place in range(1, width):
            table[place] = self.composed[table[place - 1] * self.count + table[place]]
        before = np.concatenate([[0], self._scan(table[-1])[:-1]]).astype(np.int32)
        return self.composed[before * self.count + table].T.ravel()[: len(steps)]

    def __call__(self, codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Start of each piece and place of each break, in order. `breaks` are places of characters between texts."""
        kinds = self.kinds[codes]
        kinds[breaks] = BREAK
        after, second = np.append(codes[1:], 0), np.append(codes[2:], [0, 0])
        follower = np.append(kinds[1:], np.uint8(BREAK))
        solid = (follower != SPACE) & (follower != BREAK)
        kinds[(kinds == SPACE) & solid] = LONE
        kinds[(kinds == LONE) & (codes == 32)] = GLUE
        quotes = np.flatnonzero((codes == ord("'")) & (kinds == OTHER))
        a, b = after[quotes], second[quotes]
        kinds[quotes[np.isin(a, [ord(letter) for letter in "stmd"])]] = ONE
        kinds[quotes[((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))]] = TWO
        states = self.result[self._scan(self.of_kind[kinds]), OVER]
        before = np.concatenate([[OVER], states[:-1]])
        return np.flatnonzero(self.opens[kinds.astype(np.int64) * 8 + before] | (kinds == BREAK))


class BytePairCodec:
    """Token tables, built once from the ranks and sent to the executors."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.splitter = Splitter()
        self.size = len(tokens)
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(token) for token in tokens])
        pairs = {
            ranks[token[:cut]] * (self.size + 1) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = HashIndex()
        self.pairs.add(np.array([*pairs], np.uint64) + np.uint64(1), np.array([*pairs.values()], np.int64))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or NO_PAIR."""
        ranks = self.pairs.get((left * (self.size + 1) + right + 1).astype(np.uint64))
        return np.where(ranks < 0, NO_PAIR, ranks)

    def merge(self, letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces in one array, and their number in each piece. One merge per piece and step."""
        count = len(letters)
        firsts = np.cumsum(lengths) - lengths
        ids = np.append(self.of_byte[letters], self.size)
        after, before = np.arange(1, count + 2), np.arange(-1, count)
        after[firsts + lengths - 1] = count
        before[firsts] = count
        alive = np.ones(count, bool)

        def keys(places: np.ndarray) -> np.ndarray:
            ranks = self.pair_ranks(ids[places], ids[after[places]])
            return np.where(ranks == NO_PAIR, NO_PAIR, ranks * (count + 1) + places)

        after[count] = count
        best = keys(np.arange(count + 1))
        while True:
            lowest = np.minimum.reduceat(best[:count], firsts)
            lowest = lowest[lowest != NO_PAIR]
            if not len(lowest):
                return ids[:count][alive], np.add.reduceat(alive, firsts, dtype=np.int64)
            rank, place = np.divmod(lowest, count + 1)
            gone = after[place]
            ids[place] = rank
            alive[gone] = False
            best[gone] = NO_PAIR
            after[place] = after[gone]
            before[after[gone]] = place
            best[place] = keys(place)
            earlier = before[place]
            earlier = earlier[earlier != count]
            best[earlier] = keys(earlier)

    def merge_long(self, piece: np.ndarray) -> list[int]:
        """Tokens of one long piece, by a heap of its pairs."""
        ids = [*self.of_byte[piece].tolist(), self.size]
        count = len(piece)
        after, before = [*range(1, count + 1), count], [*range(-1, count)]
        ranks = self.pair_ranks(np.array(ids[:-1]), np.array(ids[1:]))
        known = dict(zip(zip(ids, ids[1:]), ranks.tolist()))
        heap = [(rank, place, ids[place], ids[place + 1]) for place, rank in enumerate(ranks.tolist()) if rank < NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, place, left, right = heapq.heappop(heap)
            gone = after[place]
            if ids[place] != left or ids[gone] != right:
                continue
            ids[place], ids[gone], after[place] = rank, -1, after[gone]
            before[after[gone]] = place
            for one in (before[place], place):
                two = after[one] if one >= 0 else count
                if two < count:
                    pair = ids[one], ids[two]
                    if pair not in known:
                        known[pair] = int(self.pair_ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if known[pair] < NO_PAIR:
                        heapq.heappush(heap, (known[pair], one, *pair))
        return [token for token in ids[:-1] if token >= 0]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the tokens in one array, and the end of each token in it."""
        lengths = np.diff(self.ends, prepend=0)[ids]
        ends = np.cumsum(lengths)
        return self.letters[join_ranges(self.ends[ids] - lengths, lengths)], ends


class Encoder:
    """Encodes texts with a codec, remembering up to CACHED_PIECES pieces with their tokens.

    Pieces are found by their hash and compared with the remembered ones, so pieces that share a hash do no harm.
    """

    def __init__(self, codec: BytePairCodec):
        self.codec = codec
        self.powers = np.ones(1, np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.known = HashIndex(1 << 20)
        self.tokens, self.first, self.count = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.codes, self.start, self.length = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _hash(self, codes: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if lengths.max() > len(self.powers):
            self.powers = np.cumprod(np.full(2 * int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
        letters = (codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        letters ^= letters >> np.uint64(29)
        letters *= self.powers[np.arange(len(codes)) - np.repeat(firsts, lengths)]
        return np.add.reduceat(letters, firsts) | np.uint64(1)

    def _learn(self, keys: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> None:
        """Merge pieces that are not in the cache yet; `codes` holds their characters one after another."""
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        sizes = np.add.reduceat(widths, np.cumsum(lengths) - lengths)
        letters = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
        order = np.argsort(sizes, kind="stable")
        letters = letters[join_ranges((np.cumsum(sizes) - sizes)[order], sizes[order])]
        sizes = sizes[order]
        ends = np.cumsum(sizes)
        tokens, counts, done = [self.tokens], [self.count], 0
        for upper in (4, 8, 16, 32, BATCH_PIECE_BYTES):
            last = int(np.searchsorted(sizes, upper, "right"))
            if last > done:
                part = letters[ends[done] - sizes[done] : ends[last - 1]]
                for out, each in zip((tokens, counts), self.codec.merge(part, sizes[done:last])):
                    out.append(each)
                done = last
        for end, size in zip(ends[done:], sizes[done:]):
            tokens.append(np.array(self.codec.merge_long(letters[end - size : end])))
            counts.append(np.array([len(tokens[-1])]))
        self.known.add(keys[order], np.arange(len(self.count), len(self.count) + len(keys)))
        self.codes = np.concatenate([self.codes, codes[join_ranges((np.cumsum(lengths) - lengths)[order], lengths[order])]])
        self.length = np.concatenate([self.length, lengths[order]])
        self.start = np.cumsum(self.length) - self.length
        self.tokens, self.count = np.concatenate(tokens).astype(np.int32), np.concatenate(counts)
        self.first = np.cumsum(self.count) - self.count

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids up to the end of each text."""
        codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        breaks = np.cumsum([len(text) + 1 for text in texts]) - 1
        firsts = self.codec.splitter(codes, breaks)
        lengths = np.diff(firsts, append=len(codes))
        keys = self._hash(codes, firsts, lengths)
        last = np.searchsorted(firsts, breaks)
        if self.known.used > CACHED_PIECES:
            self._forget()
        numbers = self.known.get(keys)
        numbers[last] = 0
        if len(new := np.flatnonzero(numbers < 0)):
            new_keys, places = np.unique(keys[new], return_index=True)
            places = new[places]
            self._learn(new_keys, codes[join_ranges(firsts[places], lengths[places])], lengths[places])
            numbers[new] = self.known.get(keys[new])
        if not len(self.count):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        counts, first, tokens = self.count[numbers], self.first[numbers], self.tokens
        for piece in self._mistaken(numbers, last, codes, firsts, lengths):
            part = codes[firsts[piece] : firsts[piece] + lengths[piece]].tobytes().decode("utf-32-le").encode()
            ids = np.array(self.codec.merge_long(np.frombuffer(part, np.uint8)), np.int32)
            counts[piece], first[piece], tokens = len(ids), len(tokens), np.concatenate([tokens, ids])
        counts[last] = 0
        return tokens[join_ranges(first, counts)], np.cumsum(counts)[last]

    def _mistaken(self, numbers: np.ndarray, breaks: np.ndarray, codes: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The pieces that differ from the remembered piece of their hash."""
        same = self.length[numbers] == lengths
        same[breaks] = False
        chosen = np.flatnonzero(same)
        sizes = lengths[chosen]
        # For each character of the chosen pieces, how far its place in `codes` is from that in the remembered piece.
        places = join_ranges(firsts[chosen], sizes)
        wrong = np.flatnonzero(self.codes[places + np.repeat(self.start[numbers[chosen]] - firsts[chosen], sizes)] != codes[places])
        same[chosen[np.searchsorted(np.cumsum(sizes), wrong, "right")]] = False
        same[breaks] = True
        return np.flatnonzero(~same)


def read_codec(rank_file: str) -> BytePairCodec:
    """Read a rank file on the driver: lines of a base64 token and its rank, ranks from 0 without gaps."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return BytePairCodec(sorted(ranks, key=ranks.__getitem__))


def list_bounds(lists: pa.Array) -> np.ndarray:
    """Offsets of the lists in their flattened values; null counts as empty."""
    return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])


def decode_column(codec: BytePairCodec, ids: str | Column) -> Column:
    """The bytes that token ids stand for, binary. Null ids give no bytes."""
    shared = SparkSession.active().sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            numbers, bounds, texts = lists.flatten().to_numpy(), list_bounds(lists), []
            for first, last in text_ranges(bounds, DECODED_IDS):
                letters, ends = shared.value.decode(numbers[bounds[first] : bounds[last]])
                ends = np.concatenate([[0], ends])[bounds[first : last + 1] - bounds[first]]
                texts += [letters[start:end].tobytes() for start, end in zip(ends, ends[1:])]
            yield pa.array(texts, pa.binary())

    return decode(ids)


@F.arrow_udf(StringType())
def ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of token ids written as little-endian unsigned 32-bit integers, in lower-case hex."""
    bounds = list_bounds(ids)
    numbers = ids.flatten().to_numpy().astype("<u4")
    return pa.array([hashlib.sha256(numbers[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string())


def encode_documents(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """One row per document: doc_id and its token ids. Rows leave a task in parts of at most ENCODED_BYTES of text."""
    shared = documents.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            _, offsets = text_bytes(batch["text"])
            for first, last in text_ranges(offsets, ENCODED_BYTES):
                part = batch.slice(first, last - first)
                ids, ends = encoder([text or "" for text in part["text"].to_pylist()])
                lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "ids"])

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(encode, StructType([texts.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))]))


def round_trip(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode every text and decode it again: number of ids, digest of the ids, digest of the decoded bytes."""
    decoded = encode_documents(documents, codec).select("doc_id", "ids", decode_column(codec, "ids").alias("bytes"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
