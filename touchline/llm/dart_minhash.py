"""Near-duplicate documents by DartMinHash signatures and banded joins.

A document is the set of its runs of SHINGLE words, each with a weight. Every element throws darts, all derived from
its hash, into its own weighted region: a dart has a rank and a coordinate of the signature. Only the darts below a
rank that fits the document's total weight are thrown, about as many for a long text as for a short one. The
earliest dart at each coordinate makes the signature; two documents agree there with the probability of their
weighted Jaccard similarity.

Documents that agree on a whole band of coordinates are candidates. In each such group all are compared with its
first and its last document. Where that leaves several classes in a group, most members only have a passage in common;
those that are still alike must share one of their rarest runs, so only such members are compared further. The
comparison is exact. Groups of equal texts are represented by one document from the start.

Joins whose sides all grow with the corpus ask for a merge join, so that memory stays bounded at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from touchline.llm.storage import stored
from touchline.llm.text_arrays import ASCII_SPACE, WordHasher, join_ranges, scramble, text_bytes, text_ranges

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 4
COORDINATES = BANDS * BAND_ROWS
PIVOT_GROWTH = 16
SKETCH_WORDS = 16
DART_BYTES = 1024


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, once for each text, and their offsets. A shorter text is one run."""
    counts = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    runs = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
    starts = join_ranges(bounds[:-1], runs)
    owners = np.repeat(np.arange(len(runs)), runs)
    keys = np.zeros(len(starts), np.uint64)
    for step in range(size):
        inside = starts + step < bounds[1:][owners]
        keys = scramble(keys * np.uint64(31) + np.where(inside, padded[starts + step], 0).astype(np.uint64))
    order = np.lexsort((keys, owners))
    keys, owners = keys[order], owners[order]
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    return keys[first], np.searchsorted(owners[first], np.arange(len(runs) + 1))


def uniform(keys: np.ndarray) -> np.ndarray:
    return ((keys >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def dart_signatures(keys: np.ndarray, weights: np.ndarray, bounds: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """Rank of the earliest dart at each of `size` coordinates for each set of weighted elements; infinite if empty.

    The region of an element is cut into cells of width 1. The ranks in a cell are the points of a Poisson process,
    drawn one after another from the hash of element, cell and number. In the last, partly filled cell only darts
    inside the weight count.
    """
    sets = len(bounds) - 1
    cells = np.ceil(weights).astype(np.int64)
    elements = np.repeat(np.arange(len(keys)), cells)
    cell = join_ranges(np.zeros(len(keys), np.int64), cells)
    filled = np.minimum(1.0, weights[elements] - cell)
    owners = np.searchsorted(bounds, elements, "right") - 1
    seeds = scramble(keys[elements] + cell.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    total = np.bincount(owners, filled, minlength=sets)
    limit = size * (np.log(size) + 3) / np.maximum(total, 1e-9)
    out = np.full((sets, size), np.inf)
    open_sets = total > 0
    while open_sets.any():
        chosen = open_sets[owners]
        seed, owner, share = seeds[chosen], owners[chosen], filled[chosen]
        rank = np.zeros(len(seed))
        while len(seed):
            seed = scramble(seed + np.uint64(0xD1B54A32D192ED03))
            rank = rank - np.log(uniform(seed))
            near = rank < limit[owner]
            seed, owner, share, rank = seed[near], owner[near], share[near], rank[near]
            place = scramble(seed ^ np.uint64(0xA0761D6478BD642F))
            inside = uniform(scramble(place)) < share
            np.minimum.at(out.reshape(-1), owner[inside] * size + (place[inside] % np.uint64(size)).astype(np.int64), rank[inside])
        open_sets = open_sets & np.isinf(out).any(1)
        limit = limit * 2
    return out


@F.arrow_udf(ArrayType(LongType()))
def band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One key for each band of a text's signature; none for a text without words."""
    hasher = WordHasher(ASCII_SPACE, fold_case=False)
    for texts in batches:
        data, offsets = text_bytes(texts)
        keys, counts = [np.empty(0, np.int64)], np.zeros(len(texts) + 1, np.int64)
        # A short text needs as many darts as one of DART_BYTES.
        for first, last in text_ranges(offsets + DART_BYTES * np.arange(len(offsets))):
            words, _, bounds = hasher(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            elements, bounds = shingles(words, bounds)
            signature = dart_signatures(elements, np.ones(len(elements)), bounds)
            full = np.diff(bounds) > 0
            bands = signature[full].view(np.uint64).reshape(-1, BANDS, BAND_ROWS)
            key = np.arange(BANDS, dtype=np.uint64)[None]
            for row in range(BAND_ROWS):
                key = scramble(key * np.uint64(31) + bands[:, :, row])
            keys.append(key.reshape(-1).view(np.int64))
            counts[first + 1 : last + 1] = BANDS * full
        yield pa.ListArray.from_arrays(np.cumsum(counts).astype(np.int32), np.concatenate(keys))


def parity_sketches(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SKETCH_WORDS * 64 bits for each set: whether an odd number of its elements has that bit.

    Two sketches differ in at most as many bits as their sets differ in elements, whatever the sets have in common.
    """
    out = np.zeros((len(bounds) - 1, SKETCH_WORDS), np.uint64)
    places = scramble(keys ^ np.uint64(0x2545F4914F6CDD1D)) % np.uint64(64 * SKETCH_WORDS)
    owners = np.repeat(np.arange(len(out)), np.diff(bounds))
    np.bitwise_xor.at(out, (owners, (places >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (places & np.uint64(63)))
    return out


@F.arrow_udf(StructType([StructField(name, ArrayType(LongType())) for name in ("runs", "sketch")]))
def shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The hashes of a text's runs of words, each once, and their parity sketch."""
    hasher = WordHasher(ASCII_SPACE, fold_case=False)
    for texts in batches:
        data, offsets = text_bytes(texts)
        keys, ends, sketches = [np.empty(0, np.int64)], [np.zeros(1, np.int64)], [np.empty(0, np.int64)]
        for first, last in text_ranges(offsets):
            words, _, bounds = hasher(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            elements, bounds = shingles(words, bounds)
            keys.append(elements.view(np.int64))
            ends.append(bounds[1:] + ends[-1][-1])
            sketches.append(parity_sketches(elements, bounds).view(np.int64).ravel())
        runs = pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(keys))
        places = np.arange(len(texts) + 1, dtype=np.int32) * SKETCH_WORDS
        yield pa.StructArray.from_arrays([runs, pa.ListArray.from_arrays(places, np.concatenate(sketches))], ["runs", "sketch"])


def could_be_similar(size: str, sketch: str, other_size: str, other_sketch: str, least: float = SIMILARITY) -> Column:
    """False only for sets that differ in too many elements for a Jaccard similarity of at least `least`."""
    bits = sum(F.bit_count(F.get(sketch, F.lit(word)).bitwiseXOR(F.get(other_sketch, F.lit(word)))) for word in range(SKETCH_WORDS))
    most = (F.col(size) + F.col(other_size)) * ((1 - least) / (1 + least)) + 1e-6
    return (F.abs(F.col(size) - F.col(other_size)) <= most) & (bits <= most)


def candidate_pairs(keys: DataFrame, ends: DataFrame) -> DataFrame:
    """Pairs (id, pivot) of documents with a band in common; pivots are the first and last document of each band."""
    pivots = keys.join(ends.hint("merge"), "band").select("id", F.explode(F.array("first", "last")).alias("pivot"))
    pairs = pivots.where("id != pivot").select(F.least("id", "pivot").alias("id"), F.greatest("id", "pivot").alias("pivot"))
    return pairs.distinct()


def run_sets(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The set of word runs of each document in a pair: id, runs, their number `size` and parity sketch."""
    wanted = pairs.select(F.explode(F.array("id", "pivot")).alias("id")).distinct()
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(wanted.hint("merge"), "id", "left_semi")
    return texts.select("id", shingle_set("text").alias("set")).select("id", "set.*", F.size("set.runs").alias("size"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Those pairs whose sets of word runs have a Jaccard similarity of at least `least`, computed exactly."""
    both = pairs.join(sets.select("id", "runs"), "id").join(sets.select(F.col("id").alias("pivot"), F.col("runs").alias("others")), "pivot")
    common = F.size(F.array_intersect("runs", "others"))
    return both.where(common >= least * (F.size("runs") + F.size("others") - common)).select(pairs.columns)


def group_linked(links: DataFrame) -> DataFrame:
    """Connected documents: id and the lowest id that can be reached over links, for every id with a link."""
    both = links.union(links.select("pivot", "id")).toDF("id", "other")
    groups = both.groupBy("id").agg(F.min("other").alias("root")).select("id", F.least("id", "root").alias("root"))
    groups = stored(groups, "near-duplicates")
    while True:
        near = both.join(groups.select(F.col("id").alias("other"), "root"), "other").groupBy("id").agg(F.min("root").alias("near"))
        above = groups.select(F.col("id").alias("root"), F.col("root").alias("above"))
        better = groups.join(above, "root").join(near, "id")
        better = stored(better.select("id", F.least("root", "above", "near").alias("next"), "root"), "near-duplicates")
        groups = better.select("id", F.col("next").alias("root"))
        if better.where("next < root").isEmpty():
            return groups


def in_split_bands(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members (band, id, leads) of bands with several groups and a leading member, with the root of their group."""
    rooted = members.join(groups, "id", "left").select("band", "id", "leads", F.coalesce("root", "id").alias("root"))
    rooted = stored(rooted, "near-duplicates")
    split = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("leads").alias("open"))
    split = split.where("low < high AND open")
    return stored(rooted.join(split.select("band"), "band", "left_semi"), "near-duplicates")


def share_rare_runs(ids: DataFrame, sets: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Rows (band, id, leads) that bring together any two of the documents with a similarity of at least `least`.

    Two such documents share at least `least` of the runs of the larger set and 2 * least / (1 + least) of those of the
    smaller. Leaving out one run less than that many, the most frequent ones, they still share one of the others, which
    serve as bands. The smaller set leads in that band, so only leading members need to be compared with the rest of
    it. A passage that many documents repeat brings none of them together. Runs of a single document count as the
    rarest, but need no row.
    """
    runs = sets.join(ids.distinct().hint("merge"), "id", "left_semi")
    runs = runs.select("id", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    repeated = stored(runs.groupBy("run").agg(F.count("*").alias("holders")).where("holders > 1"), "near-duplicates")
    held = runs.join(repeated.hint("merge"), "run").groupBy("id", "size")
    held = held.agg(F.array_sort(F.collect_list(F.struct("holders", "run"))).alias("held"))
    rare, leading = (
        F.greatest(F.lit(0), F.size("held") + 1 - F.ceil(F.col("size") * share - 1e-6)).cast("int")
        for share in (least, 2 * least / (1 + least))
    )
    held = held.select("id", leading.alias("leading"), F.posexplode(F.slice("held", 1, rare)).alias("place", "one"))
    return held.select(F.col("one.run").alias("band"), "id", F.expr("place < leading").alias("leads"))


def link_candidates(bands: DataFrame, documents: DataFrame) -> DataFrame:
    """Groups (id, root) of similar documents among those that share a band, given the bands of each id.

    The first and the last document of a band are compared with all others in it, which joins most groups. Where a
    band is left with several groups, its members are dealt anew by their rare runs. Among those that share one, further
    pivots are compared with the members of other groups, PIVOT_GROWTH times as many in each round, until every leading
    member was a pivot or one group is left. Pairs whose sketches show that they differ too much are left out within the
    join. So no link between groups is lost.
    """
    keys = bands.select("id", F.explode("bands").alias("band"))
    ends = keys.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("members"))
    ends = stored(ends.where("first < last"), "near-duplicates")
    pairs = stored(candidate_pairs(keys, ends), "near-duplicates")
    sets = stored(run_sets(pairs, documents), "near-duplicates")
    links = stored(similar_pairs(pairs, sets), "near-duplicates")
    groups = group_linked(links)
    inner = keys.join(ends.where("members > 3").hint("merge"), "band").where("id != first AND id != last")
    rest = in_split_bands(inner.select("band", "id", F.lit(True).alias("leads")), groups)
    marks = sets.select("id", "size", "sketch")
    rest, pivots_each = in_split_bands(share_rare_runs(rest.select("id"), sets), groups), PIVOT_GROWTH
    while not rest.isEmpty():
        slot = F.pmod(F.xxhash64("id", F.lit(pivots_each)), F.lit(pivots_each))
        pivots = rest.where("leads").groupBy("band", slot).agg(F.min(F.struct("id", "root")).alias("one"))
        pivots = pivots.select("band", F.col("one.id").alias("pivot"), F.col("one.root").alias("other"))
        pivots = stored(pivots.join(marks.toDF("pivot", "pivot_size", "pivot_sketch"), "pivot"), "near-duplicates")
        ends = F.array_sort(F.array(F.struct("id", "root"), F.struct(F.col("pivot").alias("id"), F.col("other").alias("root"))))
        near = could_be_similar("size", "sketch", "pivot_size", "pivot_sketch")
        pairs = rest.join(marks, "id").join(pivots, "band").where((F.col("root") != F.col("other")) & near).select(ends.alias("ends")).distinct()
        pairs = pairs.selectExpr("ends[0].id AS id", "ends[1].id AS pivot", "ends[0].root AS root", "ends[1].root AS other")
        links = similar_pairs(stored(pairs, "near-duplicates"), sets)
        groups = merge_groups(groups, stored(links.selectExpr("root AS id", "other AS pivot").distinct(), "near-duplicates"))
        compared = pivots.select("band", F.col("pivot").alias("id"))
        rest = in_split_bands(rest.select("band", "id", "leads").join(compared, ["band", "id"], "left_anti"), groups)
        pivots_each *= PIVOT_GROWTH
    return groups


def merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (id, root) after links between roots; a root without a group yet gets one."""
    if links.isEmpty():
        return groups
    merged = group_linked(links).toDF("root", "joined")
    groups = groups.union(merged.select("root", "root")).distinct().join(merged, "root", "left")
    return stored(groups.select("id", F.coalesce("joined", "root").alias("root")), "near-duplicates")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """Per document: class_id, the lowest doc_id of its group, and text_id, the lowest doc_id with an equal text.

    Texts without words, null included, are in a group of their own each.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.xxhash64("text"), F.hash("text"), F.length("text"), F.when(text.rlike(r"[^ \t-\r]"), -1).otherwise(F.col("doc_id")))
    sketched = documents.select("doc_id", key.alias("key"), band_keys("text").alias("bands"))
    sketched = stored(sketched, "near-duplicates")
    texts = stored(sketched.groupBy("key").agg(F.min("doc_id").alias("id")), "near-duplicates")
    members = stored(sketched.select("doc_id", "key").join(texts, "key").select("doc_id", "id"), "near-duplicates")
    firsts = members.where("doc_id = id").select("doc_id").distinct()
    bands = sketched.join(firsts.hint("merge"), "doc_id", "left_semi")
    groups = link_candidates(bands.select(F.col("doc_id").alias("id"), "bands"), documents)
    classes = members.join(groups, "id", "left")
    return classes.select("doc_id", F.coalesce("root", "id").alias("class_id"), F.col("id").alias("text_id"))


def keep_first_of_class(documents: DataFrame) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates."""
    classes = near_duplicate_classes(documents).where("doc_id != class_id")
    dropped = stored(classes.select(F.col("doc_id").alias("dropped")), "near-duplicates")
    return documents.join(dropped, documents["doc_id"] == dropped["dropped"], "left_anti")
