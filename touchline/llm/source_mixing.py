"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Among all rates that give each source its
target number of words, entropy balancing takes those closest to 1 for every document. They are exponentially tilted:
exp(tilt * size), at most MOST_COPIES, with one tilt for each source. The tilts solve a convex dual problem by Newton
steps, each a Spark aggregation over the numbers of documents of each source and size; a bracket around every solution
keeps the steps from overshooting. The rates are then rounded into whole copies, so that the rounding errors of large
documents are made up for by smaller ones.

Texts are read once. Tables of sources, and of the sizes within one source, are small at every scale: n different
sizes need n * n / 2 words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType

from touchline.llm.storage import stored
from touchline.llm.text_arrays import ASCII_SPACE, text_bytes, text_ranges

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
TOLERANCE = 1e-6
BLOCK_DOCUMENTS = 10_000
SOLID = ~np.isin(np.arange(256), list(ASCII_SPACE))


@F.arrow_udf(LongType())
def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    for texts in batches:
        data, offsets = text_bytes(texts)
        counts = np.zeros(len(texts), np.int64)
        for first, last in text_ranges(offsets):
            inside = SOLID[data[offsets[first] : offsets[last]]]
            edges = offsets[first : last + 1] - offsets[first]
            opens = inside.copy()
            opens[1:] &= ~inside[:-1]
            starts = edges[:-1][edges[:-1] < len(inside)]
            opens[starts] = inside[starts]
            counts[first:last] = np.diff(np.searchsorted(np.flatnonzero(opens), edges))
        yield pa.array(counts)


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source of a table (source, size): its number `place` in order, source_size, smallest positive size and target.

    Sources in order of their code points, null last, take the weights in turn. A target is the weight times one level
    for all, at most `most` times the source's size; at this level the targets add up to all words. With the sources
    whose limits are lowest for their weight held at their limits, the others would share the rest at some level; the
    highest of these levels is the one at which no source passes its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("place", place).withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    held = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = F.max((F.sum("source_size").over(everything) - F.col("held")) / F.col("share")).over(everything)
    sources = sources.withColumn("held", held).withColumn("share", share)
    sources = sources.withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * level))
    return sources.select("place", "source", "source_size", "least", "target")


def rate(most: int = MOST_COPIES):
    return F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size")))


def solve_tilts(groups: DataFrame, sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """The tilt of each source (place, tilt) at which its documents (place, size, documents) give its target.

    The dual's slope is the words taken less the target, its curvature the sum of rate * size**2 over the documents
    below their limit. A step that leaves the bracket is replaced by its middle.
    """
    low = F.when(F.col("target") < F.col("source_size"), F.ln(F.col("target") / F.col("source_size")) / F.col("least"))
    tilts = sources.where("source_size > 0").select(
        "place", "target", F.coalesce(low, F.lit(0.0)).alias("low"), (F.log(F.lit(float(most))) / F.col("least")).alias("high")
    )
    at_limit = F.col("target") >= most * (1 - TOLERANCE / 10) * F.col("source_size")
    tilts = tilts.join(sources.select("place", "source_size"), "place").withColumn("tilt", F.when(at_limit, F.col("high")).otherwise(0.0))
    tilts = stored(tilts.drop("source_size").withColumn("gap", F.lit(None).cast("double")), "mixing")
    taken = F.col("documents") * F.col("size") * rate(most)
    curve = F.when(rate(most) < most, taken * F.col("size")).otherwise(0.0)
    while True:
        sums = groups.join(tilts.select("place", "tilt"), "place").groupBy("place").agg(F.sum(taken).alias("taken"), F.sum(curve).alias("curve"))
        moved = tilts.drop("gap").join(sums, "place").withColumn("gap", F.col("taken") - F.col("target"))
        moved = moved.withColumn("low", F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low")))
        moved = moved.withColumn("high", F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("high")))
        step = F.col("tilt") - F.try_divide("gap", "curve")
        inside = (step > F.col("low")) & (step < F.col("high"))
        solved = F.abs("gap") <= TOLERANCE * F.col("target")
        tilt = F.when(solved, F.col("tilt")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2)
        tilts = stored(moved.select("place", "target", "low", "high", tilt.alias("tilt"), F.when(~solved, F.col("gap")).alias("gap")), "mixing")
        if tilts.where("gap IS NOT NULL AND low < high").isEmpty():
            return tilts.select("place", "tilt")


def round_copies(groups: pd.DataFrame, most: int = MOST_COPIES) -> pd.DataFrame:
    """Whole copies for the documents of each size of one source, near their rates, with the target as their sum.

    From the largest size down, each group takes the number of copies that brings the words taken so far nearest to
    what the rates give, with every document at its rate rounded up or down. What then still lacks or is too much is
    made up for where it fits, up to the limit.
    """
    groups = groups.sort_values("size", ascending=False, ignore_index=True)
    sizes, documents, rates = groups["size"].tolist(), groups["documents"].tolist(), groups["rate"].tolist()
    copies, owed = [], 0.0
    for size, count, each in zip(sizes, documents, rates):
        owed += size * count * each
        least = count * int(each)
        chosen = min(max(round(owed / size) if size else round(count * each), least), least + count * (each > int(each)))
        copies.append(chosen)
        owed -= chosen * size
    owed += groups["target"].iloc[0] - sum(size * count * each for size, count, each in zip(sizes, documents, rates))
    for place, (size, count) in enumerate(zip(sizes, documents)):
        if size and abs(owed) * 2 > size:
            chosen = min(max(copies[place] + round(owed / size), 0), most * count)
            owed -= (chosen - copies[place]) * size
            copies[place] = chosen
    return groups[["place", "size", "documents"]].assign(copies=copies)


def deal_copies(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Copies of each document (doc_id, place, size), given those of its group (place, size, documents, copies).

    All documents of a group get the same number, and some, chosen by a hash, one more. A large group is dealt in
    blocks of about BLOCK_DOCUMENTS, each with its part of the additional copies.
    """
    more = F.expr("copies % documents")
    groups = groups.select("place", "size", "documents", F.expr("copies DIV documents").alias("each"), more.alias("more"))
    chance = F.xxhash64("doc_id", F.lit("copies"))
    block = F.pmod(F.xxhash64("doc_id"), F.expr(f"documents DIV {BLOCK_DOCUMENTS} + 1"))
    dealt = stored(documents.join(groups, ["place", "size"]).withColumn("block", block), "mixing")
    keys = ["place", "size", "block"]
    blocks = dealt.where("more > 0").groupBy(*keys, "documents", "more").agg(F.count("*").alias("members"))
    order = Window.partitionBy("place", "size").orderBy("block")
    until = F.sum("members").over(order)
    quota = F.expr("until * more DIV documents - (until - members) * more DIV documents")
    blocks = blocks.withColumn("until", until).select(*keys, quota.alias("quota"))
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy(chance, "doc_id"))
    chosen = dealt.where("more > 0").withColumn("turn", turn).join(blocks, keys)
    chosen = chosen.select("doc_id", "place", "size", (F.col("each") + (F.col("turn") <= F.col("quota")).cast("long")).alias("copies"))
    return chosen.union(dealt.where("more = 0").select("doc_id", "place", "size", "each"))


def mix_sources(documents: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size in words, source_size, target of the source, copies,
    and taken, the words of all copies.

    Null texts and texts without a word have size 0 and stay at one copy of nothing. Documents without a source are a
    source of their own. Repeated rows count, and are dealt copies, one by one. The result depends only on the rows.
    """
    counted = stored(documents.select("doc_id", "source", count_words("text").alias("size")), "mixing")
    sources = stored(source_targets(counted, weights, most), "mixing")
    names = sources.select("place", F.col("source").alias("name"))
    placed = counted.join(names, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "place", "size")
    placed = stored(placed, "mixing")
    groups = stored(placed.groupBy("place", "size").agg(F.count("*").alias("documents")), "mixing")
    tilts = solve_tilts(groups, sources, most)
    rated = groups.join(tilts, "place").join(sources.select("place", "target"), "place").withColumn("rate", rate(most))
    rounded = rated.groupBy("place").applyInPandas(lambda rows: round_copies(rows, most), "place int, size long, documents long, copies long")
    nothing = groups.join(tilts, "place", "left_anti").select("place", "size", "documents", F.col("documents").alias("copies"))
    mixed = deal_copies(placed, stored(rounded.union(nothing), "mixing")).join(sources, "place")
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
