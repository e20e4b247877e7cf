"""Quality selection by importance resampling.

Two generative models of hashed word n-grams (single words and pairs) are fitted: one to the whole corpus, one to
labelled good documents. A document's log weight is the sum of log ratios of the two models over its n-grams, so
junk and insults, which the good documents lack, weigh it down. Adding Gumbel noise to the log weights and keeping
the k highest draws k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from touchline.llm.storage import stored
from touchline.llm.text_arrays import ASCII_SPACE, WordHasher, scramble, text_bytes, text_ranges

BUCKETS = 1 << 16
SLICE = 1 << 12
TARGET_DOCUMENTS = 20_000
PRIOR_COUNT = 20.0
SEPARATORS = ASCII_SPACE + b"\0.,;:!?\"()"


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges [first, last) of texts: the buckets of all their n-grams and the offsets of each text in them."""
    hasher = WordHasher(SEPARATORS, fold_case=True)
    data, offsets = text_bytes(texts)
    for first, last in text_ranges(offsets):
        words, _, bounds = hasher(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        grams = np.zeros(2 * len(words), np.uint64)
        grams[0::2] = words
        grams[3::2] = scramble(words[:-1] * np.uint64(3) + words[1:])
        firsts = bounds[:-1][np.diff(bounds) > 0]
        grams[2 * firsts + 1] = grams[2 * firsts]
        yield first, last, (grams & np.uint64(BUCKETS - 1)).astype(np.int64), 2 * bounds


def count_ngrams(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """n-gram counts of all texts and of those with `target` set. Each task sends one dense row for each slice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            chosen = batch["target"].to_numpy(zero_copy_only=False).astype(bool)
            for first, last, grams, bounds in ngram_buckets(batch["text"]):
                totals[0] += np.bincount(grams, minlength=BUCKETS)
                totals[1] += np.bincount(grams[np.repeat(chosen[first:last], np.diff(bounds))], minlength=BUCKETS)
        slices = totals.reshape(2, -1, SLICE).transpose(1, 0, 2)
        rows = [{"slice": number, "counts": part.tobytes()} for number, part in enumerate(slices) if part.any()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"slice": pa.int32(), "counts": pa.binary()}))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                totals[number] = totals.get(number, 0) + np.frombuffer(counts, np.int64)
        rows = [{"slice": number, "counts": part.tobytes()} for number, part in totals.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"slice": pa.int32(), "counts": pa.binary()}))

    kind = "slice int, counts binary"
    summed = texts.mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind)
    out = np.zeros((BUCKETS // SLICE, 2, SLICE), np.int64)
    for row in summed.collect():
        out[row["slice"]] += np.frombuffer(row["counts"], np.int64).reshape(2, SLICE)
    every, target = out.transpose(1, 0, 2).reshape(2, BUCKETS)
    return every, target


def log_ratios(every: np.ndarray, target: np.ndarray, prior: float = PRIOR_COUNT) -> np.ndarray:
    """Log ratio of the target model to the corpus model for each bucket. Rare buckets are drawn to 0."""
    expected = every * (target.sum() / max(1, every.sum()))
    return np.log((target + prior) / (expected + prior))


def log_weight(ratios: np.ndarray, text: str | Column) -> Column:
    """Sum of the log ratios over all n-grams of a text; 0 for a text without words."""

    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums = np.zeros(len(texts))
            for first, last, grams, bounds in ngram_buckets(texts):
                running = np.concatenate([[0.0], np.cumsum(ratios[grams])])
                sums[first:last] = running[bounds[1:]] - running[bounds[:-1]]
            yield pa.array(sums)

    return weigh(text)


def highest(scored: DataFrame, column: str, count: int, bins: int = 1000) -> float:
    """The value that `count` rows reach or exceed (more if the last one is tied), by narrowing histograms."""
    low, high = scored.agg(F.min(column), F.max(column)).first()
    while low is not None and count > 0 and (width := (high - low) / bins) > abs(high) * 1e-15:
        inside = scored.where(F.col(column).between(low, high))
        place = F.least(F.lit(bins - 1), F.floor((F.col(column) - low) / width))
        found = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("rows"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(found.collect(), key=lambda row: -row["bin"]):
            if row["rows"] >= count:
                break
            count -= row["rows"]
        if row["rows"] == count or row["low"] == row["high"]:
            return row["low"]
        low, high = row["low"], row["high"]
    return float("inf") if low is None or count <= 0 else low


def resample(documents: DataFrame, labels: DataFrame, most: int = TARGET_DOCUMENTS) -> DataFrame:
    """Per document: log_weight, the noisy score that it is ranked by, and whether it is kept.

    The target model uses at most `most` documents labelled as good (of quality and not toxic), chosen by a hash of
    their id. As many documents are kept as the share of good ones among the labelled lets expect. Without labels
    all weights are 0 and every document is kept.
    """
    good = (F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labelled = labels.select(F.col("doc_id").alias("id"), good.alias("good"))
    share = labelled.agg(F.avg(F.col("good").cast("int"))).first()[0]
    sample = labelled.where("good").orderBy(F.xxhash64("id"), "id").limit(most).select("id").distinct()
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("id"), "left")
    every, target = count_ngrams(texts.select("text", F.col("id").isNotNull().alias("target")))
    ratios = log_ratios(every, target) if target.any() else np.zeros(BUCKETS)
    chance = (F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(2**52)) + 0.5) / 2**52
    weighed = documents.select("doc_id", log_weight(ratios, "text").alias("log_weight"))
    scored = weighed.withColumn("score", F.col("log_weight") - F.log(-F.log(chance)))
    scored = stored(scored, "resampling")
    least = highest(scored, "score", round((1.0 if share is None else share) * scored.count()))
    return scored.withColumn("kept", F.col("score") >= least)
