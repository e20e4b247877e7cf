"""Hard negatives for contrastive training, by threshold joins over integer vectors.

An anchor's positives are the rows of its label with the highest scores (inner products). For each positive, its hard
negatives are the highest-scoring rows of other labels within a window below the positive's score.

Both are found by one search: queries with score windows are joined with all rows above a threshold, and the threshold
of every window that is not filled is lowered until it is. Queries are indexed by dimension, the strongest first. The
index leaves out a query's last dimensions, whose norm bounds what they can still add below its threshold. A row first
gathers partial scores from the index; pairs that cannot reach the threshold with the norms of what remains are
dropped, and the others are completed exactly. Queries go out in blocks of a fixed size; tasks pass over the rows once
for each threshold and keep only the best rows of each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from touchline.llm.storage import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
QUERIES = 16_384
CELLS = 1 << 21
FIRST_STEP = 0.1
EXACT = 2.0**52
FOUND = "window long, vec_id long, score long"


@dataclass
class Windows:
    """Score windows of some queries. Window w wants the `want` best rows for query `owner[w]` with a score of at least
    `least[w]` and at most `most[w]`, from the query's own label or from all others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    owner: np.ndarray
    least: np.ndarray
    most: np.ndarray
    want: int
    same_label: bool
    number: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.number is None:
            self.number = np.arange(len(self.owner))


class PrunedIndex:
    """Queries by dimension, each without the last dimensions that alone cannot lift a score to its threshold."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.order = np.argsort(-(vectors.astype(float) ** 2).sum(0), kind="stable")
        self.vectors, self.longest = vectors[:, self.order], longest
        self.rest = suffix_norms(self.vectors)
        self.exact = longest * self.rest[:, 0].max(initial=0) < EXACT
        self.kind = np.float64 if self.exact else np.int64

    def cut(self, thresholds: np.ndarray) -> None:
        """Index only the leading dimensions that each threshold needs."""
        self.thresholds = thresholds
        self.cuts = (self.rest * self.longest * (1 + 1e-9) >= thresholds[:, None]).sum(1).clip(max=self.vectors.shape[1])
        inside = np.arange(self.vectors.shape[1]) < self.cuts[:, None]
        self.indexed = np.where(inside, self.vectors, 0).astype(self.kind).T
        self.omitted = np.where(inside, 0, self.vectors)
        self.left = np.take_along_axis(self.rest, self.cuts[:, None], 1)[:, 0] * (1 + 1e-9)

    def join(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, query and score of all pairs that reach the query's threshold."""
        rows = rows[:, self.order]
        partial = rows.astype(self.kind) @ self.indexed
        reach = suffix_norms(rows)[:, self.cuts] * self.left
        row, query = np.nonzero(partial + reach >= self.thresholds)
        scores = partial[row, query].astype(np.int64) + np.einsum("ij,ij->i", rows[row], self.omitted[query])
        high = scores >= self.thresholds[query]
        return row[high], query[high], scores[high]


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector from each dimension on; 0 behind the last."""
    squares = np.cumsum(vectors[:, ::-1].astype(float) ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([squares, np.zeros((len(vectors), 1))], axis=1))


def best_first(window: np.ndarray, score: np.ndarray, vec_id: np.ndarray, want: int) -> np.ndarray:
    """Places of the `want` best entries of each window: highest score, then lowest id."""
    order = np.lexsort((vec_id, -score, window))
    firsts = np.searchsorted(window[order], window[order])
    return order[np.arange(len(order)) - firsts < want]


def vector_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; dimensions beyond `width` are left out and missing ones are 0."""
    sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    starts = np.cumsum(sizes) - sizes
    for place, (start, size) in enumerate(zip(starts, np.minimum(sizes, width))):
        out[place, :size] = values[start : start + size]
    return out


def search(batches: Iterator[pa.RecordBatch], windows: Windows, longest: float) -> Iterator[pa.RecordBatch]:
    """The best rows of each window among the rows of one task. Full windows raise their threshold on the way."""
    index, least = PrunedIndex(windows.vectors, longest), windows.least.copy()
    by_owner = np.argsort(windows.owner, kind="stable")
    firsts = np.searchsorted(windows.owner[by_owner], np.arange(len(windows.ids) + 1))
    found = np.empty((3, 0), np.int64)

    def cut() -> None:
        thresholds = np.full(len(windows.ids), np.inf)
        np.minimum.at(thresholds, windows.owner, least)
        index.cut(thresholds)

    cut()
    for batch in batches:
        vectors, ids, labels = vector_matrix(batch["vector"], windows.vectors.shape[1]), batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        step = max(1, CELLS // max(1, len(windows.ids)))
        for start in range(0, len(ids), step):
            row, query, score = index.join(vectors[start : start + step])
            row += start
            fits = ((labels[row] == windows.labels[query]) == windows.same_label) & (ids[row] != windows.ids[query])
            row, query, score = row[fits], query[fits], score[fits]
            counts = np.diff(firsts)[query]
            pair = np.repeat(np.arange(len(row)), counts)
            window = by_owner[np.repeat(firsts[query] - np.cumsum(counts) + counts, counts) + np.arange(len(pair))]
            inside = (score[pair] >= least[window]) & (score[pair] <= windows.most[window])
            pair, window = pair[inside], window[inside]
            if not len(pair):
                continue
            found = np.concatenate([found, [window, ids[row[pair]], score[pair]]], axis=1)
            found = found[:, best_first(found[0], found[2], found[1], windows.want)]
            ends = np.flatnonzero(np.diff(found[0], append=-1))
            full = ends[np.bincount(found[0], minlength=len(least))[found[0][ends]] == windows.want]
            least[found[0][full]] = np.maximum(least[found[0][full]], found[2][full])
            cut()
    yield pa.RecordBatch.from_arrays([pa.array(windows.number[found[0]]), *map(pa.array, found[1:])], ["window", "vec_id", "score"])


def fill_windows(rows: DataFrame, windows: Windows, longest: float) -> list[DataFrame]:
    """Stored tables (window, vec_id, score, place) with the best rows of each window, from place 1.

    The threshold starts a little below the upper end of each window, and the distance doubles for those not filled.
    """
    top = np.minimum(windows.most.astype(float), np.linalg.norm(windows.vectors.astype(float), axis=1)[windows.owner] * longest)
    parts, step, open_ones = [], FIRST_STEP, np.ones(len(windows.owner), bool)
    while open_ones.any():
        lowered = top - step * (np.abs(top) + 1)
        last = (lowered <= windows.least) | (step > 4)
        least = np.where(last, windows.least, np.maximum(windows.least, np.floor(np.clip(lowered, -(2.0**62), 2.0**62)).astype(np.int64)))
        used, owner = np.unique(windows.owner[open_ones], return_inverse=True)
        now = Windows(
            windows.ids[used], windows.labels[used], windows.vectors[used], owner, least[open_ones], windows.most[open_ones],
            windows.want, windows.same_label, windows.number[open_ones],
        )
        shared = rows.sparkSession.sparkContext.broadcast(now)
        near = rows.mapInArrow(lambda batches: search(batches, shared.value, longest), FOUND)
        place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))
        near = stored(near.withColumn("place", place).where(F.col("place") <= windows.want), "hard-negatives")
        full = near.where(F.col("place") == windows.want).select("window").toArrow()["window"].to_numpy()
        done = open_ones & (last | np.isin(windows.number, full))
        if last[open_ones].all():
            parts.append(near)
        else:
            closed = rows.sparkSession.createDataFrame(pa.table({"closed": windows.number[done]}))
            parts.append(near.join(closed, near["window"] == closed["closed"], "left_semi"))
        open_ones &= ~done
        step *= 2
    return parts


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows that take part: vec_id, label and vector, each component multiplied by `scale` and rounded down.

    Rows with a null label, a null vector, or a component that is null or not finite are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = embeddings.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor_every: int = 100,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """Hard negatives of every anchor and positive, best first: anchor_id, positive_id, rank, negative_id and scores.

    Anchors are the rows whose vec_id is divisible by `anchor_every`. The window of a positive reaches from
    `low_percent` to `high_percent` of its score, so a negative score has none. Ties go to the lower vec_id. Shorter
    vectors count as filled with zeros. Scores are exact below 2**63.
    """
    rows = stored(integer_vectors(embeddings), "hard-negatives")
    anchors = rows.where(F.col("vec_id") % anchor_every == 0)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    count, longest = anchors.count(), rows.agg(F.max(norm)).first()[0]
    blocks = count // QUERIES + 1
    parts = []
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        if not len(chosen):
            continue
        ids, labels = chosen["vec_id"].to_numpy(), chosen["label"].to_numpy()
        lists = chosen["vector"].combine_chunks()
        vectors = vector_matrix(lists, int(lists.value_lengths().to_numpy().max()))
        everything = np.full(len(ids), 2**62)
        near = fill_windows(rows, Windows(ids, labels, vectors, np.arange(len(ids)), -everything, everything, positives, True), longest)
        pairs = pa.concat_tables([part.select("window", "vec_id", "score").toArrow() for part in near])
        owner, positive, score = (pairs[name].to_numpy() for name in ("window", "vec_id", "score"))
        least, most = -(-low_percent * score // 100), high_percent * score // 100
        usable = least <= most
        owner, positive, score, least, most = (values[usable] for values in (owner, positive, score, least, most))
        if not len(owner):
            continue
        windows = Windows(ids, labels, vectors, owner, least, most, negatives, False)
        names = pa.table({"number": windows.number, "anchor_id": ids[owner], "positive_id": positive, "positive_score": score})
        names = stored(rows.sparkSession.createDataFrame(names), "hard-negatives")
        for part in fill_windows(rows, windows, longest):
            found = part.join(names, part["window"] == names["number"])
            parts.append(found.select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    if not parts:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result
