"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, in segments of SEGMENT bytes, and gives every byte
position a probability for each language. A document's probabilities are the means over all its positions.
Training is plain backpropagation through time on a bounded, evenly spread sample of the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from touchline.llm.text_arrays import text_bytes, text_ranges

SEGMENT = 64
LANES = 2048
HIDDEN = 8
TEXTS_PER_LANGUAGE = 600
SAMPLE_CHARACTERS = 256
TRAINING_STEPS = 250
UNKNOWN = "und"
ASCII_LETTER = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)


def sigmoid(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The logistic function of x + y, written into x."""
    x += y
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class ByteTagger:
    """The network: one gated recurrent layer for each direction and a softmax over the labels.

    Arrays lead with the gate (update, reset, new state), then the direction. Input weights are one row for each
    byte value; the second 256 rows belong to the backward direction.
    """

    def __init__(self, labels: list[str], hidden: int = HIDDEN, seed: int = 7):
        draw = np.random.default_rng(seed).standard_normal
        self.labels = labels
        self.inputs = draw((3, 512, hidden), np.float32) * 0.3
        self.loops = draw((3, 2, hidden, hidden), np.float32) / hidden**0.5
        self.outputs = draw((2, hidden, len(labels)), np.float32) * 0.1
        self.bias = np.zeros(len(labels), np.float32)

    def _run(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each step, for bytes laid out as (position, lane); the backward ones turned to positions."""
        steps, lanes = codes.shape
        size = self.loops.shape[-1]
        both = np.concatenate([codes, codes[::-1] + np.int64(256)], axis=1)
        states = np.empty((steps + 1, 2, lanes, size), np.float32)
        states[0] = 0
        gates, outer = np.empty((3, 2, lanes, size), np.float32), np.empty((3, 2 * lanes, size), np.float32)
        for step in range(steps):
            state, after = states[step], states[step + 1]
            np.matmul(state, self.loops, out=gates)
            for table, row in zip(self.inputs, outer):
                table.take(both[step], 0, out=row, mode="clip")
            inner = gates[2].copy() if trace is not None else None
            switches, fresh = sigmoid(gates[:2], outer[:2].reshape(2, 2, lanes, size)), gates[2]
            fresh *= switches[1]
            fresh += outer[2].reshape(2, lanes, size)
            np.tanh(fresh, out=fresh)
            np.subtract(state, fresh, out=after)
            after *= switches[0]
            after += fresh
            if trace is not None:
                trace.append((*switches.copy(), fresh.copy(), inner, both[step]))
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = states[1:, 0] @ self.outputs[0]
        scores += states[:0:-1, 1] @ self.outputs[1]
        scores += self.bias
        np.exp(np.minimum(scores, 80, out=scores), out=scores)
        scores /= (scores @ np.ones((scores.shape[-1], 1), np.float32)) + np.float32(1e-30)
        return scores

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each label at each (position, lane)."""
        return self._probabilities(self._run(codes))

    def gradients(self, codes: np.ndarray, valid: np.ndarray, targets: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over valid positions and its gradients, by backpropagation through time."""
        trace: list = []
        states = self._run(codes, trace)
        found = self._probabilities(states)
        lanes = np.arange(codes.shape[1])
        loss = -(np.log(found[:, lanes, targets] + 1e-9) * valid).sum() / valid.sum()
        found[:, lanes, targets] -= 1
        found *= (valid / valid.sum())[..., None]
        outputs = np.stack([np.einsum("tlh,tlc->hc", states[1:, 0], found), np.einsum("tlh,tlc->hc", states[:0:-1, 1], found)])
        pushed = np.stack([found @ self.outputs[0].T, found[::-1] @ self.outputs[1].T], axis=1)
        loops, inputs = np.zeros_like(self.loops), np.zeros_like(self.inputs)
        back = np.zeros_like(states[0])
        slopes, rows = [], []
        for step in range(len(trace) - 1, -1, -1):
            update, reset, fresh, inner, row = trace[step]
            state = states[step]
            back = back + pushed[step]
            new = back * (1 - update) * (1 - fresh**2)
            gates = np.stack([back * (state - fresh) * update * (1 - update), new * inner * reset * (1 - reset), new * reset])
            loops += state.transpose(0, 2, 1) @ gates
            slopes.append(np.stack([gates[0], gates[1], new]).reshape(3, len(row), -1))
            rows.append(row)
            back = back * update + (gates @ self.loops.transpose(0, 1, 3, 2)).sum(0)
        slope, row = np.concatenate(slopes, axis=1), np.concatenate(rows)
        order = np.argsort(row, kind="stable")
        present, firsts = np.unique(row[order], return_index=True)
        inputs[:, present] = np.add.reduceat(slope[:, order], firsts, axis=1)
        return float(loss), [inputs, loops, outputs, found.sum((0, 1))]

    def train(self, texts: list[bytes], targets: np.ndarray, steps: int = TRAINING_STEPS, batch: int = 128) -> None:
        """Fit to random segments of labelled texts with Adam."""
        draw = np.random.default_rng(11)
        weights = [self.inputs, self.loops, self.outputs, self.bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(texts), batch)
            codes, valid = np.zeros((SEGMENT, batch), np.int64), np.zeros((SEGMENT, batch), np.float32)
            for lane, text in enumerate(chosen):
                first = draw.integers(0, max(1, len(texts[text]) - 8))
                part = np.frombuffer(texts[text][first : first + SEGMENT], np.uint8)
                codes[: len(part), lane], valid[: len(part), lane] = part, 1
            _, slopes = self.gradients(codes, valid, targets[chosen])
            rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
            for weight, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def pool(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean label probabilities of each text, over all its bytes; zeros for an empty text."""
        lengths = np.diff(offsets)
        counts = -(-lengths // SEGMENT)
        owners = np.repeat(np.arange(len(lengths)), counts)
        starts = offsets[owners] + SEGMENT * (np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts))
        sums = np.zeros((len(lengths), len(self.labels)))
        for first in range(0, len(owners), LANES):
            owner, start = owners[first : first + LANES], starts[first : first + LANES]
            places = start + np.arange(SEGMENT)[:, None]
            valid = places < offsets[owner + 1]
            codes = np.where(valid, data[np.minimum(places, len(data) - 1)], 0)
            np.add.at(sums, owner, np.einsum("tlc,tl->lc", self.tag(codes), valid))
        return sums / np.maximum(lengths, 1)[:, None]


def train_tagger(labelled: DataFrame, text: str = "text", label: str = "lang") -> ByteTagger:
    """Train on rows with a text and a label: at most TEXTS_PER_LANGUAGE different texts for each label, chosen by a hash.

    Copies count once, so a label with few texts in many copies is learned too. Of each chosen text, SAMPLE_CHARACTERS characters from a hashed position are used, so the sample's size is
    bounded by the number of labels. Without usable rows the tagger has no labels and rejects every text.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where("length(trim(text)) > 0 AND label IS NOT NULL")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    counts = rows.select("label", "hash").distinct().groupBy("label").count().toArrow().to_pydict()
    labels = sorted(counts["label"])
    if not labels:
        return ByteTagger([])
    # A quarter more than needed is drawn; the exact limit follows on this small rest.
    shares = {name: min(1.0, 1.25 * TEXTS_PER_LANGUAGE / count) for name, count in zip(counts["label"], counts["count"])}
    share = F.element_at(F.create_map(*(F.lit(each) for pair in shares.items() for each in pair)), F.col("label"))
    chance = F.pmod("hash", F.lit(1_000_003)) / 1_000_003.0
    first = F.pmod(F.hash("text"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARACTERS)) + 1
    part = F.substring("text", first, F.lit(SAMPLE_CHARACTERS)).alias("part")
    drawn = rows.where(chance < share).select("label", "hash", part).distinct()
    number = F.row_number().over(Window.partitionBy("label").orderBy("hash", "part"))
    chosen = drawn.withColumn("number", number).where(F.col("number") <= TEXTS_PER_LANGUAGE).select("label", "part")
    sample = chosen.orderBy("label", "part").toArrow().to_pydict()
    tagger = ByteTagger(labels)
    tagger.train([part.encode() for part in sample["part"]], np.array([labels.index(name) for name in sample["label"]]))
    return tagger


def has_letter(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    found, full = np.zeros(len(texts), bool), np.flatnonzero(np.diff(offsets))
    if len(full):
        found[full] = np.logical_or.reduceat(ASCII_LETTER[data], offsets[full])
    for place in full[~found[full]]:
        found[place] = any(map(str.isalpha, texts[int(place)].as_py()))
    return found


def language_column(tagger: ByteTagger, text: str | Column) -> Column:
    """Language and score of a text, struct<lang string, score double>. Null texts and texts without a letter get UNKNOWN and 0.

    The texts of a batch are labelled in ranges of bounded size.
    """

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*tagger.labels, UNKNOWN], object)
        for texts in batches:
            data, offsets = text_bytes(texts)
            best, score = np.full(len(texts), len(tagger.labels)), np.zeros(len(texts))
            for first, last in text_ranges(offsets) if tagger.labels else ():
                part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                known = has_letter(texts[first:last], part, bounds)
                chances = tagger.pool(part, bounds)
                best[first:last][known], score[first:last][known] = chances.argmax(1)[known], np.minimum(chances.max(1), 1)[known]
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], names=["lang", "score"])

    return identify(text)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by their id, that training never sees."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def identify_languages(documents: DataFrame) -> DataFrame:
    """Train on the documents that are not held out, then label every document."""
    tagger = train_tagger(documents.where(~is_held_out()))
    labelled = documents.select("doc_id", is_held_out().alias("held_out"), language_column(tagger, "text").alias("found"))
    return labelled.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(documents: DataFrame, least_score: float = 0.0) -> DataFrame:
    """Remove the documents without a recognisable language; the others stay unchanged."""
    tagger = train_tagger(documents.where(~is_held_out()))
    labelled = documents.select(F.struct("*").alias("row"), language_column(tagger, "text").alias("found"))
    return labelled.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")
