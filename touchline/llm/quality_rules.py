"""Quality rules: a decision list on text statistics, learned from labelled documents.

Every statistic is a built-in column expression on the whole text. Rules are conjunctions of thresholds such as
`symbols per word > 0.2 and words > 20`. Sequential covering grows one rule at a time on two thirds of the
labelled rows, prunes it on the others, and goes on with the rows that no rule covers yet. The finished list is one
ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

SPACES = " \\t\\n\\u000B\\f\\r"
WORD_GAP = "[ \\t-\\r]+"
WINDOW = 5
LABELLED_ROWS = 20_000
LEAST_PRECISION = 0.9
# Limits that conditions may use, for each statistic.
LIMITS = {
    "words": [10, 20, 50, 100, 1000, 5000],
    "mean_word_length": [3.0, 3.5, 4.0, 6.0, 6.5, 7.0, 8.0],
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.5, 1.0],
    "repeated_line_share": [0.05, 0.1, 0.2, 0.3, 0.5],
    "repeated_word_share": [0.05, 0.1, 0.2, 0.3, 0.5, 0.8],
}


@dataclass(frozen=True)
class Condition:
    """`above`: the statistic exceeds the limit; otherwise it does not."""

    statistic: str
    level: int
    above: bool

    def holds(self, levels: dict[str, int]) -> bool:
        return (levels[self.statistic] > self.level) == self.above

    def column(self, statistics: dict[str, Column]) -> Column:
        value, limit = statistics[self.statistic], F.lit(LIMITS[self.statistic][self.level])
        return value > limit if self.above else value <= limit


Rule = tuple[Condition, ...]
Cell = tuple[dict[str, int], int, int]


def count_text(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace `text` by its counts; a null text has no words.

    n_words and word_chars: words and their characters. n_symbols: characters of `#*$%&|<>`. n_lines: lines with a
    word. n_dup_lines: those equal to an earlier one. n_repeat_words: words inside 5-word windows found repeatedly.
    """
    text_column = F.coalesce(F.col(text), F.lit(""))
    others = [name for name in documents.columns if name != text]
    spaces = F.expr(f"'{SPACES}'")
    lines = F.filter(F.split(text_column, "\n"), lambda line: F.length(F.btrim(line, spaces)) > 0)
    hashed = documents.select(
        *others,
        (F.length(text_column) - F.length(F.regexp_replace(text_column, "[^ \t-\r]+", ""))).cast("long").alias("word_chars"),
        (F.length(text_column) - F.length(F.translate(text_column, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
        F.transform(F.filter(F.split(text_column, WORD_GAP), lambda word: word != ""), lambda word: F.xxhash64(word)).alias("_words"),
    )
    size = F.size("_words")
    starts = F.when(size >= WINDOW, F.sequence(F.lit(0), size - WINDOW)).otherwise(F.array().cast("array<int>"))
    window = lambda place: F.xxhash64(*(F.get("_words", place + step) for step in range(WINDOW)))
    sorted_windows = F.sort_array(F.transform(starts, lambda place: F.struct(window(place).alias("hash"), place.alias("place"))))
    counts = [*others, "word_chars", "n_symbols"]
    windows = hashed.select(
        *counts,
        size.cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        sorted_windows.alias("_windows"),
    )
    same = lambda window, place: F.coalesce(F.get("_windows", place)["hash"] == window["hash"], F.lit(False))
    repeated = F.filter("_windows", lambda window, place: same(window, place - 1) | same(window, place + 1))
    places = F.sort_array(F.transform(repeated, lambda window: window["place"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda done, place: F.struct(
            place.alias("last"), (done["words"] + F.least(F.lit(WINDOW), place - done["last"])).alias("words")
        ),
        lambda done: done["words"],
    )
    return windows.select(*counts, "n_words", "n_lines", "n_dup_lines", covered.cast("long").alias("n_repeat_words"))


def statistics() -> dict[str, Column]:
    """The statistics that rules look at, from the counts."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "words": F.col("n_words"),
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.lit(1), F.col("n_lines")),
        "repeated_word_share": F.col("n_repeat_words") / words,
    }


def _gain(bad: int, good: int) -> float:
    """Precision with a small prior for good, so that tiny rules do not win."""
    return bad / (bad + good + 2)


def _count(rule: Rule, cells: list[Cell]) -> tuple[int, int]:
    chosen = [cell for cell in cells if all(condition.holds(cell[0]) for condition in rule)]
    return sum(cell[1] for cell in chosen), sum(cell[2] for cell in chosen)


def learn_rules(growing: list[Cell], pruning: list[Cell], least_precision: float = LEAST_PRECISION) -> list[Rule]:
    """Sequential covering over cells (levels, bad rows, good rows). Rules describe bad texts, best first."""
    choices = [Condition(name, level, above) for name, limits in LIMITS.items() for level in range(len(limits)) for above in (True, False)]
    rules: list[Rule] = []
    while True:
        rule: Rule = ()
        inside = growing
        while sum(cell[2] for cell in inside):
            best = max(choices, key=lambda choice: (_gain(*_count((choice,), inside)), _count((choice,), inside)[0]))
            if _gain(*_count((best,), inside)) <= _gain(*_count((), inside)):
                break
            rule += (best,)
            inside = [cell for cell in inside if best.holds(cell[0])]
        shorter = [rule[:size] for size in range(1, len(rule) + 1)]
        rule = max(shorter, key=lambda part: (_gain(*_count(part, pruning)), -len(part)), default=())
        bad, good = _count(rule, growing + pruning)
        if not rule or bad < 3 or bad < least_precision * (bad + good):
            return rules
        rules.append(rule)
        growing, pruning = ([cell for cell in cells if not all(c.holds(cell[0]) for c in rule)] for cells in (growing, pruning))


def learn_quality_rules(documents: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> list[Rule]:
    """Learn from at most `most` labelled documents, chosen by a hash of their id. No labels: no rules.

    Spark counts the labelled rows in cells of equal levels; only these counts, whose number the limits bound,
    reach the driver.
    """
    labelled = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality"))
    sample = F.broadcast(labelled.orderBy(F.xxhash64("_id"), "_id").limit(most))
    texts = documents.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("_id")).select("_id", "_quality", "text")
    levels = {
        name: reduce(lambda total, limit: total + (value > limit).cast("int"), LIMITS[name], F.lit(0))
        for name, value in statistics().items()
    }
    part = (F.pmod(F.xxhash64("_id", F.lit("part")), F.lit(3)) == 0).alias("_part")
    cells = count_text(texts).groupBy(*(level.alias(name) for name, level in levels.items()), part)
    rows = cells.agg(F.sum(F.expr("int(_quality = 0)")).alias("_bad"), F.sum(F.expr("int(_quality != 0)")).alias("_good"))
    counted = [(row["_part"], ({name: row[name] for name in levels}, row["_bad"], row["_good"])) for row in rows.collect()]
    return learn_rules([cell for pruned, cell in counted if not pruned], [cell for pruned, cell in counted if pruned])


def rejected_by(rules: list[Rule]) -> Column:
    """Number of the first rule that a text meets, from 1, or 0 if it meets none."""
    if not rules:
        return F.lit(0)
    levels = statistics()
    met = [reduce(Column.__and__, (condition.column(levels) for condition in rule)) for rule in rules]
    first, *others = [(condition, F.lit(number)) for number, condition in enumerate(met, 1)]
    return reduce(lambda chain, choice: chain.when(*choice), others, F.when(*first)).otherwise(F.lit(0))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its counts, whether it fails the fixed limits, and whether it is kept.

    A text fails the fixed limits with fewer than 10 words, or with more than a fifth of its words in repeated
    windows. Of the others, those that meet a learned rule are not kept; `rule` is that rule's number.
    """
    rule = rejected_by(learn_quality_rules(documents, labels))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = count_text(documents.select("doc_id", "text")).withColumns({"base_failed": failed, "rule": rule})
    kept = (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, kept, "rule")
