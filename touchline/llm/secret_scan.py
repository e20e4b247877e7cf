"""Secret scans: sure secrets by their form, weak candidates only where their complementary parts occur together.

Sure are assignments to names such as `password`, access keys and long hexadecimal runs. A lone random-looking
token is weak evidence. It is reported only if an access identifier or an endpoint lies within SCOPE characters of
it in the same document. The parts are linked with an interval join on document and scope-sized bins, so no document
compares all its candidates with each other.

Positions are in characters (code points), the end exclusive. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from touchline.llm.storage import stored

SCOPE = 200
LEAST_ASSIGNED = 6
# In the order in which spans that start at the same place are listed. Linked secrets are the weak ones.
KINDS = ["assign", "access", "hex", "linked"]
PATTERNS = [
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    "AKIA[A-Z0-9]{16,}",
    "[0-9a-f]{24,}",
]
# A run of 20 or more letters and digits that has a capital, a small letter and a digit.
WEAK_SECRET = (
    r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*+[A-Z0-9])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])"
    r"[A-Za-z0-9+/_-]{20,}={0,2}"
)
# What such a run needs nearby: the name or form of an account identifier, or the address of a service.
COMPLEMENT = (
    r"\b(?:AKIA|ASIA|AROA)[A-Z0-9]{8,}|\b(?i:client|account|user|access)[_-]?(?i:id|name|key)\b"
    r"|\b[a-z][a-z0-9+.-]*://[A-Za-z0-9.-]+|\b(?i:endpoint|host|server)[\"']?\x20*[:=]"
)
SPANS = "array<struct<start:int,kind:int,end:int>>"


def pattern_spans(text: str, pattern: str, kind: int, least: int = 0) -> Column:
    """All matches of a pattern in order, placed by the lengths of the matches and of the text between them.

    With `least`, matches whose first group is shorter are dropped after matching.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if least else matches
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gap"),
        F.transform(matches, lambda match: F.length(match)).alias("size"),
        F.transform(groups, lambda group: F.length(group)).alias("group"),
    )
    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("end"), none.alias("spans"))

    def step(done: Column, part: Column) -> Column:
        first = done["end"] + part["gap"]
        last = first + F.coalesce(part["size"], F.lit(0))
        span = F.struct(first.alias("start"), F.lit(kind).alias("kind"), last.alias("end"))
        wanted = F.coalesce(part["group"], F.lit(-1)) >= least
        return F.struct(last.alias("end"), F.when(wanted, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(F.col(text).rlike(pattern), F.aggregate(parts, start, step, lambda done: done["spans"])).otherwise(none)


def describe(spans: Column) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per document: `key` (a hash of id and text), doc_id, the sure spans `base` and all `spans`, both by start.

    The scan of the texts is stored once in the shared work folder; only narrow rows are joined.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    base = F.concat(*(pattern_spans("text", each, kind, 0 if kind else LEAST_ASSIGNED) for kind, each in enumerate(PATTERNS)))
    weak = pattern_spans("text", WEAK_SECRET, len(PATTERNS))
    near = F.when(F.size("weak") > 0, pattern_spans("text", COMPLEMENT, 0)).otherwise(F.array().cast(SPANS))
    scanned = texts.select("key", "doc_id", "text", F.sort_array(base).alias("base"), weak.alias("weak"))
    found = stored(scanned.select("key", "doc_id", "base", "weak", near.alias("near")), "secret-scan")
    linked = link_parts(found).groupBy("key").agg(F.sort_array(F.collect_set("weak")).alias("linked"))
    spans = F.sort_array(F.concat("base", F.coalesce("linked", F.array().cast(SPANS)))).alias("spans")
    return found.join(linked, "key", "left").select("key", "doc_id", "base", spans)


def link_parts(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak secrets with a complement other than themselves at most `scope` characters away."""
    weak = found.select("key", F.explode("weak").alias("weak"))
    near = found.select("key", F.explode("near").alias("near"))
    bins = F.sequence(F.expr(f"weak.start div {scope} - 2"), F.expr(f"weak.end div {scope} + 1"))
    binned = weak.select("key", "weak", F.explode(bins).alias("bin"))
    placed = near.select("key", "near", F.expr(f"near.start div {scope}").cast("long").alias("bin"))
    apart = "near.start < weak.end + {0} AND near.end > weak.start - {0} AND (near.start >= weak.end OR near.end <= weak.start)"
    return binned.join(placed, ["key", "bin"]).where(apart.format(scope)).select("key", "weak")


def report_secrets(documents: DataFrame) -> DataFrame:
    """Per document: the number of sure secrets of each kind, a digest of their places, and all places found."""
    found = find_secrets(documents)
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in range(len(PATTERNS))]
    counts = [(F.size("base") - others).cast("long").alias(f"n_{name}") for name, others in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(describe(F.col("base")), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans"))


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the texts by a mark; documents without one stay unchanged, and no row is removed."""
    found = find_secrets(documents).where(F.size("spans") > 0).groupBy("key").agg(F.first("spans").alias("spans"))
    found = stored(found, "secret-scan")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("key"))
    text = F.col("row.text")
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        more = F.when(span["start"] >= done["end"], F.concat(done["text"], between, F.lit(mark))).otherwise(done["text"])
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), more.alias("text"))

    ending = lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text)))
    clean = F.when(F.col("spans").isNull(), text).otherwise(F.aggregate("spans", start, step, ending))
    joined = rows.join(found, "key", "left").select("row", clean.alias("clean"))
    return joined.select(*(F.col("clean").alias(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns))
