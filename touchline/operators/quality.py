"""Data-quality reports on the feed and the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import is_valid_clock
from touchline.operators.ordered import lag_across_blocks, running_across_blocks
from touchline.schemas import DOCUMENT_CONTENT_COLUMNS
from touchline.sources.documents import roster_entries
from touchline.sources.feed import match_id_from_file

# Rows landed twice and lines re-sent under a new line number, per feed file, in SQL.
DUPLICATE_FEED_LINES_SQL = r"""
WITH per_file AS (
    SELECT source_file, count(*) AS landed_rows, count(DISTINCT line_no) AS lines FROM feed_lines GROUP BY source_file
),
distinct_lines AS (SELECT DISTINCT source_file, line_no, line FROM feed_lines WHERE length(line) > 0),
repeats AS (
    SELECT source_file, sum(copies - 1) AS resent FROM (
        SELECT source_file, line, count(*) AS copies FROM distinct_lines GROUP BY source_file, line
    ) GROUP BY source_file
)
SELECT p.source_file,
       TRY_CAST(regexp_extract(p.source_file, '(\d+)_tracking[^/]*$', 1) AS BIGINT) AS match_id,
       p.landed_rows,
       p.landed_rows - p.lines AS landed_twice,
       CAST(coalesce(r.resent, 0) AS BIGINT) AS resent
FROM per_file p LEFT JOIN repeats r USING (source_file)
"""

# Line-number scans run in blocks of this many lines per file.
LINE_BLOCK = 1 << 16
# Gap scans run in blocks of this many clock seconds per match and period.
GAP_BLOCK_SECONDS = 300


def late_feed_lines(frames: DataFrame, block_lines: int = LINE_BLOCK) -> DataFrame:
    """Lines whose frame is below the greatest frame of an earlier line of the same file.

    ``frames`` holds distinct good lines with ``source_file``. The running
    maximum is taken in blocks of line numbers, so one large file is spread
    over many tasks.
    """
    lines = frames.where(F.col("frame").isNotNull()).withColumn(
        "_block", F.floor(F.col("line_no") / block_lines).cast("long")
    )
    with_max = running_across_blocks(
        lines, ["source_file"], ["line_no"], "_block", "frame", "max", "_earlier_max", inclusive=False
    )
    return with_max.where(F.col("frame") < F.col("_earlier_max")).select(
        "match_id",
        "line_no",
        "frame",
        "received_at",
        (F.col("_earlier_max") - F.col("frame")).alias("lag_frames"),
    )


def frame_gaps(frames: DataFrame, gap_seconds: float = 5.0, block_seconds: int = GAP_BLOCK_SECONDS) -> DataFrame:
    """Stretches of a match period longer than ``gap_seconds`` between consecutive frame clocks."""
    clocks = (
        frames.where(F.col("period").isNotNull() & F.col("clock_seconds").isNotNull())
        .select("match_id", "period", "clock_seconds")
        .distinct()
        .withColumn("_block", F.floor(F.col("clock_seconds") / block_seconds).cast("long"))
    )
    with_prev = lag_across_blocks(clocks, ["match_id", "period"], ["clock_seconds"], "_block", ["clock_seconds"])
    gap = F.col("clock_seconds") - F.col("prev_clock_seconds")
    return with_prev.where(F.col("has_prev") & (gap > gap_seconds)).select(
        "match_id",
        "period",
        F.col("prev_clock_seconds").alias("gap_start"),
        F.col("clock_seconds").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def duplicate_feed_lines(feed: DataFrame) -> DataFrame:
    """Per feed file: landed rows, rows landed twice, and lines re-sent under a new line number.

    Lines are compared through their SHA-256 digest and length, so the raw
    text is never shuffled.
    """
    per_file = feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_distinct("line_no").alias("_lines")
    )
    digests = (
        feed.where(F.length("line") > 0)
        .select("source_file", "line_no", F.length("line").alias("_len"), F.sha2("line", 256).alias("_digest"))
        .distinct()
    )
    resent = (
        digests.groupBy("source_file", "_len", "_digest")
        .agg((F.count(F.lit(1)) - 1).alias("_repeats"))
        .groupBy("source_file")
        .agg(F.sum("_repeats").alias("resent"))
    )
    return per_file.join(resent, "source_file", "left").select(
        "source_file",
        match_id_from_file(F.col("source_file")).alias("match_id"),
        "landed_rows",
        (F.col("landed_rows") - F.col("_lines")).alias("landed_twice"),
        F.coalesce(F.col("resent"), F.lit(0)).cast("long").alias("resent"),
    )


def roster_issues(first_documents: DataFrame) -> DataFrame:
    """Malformed clocks, ends without starts, missing objects and repeated roster entries."""
    entries = roster_entries(first_documents, distinct=False)
    entry = F.struct(*[F.col(c) for c in entries.columns if c != "match_id"])
    counted = entries.groupBy("match_id", entry.alias("e")).agg(F.count(F.lit(1)).alias("_n"))
    start, end = F.col("e.start_time"), F.col("e.end_time")
    issues = F.array(
        F.when(start.isNotNull() & ~is_valid_clock(start), F.lit("bad_start_time")),
        F.when(end.isNotNull() & ~is_valid_clock(end), F.lit("bad_end_time")),
        F.when(end.isNotNull() & start.isNull(), F.lit("end_without_start")),
        F.when(F.col("e.trackable_object").isNull(), F.lit("null_trackable_object")),
        F.when(F.col("_n") > 1, F.lit("repeated_entry")),
    )
    return (
        counted.select("match_id", F.col("e.id").alias("player_id"), F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue"))
        .distinct()
    )


def metadata_corrections(documents: DataFrame) -> DataFrame:
    """Matches delivered more than once with different content, and the top-level fields that changed."""
    content = [c for c in DOCUMENT_CONTENT_COLUMNS if c != "id"]
    variants = [F.count_distinct(F.struct(F.col(c))).alias(c) for c in content]
    per_match = documents.groupBy("id").agg(
        F.count_distinct(F.struct(*[F.col(c) for c in content])).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        *variants,
    )
    changed = F.filter(
        F.array(*[F.when(F.col(c) > 1, F.lit(c)) for c in content]), lambda name: name.isNotNull()
    )
    return per_match.where(F.col("deliveries") >= 2).select(
        F.col("id").alias("match_id"),
        "deliveries",
        "first_received",
        "last_received",
        F.array_sort(changed).alias("changed"),
    )
