"""The tracking feed: landed text lines parsed into typed frames.

A line is good when it is exactly one JSON object in strict syntax (double
quotes, no byte-order mark, nothing after the object). The bare token ``NaN``
is accepted as a number and becomes a null coordinate downstream. Every other
line is rejected with a reason instead of failing the load.

Parsing runs inside the JVM with one fixed schema. The line is wrapped in
``[...]`` with a known second frame after it and read as a list of frames. Only
a good line gives exactly two, the last being the known one; trailing text, a
closing bracket, a second object or a bare value all fail in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.casts import try_cast
from pyspark.sql import types as T

from touchline.functions.clock import clock_to_seconds
from touchline.schemas import FRAME

JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
# Of the non-finite number tokens the parser knows, only NaN is accepted.
NON_FINITE_TOKEN = r"[:,\[]\s*[-+]?(Infinity|INF)\s*[,\]}]"
QUOTED_TEXT = r'"(?:[^"\\]|\\.)*+"'
LAST_FRAME = -7046029254386353131
MATCH_ID_FROM_FILE = r"(\d+)_tracking[^/]*$"
BYTE_ORDER_MARK = "\ufeff"


def match_id_from_file(path: Column) -> Column:
    """The integer before ``_tracking`` in a feed file name; null when absent."""
    return try_cast(F.regexp_extract(path, MATCH_ID_FROM_FILE, 1), "long")


def parse_frames(line: Column) -> Column:
    """The line read as a list of frames; a good line gives its own and the known last one."""
    return F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"frame":{LAST_FRAME}}}]')), T.ArrayType(FRAME), JSON_OPTIONS)


def single_frame(line: Column, frames: Column) -> Column:
    """The frame of a good line, else null. ``frames`` is ``parse_frames(line)``, computed once."""
    single = F.coalesce((F.size(frames) == 2) & (F.get(frames, 1)["frame"] == LAST_FRAME), F.lit(False))
    # A substring test first keeps the pattern off almost every line.
    unquoted = F.regexp_replace(line, QUOTED_TEXT, '""')
    non_finite = (line.contains("Infinity") | line.contains("INF")) & unquoted.rlike(NON_FINITE_TOKEN)
    return F.when(single & ~line.startswith(BYTE_ORDER_MARK) & ~non_finite, F.get(frames, 0))


def reject_reason(line: Column, frame: Column) -> Column:
    return F.when(line.rlike(r"^\s*$"), F.lit("blank")).when(frame.isNull(), F.lit("malformed"))


def _keep(value: Column) -> Column:
    """Zero or one rows: ``value`` when it is not null.

    Used with ``inline`` in place of a filter: a filter on the parse result
    would be pushed below a preceding repartition, back into the scan task.
    """
    return F.filter(F.array(value), lambda v: v.isNotNull())


def _parsed(feed: DataFrame) -> DataFrame:
    # The parse is its own projection, so the parser runs once per line.
    return feed.select(
        "source_file",
        "line_no",
        "received_at",
        "line",
        parse_frames(F.col("line")).alias("_frames"),
    ).select(
        "source_file",
        "line_no",
        "received_at",
        "line",
        single_frame(F.col("line"), F.col("_frames")).alias("f"),
    )


def good_frames(feed: DataFrame) -> DataFrame:
    """Parsed good lines with their object lists, copies still present.

    Jobs that only take distinct values or maxima need no deduplication, and
    the others deduplicate narrow columns.
    """
    frames = _parsed(feed).select("source_file", "line_no", "received_at", F.inline(_keep(F.col("f"))))
    return frames.select(
        "source_file",
        "line_no",
        "received_at",
        match_id_from_file(F.col("source_file")).alias("match_id"),
        "frame",
        "period",
        F.col("timestamp").alias("clock"),
        clock_to_seconds(F.col("timestamp")).alias("clock_seconds"),
        F.col("possession.group").alias("possession_group"),
        F.col("possession.trackable_object").alias("possession_object"),
        F.coalesce(F.size("data"), F.lit(0)).alias("n_objects"),
        "data",
    )


def bad_lines(feed: DataFrame) -> DataFrame:
    """Landed rows whose line is not one strict JSON object, with reason ``blank`` or ``malformed``."""
    parsed = _parsed(feed)
    bad = F.struct(
        "source_file", "line_no", "received_at", "line", reject_reason(F.col("line"), F.col("f")).alias("reason")
    )
    return parsed.select(F.inline(_keep(F.when(F.col("f").isNull(), bad))))


FRAME_COLUMNS = [
    "match_id",
    "line_no",
    "frame",
    "period",
    "clock",
    "clock_seconds",
    "possession_group",
    "possession_object",
    "n_objects",
]


def parse_feed_lines(frames: DataFrame) -> DataFrame:
    """One typed frame row per distinct good line (``source_file``, ``line_no``).

    ``frames`` is the output of ``good_frames``.
    """
    return (
        frames
        .select("source_file", *FRAME_COLUMNS)
        .dropDuplicates(["source_file", "line_no"])
        .select(*FRAME_COLUMNS)
    )


def reject_feed_lines(feed: DataFrame) -> DataFrame:
    """One row per distinct bad line, as landed, with reason ``blank`` or ``malformed``."""
    return bad_lines(feed).dropDuplicates(["source_file", "line_no"])


def rejects_per_file(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("source_file").agg(F.count(F.lit(1)).alias("rejected_lines"))


def distinct_good_frames(frames: DataFrame) -> DataFrame:
    """Good frames with their object lists, one per distinct (source_file, line_no)."""
    return frames.dropDuplicates(["source_file", "line_no"])


def not_nan(value: Column) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def tracking_observations(frames: DataFrame) -> DataFrame:
    """One row per tracked object in each distinct good frame.

    A frame with an empty or missing list gives one row with null object and
    position. Repeats of an object within a frame are kept, and NaN
    coordinates become null.
    """
    return _explode_tracks(distinct_good_frames(frames), outer=True).select(
        "match_id",
        "line_no",
        "frame",
        "period",
        "clock_seconds",
        "trackable_object",
        "x",
        "y",
        "z",
        "possession_group",
        "possession_object",
    )


def _explode_tracks(frames: DataFrame, outer: bool) -> DataFrame:
    explode = F.explode_outer if outer else F.explode
    return frames.select("*", explode("data").alias("t")).select(
        *[c for c in frames.columns if c != "data"],
        F.col("t.trackable_object").alias("trackable_object"),
        not_nan(F.col("t.x")).alias("x"),
        not_nan(F.col("t.y")).alias("y"),
        not_nan(F.col("t.z")).alias("z"),
    )


def frame_observations(frames: DataFrame) -> DataFrame:
    """One flat, all-numeric row per tracked object of every good line (copies included).

    A frame with no objects gives one row with a null object. The frame's
    match, period, clock and possession holder stand beside each object, so
    positions, possession holders and match end times can all be taken from
    this one table; jobs that keep distinct values or maxima need no line
    deduplication.
    """
    narrow = frames.select("match_id", "period", "clock_seconds", "possession_object", "data")
    return _explode_tracks(narrow, outer=True)


def positions_of(observations: DataFrame, *beside: str) -> DataFrame:
    """Identified objects' positions: (match_id, trackable_object, period, timestamp, x, y, z) and the columns ``beside``."""
    return observations.where(F.col("trackable_object").isNotNull()).select(
        "match_id", "trackable_object", "period", F.col("clock_seconds").alias("timestamp"), "x", "y", "z", *beside
    )


def identified_positions(frames: DataFrame, *beside: str) -> DataFrame:
    """Tracked objects with an id, from every good line, copies included, with the frame's columns ``beside``.

    Used for the spatial fact, which keeps distinct positions only, so line
    copies need no separate deduplication (and no shuffle of the raw text).
    """
    narrow = frames.select("match_id", "period", "clock_seconds", "data", *beside)
    return positions_of(_explode_tracks(narrow, outer=False), *beside)


def match_end_time(frames: DataFrame) -> DataFrame:
    """Largest clock per match over all good lines, empty frames and every period included."""
    return (
        frames
        .groupBy("match_id")
        .agg(F.max("clock_seconds").alias("end_seconds"))
    )
