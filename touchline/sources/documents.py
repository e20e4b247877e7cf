"""Match metadata documents.

A match may be delivered more than once (an identical copy, or a later
correction). Builders use the first delivery of each match: the document
with the earliest ``received_at``, ties broken by ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.clock import CLOCK_PATTERN, clock_to_minutes, clock_to_seconds
from touchline.schemas import DOCUMENT_CONTENT_COLUMNS, MATCH_DOCUMENT

LAST_DOCUMENT = -7046029254386353131
DOCUMENT_COLUMNS = ["source_file", "received_at", *DOCUMENT_CONTENT_COLUMNS]

# SQL form of ``first_match_documents``: a WITH-clause entry over ``match_documents``.
FIRST_MATCH_DOCUMENTS_SQL = """
first_match_documents AS (
    SELECT * EXCLUDE (delivery_rank) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, source_file) AS delivery_rank
        FROM match_documents
    ) WHERE delivery_rank = 1
)"""


def read_metadata_files(spark: SparkSession, folder: str, pattern: str = "*_metadata.json") -> tuple[DataFrame, DataFrame]:
    """Read metadata documents from files under ``folder``, one JSON object each: (documents, rejects).

    A file counts only if it is exactly one strict JSON object. Every other file is rejected whole, with its path and
    the reason ``blank`` or ``malformed``; Spark does not list files of zero bytes. ``source_file`` is the file path and ``received_at`` its modification time.

    As with feed lines, the text is read as a list with a known second document after it. A cut-off text, a second
    object or a bare value then gives another list or none.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)
    files = files.select(F.col("path").alias("source_file"), F.col("modificationTime").alias("received_at"), F.col("content").cast("string").alias("value"))
    listed = F.concat(F.lit("["), F.col("value"), F.lit(f',{{"id":{LAST_DOCUMENT}}}]'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = files.withColumn("found", F.from_json(listed, T.ArrayType(MATCH_DOCUMENT), options))
    whole = F.coalesce((F.size("found") == 2) & (F.get("found", 1)["id"] == LAST_DOCUMENT), F.lit(False))
    parsed = parsed.withColumn("d", F.when(whole, F.get("found", 0)))
    reason = F.when(F.col("value").rlike(r"^\s*$"), "blank").otherwise("malformed").alias("reason")
    rejects = parsed.where(F.col("d").isNull()).select("source_file", "received_at", reason)
    return parsed.where(F.col("d").isNotNull()).select("source_file", "received_at", "d.*"), rejects


def metadata_overview(match_documents: DataFrame) -> DataFrame:
    """One flat row per document: names, team ids, score and the number of roster entries."""
    return match_documents.select(
        F.col("id").alias("match_id"),
        "date_time",
        F.col("stadium.name").alias("stadium"),
        F.col("competition_edition.name").alias("competition"),
        F.col("competition_round.name").alias("round"),
        F.col("home_team.id").alias("home_team_id"),
        F.col("away_team.id").alias("away_team_id"),
        "home_team_score",
        "away_team_score",
        F.coalesce(F.size("players"), F.lit(0)).alias("players"),
    )


def latest_match_documents(documents: DataFrame) -> DataFrame:
    """The last delivery of each match id: latest ``received_at``, then highest ``source_file``."""
    whole = F.struct(*[F.col(c) for c in DOCUMENT_COLUMNS])
    return documents.groupBy("id").agg(F.max_by(whole, F.struct("received_at", "source_file")).alias("d")).select("d.*")


def first_match_documents(documents: DataFrame) -> DataFrame:
    """The first delivery of each match id: earliest ``received_at``, then ``source_file``."""
    whole = F.struct(*[F.col(c) for c in DOCUMENT_COLUMNS])
    order = F.struct("received_at", "source_file")
    return documents.groupBy("id").agg(F.min_by(whole, order).alias("d")).select("d.*")


ENTRY_COLUMNS = [
    "id",
    "trackable_object",
    "team_id",
    "first_name",
    "last_name",
    "short_name",
    "birthday",
    "gender",
    "player_role",
    "start_time",
    "end_time",
    "goal",
    "yellow_card",
    "red_card",
    "injured",
    "own_goal",
]


def roster_entries(first_documents: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per roster entry, tagged with its match id.

    With ``distinct`` an entry listed twice, identical in every field, counts
    once. The roster list of one document is small, so this needs no shuffle.
    """
    players = F.array_distinct("players") if distinct else F.col("players")
    return first_documents.select(F.col("id").alias("match_id"), F.explode(players).alias("p")).select(
        "match_id", *[F.col(f"p.{c}").alias(c) for c in ENTRY_COLUMNS]
    )


def player_info(first_documents: DataFrame, match_end: DataFrame) -> DataFrame:
    """The per-match roster with role, on and off clocks in seconds, and seconds played.

    Seconds played: 0 without a start; the end minus the start when both are
    known; otherwise the match's last clock minus the start (null when the
    match has no feed). Negative values are kept.
    """
    entries = roster_entries(first_documents)
    return (
        entries.join(match_end.select("match_id", F.col("end_seconds").alias("end_seconds_of_match")), "match_id", "left")
        .select(
            "match_id",
            F.col("id").alias("player_id"),
            "team_id",
            "trackable_object",
            F.col("player_role.name").alias("player_role"),
            clock_to_seconds(F.col("start_time")).alias("start_seconds"),
            clock_to_seconds(F.col("end_time")).alias("end_seconds"),
            "end_seconds_of_match",
            "goal",
            "yellow_card",
            "red_card",
            "injured",
            "own_goal",
        )
        .withColumn(
            "seconds_played",
            F.when(F.col("start_seconds").isNull(), F.lit(0.0))
            .when(F.col("end_seconds").isNotNull(), F.col("end_seconds") - F.col("start_seconds"))
            .otherwise(F.col("end_seconds_of_match") - F.col("start_seconds")),
        )
        .drop("end_seconds_of_match")
    )


PLAYER_INFO_COLUMNS = [
    "match_id",
    "player_id",
    "team_id",
    "trackable_object",
    "player_role",
    "start_seconds",
    "end_seconds",
    "seconds_played",
]


def clock_minutes(first_documents: DataFrame) -> DataFrame:
    """Each distinct roster entry's on and off clocks in whole minutes, half to even."""
    return roster_entries(first_documents).select(
        "match_id",
        F.col("id").alias("player_id"),
        clock_to_minutes(F.col("start_time")).alias("start_minute"),
        clock_to_minutes(F.col("end_time")).alias("end_minute"),
    )


def roster_objects(first_documents: DataFrame) -> DataFrame:
    """Distinct (match_id, trackable_object, player_id, team_id) of the rosters."""
    return (
        roster_entries(first_documents)
        .where(F.col("trackable_object").isNotNull())
        .select("match_id", "trackable_object", F.col("id").alias("player_id"), "team_id")
        .distinct()
    )


# ``clock_minutes`` in SQL, over ``match_documents``.
CLOCK_MINUTES_SQL = f"""
WITH {FIRST_MATCH_DOCUMENTS_SQL},
entries AS (SELECT DISTINCT id AS match_id, UNNEST(players) AS p FROM first_match_documents)
SELECT match_id, p.id AS player_id,
       CASE WHEN regexp_matches(p.start_time, '{CLOCK_PATTERN}') THEN CAST(round_even(
           CAST(regexp_extract(p.start_time, '{CLOCK_PATTERN}', 1) AS DOUBLE) * 60
           + CAST(regexp_extract(p.start_time, '{CLOCK_PATTERN}', 2) AS DOUBLE)
           + CAST(regexp_extract(p.start_time, '{CLOCK_PATTERN}', 3) AS DOUBLE) / 60, 0) AS BIGINT) END AS start_minute,
       CASE WHEN regexp_matches(p.end_time, '{CLOCK_PATTERN}') THEN CAST(round_even(
           CAST(regexp_extract(p.end_time, '{CLOCK_PATTERN}', 1) AS DOUBLE) * 60
           + CAST(regexp_extract(p.end_time, '{CLOCK_PATTERN}', 2) AS DOUBLE)
           + CAST(regexp_extract(p.end_time, '{CLOCK_PATTERN}', 3) AS DOUBLE) / 60, 0) AS BIGINT) END AS end_minute
FROM entries
"""
