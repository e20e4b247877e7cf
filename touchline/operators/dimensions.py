"""The team, player and match dimensions.

Dimension ids come from the documents. Across many matches a team or
player appears many times; the dimension keeps one valid row per id, taken
whole from the candidate with the lowest match id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import DATE_PATTERN, KICKOFF_PATTERN, calendar_date, full_name, kickoff_local
from touchline.operators.constraints import Rules
from touchline.schemas import STORED
from touchline.sources.documents import FIRST_MATCH_DOCUMENTS_SQL, roster_entries

TEAM_RULES = Rules.of("team_dim")
PLAYER_RULES = Rules.of("player_dim", dates=["birthday"])
MATCH_RULES = Rules.of("match_dim")

TEAM_COLUMNS = ["id", "name", "short_name", "acronym"]
PLAYER_COLUMNS = ["id", "first_name", "last_name", "short_name", "birthday", "gender", "trackable_object"]
MATCH_COLUMNS = [f.name for f in STORED["match_dim"].fields]


# The team dimension in SQL, over ``match_documents``.
TEAM_DIM_SQL = f"""
WITH {FIRST_MATCH_DOCUMENTS_SQL},
candidates AS (
    SELECT id AS match_id, home_team AS t FROM first_match_documents
    UNION ALL
    SELECT id AS match_id, away_team AS t FROM first_match_documents
),
valid AS (
    SELECT match_id, t.id AS id, t.name AS name, t.short_name AS short_name, t.acronym AS acronym
    FROM candidates
    WHERE t.id IS NOT NULL AND t.name IS NOT NULL AND t.short_name IS NOT NULL
      AND length(t.name) <= 255 AND length(t.short_name) <= 255
      AND (t.acronym IS NULL OR length(t.acronym) <= 10)
)
SELECT id, name, short_name, acronym FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY match_id) AS pick FROM valid
) WHERE pick = 1
"""

# Teams to append: the team dimension's rows whose id is not stored yet, in SQL.
NEW_TEAMS_SQL = f"""
SELECT * FROM ({TEAM_DIM_SQL}) AS team_dim
WHERE id NOT IN (SELECT id FROM warehouse_teams)
"""


# The match dimension in SQL, over ``match_documents``.
MATCH_DIM_SQL = f"""
WITH {FIRST_MATCH_DOCUMENTS_SQL},
kickoffs AS (
    SELECT *, regexp_extract(date_time, '{KICKOFF_PATTERN}', 1) || ' ' || regexp_extract(date_time, '{KICKOFF_PATTERN}', 2) AS kickoff_text
    FROM first_match_documents
),
candidates AS (
    SELECT id, stadium.name AS stadium, competition_edition.name AS competition, competition_round.name AS round,
           CASE WHEN regexp_matches(date_time, '{KICKOFF_PATTERN}') THEN TRY_CAST(kickoff_text AS TIMESTAMP) END AS date_played,
           home_team.name AS home_team, away_team.name AS away_team,
           concat_ws(' ', home_team_coach.first_name, home_team_coach.last_name) AS home_team_coach,
           concat_ws(' ', away_team_coach.first_name, away_team_coach.last_name) AS away_team_coach,
           home_team_score, away_team_score
    FROM kickoffs
)
SELECT * FROM candidates
WHERE id IS NOT NULL AND stadium IS NOT NULL AND competition IS NOT NULL AND round IS NOT NULL
  AND date_played IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
  AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL
  AND length(stadium) <= 255 AND length(competition) <= 255 AND length(round) <= 255
  AND length(home_team) <= 255 AND length(away_team) <= 255
  AND length(home_team_coach) <= 255 AND length(away_team_coach) <= 255
"""

# The player dimension in SQL, over ``match_documents``.
PLAYER_DIM_SQL = f"""
WITH {FIRST_MATCH_DOCUMENTS_SQL},
candidates AS (
    SELECT match_id, p.id AS id, p.first_name AS first_name, p.last_name AS last_name, p.short_name AS short_name,
           p.birthday AS birthday, p.gender AS gender, p.trackable_object AS trackable_object
    FROM (SELECT id AS match_id, UNNEST(players) AS p FROM first_match_documents)
),
valid AS (
    SELECT * FROM candidates
    WHERE id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND gender IS NOT NULL
      AND trackable_object IS NOT NULL
      AND length(first_name) <= 255 AND length(last_name) <= 255 AND length(gender) <= 255
      AND (short_name IS NULL OR length(short_name) <= 255)
      AND (birthday IS NULL OR (regexp_matches(birthday, '{DATE_PATTERN}') AND TRY_CAST(birthday AS DATE) IS NOT NULL))
)
SELECT id, first_name, last_name, short_name, CAST(birthday AS DATE) AS birthday, gender, trackable_object FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY match_id) AS pick FROM valid
) WHERE pick = 1
"""


def team_candidates(first_documents: DataFrame) -> DataFrame:
    """The home and away team of every document, tagged with the match id."""
    return first_documents.select(
        F.col("id").alias("match_id"), F.inline(F.array("home_team", "away_team"))
    ).select("match_id", *TEAM_COLUMNS)


def _lowest_match(candidates: DataFrame, rules: Rules, columns: list[str]) -> DataFrame:
    """One valid row per id, taken whole from its lowest match id; rule breakers take no part."""
    valid = ~rules.broken()
    keep = F.struct(*[F.col(c) for c in columns if c != "id"])
    first = F.min_by(F.when(valid, keep), F.when(valid, F.col("match_id"))).alias("r")
    return candidates.groupBy("id").agg(first).where(F.col("r").isNotNull()).select("id", "r.*")


def team_dim(first_documents: DataFrame) -> DataFrame:
    """One valid row per team id, from its lowest match id; text kept exactly as given."""
    return _lowest_match(team_candidates(first_documents), TEAM_RULES, TEAM_COLUMNS)


def player_candidates(first_documents: DataFrame) -> DataFrame:
    """Every roster entry's identity columns (birthday still text), tagged with the match id."""
    return roster_entries(first_documents, distinct=False).select("match_id", *PLAYER_COLUMNS)


def player_dim(first_documents: DataFrame) -> DataFrame:
    """One valid identity row per player id, from its lowest match id; birthday as a date."""
    rows = _lowest_match(player_candidates(first_documents), PLAYER_RULES, PLAYER_COLUMNS)
    return rows.withColumn("birthday", calendar_date(F.col("birthday"))).select(*PLAYER_COLUMNS)


def match_candidates(first_documents: DataFrame) -> DataFrame:
    """One flat row per document: names, local kickoff, team names, coaches and score."""
    return first_documents.select(
        F.col("id"),
        F.col("stadium.name").alias("stadium"),
        F.col("competition_edition.name").alias("competition"),
        F.col("competition_round.name").alias("round"),
        kickoff_local(F.col("date_time")).alias("date_played"),
        F.col("home_team.name").alias("home_team"),
        F.col("away_team.name").alias("away_team"),
        full_name(F.col("home_team_coach")).alias("home_team_coach"),
        full_name(F.col("away_team_coach")).alias("away_team_coach"),
        "home_team_score",
        "away_team_score",
    )


def match_dim(first_documents: DataFrame) -> DataFrame:
    return MATCH_RULES.valid(match_candidates(first_documents))


def match_violations(first_documents: DataFrame) -> DataFrame:
    return MATCH_RULES.violations(match_candidates(first_documents), F.col("id").cast("string"), F.col("id"))


def dimension_violations(first_documents: DataFrame) -> DataFrame:
    teams = TEAM_RULES.violations(team_candidates(first_documents), F.col("id").cast("string"), F.col("match_id"))
    players = PLAYER_RULES.violations(
        player_candidates(first_documents), F.col("id").cast("string"), F.col("match_id")
    )
    return teams.unionByName(players).unionByName(match_violations(first_documents))
