"""Versioned team and player histories, and the league table.

A history has one row per version of an entity: a new version starts at its
first observation and whenever the tracked attributes differ from the
previous observation's (null equals null). Observations of one team or
player are a few per match, so a window per entity id is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import kickoff_local
from touchline.sources.documents import FIRST_MATCH_DOCUMENTS_SQL, roster_entries

# The league table in SQL, over ``match_documents``.
STANDINGS_SQL = f"""
WITH {FIRST_MATCH_DOCUMENTS_SQL},
sides AS (
    SELECT competition_edition.name AS competition, home_team.id AS team_id,
           home_team_score AS goals_for, away_team_score AS goals_against
    FROM first_match_documents WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
    UNION ALL
    SELECT competition_edition.name, away_team.id, away_team_score, home_team_score
    FROM first_match_documents WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
)
SELECT competition, team_id,
       count(*) AS played,
       count(*) FILTER (WHERE goals_for > goals_against) AS won,
       count(*) FILTER (WHERE goals_for = goals_against) AS drawn,
       count(*) FILTER (WHERE goals_for < goals_against) AS lost,
       CAST(sum(goals_for) AS BIGINT) AS goals_for,
       CAST(sum(goals_against) AS BIGINT) AS goals_against,
       3 * count(*) FILTER (WHERE goals_for > goals_against) + count(*) FILTER (WHERE goals_for = goals_against) AS points
FROM sides GROUP BY competition, team_id
"""


# The attributes whose changes start a new version.
TRACKED = {
    "team_history": ["name", "short_name", "acronym"],
    "player_history": ["first_name", "last_name", "short_name", "birthday", "gender"],
}


def join_versions(observations: DataFrame, attributes: list[str]) -> DataFrame:
    """Versions (id, attributes, valid_from, valid_to) from observations (id, match_id, kickoff, attributes)."""
    order = Window.partitionBy("id").orderBy("kickoff", "match_id")
    state = F.struct(*[F.col(a) for a in attributes])
    previous = F.lag(state).over(order)
    marked = observations.withColumn("_state", state).withColumn("_prev", previous).withColumn(
        "_first", F.row_number().over(order) == 1
    )
    starts = marked.where(F.col("_first") | ~F.col("_state").eqNullSafe(F.col("_prev")))
    next_start = Window.partitionBy("id").orderBy("kickoff", "match_id")
    return starts.select(
        "id",
        *attributes,
        F.col("kickoff").alias("valid_from"),
        F.lead("kickoff").over(next_start).alias("valid_to"),
    )


def _with_kickoff(first_documents: DataFrame) -> DataFrame:
    return first_documents.withColumn("kickoff", kickoff_local(F.col("date_time"))).where(
        F.col("kickoff").isNotNull()
    )


def team_observations(first_documents: DataFrame) -> DataFrame:
    """What each match's document says about its two teams."""
    return (
        _with_kickoff(first_documents)
        .select(F.col("id").alias("match_id"), "kickoff", F.inline(F.array("home_team", "away_team")))
        .where(F.col("id").isNotNull())
        .select("id", "match_id", "kickoff", *TRACKED["team_history"])
    )


def team_history(first_documents: DataFrame) -> DataFrame:
    """Team versions: a new row whenever name, short name or acronym changes between matches."""
    return join_versions(team_observations(first_documents), TRACKED["team_history"])


def player_observations(first_documents: DataFrame) -> DataFrame:
    """What each match's roster says about its players, repeats once."""
    docs = _with_kickoff(first_documents)
    return (
        roster_entries(docs, distinct=True)
        .join(docs.select(F.col("id").alias("match_id"), "kickoff"), "match_id")
        .where(F.col("id").isNotNull())
        .select("id", "match_id", "kickoff", *TRACKED["player_history"])
        .distinct()
    )


def player_history(first_documents: DataFrame) -> DataFrame:
    """Player versions: a new row whenever names, birthday text or gender change between matches."""
    return join_versions(player_observations(first_documents), TRACKED["player_history"])


def _side(score_for: Column, score_against: Column, team: Column, competition: Column) -> Column:
    return F.struct(
        competition.alias("competition"),
        team.alias("team_id"),
        score_for.alias("goals_for"),
        score_against.alias("goals_against"),
    )


def standings(first_documents: DataFrame) -> DataFrame:
    """League table per competition and team id: played, won, drawn, lost, goals and points."""
    scored = first_documents.where(F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull())
    competition = F.col("competition_edition.name")
    home, away = F.col("home_team_score"), F.col("away_team_score")
    sides = scored.select(
        F.inline(
            F.array(
                _side(home, away, F.col("home_team.id"), competition),
                _side(away, home, F.col("away_team.id"), competition),
            )
        )
    )
    won = F.col("goals_for") > F.col("goals_against")
    drawn = F.col("goals_for") == F.col("goals_against")
    table = sides.groupBy("competition", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(drawn).alias("drawn"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
    )
    return table.withColumn("points", F.col("won") * 3 + F.col("drawn"))
