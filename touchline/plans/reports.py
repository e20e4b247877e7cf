"""Reports built from the star schema, and the CSV report writer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a small, already ordered report as one CSV file with a header and no index column.

    ``coalesce(1)`` keeps the sorted partitions in order; reports hold one row
    per bucket label, so one task writes them.
    """
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def match_summary(
    first_documents: DataFrame, match_end: DataFrame, intensity: DataFrame, share: DataFrame
) -> DataFrame:
    """One row per match: teams, score, match length, located samples and each side's possession share."""
    actions = intensity.groupBy("match_id").agg(F.sum("actions").alias("actions"))
    docs = first_documents.select(
        F.col("id").alias("match_id"),
        F.col("competition_edition.name").alias("competition"),
        F.col("home_team.id").alias("home_team_id"),
        F.col("away_team.id").alias("away_team_id"),
        F.col("home_team_score").alias("home_score"),
        F.col("away_team_score").alias("away_score"),
    )
    home = share.select("match_id", F.col("team_id").alias("home_team_id"), F.col("share").alias("home_share"))
    away = share.select("match_id", F.col("team_id").alias("away_team_id"), F.col("share").alias("away_share"))
    return (
        docs.join(match_end, "match_id", "left")
        .join(actions, "match_id", "left")
        .join(home, ["match_id", "home_team_id"], "left")
        .join(away, ["match_id", "away_team_id"], "left")
        .select(
            "match_id",
            "competition",
            "home_team_id",
            "away_team_id",
            "home_score",
            "away_score",
            "end_seconds",
            F.coalesce(F.col("actions"), F.lit(0)).cast("long").alias("actions"),
            "home_share",
            "away_share",
        )
    )


def player_match_report(performance: DataFrame, info: DataFrame, paths: DataFrame) -> DataFrame:
    """Per match and player: seconds played, located samples and distance covered.

    ``paths`` holds the totals of every tracked path (see ``movement.path_totals``). They are summed per match and object
    before they meet the roster, so the joins see one row per object.
    """
    objects = (
        info.where(F.col("trackable_object").isNotNull())
        .select("match_id", "player_id", "trackable_object")
        .distinct()
    )
    tracked = paths.groupBy("match_id", "trackable_object").agg(
        F.sum("located").alias("samples"), F.sum("distance").alias("distance")
    )
    per_player = (
        objects.join(tracked, ["match_id", "trackable_object"], "left")
        .groupBy("match_id", "player_id")
        .agg(F.sum("samples").alias("samples"), F.sum("distance").alias("distance"))
    )
    return performance.select("match_id", "player_id", "team_id", "seconds_played").join(
        per_player, ["match_id", "player_id"], "left"
    ).select(
        "match_id",
        "player_id",
        "team_id",
        "seconds_played",
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
        F.coalesce(F.col("distance"), F.lit(0.0)).alias("distance"),
    )


def player_workload(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Each player's time and distance over the 7 and 28 days up to each of their matches, that match included.

    ``players`` is the player match report; ``matches`` gives the local kickoff (``date_played``) per match ``id``.
    Matches without a kickoff are left out. ``load_ratio`` compares the last week with the mean week of the last four.
    """
    kickoffs = matches.where(F.col("date_played").isNotNull()).select(
        F.col("id").alias("match_id"), F.col("date_played").alias("kickoff")
    )
    loads = (
        players.where(F.col("player_id").isNotNull())
        .groupBy("match_id", "player_id")
        .agg(F.sum("seconds_played").cast("long").alias("seconds"), F.sum("distance").alias("distance"))
        .join(kickoffs, "match_id")
    )

    def recent(value: str, days: int) -> Column:
        # A match exactly so many days earlier no longer counts.
        frame = f"RANGE BETWEEN INTERVAL '{days - 1} 23:59:59.999999' DAY TO SECOND PRECEDING AND CURRENT ROW"
        return F.expr(f"sum({value}) OVER (PARTITION BY player_id ORDER BY kickoff {frame})").alias(f"{value}_{days}d")

    sums = loads.select(
        "match_id", "player_id", "kickoff", *[recent(value, days) for days in (7, 28) for value in ("seconds", "distance")]
    )
    month = F.col("distance_28d")
    return sums.withColumn("load_ratio", F.when(month > 0, F.col("distance_7d") / (month / 4)))


def team_season_report(first_documents: DataFrame, share: DataFrame, players: DataFrame, spread: DataFrame) -> DataFrame:
    """Season figures per competition and team: at home, away and overall (venue ``all``).

    ``share``, ``players`` and ``spread`` are the possession shares, the player
    match report and the spread by team. Each is reduced to one value per match
    and team first. A match without a value, or without any distance run, is
    left out of that mean.
    """
    home, away = F.col("home_team_score"), F.col("away_team_score")

    def entry(team: str, venue: str, scored: Column, conceded: Column) -> Column:
        points = F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)
        return F.struct(F.col(team)["id"].alias("team_id"), F.lit(venue).alias("venue"), points.cast("long").alias("points"))

    entries = F.array(entry("home_team", "home", home, away), entry("away_team", "away", away, home))
    matches = first_documents.select(
        F.col("id").alias("match_id"), F.col("competition_edition.name").alias("competition"), F.inline(entries)
    ).where(F.col("team_id").isNotNull() & F.col("competition").isNotNull())
    distance = players.groupBy("match_id", "team_id").agg(F.sum("distance").alias("distance")).where("distance > 0")
    spread = spread.groupBy("match_id", "team_id").agg(F.avg("spread").alias("spread"))
    for values in (share.select("match_id", "team_id", F.col("share").alias("possession")), distance, spread):
        matches = matches.join(values, ["match_id", "team_id"], "left")
    venues = F.explode(F.array("venue", F.lit("all"))).alias("venue")
    return (
        matches.select("competition", "team_id", "points", "possession", "distance", "spread", venues)
        .groupBy("competition", "team_id", "venue")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("points").alias("points"),
            F.avg("possession").alias("possession"),
            F.avg("distance").alias("distance"),
            F.avg("spread").alias("spread"),
        )
    )


def seconds_played_season(performance: DataFrame, matches: DataFrame) -> DataFrame:
    """Season totals per player and competition: seconds, matches with time played, goals."""
    return (
        performance.join(matches.select(F.col("id").alias("match_id"), "competition"), "match_id")
        .groupBy("player_id", "competition")
        .agg(
            F.sum("seconds_played").cast("long").alias("seconds"),
            F.count_if(F.col("seconds_played") > 0).alias("matches"),
            F.sum("goal").cast("long").alias("goals"),
        )
    )
