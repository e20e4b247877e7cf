"""Possession analytics: sides to teams, shares, buckets, spells, turnovers, passes and pressure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.buckets import INTENSITY_WIDTH, bucket_label, time_bucket
from touchline.operators.ordered import lag_across_blocks, running_across_blocks
from touchline.sources.feed import not_nan

# Spells are scanned in blocks of this many clock seconds per match and period.
SPELL_BLOCK_SECONDS = 60


def possession_side_to_team(frames: DataFrame, first_documents: DataFrame) -> DataFrame:
    """Each frame's possession side mapped to that match's home or away team id.

    Only the exact texts ``home team`` and ``away team`` map; the holder's
    roster team plays no part. One small document row per match is joined.
    """
    sides = first_documents.select(
        F.col("id").alias("match_id"),
        F.col("home_team.id").alias("home_id"),
        F.col("away_team.id").alias("away_id"),
    )
    group = F.col("possession_group")
    return (
        frames.where(group.isNotNull())
        .join(sides, "match_id", "left")
        .select(
            "match_id",
            "line_no",
            "frame",
            "clock_seconds",
            "possession_group",
            "possession_object",
            F.when(group == "home team", F.col("home_id")).when(group == "away team", F.col("away_id")).alias("team_id"),
        )
    )


def possession_share(possession: DataFrame) -> DataFrame:
    """Each team's share of its match's possession rows (null clocks included)."""
    per_team = possession.groupBy("match_id", "team_id").agg(F.count(F.lit(1)).alias("holds"))
    per_match = per_team.groupBy("match_id").agg(F.sum("holds").alias("_total"))
    return per_team.join(per_match, "match_id").select(
        "match_id", "team_id", "holds", (F.col("holds") / F.col("_total")).alias("share")
    )


def possession_by_bucket(possession: DataFrame, width: int = INTENSITY_WIDTH) -> DataFrame:
    """Possession rows per match, team and clock bucket (period ignored)."""
    return (
        possession.where(F.col("timestamp").isNotNull() & (F.col("timestamp") >= 0))
        .groupBy("match_id", "team_id", time_bucket(F.col("timestamp"), width).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("holds"))
        .select("match_id", "team_id", "bucket", bucket_label(F.col("bucket"), width).alias("intense_class"), "holds")
    )


def match_frames(frames: DataFrame, *also: str) -> DataFrame:
    """One frame per match and frame number (copies of a frame: the lowest line number), with the columns ``also``."""
    first = F.min_by(F.struct("period", "clock_seconds", "possession_object", *also), F.col("line_no"))
    return (
        frames.where(F.col("period").isNotNull() & F.col("clock_seconds").isNotNull())
        .groupBy("match_id", "frame")
        .agg(first.alias("r"))
        .select("match_id", "frame", "r.*")
    )


def possession_spells(frames: DataFrame, block_seconds: int = SPELL_BLOCK_SECONDS) -> DataFrame:
    """Maximal runs of consecutive frames held by the same player, within one period.

    Frames are ordered by period, clock and frame number. A frame without a
    holder ends the run. The scan is split into clock blocks, so a long match
    is not one task.
    """
    ordered = match_frames(frames).withColumn(
        "_block", F.floor(F.col("clock_seconds") / block_seconds).cast("long")
    )
    keys, order = ["match_id", "period"], ["clock_seconds", "frame"]
    with_prev = lag_across_blocks(ordered, keys, order, "_block", ["possession_object"])
    holder = F.col("possession_object")
    starts = holder.isNotNull() & (
        ~F.col("has_prev") | F.col("prev_possession_object").isNull() | (F.col("prev_possession_object") != holder)
    )
    flagged = with_prev.withColumn("_start", starts.cast("long"))
    numbered = running_across_blocks(flagged, keys, order, "_block", "_start", "sum", "_spell")
    return (
        numbered.where(holder.isNotNull())
        .groupBy("match_id", "period", "_spell")
        .agg(
            F.first("possession_object").alias("holder"),
            F.min("clock_seconds").alias("start_seconds"),
            F.max("clock_seconds").alias("end_seconds"),
            F.count(F.lit(1)).alias("frames"),
            F.min(F.struct("clock_seconds", "frame")).alias("_first"),
        )
        .select(
            "match_id",
            "period",
            "holder",
            "start_seconds",
            "end_seconds",
            "frames",
            F.col("_first.frame").alias("start_frame"),
        )
    )


def holder_teams(roster: DataFrame) -> DataFrame:
    """The team of each rostered object (``holder``) per match; null for an object on two teams."""
    return (
        roster.where(F.col("trackable_object").isNotNull())
        .select("match_id", "trackable_object", "team_id")
        .distinct()
        .groupBy("match_id", "trackable_object")
        .agg(F.count(F.lit(1)).alias("_teams"), F.first("team_id").alias("_team"))
        .select(
            "match_id",
            F.col("trackable_object").alias("holder"),
            F.when(F.col("_teams") == 1, F.col("_team")).alias("team_id"),
        )
    )


def rostered_positions(spatial: DataFrame, roster: DataFrame) -> DataFrame:
    """Located positions of the objects on exactly one team's roster of the match, with that team."""
    teams = holder_teams(roster).where(F.col("team_id").isNotNull()).withColumnRenamed("holder", "trackable_object")
    located = spatial.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return located.select("match_id", "trackable_object", "period", "timestamp", "x", "y").join(
        teams, ["match_id", "trackable_object"]
    )


def _after_previous_team_spell(with_team: DataFrame) -> DataFrame:
    """Spells with a team, each beside team and holder of the team spell before it in its period."""
    team_spells = with_team.where(F.col("team_id").isNotNull()).withColumn(
        "_block", F.floor(F.col("start_seconds") / (SPELL_BLOCK_SECONDS * 15)).cast("long")
    )
    return lag_across_blocks(
        team_spells, ["match_id", "period"], ["start_seconds", "start_frame"], "_block", ["team_id", "holder"]
    )


def pass_network(spells: DataFrame, roster: DataFrame) -> DataFrame:
    """How often the ball went from one player to another of the same team, per match.

    A pass is a pair of adjacent team spells of one team with different
    holders. Spells without a team are skipped, as for ``possession_turnovers``.
    """
    with_prev = _after_previous_team_spell(spells.join(holder_teams(roster), ["match_id", "holder"]))
    same_team = F.col("has_prev") & (F.col("prev_team_id") == F.col("team_id"))
    return (
        with_prev.where(same_team & (F.col("prev_holder") != F.col("holder")))
        .groupBy("match_id", "team_id", F.col("prev_holder").alias("from_object"), F.col("holder").alias("to_object"))
        .agg(F.count(F.lit(1)).alias("passes"))
    )


def holder_pressure(frames: DataFrame, roster: DataFrame, close: float = 3.0) -> DataFrame:
    """How near the nearest opponent is to each player on the ball.

    ``frames`` are good frames with their object lists. The gap is computed
    inside each frame from the match's map of objects to teams, so only one
    narrow row per frame is shuffled. ``pressed_share`` is the share of frames
    with an opponent at most ``close`` metres away.
    """
    teams = holder_teams(roster).where(F.col("team_id").isNotNull())
    teams = teams.groupBy("match_id").agg(F.map_from_entries(F.collect_list(F.struct("holder", "team_id"))).alias("teams"))
    holder = F.col("possession_object")

    def team_of(tracked: Column) -> Column:
        return F.try_element_at("teams", tracked)

    def distance(one: Column, other: Column) -> Column:
        dx, dy = one["x"] - other["x"], one["y"] - other["y"]
        return F.sqrt(dx * dx + dy * dy)

    located = F.filter("data", lambda t: not_nan(t["x"]).isNotNull() & not_nan(t["y"]).isNotNull())
    own = F.filter("located", lambda t: t["trackable_object"] == holder)
    opponents = F.filter("located", lambda t: team_of(t["trackable_object"]) != F.col("team_id"))
    nearest = F.array_min(F.transform("own", lambda a: F.array_min(F.transform("opponents", lambda b: distance(a, b)))))
    frame = F.struct(holder.alias("holder"), "team_id", F.round(nearest, 2).alias("gap"))
    gaps = (
        frames.where(F.col("period").isNotNull() & F.col("clock_seconds").isNotNull())
        .join(teams, "match_id")
        .select("match_id", "frame", "line_no", "possession_object", "teams", located.alias("located"))
        .withColumn("team_id", team_of(holder))
        .select("match_id", "frame", "line_no", "possession_object", "team_id", own.alias("own"), opponents.alias("opponents"))
        .groupBy("match_id", "frame")
        .agg(F.min_by(frame, "line_no").alias("f"))
        .select("match_id", "f.*")
    )
    return (
        gaps.where(F.col("gap").isNotNull())
        .groupBy("match_id", "team_id", "holder")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.avg("gap").alias("mean_gap"),
            (F.count_if(F.col("gap") <= close) / F.count(F.lit(1))).alias("pressed_share"),
        )
    )


def possession_turnovers(spells: DataFrame, roster: DataFrame) -> DataFrame:
    """Spells, spells with a team, and changes of team between adjacent team spells.

    A spell's team is its holder's roster team in that match; holders on no
    roster or on two teams give spells without a team, which are skipped.
    """
    with_team = spells.join(holder_teams(roster), ["match_id", "holder"], "left")
    counts = with_team.groupBy("match_id", "period").agg(
        F.count(F.lit(1)).alias("spells"), F.count("team_id").alias("team_spells")
    )
    changes = _after_previous_team_spell(with_team).groupBy("match_id", "period").agg(
        F.count_if(F.col("has_prev") & (F.col("prev_team_id") != F.col("team_id"))).alias("turnovers")
    )
    return (
        counts.join(changes, ["match_id", "period"], "left")
        .select("match_id", "period", "spells", "team_spells", F.coalesce("turnovers", F.lit(0)).alias("turnovers"))
    )
