"""Possession value: how likely possession at each place of the pitch reaches the final third before it is lost."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordered import lag_across_blocks
from touchline.operators.possession import SPELL_BLOCK_SECONDS, holder_teams, match_frames
from touchline.operators.spread import BALL
from touchline.sources.feed import not_nan

CELL_METRES = 5
FINAL_THIRD = 17.5
VALUE_SCHEMA = "cell_x bigint, cell_y bigint, frames bigint, value double"


def ball_position(data: Column) -> Column:
    """Mean position of the ball among a frame's objects; null where the frame does not locate it."""
    ball = F.filter(
        data, lambda t: (t["trackable_object"] == BALL) & not_nan(t["x"]).isNotNull() & not_nan(t["y"]).isNotNull()
    )

    def mean(coordinate: str) -> Column:
        return F.aggregate(ball, F.lit(0.0), lambda total, t: total + t[coordinate]) / F.size(ball)

    return F.when(F.size(ball) > 0, F.struct(mean("x").alias("x"), mean("y").alias("y")))


def left_teams(pitch_ends: DataFrame) -> DataFrame:
    """The team that defends the end at negative x, per match and period; unnoted periods have no row."""
    noted = F.array(*[F.struct(F.lit(p).alias("period"), F.col(f"left_team_period_{p}").alias("left_team")) for p in (1, 2)])
    return pitch_ends.select("match_id", F.inline(noted)).where(F.col("left_team").isNotNull())


def settle_values(moves: pd.DataFrame) -> pd.DataFrame:
    """Values of all cells at once, from numbers of frames (``to_x`` null) and of moves that kept the ball.

    A cell's value is the share of its frames that step into the final third, plus the values of the cells that the others
    step to. Every possession ends at some point, so these equations have one solution.
    """
    own = moves[moves["kind"] == "frame"].sort_values(["cell_x", "cell_y"])
    cells = pd.MultiIndex.from_frame(own[["cell_x", "cell_y"]])
    frames = own["n"].to_numpy()
    reached = moves[moves["kind"] == "third"]
    steps = moves[moves["kind"] == "cell"]
    outcome, system = np.zeros(len(cells)), np.eye(len(cells))
    rows = cells.get_indexer(pd.MultiIndex.from_frame(reached[["cell_x", "cell_y"]]))
    outcome[rows] = reached["n"].to_numpy() / frames[rows]
    rows = cells.get_indexer(pd.MultiIndex.from_frame(steps[["cell_x", "cell_y"]]))
    columns = cells.get_indexer(pd.MultiIndex.from_frame(steps[["to_x", "to_y"]]))
    np.subtract.at(system, (rows, columns), steps["n"].to_numpy() / frames[rows])
    value = np.clip(np.linalg.solve(system, outcome), 0.0, 1.0)
    return own[["cell_x", "cell_y"]].assign(frames=frames, value=value)


def possession_value(frames: DataFrame, roster: DataFrame, pitch_ends: DataFrame) -> DataFrame:
    """One row per 5-metre cell outside the final third, over all matches: its frames with the ball and their value.

    ``frames`` are good frames with their object lists. A frame counts when its holder is on exactly one team's roster,
    the ball is located and the end that team attacks is noted; every team is turned to attack towards greater x. Possession
    is lost when the next counted frame of the period belongs to the other team, or there is none.

    Spark counts the moves between cells; only these counts, as many as the pitch has pairs of neighbouring cells, meet in
    one task.
    """
    located = frames.withColumn("ball", ball_position(F.col("data")))
    turn = F.when(F.col("team_id") == F.col("left_team"), 1.0).otherwise(-1.0)
    counted = (
        match_frames(located, "ball")
        .where(F.col("ball").isNotNull())
        .join(holder_teams(roster).withColumnRenamed("holder", "possession_object"), ["match_id", "possession_object"])
        .where(F.col("team_id").isNotNull())
        .join(left_teams(pitch_ends), ["match_id", "period"])
        .select("match_id", "period", "clock_seconds", "frame", "team_id", (F.col("ball.x") * turn).alias("x"), (F.col("ball.y") * turn).alias("y"))
        .withColumn("third", F.col("x") >= FINAL_THIRD)
        .withColumn("cell_x", F.floor(F.col("x") / CELL_METRES))
        .withColumn("cell_y", F.floor(F.col("y") / CELL_METRES))
        .withColumn("_block", F.floor(F.col("clock_seconds") / SPELL_BLOCK_SECONDS).cast("long"))
    )
    values = ["team_id", "third", "cell_x", "cell_y"]
    steps = lag_across_blocks(counted, ["match_id", "period"], ["clock_seconds", "frame"], "_block", values)
    kept_ball = F.col("has_prev") & ~F.col("prev_third") & (F.col("prev_team_id") == F.col("team_id"))

    def entry(kind: Column, cell: str, to_cell: bool) -> Column:
        to = [F.when(F.lit(to_cell) & ~F.col("third"), F.col(f"cell_{axis}")).alias(f"to_{axis}") for axis in "xy"]
        return F.struct(kind.alias("kind"), F.col(f"{cell}_x").alias("cell_x"), F.col(f"{cell}_y").alias("cell_y"), *to)

    own = F.when(~F.col("third"), entry(F.lit("frame"), "cell", False))
    step = F.when(kept_ball, entry(F.when(F.col("third"), "third").otherwise("cell"), "prev_cell", True))
    moves = (
        steps.select(F.inline(F.array_compact(F.array(own, step))))
        .groupBy("kind", "cell_x", "cell_y", "to_x", "to_y")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return moves.groupBy().applyInPandas(settle_values, VALUE_SCHEMA)
