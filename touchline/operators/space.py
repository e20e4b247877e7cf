"""Controlled space: the part of the pitch nearer to one player than to any other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.possession import rostered_positions

HALF_LENGTH, HALF_WIDTH = 52.5, 34.0
SIDES = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
SIDE_LIMITS = np.array([HALF_LENGTH, HALF_LENGTH, HALF_WIDTH, HALF_WIDTH])
# A line this many metres away never bounds anything on a pitch.
FAR = 1e7
PARALLEL, TOUCHING = 1e-12, 1e-9
# Numbers held at once per work array while areas are computed.
WORK_SIZE = 500_000


def bounded_areas(normals: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Areas of the regions ``normals . p <= limits``, one region per row of lines.

    On each line the other lines leave a stretch between a lowest and a highest point. The area is half the sum of these
    stretches times the signed distance of their line. Of lines that bound the same side at
    the same place, only the first counts.
    """
    along = np.stack([-normals[..., 1], normals[..., 0]], axis=-1)
    others = normals.swapaxes(1, 2)
    slope = along @ others
    facing = normals @ others
    room = limits[:, None, :] - limits[:, :, None] * facing
    order = np.arange(limits.shape[1])
    parallel = np.abs(slope) < PARALLEL
    repeated = (room <= TOUCHING) & (facing > 0) & (order[None, :] < order[:, None])
    hidden = parallel & ((room < -TOUCHING) | repeated)
    reach = room / np.where(parallel, 1.0, slope)
    highest = np.where(~parallel & (slope > 0), reach, np.inf).min(axis=2)
    lowest = np.where(~parallel & (slope < 0), reach, -np.inf).max(axis=2)
    stretch = np.where(hidden.any(axis=2), 0.0, np.maximum(highest - lowest, 0.0))
    return np.maximum((limits * stretch).sum(axis=1) / 2, 0.0)


def nearest_areas(points: np.ndarray) -> np.ndarray:
    """Area of the pitch nearest to each point, for ``points`` of shape (moments, players, 2).

    Points on the same spot share its area equally.
    """
    areas = np.empty(points.shape[:2])
    for player in range(points.shape[1]):
        own = points[:, player]
        towards = points - own[:, None]
        apart = np.hypot(towards[..., 0], towards[..., 1])
        same = apart == 0
        normals = np.where(same[..., None], SIDES[0], towards / np.where(same, 1.0, apart)[..., None])
        normals = np.concatenate([normals, np.broadcast_to(SIDES, (len(points), *SIDES.shape))], axis=1)
        limits = np.concatenate([np.where(same, FAR, apart / 2), SIDE_LIMITS - own @ SIDES.T], axis=1)
        areas[:, player] = bounded_areas(normals, limits) / same.sum(axis=1)
    return areas


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def areas_of_moments(xs: pd.Series, ys: pd.Series) -> pd.Series:
    """Areas of all players of each moment; moments with equally many players are computed together."""
    sizes = xs.map(len).to_numpy()
    areas = np.empty(len(xs), dtype=object)
    for size in np.unique(sizes):
        alike = np.flatnonzero(sizes == size)
        at_once = max(1, WORK_SIZE // int(size + len(SIDES)) ** 2)
        for start in range(0, len(alike), at_once):
            rows = alike[start : start + at_once]
            points = np.stack([np.stack(xs.iloc[rows].to_list()), np.stack(ys.iloc[rows].to_list())], axis=-1)
            for row, found in zip(rows, nearest_areas(points)):
                areas[row] = found
    return pd.Series(areas)


def controlled_area(spatial: DataFrame, roster: DataFrame) -> DataFrame:
    """Mean area in square metres nearer to each player than to any other, over the moments of a match.

    A moment is a period and clock at which both teams have a located player; each player counts at their mean position.
    The areas of one moment add up to the pitch. Objects on no roster or on two teams' take no part. Positions are dealt
    out by moment, so a match of any length spreads over all tasks.
    """
    moment = ["match_id", "period", "timestamp"]
    moments = (
        rostered_positions(spatial, roster)
        .repartition(*moment)
        .groupBy(*moment, "team_id", "trackable_object")
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
        .groupBy(*moment)
        .agg(F.array_sort(F.collect_list(F.struct("trackable_object", "team_id", "x", "y"))).alias("players"))
        .where(F.size(F.array_distinct("players.team_id")) > 1)
    )
    areas = moments.withColumn("areas", areas_of_moments("players.x", "players.y"))
    return (
        areas.select("match_id", F.inline(F.arrays_zip("players", "areas")))
        .groupBy("match_id", F.col("players.team_id").alias("team_id"), F.col("players.trackable_object").alias("trackable_object"))
        .agg(F.count(F.lit(1)).alias("moments"), F.avg("areas").alias("mean_area"))
    )
