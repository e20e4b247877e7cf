"""Position history shrunk to the points that redraw every track within a bound."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOUND_METRES = 0.5
# An excess below a micrometre is rounding, not distance.
TOLERANCE = 1e-6
AT_ONCE = 32
TRACK = ["match_id", "trackable_object", "period"]
COMPACT_SCHEMA = (
    "match_id bigint, trackable_object bigint, period int, timestamp double, x double, y double, skipped bigint"
)


def kept_points(clock: np.ndarray, x: np.ndarray, y: np.ndarray, bound: float) -> list[int]:
    """Positions of the kept points of one track in clock order.

    Seen from the kept point, each later point has a mean velocity. Moving steadily to a later point misses one in between
    by the difference of their velocities times the time passed, so candidates are tested against all points since the
    kept one without redrawing lines.
    """
    kept, last = [0], len(clock) - 1
    while kept[-1] < last:
        start = first = kept[-1]
        found = last
        while first < last:
            until = min(first + AT_ONCE, last)
            passed = clock[start + 1 : until + 1] - clock[start]
            speed_x = (x[start + 1 : until + 1] - x[start]) / passed
            speed_y = (y[start + 1 : until + 1] - y[start]) / passed
            tried = slice(first - start, None)
            miss = np.hypot(speed_x[tried, None] - speed_x, speed_y[tried, None] - speed_y) * passed
            between = np.arange(len(passed)) < np.arange(len(passed))[tried, None]
            fails = ((miss > bound + TOLERANCE) & between).any(axis=1)
            if fails.any():
                found = first + int(fails.argmax())
                break
            first = until
        kept.append(found)
    return kept


def compact_track(track: pd.DataFrame, bound: float) -> pd.DataFrame:
    track = track.sort_values("timestamp", ignore_index=True)
    kept = kept_points(*(track[column].to_numpy(float) for column in ("timestamp", "x", "y")), bound)
    return track.iloc[kept].assign(skipped=np.diff(kept, prepend=-1) - 1)


def compact_tracks(spatial: DataFrame, bound: float = BOUND_METRES) -> DataFrame:
    """The points needed to redraw every track within ``bound`` metres at each of its clocks, ball included.

    A track is one object's period of a match, with one mean point per clock. Each kept point counts the points dropped
    since the kept one before it. One task redraws one track, whose length the clock and the frame rate bound.
    """
    points = (
        spatial.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .repartition(*TRACK)
        .groupBy(*TRACK, "timestamp")
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
    )
    return points.groupBy(*TRACK).applyInPandas(lambda track: compact_track(track, bound), COMPACT_SCHEMA)
