"""Possession value and compact tracks against direct Python computations."""

import math
from collections import defaultdict
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest

from tests.conftest import as_dicts, parquet_rows
from touchline.operators import compaction
from touchline.plans import jobs


def kept_by_rule(path, bound):
    """Kept positions of a path of (clock, x, y), trying each later point against all between."""

    def fails(a, b):
        for clock, x, y in path[a + 1 : b]:
            part = (clock - path[a][0]) / (path[b][0] - path[a][0])
            steady = [start + (end - start) * part for start, end in zip(path[a][1:], path[b][1:])]
            if math.dist(steady, (x, y)) > bound + 1e-6:
                return True
        return False

    kept = [0]
    while kept[-1] < len(path) - 1:
        failing = (b - 1 for b in range(kept[-1] + 2, len(path)) if fails(kept[-1], b))
        kept.append(next(failing, len(path) - 1))
    return kept


def test_kept_points_of_made_up_tracks():
    random = np.random.default_rng(2)
    for size, pace in [(1, 1), (2, 1), (90, 0.02), (200, 0.2), (150, 2), (70, 0)]:
        clock = np.cumsum(random.uniform(0.1, 2, size))
        x, y = np.cumsum(random.normal(0, pace, (2, size)), axis=1)
        assert compaction.kept_points(clock, x, y, 0.5) == kept_by_rule(list(zip(clock, x, y)), 0.5)


def test_compact_tracks(spark, odd_dir, odd):
    stored = jobs.compact_tracks(spark, odd_dir)
    assert stored.inputFiles()
    got = defaultdict(list)
    for row in as_dicts(stored):
        got[row["match_id"], row["trackable_object"], row["period"]].append((row["timestamp"], row["x"], row["y"], row["skipped"]))
    assert got.keys() == odd["paths"].keys()
    for key, path in odd["paths"].items():
        kept = kept_by_rule(path, 0.5)
        skipped = [0] + [b - a - 1 for a, b in pairwise(kept)]
        assert sorted(got[key]) == [pytest.approx((*path[at], drop)) for at, drop in zip(kept, skipped)]


def test_possession_value(spark, odd_dir, odd):
    ends = {r["match_id"]: r for r in parquet_rows(odd_dir, "pitch_ends")}
    per_frame = {}
    for frame in sorted(odd["frames"], key=lambda f: f["line_no"]):
        if frame["period"] is not None and frame["clock_seconds"] is not None:
            per_frame.setdefault((frame["match_id"], frame["frame"]), frame)
    periods = defaultdict(list)
    for (match, number), frame in per_frame.items():
        team = odd["teams"].get((match, frame["possession_object"]))
        left = ends.get(match, {}).get(f"left_team_period_{frame['period']}")
        ball = [(t["x"], t["y"]) for t in frame["data"] if t.get("trackable_object") == 55]
        ball = [place for place in ball if all(v is not None and not math.isnan(v) for v in place)]
        if team is not None and left is not None and ball:
            x, y = (fmean(values) * (1 if team == left else -1) for values in zip(*ball))
            cell = "third" if x >= 17.5 else (math.floor(x / 5), math.floor(y / 5))
            periods[match, frame["period"]].append((frame["clock_seconds"], -1 if number is None else number, team, cell))
    outcomes = defaultdict(list)
    for held in periods.values():
        held.sort()
        for (*_, team, cell), after in zip(held, [*held[1:], None]):
            if cell != "third":
                outcomes[cell].append(after[3] if after and after[2] == team else "lost")
    value = dict.fromkeys(outcomes, 0.0) | {"third": 1.0, "lost": 0.0}
    for _ in range(20_000):
        change = 0.0
        for cell, each in outcomes.items():
            # Frames that stay in the cell repeat its own value, so the others alone decide it.
            leaving = [value[to] for to in each if to != cell]
            change, value[cell] = max(change, abs(fmean(leaving) - value[cell])), fmean(leaving)
        if change < 1e-13:
            break
    got = {(r["cell_x"], r["cell_y"]): (r["frames"], r["value"]) for r in as_dicts(jobs.possession_value(spark, odd_dir))}
    assert got and got == {cell: (len(each), pytest.approx(value[cell], abs=1e-8)) for cell, each in outcomes.items()}
