"""Ordered and per-object analytics against direct Python computations on the odd tables."""

import math
from collections import defaultdict

import pytest

from tests import model
from tests.conftest import as_dicts, parquet_rows
from touchline.operators import facts, movement, possession, quality, spread
from touchline.sources import documents, feed


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    rows = parquet_rows(odd_dir, "feed_lines")
    frames = model.frames(rows)
    df_frames = feed.good_frames(spark.read.parquet(f"{odd_dir}/feed_lines.parquet"))
    distinct = df_frames.drop("data").dropDuplicates(["source_file", "line_no"])
    return dict(frames=frames, df_frames=df_frames, distinct=distinct, spatial=model.spatial_fact(frames))


def test_late_feed_lines(odd):
    by_file = defaultdict(list)
    for f in odd["frames"]:
        if f["frame"] is not None:
            by_file[f["source_file"]].append(f)
    want = {}
    for lines in by_file.values():
        best = None
        for f in sorted(lines, key=lambda f: f["line_no"]):
            if best is not None and f["frame"] < best:
                want[(f["match_id"], f["line_no"])] = best - f["frame"]
            best = f["frame"] if best is None else max(best, f["frame"])
    got = {(r["match_id"], r["line_no"]): r["lag_frames"] for r in as_dicts(quality.late_feed_lines(odd["distinct"]))}
    assert got == want


def test_frame_gaps(odd):
    clocks = defaultdict(set)
    for f in odd["frames"]:
        if f["period"] is not None and f["clock_seconds"] is not None:
            clocks[(f["match_id"], f["period"])].add(f["clock_seconds"])
    want = set()
    for (m, p), values in clocks.items():
        ordered = sorted(values)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 5:
                want.add((m, p, a, b))
    got = {(r["match_id"], r["period"], r["gap_start"], r["gap_end"]) for r in as_dicts(quality.frame_gaps(odd["distinct"]))}
    assert got == want


def test_possession_spells(odd):
    per_frame = {}
    for f in sorted(odd["frames"], key=lambda f: f["line_no"]):
        if f["period"] is None or f["clock_seconds"] is None:
            continue
        per_frame.setdefault((f["match_id"], f["frame"]), f)
    by_match = defaultdict(list)
    for f in per_frame.values():
        by_match[f["match_id"]].append(f)
    want = []
    for m, fs in by_match.items():
        fs.sort(key=lambda f: (f["period"], f["clock_seconds"], f["frame"] if f["frame"] is not None else -1))
        run = None
        for f in fs:
            holder = f["possession_object"]
            if run and holder is not None and holder == run["holder"] and f["period"] == run["period"]:
                run["end"], run["frames"] = f["clock_seconds"], run["frames"] + 1
                continue
            if run:
                want.append(run)
            run = None if holder is None else dict(m=m, period=f["period"], holder=holder, start=f["clock_seconds"], end=f["clock_seconds"], frames=1)
        if run:
            want.append(run)
    got = as_dicts(possession.possession_spells(odd["distinct"]))
    key = lambda r: (r["m"], r["period"], r["holder"], r["start"], r["end"], r["frames"])
    assert sorted(key(r) for r in want) == sorted(
        (r["match_id"], r["period"], r["holder"], r["start_seconds"], r["end_seconds"], r["frames"]) for r in got
    )


def test_distance_covered(odd):
    points = defaultdict(lambda: defaultdict(list))
    for r in odd["spatial"]:
        if r["x"] is not None and r["y"] is not None:
            points[(r["match_id"], r["trackable_object"], r["period"])][r["timestamp"]].append((r["x"], r["y"]))
    want = {}
    for key, by_ts in points.items():
        path = [(sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for _, v in sorted(by_ts.items())]
        want[key] = (sum(math.dist(a, b) for a, b in zip(path, path[1:])), len(path))
    spatial = facts.spatial_fact(odd["df_frames"])
    got = {(r["match_id"], r["trackable_object"], r["period"]): (r["distance"], r["samples"]) for r in as_dicts(movement.distance_covered(spatial))}
    assert got.keys() == want.keys()
    for k, (d, n) in want.items():
        assert got[k][1] == n and got[k][0] == pytest.approx(d, rel=1e-9, abs=1e-9)


def test_path_totals_count_rows_that_share_a_clock(spark):
    ddl = "match_id bigint, trackable_object bigint, period int, timestamp double, x double, y double"
    rows = [(1, 7, 1, 0.0, 0.0, 0.0), (1, 7, 1, 0.0, 2.0, 0.0), (1, 7, 1, 1.0, 1.0, 3.0), (1, 7, 1, 2.0, None, 3.0)]
    (total,) = as_dicts(movement.path_totals(spark.createDataFrame(rows, ddl)))
    assert (total["distance"], total["samples"], total["located"]) == (3.0, 2, 3)


def test_ball_speed(odd):
    points = defaultdict(lambda: defaultdict(list))
    for r in odd["spatial"]:
        if r["trackable_object"] == 55 and r["x"] is not None and r["y"] is not None:
            points[(r["match_id"], r["period"])][r["timestamp"]].append((r["x"], r["y"]))
    want = {}
    for key, by_ts in points.items():
        path = [(t, sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for t, v in sorted(by_ts.items())]
        steps = [(math.dist(a[1:], b[1:]), b[0] - a[0]) for a, b in zip(path, path[1:])]
        speeds = [d / dt for d, dt in steps]
        dist, secs = sum(d for d, _ in steps), sum(dt for _, dt in steps)
        want[key] = dict(
            steps=len(steps),
            distance=dist,
            seconds=secs,
            mean_speed=dist / secs if secs > 0 else None,
            max_speed=max(speeds) if speeds else None,
            fast_share=sum(v > 10.0 for v in speeds) / len(speeds) if speeds else None,
        )
    assert want
    spatial = facts.spatial_fact(odd["df_frames"])
    got = {(r.pop("match_id"), r.pop("period")): r for r in as_dicts(movement.ball_speed(spatial))}
    assert got.keys() == want.keys()
    for k, w in want.items():
        for col, v in w.items():
            assert got[k][col] == (None if v is None else pytest.approx(v, rel=1e-9, abs=1e-9)), (k, col)


def test_ball_speed_threshold_on_made_up_path(spark):
    spatial = spark.createDataFrame(
        [
            # two samples at one clock are averaged to (0, 0)
            (1, 0.0, 55, -1.0, 0.0, 1),
            (1, 0.0, 55, 1.0, 0.0, 1),
            (1, 1.0, 55, 3.0, 4.0, 1),
            (1, 1.5, 55, 3.0, 14.0, 1),
            (1, 401.5, 55, 3.0, 14.0, 1),
            # unlocated ball and a player are left out
            (1, 2.0, 55, None, 1.0, 1),
            (1, 1.2, 9, 80.0, 0.0, 1),
            # a period with one located position has no speed
            (1, 2700.0, 55, 0.0, 0.0, 2),
        ],
        "match_id long, timestamp double, trackable_object long, x double, y double, period int",
    )
    got = {r["period"]: r for r in as_dicts(movement.ball_speed(spatial, block_seconds=60))}
    assert got[1]["steps"] == 3 and got[1]["distance"] == 15.0 and got[1]["seconds"] == 401.5
    assert got[1]["max_speed"] == 20.0 and got[1]["fast_share"] == pytest.approx(1 / 3)
    assert got[1]["mean_speed"] == pytest.approx(15.0 / 401.5)
    assert got[2]["steps"] == 0 and got[2]["max_speed"] is None and got[2]["fast_share"] is None
    assert got[2]["mean_speed"] is None


def test_team_compactness_on_made_up_positions(spark):
    spatial = spark.createDataFrame(
        [
            # two home players in bucket 0, one seen at two clocks
            (1, 10.0, 1, 0.0, 0.0, 1),
            (1, 20.0, 1, 2.0, 0.0, 1),
            (1, 30.0, 2, 4.0, 3.0, 1),
            # an unlocated sample and a sample located on x only are left out
            (1, 30.0, 3, None, None, 1),
            (1, 40.0, 3, 9.0, None, 1),
            # object 4 is on both rosters; object 7 on neither; the ball never counts
            (1, 50.0, 4, -1.0, -1.0, 1),
            (1, 50.0, 7, 50.0, 50.0, 1),
            (1, 50.0, 55, 30.0, 30.0, 1),
            # pre-match clock and a later bucket with one away player
            (1, -5.0, 5, 100.0, 100.0, 1),
            (1, 130.0, 5, 1.0, 1.0, 2),
        ],
        "match_id long, timestamp double, trackable_object long, x double, y double, period int",
    )
    roster = spark.createDataFrame(
        [(1, 1, "home"), (1, 2, "home"), (1, 3, "home"), (1, 4, "home"), (1, 4, "away"), (1, 5, "away"), (1, 5, "away")],
        "match_id long, trackable_object long, team_id string",
    )
    got = {(r["match_id"], r["bucket"], r["team_id"]): r for r in as_dicts(spread.team_compactness(spatial, roster))}

    def mean_distance(points):
        cx = sum(p[0] for p in points) / len(points)
        cy = sum(p[1] for p in points) / len(points)
        return sum(math.dist(p, (cx, cy)) for p in points) / len(points)

    want = {
        (1, 0, "home"): ([(1.0, 0.0), (4.0, 3.0), (-1.0, -1.0)], "0-2"),
        (1, 0, "away"): ([(-1.0, -1.0)], "0-2"),
        (1, 1, "away"): ([(1.0, 1.0)], "2-4"),
    }
    assert got.keys() == want.keys()
    for k, (points, label) in want.items():
        assert got[k]["players"] == len(points)
        assert got[k]["compactness"] == pytest.approx(mean_distance(points), rel=1e-12, abs=1e-12)
        assert got[k]["spread_class"] == label


def test_pitch_control_share_on_made_up_positions(spark):
    rows = [
        # home defends x < 0 in period 1 and x > 0 in period 2; away the other way round
        (1, 10.0, 1, -20.0, 0.0, 1),
        (1, 20.0, 1, 5.0, 0.0, 1),
        (1, 20.0, 2, -30.0, 1.0, 1),
        (1, 310.0, 2, 0.0, 1.0, 1),
        (1, 15.0, 3, 25.0, 0.0, 1),
        (1, 320.0, 3, -2.0, 0.0, 1),
        (1, 2800.0, 1, 30.0, 0.0, 2),
        (1, 2810.0, 1, -4.0, 0.0, 2),
        (1, 2800.0, 3, -30.0, 0.0, 2),
        # unlocated, pre-match, unrostered and ball samples are left out
        (1, 30.0, 2, None, 3.0, 1),
        (1, -5.0, 2, 40.0, 0.0, 1),
        (1, 30.0, 7, 40.0, 0.0, 1),
        (1, 30.0, 55, 40.0, 0.0, 1),
        # a team whose mean x sits on the centre line has no side
        (2, 10.0, 4, -10.0, 0.0, 1),
        (2, 20.0, 4, 10.0, 0.0, 1),
    ]
    spatial = spark.createDataFrame(
        rows, "match_id long, timestamp double, trackable_object long, x double, y double, period int"
    )
    roster = [(1, 1, "home"), (1, 2, "home"), (1, 3, "away"), (2, 4, "home")]
    got = {
        (r["match_id"], r["bucket"], r["team_id"]): r
        for r in as_dicts(
            movement.pitch_control_share(
                spatial, spark.createDataFrame(roster, "match_id long, trackable_object long, team_id string")
            )
        )
    }

    team_of = {(m, o): t for m, o, t in roster}
    kept = [r for r in rows if r[3] is not None and r[4] is not None and r[1] >= 0 and (r[0], r[2]) in team_of]
    mean_x = defaultdict(list)
    for m, ts, o, x, y, p in kept:
        mean_x[(m, team_of[(m, o)], p)].append(x)
    want = defaultdict(lambda: [0, 0, 0])
    for m, ts, o, x, y, p in kept:
        team = team_of[(m, o)]
        side = sum(mean_x[(m, team, p)])
        cell = want[(m, int(ts // 300), team)]
        cell[0] += 1
        if side != 0:
            cell[2] += 1
            cell[1] += (x > 0) if side < 0 else (x < 0)
    assert got.keys() == want.keys()
    for k, (n, opp, sided) in want.items():
        assert got[k]["samples"] == n
        assert got[k]["share"] == (opp / sided if sided else None)
    assert got[(1, 0, "home")]["share"] == pytest.approx(1 / 3)
    assert got[(1, 9, "home")]["share"] == 0.5
    assert got[(2, 0, "home")]["share"] is None


def test_approximate_aggregates_within_bounds(odd):
    spatial = facts.spatial_fact(odd["df_frames"])
    exact = defaultdict(set)
    xs = defaultdict(list)
    for r in odd["spatial"]:
        exact[r["match_id"]].add(r["trackable_object"])
        if r["x"] is not None and r["y"] is not None:
            xs[(r["match_id"], r["trackable_object"])].append(r["x"])
    for r in as_dicts(movement.approx_objects_per_match(spatial)):
        assert abs(r["objects"] - len(exact[r["match_id"]])) <= 0.05 * len(exact[r["match_id"]])
    for r in as_dicts(movement.approx_position_quantiles(spatial)):
        values = sorted(xs[(r["match_id"], r["trackable_object"])])
        n = len(values)
        assert r["located"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r["median_x"]]
        target = math.ceil(n / 2)
        assert min(abs(rank - target) for rank in ranks) <= math.ceil(0.01 * n)


def test_unrostered_objects_exclude_roster_and_ball(spark, odd, odd_dir):
    first = documents.first_match_documents(spark.read.parquet(f"{odd_dir}/match_documents.parquet"))
    roster = {(r["match_id"], r["trackable_object"]) for r in as_dicts(documents.roster_objects(first))}
    spatial = facts.spatial_fact(odd["df_frames"])
    got = {(r["match_id"], r["trackable_object"]): r["samples"] for r in as_dicts(movement.unrostered_objects(spatial, documents.roster_objects(first)))}
    want = defaultdict(int)
    for r in odd["spatial"]:
        key = (r["match_id"], r["trackable_object"])
        if r["trackable_object"] != 55 and key not in roster:
            want[key] += 1
    assert got == dict(want)
