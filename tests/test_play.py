"""Passes, pressure, peak distance, resampled tracks and the season report against direct Python computations."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from tests import model
from tests.conftest import as_dicts, parquet_rows
from touchline.operators import movement, possession
from touchline.plans import jobs


def test_pass_network(spark, odd_dir, odd):
    spells = as_dicts(possession.possession_spells(jobs.Inputs(spark, odd_dir).distinct_frames))
    by_period = defaultdict(list)
    for spell in sorted(spells, key=lambda s: (s["start_seconds"], s["start_frame"])):
        if team := odd["teams"].get((spell["match_id"], spell["holder"])):
            by_period[spell["match_id"], spell["period"]].append((team, spell["holder"]))
    want = Counter()
    for (match, _), held in by_period.items():
        want.update((match, a[0], a[1], b[1]) for a, b in pairwise(held) if a[0] == b[0] and a[1] != b[1])
    got = as_dicts(jobs.pass_network(spark, odd_dir))
    assert {(r["match_id"], r["team_id"], r["from_object"], r["to_object"]): r["passes"] for r in got} == want
    assert want


def test_holder_pressure(spark, odd_dir, odd):
    per_frame = {}
    for frame in sorted(odd["frames"], key=lambda f: f["line_no"]):
        if frame["period"] is not None and frame["clock_seconds"] is not None:
            per_frame.setdefault((frame["match_id"], frame["frame"]), frame)
    want = defaultdict(list)
    number = lambda value: value is not None and not math.isnan(value)
    for (match, _), frame in per_frame.items():
        holder = frame["possession_object"]
        team = odd["teams"].get((match, holder))
        places = [(t.get("trackable_object"), t.get("x"), t.get("y")) for t in frame["data"] or []]
        places = [place for place in places if number(place[1]) and number(place[2])]
        own = [place[1:] for place in places if place[0] == holder]
        others = [place[1:] for place in places if odd["teams"].get((match, place[0]), team) != team]
        if team is not None and own and others:
            want[match, team, holder].append(round(min(math.dist(a, b) for a in own for b in others), 2))
    got = {(r["match_id"], r["team_id"], r["holder"]): r for r in as_dicts(jobs.holder_pressure(spark, odd_dir))}
    assert got.keys() == want.keys() and want
    for key, gaps in want.items():
        assert got[key]["frames"] == len(gaps)
        assert got[key]["mean_gap"] == pytest.approx(fmean(gaps), abs=0.011)
        assert got[key]["pressed_share"] == pytest.approx(sum(gap <= 3 for gap in gaps) / len(gaps))


def longest(path, seconds):
    """The greatest length of any run of points within so many seconds."""
    best = 0.0
    for start, first in enumerate(path):
        length = 0.0
        for a, b in pairwise(path[start:]):
            if b[0] - first[0] >= seconds + 1e-6:
                break
            length += math.dist(a[1:], b[1:])
            best = max(best, length)
    return best


@pytest.mark.parametrize("seconds", [300, 7])
def test_peak_distance(spark, odd_dir, odd, seconds):
    want = defaultdict(dict)
    for (match, tracked, period), path in odd["paths"].items():
        if tracked != 55:
            want[match, tracked][period] = longest(path, seconds)
    got = as_dicts(movement.peak_distance(jobs.Inputs(spark, odd_dir).spatial, seconds))
    assert len(got) == len(want)
    for row in got:
        key = row["match_id"], row["trackable_object"]
        assert row["peak_distance"] == pytest.approx(max(want[key].values()), abs=1e-6)
        path = odd["paths"][*key, row["period"]]
        rest = [point for point in path if 0 <= point[0] - row["start_seconds"] < seconds + 1e-6]
        assert rest[0][0] == row["start_seconds"]
        assert longest(rest, seconds) == pytest.approx(row["peak_distance"], abs=1e-6)


def test_resampled_tracks(spark, odd_dir, odd):
    want = {}
    for key, path in odd["paths"].items():
        want |= {(*key, int(clock)): (x, y) for clock, x, y in path if clock == int(clock)}
        for (before, *start), (after, *end) in pairwise(path):
            if after - before < 10 + 1e-6:
                for second in range(math.floor(before) + 1, math.ceil(after)):
                    part = (second - before) / (after - before)
                    want[*key, second] = tuple(a + (b - a) * part for a, b in zip(start, end))
    got = as_dicts(jobs.resampled_tracks(spark, odd_dir))
    assert len(got) == len(want)
    for row in got:
        key = row["match_id"], row["trackable_object"], row["period"], row["second"]
        assert (row["x"], row["y"]) == pytest.approx(want[key], abs=1e-9)


def test_team_season_report(spark, odd_dir, odd):
    share = {(r["match_id"], r["team_id"]): r["share"] for r in as_dicts(jobs.possession_share(spark, odd_dir))}
    distance, spread = Counter(), defaultdict(list)
    for row in as_dicts(jobs.player_match_report(spark, odd_dir)):
        distance[row["match_id"], row["team_id"]] += row["distance"]
    for row in as_dicts(jobs.spread_by_team(spark, odd_dir)):
        if row["spread"] is not None:
            spread[row["match_id"], row["team_id"]].append(row["spread"])
    want = defaultdict(list)
    for doc in odd["docs"]:
        competition = (doc["competition_edition"] or {}).get("name")
        for side, other in (("home", "away"), ("away", "home")):
            team = (doc[f"{side}_team"] or {}).get("id")
            if team is None or competition is None:
                continue
            scores = doc[f"{side}_team_score"], doc[f"{other}_team_score"]
            points = 0 if None in scores else 3 * (scores[0] > scores[1]) + (scores[0] == scores[1])
            key = doc["id"], team
            values = points, share.get(key), distance[key] or None, fmean(spread[key]) if spread[key] else None
            want[competition, team, side].append(values)
            want[competition, team, "all"].append(values)
    got = {(r["competition"], r["team_id"], r["venue"]): r for r in as_dicts(jobs.team_season_report(spark, odd_dir))}
    assert got.keys() == want.keys()
    for key, entries in want.items():
        row, (points, *means) = got[key], zip(*entries)
        assert (row["matches"], row["points"]) == (len(entries), sum(points))
        for name, values in zip(("possession", "distance", "spread"), means):
            known = [value for value in values if value is not None]
            assert row[name] == (pytest.approx(fmean(known)) if known else None)


def test_turnovers(spark, odd_dir, odd):
    want, by_period = {}, defaultdict(list)
    spells = as_dicts(possession.possession_spells(jobs.Inputs(spark, odd_dir).distinct_frames))
    for spell in sorted(spells, key=lambda s: (s["start_seconds"], s["start_frame"])):
        by_period[spell["match_id"], spell["period"]].append(odd["teams"].get((spell["match_id"], spell["holder"])))
    for key, teams in by_period.items():
        held = [team for team in teams if team is not None]
        want[key] = len(teams), len(held), sum(a != b for a, b in pairwise(held))
    got = as_dicts(jobs.possession_turnovers(spark, odd_dir))
    assert {(r["match_id"], r["period"]): (r["spells"], r["team_spells"], r["turnovers"]) for r in got} == want


def test_rule_breakers_are_stored(spark, odd_dir):
    stored = jobs.reject_star_rows(spark, odd_dir)
    assert stored.inputFiles()
    found = jobs.Inputs(spark, odd_dir).star().violations()
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, found.collect()))


def test_rejected_lines_are_stored_with_a_count_per_file(spark, odd_dir):
    rejects = jobs.reject_feed_lines(spark, odd_dir)
    folder = rejects.inputFiles()[0].rsplit("/lines/", 1)[0]
    counts = {r["source_file"]: r["rejected_lines"] for r in spark.read.parquet(f"{folder}/per_file").collect()}
    want = Counter(file for file, _ in model.rejects(parquet_rows(odd_dir, "feed_lines")))
    assert counts == want
