"""Similar movement against a full comparison of all paths."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from tests import model
from tests.conftest import as_dicts, parquet_rows
from touchline.operators import similarity
from touchline.plans import jobs
from touchline.session import new_work_dir


def warped(a, b):
    """Least sum of distances over all ordered pairings, point pair by point pair."""
    table = {}
    for i, p in enumerate(a):
        for j, q in enumerate(b):
            before = [table[k] for k in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if k in table]
            table[i, j] = math.dist(p, q) + min(before, default=0.0)
    return table[len(a) - 1, len(b) - 1]


def nearest_by_comparison(paths, places=5):
    away = {}
    for a in paths:
        for b in paths:
            if a[1] != b[1]:
                away[a, b] = away[b, a] if (b, a) in away else warped(paths[a], paths[b])
    return {a: sorted((away[a, b], *b) for b in paths if a[1] != b[1])[:places] for a in paths}


def check(found, paths):
    got = defaultdict(dict)
    for row in as_dicts(found):
        key = row["match_id"], row["player_id"]
        assert row["place"] not in got[key]
        got[key][row["place"]] = row["distance"], row["similar_match_id"], row["similar_player_id"]
    want = {key: near for key, near in nearest_by_comparison(paths).items() if near}
    assert got.keys() == want.keys()
    for key, near in want.items():
        assert [got[key][place + 1] for place in range(len(got[key]))] == [(pytest.approx(d), *who) for d, *who in near]


def test_nearest_of_made_up_paths(spark):
    random = np.random.default_rng(8)
    paths = {}
    for player in range(40):
        centre = random.uniform([-45, -30], [45, 30])
        for match in range(1 + player % 3):
            size = int(random.integers(3, 14))
            paths[match, player] = [tuple(p) for p in (centre + random.normal(0, 4, (size, 2))).round(1).tolist()]
    # The same path in several matches, so that places tie, and one player who fills a corner of the pitch alone.
    paths |= {(match, player): paths[0, 3] for match in (5, 6) for player in (90, 91, 92)}
    paths |= {(match, 99): [(50.0, 33.0 + match / 100)] * 5 for match in range(12)}
    rows = [(*key, *map(list, zip(*path))) for key, path in paths.items()]
    found = similarity.similar_movement(spark.createDataFrame(rows, similarity.PATH), new_work_dir(spark, "similar"))
    check(found, paths)


def test_few_or_no_paths(spark):
    for rows in ([], [(1, 1, [0.0, 1.0], [0.0, 1.0]), (2, 1, [0.0, 1.0], [0.0, 1.0])]):
        found = similarity.similar_movement(spark.createDataFrame(rows, similarity.PATH), new_work_dir(spark, "similar"))
        assert found.isEmpty()


def test_players_who_share_or_change_objects_are_left_out(spark):
    # Player 1 is alone on object 11; 2 and 3 share one, 4 has two, 5 is on two teams, and an unnamed entry shares 6's.
    rows = [(1, 1, 11, 7), (1, 1, 11, 7), (1, 2, 12, 7), (1, 3, 12, 7), (1, 4, 13, 7), (1, 4, 14, 7), (1, 5, 15, 7), (1, 5, 15, 8)]
    rows += [(1, 6, 16, 7), (1, None, 16, 7), (1, 8, None, 7), (2, 2, 12, 7)]
    roster = spark.createDataFrame(rows, "match_id long, player_id long, trackable_object long, team_id long")
    found = {(r["match_id"], r["player_id"]) for r in as_dicts(similarity.single_players(roster))}
    assert found == {(1, 1), (2, 2)}


def test_similar_movement_of_matches(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ends = {r["match_id"]: r for r in parquet_rows(folder, "pitch_ends")}
    objects, teams, owners = defaultdict(set), defaultdict(set), defaultdict(set)
    for doc in model.first_documents(parquet_rows(folder, "match_documents")):
        for player in model.roster(doc):
            key = doc["id"], player["id"]
            if player["trackable_object"] is not None:
                objects[key].add(player["trackable_object"])
                owners[doc["id"], player["trackable_object"]].add(player["id"])
            teams[key].add(player["team_id"])
    who = {}
    for (match, player), held in objects.items():
        if len(held) == 1 and len(teams[match, player]) == 1 and len(owners[match, min(held)]) == 1:
            who[match, min(held)] = player, min(teams[match, player])
    places = defaultdict(list)
    for row in model.spatial_fact(model.frames(parquet_rows(folder, "feed_lines"))):
        match, period = row["match_id"], row["period"]
        left = ends.get(match, {}).get(f"left_team_period_{period}")
        if (match, row["trackable_object"]) in who and left is not None and row["x"] is not None and row["y"] is not None:
            player, team = who[match, row["trackable_object"]]
            turn = 1 if team == left else -1
            places[match, player, period, row["timestamp"] // 120].append((turn * row["x"], turn * row["y"]))
    paths = defaultdict(list)
    for (match, player, *_), each in sorted(places.items()):
        paths[match, player].append(tuple(map(fmean, zip(*each))))
    paths = {key: path for key, path in paths.items() if len(path) >= 20}
    assert len(paths) > 5
    check(jobs.similar_movement(spark, folder), paths)
