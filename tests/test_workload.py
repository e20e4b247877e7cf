"""Workload over the last days, on made-up matches, and reports that read the feed once."""

from datetime import datetime, timedelta

import pytest

from tests.conftest import as_dicts
from tests.test_plans import plan_text
from touchline.plans import jobs, reports

START = datetime(2024, 3, 28, 20, 0)


def test_player_workload(spark):
    # Match 2 is one microsecond inside the week before match 3, match 1 exactly on its border.
    kickoffs = {3: START, 1: START - timedelta(days=7), 2: START - timedelta(days=7) + timedelta(microseconds=1)}
    kickoffs |= {4: START - timedelta(days=28), 5: None, 6: START}
    loads = [(1, 8, 1, 60, 10.0), (2, 8, 1, 100, 20.0), (3, 8, 1, 1, 0.5), (3, 8, 2, 2, 0.25), (4, 8, 1, 999, 999.0)]
    loads += [(5, 8, 1, 7, 7.0), (6, 9, 1, 0, 0.0), (6, None, 1, 5, 5.0)]
    players = spark.createDataFrame(loads, "match_id long, player_id long, team_id long, seconds_played int, distance double")
    matches = spark.createDataFrame(list(kickoffs.items()), "id long, date_played timestamp_ntz")
    got = {(r["match_id"], r["player_id"]): r for r in as_dicts(reports.player_workload(players, matches))}
    want = {}
    for match, player, *_ in loads:
        if player is None or kickoffs[match] is None:
            continue
        sums = []
        for days in (7, 28):
            near = [r for r in loads if r[1] == player and kickoffs[r[0]] and timedelta(0) <= kickoffs[match] - kickoffs[r[0]] < timedelta(days)]
            sums += [sum(r[3] for r in near), sum(r[4] for r in near)]
        want[match, player] = (*sums, sums[1] / (sums[3] / 4) if sums[3] else None)
    columns = ["seconds_7d", "distance_7d", "seconds_28d", "distance_28d", "load_ratio"]
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert [got[key][c] for c in columns] == [v if v is None else pytest.approx(v) for v in values]
        assert got[key]["kickoff"] == kickoffs[key[0]]


@pytest.mark.parametrize("name", ["match_summary", "player_match_report", "team_season_report", "player_workload"])
def test_reports_read_stored_observations_instead_of_parsing_again(spark, odd_dir, name):
    text = plan_text(getattr(jobs, name)(spark, odd_dir))
    assert "from_json" not in text and "feed_lines" not in text
