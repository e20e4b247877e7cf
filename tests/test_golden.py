"""A hand-checked match: eight feed lines and a five-player roster, all made up for the test."""

import datetime as dt

import pytest

from tests.conftest import as_dicts
from touchline.operators import facts, spread
from touchline.sources import documents, feed

GOLDEN_FEED = [
    '{"frame":0,"period":null,"timestamp":null,"possession":{"group":null,"trackable_object":null},"data":[]}',
    '{"frame":1,"period":1,"timestamp":"00:00:00.00","possession":{"group":"home team","trackable_object":101},"data":[{"trackable_object":101,"x":0.0,"y":0.0},{"trackable_object":102,"x":3.0,"y":0.0},{"trackable_object":201,"x":0.0,"y":4.0},{"trackable_object":55,"x":1.0,"y":1.0,"z":0.5},{"x":9.0,"y":9.0}]}',
    '{"frame":2,"period":1,"timestamp":"00:01:59.50","possession":{"group":"away team","trackable_object":101},"data":[{"trackable_object":101,"x":0.0,"y":0.0},{"trackable_object":101,"x":0.0,"y":0.0},{"trackable_object":102,"x":null,"y":null}]}',
    '{"frame":3,"period":1,"timestamp":',
    '{"frame":4,"period":1,"timestamp":"00:02:00.00","possession":{"group":"home team","trackable_object":null},"data":[{"trackable_object":101,"x":5.0,"y":5.0}]}',
    '{"frame":5,"period":1,"timestamp":"00:45:10.00","possession":{"group":"away team","trackable_object":201},"data":[{"trackable_object":101,"x":0.0,"y":0.0},{"trackable_object":201,"x":6.0,"y":8.0}]}',
    '{"frame":6,"period":2,"timestamp":"00:45:10.00","possession":{"group":"away team","trackable_object":201},"data":[{"trackable_object":101,"x":0.0,"y":0.0}]}',
    '{"frame":7,"period":2,"timestamp":"01:30:00.50","possession":{"group":"home team","trackable_object":999},"data":[]}',
]


def player(pid, obj, team, first, last, role, start, end, goal=0, yellow=0, injured=False):
    return dict(id=pid, trackable_object=obj, team_id=team, first_name=first, last_name=last, short_name=f"{first}. {last}",
                birthday="1995-01-01", gender="male", player_role={"name": role}, start_time=start, end_time=end,
                goal=goal, yellow_card=yellow, red_card=0, injured=injured, own_goal=0)


GOLDEN_DOCUMENT = dict(
    source_file="metadata/10000_metadata.json",
    received_at=dt.datetime(2024, 1, 2, 10, 0, 0),
    id=10000, home_team_score=1, away_team_score=0, date_time="2024-01-01T15:00:00Z",
    stadium={"name": "North Park"}, competition_edition={"name": "League 2024"}, competition_round={"name": "Round 1"},
    home_team={"id": 1, "name": "North Town", "short_name": "North", "acronym": "NOR"},
    away_team={"id": 2, "name": "South City", "short_name": "South", "acronym": None},
    home_team_coach={"first_name": "Alex", "last_name": "Stone"}, away_team_coach={"first_name": "Sam", "last_name": "River"},
    players=[
        player(1, 101, 1, "A", "One", "Center Forward", "00:00:00", None, goal=1),
        player(2, 102, 1, "B", "Two", "Left Back", "00:00:00", "01:00:00", yellow=1, injured=True),
        player(3, 103, 1, "C", "Three", "Left Back", "01:00:00", None),
        player(4, 201, 2, "D", "Four", "Goalkeeper", "00:00:00", None),
        player(5, 202, 2, "E", "Five", "Substitute", None, None),
    ],
)


@pytest.fixture(scope="module")
def golden(spark):
    from touchline.schemas import MATCH_DOCUMENT
    from pyspark.sql import types as T

    lines = spark.createDataFrame(
        [("tracking/10000_tracking.txt", i + 1, None, line) for i, line in enumerate(GOLDEN_FEED)],
        "source_file string, line_no bigint, received_at timestamp, line string",
    )
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("received_at", T.TimestampType()), *MATCH_DOCUMENT.fields])
    docs = spark.createDataFrame([GOLDEN_DOCUMENT], schema)
    frames = feed.good_frames(lines)
    first = documents.first_match_documents(docs)
    info = documents.player_info(first, feed.match_end_time(frames))
    return dict(lines=lines, frames=frames, first=first, info=info, spatial=facts.spatial_fact(frames))


def test_counts(golden):
    assert feed.parse_feed_lines(golden["frames"]).count() == 7
    assert feed.reject_feed_lines(golden["lines"]).count() == 1
    assert feed.tracking_observations(golden["frames"]).count() == 14
    assert as_dicts(feed.match_end_time(golden["frames"])) == [{"match_id": 10000, "end_seconds": 5400.5}]


def test_seconds_played_and_performance(golden):
    info = sorted(as_dicts(golden["info"]), key=lambda r: r["player_id"])
    assert [r["seconds_played"] for r in info] == [5400.5, 3600.0, 1800.5, 5400.5, 0.0]
    perf = sorted(as_dicts(facts.player_performance_fact(golden["info"])), key=lambda r: r["player_id"])
    assert [r["seconds_played"] for r in perf] == [5401, 3600, 1801, 5401, 0]
    assert perf[0]["id"] == "ded30be20918a08e3300ef460badbf6257d8afd9008d10a5d25c82fc39f482d4"


def test_spatial_and_possession(golden):
    spatial = as_dicts(golden["spatial"])
    assert len(spatial) == 10
    ids = {r["id"] for r in spatial}
    assert "725ee6a89ca5cdd54f80475c5c35e1af423586cbf4e4f4552ce0360297424f13" in ids
    assert "37170991dcd6d929d5e95a865540f682e4b779437284c11a37b2f3c0f71c16d6" in ids
    poss = sorted((r["trackable_object"], r["timestamp"], r["team_id"]) for r in as_dicts(facts.possession_fact(golden["frames"], golden["info"])))
    assert poss == [(101, 0.0, 1), (101, 119.5, 1), (201, 2710.0, 2)]
