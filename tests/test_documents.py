"""Document-level jobs on small documents made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tests.conftest import as_dicts
from touchline.operators import history, quality
from touchline.schemas import MATCH_DOCUMENT
from touchline.sources import documents


def doc(match_id, received, home=("North Town", "NOR"), score=(1, 0), when="2026-09-01T15:00:00Z", players=None):
    return dict(
        source_file=f"metadata/{match_id}_metadata.json", received_at=received, id=match_id,
        home_team_score=score[0], away_team_score=score[1], date_time=when,
        stadium={"name": "Park"}, competition_edition={"name": "League"}, competition_round={"name": "Round 1"},
        home_team={"id": 1, "name": home[0], "short_name": "North", "acronym": home[1]},
        away_team={"id": 2, "name": "South City", "short_name": "South", "acronym": None},
        home_team_coach=None, away_team_coach={"first_name": "Sam", "last_name": None},
        players=players or [],
    )


@pytest.fixture()
def docs(spark):
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("received_at", T.TimestampType()), *MATCH_DOCUMENT.fields])
    t0 = dt.datetime(2026, 9, 2, 10, 0)
    rows = [
        doc(100, t0),
        doc(100, t0),  # landed twice, identical
        doc(100, t0 + dt.timedelta(hours=5), score=(2, 0)),  # a later correction of the score
        doc(101, t0 + dt.timedelta(days=7), home=("North Town FC", "NOR"), when="2026-09-08T15:00:00+02:00"),
        doc(102, t0 + dt.timedelta(days=14), when="2026-09-15 15:00:00", score=(0, 0)),
    ]
    return spark.createDataFrame(rows, schema)


def test_metadata_corrections_names_changed_fields(docs):
    got = as_dicts(quality.metadata_corrections(docs))
    assert len(got) == 1
    row = got[0]
    assert row["match_id"] == 100 and row["deliveries"] == 2
    assert row["changed"] == ["home_team_score"]
    assert row["first_received"] < row["last_received"]


def test_first_documents_take_the_earliest_delivery(docs):
    first = {r["id"]: r["home_team_score"] for r in as_dicts(documents.first_match_documents(docs))}
    assert first == {100: 1, 101: 1, 102: 0}


def test_team_history_versions_on_rename_and_return(docs):
    versions = [(r["name"], r["valid_from"], r["valid_to"]) for r in sorted(as_dicts(history.team_history(documents.first_match_documents(docs))), key=lambda r: (r["id"], r["valid_from"])) if r["id"] == 1]
    assert [v[0] for v in versions] == ["North Town", "North Town FC", "North Town"]
    assert versions[0][2] == versions[1][1] and versions[1][2] == versions[2][1] and versions[2][2] is None


def test_standings_count_the_first_delivery(docs):
    table = {r["team_id"]: r for r in as_dicts(history.standings(documents.first_match_documents(docs)))}
    assert table[1]["played"] == 3 and table[1]["won"] == 2 and table[1]["drawn"] == 1 and table[1]["points"] == 7
    assert table[2]["lost"] == 2 and table[2]["goals_against"] == 2
