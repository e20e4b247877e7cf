"""Metadata files made up for the test, some of them damaged."""

import json

import pytest

from touchline.plans import jobs
from touchline.sources import documents

GOOD = {
    "id": 5, "home_team_score": 1, "date_time": None, "stadium": {"name": " Ünï  \"Park\" "}, "home_team": {"id": 1, "name": "A"},
    "away_team": None, "unknown": [1, {"id": 3}],
    "players": [{"id": 7, "player_role": None, "goal": 1}, {"id": 7, "player_role": {"name": "Keeper"}}, None],
}
FILES = {
    "good": json.dumps(GOOD, indent=2), "empty_object": "{}", "no_players": ' \n{"id": 6, "players": null}\n\n',
    "cut": json.dumps(GOOD, indent=2)[:100], "cut_at_end": json.dumps(GOOD)[:-1], "blank": " \n", "list": json.dumps([GOOD]),
    "two": json.dumps(GOOD) * 2, "two_listed": f"{json.dumps(GOOD)},{json.dumps(GOOD)}", "trailing": json.dumps(GOOD) + " x", "null": "null",
    "number": "5", "quotes": "{'id': 5}", "closing": json.dumps(GOOD) + "]", "infinite": '{"id": 5, "home_team_score": NaN}',
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / ("deep" if name == "good" else ".") / f"{name}_metadata.json"
        path.parent.mkdir(exist_ok=True)
        path.write_text(text, encoding="utf-8")
    (tmp_path / "other.json").write_text("{}")
    return str(tmp_path)


def test_only_whole_documents_are_read(spark, folder):
    found, rejects = documents.read_metadata_files(spark, folder)
    names = {row["source_file"].rsplit("/", 1)[1].removesuffix("_metadata.json"): row for row in found.collect()}
    assert set(names) == {"good", "empty_object", "no_players"}
    good = names["good"]
    assert good["stadium"]["name"] == GOOD["stadium"]["name"] and good["away_team"] is None
    assert [player and player["id"] for player in good["players"]] == [7, 7, None]
    reasons = {row["source_file"].rsplit("/", 1)[1].removesuffix("_metadata.json"): row["reason"] for row in rejects.collect()}
    assert reasons == {name: "blank" if not text.strip() else "malformed" for name, text in FILES.items() if name not in names}


def test_job_stores_the_rejected_paths(spark, folder, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, purpose: str(tmp_path / purpose))
    overview = {row["match_id"]: row for row in jobs.read_metadata_files(spark, folder).collect()}
    assert set(overview) == {5, 6, None}
    assert (overview[5]["players"], overview[6]["players"], overview[5]["home_team_id"]) == (3, 0, 1)
    assert spark.read.parquet(str(tmp_path / "metadata_rejects/files")).count() == len(FILES) - 3
