import pytest

from tests import model
from tests.conftest import as_dicts, parquet_rows
from touchline.operators import dimensions, facts, spread
from touchline.sources import documents, feed


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    feed_rows = parquet_rows(odd_dir, "feed_lines")
    doc_rows = parquet_rows(odd_dir, "match_documents")
    frames = model.frames(feed_rows)
    docs = model.first_documents(doc_rows)
    info = model.player_info(docs, model.match_end(frames))
    spatial = model.spatial_fact(frames)
    df_frames = feed.good_frames(spark.read.parquet(f"{odd_dir}/feed_lines.parquet"))
    df_first = documents.first_match_documents(spark.read.parquet(f"{odd_dir}/match_documents.parquet"))
    df_info = documents.player_info(df_first, feed.match_end_time(df_frames))
    return dict(frames=frames, docs=docs, info=info, spatial=spatial, df_frames=df_frames, df_first=df_first, df_info=df_info)


def keyed(rows, key="id"):
    return {r[key]: r for r in rows}


def test_spatial_fact_matches_model(odd):
    got = keyed(as_dicts(facts.spatial_fact(odd["df_frames"])))
    want = keyed(odd["spatial"])
    assert got.keys() == want.keys()
    assert got == want


def test_possession_fact_matches_model(odd):
    got = keyed(as_dicts(facts.possession_fact(odd["df_frames"], odd["df_info"])))
    want = keyed(model.possession_fact(odd["frames"], odd["info"]))
    assert got == want


def test_performance_fact_matches_model(odd):
    got = keyed(as_dicts(facts.player_performance_fact(odd["df_info"])))
    want = keyed(model.performance_fact(odd["info"]))
    assert got == want


def test_player_info_seconds_played(odd):
    got = sorted((r["match_id"], r["player_id"] or -1, r["start_seconds"] or -1, r["seconds_played"] if r["seconds_played"] is not None else -1)
                 for r in as_dicts(odd["df_info"]))
    want = sorted((r["match_id"], r["player_id"] or -1, r["start_seconds"] or -1, r["seconds_played"] if r["seconds_played"] is not None else -1)
                  for r in odd["info"])
    assert got == want


@pytest.mark.parametrize("count_once", [False, True])
def test_spread_matches_pairwise_sum(odd, count_once):
    spatial = facts.spatial_fact(odd["df_frames"])
    got = {(r["match_id"], r["bucket"]): (r["spread_class"], r["spread"]) for r in as_dicts(spread.spread_by_match(spatial, count_once))}
    want = model.spread(odd["spatial"], count_once)
    assert got.keys() == want.keys()
    for key, (label, value) in want.items():
        assert got[key][0] == label
        if value is None:
            assert got[key][1] is None
        else:
            assert got[key][1] == pytest.approx(value, rel=1e-9, abs=1e-9)


def test_team_dim_lowest_match_and_rules(odd):
    got = keyed(as_dicts(dimensions.team_dim(odd["df_first"])))
    want = {}
    for d in sorted(odd["docs"], key=lambda d: d["id"]):
        for t in (d["home_team"], d["away_team"]):
            if t is None or t["id"] is None or t["name"] is None or t["short_name"] is None:
                continue
            if len(t["name"]) > 255 or len(t["short_name"]) > 255 or (t["acronym"] is not None and len(t["acronym"]) > 10):
                continue
            want.setdefault(t["id"], dict(t))
    assert got == want


def test_match_dim_one_row_per_valid_document(odd):
    got = keyed(as_dicts(dimensions.match_dim(odd["df_first"])))
    assert set(got) <= {d["id"] for d in odd["docs"]}
    for row in got.values():
        assert all(v is not None for v in row.values())
