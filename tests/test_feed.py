from tests import model
from tests.conftest import as_dicts, parquet_rows
from touchline.sources import feed

# Made-up feed lines for the test, broken in the ways a landing can break them.
LINES = [
    '{"data":[],"possession":{"group":null,"trackable_object":null},"frame":0,"timestamp":null,"period":null}',
    '{"data":[{"trackable_object":1,"x":NaN,"y":2.0}],"possession":{"trackable_object":5,"group":"home team"},"frame":1,"timestamp":"00:00:01.00","period":1,"extra":{"k":[1,2]}}',
    "",
    "   ",
    "\ufeff" + '{"data":[],"frame":2}',
    "{'data':[],'frame':3}",
    '{"data":[{"trackable_object":1,"x":1.0',
    '{"frame":4} trailing',
    '{"frame":5}{"frame":6}',
    '{"frame":7},{"frame":8}',
    "[1,2]",
    "null",
    '{"frame":9,"data":[{"trackable_object":1,"x":Infinity,"y":0.0}]}',
    '{"frame":10,"timestamp":"12:03.40","period":2}',
    "{}",
]


def landed(spark, lines, source="tracking/777_tracking.txt"):
    rows = [(source, i + 1, None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, received_at timestamp, line string")


def test_good_and_bad_lines_follow_strict_json(spark):
    df = landed(spark, LINES)
    rejects = {r["line_no"]: r["reason"] for r in as_dicts(feed.reject_feed_lines(df))}
    expected = {i + 1: model.reason(line) for i, line in enumerate(LINES) if model.reason(line) is not None}
    assert rejects == expected
    good = as_dicts(feed.parse_feed_lines(feed.good_frames(df)))
    assert sorted(r["line_no"] for r in good) == [1, 2, 14, 15]
    by_line = {r["line_no"]: r for r in good}
    assert by_line[2]["possession_group"] == "home team" and by_line[2]["possession_object"] == 5
    assert by_line[2]["clock_seconds"] == 1.0 and by_line[2]["match_id"] == 777
    assert by_line[14]["clock"] == "12:03.40" and by_line[14]["clock_seconds"] is None
    assert by_line[15]["n_objects"] == 0


def test_nan_coordinate_becomes_null(spark):
    obs = as_dicts(feed.tracking_observations(feed.good_frames(landed(spark, LINES[:2]))))
    located = [r for r in obs if r["trackable_object"] == 1]
    assert located[0]["x"] is None and located[0]["y"] == 2.0
    empty = [r for r in obs if r["line_no"] == 1]
    assert len(empty) == 1 and empty[0]["trackable_object"] is None


def test_odd_feed_matches_model(spark, odd_dir):
    rows = parquet_rows(odd_dir, "feed_lines")
    df = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    got_rejects = {(r["source_file"], r["line_no"]): r["reason"] for r in as_dicts(feed.reject_feed_lines(df))}
    assert got_rejects == model.rejects(rows)
    frames = model.frames(rows)
    got = as_dicts(feed.parse_feed_lines(feed.good_frames(df)))
    cols = feed.FRAME_COLUMNS
    assert sorted(tuple(r[c] for c in cols) for r in got) == sorted(tuple(f[c] for c in cols) for f in frames)
    assert len(got) + len(got_rejects) == len(model.distinct_lines(rows))


def test_observations_count_each_distinct_line_once(spark, odd_dir):
    rows = parquet_rows(odd_dir, "feed_lines")
    df = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    expected = sum(max(1, len(f["data"])) for f in model.frames(rows))
    assert feed.tracking_observations(feed.good_frames(df)).count() == expected


def test_match_end_time_includes_empty_frames(spark, odd_dir):
    rows = parquet_rows(odd_dir, "feed_lines")
    df = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    got = {r["match_id"]: r["end_seconds"] for r in as_dicts(feed.match_end_time(feed.good_frames(df)))}
    assert got == model.match_end(model.frames(rows))


def test_bracket_and_quoted_tokens(spark):
    lines = ['{"frame":4}] trailing', '{"frame":9,"note":"a, INF ,b"}', '{"frame":9,"x\\"":[INF]}', '{"frame":1}\r']
    good = feed.parse_feed_lines(feed.good_frames(landed(spark, lines)))
    assert sorted(r["line_no"] for r in as_dicts(good)) == [2, 4]
