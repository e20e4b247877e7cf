"""The live loaders on small made-up feeds: late documents, and ids shared between matches."""

import json

import pytest

from touchline.operators import facts
from touchline.plans import load
from touchline.plans.stored import rows_that_could_clash
from touchline.sources import documents, feed


@pytest.fixture
def tables(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/feed_lines.parquet").where("line_no < 120")
    return lines, spark.read.parquet(f"{odd_dir}/match_documents.parquet")


def one_position(spark, match_id, z):
    frame = {"data": [{"trackable_object": 55, "x": 1.0, "y": 2.0, "z": z}], "frame": 1, "timestamp": "00:00:01.00", "period": 1}
    row = (f"tracking/{match_id}_tracking.txt", 1, None, json.dumps(frame))
    return spark.createDataFrame([row], "source_file string, line_no bigint, received_at timestamp, line string")


def test_stored_positions_are_told_apart_without_a_join(spark, tables):
    positions = feed.identified_positions(feed.good_frames(tables[0]))
    early = facts.spatial_fact_of(positions.where("timestamp < 5"))
    fresh = facts.with_spatial_ids(facts.first_positions(positions, early))
    assert "Join" not in fresh._jdf.queryExecution().executedPlan().toString()
    expected = facts.spatial_fact_of(positions).join(early.select("id"), "id", "left_anti")
    assert sorted(map(repr, fresh.collect())) == sorted(map(repr, expected.collect())) != []


def test_stored_rows_stay_where_they_are_read(spark, tables):
    positions = facts.spatial_fact(feed.good_frames(tables[0]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rows_that_could_clash(positions, positions.limit(5))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [match_id" in plan
