"""Physical plans of the main jobs: no Python evaluation, no cartesian product, no single-partition window."""

import re

import pytest

from touchline.operators import facts, movement
from touchline.plans import jobs, load
from touchline.sources import feed

JOBS = [
    "spatial_fact",
    "possession_fact",
    "player_performance_fact",
    "intensity_by_match",
    "spread_by_match",
    "spread_by_team",
    "possession_spells",
    "late_feed_lines",
    "distance_covered",
    "average_positions",
    "ball_speed",
    "team_compactness",
    "pitch_control_share",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_and_parallel(spark, odd_dir, name):
    text = plan_text(getattr(jobs, name)(spark, odd_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "SinglePartition" not in text


def test_feed_scan_reads_only_needed_columns(spark, odd_dir):
    text = plan_text(jobs.match_end_time(spark, odd_dir))
    schemas = [line.split("ReadSchema: ")[1] for line in text.splitlines() if "ReadSchema: " in line]
    assert schemas and all("received_at" not in s for s in schemas)


def shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_text(df))


def made_frames(spark, folder):
    return feed.good_frames(spark.read.parquet(f"{folder}/feed_lines.parquet"))


def test_positions_are_shuffled_once_and_without_ids(spark, odd_dir):
    keys = shuffle_keys(facts.spatial_fact(made_frames(spark, odd_dir)))
    assert len(keys) == 1 and "_stretch" in keys[0]


def test_partitions_of_positions_are_not_merged(spark, odd_dir):
    text = plan_text(facts.spatial_fact(made_frames(spark, odd_dir)))
    assert re.search(r"_stretch.*, REPARTITION_BY_NUM", text)


@pytest.mark.parametrize("name", ["surrogate_key_collisions", "reference_exact_hash_ids"])
def test_ids_are_compared_where_the_positions_lie(spark, odd_dir, name):
    keys = shuffle_keys(getattr(jobs, name)(spark, odd_dir))
    assert sum("_stretch" in key for key in keys) == 1


def test_path_points_are_shuffled_once(spark, odd_dir):
    distances = jobs.distance_covered(spark, odd_dir)
    distances.collect()
    run = plan_text(distances).split("Initial Plan")[0].splitlines()
    by_block = [line for line in run if "Exchange hashpartitioning(match_id" in line and "_block" in line.split("hashpartitioning(")[1].split(")")[0]]
    assert len([line for line in by_block if "ReusedExchange" not in line]) == 1


def test_player_report_reads_positions_as_often_as_distances_alone(spark, odd_dir):
    star = jobs.Inputs(spark, odd_dir).stored_star()
    distances = movement.distance_covered(star.builder("spatial_fact"))
    report = jobs.player_match_report(spark, odd_dir)
    assert sum("_stretch" in key for key in shuffle_keys(report)) == sum("_stretch" in key for key in shuffle_keys(distances))


def test_positions_are_sorted_by_object_first(spark, odd_dir):
    """Neighbours then share most columns, which makes the next shuffle of them smaller."""
    assert "SortAggregate(key=[trackable_object" in plan_text(facts.spatial_fact(made_frames(spark, odd_dir)))


def test_ids_are_counted_by_short_hashes(spark, tmp_path):
    load.create_tables(spark, str(tmp_path))
    keys = shuffle_keys(load.stored_summary(spark, str(tmp_path)))
    assert keys and not any(re.search(r"\bid#", key) and "xxhash64" not in key for key in keys)
