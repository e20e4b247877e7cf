"""The star-schema load: created tables, quarantine, append-only ids, reruns."""

import pytest
from pyspark.sql import functions as F

from touchline.plans import load
from touchline.schemas import STORED, TABLE_ORDER
from touchline.sources import tables


@pytest.fixture()
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


def test_load_twice_writes_nothing_the_second_time(spark, odd_dir, warehouse):
    feed_lines, docs = tables.feed_lines(spark, odd_dir), tables.match_documents(spark, odd_dir)
    load.seed_table(spark, warehouse, "team_dim", tables.warehouse_teams(spark, odd_dir))
    first = {r["table_name"]: r for r in load.load_star_schema(spark, feed_lines, docs, warehouse).collect()}
    assert set(first) == set(TABLE_ORDER)
    assert first["spatial_fact"]["rows_written"] > 0
    second = {r["table_name"]: r for r in load.load_star_schema(spark, feed_lines, docs, warehouse).collect()}
    assert all(r["rows_written"] == 0 for r in second.values())
    assert {t: r["rows_rejected"] for t, r in second.items()} == {t: r["rows_rejected"] for t, r in first.items()}
    for row in load.stored_summary(spark, warehouse).collect():
        assert row["rows_stored"] == row["distinct_ids"]


def test_stored_types_and_no_nulls_in_required_columns(spark, odd_dir, warehouse):
    load.load_star_schema(spark, tables.feed_lines(spark, odd_dir), tables.match_documents(spark, odd_dir), warehouse)
    for table in TABLE_ORDER:
        stored = load.read_stored(spark, warehouse, table)
        assert [(f.name, f.dataType) for f in stored.schema.fields] == [(f.name, f.dataType) for f in STORED[table].fields]
        required = [f.name for f in STORED[table].fields if not f.nullable]
        nulls = stored.where(" OR ".join(f"{c} IS NULL" for c in required)).count()
        assert nulls == 0, table


def test_stored_rows_are_never_updated(spark, odd_dir, warehouse):
    stored = tables.warehouse_teams(spark, odd_dir)
    renamed = stored.withColumn("name", F.concat(F.lit("Old "), F.col("name")))
    load.seed_table(spark, warehouse, "team_dim", renamed)
    load.load_star_schema(spark, tables.feed_lines(spark, odd_dir), tables.match_documents(spark, odd_dir), warehouse, tables=["team_dim"])
    kept = load.read_stored(spark, warehouse, "team_dim").join(stored.select("id"), "id")
    assert kept.where(~F.col("name").startswith("Old ")).count() == 0


def test_quarantine_is_not_repeated_by_reruns(spark, odd_dir, warehouse):
    feed_lines, docs = tables.feed_lines(spark, odd_dir), tables.match_documents(spark, odd_dir)
    load.load_star_schema(spark, feed_lines, docs, warehouse, tables=["team_dim"])
    once = spark.read.parquet(load.table_path(warehouse, load.QUARANTINE)).count()
    load.load_star_schema(spark, feed_lines, docs, warehouse, tables=["team_dim"])
    assert spark.read.parquet(load.table_path(warehouse, load.QUARANTINE)).count() == once > 0


def test_observations_are_not_cached(spark, odd_dir):
    lines, docs = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("feed_lines", "match_documents"))
    inputs = load.StarInputs.of(lines, docs).persist()
    try:
        assert inputs.player_info.storageLevel.useMemory and not inputs.observations.storageLevel.useMemory
    finally:
        inputs.unpersist()
