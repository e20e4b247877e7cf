"""Stored matches corrected by later documents. The later documents are made up for the test."""

import pytest
from pyspark.sql import functions as F

from touchline.operators import dimensions, facts
from touchline.plans import corrections, load
from touchline.plans.versions import VersionedStore
from touchline.sources import documents, feed, tables


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return tables.feed_lines(spark, folder).where("line_no < 150").persist(), tables.match_documents(spark, folder).persist()


@pytest.fixture(scope="module")
def redelivered(landed):
    """Every match again a day later: one without its stadium's name, one unchanged, the others with changed players."""
    latest = documents.latest_match_documents(landed[1])
    ids = sorted(row["id"] for row in latest.select("id").collect())
    latest = latest.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY"))
    changed = latest.where(F.col("id") != ids[1]).withColumns(
        {
            "home_team_score": F.col("home_team_score") + 2,
            "players": F.transform(F.slice("players", 2, 99), lambda p: p.withField("own_goal", F.lit(3))),
            "stadium": F.when(F.col("id") != ids[0], F.col("stadium")),
        }
    )
    return landed[1].unionByName(changed).unionByName(latest.where(F.col("id") == ids[1])), ids


def tables_of(lines, chosen):
    frames = feed.good_frames(lines)
    info = documents.player_info(chosen, feed.match_end_time(frames))
    built = dimensions.match_dim(chosen), facts.player_performance_fact(info), facts.possession_fact(frames, info)
    return {name: rows(table) for name, table in zip(corrections.TABLES, built)}


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def now(spark, warehouse):
    return {name: rows(corrections.read_corrected(spark, warehouse, name)) for name in corrections.TABLES}


def test_latest_documents_replace_the_first(spark, landed, redelivered, tmp_path, monkeypatch):
    lines, first = landed
    again, ids = redelivered
    warehouse = str(tmp_path)
    load.load_star_schema(spark, lines, first, warehouse, tables=corrections.TABLES)
    before = now(spark, warehouse)
    assert before == tables_of(lines, documents.first_match_documents(first))

    def stop_before_the_end(store, batch, replaced, added):
        for table, (_, new) in replaced.items():
            new.write.parquet(f"{store.path}/{table}/version=stopped")
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedStore, "commit", stop_before_the_end)
        with pytest.raises(KeyboardInterrupt):
            corrections.correct_stored_matches(spark, lines, again, warehouse)
    assert now(spark, warehouse) == before

    report = {(row["match_id"], row["table_name"]): row for row in corrections.correct_stored_matches(spark, lines, again, warehouse).collect()}
    kept = documents.first_match_documents(first).where(F.col("id") == ids[0])
    chosen = documents.latest_match_documents(again).where(F.col("id") != ids[0]).unionByName(kept)
    expected = tables_of(lines, chosen)
    assert now(spark, warehouse) == expected != before
    for name in corrections.TABLES:
        place = 0 if name == "match_dim" else 1
        for match_id in ids:
            old, new = ({row for row in table[name] if row[place] == match_id} for table in (before, expected))
            found = report.get((match_id, name))
            assert (found["rows_removed"], found["rows_added"]) == (len(old - new), len(new - old)) if found else old == new
    broken = spark.read.parquet(f"{warehouse}/{load.QUARANTINE}").where(F.col("column_name") == "stadium")
    assert [row["match_id"] for row in broken.collect()] == [ids[0]]

    assert corrections.correct_stored_matches(spark, lines, again, warehouse).count() == 0
    assert now(spark, warehouse) == expected
