"""Correcting stored matches when their metadata is delivered again with other content.

The load only appends, so a corrected document would leave old goals, players and possession beside new ones. Here the
rows of each corrected match are built anew from its latest valid document and replace the stored ones. They are kept
beside the warehouse's own files in a ``VersionedStore``, and ``read_corrected`` gives each table as it stands now.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import dimensions, facts
from touchline.operators.constraints import VIOLATION_COLUMNS
from touchline.plans import load
from touchline.plans.stored import matches_that_could_clash, settled
from touchline.plans.versions import VersionedStore
from touchline.schemas import DOCUMENT_CONTENT_COLUMNS, STORED
from touchline.sources import documents, feed

TABLES = ["match_dim", "player_performance_fact", "possession_fact"]
PURPOSE = "corrections"


def _store(spark: SparkSession, warehouse: str) -> VersionedStore:
    return VersionedStore(spark, load.table_path(warehouse, "corrections"))


def _match(table: str) -> str:
    return "id" if table == "match_dim" else "match_id"


def read_corrected(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A stored table with the rows of corrected matches in place of those first loaded."""
    store, loaded = _store(spark, warehouse), load.read_stored(spark, warehouse, table)
    parts = store.replaced_parts(table).select(F.col("part").alias(_match(table)))
    return loaded.join(parts, _match(table), "left_anti").select(*loaded.columns).unionByName(store.current(table, STORED[table]))


def correct_stored_matches(spark: SparkSession, feed_lines: DataFrame, match_documents: DataFrame, warehouse: str) -> DataFrame:
    """Bring the match, performance and possession rows of redelivered matches up to date.

    Returns one row per match and table whose stored rows changed, with the numbers of rows removed and added. Matches
    whose latest document gives no valid match row stay as they are; the rules it breaks are quarantined. A second run
    changes nothing and returns no row.
    """
    latest = documents.latest_match_documents(match_documents)
    contents = match_documents.groupBy("id").agg(F.count_distinct(F.xxhash64(*DOCUMENT_CONTENT_COLUMNS)).alias("contents"))
    again = settled(latest.join(contents.where("contents > 1"), "id", "left_semi"), PURPOSE)
    corrected = settled(again.join(dimensions.match_dim(again).select("id"), "id", "left_semi"), PURPOSE)
    matches = corrected.select(F.col("id").alias("match_id"))

    # Matches that could share a row id with a corrected one take part, so that each id keeps the row the rules choose.
    others = match_documents.select(F.col("id").alias("match_id")).distinct()
    related = settled(matches_that_could_clash(others, matches).union(matches).distinct(), PURPOSE)
    rest = documents.first_match_documents(match_documents).join(related.toDF("id"), "id", "left_semi")
    used = settled(corrected.unionByName(rest.join(matches.toDF("id"), "id", "left_anti")), PURPOSE)
    lines = feed_lines.withColumn("match_id", feed.match_id_from_file(F.col("source_file"))).join(related, "match_id", "left_semi")
    frames = feed.good_frames(lines.drop("match_id")).select("match_id", "clock_seconds", "possession_object").distinct()
    frames = settled(frames, PURPOSE)
    info = settled(documents.player_info(used, feed.match_end_time(frames)), PURPOSE)
    possession = settled(facts.possession_candidates(frames, info), PURPOSE)

    of_corrected = info.join(matches, "match_id", "left_semi"), possession.join(matches, "match_id", "left_semi")
    broken = dimensions.match_violations(again), facts.performance_violations(of_corrected[0]), facts.possession_violations_of(of_corrected[1])
    for violations in broken:
        load.quarantine(spark, warehouse, violations.select(*VIOLATION_COLUMNS))

    built = dimensions.match_dim(used), facts.player_performance_fact(info), facts.possession_fact_of(possession)
    store, batch, replaced, changes = _store(spark, warehouse), uuid.uuid4().hex, {}, []
    for table, wanted in zip(TABLES, built):
        target, changed = _replacement(read_corrected(spark, warehouse, table), settled(wanted, PURPOSE), related, matches, _match(table))
        changes.append(changed.withColumn("table_name", F.lit(table)))
        parts = changed.select(F.col("match_id").alias("part"))
        replaced[table] = parts, target.withColumn("part", F.col(_match(table))).join(parts, "part", "left_semi")
    report = reduce(DataFrame.unionByName, changes).select("match_id", "table_name", "rows_removed", "rows_added")
    report = settled(report, PURPOSE)
    if not report.isEmpty():
        store.commit(batch, replaced, {})
    return report


def _replacement(stored: DataFrame, wanted: DataFrame, related: DataFrame, matches: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows that the related matches should have, and per match how many rows differ from the stored ones.

    Only ids that a corrected match has or had are touched.
    """
    stored = settled(stored.join(related.toDF(key), key, "left_semi").select(*wanted.columns), PURPOSE)
    ids = stored.union(wanted).join(matches.withColumnRenamed("match_id", "_match"), F.col(key) == F.col("_match"), "left_semi").select("id").distinct()
    old, new = (rows.join(ids, "id", "left_semi").select(*wanted.columns) for rows in (stored, wanted))
    sides = old.withColumn("_change", F.lit(-1)).union(new.withColumn("_change", F.lit(1)))
    changed = sides.groupBy(*wanted.columns).agg(F.sum("_change").alias("_change")).where("_change != 0")
    changed = changed.groupBy(F.col(key).alias("match_id")).agg(
        F.count_if(F.col("_change") < 0).alias("rows_removed"), F.count_if(F.col("_change") > 0).alias("rows_added")
    )
    return stored.join(ids, "id", "left_anti").select(*wanted.columns).union(new), settled(changed, PURPOSE)
