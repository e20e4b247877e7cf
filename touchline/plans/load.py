"""Loading the star schema into stored Parquet tables.

The load is safe to stop and rerun:

* Each table is created empty, with its stored types, if it is absent.
* Candidate rows are checked against the stored rules; rule breakers go to
  a quarantine table, the rest of the batch is still loaded.
* Only rows whose id is not yet stored are appended; stored rows are never
  updated. A rerun after a stop appends exactly what is missing, and a
  second run over the same input appends nothing.

Facts are stored partitioned by ``match_id`` so per-match reads touch only the
matches involved, and the new-id check only those whose ids could be equal. Before a fact is written it is
rebalanced on ``match_id``: adaptive execution splits a large match over many
tasks and merges small ones, so each task writes only a few match folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from touchline.operators import dimensions, facts
from touchline.operators.constraints import VIOLATION_COLUMNS
from touchline.plans.stored import append_positions, read_if_stored, rows_that_could_clash, settled
from touchline.schemas import STORED, TABLE_ORDER
from touchline.sources import documents, feed

FACT_TABLES = {"player_performance_fact", "spatial_fact", "possession_fact"}
QUARANTINE = "star_rejects"
QUARANTINE_SCHEMA = "table_name string, match_id bigint, row_id string, rule string, column_name string"


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def create_tables(spark: SparkSession, warehouse: str) -> None:
    """Create each absent stored table empty, with its stored types."""
    for table in TABLE_ORDER:
        path = table_path(warehouse, table)
        if read_if_stored(spark, path, STORED[table]) is None:
            empty = spark.createDataFrame([], STORED[table])
            writer = empty.write.mode("errorifexists")
            if table in FACT_TABLES:
                writer = writer.partitionBy("match_id")
            writer.parquet(path)


def read_stored(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    columns = [f.name for f in STORED[table].fields]
    return spark.read.schema(STORED[table]).parquet(table_path(warehouse, table)).select(*columns)


def seed_table(spark: SparkSession, warehouse: str, table: str, rows: DataFrame) -> None:
    """Store rows loaded earlier (for example by another loader) before the first load."""
    create_tables(spark, warehouse)
    append_new(spark, warehouse, table, rows)


def new_rows(
    spark: SparkSession, warehouse: str, table: str, rows: DataFrame, matches: DataFrame | None = None
) -> DataFrame:
    """Rows whose id is not stored yet. ``matches`` (match ids of the rows) spares reading other matches' facts."""
    stored = read_stored(spark, warehouse, table)
    if table in FACT_TABLES and matches is not None:
        stored = rows_that_could_clash(stored, matches)
    return rows.join(stored.select("id"), "id", "left_anti")


def append_new(
    spark: SparkSession, warehouse: str, table: str, rows: DataFrame, matches: DataFrame | None = None
) -> int:
    """Append the rows whose id is not stored yet; return how many were appended."""
    columns = [f.name for f in STORED[table].fields]
    fresh = new_rows(spark, warehouse, table, rows.select(*columns), matches)
    written = Observation(f"{table}_written")
    plain = fresh
    if table in FACT_TABLES:
        # Rebalancing on match_id lets adaptive execution split a large match over
        # several tasks and merge small ones, so each task writes few match folders.
        fresh = fresh.observe(written, F.count(F.lit(1)).alias("rows")).hint("rebalance", "match_id")
        fresh.write.mode("append").partitionBy("match_id").parquet(table_path(warehouse, table))
    else:
        fresh = fresh.observe(written, F.count(F.lit(1)).alias("rows"))
        fresh.write.mode("append").parquet(table_path(warehouse, table))
    return _observed_rows(written, plain)


def append_new_positions(spark: SparkSession, warehouse: str, positions: DataFrame, matches: DataFrame) -> int:
    """Append the spatial fact's rows from ``positions`` whose id is not stored yet; return how many were appended."""
    related = rows_that_could_clash(read_stored(spark, warehouse, "spatial_fact"), matches)
    fresh = facts.first_positions(positions, related)
    written = Observation("spatial_fact_written")
    append_positions(fresh, table_path(warehouse, "spatial_fact"), written)
    return _observed_rows(written, fresh)


def _observed_rows(written: Observation, fresh: DataFrame) -> int:
    """Rows counted during the write.

    When the new rows are found empty while planning, the counting step is
    planned away and reports nothing; they are then counted directly.
    """
    try:
        return int(written.get.get("rows", 0))
    except Exception:
        return fresh.count()


@dataclass
class StarInputs:
    """Everything the builders need, derived once from the landed feed and documents.

    ``observations`` is the flat numeric table of every tracked object of every
    good line (see ``feed.frame_observations``); positions, possession holders
    and match end times all come from it, so the feed is parsed once per load.
    """

    observations: DataFrame
    first_documents: DataFrame
    player_info: DataFrame
    possession: DataFrame

    @classmethod
    def of(cls, feed_lines: DataFrame, match_documents: DataFrame) -> "StarInputs":
        return cls.of_observations(feed.frame_observations(feed.good_frames(feed_lines)), match_documents)

    @classmethod
    def of_observations(cls, observations: DataFrame, match_documents: DataFrame) -> "StarInputs":
        first = documents.first_match_documents(match_documents)
        info = documents.player_info(first, feed.match_end_time(observations))
        return cls(observations, first, info, facts.possession_candidates(observations, info))

    def persist(self) -> "StarInputs":
        """Keep the small shared inputs for the builders; lost blocks are recomputed from the observations and documents."""
        for name in ("first_documents", "player_info", "possession"):
            setattr(self, name, getattr(self, name).persist(StorageLevel.MEMORY_AND_DISK))
        return self

    def unpersist(self) -> None:
        for frame in (self.first_documents, self.player_info, self.possession):
            frame.unpersist()

    @property
    def positions(self) -> DataFrame:
        return feed.positions_of(self.observations)

    def builder(self, table: str) -> DataFrame:
        if table == "team_dim":
            return dimensions.team_dim(self.first_documents)
        if table == "player_dim":
            return dimensions.player_dim(self.first_documents)
        if table == "match_dim":
            return dimensions.match_dim(self.first_documents)
        if table == "player_performance_fact":
            return facts.player_performance_fact(self.player_info)
        if table == "spatial_fact":
            return facts.spatial_fact_of(self.positions)
        if table == "possession_fact":
            return facts.possession_fact_of(self.possession)
        raise ValueError(f"unknown table {table}")

    def violations(self) -> DataFrame:
        """Every star-schema candidate that breaks a stored rule, with rule and column."""
        return (
            dimensions.dimension_violations(self.first_documents)
            .unionByName(facts.performance_violations(self.player_info))
            .unionByName(facts.spatial_violations_of(self.positions))
            .unionByName(facts.possession_violations_of(self.possession))
            .select(*VIOLATION_COLUMNS)
        )


def quarantine(spark: SparkSession, warehouse: str, violations: DataFrame) -> None:
    """Append rule breakers not quarantined yet (nulls compare equal), so reruns add nothing."""
    path = table_path(warehouse, QUARANTINE)
    stored = read_if_stored(spark, path, QUARANTINE_SCHEMA)
    if stored is not None:
        condition = [violations[c].eqNullSafe(stored[c]) for c in VIOLATION_COLUMNS]
        violations = violations.join(stored, condition, "left_anti")
    violations.write.mode("append").parquet(path)


def load_star_schema(
    spark: SparkSession,
    feed_lines: DataFrame,
    match_documents: DataFrame,
    warehouse: str,
    tables: list[str] | None = None,
) -> DataFrame:
    """Load the star schema from landed feed lines and documents into ``warehouse``.

    Returns one row per table: ``table_name``, ``rows_written`` (appended now)
    and ``rows_rejected`` (candidates quarantined for breaking a rule).
    ``tables`` limits the load to some tables, in load order.
    """
    create_tables(spark, warehouse)
    # The observations are by far the largest input; as a written table they take a fraction of the room of cached rows.
    observations = settled(feed.frame_observations(feed.good_frames(feed_lines)), "observations")
    inputs = StarInputs.of_observations(observations, match_documents).persist()
    try:
        # Rule breakers are few; they are kept for the count and the quarantine write.
        violations = inputs.violations().persist(StorageLevel.MEMORY_AND_DISK)
        per_table = violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
        rejected = {r["table_name"]: r["n"] for r in per_table}
        quarantine(spark, warehouse, violations)
        violations.unpersist()
        report = []
        matches = inputs.observations.select("match_id").union(inputs.player_info.select("match_id")).distinct().persist()
        for table in tables or TABLE_ORDER:
            if table == "spatial_fact":
                written = append_new_positions(spark, warehouse, inputs.positions, matches)
            else:
                written = append_new(spark, warehouse, table, inputs.builder(table), matches)
            report.append((table, written, int(rejected.get(table, 0))))
    finally:
        inputs.unpersist()
    return spark.createDataFrame(report, "table_name string, rows_written bigint, rows_rejected bigint")


def stored_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows and distinct ids per stored table; equal counts mean no id is stored twice.

    Ids are counted by 128 bits of hash, which take a quarter of the room of a fact's id when they are shuffled.
    """
    stored_id = F.when(F.col("id").isNotNull(), F.xxhash64("id"))
    out = None
    for table in TABLE_ORDER:
        stored = read_stored(spark, warehouse, table).agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("rows_stored"),
            F.count_distinct(stored_id, F.xxhash64(F.lit(1), "id")).alias("distinct_ids"),
        )
        out = stored if out is None else out.unionByName(stored)
    return out


def backfill_teams_by_day(
    spark: SparkSession, match_documents: DataFrame, stored_teams: DataFrame, warehouse: str
) -> DataFrame:
    """Backfill the team table one delivery day (UTC) at a time, in day order.

    On each day a match id already used on an earlier day is skipped, and a
    match's earliest delivery of that day is used. The team rule (valid rows,
    lowest match id wins) gives the day's rows, and those whose id is not yet
    stored are appended with ``loaded_on`` = that day. Stored rows never change.
    """
    path = table_path(warehouse, "team_backfill")
    stored_teams.select("id", "name", "short_name", "acronym", F.lit(None).cast("date").alias("loaded_on")).write.mode(
        "errorifexists"
    ).parquet(path)
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    dated = match_documents.withColumn("_day", day)
    first_day = dated.groupBy("id").agg(F.min("_day").alias("_first_day"))
    usable = dated.join(first_day, "id").where(F.col("_day") == F.col("_first_day")).drop("_first_day")
    days = [r["_day"] for r in usable.select("_day").distinct().orderBy("_day").collect()]
    for delivery_day in days:
        todays = documents.first_match_documents(usable.where(F.col("_day") == F.lit(delivery_day)).drop("_day"))
        teams = dimensions.team_dim(todays)
        stored = spark.read.parquet(path)
        fresh = teams.join(stored.select("id"), "id", "left_anti").withColumn("loaded_on", F.lit(delivery_day))
        fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path).select("id", "name", "short_name", "acronym", "loaded_on")
