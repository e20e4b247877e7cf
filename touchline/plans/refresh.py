"""Stored intensity and spread reports that follow the feed batch by batch.

Each batch is reduced to positions not known yet, and only these change anything. Per match they add to sums that can be
merged: located samples per 5-minute bucket, and per 2-minute bucket and object the sums and numbers of coordinates.
Report values come from the merged sums; stored positions are only read again, for the same matches, to tell repeats.
Batches that wait can be taken in together. The value after each of them is worked out and stored all the same, from
running sums. Positions, sums and reports become visible together; a batch run again changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.buckets import INTENSITY_WIDTH, SPREAD_WIDTH, time_bucket
from touchline.operators import facts, intensity, spread
from touchline.plans.stored import rows_that_could_clash, settled
from touchline.plans.versions import VersionedStore, growing_runs
from touchline.schemas import STORED
from touchline.sources import feed

REVISED_FROM = 0.001
PURPOSE = "report-refresh"
BUCKET = ["match_id", "bucket"]
KNOWN = T.StructType([field for field in STORED["spatial_fact"].fields if field.name != "id"])
SUMS = T.StructType(
    [
        *(T.StructField(name, T.LongType()) for name in ("match_id", "bucket", "trackable_object")),
        *(T.StructField(name, T.DoubleType()) for name in ("sum_x", "sum_y")),
        *(T.StructField(name, T.LongType()) for name in ("n_x", "n_y")),
        T.StructField("seen_in", T.ArrayType(T.IntegerType())),
    ]
)
REPORT = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("first_stored", T.TimestampType()),
        T.StructField("revisions", T.LongType()),
    ]
)

VALUES = T.StructType([*REPORT.fields[:4], T.StructField("batch", T.StringType())])


def object_sums(positions: DataFrame) -> DataFrame:
    """What the centroids of each batch need: per match, 2-minute bucket and object, sums that add up over batches."""
    outfield = positions.where((F.col("trackable_object") != spread.BALL) & (F.col("timestamp") >= 0))
    bucket = time_bucket(F.col("timestamp"), SPREAD_WIDTH).alias("bucket")
    return outfield.groupBy("match_id", bucket, "trackable_object", "turn").agg(
        F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"), F.count("x").alias("n_x"), F.count("y").alias("n_y"),
        F.collect_set("period").alias("seen_in"),
    )


def running_sums(stored: DataFrame, added: DataFrame) -> DataFrame:
    """The sums of every object of a bucket after each batch that added to the bucket."""
    known = stored.withColumn("turn", F.lit(None).cast("long")).unionByName(added)
    turns = added.select(*BUCKET, "turn").distinct()
    each = known.select(*BUCKET, "trackable_object").distinct().join(turns, BUCKET)
    by_turn = Window.partitionBy(*BUCKET, "trackable_object").orderBy("turn")
    totals = {name: F.sum(name).over(by_turn) for name in ("sum_x", "sum_y", "n_x", "n_y")}
    totals["seen_in"] = F.array_distinct(F.flatten(F.collect_list("seen_in").over(by_turn)))
    # Rows of one batch are peers in the window, so each of them has the sums after the whole batch.
    sums = known.unionByName(each, allowMissingColumns=True).withColumns(totals)
    return sums.where(F.col("turn").isNotNull() & (F.size("seen_in") > 0)).dropDuplicates([*BUCKET, "trackable_object", "turn"])


def centroids_of(sums: DataFrame) -> DataFrame:
    return sums.select(
        *BUCKET, "turn", "trackable_object", F.try_divide("sum_x", "n_x").alias("avg_x"), F.try_divide("sum_y", "n_y").alias("avg_y"),
        F.size("seen_in").alias("periods"),
    )


class StoredReports:
    """The reports of all matches under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = VersionedStore(spark, path)

    def read(self) -> DataFrame:
        """One row per report (``intensity`` or ``spread``), match and bucket: value, first batch and number of revisions."""
        return self.store.current("reports", REPORT)

    def values(self) -> DataFrame:
        """The value that each batch gave to the rows of the reports it added to."""
        return self.store.added("values", VALUES)

    def refresh(self, feed_lines: DataFrame, batch: str, received: datetime | None = None) -> None:
        """Take in the feed lines of one batch; ``received`` is noted for rows that it gives first."""
        self.refresh_all(feed_lines, F.lit(0), {0: (batch, received)})

    def refresh_all(self, feed_lines: DataFrame, turn: Column, batches: dict[int, tuple[str, datetime | None]]) -> None:
        """Take in several batches together. ``turn`` is computed from ``received_at``; it tells a line's batch and their order."""
        committed = self.store.committed([name for name, _ in batches.values()])
        batches = {number: batch for number, batch in sorted(batches.items()) if batch[0] not in committed}
        if not batches:
            return
        spark = feed_lines.sparkSession
        lines = feed_lines.where(turn.isin(list(batches)))
        frames = feed.good_frames(lines).withColumn("turn", turn.cast("long"))
        known = self.store.added("known_positions", KNOWN)
        known = rows_that_could_clash(known, lines.select(feed.match_id_from_file(F.col("source_file")).alias("match_id")))
        fresh = settled(facts.first_positions(feed.identified_positions(frames, "turn"), known, ["turn"]), PURPOSE)
        matches = fresh.select("match_id").distinct()

        added = settled(object_sums(fresh), PURPOSE)
        stored = self.store.current("object_sums", SUMS).join(matches, "match_id", "left_semi").select(*SUMS.names)
        running = settled(running_sums(stored.join(added.select(*BUCKET).distinct(), BUCKET, "left_semi"), added), PURPOSE)
        last = Window.partitionBy(*BUCKET)
        sums = running.withColumn("_last", F.max("turn").over(last)).where(F.col("turn") == F.col("_last")).select(*SUMS.names)
        sums = stored.join(added.select(*BUCKET).distinct(), BUCKET, "left_anti").select(*SUMS.names).union(sums)
        spreads = spread.spread_of_centroids(centroids_of(running), beside=["turn"])
        counts = intensity.intensity_by_match(fresh, beside=["turn"])

        old = self.read().join(matches, "match_id", "left_semi").select(*REPORT.names)
        new = spreads.select(F.lit("spread").alias("report"), *BUCKET, "turn", F.col("spread").alias("value")).union(
            counts.select(F.lit("intensity"), *BUCKET, "turn", F.col("actions").cast("double"))
        )
        # New samples add to an intensity; a spread is computed anew from the merged sums.
        by_turn = Window.partitionBy("report", *BUCKET).orderBy("turn")
        value = F.when(F.col("report") == "intensity", F.sum("value").over(by_turn)).otherwise(F.col("value"))
        steps = old.unionByName(new, allowMissingColumns=True).withColumn("value", value)
        before = F.lag("value").over(by_turn)
        moved = F.coalesce(F.abs(F.col("value") - before) > REVISED_FROM, F.col("value").isNull() != before.isNull())
        moved = F.when(F.row_number().over(by_turn) > 1, moved.cast("long")).otherwise(F.coalesce("revisions", F.lit(0)))
        named = spark.createDataFrame([(n, *batch) for n, batch in batches.items()], "turn bigint, batch string, received timestamp")
        steps = settled(steps.withColumn("moved", moved).join(F.broadcast(named), "turn", "left"), PURPOSE)
        order = F.coalesce("turn", F.lit(-1))
        reports = steps.groupBy("report", *BUCKET).agg(
            F.max_by("value", order).alias("value"),
            F.min_by(F.coalesce("first_stored", "received"), order).alias("first_stored"),
            F.sum("moved").alias("revisions"),
        )
        part, parts = F.col("match_id").alias("part"), matches.select(F.col("match_id").alias("part"))
        self.store.commit(
            [name for name, _ in batches.values()],
            {"object_sums": (parts, sums.select("*", part)), "reports": (parts, reports.select("*", part))},
            {
                "known_positions": fresh.select(*KNOWN.names, part),
                "values": steps.where(F.col("turn").isNotNull()).select(*VALUES.names, part),
            },
        )


def refresh_by_hour(feed_lines: DataFrame, path: str) -> DataFrame:
    """Take in all feed lines hour by hour (UTC) as they were received, and return the stored reports.

    The hours that wait are taken in by growing runs, so that the number of changes hardly grows with that of hours.
    """
    reports = StoredReports(feed_lines.sparkSession, path)
    start = F.floor(F.unix_micros("received_at") / 3_600_000_000) * 3600
    hours = feed_lines.select(start.alias("start"), F.timestamp_seconds(start).alias("hour")).distinct().orderBy("start").collect()
    for run in growing_runs(hours):
        first, end = (F.timestamp_seconds(F.lit(second)) for second in (run[0]["start"], run[-1]["start"] + 3600))
        lines = feed_lines.where((F.col("received_at") >= first) & (F.col("received_at") < end))
        reports.refresh_all(lines, start, {row["start"]: (str(row["start"]), row["hour"]) for row in run})
    return reports.read()
