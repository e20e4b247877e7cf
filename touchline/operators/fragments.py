"""Tracks that broke off, rejoined by where and when they ended and began again.

Tracking loses a player who leaves the camera's view and finds them again as a new, unnamed track. A fragment may continue
another one that ended a few moments before; of all such pairs the closest are linked first. A pair that is the best choice
of both its fragments can be linked at once, whatever the other pairs are, so links are settled in rounds instead of one pass
over a sorted list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.movement import DISTANCE_BLOCK_SECONDS
from touchline.operators.ordered import dealt_by
from touchline.operators.spread import BALL

PERIOD = ["match_id", "period"]
TRACK = [*PERIOD, "trackable_object"]
# A track with no point at this many moments in a row has broken off.
LOST_MOMENTS = 2
# A fragment can continue one that ended at most this many moments earlier.
WIDEST_GAP = 10


def track_borders(spatial: DataFrame, lost: int = LOST_MOMENTS, block_seconds: int = DISTANCE_BLOCK_SECONDS) -> DataFrame:
    """The few points at which fragments can begin or end, found in blocks of a period's clock.

    Moments are the distinct clocks of a block, numbered in order. In each block these are the first and the last point of
    every track, and the points before and after each break. ``before`` and ``after`` count the moments to the track's
    neighbouring points in the block. Rows that show no player's place (``seen`` is false) only tell how many moments a
    block has. A point's ``x`` and ``y`` are the mean of rows that share a clock.

    All objects of a block are in one partition, so positions are shuffled once for the numbering and the breaks.
    """
    block = [*PERIOD, "_block"]
    seen = F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("trackable_object") != BALL)
    blocks = spatial.select(
        *TRACK,
        "timestamp",
        F.when(seen, F.col("x")).alias("x"),
        F.when(seen, F.col("y")).alias("y"),
        F.floor(F.col("timestamp") / block_seconds).cast("long").alias("_block"),
    )
    track = Window.partitionBy(*block, "trackable_object", "seen").orderBy("timestamp")
    moment = F.col("moment")
    return (
        dealt_by(blocks, *block)
        .groupBy(*block, "trackable_object", "timestamp")
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
        .withColumn("moment", F.dense_rank().over(Window.partitionBy(*block).orderBy("timestamp")))
        .withColumn("seen", F.col("x").isNotNull())
        .withColumns({"before": moment - F.lag(moment).over(track), "after": F.lead(moment).over(track) - moment})
        .where(F.coalesce(F.col("before") > lost, F.lit(True)) | F.coalesce(F.col("after") > lost, F.lit(True)))
    )


def track_fragments(borders: DataFrame, lost: int = LOST_MOMENTS) -> DataFrame:
    """First and last points of the fragments of every track, from ``track_borders``.

    A row has ``kind`` ``start`` or ``end``, the object, and the point's ``moment`` in its period, ``timestamp``, ``x`` and ``y``.
    """
    earlier = F.sum("moments").over(Window.partitionBy(*PERIOD).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = borders.groupBy(*PERIOD, "_block").agg(F.max("moment").alias("moments"))
    blocks = blocks.select(*PERIOD, "_block", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    points = borders.where("seen").join(blocks, [*PERIOD, "_block"]).withColumn("moment", F.col("moment") + F.col("earlier"))
    track, moment = Window.partitionBy(*TRACK).orderBy("timestamp"), F.col("moment")

    def broken(in_block: str, moments: Column) -> Column:
        """Whether the track has no neighbour near enough, neither in the block nor across its border."""
        return F.coalesce(F.col(in_block) > lost, F.lit(True)) & F.coalesce(moments > lost, F.lit(True))

    points = points.withColumns(
        {"begins": broken("before", moment - F.lag(moment).over(track)), "ends": broken("after", F.lead(moment).over(track) - moment)}
    )
    kinds = F.array_compact(F.array(F.when(F.col("begins"), F.lit("start")), F.when(F.col("ends"), F.lit("end"))))
    return points.select(*TRACK, F.explode(kinds).alias("kind"), "moment", "timestamp", "x", "y")


def mutual_links(fragments: DataFrame, widest: int = WIDEST_GAP) -> DataFrame:
    """The pairs of an end and a start 1 to ``widest`` moments later that are the best choice of both.

    Pairs are ranked by ``gap`` in metres. Ties go to the earlier start, the earlier end, then the lower coordinates. There
    are many more pairs than fragments, so pairs are only looked at within slices of ``widest`` moments, and every fragment
    hands on no more than its best one of a slice. An end is offered to the one or two slices that it reaches.
    """
    moment = F.col("moment")
    reached = F.array_distinct(F.array(F.floor((moment + 1) / widest), F.floor((moment + widest) / widest)))
    reached = F.when(F.col("kind") == "end", reached).otherwise(F.array(F.floor(moment / widest)))
    place = F.struct("trackable_object", "moment", "timestamp", "x", "y")
    slices = (
        fragments.select(*PERIOD, "kind", place.alias("place"), F.explode(reached).alias("slice"))
        .groupBy(*PERIOD, "slice")
        .agg(*[F.collect_list(F.when(F.col("kind") == kind, F.col("place"))).alias(f"{kind}s") for kind in ("end", "start")])
    )

    def pair(end: Column, start: Column) -> Column:
        gap = F.round(F.hypot(start["x"] - end["x"], start["y"] - end["y"]), 2)
        ranked = {
            "gap": gap, "to_start": start["timestamp"], "from_end": end["timestamp"], "from_x": end["x"], "to_x": start["x"],
            "from_y": end["y"], "to_y": start["y"], "from_object": end["trackable_object"], "to_object": start["trackable_object"],
        }
        waited = start["moment"] - end["moment"]
        return F.when((waited >= 1) & (waited <= widest), F.struct(*[value.alias(name) for name, value in ranked.items()]))

    of_ends = F.transform("ends", lambda end: F.array_min(F.transform("starts", lambda start: pair(end, start))))
    of_starts = F.transform("starts", lambda start: F.array_min(F.transform("ends", lambda end: pair(end, start))))

    def choices(pairs: Column, of_start: bool) -> Column:
        return F.transform(F.array_compact(pairs), lambda best: F.struct(best.alias("pair"), F.lit(of_start).alias("of_start")))

    return (
        slices.select(*PERIOD, F.inline(F.concat(choices(of_ends, False), choices(of_starts, True))))
        .groupBy(*PERIOD, "pair.from_object", "pair.from_end")
        .agg(F.min("pair").alias("best"), F.min(F.when(F.col("of_start"), F.col("pair"))).alias("chosen"))
        .where(F.col("best") == F.col("chosen"))
        .select(*PERIOD, "best.*")
    )


def closest_links(fragments: DataFrame, work: str) -> DataFrame:
    """Links by ascending gap, each fragment followed once and following once.

    ``work`` is a new folder shared by all executors; each round's links are written there, so a lost executor costs one
    round at most. While any pair is left, the closest one is the best choice of both its fragments, so a round without
    links is the last.
    """
    spark = fragments.sparkSession
    left, rounds = fragments, []
    while True:
        rounds.append(f"{work}/round-{len(rounds)}")
        mutual_links(left).write.parquet(rounds[-1])
        links = spark.read.parquet(*rounds)
        if spark.read.parquet(rounds[-1]).isEmpty():
            return links
        sides = [("end", "from_object", "from_end"), ("start", "to_object", "to_start")]
        linked = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(o).alias("trackable_object"), F.col(t).alias("timestamp")) for k, o, t in sides])
        left = fragments.join(links.select(*PERIOD, F.inline(linked)), [*TRACK, "kind", "timestamp"], "left_anti")


def link_track_fragments(spatial: DataFrame, work: str) -> DataFrame:
    """One row per link between two fragments, with the objects they belong to.

    The objects take no part in the choice of links but as a last resort between fragments at the very same places; beside
    the links they show how many rejoin one player's track. ``work`` is a new folder shared by all executors: the
    borders of fragments and the fragments are each used several times, so both are written there once.
    """
    spark = spatial.sparkSession
    track_borders(spatial).write.parquet(f"{work}/borders")
    track_fragments(spark.read.parquet(f"{work}/borders")).write.parquet(f"{work}/fragments")
    return closest_links(spark.read.parquet(f"{work}/fragments"), work).select(
        "match_id", "period", "from_object", "from_end", "to_object", "to_start", "gap"
    )
