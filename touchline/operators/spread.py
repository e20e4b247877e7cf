"""Spread: how widely the players spread per 2-minute clock bucket.

Per match, bucket and object the centroid is the mean x and mean y, each over
its own non-null values, and its weight ``m`` is the number of distinct
periods the object was seen in within the bucket. The spread of a bucket is
the sum over unordered pairs of objects of ``m_i * m_j * distance``; an
object seen in both periods counts twice. With ``count_once`` every weight
is 1.

Two aggregations: one per object, then one per bucket collecting the
centroids into a list sorted by object id. The list holds one element per
tracked object of the bucket (players, referees, unidentified tracks), and
the pair sum runs over that list inside the JVM; no pairs are emitted as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.buckets import SPREAD_WIDTH, bucket_label, time_bucket

BALL = 55


def object_centroids(spatial: DataFrame, width: int = SPREAD_WIDTH, ball: int = BALL) -> DataFrame:
    """Mean position, distinct periods and samples of every non-ball object per match and bucket."""
    return (
        spatial.where((F.col("trackable_object") != ball) & (F.col("timestamp") >= 0))
        .groupBy("match_id", time_bucket(F.col("timestamp"), width).alias("bucket"), "trackable_object")
        .agg(
            F.avg("x").alias("avg_x"),
            F.avg("y").alias("avg_y"),
            F.size(F.collect_set("period")).alias("periods"),
            F.count(F.lit(1)).alias("samples"),
        )
    )


def _point(centroids: DataFrame) -> Column:
    located = F.col("avg_x").isNotNull() & F.col("avg_y").isNotNull()
    return F.when(
        located,
        F.struct(
            F.col("trackable_object"),
            F.col("avg_x").alias("x"),
            F.col("avg_y").alias("y"),
            F.col("periods").cast("int").alias("weight"),
        ),
    )


def collect_centroids(centroids: DataFrame) -> DataFrame:
    """One sorted list of located centroids per match and bucket that has any."""
    return (
        centroids.groupBy("match_id", "bucket")
        .agg(F.array_sort(F.collect_list(_point(centroids))).alias("centroids"))
        .where(F.size("centroids") > 0)
    )


def pair_sum(points: Column, weighted: bool = True) -> Column:
    """Sum over i < j of w_i * w_j * |p_i - p_j| for a list of points; null if weights total under 2."""

    def distance(p: Column, q: Column) -> Column:
        dx = p["x"] - q["x"]
        dy = p["y"] - q["y"]
        d = F.sqrt(dx * dx + dy * dy)
        return d * p["weight"] * q["weight"] if weighted else d

    n = F.size(points)
    per_point = F.transform(
        points,
        lambda p, i: F.aggregate(F.slice(points, i + 2, n), F.lit(0.0), lambda acc, q: acc + distance(p, q)),
    )
    total = F.aggregate(per_point, F.lit(0.0), lambda acc, v: acc + v)
    weight = F.aggregate(points, F.lit(0), lambda acc, p: acc + (p["weight"] if weighted else F.lit(1)))
    return F.when(weight >= 2, total)


def _spread(centroids: DataFrame, keys: list[str], weighted: bool, width: int) -> DataFrame:
    return (
        centroids.groupBy(*keys)
        .agg(F.array_sort(F.collect_list(_point(centroids))).alias("points"))
        .select(
            *keys,
            bucket_label(F.col("bucket"), width).alias("spread_class"),
            pair_sum(F.col("points"), weighted).alias("spread"),
        )
    )


def spread_by_match(spatial: DataFrame, count_once: bool = False, width: int = SPREAD_WIDTH) -> DataFrame:
    """Spread per match and bucket holding at least one non-ball row (null if under two points)."""
    return spread_of_centroids(object_centroids(spatial, width), count_once, width)


def spread_of_centroids(
    centroids: DataFrame, count_once: bool = False, width: int = SPREAD_WIDTH, beside: list[str] | None = None
) -> DataFrame:
    """Spread per match and bucket of given object centroids, and per value of the columns ``beside``."""
    return _spread(centroids, ["match_id", "bucket", *(beside or [])], not count_once, width)


def spread_by_team(spatial: DataFrame, roster: DataFrame, width: int = SPREAD_WIDTH) -> DataFrame:
    """Spread among one team's rostered objects per match, bucket and team.

    ``roster`` holds (match_id, trackable_object, team_id); an object on two
    teams counts in both, an object on none is left out.
    """
    teams = roster.select("match_id", "trackable_object", "team_id").distinct()
    centroids = object_centroids(spatial, width).join(teams, ["match_id", "trackable_object"], "inner")
    return _spread(centroids, ["match_id", "bucket", "team_id"], True, width).select(
        "match_id", "bucket", "team_id", "spread_class", "spread"
    )


def team_compactness(spatial: DataFrame, roster: DataFrame, width: int = SPREAD_WIDTH) -> DataFrame:
    """Mean distance of a team's players to the team's centroid per match, bucket and team.

    Each rostered object with a located centroid in the bucket counts once,
    at its centroid; the team centroid is the mean of those points. Unlike
    the pair-sum spread, the figure does not grow with the number of players
    tracked. ``roster`` holds (match_id, trackable_object, team_id); an
    object on two teams counts in both.

    The team centroid is a window over (match, bucket, team), the keys the
    final aggregation groups by, so both share one shuffle.
    """
    keys = ["match_id", "bucket", "team_id"]
    teams = roster.select("match_id", "trackable_object", "team_id").distinct()
    points = (
        object_centroids(spatial, width)
        .where(F.col("avg_x").isNotNull() & F.col("avg_y").isNotNull())
        .join(teams, ["match_id", "trackable_object"], "inner")
    )
    team = Window.partitionBy(*keys)
    dx = F.col("avg_x") - F.avg("avg_x").over(team)
    dy = F.col("avg_y") - F.avg("avg_y").over(team)
    return (
        points.withColumn("_d", F.sqrt(dx * dx + dy * dy))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("players"), F.avg("_d").alias("compactness"))
        .select(*keys, bucket_label(F.col("bucket"), width).alias("spread_class"), "players", "compactness")
    )


def spread_report(by_match: DataFrame) -> DataFrame:
    """Distinct (label, spread as float) pairs over all matches, widest first, ties by bucket."""
    as_float = by_match.select("spread_class", "bucket", F.col("spread").cast("float").alias("spread"))
    return (
        as_float.groupBy("spread_class", "spread")
        .agg(F.min("bucket").alias("bucket"))
        .orderBy(F.desc_nulls_last("spread"), F.asc("bucket"))
        .select("spread_class", "spread")
    )
