"""Movement and coverage of tracked objects: distances, heat maps, positions, coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.buckets import INTENSITY_WIDTH, bucket_label, time_bucket
from touchline.operators.ordered import dealt_by, lag_across_blocks, running_across_blocks

# Distance scans run in blocks of this many clock seconds per object and period.
DISTANCE_BLOCK_SECONDS = 300


def _located(spatial: DataFrame) -> DataFrame:
    return spatial.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _path_points(located: DataFrame, keys: list[str], block_seconds: int) -> DataFrame:
    """The points of each path in ``keys``, one per clock, each beside the point before it (``prev_...``).

    Rows sharing a clock are replaced by their mean position and counted in
    ``rows``. The first point of a path has ``has_prev`` false.

    One shuffle on (keys, block) serves the clock averaging, the window within
    each block and the per-block summary; a block is one path's
    ``block_seconds`` of clock, so no task holds more than that of one object.
    The keys of positions are never null. Saying so lets Spark see that points
    and summary start from the same rows, and shuffle these only once.
    """
    for key in keys:
        located = located.where(F.col(key).isNotNull())
    blocks = located.withColumn("_block", F.floor(F.col("timestamp") / block_seconds).cast("long"))
    points = (
        dealt_by(blocks, *keys, "_block")
        .groupBy(*keys, "_block", "timestamp")
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("rows"))
    )
    return lag_across_blocks(points, keys, ["timestamp"], "_block", ["x", "y", "timestamp"])


def _step_length() -> Column:
    """Metres from the point before, null for the first point of a path."""
    dx = F.col("x") - F.col("prev_x")
    dy = F.col("y") - F.col("prev_y")
    return F.when(F.col("has_prev"), F.sqrt(dx * dx + dy * dy))


def _path_steps(located: DataFrame, keys: list[str], block_seconds: int) -> DataFrame:
    """Steps between successive points of each path in ``keys``, with ``step`` metres and ``dt`` seconds.

    The first point of a path has ``has_prev`` false and null ``step`` and ``dt``.
    """
    return _path_points(located, keys, block_seconds).select(
        *keys,
        "rows",
        "has_prev",
        _step_length().alias("step"),
        F.when(F.col("has_prev"), F.col("timestamp") - F.col("prev_timestamp")).alias("dt"),
    )


def distance_covered(spatial: DataFrame, block_seconds: int = DISTANCE_BLOCK_SECONDS) -> DataFrame:
    """Path length per match, object and period through its successive located positions.

    Rows sharing a clock are first replaced by their mean position; the path
    then joins the points in clock order with straight lines.
    """
    return path_totals(spatial, block_seconds).drop("located")


def path_totals(spatial: DataFrame, block_seconds: int = DISTANCE_BLOCK_SECONDS) -> DataFrame:
    """``distance_covered`` and, as ``located``, the number of located rows, those sharing a clock included.

    One pass over the positions gives both.
    """
    keys = ["match_id", "trackable_object", "period"]
    return (
        _path_steps(_located(spatial), keys, block_seconds)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("step"), F.lit(0.0)).alias("distance"),
            F.count(F.lit(1)).alias("samples"),
            F.sum("rows").alias("located"),
        )
    )


def peak_distance(spatial: DataFrame, seconds: int = DISTANCE_BLOCK_SECONDS, ball: int = 55) -> DataFrame:
    """The greatest distance each player covers in any ``seconds`` of one period, and when that stretch starts.

    The best stretch that ends at a point starts at the earliest point at most
    ``seconds`` before it. To find that point in one ordered pass, each point
    also sends a question back to the clock ``seconds`` earlier, which the
    next point from there on answers. Blocks are ``seconds`` long, so the
    answer lies in the question's block or is the first point of the next one.
    """
    keys = ["match_id", "trackable_object", "period"]
    points = _path_points(_located(spatial).where(F.col("trackable_object") != ball), keys, seconds)
    points = points.withColumn("_step", F.coalesce(_step_length(), F.lit(0.0)))
    points = running_across_blocks(points, keys, ["timestamp"], "_block", "_step", "sum", "_covered")
    micros = F.round(F.col("timestamp") * 1_000_000).cast("long")
    point = F.struct("timestamp", "_covered")
    nothing = F.lit(None).cast("struct<timestamp: double, _covered: double>")

    def event(block: Column, clock: Column, start: Column, end: Column) -> Column:
        return F.struct(block.alias("_block"), clock.alias("_clock"), start.alias("_start"), end.alias("_end"))

    span = seconds * 1_000_000
    before = F.floor(F.round(F.col("prev_timestamp") * 1_000_000).cast("long") / span)
    opens_block = ~F.col("has_prev") | (before < F.floor(micros / span))
    own = event(F.floor(micros / span), micros, point, nothing)
    question = event(F.floor((micros - span) / span), micros - span, nothing, point)
    early = event(F.floor(micros / span) - 1, micros, point, nothing)
    events = F.when(opens_block, F.array(own, question, early)).otherwise(F.array(own, question))
    backwards = Window.partitionBy(*keys, "_block").orderBy(F.desc("_clock"), F.col("_start").isNull())
    backwards = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (
        points.select(*keys, F.inline(events))
        .withColumn("_start", F.last("_start", ignorenulls=True).over(backwards))
        .where(F.col("_end").isNotNull())
    )
    distance = F.greatest(F.lit(0.0), F.col("_end._covered") - F.col("_start._covered"))
    best = F.max(F.struct(distance.alias("distance"), F.col("period"), F.col("_start.timestamp").alias("start")))
    return (
        stretches.groupBy("match_id", "trackable_object")
        .agg(best.alias("b"))
        .select(
            "match_id",
            "trackable_object",
            F.col("b.distance").alias("peak_distance"),
            F.col("b.period").alias("period"),
            F.col("b.start").alias("start_seconds"),
        )
    )


def resampled_tracks(
    spatial: DataFrame, widest_gap: float = 10.0, block_seconds: int = DISTANCE_BLOCK_SECONDS
) -> DataFrame:
    """Every object's position at each whole second of a period, whatever the feed's frame rate.

    Between two points at most ``widest_gap`` seconds apart the position lies
    on the straight line between them; wider gaps stay open.
    """
    keys = ["match_id", "trackable_object", "period"]
    now, before = F.col("timestamp"), F.col("prev_timestamp")
    bridged = F.col("has_prev") & (now - before < widest_gap + 1e-6)
    first = F.when(bridged, F.floor(before) + 1).otherwise(F.ceil(now))
    seconds = F.when(first <= F.floor(now), F.sequence(first, F.floor(now)))
    part = (F.col("second") - before) / (now - before)

    def at_second(value: str) -> Column:
        start = F.col(f"prev_{value}")
        return F.when(F.col("second") == now, F.col(value)).otherwise(start + (F.col(value) - start) * part)

    points = _path_points(_located(spatial), keys, block_seconds)
    return points.select("*", F.explode(seconds).alias("second")).select(
        *keys, "second", at_second("x").alias("x"), at_second("y").alias("y")
    )


def ball_speed(
    spatial: DataFrame, ball: int = 55, fast_speed: float = 10.0, block_seconds: int = DISTANCE_BLOCK_SECONDS
) -> DataFrame:
    """Ball speed per match and period between successive located ball positions.

    Positions sharing a clock are averaged first, as for ``distance_covered``.
    A step's speed is its length over its clock gap. ``mean_speed`` is the
    path length over the clock time it spans, ``max_speed`` the fastest step
    and ``fast_share`` the share of steps faster than ``fast_speed`` metres per
    second (a struck rather than a carried ball). Speeds are null for a
    period with a single located position.
    """
    keys = ["match_id", "trackable_object", "period"]
    steps = _path_steps(_located(spatial).where(F.col("trackable_object") == ball), keys, block_seconds)
    speed = F.col("step") / F.col("dt")
    n = F.count_if(F.col("has_prev"))
    return (
        steps.groupBy("match_id", "period")
        .agg(
            n.alias("steps"),
            F.coalesce(F.sum("step"), F.lit(0.0)).alias("distance"),
            F.coalesce(F.sum("dt"), F.lit(0.0)).alias("seconds"),
            F.max(speed).alias("max_speed"),
            F.count_if(speed > fast_speed).alias("_fast"),
        )
        .select(
            "match_id",
            "period",
            "steps",
            "distance",
            "seconds",
            F.when(F.col("seconds") > 0, F.col("distance") / F.col("seconds")).alias("mean_speed"),
            "max_speed",
            F.when(F.col("steps") > 0, F.col("_fast") / F.col("steps")).alias("fast_share"),
        )
    )


def position_heatmap(spatial: DataFrame, cell_size: float = 5.0) -> DataFrame:
    """Located samples per match, object and square pitch cell of ``cell_size`` metres."""
    return (
        _located(spatial)
        .groupBy(
            "match_id",
            "trackable_object",
            F.floor(F.col("x") / cell_size).cast("long").alias("cell_x"),
            F.floor(F.col("y") / cell_size).cast("long").alias("cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("samples"))
    )


def average_positions(spatial: DataFrame, roster: DataFrame) -> DataFrame:
    """Mean position of every rostered player per match and period.

    Positions are summed per object first, so only one row per object and
    period meets the roster join; an object listed for two players counts
    for each.
    """
    per_object = (
        _located(spatial)
        .groupBy("match_id", "trackable_object", "period")
        .agg(F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.count(F.lit(1)).alias("n"))
    )
    players = roster.select("match_id", "trackable_object", "player_id", "team_id").distinct()
    return (
        per_object.join(players, ["match_id", "trackable_object"], "inner")
        .groupBy("match_id", "player_id", "team_id", "period")
        .agg(F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("n").alias("samples"))
        .select(
            "match_id",
            "player_id",
            "team_id",
            "period",
            (F.col("sx") / F.col("samples")).alias("avg_x"),
            (F.col("sy") / F.col("samples")).alias("avg_y"),
            "samples",
        )
    )


def object_coverage(spatial: DataFrame) -> DataFrame:
    """Samples, located samples, first and last clock and periods seen per match and object."""
    return spatial.groupBy("match_id", "trackable_object").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("x").isNotNull() & F.col("y").isNotNull()).alias("located"),
        F.min("timestamp").alias("first_seconds"),
        F.max("timestamp").alias("last_seconds"),
        F.size(F.collect_set("period")).alias("periods"),
    )


def approx_objects_per_match(spatial: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct tracked objects per match, estimated with HyperLogLog++ sketches."""
    return spatial.groupBy("match_id").agg(
        F.approx_count_distinct("trackable_object", rsd=relative_error).alias("objects")
    )


def approx_position_quantiles(spatial: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median x and y per match and object; rank error at most n/accuracy."""
    return (
        _located(spatial)
        .groupBy("match_id", "trackable_object")
        .agg(
            F.percentile_approx("x", 0.5, accuracy).alias("median_x"),
            F.percentile_approx("y", 0.5, accuracy).alias("median_y"),
            F.count(F.lit(1)).alias("located"),
        )
    )


def unrostered_objects(spatial: DataFrame, roster: DataFrame, ball: int = 55) -> DataFrame:
    """Non-ball objects on no roster of their match, with samples and first and last clock.

    Samples are counted per object before the anti-join, so the join sees one
    row per match and object.
    """
    per_object = (
        spatial.where(F.col("trackable_object") != ball)
        .groupBy("match_id", "trackable_object")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.min("timestamp").alias("first_seconds"),
            F.max("timestamp").alias("last_seconds"),
        )
    )
    rostered = roster.where(F.col("trackable_object").isNotNull()).select("match_id", "trackable_object").distinct()
    return per_object.join(rostered, ["match_id", "trackable_object"], "left_anti")


def pitch_control_share(spatial: DataFrame, roster: DataFrame, width: int = INTENSITY_WIDTH, ball: int = 55) -> DataFrame:
    """Share of a team's located samples in the opponent's half per match, clock bucket and team.

    The documents do not say which end a team defends, so it is read from the
    tracking itself: in each period a team defends the half (x < 0 or x > 0)
    that holds the mean x of all its players' located samples; teams change
    ends between periods. A sample counts in the opponent's half when its x
    lies strictly on the other side of the centre line. ``share`` is null when
    the team's mean x in a period is exactly on the centre line.

    Samples are counted per object, period and bucket before the roster join,
    so the join and the windows see a few rows per player, not per frame.
    ``roster`` holds (match_id, trackable_object, team_id); an object on two
    teams counts for both.
    """
    per_object = (
        _located(spatial)
        .where((F.col("trackable_object") != ball) & (F.col("timestamp") >= 0))
        .groupBy("match_id", "trackable_object", "period", time_bucket(F.col("timestamp"), width).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("x").alias("sx"),
            F.count_if(F.col("x") > 0).alias("n_right"),
            F.count_if(F.col("x") < 0).alias("n_left"),
        )
    )
    teams = roster.select("match_id", "trackable_object", "team_id").distinct()
    period = Window.partitionBy("match_id", "team_id", "period")
    defends = F.signum(F.sum("sx").over(period))
    opponent = F.when(defends < 0, F.col("n_right")).when(defends > 0, F.col("n_left"))
    keys = ["match_id", "bucket", "team_id"]
    return (
        per_object.join(teams, ["match_id", "trackable_object"], "inner")
        .withColumn("_opponent", opponent)
        .withColumn("_sided", F.when(defends != 0, F.col("n")))
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("samples"),
            F.sum("_opponent").alias("opponent_half"),
            F.sum("_sided").alias("_sided"),
        )
        .select(
            *keys,
            bucket_label(F.col("bucket"), width).alias("time_class"),
            "samples",
            "opponent_half",
            (F.col("opponent_half") / F.col("_sided")).alias("share"),
        )
    )
