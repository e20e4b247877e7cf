"""Players who move alike: the nearest paths of other players, whatever the pace of play.

Two paths are compared by time warping: their points are paired in order, a point may be paired several times, and the sum
of distances over the cheapest pairing counts. All paths are compared with all others, but most pairs end at a bound that
costs little: every point has to be paired with some point inside the other path's box.

Paths of players in the same part of the pitch share a block. Each block is searched by itself first. A path's fifth
nearest there bounds its true fifth nearest, so it then visits only blocks whose box lets something nearer exist.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.buckets import SPREAD_WIDTH, time_bucket
from touchline.operators.threat import left_teams

PLACES = 5
SHORTEST_PATH = 20
# Candidates compared at once, nearest bound first.
AT_ONCE = 64
# Bounds are lowered by this share, so that rounding never hides a path.
ROUNDING = 1e-9
PATH = "match_id bigint, player_id bigint, x array<double>, y array<double>"
FOUND = "match_id bigint, player_id bigint, similar_match_id bigint, similar_player_id bigint, distance double"


def single_players(roster: DataFrame) -> DataFrame:
    """Players with one object and one team in a match whose object is nobody else's."""
    owner = F.struct("player_id")
    players = roster.groupBy("match_id", "player_id").agg(
        F.min("trackable_object").alias("trackable_object"),
        F.max("trackable_object").alias("_last_object"),
        F.min("team_id").alias("team_id"),
        F.max("team_id").alias("_last_team"),
    )
    shared = roster.groupBy("match_id", "trackable_object").agg((F.min(owner) != F.max(owner)).alias("_shared"))
    one = (F.col("trackable_object") == F.col("_last_object")) & (F.col("team_id") == F.col("_last_team"))
    return (
        players.where(F.col("player_id").isNotNull() & one)
        .join(shared, ["match_id", "trackable_object"])
        .where(~F.col("_shared"))
        .select("match_id", "player_id", "trackable_object", "team_id")
    )


def player_paths(
    spatial: DataFrame, roster: DataFrame, pitch_ends: DataFrame, width: int = SPREAD_WIDTH, shortest: int = SHORTEST_PATH
) -> DataFrame:
    """Each player's mean positions over ``width`` seconds of clock in order, turned so that their team defends the left end.

    ``roster`` holds every listed (match_id, player_id, trackable_object, team_id). Periods whose ends are not noted are left
    out, then paths of fewer than ``shortest`` points.
    """
    turn = F.when(F.col("team_id") == F.col("left_team"), 1.0).otherwise(-1.0)
    point = F.struct("period", "bucket", (F.col("x") * turn).alias("x"), (F.col("y") * turn).alias("y"))
    return (
        spatial.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("match_id", "trackable_object", "period", time_bucket(F.col("timestamp"), width).alias("bucket"))
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
        .join(single_players(roster), ["match_id", "trackable_object"])
        .join(left_teams(pitch_ends), ["match_id", "period"])
        .groupBy("match_id", "player_id")
        .agg(F.array_sort(F.collect_list(point)).alias("points"))
        .where(F.size("points") >= shortest)
        .select("match_id", "player_id", F.col("points.x").alias("x"), F.col("points.y").alias("y"))
    )


def warped_distances(path: np.ndarray, others: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Time-warping distance of ``path`` (2, n) to each of ``others`` (k, 2, m), of which the first ``lengths`` points count.

    Pairings grow along diagonals of the table of point pairs; all entries of one diagonal are independent.
    """
    apart = np.hypot(*(path[axis][:, None, None] - others[:, axis].T for axis in (0, 1)))
    n, m, count = apart.shape
    found = np.empty(count)
    before = last = np.full((n + 1, count), np.inf)
    for diagonal in range(n + m - 1):
        rows = np.arange(max(0, diagonal - m + 1), min(n, diagonal + 1))
        cheapest = np.minimum(np.minimum(last[rows + 1], last[rows]), before[rows]) if diagonal else 0.0
        now = np.full((n + 1, count), np.inf)
        now[rows + 1] = apart[rows, diagonal - rows] + cheapest
        ended = lengths == diagonal - n + 2
        found[ended] = now[n, ended]
        before, last = last, now
    return found


def path_box(path: np.ndarray) -> np.ndarray:
    """Lowest and highest first point, last point and any point, per axis: (2, 3, 2)."""
    return np.stack([path[:, [0, 0]], path[:, [-1, -1]], np.stack([path.min(axis=1), path.max(axis=1)], axis=1)], axis=1)


def least_distances(path: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """A distance that no path within each of ``boxes`` (k, 2, 3, 2) can fall below."""
    part = np.full(path.shape[1], 2)
    part[0], part[-1] = 0, 1
    outside = np.maximum(boxes[:, :, part, 0] - path, path - boxes[:, :, part, 1]).clip(0)
    return np.hypot(outside[:, 0], outside[:, 1]).sum(axis=1) * (1 - ROUNDING)


def nearest_paths(asking: pd.DataFrame, paths: pd.DataFrame, places: int, reach: np.ndarray | None = None) -> pd.DataFrame:
    """The ``places`` nearest of ``paths`` by other players for each path in ``asking``, none beyond its ``reach``."""
    shapes = [np.stack([x, y]) for x, y in zip(paths["x"], paths["y"])]
    lengths = np.array([shape.shape[1] for shape in shapes])
    padded = np.zeros((len(shapes), 2, lengths.max()))
    for row, shape in zip(padded, shapes):
        row[:, : shape.shape[1]] = shape
    boxes = np.stack([path_box(shape) for shape in shapes])
    match, player = paths["match_id"].to_numpy(), paths["player_id"].to_numpy()
    found = []
    for at, (own_match, own, x, y) in enumerate(zip(asking["match_id"], asking["player_id"], asking["x"], asking["y"])):
        path = np.stack([x, y])
        least = least_distances(path, boxes)
        order = np.argsort(least, kind="stable")
        order = order[player[order] != own]
        limit = np.inf if reach is None else reach[at]
        best, away = np.empty(0, int), np.empty(0)
        for start in range(0, len(order), AT_ONCE):
            tried = order[start : start + AT_ONCE]
            tried = tried[least[tried] <= limit]
            if not len(tried):
                break
            best = np.concatenate([best, tried])
            away = np.concatenate([away, warped_distances(path, padded[tried], lengths[tried])])
            kept = np.lexsort([player[best], match[best], away])[:places]
            best, away = best[kept], away[kept]
            if len(best) == places:
                limit = min(limit, away[-1])
        found.append(
            pd.DataFrame(
                dict(match_id=own_match, player_id=own, similar_match_id=match[best], similar_player_id=player[best], distance=away)
            )
        )
    return pd.concat(found, ignore_index=True)


def block_boxes(blocks: DataFrame) -> tuple[list[int], np.ndarray]:
    """Numbers of the blocks and the boxes that hold all their paths."""
    sides = []
    for axis in ("x", "y"):
        first, last = F.element_at(axis, 1), F.element_at(axis, -1)
        sides += [F.min(first), F.max(first), F.min(last), F.max(last), F.min(F.array_min(axis)), F.max(F.array_max(axis))]
    rows = blocks.groupBy("block").agg(*[side.alias(f"side_{n}") for n, side in enumerate(sides)]).collect()
    return [row["block"] for row in rows], np.array([row[1:] for row in rows], float).reshape(-1, 2, 3, 2)


def similar_movement(paths: DataFrame, work: str, places: int = PLACES) -> DataFrame:
    """The ``places`` nearest paths of other players for every path; ties go to the lower match, then the lower player.

    ``work`` is a new folder shared by all executors. The number of blocks grows with the square root of the number of
    paths, and so does a block: the driver sees one box for each block, a task two blocks of paths.
    """
    spark = paths.sparkSession
    paths.write.parquet(f"{work}/paths")
    stored = spark.read.schema(PATH).parquet(f"{work}/paths")
    count = max(1, math.ceil(math.sqrt(stored.count()) / 2))
    middle = {axis: F.aggregate(axis, F.lit(0.0), lambda total, v: total + v) / F.size(axis) for axis in ("x", "y")}
    (
        stored.repartitionByRange(count, F.floor(middle["x"] / 10), middle["y"], "match_id", "player_id")
        .withColumn("block", F.spark_partition_id())
        .write.parquet(f"{work}/blocks")
    )
    blocks = spark.read.schema(f"{PATH}, block int").parquet(f"{work}/blocks")
    numbers, boxes = block_boxes(blocks)

    def search_own(block: pd.DataFrame) -> pd.DataFrame:
        near = nearest_paths(block, block, places)
        own = {key: rows for key, rows in near.groupby(["match_id", "player_id"])}
        out = []
        for row in block.itertuples(index=False):
            rows = own.get((row.match_id, row.player_id), near.iloc[:0])
            reach = rows["distance"].max() if len(rows) == places else np.inf
            open_ = least_distances(np.stack([row.x, row.y]), boxes) <= reach
            visits = [number for number, visit in zip(numbers, open_) if visit and number != row.block]
            out.append((*row, reach, visits, rows.iloc[:, 2:].to_dict("records")))
        return pd.DataFrame(out, columns=[*block.columns, "reach", "visits", "near"])

    near = "near array<struct<similar_match_id: bigint, similar_player_id: bigint, distance: double>>"
    searched = f"{PATH}, block int, reach double, visits array<int>, {near}"
    blocks.groupBy("block").applyInPandas(search_own, searched).write.parquet(f"{work}/own")
    own = spark.read.schema(searched).parquet(f"{work}/own")

    routes = spark.read.schema(searched).parquet(f"{work}/own")
    routes = routes.select(F.col("block").alias("home"), F.explode("visits").alias("block")).distinct()
    visitors = own.select("match_id", "player_id", "x", "y", "reach", F.col("block").alias("home"), F.explode("visits").alias("block"))
    visited = blocks.join(routes, "block")

    def search_other(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return nearest_paths(asking, block, places, asking["reach"].to_numpy())

    keys = ["block", "home"]
    elsewhere = visitors.groupBy(*keys).cogroup(visited.groupBy(*keys)).applyInPandas(search_other, FOUND)
    place = F.row_number().over(
        Window.partitionBy("match_id", "player_id").orderBy("distance", "similar_match_id", "similar_player_id")
    )
    return (
        own.select("match_id", "player_id", F.inline("near"))
        .unionByName(elsewhere)
        .withColumn("place", place)
        .where(F.col("place") <= places)
        .select("match_id", "player_id", "place", "similar_match_id", "similar_player_id", "distance")
    )
