"""The spatial, possession and performance facts, with content-hash ids.

An aggregation per id both removes repeated rows (re-sent lines, rows landed
twice, repeats in a frame) and settles the rare distinct rows whose texts are
alike. Positions are by far the most rows. They are shuffled once, without
their ids: see ``beside_lookalikes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.buckets import SPREAD_WIDTH
from touchline.functions.keys import boolean_text, float_text, integer_text, repr_text, surrogate_key, whole_float_text
from touchline.operators.constraints import Rules
from touchline.operators.ordered import dealt_by
from touchline.sources.feed import identified_positions

SPATIAL_RULES = Rules.of("spatial_fact")
POSSESSION_RULES = Rules.of("possession_fact")
PERFORMANCE_RULES = Rules.of("player_performance_fact")

SPATIAL_COLUMNS = ["id", "match_id", "timestamp", "trackable_object", "period", "x", "y", "z"]
POSSESSION_COLUMNS = ["id", "match_id", "team_id", "trackable_object", "timestamp"]
PERFORMANCE_COLUMNS = [
    "id",
    "match_id",
    "player_id",
    "team_id",
    "player_role",
    "seconds_played",
    "goal",
    "yellow_card",
    "red_card",
    "injured",
    "own_goal",
]


def _first_valid_per_id(candidates: DataFrame, rules: Rules, row, columns: list[str]) -> DataFrame:
    """The least valid row (struct order) per id; rule breakers take no part.

    The rule check is evaluated inside the aggregation, so it is computed once
    per row together with the id rather than pushed below it as a filter.
    """
    first = F.min(F.when(~rules.broken(), row)).alias("r")
    return (
        candidates.groupBy("id")
        .agg(first)
        .where(F.col("r").isNotNull())
        .select("id", *[f"r.{c}" for c in columns[1:]])
    )


def spatial_text():
    """Object, period, clock, x, y, z and match, each written as a double."""
    return F.concat(
        whole_float_text(F.col("trackable_object")),
        whole_float_text(F.col("period")),
        float_text(F.col("timestamp")),
        float_text(F.col("x")),
        float_text(F.col("y")),
        float_text(F.col("z")),
        whole_float_text(F.col("match_id")),
    )


def spatial_key():
    """Hash of the text of a position."""
    return surrogate_key(spatial_text(), drop_spaces=False)


# Positions with the same text are alike in these columns, see ``beside_lookalikes``.
PLACE = ["trackable_object", "period", "_stretch", "_digit"]


def beside_lookalikes(positions: DataFrame) -> DataFrame:
    """Deal positions out so that all with the same text, and so the same id, are in one task.

    The text starts with the object, the period and the whole seconds of the clock, each ended by a point, and ends with
    the last digit of the match. So positions with the same text agree in these, and the shuffle needs neither text nor
    id. One object's positions of a stretch of clock stay together, which lets later sums per object combine early.
    """
    stretch = F.floor(F.floor("timestamp") / SPREAD_WIDTH)
    placed = positions.withColumn("_stretch", stretch).withColumn("_digit", F.abs(F.col("match_id") % 10))
    return dealt_by(placed, *PLACE)


def spatial_fact(frames: DataFrame) -> DataFrame:
    """Distinct positions of identified objects, ball included, one row per id.

    Positions without period or clock break the stored rules and are left
    out. Of distinct positions sharing an id the first by timestamp, x, y, z
    (nulls first) is kept.
    """
    return spatial_fact_of(identified_positions(frames))


def spatial_fact_of(positions: DataFrame) -> DataFrame:
    """The spatial fact from identified positions (see ``spatial_fact``)."""
    return with_spatial_ids(first_positions(positions))


def first_positions(positions: DataFrame, stored: DataFrame | None = None, arrival: list[str] | None = None) -> DataFrame:
    """The rows of the spatial fact without their ids, which are cheaper to compute again than to move.

    Positions whose id is that of a row in ``stored``, rows of the spatial fact stored before, are left out. With columns
    ``arrival``, of positions sharing an id the first in these is kept, and its row has them too.
    """
    arrival = arrival or []
    columns = [*SPATIAL_COLUMNS[1:], *arrival]
    complete = positions.select(*columns).where(
        F.col("match_id").isNotNull() & F.col("period").isNotNull() & F.col("timestamp").isNotNull()
    )
    found = [F.min(F.struct(*arrival, "timestamp", "x", "y", "z", "match_id")).alias("r")]
    if stored is not None:
        known = stored.select(*SPATIAL_COLUMNS[1:], F.lit(True).alias("_stored"))
        complete = complete.withColumn("_stored", F.lit(False)).unionByName(known, allowMissingColumns=True)
        found.append(F.max("_stored").alias("_stored"))
    # Two seeds make 128 bits, as good as the text itself and quicker to sort. Sorted by place first, neighbouring rows have
    # much in common, so that later shuffles and files of them are smaller.
    first = (
        beside_lookalikes(complete)
        .withColumn("_text", spatial_text())
        .groupBy(*PLACE, F.xxhash64("_text").alias("_hash"), F.xxhash64(F.lit(1), "_text").alias("_hash_again"))
        .agg(*found)
    )
    if stored is not None:
        first = first.where(~F.col("_stored"))
    return first.select("r.*", "trackable_object", "period").select(*columns)


def with_spatial_ids(rows: DataFrame) -> DataFrame:
    return rows.select(spatial_key().alias("id"), *SPATIAL_COLUMNS[1:])


def spatial_violations(frames: DataFrame) -> DataFrame:
    return spatial_violations_of(identified_positions(frames))


def spatial_violations_of(positions: DataFrame) -> DataFrame:
    """Distinct positions lacking match, period or clock, one row per broken rule."""
    missing = F.col("match_id").isNull() | F.col("period").isNull() | F.col("timestamp").isNull()
    broken = positions.where(missing).distinct().withColumn("id", spatial_key())
    return SPATIAL_RULES.violations(broken, F.col("id"), F.col("match_id"))


def possession_key():
    """Hash of holder, clock, match and team, each written as a double."""
    return surrogate_key(
        whole_float_text(F.col("trackable_object")),
        float_text(F.col("timestamp")),
        whole_float_text(F.col("match_id")),
        whole_float_text(F.col("team_id")),
        drop_spaces=False,
    )


def possession_candidates(frames: DataFrame, info: DataFrame) -> DataFrame:
    """Distinct holder and clock pairs per match, joined to the holder's roster team.

    ``frames`` needs match_id, possession_object and clock_seconds (parsed
    frames or their observations; repeats do not matter).

    Period is ignored. Holders on no roster of their match are dropped; a
    holder listed for two teams gives two rows. The roster side is small and
    adaptive execution broadcasts it when its measured size allows.
    """
    holders = (
        frames.where(F.col("possession_object").isNotNull())
        .select("match_id", F.col("possession_object").alias("trackable_object"), F.col("clock_seconds").alias("timestamp"))
        .distinct()
    )
    roster = info.select("match_id", "trackable_object", "team_id").where(F.col("trackable_object").isNotNull()).distinct()
    return holders.join(roster, ["match_id", "trackable_object"], "inner").withColumn("id", possession_key())


def possession_fact(frames: DataFrame, info: DataFrame) -> DataFrame:
    return possession_fact_of(possession_candidates(frames, info))


def possession_fact_of(candidates: DataFrame) -> DataFrame:
    """The possession fact from its candidates: the least valid row per id."""
    row = F.struct("timestamp", "trackable_object", "team_id", "match_id")
    return _first_valid_per_id(candidates, POSSESSION_RULES, row, POSSESSION_COLUMNS)


def possession_violations(frames: DataFrame, info: DataFrame) -> DataFrame:
    return possession_violations_of(possession_candidates(frames, info))


def possession_violations_of(candidates: DataFrame) -> DataFrame:
    return POSSESSION_RULES.violations(candidates, F.col("id"), F.col("match_id"))


def performance_key():
    return surrogate_key(
        integer_text(F.col("match_id")),
        integer_text(F.col("player_id")),
        integer_text(F.col("team_id")),
        float_text(F.col("seconds_exact")),
        F.col("player_role"),
        integer_text(F.col("goal")),
        integer_text(F.col("yellow_card")),
        integer_text(F.col("red_card")),
        boolean_text(F.col("injured")),
        integer_text(F.col("own_goal")),
    )


def performance_candidates(info: DataFrame) -> DataFrame:
    """Every player_info row as a performance row: id from the unrounded seconds, seconds rounded."""
    return info.select(
        "match_id",
        "player_id",
        "team_id",
        "player_role",
        F.col("seconds_played").alias("seconds_exact"),
        F.round(F.col("seconds_played"), 0).cast("long").alias("seconds_played"),
        "goal",
        "yellow_card",
        "red_card",
        "injured",
        "own_goal",
    ).withColumn("id", performance_key())


def player_performance_fact(info: DataFrame) -> DataFrame:
    """Time played, role, goals, cards and injury per match and player; lowest player id per id."""
    row = F.struct(*[F.col(c) for c in PERFORMANCE_COLUMNS[2:]], F.col("match_id"))
    return _first_valid_per_id(performance_candidates(info), PERFORMANCE_RULES, row, PERFORMANCE_COLUMNS)


def performance_violations(info: DataFrame) -> DataFrame:
    return PERFORMANCE_RULES.violations(performance_candidates(info), F.col("id"), F.col("match_id"))


def fact_candidates(frames: DataFrame, info: DataFrame) -> dict[str, DataFrame]:
    """The candidate rows of the smaller facts before any one-per-id choice, keyed by table name."""
    return {
        "player_performance_fact": performance_candidates(info).select(*PERFORMANCE_COLUMNS),
        "possession_fact": possession_candidates(frames, info).select(*POSSESSION_COLUMNS),
    }


def surrogate_key_collisions(frames: DataFrame, info: DataFrame) -> DataFrame:
    """Ids shared by distinct candidate rows of the same fact, with how many rows share each."""
    positions = beside_lookalikes(identified_positions(frames)).withColumn("_text", spatial_text())
    out = (
        positions.distinct()
        .groupBy(*PLACE, "_text")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("spatial_fact").alias("table_name"), F.sha2("_text", 256).alias("id"), "rows")
    )
    for table, candidates in fact_candidates(frames, info).items():
        rows = (
            candidates.where(F.col("id").isNotNull())
            .distinct()
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "id", "rows")
        )
        out = out.unionByName(rows)
    return out


def loader_compatible_ids(frames: DataFrame, info: DataFrame) -> DataFrame:
    """Each fact id beside the id a row-by-row Python loader stored for the same row.

    That loader wrote every value of an all-numeric row as a Python float
    (exponent form below 1e-4 and from 1e16) and integers of mixed rows as
    integers. The two ids differ only for rows holding such magnitudes.
    """
    positions = identified_positions(frames)
    # Adding zero writes a negative zero as 0.0.
    positions = positions.withColumns({c: F.col(c) + F.lit(0.0) for c in ("x", "y", "z")})
    loader_text = F.concat(*[repr_text(F.col(c)) for c in ("trackable_object", "period", "timestamp", "x", "y", "z", "match_id")])
    spatial = (
        beside_lookalikes(positions)
        .select(*PLACE, spatial_text().alias("_text"), loader_text.alias("_loader_text"))
        .distinct()
        .select(
            F.lit("spatial_fact").alias("table_name"),
            F.sha2("_text", 256).alias("id"),
            F.sha2("_loader_text", 256).alias("reference_id"),
        )
    )
    possession = possession_candidates(frames, info).select(
        F.lit("possession_fact").alias("table_name"),
        "id",
        surrogate_key(
            *[repr_text(F.col(c)) for c in ("trackable_object", "timestamp", "match_id", "team_id")], drop_spaces=False
        ).alias("reference_id"),
    )
    performance = performance_candidates(info).select(
        F.lit("player_performance_fact").alias("table_name"),
        "id",
        surrogate_key(
            integer_text(F.col("match_id")),
            integer_text(F.col("player_id")),
            integer_text(F.col("team_id")),
            repr_text(F.col("seconds_exact")),
            F.col("player_role"),
            integer_text(F.col("goal")),
            integer_text(F.col("yellow_card")),
            integer_text(F.col("red_card")),
            boolean_text(F.col("injured")),
            integer_text(F.col("own_goal")),
        ).alias("reference_id"),
    )
    return spatial.unionByName(possession.unionByName(performance).where(F.col("id").isNotNull()).distinct())
