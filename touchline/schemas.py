"""Fixed schemas: the tracking frame, the match document and the stored star schema.

Every input is read with an explicit schema, so no job depends on inference
and a field of an unexpected type becomes null instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One element of a frame's "data" list: a tracked object and its position in metres.
TRACK = T.StructType(
    [
        T.StructField("trackable_object", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

POSSESSION = T.StructType(
    [
        T.StructField("group", T.StringType()),
        T.StructField("trackable_object", T.LongType()),
    ]
)

# One tracking frame, one JSON object per feed line. Unknown keys are ignored.
FRAME = T.StructType(
    [
        T.StructField("data", T.ArrayType(TRACK)),
        T.StructField("possession", POSSESSION),
        T.StructField("frame", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("period", T.IntegerType()),
    ]
)

# A landed feed line, as the loader receives it.
FEED_LINE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

NAMED = T.StructType([T.StructField("name", T.StringType())])

TEAM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("acronym", T.StringType()),
    ]
)

COACH = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]
)

ROSTER_ENTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("trackable_object", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("birthday", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("player_role", NAMED),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("goal", T.IntegerType()),
        T.StructField("yellow_card", T.IntegerType()),
        T.StructField("red_card", T.IntegerType()),
        T.StructField("injured", T.BooleanType()),
        T.StructField("own_goal", T.IntegerType()),
    ]
)

# The match metadata document (one per match and delivery).
MATCH_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("home_team_score", T.IntegerType()),
        T.StructField("away_team_score", T.IntegerType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("stadium", NAMED),
        T.StructField("competition_edition", NAMED),
        T.StructField("competition_round", NAMED),
        T.StructField("home_team", TEAM),
        T.StructField("away_team", TEAM),
        T.StructField("home_team_coach", COACH),
        T.StructField("away_team_coach", COACH),
        T.StructField("players", T.ArrayType(ROSTER_ENTRY)),
    ]
)

# Document columns that carry content (delivery bookkeeping excluded).
DOCUMENT_CONTENT_COLUMNS = [f.name for f in MATCH_DOCUMENT.fields]


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# The six stored tables, columns in storage order. ``nullable`` mirrors the
# stored NOT NULL rules; ``TEXT_LIMITS`` holds the stored text lengths.
STORED = {
    "team_dim": _schema(
        ("id", T.LongType(), False),
        ("name", T.StringType(), False),
        ("short_name", T.StringType(), False),
        ("acronym", T.StringType(), True),
    ),
    "player_dim": _schema(
        ("id", T.LongType(), False),
        ("first_name", T.StringType(), False),
        ("last_name", T.StringType(), False),
        ("short_name", T.StringType(), True),
        ("birthday", T.DateType(), True),
        ("gender", T.StringType(), False),
        ("trackable_object", T.LongType(), False),
    ),
    "match_dim": _schema(
        ("id", T.LongType(), False),
        ("stadium", T.StringType(), False),
        ("competition", T.StringType(), False),
        ("round", T.StringType(), False),
        ("date_played", T.TimestampNTZType(), False),
        ("home_team", T.StringType(), False),
        ("away_team", T.StringType(), False),
        ("home_team_coach", T.StringType(), False),
        ("away_team_coach", T.StringType(), False),
        ("home_team_score", T.IntegerType(), False),
        ("away_team_score", T.IntegerType(), False),
    ),
    "player_performance_fact": _schema(
        ("id", T.StringType(), False),
        ("match_id", T.LongType(), False),
        ("player_id", T.LongType(), False),
        ("team_id", T.LongType(), False),
        ("player_role", T.StringType(), False),
        ("seconds_played", T.LongType(), False),
        ("goal", T.IntegerType(), False),
        ("yellow_card", T.IntegerType(), False),
        ("red_card", T.IntegerType(), False),
        ("injured", T.BooleanType(), False),
        ("own_goal", T.IntegerType(), False),
    ),
    "spatial_fact": _schema(
        ("id", T.StringType(), False),
        ("match_id", T.LongType(), False),
        ("timestamp", T.DoubleType(), False),
        ("trackable_object", T.LongType(), False),
        ("period", T.IntegerType(), False),
        ("x", T.DoubleType(), True),
        ("y", T.DoubleType(), True),
        ("z", T.DoubleType(), True),
    ),
    "possession_fact": _schema(
        ("id", T.StringType(), False),
        ("match_id", T.LongType(), False),
        ("team_id", T.LongType(), False),
        ("trackable_object", T.LongType(), False),
        ("timestamp", T.DoubleType(), True),
    ),
}

# Stored text limits: 255 characters everywhere, 10 for the team acronym.
DEFAULT_TEXT_LIMIT = 255
TEXT_LIMITS = {("team_dim", "acronym"): 10}

# Load order of the star schema: dimensions first, then facts.
TABLE_ORDER = [
    "team_dim",
    "player_dim",
    "player_performance_fact",
    "match_dim",
    "spatial_fact",
    "possession_fact",
]


def required_columns(table: str) -> list[str]:
    return [f.name for f in STORED[table].fields if not f.nullable]


def text_limits(table: str) -> dict[str, int]:
    return {
        f.name: TEXT_LIMITS.get((table, f.name), DEFAULT_TEXT_LIMIT)
        for f in STORED[table].fields
        if isinstance(f.dataType, T.StringType)
    }


def ddl(table: str) -> str:
    """Column list of a stored table in Spark SQL DDL, NOT NULL rules included."""
    parts = []
    for f in STORED[table].fields:
        type_sql = f.dataType.simpleString()
        if isinstance(f.dataType, T.StringType):
            type_sql = f"varchar({TEXT_LIMITS.get((table, f.name), DEFAULT_TEXT_LIMIT)})"
        parts.append(f"{f.name} {type_sql}{'' if f.nullable else ' NOT NULL'}")
    return ", ".join(parts)
