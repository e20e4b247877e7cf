import pytest
from pyspark.sql import functions as F

from tests import model
from touchline.functions import (
    bucket_label,
    calendar_date,
    clock_to_minutes,
    clock_to_seconds,
    float_text,
    full_name,
    kickoff_local,
    surrogate_key,
    time_bucket,
    whole_float_text,
)


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clock_to_seconds_keeps_fractions_and_rejects_other_shapes(spark):
    clocks = ["00:00:00.00", "00:01:08.21", "01:30:00.50", "45:10", "1:2:3:4", "", None, "00:02:30", "12:03.40"]
    got = one_column(spark, clocks, "string", clock_to_seconds)
    assert got == [model.clock_seconds(c) for c in clocks]
    assert got[1] == 68.21000000000001


def test_clock_to_minutes_rounds_half_to_even(spark):
    got = one_column(spark, ["00:02:30", "00:03:30", "01:00:00", "00:00", None], "string", clock_to_minutes)
    assert got == [2, 4, 60, None, None]


def test_bucket_labels(spark):
    df = spark.createDataFrame([(299.9,), (300.0,), (9300.0,), (0.0,)], "t double")
    rows = df.select(bucket_label(time_bucket(F.col("t"), 300), 300)).collect()
    assert [r[0] for r in rows] == ["0-5", "5-10", "155-160", "0-5"]
    rows = spark.createDataFrame([(2700.0,)], "t double").select(bucket_label(time_bucket(F.col("t"), 120), 120)).collect()
    assert rows[0][0] == "44-46"


VALUES = [0.0, -0.0, 0.5, 55.0, 1.0, 68.21000000000001, 0.0005, 0.0001, 1.2345e-5, 10000000.0, 12000000.0,
          123456789.123, 1e16, -24.96, 5400.5, 0.30000000000000004, 1 / 3, -2.5e-5, None, float("nan")]


def test_float_text_matches_shortest_round_trip(spark):
    got = one_column(spark, VALUES, "double", float_text)
    assert got == [model.render(v) for v in VALUES]


def test_whole_float_text_for_integer_ids(spark):
    got = one_column(spark, [55, 10000, 10000000, 0, None], "bigint", whole_float_text)
    assert got == ["55.0", "10000.0", "10000000.0", "0.0", "nan"]


@pytest.mark.parametrize(
    "text,digest",
    [
        ("55.01.00.01.01.00.510000.0", "725ee6a89ca5cdd54f80475c5c35e1af423586cbf4e4f4552ce0360297424f13"),
        ("102.01.00.03.00.0nan10000.0", "37170991dcd6d929d5e95a865540f682e4b779437284c11a37b2f3c0f71c16d6"),
        ("101.0119.510000.01.0", "0b4105c633a1f105106762d8ef999d0699c78e3f744d4903f3f535e507a317d5"),
        ("10000115400.5Center Forward100False0", "ded30be20918a08e3300ef460badbf6257d8afd9008d10a5d25c82fc39f482d4"),
    ],
)
def test_surrogate_key_examples(spark, text, digest):
    got = one_column(spark, [text], "string", lambda c: surrogate_key(c))
    assert got == [digest]


def test_full_name_skips_null_parts(spark):
    df = spark.createDataFrame(
        [({"first_name": "Alex", "last_name": "Stone"},), ({"first_name": "Sam", "last_name": None},), (None,)],
        "c struct<first_name:string,last_name:string>",
    )
    assert [r[0] for r in df.select(full_name(F.col("c"))).collect()] == ["Alex Stone", "Sam", ""]


def test_kickoff_ignores_zone_and_accepts_space(spark):
    texts = ["2027-04-04T19:45:00+01:00", "2026-10-29T15:00:00Z", "2027-01-02 13:00:00", "2027-02-30T10:00:00Z", None, "soon"]
    got = [None if v is None else v.isoformat() for v in one_column(spark, texts, "string", kickoff_local)]
    assert got == ["2027-04-04T19:45:00", "2026-10-29T15:00:00", "2027-01-02T13:00:00", None, None, None]


def test_calendar_date_rejects_impossible_days(spark):
    got = one_column(spark, ["1996-02-29", "2001-02-29", "1995-1-1", None], "string", calendar_date)
    assert [None if d is None else d.isoformat() for d in got] == ["1996-02-29", None, None, None]


def test_repr_text_matches_python_float_printing(spark):
    from touchline.functions.keys import repr_text

    values = [55.0, 0.5, 1e-05, 1.5e-05, 0.0001, 10000000.0, 1e16, 2.5e16, -3e-07, None, 0.0]
    got = one_column(spark, values, "double", repr_text)
    assert got == ["nan" if v is None else repr(v) for v in values]


def test_float_text_over_the_whole_exponent_range(spark):
    import random
    from decimal import Decimal

    from touchline.functions.keys import float_text

    draw = random.Random(2)
    values = [draw.uniform(-10, 10) * 10.0 ** draw.randint(-300, 300) for _ in range(500)]
    values += [1.2345678901234568e-05, 1e20, -1e-7, 1.5e7, 123456789.25, 1e16]
    table = spark.createDataFrame([(value,) for value in values], "value double")
    for row in table.select("value", float_text(table["value"]).alias("text")).collect():
        assert "E" not in row["text"] and float(row["text"]) == row["value"]
        plain = format(Decimal(repr(row["value"])), "f")
        assert len(row["text"]) <= len(plain if "." in plain else plain + ".0") + 1
