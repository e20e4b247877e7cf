"""Content-hash surrogate keys for the fact tables.

A fact id is the lower-case hex SHA-256 of the row's values written as text,
joined without a separator, with every space deleted. Numbers are written as
the shortest decimal that reads back to the same double, always with a digit
after the point and never with an exponent (``55.0``, ``0.5``, ``10000.0``,
``0.0005``); a missing value is written ``nan``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain_decimal(text: Column) -> Column:
    """Write ``1.25E-5`` as ``0.0000125``: the digits stay, only the point moves."""
    sign = F.when(text.startswith("-"), "-").otherwise("")
    mantissa = F.regexp_replace(F.substring_index(text, "E", 1), r"^-|\.0$", "")
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    exponent = F.substring_index(text, "E", -1).cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), F.lit("0"))
    after = F.substring(whole, exponent + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), exponent + 1), F.lit("."), F.when(after == "", "0").otherwise(after))
    return F.concat(sign, F.when(exponent < 0, small).otherwise(large))


def _unusual_text(number: Column) -> Column:
    """``float_text`` of a double that Spark writes with an exponent or as a word."""
    text = number.cast("string")
    return (
        F.when(text == "NaN", F.lit("nan"))
        .when(text == "Infinity", F.lit("inf"))
        .when(text == "-Infinity", F.lit("-inf"))
        .when(text.contains("E"), _plain_decimal(text))
        .otherwise(text)
    )


def float_text(value: Column) -> Column:
    """Write a double as the shortest round-trip decimal with no exponent; null or NaN gives ``nan``.

    Spark writes zero and magnitudes from 0.001 up to ten million that way itself. The rare others go through a function
    on a list of one, which keeps its many steps out of the code run for every row; with them that code is too long for
    the Java compiler and runs several times slower.
    """
    number = value.cast("double")
    usual = (number == 0) | ((F.abs(number) >= 1e-3) & (F.abs(number) < 1e7))
    return (
        F.when(number.isNull(), F.lit("nan"))
        .when(usual, number.cast("string"))
        .otherwise(F.get(F.transform(F.array(number), _unusual_text), 0))
    )


def whole_float_text(value: Column) -> Column:
    """Write an integer column as its double would be written (``55.0``); null gives ``nan``.

    Integers below 2**53 in magnitude are exact doubles, whose shortest form
    is the integer followed by ``.0``; ids and periods stay far below that.
    """
    return F.coalesce(F.concat(value.cast("long").cast("string"), F.lit(".0")), F.lit("nan"))


def integer_text(value: Column) -> Column:
    return value.cast("long").cast("string")


def boolean_text(value: Column) -> Column:
    """``True`` or ``False``, as the stored ids spell booleans."""
    return F.when(value, F.lit("True")).when(~value, F.lit("False"))


def surrogate_key(*texts: Column, drop_spaces: bool = True) -> Column:
    """SHA-256 hex of the texts joined without separator, spaces deleted; null if any text is null.

    ``drop_spaces=False`` skips the space removal for texts that cannot hold spaces (numbers).
    """
    joined = F.concat(*texts)
    if drop_spaces:
        joined = F.replace(joined, F.lit(" "), F.lit(""))
    return F.sha2(joined, 256)


def repr_text(value: Column) -> Column:
    """Write a double as Python prints a float: plain from 1e-4 up to 1e16, else ``1e-05`` style.

    Warehouses filled by a row-by-row Python loader hold ids hashed from this
    rendering; it differs from ``float_text`` only outside that range.
    """
    as_double = value.cast("double")
    text = as_double.cast("string")
    magnitude = F.abs(as_double)
    plain = (magnitude == 0) | ((magnitude >= 1e-4) & (magnitude < 1e16))
    mantissa = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$", "")
    exponent = F.substring_index(text, "E", -1).cast("int")
    scientific = F.concat(
        mantissa,
        F.lit("e"),
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    return (
        F.when(text.isNull() | (text == "NaN") | text.contains("Infinity") | plain, float_text(value))
        .otherwise(scientific)
    )
