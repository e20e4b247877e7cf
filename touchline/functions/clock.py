"""Match-clock columns.

The match clock is text ``h:m:s`` with fractional seconds (``00:45:10.00``).
It is a duration since kickoff, not a time of day; the second half restarts
at ``00:45:00``. Anything that is not exactly three parts gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.casts import try_cast

# A clock with exactly three colon-separated parts: whole hours and minutes,
# then seconds with an optional fraction.
CLOCK_PATTERN = r"^(\d+):(\d+):(\d+(?:\.\d*)?|\.\d+)$"


def _part(clock: Column, index: int) -> Column:
    return F.regexp_extract(clock, CLOCK_PATTERN, index)


def is_valid_clock(clock: Column) -> Column:
    return clock.rlike(CLOCK_PATTERN)


def clock_to_seconds(clock: Column) -> Column:
    """``h*3600 + m*60 + s`` as a double; null for null or malformed clocks.

    Hours and minutes are summed as integers and the seconds are added last,
    so ``00:01:08.21`` gives ``68.21000000000001`` exactly as integer-plus-float
    arithmetic does.
    """
    whole = try_cast(_part(clock, 1), "long") * 3600 + try_cast(_part(clock, 2), "long") * 60
    seconds = try_cast(_part(clock, 3), "double")
    return F.when(is_valid_clock(clock), whole.cast("double") + seconds)


def clock_to_minutes(clock: Column) -> Column:
    """Whole minutes ``h*60 + m + s/60``, rounded half to even; null when malformed."""
    hours = try_cast(_part(clock, 1), "double")
    minutes = try_cast(_part(clock, 2), "double")
    seconds = try_cast(_part(clock, 3), "double")
    total = hours * 60 + minutes + seconds / 60
    return F.when(is_valid_clock(clock), F.bround(total, 0).cast("long"))
