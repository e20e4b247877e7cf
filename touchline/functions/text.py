"""Text columns of the match documents: names, kickoff and birthdays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.casts import try_cast

# ISO 8601 date and time with ``T`` or a space between them; a zone suffix
# (``Z``, ``+01:00``) may follow and is ignored.
KICKOFF_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:Z|[+-]\d{2}:?\d{2})?$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def full_name(person: Column) -> Column:
    """First and last name joined by one space; a null part is skipped, a null person gives ''."""
    return F.concat_ws(" ", person.getField("first_name"), person.getField("last_name"))


def kickoff_local(date_time: Column) -> Column:
    """Kickoff as local date and time (timestamp without zone); the zone suffix is not applied."""
    date_part = F.regexp_extract(date_time, KICKOFF_PATTERN, 1)
    time_part = F.regexp_extract(date_time, KICKOFF_PATTERN, 2)
    text = F.concat(date_part, F.lit(" "), time_part)
    return F.when(date_time.rlike(KICKOFF_PATTERN), try_cast(text, "timestamp_ntz"))


def calendar_date(text: Column) -> Column:
    """A ``yyyy-mm-dd`` text as a date; null when it is not a real calendar date."""
    return F.when(text.rlike(DATE_PATTERN), try_cast(text, "date"))


def is_bad_date(text: Column) -> Column:
    return text.isNotNull() & calendar_date(text).isNull()
