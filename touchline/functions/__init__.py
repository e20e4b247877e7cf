"""Column functions: clock parsing, time buckets, surrogate keys and document text."""

from touchline.functions.buckets import INTENSITY_WIDTH, SPREAD_WIDTH, bucket_label, time_bucket
from touchline.functions.clock import clock_to_minutes, clock_to_seconds, is_valid_clock
from touchline.functions.keys import boolean_text, float_text, integer_text, surrogate_key, whole_float_text
from touchline.functions.text import calendar_date, full_name, is_bad_date, kickoff_local

__all__ = [
    "INTENSITY_WIDTH",
    "SPREAD_WIDTH",
    "bucket_label",
    "time_bucket",
    "clock_to_minutes",
    "clock_to_seconds",
    "is_valid_clock",
    "boolean_text",
    "float_text",
    "integer_text",
    "surrogate_key",
    "whole_float_text",
    "calendar_date",
    "full_name",
    "is_bad_date",
    "kickoff_local",
]
