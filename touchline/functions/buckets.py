"""Fixed-width clock buckets and their minute labels.

A bucket of width ``w`` seconds is the half-open range ``[i*w, (i+1)*w)``.
Its label names the inclusive range in whole minutes: bucket 1 of width 300
covers seconds 300 to 599 and is labelled ``5-10``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTENSITY_WIDTH = 300
SPREAD_WIDTH = 120


def time_bucket(seconds: Column, width: int) -> Column:
    """Index of the bucket holding ``seconds``; there is no upper limit."""
    return F.floor(seconds / F.lit(width)).cast("long")


def bucket_label(bucket: Column, width: int) -> Column:
    """``a-b`` with a = first second / 60 and b = last second / 60, each rounded half to even."""
    lower = F.bround((bucket * width).cast("double") / 60, 0).cast("long")
    upper = F.bround((bucket * width + (width - 1)).cast("double") / 60, 0).cast("long")
    return F.concat(lower.cast("string"), F.lit("-"), upper.cast("string"))
