"""Casts that give null instead of failing on text that is not a value of the type."""

from __future__ import annotations

from pyspark.sql import Column


def try_cast(value: Column, type_name: str) -> Column:
    return value.try_cast(type_name)
