"""Stored-table rules as column checks.

Parquet enforces no constraints, so every candidate row is checked before it
is stored: required columns must be present, text must fit its stored
length and birthdays must be real dates. A rule breaker is quarantined with
the rule and column it breaks; the rest of its batch is still stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import is_bad_date
from touchline.schemas import required_columns, text_limits

VIOLATION_COLUMNS = ["table_name", "match_id", "row_id", "rule", "column_name"]


@dataclass(frozen=True)
class Rules:
    """The stored rules of one table, checked on columns named as stored."""

    table: str
    required: list[str]
    limits: dict[str, int]
    dates: list[str] = field(default_factory=list)

    @classmethod
    def of(cls, table: str, dates: list[str] | None = None) -> "Rules":
        return cls(table, required_columns(table), text_limits(table), dates or [])

    def checks(self) -> list[Column]:
        def found(rule: str, column: str) -> Column:
            return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))

        out = [F.when(F.col(c).isNull(), found("not_null", c)) for c in self.required]
        out += [F.when(F.length(F.col(c)) > n, found("too_long", c)) for c, n in self.limits.items()]
        out += [F.when(is_bad_date(F.col(c)), found("bad_date", c)) for c in self.dates]
        return out

    def broken(self) -> Column:
        """True when the row breaks at least one rule."""
        conditions = [F.col(c).isNull() for c in self.required]
        conditions += [F.coalesce(F.length(F.col(c)) > n, F.lit(False)) for c, n in self.limits.items()]
        conditions += [is_bad_date(F.col(c)) for c in self.dates]
        result = F.lit(False)
        for condition in conditions:
            result = result | condition
        return result

    def valid(self, candidates: DataFrame) -> DataFrame:
        return candidates.where(~self.broken())

    def violations(self, candidates: DataFrame, row_id: Column, match_id: Column) -> DataFrame:
        """One row per candidate, broken rule and column; no shuffle."""
        found = F.filter(F.array(*self.checks()), lambda v: v.isNotNull())
        return (
            candidates.where(self.broken())
            .select(
                F.lit(self.table).alias("table_name"),
                match_id.cast("long").alias("match_id"),
                row_id.alias("row_id"),
                F.explode(found).alias("v"),
            )
            .select("table_name", "match_id", "row_id", "v.rule", "v.column_name")
        )


def check_constraints(violations: DataFrame) -> DataFrame:
    """Number of violations per table, rule and column that occur."""
    return violations.groupBy("table_name", "rule", "column_name").agg(F.count(F.lit(1)).alias("violations"))
