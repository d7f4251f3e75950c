"""Small column helpers: names, eras, flags, validity stamps, race ordering."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_SUFFIX = "_was_missing"

# Engine-era labels by season: (label, first year, last year); later seasons and
# NULL fall through to "hybrid".
ERA_BOUNDS = [
    ("pre-turbo", None, 1976),
    ("turbo", 1977, 1988),
    ("V10", 1989, 2005),
    ("V8", 2006, 2013),
]
DEFAULT_ERA = "hybrid"


def driver_full_name(forename: Column | str = "forename", surname: Column | str = "surname") -> Column:
    """Forename and surname joined by one space; NULL parts are skipped, two NULLs give ''."""
    return F.concat_ws(" ", forename, surname)


def era_from_year(year: Column | str, null_label: str | None = DEFAULT_ERA) -> Column:
    """Engine era of a season. A NULL year gets ``null_label`` (default: the last era)."""
    y = F.col(year) if isinstance(year, str) else year
    expr = None
    for label, lo, hi in ERA_BOUNDS:
        cond = (y <= hi) if lo is None else y.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.when(y.isNull(), F.lit(null_label))
    return expr.otherwise(F.lit(DEFAULT_ERA))


def add_missing_flags(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``<col>_was_missing`` for each column in one projection (before any filling)."""
    return df.withColumns({f"{c}{MISSING_SUFFIX}": F.col(c).isNull() for c in columns})


def validity_columns(start: str = "1900-01-01", end: str = "9999-12-31") -> dict[str, Column]:
    """Constant type-2 validity stamps for a dimension loaded once."""
    return {
        "effective_start_date": F.lit(start).cast("date"),
        "effective_end_date": F.lit(end).cast("date"),
        "is_current": F.lit(True),
    }


def race_order_columns(prefix: str = "") -> list[Column]:
    """The chronological order of races: date, then round, then raceId."""
    return [F.col(f"{prefix}date"), F.col(f"{prefix}round"), F.col(f"{prefix}raceId")]
