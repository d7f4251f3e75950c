"""Time-string parsing as native Spark expressions.

Timing strings arrive as text: lap and qualifying times as ``M:SS.mmm`` and race
totals as ``H:MM:SS.mmm``. Parsing is strict: the whole string must match (no
trimming), any number of leading minute/hour digits, exactly two digits for each
following field and three for milliseconds. There is no range check, so
``1:75.000`` is 135000. Anything else, and any value that does not fit a 32-bit
integer, is NULL. Everything stays inside whole-stage codegen: ``rlike`` guards,
``regexp_extract`` pulls the groups, and ``try_*`` arithmetic turns overflow
into NULL rather than an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end of the input (Java's $ would accept a trailing newline).
LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})\z"
RACE_TIME_PATTERN = r"^(\d+):(\d{2}):(\d{2})\.(\d{3})\z"
CLOCK_TIME_PATTERN = r"^(\d{2}):(\d{2}):(\d{2})\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _weighted_groups(c: Column, pattern: str, weights: list[int]) -> Column:
    total = F.lit(0).cast("bigint")
    for i, w in enumerate(weights, start=1):
        part = F.regexp_extract(c, pattern, i).try_cast("bigint")
        total = F.try_add(total, F.try_multiply(part, F.lit(w).cast("bigint")))
    return F.when(c.rlike(pattern), total.try_cast("int"))


def lap_time_to_ms(c: Column | str) -> Column:
    """``M:SS.mmm`` to integer milliseconds; NULL when it does not parse."""
    return _weighted_groups(_as_col(c), LAP_TIME_PATTERN, [60_000, 1_000, 1])


def race_time_to_ms(c: Column | str) -> Column:
    """``H:MM:SS.mmm`` to integer milliseconds; gaps like ``+5.478`` give NULL."""
    return _weighted_groups(_as_col(c), RACE_TIME_PATTERN, [3_600_000, 60_000, 1_000, 1])


def clock_time_to_seconds(c: Column | str) -> Column:
    """``HH:MM:SS`` time of day to seconds after midnight (BIGINT); NULL otherwise."""
    c = _as_col(c)
    total = F.lit(0).cast("bigint")
    for i, w in enumerate([3600, 60, 1], start=1):
        total = total + F.regexp_extract(c, CLOCK_TIME_PATTERN, i).try_cast("bigint") * w
    return F.when(c.rlike(CLOCK_TIME_PATTERN), total)
