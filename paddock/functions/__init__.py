"""Column expressions shared by all jobs (pure, JVM-side, codegen friendly)."""

from paddock.functions.columns import (
    MISSING_SUFFIX,
    add_missing_flags,
    driver_full_name,
    era_from_year,
    race_order_columns,
    validity_columns,
)
from paddock.functions.times import (
    clock_time_to_seconds,
    lap_time_to_ms,
    race_time_to_ms,
)

__all__ = [
    "MISSING_SUFFIX",
    "add_missing_flags",
    "clock_time_to_seconds",
    "driver_full_name",
    "era_from_year",
    "lap_time_to_ms",
    "race_order_columns",
    "race_time_to_ms",
    "validity_columns",
]
