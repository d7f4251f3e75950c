"""Data-quality checks: orphan keys, quarantine, grain tests, conflicting copies.

Orphan checks are anti joins: an equality join never matches a NULL key, so
NULL keys count as orphans. Parent lookups on the fixed-size reference tables
are broadcast; lookups on races go through the planner (shuffle or AQE
broadcast by measured size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.sinks import union_all

QUARANTINE_MODES = ("report", "fail", "quarantine")


class IntegrityError(RuntimeError):
    """Raised in fail mode when key checks reject rows."""


def orphans(child: DataFrame, parent: DataFrame, keys: list[str], broadcast_parent: bool = False) -> DataFrame:
    """Rows of ``child`` with no equal key in ``parent`` (NULL keys included)."""
    p = parent.select(*keys)
    if broadcast_parent:
        p = F.broadcast(p)
    return child.join(p, keys, "left_anti")


def integrity_report(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame, qualifying: DataFrame
) -> DataFrame:
    """Four orphan counts: (check, failed_rows)."""
    checks = [
        ("results_without_race", orphans(results, races, ["raceId"])),
        ("results_without_driver", orphans(results, drivers, ["driverId"], broadcast_parent=True)),
        ("results_without_constructor", orphans(results, constructors, ["constructorId"], broadcast_parent=True)),
        ("qualifying_without_result_key", orphans(qualifying, results.select("raceId", "driverId").distinct(),
                                                  ["raceId", "driverId"])),
    ]
    return union_all(
        [
            df.groupBy().agg(F.count(F.lit(1)).alias("failed_rows")).select(F.lit(name).alias("check"), "failed_rows")
            for name, df in checks
        ]
    )


def flag_result_keys(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results with ``failed_check``: the first failing rule of race, driver, constructor (NULL if clean).

    Parents are reduced to distinct keys before the left joins so a repeated
    parent key can never multiply a result row.
    """
    race_keys = races.select("raceId").distinct().withColumn("_race_ok", F.lit(True))
    driver_keys = F.broadcast(drivers.select("driverId").distinct().withColumn("_driver_ok", F.lit(True)))
    team_keys = F.broadcast(constructors.select("constructorId").distinct().withColumn("_team_ok", F.lit(True)))
    joined = (
        results.join(race_keys, "raceId", "left")
        .join(driver_keys, "driverId", "left")
        .join(team_keys, "constructorId", "left")
    )
    failed = (
        F.when(F.col("_race_ok").isNull(), F.lit("race"))
        .when(F.col("_driver_ok").isNull(), F.lit("driver"))
        .when(F.col("_team_ok").isNull(), F.lit("constructor"))
    )
    return joined.withColumn("failed_check", failed).drop("_race_ok", "_driver_ok", "_team_ok")


def split_by_checks(flagged: DataFrame, original_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(clean rows in their original shape, rejected rows with resultId and failed_check)."""
    clean = flagged.filter(F.col("failed_check").isNull()).select(*original_columns)
    rejected = flagged.filter(F.col("failed_check").isNotNull()).select("resultId", "failed_check")
    return clean, rejected


def duplicate_entries(results: DataFrame) -> DataFrame:
    """Race and driver pairs with more than one results row."""
    keyed = results.filter(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
    return (
        keyed.groupBy("raceId", "driverId")
        .agg(F.count(F.lit(1)).alias("result_rows"))
        .filter(F.col("result_rows") >= 2)
    )


def lap_key_conflicts(lap_times: DataFrame) -> DataFrame:
    """Lap keys sent more than once, with the number of distinct versions.

    Two aggregation levels, each with a map-side partial step: first per key and
    version (grouping treats NULL equal to NULL), then per key.
    """
    key = ["raceId", "driverId", "lap"]
    per_version = lap_times.groupBy(*key, "position", "time", "milliseconds").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(*key)
        .agg(F.sum("_n").cast("bigint").alias("lap_rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("lap_rows") >= 2)
    )
