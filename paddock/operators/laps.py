"""Lap-level reductions: fastest lap per entry and one lap row per key.

An arg-min is a single aggregate of ``min(struct(...))``: the struct orders by
time, then lap, then a NULL-last time string, so ties resolve deterministically
and the shuffle carries one partial row per (race, driver) and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ranking import first_rows

# So many laps are one task's share, in up to so many parts: for more, Spark would sort each task's rows in memory before the shuffle.
TASK_LAPS = 500_000
MOST_PARTS = 200
FASTEST_LAP_COLUMNS = ["raceId", "driverId", "fastest_lap_number", "fastest_lap_ms", "fastest_lap_time"]


def fastest_lap(laps: DataFrame, ms_col: str = "lap_time_ms") -> DataFrame:
    """Fastest lap per race and driver; the earliest lap wins a tie, then the smallest time string."""
    best = F.min(
        F.struct(
            F.col(ms_col).alias("ms"),
            F.col("lap").alias("lap"),
            F.col("time").isNull().alias("time_missing"),
            F.col("time").alias("time"),
        )
    ).alias("best")
    return (
        laps.filter(F.col(ms_col).isNotNull())
        .groupBy("raceId", "driverId")
        .agg(best)
        .select(
            "raceId",
            "driverId",
            F.col("best.lap").alias("fastest_lap_number"),
            F.col("best.ms").cast("int").alias("fastest_lap_ms"),
            F.col("best.time").alias("fastest_lap_time"),
        )
    )


def deal_laps(laps: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``rows`` laps out by ``keys``, a small share to each task; groups and windows that include the keys need no other shuffle.

    Nearly every row is a lap of its own, so to gather equal laps before the shuffle would fill a task's memory and save little.
    """
    return laps.repartition(max(min(MOST_PARTS, -(-rows // TASK_LAPS)), laps.sparkSession.sparkContext.defaultParallelism), *keys)


def reduce_laps(silver_laps: DataFrame) -> DataFrame:
    """One row per race, driver and lap with the smallest ``lap_time_ms`` (repeats and corrections collapse)."""
    return silver_laps.groupBy("raceId", "driverId", "lap").agg(F.min("lap_time_ms").alias("lap_time_ms"))


def fastest_lap_ranked(laps: DataFrame, ms_col: str = "lap_time_ms") -> DataFrame:
    """The same fastest lap as the first row of each race and driver."""
    timed = laps.dropna(subset=[ms_col])
    best = first_rows(timed, ["raceId", "driverId"], [ms_col, "lap", F.asc_nulls_last("time")])
    named = {"lap": "fastest_lap_number", ms_col: "fastest_lap_ms", "time": "fastest_lap_time"}
    return best.withColumnsRenamed(named).withColumn("fastest_lap_ms", F.col("fastest_lap_ms").cast("int")).select(*FASTEST_LAP_COLUMNS)


def preview(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows under an ascending sort on ``keys`` (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*keys).limit(n)
