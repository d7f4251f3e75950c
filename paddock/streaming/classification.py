"""The classification of every race, kept up to date from its laps in any order.

A car's standing only depends on its furthest lap, so laps reduce to one row per car, early or late ones alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAR_DDL = "raceId BIGINT, driverId BIGINT, laps INT, total_ms BIGINT"


def furthest_laps(rows: DataFrame) -> DataFrame:
    """Each car's furthest lap and its time until then; takes lap events as well as its own output."""
    if "lap" in rows.columns:
        rows = rows.select("raceId", "driverId", F.col("lap").alias("laps"), F.col("cumulative_ms").alias("total_ms"))
    best = F.max(F.struct("laps", "total_ms")).alias("_best")
    return rows.groupBy("raceId", "driverId").agg(best).select("raceId", "driverId", "_best.laps", "_best.total_ms")


def classify(cars: DataFrame) -> DataFrame:
    """Rank the cars of each race: most laps first, then the shortest time; the gap is to the leader, on the same lap only."""
    order = Window.partitionBy("raceId").orderBy(F.desc("laps"), "total_ms", "driverId")
    leader = F.first(F.struct("laps", "total_ms")).over(order)
    gap = F.when(F.col("laps") == leader["laps"], F.col("total_ms") - leader["total_ms"])
    return cars.select("raceId", "driverId", F.row_number().over(order).alias("position"), "laps", "total_ms", gap.alias("gap_ms"))
