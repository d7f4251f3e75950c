"""How often cars in a given position at a given stage of earlier races went on to the podium.

The past is reduced to one row per position and ten laps, so a live race only looks its rows up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAGE_LAPS = 10


def _stage() -> Column:
    return F.floor(F.col("lap") / STAGE_LAPS).cast("int").alias("stage")


def podium_history(events: DataFrame, results: DataFrame) -> DataFrame:
    """Per position and stage of these races: ``past_rows``, the laps seen there, and ``podium_chance``, the share by cars that finished in the first three."""
    on_lap = Window.partitionBy("raceId", "lap").orderBy("cumulative_ms", "driverId")
    placed = events.withColumn("position", F.row_number().over(on_lap))
    podium = results.filter("position BETWEEN 1 AND 3").select("raceId", "driverId", F.lit(1.0).alias("podium")).distinct()
    return (
        placed.join(podium, ["raceId", "driverId"], "left")
        .groupBy("position", _stage())
        .agg(F.count(F.lit(1)).alias("past_rows"), F.avg(F.coalesce("podium", F.lit(0.0))).alias("podium_chance"))
    )


def with_chances(race_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Look up each live (race, lap, driver, position) row; without any past, its chance is NULL."""
    rows = race_rows.select("raceId", "lap", "driverId", "position", _stage())
    found = rows.join(history, ["position", "stage"], "left")
    return found.select("raceId", "lap", "driverId", "position", F.coalesce("past_rows", F.lit(0)).cast("long").alias("past_rows"), "podium_chance")
