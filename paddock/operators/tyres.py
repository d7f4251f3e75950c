"""Tyre wear and pit strategy, from lap times and pit laps.

A stint is what a car drives between two stops. Its wear is the slope of lap time
against lap, over laps that are neither a standing start nor contain a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.laps import deal_laps
from paddock.operators.sequences import join_null_safe, running_totals

MOST_STOPS = 3


def stint_laps(silver_laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Laps and pit laps of races with known stops: race, driver, lap, ``lap_time_ms``, ``pit``, ``stint`` and ``fitted``.

    Repeated laps and stops collapse. A pit lap ends its stint and
    has no ``lap_time_ms`` if its lap is not in the lap table. ``fitted`` marks laps that show wear.
    """
    laps = silver_laps.select("raceId", "driverId", "lap", "lap_time_ms", F.lit(False).alias("pit"))
    stops = pit_stops.select("raceId", "driverId", "lap", F.lit(None).cast("int").alias("lap_time_ms"), F.lit(True).alias("pit"))
    each = deal_laps(laps.unionByName(stops), silver_laps.count(), "raceId").groupBy("raceId", "driverId", "lap").agg(F.min("lap_time_ms").alias("lap_time_ms"), F.max("pit").alias("pit"))
    known = each.join(pit_stops.select("raceId").distinct(), "raceId", "left_semi")
    earlier = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    return known.withColumns(
        {
            "stint": (F.count_if("pit").over(earlier) + 1).cast("int"),
            "fitted": F.col("lap_time_ms").isNotNull() & ~F.col("pit") & (F.col("lap") != 1),
        }
    )


def tyre_degradation(laps: DataFrame) -> DataFrame:
    """Per race, driver and stint the least-squares slope of lap time, in milliseconds a lap; ``laps`` from :func:`stint_laps`."""
    return (
        laps.filter("fitted")
        .groupBy("raceId", "driverId", "stint")
        .agg(
            F.min("lap").alias("first_lap"),
            F.count(F.lit(1)).alias("laps"),
            F.regr_slope("lap_time_ms", "lap").alias("slope_ms"),
        )
    )


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value): the median of each key's non-null values; the mean of the middle two for an even number.

    Values are counted, then ranked in chunks, so that no task holds all values of a key.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, [key], [value], {"_below": F.col("_n")})
    placed = join_null_safe(ranked, ranked.groupBy(key).agg(F.sum("_n").alias("_all")), [key])
    holds = lambda place: (F.col("_below_before") <= place) & (place < F.col("_below_before") + F.col("_n"))
    middle = placed.filter(holds(F.floor((F.col("_all") - 1) / 2)) | holds(F.floor(F.col("_all") / 2)))
    return middle.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias(value))


def race_strategy_plan(laps: DataFrame, races: DataFrame, most_stops: int = MOST_STOPS) -> DataFrame:
    """What 0 to ``most_stops`` stops cost at each circuit against fresh tyres and no stop, and which number is best.

    Wear is the median stint slope, a stop's cost the median excess of a pit lap over the
    driver's mean lap. With equal stints wear adds up over the laps since the last stop.
    """
    known = laps.join(races.select("raceId", "circuitId", "date", "round"), "raceId")
    slopes = exact_medians(tyre_degradation(laps).join(races.select("raceId", "circuitId"), "raceId"), "circuitId", "slope_ms")
    usual = F.avg(F.when(F.col("fitted"), F.col("lap_time_ms"))).over(Window.partitionBy("raceId", "driverId"))
    stops = known.withColumn("loss_ms", F.col("lap_time_ms") - usual).filter("pit").select("circuitId", "loss_ms")
    losses = exact_medians(stops, "circuitId", "loss_ms")
    latest = F.max(F.struct("date", "round", "raceId", "lap"))["lap"].cast("int")
    lengths = known.filter(F.col("lap_time_ms").isNotNull()).groupBy("circuitId").agg(latest.alias("race_laps"))
    plans = slopes.join(losses, "circuitId").join(lengths, "circuitId").withColumn("stops", F.explode(F.sequence(F.lit(0), F.lit(most_stops))))
    wear = F.col("slope_ms") * F.col("race_laps") * (F.col("race_laps") / (F.col("stops") + 1) - 1) / 2
    costed = plans.withColumn("cost_ms", F.col("stops") * F.col("loss_ms") + wear)
    place = F.row_number().over(Window.partitionBy("circuitId").orderBy("cost_ms", "stops"))
    return costed.select("circuitId", "stops", "race_laps", "slope_ms", "loss_ms", "cost_ms", (place == 1).alias("is_best"))
