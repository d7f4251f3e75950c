"""What decided a race: places won and lost, and whether qualifying or race pace told the finishing order.

Cars are compared with the others of their race (on one lap), a group bounded by the size of the
field. Each car counts its rivals in that group's array, so no table of pairs is ever built.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.laps import deal_laps, reduce_laps

CAR = ["raceId", "driverId"]


def _rivals(field: str, beaten: Callable[[Column], Column]) -> Column:
    """How many cars of the array ``field`` fulfil ``beaten``."""
    return F.size(F.filter(field, beaten)).cast("long")


def race_debrief(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Places that each car won and lost at the start, by passing on track, and around pit stops.

    Covers races with pit stops. A pass needs positions of both cars on two laps in a row; it is around a stop if
    either car stopped on one of these laps.
    """
    stops = pit_stops.select(*CAR, "lap", F.lit(None).cast("int").alias("position"), F.lit(True).alias("pitted"))
    ran = lap_times.filter("position > 0").select(*CAR, "lap", "position", F.lit(None).cast("boolean").alias("pitted"))
    # One position per race, driver and lap, the smallest. Whole races stay together from here on.
    each = deal_laps(ran.unionByName(stops), lap_times.count(), "raceId").groupBy(*CAR, "lap").agg(F.min("position").alias("position"), F.max("pitted").alias("pitted"))
    placed = each.filter("position IS NOT NULL").join(pit_stops.select("raceId").distinct(), "raceId", "left_semi")
    laps = Window.partitionBy(*CAR).orderBy("lap")
    follows = F.lag("lap").over(laps) == F.col("lap") - 1
    moves = placed.select(
        *CAR, "lap", "position",
        F.when(follows, F.lag("position").over(laps)).alias("before"),
        (F.col("pitted").isNotNull() | (follows & F.lag("pitted").over(laps).isNotNull())).alias("stopped"),
    )
    cars = F.collect_list(F.struct("driverId", "position", "before", "stopped"))
    on_lap = moves.groupBy("raceId", "lap").agg(cars.alias("cars")).select("raceId", "lap", "cars", F.inline("cars"))
    won = lambda b: (F.col("before") > b["before"]) & (F.col("position") < b["position"])
    lost = lambda b: (F.col("before") < b["before"]) & (F.col("position") > b["position"])
    stop = lambda b: F.col("stopped") | b["stopped"]
    counted = on_lap.select(
        *CAR, "lap", "position",
        _rivals("cars", lambda b: won(b) & ~stop(b)).alias("track_gained"),
        _rivals("cars", lambda b: lost(b) & ~stop(b)).alias("track_lost"),
        _rivals("cars", lambda b: won(b) & stop(b)).alias("stop_gained"),
        _rivals("cars", lambda b: lost(b) & stop(b)).alias("stop_lost"),
    )
    places = ["track_gained", "track_lost", "stop_gained", "stop_lost"]
    totals = counted.groupBy(*CAR).agg(F.min(F.when(F.col("lap") == 1, F.col("position"))).alias("first"), *[F.sum(c).alias(c) for c in places])
    grid = results.filter("grid > 0").groupBy(*CAR).agg(F.min("grid").alias("grid"))
    return totals.join(grid, CAR, "left").select(*CAR, (F.col("grid") - F.col("first")).alias("start_gain"), *places)


def circuit_deciding_factor(results: DataFrame, races: DataFrame, silver_qualifying: DataFrame, silver_laps: DataFrame) -> DataFrame:
    """Per circuit, how often the faster qualifier and the car with the better median lap finished ahead.

    Counts pairs of classified cars of one race that differ in finish, qualifying time and pace.
    """
    finish = results.filter("position IS NOT NULL").groupBy(*CAR).agg(F.min("position").alias("finish"))
    quali = silver_qualifying.groupBy(*CAR).agg(F.min("best_qualifying_ms").alias("quali")).filter("quali IS NOT NULL")
    pace = reduce_laps(silver_laps).groupBy(*CAR).agg(F.median("lap_time_ms").alias("pace"))
    cars = finish.join(quali, CAR).join(pace, CAR)
    field = cars.groupBy("raceId").agg(F.collect_list(F.struct("finish", "quali", "pace")).alias("cars")).select("raceId", "cars", F.inline("cars"))
    behind = lambda b: (F.col("finish") < b["finish"]) & (F.col("quali") != b["quali"]) & (F.col("pace") != b["pace"])
    counted = field.select(
        "raceId",
        _rivals("cars", behind).alias("pairs"),
        _rivals("cars", lambda b: behind(b) & (F.col("quali") < b["quali"])).alias("quali_right"),
        _rivals("cars", lambda b: behind(b) & (F.col("pace") < b["pace"])).alias("pace_right"),
    )
    circuits = races.select("raceId", "circuitId").distinct()
    totals = counted.join(circuits, "raceId").groupBy("circuitId").agg(*[F.sum(c).alias(c) for c in ("pairs", "quali_right", "pace_right")])
    decider = F.when(F.col("quali_right") > F.col("pace_right"), "qualifying").when(F.col("quali_right") < F.col("pace_right"), "pace").otherwise("equal")
    return totals.filter("pairs > 0").withColumn("decider", decider)
