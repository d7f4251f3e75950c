"""Driver against driver, and driver against car."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.sequences import join_null_safe
from paddock.sources.sinks import shared_root

ROUNDS, PULL = 20, 5
#: Rounds after which the effects are written down, so that plans stay short.
ROUNDS_A_PLAN = 5


def teammate_head_to_head(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Races, finishes, qualifying and points of each pair of teammates per season.

    Repeated results of a driver and car count once. Pairs come from the few cars that a team enters in a race.
    """
    entries = (
        results.filter(F.col("constructorId").isNotNull())
        .groupBy("raceId", "constructorId", "driverId")
        .agg(F.min("positionOrder").alias("finish"), F.sum("points").alias("points"))
    )
    ranks = qualifying.groupBy("raceId", "driverId").agg(F.min("position").alias("quali"))
    ranked = entries.join(ranks, ["raceId", "driverId"], "left").join(races.select("raceId", "year"), "raceId")
    side = lambda n: ranked.select(
        "raceId", "constructorId", *(["year"] if n == 1 else []),
        F.col("driverId").alias(f"d{n}"), *[F.col(c).alias(f"{c}{n}") for c in ("finish", "quali", "points")],
    )
    pairs = side(1).join(side(2), ["raceId", "constructorId"]).filter("d1 < d2")
    return pairs.groupBy("year", "constructorId", "d1", "d2").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("finish1") < F.col("finish2")).alias("d1_ahead"),
        F.count_if(F.col("finish2") < F.col("finish1")).alias("d2_ahead"),
        F.count_if(F.col("quali1") < F.col("quali2")).alias("d1_quali_ahead"),
        F.count_if(F.col("quali2") < F.col("quali1")).alias("d2_quali_ahead"),
        F.sum("points1").alias("d1_points"),
        F.sum("points2").alias("d2_points"),
    )


def driver_car_split(results: DataFrame, races: DataFrame, rounds: int = ROUNDS, pull: float = PULL) -> DataFrame:
    """How many places a driver and a car (a constructor in one season) each add to a finish.

    Both effects are fitted in turn, each to what the other leaves unexplained, and pulled
    towards 0 as if by ``pull`` average results. Results are first summed per
    driver and car, so the rounds work on a table that grows with careers, not with races.
    """
    spark = results.sparkSession
    shared_root(spark)
    rows = results.filter(F.col("constructorId").isNotNull()).join(races.select("raceId", "year"), "raceId")
    cells = rows.groupBy("driverId", "constructorId", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("positionOrder").alias("places")).checkpoint()
    mean = cells.agg(F.sum("places") / F.sum("n")).first()[0] or 0.0
    driver, car = ["driverId"], ["constructorId", "year"]

    def fitted(keys: list[str], others: DataFrame, other_keys: list[str]) -> DataFrame:
        left = F.col("places") - F.col("n") * (F.lit(mean) + F.col("effect"))
        return join_null_safe(cells, others, other_keys).groupBy(*keys).agg((F.sum(left) / (F.sum("n") + pull)).alias("effect"))

    cars = cells.select(*car).distinct().withColumn("effect", F.lit(0.0))
    for number in range(1, rounds + 1):
        drivers = fitted(driver, cars, car)
        if number % ROUNDS_A_PLAN == 0 or number == rounds:
            drivers = drivers.checkpoint()
        cars = fitted(car, drivers, driver)

    def named(kind: str, id_: str, year, effects: DataFrame, keys: list[str]) -> DataFrame:
        starts = cells.groupBy(*keys).agg(F.sum("n").alias("starts"))
        return join_null_safe(starts, effects, keys).select(F.lit(kind).alias("kind"), F.col(id_).alias("id"), year.cast("int").alias("year"), "starts", "effect")

    return named("driver", "driverId", F.lit(None), drivers, driver).unionByName(named("car", "constructorId", F.col("year"), cars, car))
