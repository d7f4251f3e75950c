"""Gold star schema: the race-result fact and driver, constructor, circuit dimensions.

Inputs are Silver DataFrames. Aggregates are computed before they are joined so
the fact keeps the grain of ``results``. Only the fixed-size reference tables
(status, driver and constructor lists, lookups) are broadcast explicitly;
event tables are left to the planner, which broadcasts at run time under AQE
when a side is measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import era_from_year, validity_columns

# Track surface by exact country name (case and white space matter); a parameter
# of dim_circuit, this is the default lookup.
DEFAULT_SURFACES = {
    "Aldoria": "street",
    "Brevania": "mixed/permanent",
    "Calvera": "permanent",
    "Dorsland": "permanent",
}
UNKNOWN_SURFACE = "unknown / requires enrichment"

FACT_COLUMNS = [
    "raceId", "year", "round", "race_name", "date", "circuitId", "driverId", "constructorId", "grid",
    "position", "positionOrder", "points", "laps", "race_duration_ms", "fastestLap", "fastest_lap_ms",
    "fastestLapSpeed", "statusId", "status", "qualifying_position", "q1_ms", "q2_ms", "q3_ms",
    "best_qualifying_ms", "driver_championship_points", "driver_championship_position",
    "driver_wins_to_date", "constructor_championship_points", "constructor_championship_position",
    "constructor_wins_to_date", "pit_stop_count", "total_pit_stop_ms", "avg_pit_stop_ms",
    "position_was_missing", "time_was_missing", "milliseconds_was_missing",
]


def _without_year(df: DataFrame) -> DataFrame:
    """Silver tables read back carry ``year``; drop it before joining races again."""
    return df.drop("year") if "year" in df.columns else df


def pit_summary(pit_stops: DataFrame, ms_col: str = "milliseconds") -> DataFrame:
    """Per race and driver: stops with a stop number, total and mean stop time.

    A map-side partial aggregate keeps the shuffle at one row per key and task.
    """
    return pit_stops.groupBy("raceId", "driverId").agg(
        F.count("stop").alias("pit_stop_count"),
        F.sum(ms_col).cast("bigint").alias("total_pit_stop_ms"),
        F.avg(ms_col).alias("avg_pit_stop_ms"),
    )


def fact_race_result(
    results: DataFrame,
    races: DataFrame,
    qualifying: DataFrame,
    driver_standings: DataFrame,
    constructor_standings: DataFrame,
    pits: DataFrame,
    status: DataFrame,
) -> DataFrame:
    """Each Silver result enriched by left equi-joins; repeated matches multiply rows.

    ``pits`` is the output of :func:`pit_summary`; an entry without pit stops
    gets ``pit_stop_count`` 0 and NULL durations.
    """
    r = _without_year(results).drop("ingested_at", "source_file")
    race_cols = races.select("raceId", "year", "round", "race_name", "date", "circuitId")
    quali = _without_year(qualifying).select(
        "raceId", "driverId", F.col("position").alias("qualifying_position"),
        "q1_ms", "q2_ms", "q3_ms", "best_qualifying_ms",
    )
    dstand = _without_year(driver_standings).select(
        "raceId", "driverId",
        F.col("points").alias("driver_championship_points"),
        F.col("position").alias("driver_championship_position"),
        F.col("wins").alias("driver_wins_to_date"),
    )
    cstand = _without_year(constructor_standings).select(
        "raceId", "constructorId",
        F.col("points").alias("constructor_championship_points"),
        F.col("position").alias("constructor_championship_position"),
        F.col("wins").alias("constructor_wins_to_date"),
    )
    # What belongs to a race's driver is attached under one partitioning of the results; only then do they move for the rest.
    entries = r
    for per_driver in (quali, dstand, _without_year(pits)):
        entries = entries.join(per_driver, ["raceId", "driverId"], "left")
    teams = entries.join(cstand, ["raceId", "constructorId"], "left").fillna(0, subset=["pit_stop_count"])
    dated = teams.join(race_cols, "raceId", "left")
    return dated.join(F.broadcast(status.select("statusId", "status")), "statusId", "left").select(*FACT_COLUMNS)


def _span(results: DataFrame, races: DataFrame, key: str, first: str, last: str) -> DataFrame:
    """First and last non-NULL season and distinct races per key.

    The distinct count is planned as a two-level aggregate on (key, raceId), so a
    driver in nine races of ten still sends one row per race and task, not one
    per result.
    """
    joined = _without_year(results).select(key, "raceId").join(
        races.select("raceId", "year"), "raceId", "left"
    )
    return joined.groupBy(key).agg(
        F.min("year").alias(first),
        F.max("year").alias(last),
        F.count_distinct("raceId").alias("race_count"),
    )


def season_counts(results: DataFrame, key: str) -> DataFrame:
    """Distinct races per ``key`` and season of Silver results, which carry ``year``.

    A race lies in one season, so seasons can be recounted one by one and added up (:func:`span_of_seasons`).
    """
    return results.groupBy(key, "year").agg(F.count_distinct("raceId").alias("races"))


def span_of_seasons(seasons: DataFrame, key: str, first: str, last: str) -> DataFrame:
    """First and last season and race count per ``key``, from its :func:`season_counts`."""
    return seasons.groupBy(key).agg(F.min("year").alias(first), F.max("year").alias(last), F.sum("races").alias("race_count"))


def dim_driver(drivers: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per driver: attributes, full name, career span, race count, validity stamps."""
    return driver_rows(drivers, _span(results, races, "driverId", "career_start_year", "career_end_year"))


def driver_rows(drivers: DataFrame, career: DataFrame) -> DataFrame:
    """The driver dimension from drivers and their careers."""
    named = drivers if "driver_name" in drivers.columns else drivers.withColumn(
        "driver_name", F.concat_ws(" ", "forename", "surname")
    )
    audit = [c for c in ("ingested_at", "source_file") if c in drivers.columns]
    return named.join(career, "driverId", "left").select(
        "driverId", "driverRef", "driver_name", "number", "code", "dob", "nationality",
        "career_start_year", "career_end_year", "race_count",
        *[v.alias(k) for k, v in validity_columns().items()],
        *audit,
    )


def dim_constructor(constructors: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per constructor: span, distinct races, and the era of its first season."""
    return constructor_rows(constructors, _span(results, races, "constructorId", "first_season", "last_season"))


def constructor_rows(constructors: DataFrame, span: DataFrame) -> DataFrame:
    """The constructor dimension from constructors and their spans."""
    named = constructors if "constructor_name" in constructors.columns else constructors.withColumnRenamed(
        "name", "constructor_name"
    )
    audit = [c for c in ("ingested_at", "source_file") if c in constructors.columns]
    return named.join(span, "constructorId", "left").select(
        "constructorId", "constructorRef", "constructor_name", "nationality",
        "first_season", "last_season", "race_count",
        era_from_year(F.col("first_season")).alias("era_classification"),
        *audit,
    )


def surface_table(spark: SparkSession, surfaces: dict[str, str]) -> DataFrame:
    """A small inline lookup table of country to track surface."""
    return spark.createDataFrame(list(surfaces.items()), "country STRING, surface_type STRING")


def dim_circuit(circuits: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Circuit geography plus a surface looked up by exact country name."""
    named = circuits if "circuit_name" in circuits.columns else circuits.withColumnRenamed("name", "circuit_name")
    audit = [c for c in ("ingested_at", "source_file") if c in circuits.columns]
    return named.join(F.broadcast(surfaces), "country", "left").select(
        "circuitId", "circuitRef", "circuit_name", "location", "country", "lat", "lng", "alt",
        F.coalesce(F.col("surface_type"), F.lit(UNKNOWN_SURFACE)).alias("surface_type"),
        *audit,
    )
