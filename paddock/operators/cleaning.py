"""Silver cleaning: conform names, flag missing values, parse time strings.

Each function maps one Bronze (or source) DataFrame to its Silver shape with a
single projection, so Catalyst collapses it into the scan and prunes columns a
consumer does not read. Audit columns pass through when present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import add_missing_flags, driver_full_name, lap_time_to_ms, race_time_to_ms

AUDIT_COLUMNS = ("ingested_at", "source_file")

RESULT_FLAG_COLUMNS = ["position", "time", "milliseconds", "fastestLap", "rank", "fastestLapTime", "fastestLapSpeed"]
QUALIFYING_FLAG_COLUMNS = ["q1", "q2", "q3"]
LAP_FLAG_COLUMNS = ["time", "milliseconds"]


def _audit(df: DataFrame) -> list[str]:
    return [c for c in AUDIT_COLUMNS if c in df.columns]


def silver_races(races: DataFrame) -> DataFrame:
    """Races narrowed to six columns (plus audit), ``name`` renamed ``race_name``."""
    return races.select(
        "raceId", "year", "round", "circuitId", F.col("name").alias("race_name"), "date", *_audit(races)
    )


def silver_results(results: DataFrame) -> DataFrame:
    """Results with missing flags, parsed durations and a filled position.

    ``race_duration_ms`` prefers ``milliseconds`` and falls back to the parsed
    ``time``; ``fastest_lap_ms`` parses ``fastestLapTime``. ``position`` is filled
    from ``positionOrder`` so retired cars look classified; ``position_was_missing``
    tells them apart.
    """
    flagged = add_missing_flags(results, RESULT_FLAG_COLUMNS)
    return flagged.withColumns(
        {
            "race_duration_ms": F.coalesce(F.col("milliseconds"), race_time_to_ms("time")),
            "fastest_lap_ms": lap_time_to_ms("fastestLapTime"),
            "position": F.coalesce(F.col("position"), F.col("positionOrder")),
        }
    )


def silver_qualifying(qualifying: DataFrame) -> DataFrame:
    """Qualifying with flags for NULL session strings, parsed times and the best of three."""
    flagged = add_missing_flags(qualifying, QUALIFYING_FLAG_COLUMNS)
    parsed = flagged.withColumns({f"{q}_ms": lap_time_to_ms(q) for q in QUALIFYING_FLAG_COLUMNS})
    # least() skips NULLs and is NULL only when all three are NULL.
    return parsed.withColumn("best_qualifying_ms", F.least("q1_ms", "q2_ms", "q3_ms"))


def silver_lap_times(lap_times: DataFrame) -> DataFrame:
    """Laps with one millisecond value each; rows with neither a number nor a parseable time drop."""
    flagged = add_missing_flags(lap_times, LAP_FLAG_COLUMNS)
    with_ms = flagged.withColumn("lap_time_ms", F.coalesce(F.col("milliseconds"), lap_time_to_ms("time")))
    return with_ms.filter(F.col("lap_time_ms").isNotNull())


def silver_pit_stops(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.withColumnRenamed("milliseconds", "pit_stop_ms")


def silver_drivers(drivers: DataFrame) -> DataFrame:
    return drivers.withColumn("driver_name", driver_full_name("forename", "surname"))


def silver_constructors(constructors: DataFrame) -> DataFrame:
    return constructors.withColumnRenamed("name", "constructor_name")


def silver_circuits(circuits: DataFrame) -> DataFrame:
    return circuits.withColumnRenamed("name", "circuit_name")


def attach_year(df: DataFrame, races: DataFrame) -> DataFrame:
    """Add the season ``year`` from races to a table keyed by ``raceId``.

    A left join: rows of unknown races keep a NULL year. Races are an event table
    that grows with history, so no broadcast is forced; AQE broadcasts it at run
    time only when its measured size is under the threshold.
    """
    if "year" in df.columns:
        return df
    return df.join(races.select("raceId", "year"), "raceId", "left")


# Transform from the source table name to its Silver form.
SILVER_TRANSFORMS = {
    "races": silver_races,
    "results": silver_results,
    "qualifying": silver_qualifying,
    "lap_times": silver_lap_times,
    "pit_stops": silver_pit_stops,
    "drivers": silver_drivers,
    "constructors": silver_constructors,
    "circuits": silver_circuits,
}


def to_silver(name: str, df: DataFrame) -> DataFrame:
    """Silver form of a source table; tables without cleaning rules pass through."""
    return SILVER_TRANSFORMS.get(name, lambda d: d)(df)
