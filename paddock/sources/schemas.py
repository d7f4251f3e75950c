"""Declared schemas of the source tables, in declared column order.

Sources are never schema-inferred: every reader binds these DDL schemas. Ids are
BIGINT, session and lap times are kept as raw strings.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_DDL: dict[str, str] = {
    "circuits": (
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    "constructors": "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    "drivers": (
        "driverId BIGINT, driverRef STRING, number INT, code STRING, forename STRING, surname STRING, "
        "dob DATE, nationality STRING, url STRING"
    ),
    "finish_status": "statusId BIGINT, status STRING",
    "constructor_lineage": "fromConstructorId BIGINT, toConstructorId BIGINT, relationship STRING, year INT",
    "races": (
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING, "
        "url STRING, fp1_date DATE, fp1_time STRING, fp2_date DATE, fp2_time STRING, fp3_date DATE, "
        "fp3_time STRING, quali_date DATE, quali_time STRING, sprint_date DATE, sprint_time STRING"
    ),
    "results": (
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
        "position INT, positionText STRING, positionOrder INT, points DOUBLE, laps INT, time STRING, "
        "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed DOUBLE, "
        "statusId BIGINT"
    ),
    "qualifying": (
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    "lap_times": "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    "pit_stops": (
        "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, milliseconds INT"
    ),
    "driver_standings": (
        "driverStandingsId BIGINT, raceId BIGINT, driverId BIGINT, points DOUBLE, position INT, "
        "positionText STRING, wins INT"
    ),
    "constructor_standings": (
        "constructorStandingsId BIGINT, raceId BIGINT, constructorId BIGINT, points DOUBLE, "
        "position INT, positionText STRING, wins INT"
    ),
}

# Reference tables keep a fixed size as race history grows, so they may be broadcast.
DIMENSION_TABLES = ("circuits", "constructors", "drivers", "finish_status", "constructor_lineage")
# Event tables grow with the number of races; never broadcast them blindly.
EVENT_TABLES = (
    "races",
    "results",
    "qualifying",
    "lap_times",
    "pit_stops",
    "driver_standings",
    "constructor_standings",
)
SOURCE_TABLES = DIMENSION_TABLES + EVENT_TABLES


def source_schema(name: str) -> StructType:
    """The declared ``StructType`` of a source table."""
    return StructType.fromDDL(SOURCE_DDL[name])
