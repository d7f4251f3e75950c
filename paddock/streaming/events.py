"""Lap events: give every lap an event time and a pit flag, and publish them as files.

Lap records carry no timestamp. A lap's event time is the race start (date and
``HH:MM:SS`` start time, UTC) plus the driver's cumulative lap time up to and
including that lap. Events are published as Parquet files cut by event time, so
a file stream replays the race in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from paddock.functions import clock_time_to_seconds
from paddock.operators.laps import deal_laps

LAP_EVENT_DDL = (
    "raceId BIGINT, driverId BIGINT, lap INT, lap_time_ms INT, cumulative_ms BIGINT, "
    "lap_timestamp TIMESTAMP, pit_flag BOOLEAN"
)
LAP_EVENT_SCHEMA = StructType(
    [
        StructField("raceId", LongType()),
        StructField("driverId", LongType()),
        StructField("lap", IntegerType()),
        StructField("lap_time_ms", IntegerType()),
        StructField("cumulative_ms", LongType()),
        StructField("lap_timestamp", TimestampType()),
        StructField("pit_flag", BooleanType()),
    ]
)
LAP_EVENT_COLUMNS = [f.name for f in LAP_EVENT_SCHEMA.fields]
# One task sorts and writes a file, so files are small. Each time a stream takes in files has a fixed cost,
# so it takes several at a time, up to about ``TRIGGER_ROWS`` events.
FILE_ROWS = 3_000_000
TRIGGER_ROWS = 25_000_000
# Tasks share a file by its row groups; with Spark's default size it would have one or two.
ROW_GROUP_BYTES = 8 << 20


def race_starts(races: DataFrame) -> DataFrame:
    """(raceId, start_ms): epoch milliseconds of each race start; races lacking date or time drop out."""
    secs = clock_time_to_seconds("time")
    return races.select(
        "raceId", (F.unix_date("date").cast("bigint") * 86_400_000 + secs * 1000).alias("start_ms")
    ).filter(F.col("start_ms").isNotNull())


def lap_events(silver_laps: DataFrame, races: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One event per (race, driver, lap) of races with a known start.

    Lap rows and pit keys are dealt out once by ``raceId``. Repeated copies of a lap collapse
    as they arrive there; the join to the race start and the running sum per driver reuse that partitioning.
    """
    laps = silver_laps.select("raceId", "driverId", "lap", "lap_time_ms", F.lit(False).alias("_pit"))
    pits = pit_stops.select(
        "raceId", "driverId", "lap", F.lit(None).cast("int").alias("lap_time_ms"), F.lit(True).alias("_pit")
    )
    per_lap = (
        deal_laps(laps.unionByName(pits), silver_laps.count(), "raceId")
        .groupBy("raceId", "driverId", "lap")
        .agg(F.min("lap_time_ms").alias("lap_time_ms"), F.max("_pit").alias("pit_flag"))
        .filter(F.col("lap_time_ms").isNotNull())
    )
    timed = per_lap.join(race_starts(races), "raceId")
    running = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    return (
        timed.withColumn("cumulative_ms", F.sum("lap_time_ms").over(running).cast("bigint"))
        .withColumn("lap_timestamp", F.timestamp_millis(F.col("start_ms") + F.col("cumulative_ms")))
        .select("raceId", "driverId", "lap", F.col("lap_time_ms").cast("int"), "cumulative_ms", "lap_timestamp", "pit_flag")
    )


def event_time_cuts(races: DataFrame, n_slices: int) -> list[int]:
    """``n_slices - 1`` cut points (epoch ms) at quantiles of race start times.

    Races carry a similar number of laps, so start-time quantiles balance the
    slices; computing them scans only the races table, never the laps.
    """
    if n_slices <= 1:
        return []
    qs = [i / n_slices for i in range(1, n_slices)]
    row = race_starts(races).agg(F.percentile_approx("start_ms", qs, 10_000).alias("q")).first()
    return sorted(set(row["q"] or []))


def slice_of(cuts: list[int]) -> F.Column:
    """Slice number of an event: how many cut points lie at or before its event time."""
    ms = F.unix_millis(F.col("lap_timestamp"))
    return sum((F.when(ms >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))


def stage_events(events: DataFrame, staging: str, cuts: list[int]) -> int:
    """Write events once, partitioned by event-time slice; returns the number of slices."""
    events.withColumn("slice", slice_of(cuts)).write.mode("overwrite").partitionBy("slice").parquet(staging)
    return len(cuts) + 1


def files_for(rows: int, least: int = 1, file_rows: int | None = None) -> int:
    """How many files to publish so many events in; with some room, as stretches of event time differ in size."""
    return max(least, -(-rows * 4 // ((file_rows or FILE_ROWS) * 3)))


def files_at_once(files: int, triggers: int) -> int:
    """How many of these files a stream should take in at a time, in at least so many triggers if there are enough files."""
    return max(1, min(TRIGGER_ROWS // FILE_ROWS, files // triggers))


def publish_events(events: DataFrame, folder: str, mode: str = "errorifexists", files: int = 1, cuts: list[int] | None = None) -> None:
    """Write events as so many stream files, each a stretch of event time in order.

    Tasks write side by side, a file each. Known ``cuts`` between the files spare a first pass over the events to find them.
    """
    rows = events.select(*LAP_EVENT_COLUMNS)
    parts = rows.repartitionByRange(files, "lap_timestamp") if cuts is None else rows.repartitionById(len(cuts) + 1, slice_of(cuts).cast("int"))
    ordered = parts.sortWithinPartitions("lap_timestamp")
    ordered.write.mode(mode).option("maxRecordsPerFile", TRIGGER_ROWS).option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)


def publish_slices(spark: SparkSession, staging: str, folder: str, slices, file_rows: int | None = None) -> None:
    """Append the given staged slices to a stream folder, one write after the other, so that a stream meets them in order."""
    staged = spark.read.schema(LAP_EVENT_DDL + ", slice INT").parquet(staging)
    for s in slices:
        part = staged.filter(F.col("slice") == s)
        publish_events(part, folder, "append", files_for(part.count(), file_rows=file_rows))


def lap_event_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Lap events as a stream: declared schema, ``files_per_trigger`` files per micro-batch (None: all there are)."""
    reader = spark.readStream.schema(LAP_EVENT_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(folder)
