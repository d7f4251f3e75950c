"""Single-table batch jobs over the source folder: Silver shapes, Gold tables, checks.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; jobs that
must persist something write it under a fresh run folder in the shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import gold, laps, quality
from paddock.plans.common import Tables, load_sql
from paddock.sources import read_lap_lines, run_folder, write_table

SILVER_RESULTS_COLUMNS = [
    "resultId", "raceId", "driverId", "constructorId", "grid", "position", "positionOrder", "points",
    "laps", "time", "milliseconds", "fastestLap", "fastestLapTime", "statusId", "race_duration_ms",
    "fastest_lap_ms", "position_was_missing", "time_was_missing", "milliseconds_was_missing",
    "fastestLap_was_missing", "rank_was_missing", "fastestLapTime_was_missing", "fastestLapSpeed_was_missing",
]
SILVER_QUALIFYING_COLUMNS = [
    "qualifyId", "raceId", "driverId", "constructorId", "position", "q1", "q2", "q3",
    "q1_was_missing", "q2_was_missing", "q3_was_missing", "q1_ms", "q2_ms", "q3_ms", "best_qualifying_ms",
]
SILVER_LAP_COLUMNS = [
    "raceId", "driverId", "lap", "position", "time", "milliseconds",
    "time_was_missing", "milliseconds_was_missing", "lap_time_ms",
]


def silver_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races in the Silver shape."""
    return Tables(spark, tables_dir).races_s


def silver_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results with flags, filled position and parsed durations."""
    return Tables(spark, tables_dir).results_s.select(*SILVER_RESULTS_COLUMNS)


def silver_qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying with flags, parsed session times and the best of three."""
    return Tables(spark, tables_dir).qualifying_s.select(*SILVER_QUALIFYING_COLUMNS)


def silver_lap_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps with one millisecond value each; unusable rows dropped."""
    return Tables(spark, tables_dir).laps_s.select(*SILVER_LAP_COLUMNS)


def pit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops, total and mean stop time per race and driver."""
    return gold.pit_summary(Tables(spark, tables_dir)["pit_stops"])


def fact_race_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold fact built from Silver forms of the sources, written by season and read back."""
    t = Tables(spark, tables_dir)
    fact = gold.fact_race_result(
        t.results_s, t.races_s, t.qualifying_s, t["driver_standings"], t["constructor_standings"],
        gold.pit_summary(t["pit_stops"]), t["finish_status"],
    )
    path = run_folder(spark, "fact")
    write_table(fact, path, partition_by=["year"], rebalance=True)
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def dim_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gold.dim_driver(t["drivers"], t["results"], t.races_s)


def dim_constructor(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gold.dim_constructor(t["constructors"], t["results"], t.races_s)


def dim_circuit(spark: SparkSession, tables_dir: str, surfaces: dict[str, str] | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gold.dim_circuit(t["circuits"], gold.surface_table(spark, surfaces or gold.DEFAULT_SURFACES))


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan counts across race, driver, constructor and qualifying keys."""
    t = Tables(spark, tables_dir)
    return quality.integrity_report(t["results"], t["races"], t["drivers"], t["constructors"], t["qualifying"])


def top_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten drivers with the most wins, through SQL over named views.

    The views are the Silver results and races and the drivers' names; the win
    filter is pushed into the results scan, so the plan shuffles only the winners.
    """
    t = Tables(spark, tables_dir)
    t.results_s.createOrReplaceTempView("silver_results")
    t.races_s.createOrReplaceTempView("silver_races")
    gold.dim_driver(t["drivers"], t["results"], t.races_s).createOrReplaceTempView("driver_names")
    return spark.sql(load_sql("top_winners_spark"))


def fastest_lap_per_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest lap per race and driver from the Silver laps."""
    return laps.fastest_lap(Tables(spark, tables_dir).laps_s)


def duplicate_entry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race and driver pairs with more than one results row."""
    return quality.duplicate_entries(Tables(spark, tables_dir)["results"])


def lap_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap keys sent more than once and how many distinct versions they carry."""
    return quality.lap_key_conflicts(Tables(spark, tables_dir)["lap_times"])


def enforce_result_keys(
    spark: SparkSession, results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame,
    out_dir: str, on_failure: str = "quarantine",
) -> DataFrame:
    """Apply the race, driver and constructor key rules to results.

    ``report``: nothing removed, the full table is written as clean and the
    rejected rows are returned. ``fail``: raises before any write if a row is
    rejected. ``quarantine``: clean rows and rejected rows (with the first failed
    rule) go to separate tables. Returns the rejected rows as written.
    """
    if on_failure not in quality.QUARANTINE_MODES:
        raise ValueError(f"on_failure must be one of {quality.QUARANTINE_MODES}")
    flagged = quality.flag_result_keys(results, races, drivers, constructors)
    clean, rejected = quality.split_by_checks(flagged, results.columns)
    if on_failure == "fail":
        if not rejected.isEmpty():
            raise quality.IntegrityError("results rows failed key checks; nothing was written")
        write_table(results, f"{out_dir}/clean")
        return spark.createDataFrame([], "resultId BIGINT, failed_check STRING")
    write_table(results if on_failure == "report" else clean, f"{out_dir}/clean")
    write_table(rejected, f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/rejected")


def integrity_quarantine(spark: SparkSession, tables_dir: str, on_failure: str = "quarantine") -> DataFrame:
    """Key checks on results; rejected rows with the first failed rule."""
    t = Tables(spark, tables_dir)
    return enforce_result_keys(
        spark, t["results"], t["races"], t["drivers"], t["constructors"],
        run_folder(spark, "quarantine"), on_failure,
    )


def raw_lap_fastest_from_text(spark: SparkSession, text_path: str) -> DataFrame:
    """Fastest lap per race and driver from raw comma-separated lap lines.

    Header lines (wherever they repeat) and malformed lines are skipped inside
    the JVM parse; only the milliseconds field is used, with no string fallback.
    """
    lines = spark.read.text(text_path)
    parsed = read_lap_lines(lines).withColumnRenamed("milliseconds", "lap_time_ms")
    return laps.fastest_lap(parsed)


def fastest_lap_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The first fastest laps by race and driver, for a look at the table without sorting all of it."""
    return laps.preview(laps.fastest_lap(Tables(spark, tables_dir).laps_s), ["raceId", "driverId"], rows)


def fastest_lap_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest lap per race and driver with a ranking window instead of an aggregate."""
    return laps.fastest_lap_ranked(Tables(spark, tables_dir).laps_s)


def fastest_lap_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest lap per race and driver through Spark SQL over a named view of the Silver laps."""
    Tables(spark, tables_dir).laps_s.createOrReplaceTempView("silver_lap_times")
    return spark.sql(load_sql("fastest_lap_spark"))
