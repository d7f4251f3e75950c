"""Add newly run races to a lake without rebuilding it.

A load brings some races with all rows that name them. It touches their seasons only: in
Silver and in the Gold fact the rows of these races are replaced within their season's
partition, and other races stay. The driver and constructor dimensions add up counts per
season, of which only the touched seasons are counted anew. Every step replaces what an
earlier run of the same load wrote, so a load can be repeated, also after it was stopped.

Loads of one lake run one at a time. Each leaves the merged partitions under ``staging``; a stop while Spark swaps
partitions can be mended from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import cleaning, gold, history
from paddock.plans.medallion import Lake, build_gold, land_bronze, read_layer, run_medallion
from paddock.sources import EVENT_TABLES, run_concurrently, source_path, write_table

FIRST_LOAD = "first"
SPANS = {
    "dim_driver": ("drivers", "driverId", "career_start_year", "career_end_year", gold.driver_rows),
    "dim_constructor": ("constructors", "constructorId", "first_season", "last_season", gold.constructor_rows),
}


def _seasons_path(root: str, key: str) -> str:
    return f"{root}/gold/seasons_by_{key}"


def _count_seasons(spark: SparkSession, root: str, years: list[int | None] | None = None) -> None:
    """Count each driver's and constructor's races in the given seasons (all, if None)."""
    results = spark.read.parquet(f"{root}/silver/results")
    if years is not None:
        known = [y for y in years if y is not None]
        results = results.filter(F.col("year").isin(known) | (F.col("year").isNull() if None in years else F.lit(False)))
    for _, key, *_ in SPANS.values():
        write_table(gold.season_counts(results, key), _seasons_path(root, key), ["year"], dynamic=years is not None)


def create_lake(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Build a lake that can take further loads from source tables."""
    run_medallion(spark, tables_dir, root, load=FIRST_LOAD)
    _count_seasons(spark, root)


def load_name(races: DataFrame) -> str:
    """A name for the load of these races: the same races always give the same one."""
    ids = races.select("raceId").distinct().agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("raceId"))).first()
    return f"races_{ids[0]}_{(ids[1] or 0) % 2**64:016x}"


def load_races(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Bring the lake at ``root`` up to date with the races in ``tables_dir``.

    The folder holds the event tables, each with all its rows of these races; a race that the lake
    has already is replaced. The reference tables of the lake stay as they are.
    """
    name = load_name(spark.read.parquet(source_path(tables_dir, "races")))
    lake = Lake(root, name)
    bronze = read_layer(spark, land_bronze(spark, tables_dir, lake, names=EVENT_TABLES))
    races = cleaning.to_silver("races", bronze["races"])
    new = {table: cleaning.attach_year(cleaning.to_silver(table, df), races) for table, df in bronze.items()}
    years = [row.year for row in races.select("year").distinct().collect()]  # a handful of seasons

    def merge(layer: str, table: str, rows: DataFrame):
        staging = f"{root}/staging/{name}/{layer}/{table}"
        return lambda: history.merge_into_partitions(spark, lake.path(layer, table), rows, ["raceId"], ["year"], staging)

    run_concurrently({table: merge("silver", table, rows) for table, rows in new.items()})
    kept = {table: spark.read.parquet(lake.path("silver", table)) for table in ("drivers", "constructors", "circuits", "finish_status")}
    fact = build_gold(spark, new | kept)["fact_race_result"]
    merge("gold", "fact_race_result", fact)()

    _count_seasons(spark, root, years)
    for dimension, (table, key, first, last, rows) in SPANS.items():
        seasons = spark.read.parquet(_seasons_path(root, key))
        write_table(rows(kept[table], gold.span_of_seasons(seasons, key, first, last)), lake.path("gold", dimension))


def standing_of_gold(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's and constructor's seasons and races, and how many facts and points the fact table has for them."""
    fact = spark.read.parquet(f"{root}/gold/fact_race_result")
    parts = []
    for dimension, (_, key, first, last, _) in SPANS.items():
        totals = fact.groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("points").alias("fact_points"))
        parts.append(
            spark.read.parquet(f"{root}/gold/{dimension}").join(totals, key, "left").select(
                F.lit(dimension.removeprefix("dim_")).alias("kind"), F.col(key).alias("id"),
                F.col(first).cast("int").alias("first_season"), F.col(last).cast("int").alias("last_season"),
                "race_count", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"), "fact_points",
            )
        )
    return parts[0].unionByName(parts[1])
