"""The medallion batch chain: raw sources -> Bronze -> Silver -> Gold.

Each layer reads what the previous layer wrote, so every layer is a restart
point and its Parquet files cut the lineage. The whole run shares one
``ingested_at`` value fixed on the driver. Every write is a static overwrite,
so a rerun replaces rather than appends.

Layout: Bronze keeps sources as landed (races by year). Silver tables keyed by
race gain ``year`` and are partitioned by it, rebalanced by year before the
write so each task writes one folder and a large season is split across tasks.
Gold's fact is partitioned the same way; dimensions are single tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import cleaning, gold, quality
from paddock.sources import (
    SOURCE_TABLES,
    audit_columns,
    counts_frame,
    job_folder,
    read_sources,
    run_concurrently,
    run_folder,
    run_timestamp,
    source_path,
    union_all,
    write_counted,
    write_table,
)

GOLD_TABLES = ("fact_race_result", "dim_driver", "dim_constructor", "dim_circuit")


@dataclass
class Lake:
    """Folder layout of one lakehouse run, and the rows written per layer and table.

    A lake that takes further loads keeps the Bronze rows of each ``load`` in a partition of their own.
    """

    root: str
    load: str | None = None
    ingested_at: object = field(default_factory=run_timestamp)
    counts: dict = field(default_factory=dict)

    def path(self, layer: str, table: str) -> str:
        part = f"/load={self.load}" if self.load and layer == "bronze" else ""
        return f"{self.root}/{layer}/{table}{part}"


def land_bronze(
    spark: SparkSession, tables_dir: str, lake: Lake, fmt: str = "parquet", names: tuple[str, ...] = SOURCE_TABLES
) -> dict[str, str]:
    """Read every source (or those in ``names``) with its declared schema and write it as Bronze.

    All sources are declared before the first write, so a missing source fails
    the job with nothing written.
    """
    sources = read_sources(spark, tables_dir, names, fmt)
    paths = {name: lake.path("bronze", name) for name in sources}

    def land(name: str, df: DataFrame):
        stamped = df.withColumns(audit_columns(lake.ingested_at, source_path(tables_dir, name, fmt)))
        return lambda: write_counted(stamped, paths[name], partition_by=["year"] if name == "races" else None)

    lake.counts["bronze"] = run_concurrently({name: land(name, df) for name, df in sources.items()})
    return paths


def read_layer(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(p) for name, p in paths.items()}


def publish_silver(spark: SparkSession, bronze: dict[str, DataFrame], lake: Lake) -> dict[str, str]:
    """Clean Bronze into Silver; tables keyed by race gain ``year`` and are partitioned by it."""
    silver = {name: cleaning.to_silver(name, df) for name, df in bronze.items()}
    races = silver["races"]
    paths = {name: lake.path("silver", name) for name in silver}

    def publish(name: str, df: DataFrame):
        if "raceId" in df.columns:
            return lambda: write_counted(
                cleaning.attach_year(df, races), paths[name], partition_by=["year"], rebalance=True
            )
        return lambda: write_counted(df, paths[name])

    lake.counts["silver"] = run_concurrently({name: publish(name, df) for name, df in silver.items()})
    return paths


def build_gold(spark: SparkSession, silver: dict[str, DataFrame], surfaces: dict[str, str] | None = None):
    """The four Gold DataFrames from Silver DataFrames."""
    pits = gold.pit_summary(silver["pit_stops"], ms_col="pit_stop_ms")
    fact = gold.fact_race_result(
        silver["results"], silver["races"], silver["qualifying"], silver["driver_standings"],
        silver["constructor_standings"], pits, silver["finish_status"],
    )
    lookup = gold.surface_table(spark, surfaces or gold.DEFAULT_SURFACES)
    return {
        "fact_race_result": fact,
        "dim_driver": gold.dim_driver(silver["drivers"], silver["results"], silver["races"]),
        "dim_constructor": gold.dim_constructor(silver["constructors"], silver["results"], silver["races"]),
        "dim_circuit": gold.dim_circuit(silver["circuits"], lookup),
    }


def publish_gold(spark: SparkSession, silver: dict[str, DataFrame], lake: Lake) -> dict[str, str]:
    """Write the star schema and register the written tables as SQL views."""
    tables = build_gold(spark, silver)
    paths = {name: lake.path("gold", name) for name in tables}

    def publish(name: str, df: DataFrame):
        if name == "fact_race_result":
            return lambda: write_counted(df, paths[name], partition_by=["year"], rebalance=True)
        return lambda: write_counted(df, paths[name])

    lake.counts["gold"] = run_concurrently({name: publish(name, df) for name, df in tables.items()})
    for name, path in paths.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return paths


def write_integrity_report(spark: SparkSession, silver: dict[str, DataFrame], lake: Lake) -> str:
    report = quality.integrity_report(
        silver["results"], silver["races"], silver["drivers"], silver["constructors"], silver["qualifying"]
    )
    path = lake.path("quality", "integrity_report")
    write_table(report, path)
    return path


def layer_counts(spark: SparkSession, lake: Lake, layer: str) -> DataFrame:
    """Rows written per table of a layer, counted from the written files."""
    return counts_frame(spark, lake.counts[layer], layer=layer)


def run_medallion(
    spark: SparkSession, tables_dir: str, root: str | None = None, fmt: str = "parquet", load: str | None = None
):
    """Run Bronze, Silver (plus the integrity report) and Gold; returns (lake, paths by layer)."""
    lake = Lake(root or run_folder(spark, "medallion"), load)
    bronze_paths = land_bronze(spark, tables_dir, lake, fmt)
    silver_paths = publish_silver(spark, read_layer(spark, bronze_paths), lake)
    silver = read_layer(spark, silver_paths)
    write_integrity_report(spark, silver, lake)
    gold_paths = publish_gold(spark, silver, lake)
    return lake, {"bronze": bronze_paths, "silver": silver_paths, "gold": gold_paths}


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all sources as Bronze; one row per table with the rows landed."""
    lake = Lake(run_folder(spark, "bronze"))
    land_bronze(spark, tables_dir, lake)
    return layer_counts(spark, lake, "bronze").drop("layer")


def silver_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land Bronze, clean it into Silver; one row per Silver table with its row count."""
    lake = Lake(run_folder(spark, "silver"))
    bronze_paths = land_bronze(spark, tables_dir, lake)
    publish_silver(spark, read_layer(spark, bronze_paths), lake)
    return layer_counts(spark, lake, "silver").drop("layer")


def gold_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole chain and report the four Gold tables' row counts."""
    lake, _ = run_medallion(spark, tables_dir, run_folder(spark, "gold"))
    return layer_counts(spark, lake, "gold").drop("layer")


def medallion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full chain; one row per written table: (layer, table_name, row_count)."""
    lake, _ = run_medallion(spark, tables_dir, job_folder(spark, "medallion", tables_dir))
    return union_all([layer_counts(spark, lake, layer) for layer in ("bronze", "silver", "gold")])
