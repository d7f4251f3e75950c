"""Readers for raw race sources.

``read_source`` binds a declared schema to Parquet or CSV input; CSV follows the
raw-file conventions (header, ``"`` as quote and escape, ``\\N`` as NULL,
permissive: a value that does not fit its type becomes NULL). ``read_lap_lines``
turns raw comma-separated lap text into typed rows with ``from_csv`` so the
parsing stays in the JVM.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.schemas import SOURCE_DDL, SOURCE_TABLES, source_schema

# Raw-file conventions; values are kept exactly as stored (no white-space trimming).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def source_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table in its declared schema.

    A value of another type than declared is converted, or NULL where it can't be; so is a missing column.
    A missing path fails here, when the DataFrame is declared, so a job that
    declares all of its sources first fails before it writes anything.
    """
    schema = source_schema(name)
    path = source_path(tables_dir, name, fmt)
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    if fmt == "parquet":
        stored = spark.read.parquet(path)
        kinds = {f.name: f.dataType for f in stored.schema}
        return stored.select(
            *[
                F.col(f.name) if kinds.get(f.name) == f.dataType
                else (F.col(f.name) if f.name in kinds else F.lit(None)).try_cast(f.dataType).alias(f.name)
                for f in schema
            ]
        )
    raise ValueError(f"unsupported source format: {fmt}")


def read_sources(
    spark: SparkSession, tables_dir: str, names=SOURCE_TABLES, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Declare every named source; raises before any write if one is missing."""
    return {name: read_source(spark, tables_dir, name, fmt) for name in names}


def run_timestamp() -> dt.datetime:
    """One load time for a whole run, fixed on the driver."""
    return dt.datetime.now(dt.timezone.utc)


def audit_columns(ingested_at: dt.datetime, source_file: str) -> dict[str, Column]:
    """Audit columns stamped on each Bronze row: run load time and bare file name."""
    return {
        "ingested_at": F.lit(ingested_at).cast("timestamp"),
        "source_file": F.lit(os.path.basename(source_file.rstrip("/"))),
    }


def read_lap_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse raw lap text lines into typed laps.

    Skips header lines (wherever they repeat), lines whose milliseconds field is
    empty or ``\\N``, and lines that do not split into six fields with integer
    raceId, driverId, lap and milliseconds. ``\\N`` in the time field is NULL.
    Malformed lines are dropped, never raised.
    """
    raw = F.col(value_col)
    n_fields = F.size(F.split(raw, ",", -1))
    text_schema = "raceId STRING, driverId STRING, lap STRING, position STRING, time STRING, milliseconds STRING"
    parsed = lines.select(
        n_fields.alias("_n"),
        F.from_csv(raw, text_schema, {"quote": '"', "escape": '"', "nullValue": "\\N"}).alias("_f"),
    )

    def as_int(name: str, kind: str) -> Column:
        return F.col(f"_f.{name}").try_cast(kind)

    typed = parsed.select(
        F.col("_n"),
        as_int("raceId", "bigint").alias("raceId"),
        as_int("driverId", "bigint").alias("driverId"),
        as_int("lap", "int").alias("lap"),
        as_int("position", "int").alias("position"),
        F.when(F.col("_f.time") != "\\N", F.col("_f.time")).alias("time"),
        as_int("milliseconds", "int").alias("milliseconds"),
    )
    return typed.filter(
        (F.col("_n") == 6)
        & F.col("raceId").isNotNull()
        & F.col("driverId").isNotNull()
        & F.col("lap").isNotNull()
        & F.col("milliseconds").isNotNull()
    ).drop("_n")


__all__ = [
    "CSV_OPTIONS",
    "SOURCE_DDL",
    "audit_columns",
    "read_lap_lines",
    "read_source",
    "read_sources",
    "run_timestamp",
    "source_path",
]
