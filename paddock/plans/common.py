"""Shared plumbing for jobs: lazily declared sources and Silver views of them."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import cleaning
from paddock.sources import read_source

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    """Text of a SQL file kept beside the jobs (``plans/sql/<name>.sql``)."""
    return (SQL_DIR / f"{name}.sql").read_text()


class Tables:
    """Source tables of one folder, declared on first use with their schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.tables_dir, name, self.fmt)
        return self._cache[name]

    # Silver forms computed on the fly (not written), for single-query jobs.
    @cached_property
    def races_s(self) -> DataFrame:
        return cleaning.silver_races(self["races"])

    @cached_property
    def results_s(self) -> DataFrame:
        return cleaning.silver_results(self["results"])

    @cached_property
    def qualifying_s(self) -> DataFrame:
        return cleaning.silver_qualifying(self["qualifying"])

    @cached_property
    def laps_s(self) -> DataFrame:
        return cleaning.silver_lap_times(self["lap_times"])
