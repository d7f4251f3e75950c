"""Bronze landed from raw CSV files equals the same tables read from Parquet."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.plans import medallion
from paddock.sources import SOURCE_TABLES, read_source, run_folder


def as_raw_text_reads(df):
    """In raw CSV the token \\N means NULL, so a stored "\\N" string reads back as NULL."""
    return df.select(
        *[
            F.when(F.col(f.name) != "\\N", F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def test_bronze_from_csv_matches_parquet_sources(spark, data_root):
    tables = str(data_root / "sf0.001")
    raw = run_folder(spark, "test_raw_csv")
    for name in SOURCE_TABLES:
        (
            read_source(spark, tables, name)
            .coalesce(1)
            .write.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", "\\N")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{raw}/{name}.csv")
        )
    lake = medallion.Lake(run_folder(spark, "test_csv_lake"))
    paths = medallion.land_bronze(spark, raw, lake, fmt="csv")
    for name in SOURCE_TABLES:
        landed = spark.read.parquet(paths[name]).drop("ingested_at", "source_file")
        source = as_raw_text_reads(read_source(spark, tables, name)).select(*landed.columns)
        assert landed.exceptAll(source).isEmpty() and source.exceptAll(landed).isEmpty(), name
        assert lake.counts["bronze"][name] == source.count()
    stamps = spark.read.parquet(paths["results"]).select("ingested_at", "source_file").distinct().collect()
    assert len(stamps) == 1 and stamps[0].source_file == "results.csv"
