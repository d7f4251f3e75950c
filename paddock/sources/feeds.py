"""Load raw text feeds under their declared schemas and keep a log of what did not fit.

A feed is one folder or file of comma-separated text per table, ``<table>.csv``, with a header line, ``"`` as quote
and ``\\N`` for NULL. Each field is read as text first and then converted. A text that does not fit its
column's type becomes NULL, and the table, row, column and text are logged, so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.sources.readers import source_path
from paddock.sources.schemas import SOURCE_TABLES, source_schema
from paddock.sources.sinks import run_concurrently, union_all, write_table

NULL = "\\N"
REJECTED = "rejected"
# An unquoted empty field is an empty text too. Spark reads it as this NULL marker, which no text equals.
FEED_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\0absent", "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


class HeaderError(ValueError):
    """A feed's header lacks declared columns."""


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a feed: its declared columns, typed, and ``rejected``, the fields (column, text) that did not fit.

    Columns are found by the header, in any order; undeclared ones are left out. Raises :class:`HeaderError` if one is missing.
    """
    raw = spark.read.options(**FEED_OPTIONS).csv(source_path(folder, name, "csv"))
    schema = source_schema(name)
    missing = [f.name for f in schema if f.name not in raw.columns]
    if missing:
        raise HeaderError(f"{name}: the header lacks {', '.join(missing)}")
    columns, rejects = [], []
    for field in schema:
        written = F.coalesce(F.col(f"`{field.name}`"), F.lit(""))
        text = F.when(written != NULL, written)
        if field.dataType == StringType():
            columns.append(text.alias(field.name))
        else:
            value = text.try_cast(field.dataType)
            columns.append(value.alias(field.name))
            rejects.append(F.when(text.isNotNull() & value.isNull(), F.struct(F.lit(field.name).alias("column"), text.alias("text"))))
    return raw.select(*columns, F.array_compact(F.array(*rejects)).alias(REJECTED))


def rejected_fields(loaded: DataFrame, name: str) -> DataFrame:
    """The log of a loaded table: one row per rejected field, with the row's value in the table's first column."""
    fields = loaded.select(F.col(loaded.columns[0]).cast("bigint").alias("row_id"), F.explode(REJECTED).alias("_r"))
    return fields.select(F.lit(name.lower()).alias("table_name"), "row_id", F.col("_r.column").alias("column_name"), F.col("_r.text").alias("raw_text"))


def load_feeds(spark: SparkSession, folder: str, out: str, names: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Load all tables of a feed to ``out`` and return the log, which is written there too.

    Every header is checked before the first write. The text is parsed once: the log comes from the written tables' ``rejected`` column.
    """
    feeds = {name: read_feed(spark, folder, name) for name in names}
    run_concurrently({name: lambda name=name, df=df: write_table(df, f"{out}/{name}") for name, df in feeds.items()})
    write_table(union_all([rejected_fields(spark.read.parquet(f"{out}/{name}"), name) for name in names]), f"{out}/{REJECTED}_fields")
    return spark.read.parquet(f"{out}/{REJECTED}_fields")
