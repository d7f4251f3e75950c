"""The first rows of every group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, keys: list[str], order: list[Column | str], n: int = 1) -> DataFrame:
    """The ``n`` first rows in ``order`` for each combination of ``keys``.

    Spark turns the limit on the place into a group limit, so each task drops all but ``n`` rows of a group before the shuffle.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.select("*", place.alias("_place")).where(F.col("_place") <= n).drop("_place")
