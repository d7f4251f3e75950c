"""Helpers shared by the corpus operators: reading tables, cutting lineage, graph components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.sinks import shared_root

#: One word: a run of anything but ASCII white space (space, tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(df: DataFrame, group: str, key: str, chunk_rows: int = 200_000) -> DataFrame:
    """Add ``slot``: rows of each ``group`` numbered from 0 without gaps.

    No task sorts a whole group: rows are dealt into chunks by a hash of ``key``,
    numbered within their chunk, and moved up by the rows in the group's earlier
    chunks. ``df`` must give the same rows when read twice. The chunk count follows
    the row count, so chunks keep their size as the data grows. Rows that share a
    key are numbered in an order of their hash over all columns.
    """
    # A second digit spreads a key that repeats very often; equal rows may swap numbers, which changes nothing.
    chunks = max(1, -(-df.count() // chunk_rows))
    row = F.xxhash64(*df.columns)
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(key, row), F.lit(chunks)))
    sizes = dealt.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_chunk").orderBy(key, row)
    numbered = dealt.withColumn("_at", F.row_number().over(within) - 1)
    joined = numbered.join(starts.withColumnsRenamed({group: "_g", "_chunk": "_c"}), (F.col(group).eqNullSafe(F.col("_g"))) & (F.col("_chunk") == F.col("_c")))
    return joined.select(*df.columns, (F.col("_start") + F.col("_at")).cast("bigint").alias("slot"))


def components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b): one row (node, root) per node.

    ``root`` is the smallest node of the component. Large-star and small-star steps
    alternate: each hangs a node's neighbours under its smallest neighbour, so the
    edges turn into one star per component after a number of rounds that grows with
    the logarithm of the longest path. Only a count and a checksum reach the Spark
    driver. Raises if ``max_rounds`` is not enough, rather than returning parts.
    """
    forward = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, stars = None, cut(forward)
    for _ in range(max_rounds):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = cut(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = stars.select(F.col("b").alias("node")).distinct()
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                roots.select("node", F.col("node").alias("root"))
            )
        before = now
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def forest(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For items 0 to ``count`` - 1 linked in pairs, the smallest member of each one's component."""
    label = np.arange(count)
    while True:
        lower = label.copy()
        np.minimum.at(lower, i, label[j])
        np.minimum.at(lower, j, label[i])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def whole_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column, nulls as empty."""
    for text in column.cast(pa.large_string()).cast(pa.large_binary()):
        yield text.as_py() or b""
