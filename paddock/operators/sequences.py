"""Skew-safe ordered windows: per-key row numbers, bounded look-back and running totals.

A window partitioned by an entity (say a driver) puts all of that entity's rows
in one task; when one driver races in nine races of ten, that task holds most
of the table. These helpers split every key's ordered rows into chunks of at
most ``chunk`` rows and carry state across chunk boundaries:

1. ``key_ordinals`` numbers each key's rows 0, 1, 2, ... in order without a
   per-key window: rows are range-partitioned on (key, order) and sorted within
   partitions, so ``monotonically_increasing_id`` follows the order; a small
   table of (partition, key) counts gives each key's offset per partition. The
   sorted rows are checkpointed to the shared checkpoint folder once, so the
   range shuffle runs once and later stages never recompute it.
2. ``with_lookback`` adds copies of the last ``k`` rows of each chunk to the
   next chunk as context, so a window over (key, chunk) sees the ``k`` rows
   before every row.
3. ``running_totals`` adds, per row, totals over all earlier rows of its key:
   chunk-local running sums plus the totals of earlier chunks (a small table of
   one row per key and chunk).

Every table takes this path, whatever its size, and NULL is a key like any other.

The order columns must identify rows uniquely within a key, so row numbers are
deterministic and task retries reproduce them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.sinks import shared_root

DEFAULT_CHUNK = 8192
ORD = "_ord"
CHUNK = "_chunk"
CONTEXT = "_context"
_PARTITION_BITS = 33


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join on columns of the same names, NULL matching NULL; keeps the left ones."""
    right = right.withColumnsRenamed({c: f"_right_{c}" for c in on})
    same = reduce(and_, [left[c].eqNullSafe(right[f"_right_{c}"]) for c in on])
    return left.join(right, same).drop(*[f"_right_{c}" for c in on])


def key_ordinals(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``_ord``: the 0-based position of each row among its key's rows, in ``order``."""
    shared_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _PARTITION_BITS))
        .checkpoint(eager=True)
    )
    # One row per (range partition, key): bounded by partitions plus distinct keys.
    spans = ranged.groupBy("_pid", *keys).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (
        join_null_safe(ranged, F.broadcast(spans), ["_pid", *keys])
        .withColumn(ORD, F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_mid", "_pid", "_first", "_offset")
    )


def with_lookback(
    df: DataFrame, keys: list[str], order: list[str], k: int, chunk: int = DEFAULT_CHUNK
) -> tuple[DataFrame, Window]:
    """Rows plus context copies, and the window to use for look-backs of up to ``k`` rows.

    Apply window functions over the returned window (e.g. ``.rowsBetween(-k, -1)``)
    and then drop rows where ``_context`` is true.
    """
    if k >= chunk:
        raise ValueError("look-back must be shorter than the chunk")
    rows = key_ordinals(df, keys, order).withColumn(CHUNK, F.floor(F.col(ORD) / chunk))
    carried = (
        rows.filter(F.col(ORD) % chunk >= chunk - k)
        .withColumn(CHUNK, F.col(CHUNK) + 1)
        .withColumn(CONTEXT, F.lit(True))
    )
    frame = rows.withColumn(CONTEXT, F.lit(False)).unionByName(carried)
    return frame, Window.partitionBy(*keys, CHUNK).orderBy(ORD)


def running_totals(
    df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column], chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Add ``<name>_before``: the sum of each expression over the key's strictly earlier rows.

    Also keeps ``_ord`` (the number of earlier rows). Sums are chunk-local running
    sums plus the totals of earlier chunks.
    """
    rows = key_ordinals(df.withColumns(sums), keys, order).withColumn(CHUNK, F.floor(F.col(ORD) / chunk))
    local = Window.partitionBy(*keys, CHUNK).orderBy(ORD).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"_local_{n}": F.coalesce(F.sum(n).over(local), F.lit(0)) for n in sums})
    totals = rows.groupBy(*keys, CHUNK).agg(*[F.sum(n).alias(f"_chunk_{n}") for n in sums])
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, CHUNK, *[F.coalesce(F.sum(f"_chunk_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in sums]
    )
    out = join_null_safe(rows, offsets, [*keys, CHUNK])
    return out.select(
        *[c for c in rows.columns if not c.startswith("_local_") and c != CHUNK and c not in sums],
        *[(F.col(f"_off_{n}") + F.col(f"_local_{n}")).alias(f"{n}_before") for n in sums],
    )
