"""Table history on plain Parquet: partition reloads, type-2 dimensions, keyed upserts.

Each operation is a DataFrame plan plus a write. A new table version is written
to its own folder (a table is never overwritten while it is being read), and
every operation is idempotent: repeating it with the same input gives the same
table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import validity_columns
from paddock.sources.sinks import write_table

OPEN_START = "1900-01-01"
OPEN_END = "9999-12-31"


def reload_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; all other partitions stay as they are."""
    write_table(df, path, partition_by=partition_by, dynamic=True)


def scd2_initial(snapshot: DataFrame) -> DataFrame:
    """First load of a type-2 dimension: one open, current row per source row."""
    return snapshot.withColumns(validity_columns(OPEN_START, OPEN_END))


def _same(columns: list[str]) -> F.Column:
    """Null-safe equality of every tracked column between current (c_) and snapshot (s_)."""
    return reduce(lambda a, b: a & b, [F.col(f"c_{c}").eqNullSafe(F.col(f"s_{c}")) for c in columns])


def scd2_merge(dim: DataFrame, snapshot: DataFrame, as_of: str, key: str, tracked: list[str]) -> DataFrame:
    """Merge a full snapshot into a type-2 dimension as of ``as_of`` (half-open intervals).

    Closed history passes through. A current row whose tracked attributes changed
    is closed at ``as_of`` and a new current row opens there; a current row
    whose key is absent from the snapshot is closed; unchanged rows stay; new
    keys open at ``as_of``. One full outer join on the key does the matching.
    """
    attrs = [c for c in snapshot.columns]
    history = dim.filter(~F.col("is_current"))
    current = dim.filter(F.col("is_current"))
    c = current.select(*[F.col(a).alias(f"c_{a}") for a in attrs], "effective_start_date")
    s = snapshot.select(*[F.col(a).alias(f"s_{a}") for a in attrs], F.lit(True).alias("_in_snapshot"))
    m = c.join(s, F.col(f"c_{key}") == F.col(f"s_{key}"), "full_outer")
    in_current = F.col(f"c_{key}").isNotNull()
    in_snapshot = F.col("_in_snapshot").isNotNull()
    same = _same(tracked)
    as_of_date = F.lit(as_of).cast("date")
    open_end = F.lit(OPEN_END).cast("date")

    kept_or_closed = m.filter(in_current).select(
        *[F.col(f"c_{a}").alias(a) for a in attrs],
        "effective_start_date",
        F.when(in_snapshot & same, open_end).otherwise(as_of_date).alias("effective_end_date"),
        (in_snapshot & same).alias("is_current"),
    )
    opened = m.filter(in_snapshot & (~in_current | ~same)).select(
        *[F.col(f"s_{a}").alias(a) for a in attrs],
        as_of_date.alias("effective_start_date"),
        open_end.alias("effective_end_date"),
        F.lit(True).alias("is_current"),
    )
    return history.unionByName(kept_or_closed).unionByName(opened)


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], met: DataFrame | None = None) -> DataFrame:
    """Keyed merge: rows of ``updates`` replace matching keys of ``target``; new keys are inserted.

    ``met`` may name the values of the first key that ``updates`` has. If they are few, rows without them
    stay where they are instead of being dealt out by all keys.
    """
    new = updates.select(*target.columns)
    if met is None:
        return target.join(updates.select(*keys), keys, "left_anti").unionByName(new)
    kept = target.join(met, keys[0], "left_anti").unionByName(new)
    if len(keys) == 1:
        return kept
    return kept.unionByName(target.join(met, keys[0], "left_semi").join(updates.select(*keys), keys, "left_anti"))


def merge_into_partitions(
    spark, table_path: str, updates: DataFrame, keys: list[str], partition_by: list[str], staging: str
) -> None:
    """Upsert ``updates`` into a partitioned Parquet table, rewriting only the partitions they touch.

    The touched partitions of the table are merged with the updates and written
    to ``staging``; the staged rows then replace exactly those partitions with a
    dynamic partition overwrite. The table is never read and overwritten by the
    same job, and repeating the merge gives the same table. ``keys`` must
    include the partition columns' source, so a key always maps to one partition.

    Which partitions and first keys the updates have is written down first, beside
    ``staging``. Spark then knows how few they are and need not shuffle the table to find their rows.
    """
    table = spark.read.parquet(table_path)
    write_table(updates.select(keys[0], *partition_by).distinct(), f"{staging}_touched")
    listed = spark.read.parquet(f"{staging}_touched")
    touched = listed.select(*[F.col(c).alias(f"_t_{c}") for c in partition_by]).distinct()
    same = reduce(lambda a, b: a & b, [table[c].eqNullSafe(touched[f"_t_{c}"]) for c in partition_by])
    current = table.join(touched, same, "left_semi")
    write_table(upsert(current, updates, keys, listed.select(keys[0]).distinct()), staging, partition_by=partition_by)
    reload_partitions(spark.read.schema(table.schema).parquet(staging).select(*table.columns), table_path, partition_by)
