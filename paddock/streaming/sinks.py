"""Streaming sinks: an append-only audit log and keyed, idempotent update sinks.

The audit log is Spark's file sink: exactly-once through its metadata log and
the query checkpoint. Keyed sinks use ``foreachBatch`` and write each
micro-batch to its own ``epoch=<id>`` folder with overwrite, so replaying a
batch after a failure replaces it instead of duplicating it; readers resolve
the latest row per key (merge on read).
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.operators.ranking import first_rows
from paddock.sources.sinks import run_folder, write_table

# How many parts of a query's state each core keeps, at most.
STATE_PARTS = 4


@contextmanager
def few_state_parts(spark: SparkSession) -> Iterator[None]:
    """A query that starts in here splits its state by the cores, not by the session's shuffle partitions if these are more.

    Every part costs each micro-batch a task with a Python worker, a state file and a report to the driver, even for a few laps.
    """
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, min(int(usual), STATE_PARTS * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def run_to_end(query: StreamingQuery, stop_after: int | None = None) -> StreamingQuery:
    """Block until an available-now query has processed all input, surfacing its error.

    With ``stop_after``, stop it as soon as it has finished that many micro-batches.
    """
    if stop_after is not None:
        while query.isActive and sum(p.numInputRows > 0 for p in query.recentProgress) < stop_after:
            time.sleep(0.01)
        query.stop()
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start_audit_log(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append every input row, unchanged, to a Parquet audit log."""
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )


def epoch_writer(path: str, reduce=None):
    """A ``foreachBatch`` function writing each batch (optionally reduced) to ``path/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = reduce(batch) if reduce else batch
        rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def fan_out_writer(targets: dict[str, object]):
    """A ``foreachBatch`` function writing one micro-batch to several keyed sinks.

    ``targets`` maps a sink folder to a reduce function (or None). The batch is
    persisted while it is written so the stateful step upstream runs once.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            for path, reduce in targets.items():
                rows = reduce(batch) if reduce else batch
                rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
        finally:
            batch.unpersist()

    return write


def start_fan_out(stream: DataFrame, targets: dict[str, object], checkpoint: str, output_mode: str = "update"):
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(fan_out_writer(targets))
    with few_state_parts(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_keyed_sink(
    stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update", reduce=None
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(epoch_writer(path, reduce))
    with few_state_parts(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_latest(spark: SparkSession, path: str, keys: list[str], newest_first: list | None = None) -> DataFrame:
    """Current table of a keyed sink: per key, the row of the newest epoch (ties by ``newest_first``).

    An epoch has each key once. So only values of the first key that came in several epochs can have outdated rows; they are
    written down first, so that Spark knows how few they are and leaves all other rows where they are.
    """
    rows, listed, first = spark.read.parquet(path), run_folder(spark, "updated_keys"), F.col(keys[0])
    spans = rows.groupBy(first.alias("_updated")).agg(F.min("epoch").alias("_from"), F.max("epoch").alias("_to"))
    write_table(spans.filter("_from < _to").select("_updated"), listed)
    updated, met = spark.read.parquet(listed), first.eqNullSafe(F.col("_updated"))
    newest = first_rows(rows.join(updated, met, "left_semi"), keys, [*(newest_first or []), F.desc("epoch")])
    return rows.join(updated, met, "left_anti").unionByName(newest).drop("epoch")


def compact(spark: SparkSession, path: str, keys: list[str], newest_first: list | None = None) -> DataFrame:
    """Write a keyed sink's current table, one row per key, beside its epochs and read it from there."""
    read_latest(spark, path, keys, newest_first).write.mode("overwrite").parquet(f"{path}-current")
    return spark.read.parquet(f"{path}-current")


def latest_lap_per_car(batch: DataFrame) -> DataFrame:
    """Reduce a batch of leaderboard changes to each car's row at its largest lap."""
    best = F.max(F.struct("lap", "position", "gap_to_leader_ms")).alias("_b")
    return batch.groupBy("raceId", "driverId").agg(best).select(
        "raceId", "driverId", "_b.lap", "_b.position", "_b.gap_to_leader_ms"
    )
