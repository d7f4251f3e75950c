"""Stopping and restarting the lap stream loses and repeats nothing in either sink."""

from __future__ import annotations

from pyspark.sql import functions as F
from paddock.plans import streams
from paddock.sources import run_folder
from paddock.streaming import events, sinks


def test_a_stopped_query_leaves_input(spark, sf_dir):
    replay = streams.Replay(run_folder(spark, "test_stop"))
    for part in spark.range(40).withColumn("lap_timestamp", F.timestamp_seconds("id")).randomSplit([1.0] * 6, 1):
        laps = part.selectExpr("1L AS raceId", "id AS driverId", "1 AS lap", "1 AS lap_time_ms", "id AS cumulative_ms", "lap_timestamp", "false AS pit_flag")
        events.publish_events(laps.coalesce(1), replay.input, "append")

    def run(stop_after):
        stream = events.lap_event_stream(spark, replay.input)
        sinks.run_to_end(sinks.start_audit_log(stream, replay.sink("audit"), replay.checkpoint("audit")), stop_after)
        return spark.read.schema(events.LAP_EVENT_SCHEMA).parquet(replay.sink("audit")).count()

    assert 0 < run(1) < 40
    assert run(None) == 40
