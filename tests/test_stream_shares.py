"""What a stream costs beside its laps: parts of its state, files, and reading its newest rows."""

from __future__ import annotations

import glob

import pandas as pd
from pyspark.sql import functions as F

from paddock.sources import run_folder
from paddock.streaming import events, race_state, sinks
from test_plans import plan_text

LAPS = ["1L AS raceId", "id AS driverId", "1 AS lap", "1 AS lap_time_ms", "id AS cumulative_ms", "timestamp_millis(id) AS lap_timestamp", "false AS pit_flag"]


def test_known_cuts_part_the_files(spark):
    folder = run_folder(spark, "test_cuts")
    events.publish_events(spark.range(100).selectExpr(*LAPS), folder, cuts=[10, 60])
    found = spark.read.parquet(folder).groupBy(F.input_file_name()).agg(F.min("driverId"), F.max("driverId")).collect()
    assert sorted(tuple(row)[1:] for row in found) == [(0, 9), (10, 59), (60, 99)]
    assert events.files_at_once(8, 8) == 1 and events.files_at_once(400, 8) == events.TRIGGER_ROWS // events.FILE_ROWS


def test_state_parts_follow_the_cores(spark):
    root, usual = run_folder(spark, "test_parts"), spark.conf.get("spark.sql.shuffle.partitions")
    events.publish_events(spark.range(100).selectExpr(*LAPS), f"{root}/in")
    most = sinks.STATE_PARTS * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", most + 10)
    try:
        updates = race_state.race_updates(events.lap_event_stream(spark, f"{root}/in"))
        sinks.run_to_end(sinks.start_keyed_sink(updates, f"{root}/out", f"{root}/checkpoint"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 10)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len(glob.glob(f"{root.removeprefix('file:')}/checkpoint/state/0/[0-9]*")) == most


def test_only_updated_keys_are_compared(spark):
    root = run_folder(spark, "test_latest")
    for epoch, rows in enumerate([[(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (None, 1, "d")], [(1, 1, "e"), (3, 1, "f"), (None, 1, "g")]]):
        spark.createDataFrame(rows, "race INT, car INT, v STRING").write.parquet(f"{root}/epoch={epoch}")
    latest = sinks.read_latest(spark, root, ["race", "car"])
    assert {tuple(row) for row in latest.collect()} == {(1, 1, "e"), (1, 2, "b"), (2, 1, "c"), (3, 1, "f"), (None, 1, "g")}
    assert "LeftAnti" in plan_text(latest)


def test_the_state_function_returns_all_its_rows_as_one():
    class State:
        exists = False
        update = staticmethod(lambda value: None)

    laps = pd.DataFrame({"raceId": 1, "driverId": range(100), "lap": 1, "cumulative_ms": range(100), "pit_flag": False})
    rows = list(race_state.make_race_updater()((0,), iter([laps]), State()))
    assert [len(part) for part in rows] == [1] and list(rows[0].position[0]) == list(range(1, 101))
