"""Results that must not depend on arrival order, NULL keys, path lengths or how a source stores its values."""

from __future__ import annotations

import glob
import itertools
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators import history, sequences
from paddock.sources import job_folder, read_lap_lines, read_source, run_folder
from paddock.streaming import events, race_state, sinks


def _race_table(spark, files):
    """The race table after a stream of these files of laps (race, driver, lap, cumulative ms, pitted)."""
    root = tempfile.mkdtemp(prefix="paddock-tests-")
    for rows in files:
        laps = spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, lap INT, cumulative_ms BIGINT, pit_flag BOOLEAN")
        stamped = laps.withColumns({"lap_time_ms": F.lit(1), "lap_timestamp": F.timestamp_millis(F.col("raceId") * 10**10 + F.col("cumulative_ms"))})
        events.publish_events(stamped.withColumn("lap_time_ms", F.col("lap_time_ms").cast("int")), f"{root}/in", "append")
    updates = race_state.race_updates(events.lap_event_stream(spark, f"{root}/in"))
    sinks.run_to_end(sinks.start_keyed_sink(updates, f"{root}/out", f"{root}/checkpoint"))
    current = sinks.compact(spark, f"{root}/out", ["raceId", "lap", "driverId"])
    return sorted(current.select(*sorted(current.columns)).collect(), key=str)


def test_laps_in_any_order_give_one_race_table(spark):
    laps = [(race, car, lap, lap * 90_000 + car * 100 * (-1) ** lap, lap == 2) for race in (1, 9) for car in (1, 2) for lap in (1, 2, 3, 4)]
    in_order = _race_table(spark, [laps[:8], laps[8:]])
    assert len(in_order) == len(laps)
    assert _race_table(spark, [laps[8:], laps[:8]]) == in_order
    assert _race_table(spark, [laps[1::2], laps[::2]]) == in_order


def test_races_that_share_a_state_stay_apart(spark):
    laps = [(race, car, lap, lap * 90_000 + car * race, lap == race % 3) for race in (1, 2, 3, 40) for car in (1, 2) for lap in (1, 2, 3)]
    together = _race_table(spark, [laps[::2], laps[1::2]])
    alone = [_race_table(spark, [[lap for lap in laps if lap[0] == race]]) for race in (1, 2, 3, 40)]
    assert together == sorted(itertools.chain(*alone), key=str)


def test_tasks_share_a_stream_file(spark, monkeypatch):
    monkeypatch.setattr(events, "ROW_GROUP_BYTES", 64 << 10)
    laps = spark.range(200_000).selectExpr("id AS raceId", "id AS driverId", "1 AS lap", "1 AS lap_time_ms", "id AS cumulative_ms", "timestamp_millis(id) AS lap_timestamp", "false AS pit_flag")
    folder = run_folder(spark, "test_groups")
    events.publish_events(laps, folder)
    (file,) = glob.glob(f"{folder.removeprefix('file:')}/*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 8


@pytest.mark.parametrize("chunk", [3, 100])
def test_null_keys_keep_their_rows(spark, chunk):
    rows = spark.createDataFrame([(None if i % 3 else 1, i) for i in range(30)], "k BIGINT, id BIGINT")
    totals = sequences.running_totals(rows, ["k"], ["id"], {"n": F.lit(1)}, chunk)
    plain = rows.select("id", (F.row_number().over(Window.partitionBy("k").orderBy("id")) - 1).alias("n"))
    assert sorted(totals.select("id", "n_before").collect()) == sorted(plain.collect())
    frame, _ = sequences.with_lookback(rows, ["k"], ["id"], 1, chunk)
    assert frame.filter("not _context").count() == 30


def test_raw_time_text_is_kept_as_it_is(spark):
    lines = spark.createDataFrame([('1,2,3,4," 1:12.981",72981',), ('1,2,4,4,"",73000',), ("1,2,5,4,\\N,74000",)], "value STRING")
    assert [r.time for r in read_lap_lines(lines).orderBy("lap").collect()] == [" 1:12.981", "", None]


def test_stored_types_are_converted(spark, tmp_path):
    stored = spark.createDataFrame([("7", "Finished"), ("x", None)], "statusId STRING, status STRING")
    stored.write.parquet(str(tmp_path / "finish_status.parquet"))
    assert sorted(read_source(spark, str(tmp_path), "finish_status").collect(), key=str) == [(7, "Finished"), (None, None)]


def test_a_job_keeps_one_folder_per_source(spark):
    assert job_folder(spark, "lake", "/a") == job_folder(spark, "lake", "/a") != job_folder(spark, "lake", "/b")


def test_a_race_takes_a_few_bytes_a_lap():
    laps = np.array([(d, lap, lap * 90_000 + d * 700, lap == 20) for d in range(20) for lap in range(1, 61)], np.int64).T
    packed = race_state.pack(laps)
    assert len(packed) < 10 * laps.shape[1] and (race_state.unpack(packed) == laps).all()


def test_stream_files_follow_the_events_not_the_cores(spark):
    assert events.files_for(1_000) == 1 and events.files_for(1_000, least=8) == 8
    assert events.files_for(100 * events.FILE_ROWS) < 150
    root = run_folder(spark, "test_files")
    laps = spark.range(800).selectExpr("1L AS raceId", "id AS driverId", "1 AS lap", "1 AS lap_time_ms", "id AS cumulative_ms", "timestamp_seconds(id) AS lap_timestamp", "false AS pit_flag", "CAST(id % 2 AS INT) AS slice")
    laps.repartition(6).write.partitionBy("slice").parquet(f"{root}/staged")
    events.publish_slices(spark, f"{root}/staged", f"{root}/in", range(2))
    assert len(spark.read.parquet(f"{root}/in").inputFiles()) == 2


def test_a_merge_leaves_rows_of_other_races_unshuffled(spark):
    table, staging = f"{(root := run_folder(spark, 'test_merge'))}/laps", f"{root}/staging"
    rows = [(race, lap, 2000 + (race or 0) % 2, 100) for race in (1, 2, 3, None) for lap in (1, 2)]
    spark.createDataFrame(rows, "raceId INT, lap INT, year INT, ms INT").write.partitionBy("year").parquet(table)
    updates = spark.createDataFrame([(1, 2, 2001, 7), (1, 3, 2001, 8)], "raceId INT, lap INT, year INT, ms INT")
    for _ in range(2):
        history.merge_into_partitions(spark, table, updates, ["raceId", "lap"], ["year"], staging)
    want = {r for r in rows if r[:2] != (1, 2)} | {(1, 2, 2001, 7), (1, 3, 2001, 8)}
    got = spark.read.parquet(table).select("raceId", "lap", "year", "ms").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert {r.raceId for r in spark.read.parquet(f"{staging}_touched").collect()} == {1}
