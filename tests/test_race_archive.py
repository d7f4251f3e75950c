"""The archive of races: laps in any order, stops at any moment, and few files however many batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.plans import streams
from paddock.sources import run_folder
from paddock.streaming import classification, events, merging


def _publish(spark, replay, laps):
    rows = spark.createDataFrame(laps, "raceId BIGINT, driverId BIGINT, lap INT, cumulative_ms BIGINT")
    stamped = rows.withColumns({"lap_time_ms": F.lit(1), "pit_flag": F.lit(False), "lap_timestamp": F.timestamp_millis("cumulative_ms")})
    events.publish_events(stamped.coalesce(1), replay.input, "append")


def test_late_laps_correct_a_race_after_stops(spark):
    laps = [(race, car, lap, lap * 90_000 + (car * 7 + race) % 5 * 100) for lap in range(1, 6) for race in (1, 2) for car in (1, 2, 3) if lap <= 6 - car]
    expected = sorted(classification.classify(classification.furthest_laps(
        spark.createDataFrame(laps, "raceId BIGINT, driverId BIGINT, lap INT, cumulative_ms BIGINT"))).collect())
    assert [(r.driverId, r.position, r.laps, r.gap_ms) for r in expected[:3]] == [(1, 1, 5, 0), (2, 2, 4, None), (3, 3, 3, None)]

    replay = streams.Replay(run_folder(spark, "test_archive"))
    late = laps[-2:]  # the leaders' last laps arrive first, all others later
    for part in [late, *[laps[i:-2:5] for i in range(5)]]:
        _publish(spark, replay, part)

    calls = iter(range(100))

    def stopping(rows):
        if next(calls) == 5:
            raise RuntimeError("stopped")
        return classification.furthest_laps(rows)

    table = merging.MergingTable(spark, replay.sink("races"), classification.CAR_DDL, stopping)
    stream = events.lap_event_stream(spark, replay.input).writeStream.foreachBatch(table.add)
    with pytest.raises(Exception, match="stopped"):
        stream.option("checkpointLocation", replay.checkpoint("races")).trigger(availableNow=True).start().awaitTermination()
    # Input is left, and what was published before the stop can be read.
    assert 0 < len(table.runs()) and classification.furthest_laps(table.read()).count() < 7
    followed = streams.follow_races(spark, replay)
    assert sorted(classification.classify(followed.read()).collect()) == expected
    assert [level for _, level in followed.runs()].count(0) < merging.FAN
    followed.add(spark.createDataFrame([(9, 9, 9, 9)], classification.CAR_DDL), 0)  # a batch that comes again
    assert sorted(classification.classify(followed.read()).collect()) == expected


def test_runs_stay_few(spark):
    table = merging.MergingTable(spark, run_folder(spark, "test_runs"), classification.CAR_DDL, classification.furthest_laps)
    assert table.read().count() == 0
    for epoch in range(18):
        table.add(spark.createDataFrame([(epoch % 5, 1, epoch, epoch)], classification.CAR_DDL), epoch)
    assert sorted(level for _, level in table.runs()) == [0, 0, 2]
    assert {r.raceId: r.laps for r in table.read().collect()} == {0: 15, 1: 16, 2: 17, 3: 13, 4: 14}
