"""Passes in a small race made up for the test, one counted by hand for every rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.operators.debriefs import race_debrief


def test_passes_on_track_and_around_stops(spark):
    order = {1: [10, 20, 30], 2: [20, 10, 30], 3: [20, 30, 10], 4: [20, 30, 10], 6: [10, 30, 20]}
    laps = [(1, car, lap, place) for lap, cars in order.items() for place, car in enumerate(cars, 1)]
    laps += [(1, 40, 2, 0), (2, 10, 1, 1)]  # no position; a race without stops
    lap_times = spark.createDataFrame(laps, "raceId BIGINT, driverId BIGINT, lap INT, position INT")
    stops = spark.createDataFrame([(1, 10, 3), (1, 10, 3)], "raceId BIGINT, driverId BIGINT, lap INT")
    results = spark.createDataFrame([(1, 10, 3), (1, 20, 0), (1, 30, 3)], "raceId BIGINT, driverId BIGINT, grid INT")
    found = race_debrief(results, lap_times, stops)
    # Lap 5 is missing, so nobody passes on lap 6.
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(10, 2, 0, 1, 0, 1), (20, None, 1, 0, 0, 0), (30, 0, 0, 0, 1, 0)]
    assert not race_debrief(results, lap_times, stops.filter(F.lit(False))).take(1)
