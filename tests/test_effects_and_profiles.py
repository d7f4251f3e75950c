"""Driver and car effects against a plain loop, column profiles against exact counts, pit rejoins on a small lap."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from oracle import duck
from paddock.operators import profiling
from paddock.plans import analytics
from paddock.sources import SOURCE_DDL
from paddock.streaming.rejoin import rejoin_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_driver_and_car_effects_match_a_plain_loop(spark, data_root, folder):
    tables = str(data_root / folder)
    rows = duck(tables).execute(
        "SELECT driverId, constructorId, year, positionOrder FROM results JOIN races USING (raceId) WHERE constructorId IS NOT NULL"
    ).fetchall()
    mean = sum(r[3] for r in rows) / len(rows)
    drivers, cars = defaultdict(float), defaultdict(float)
    starts = defaultdict(int)
    for d, c, y, _ in rows:
        starts["driver", d, None] += 1
        starts["car", c, y] += 1
    for _ in range(20):
        left = defaultdict(float)
        for d, c, y, place in rows:
            left[d] += place - mean - cars[c, y]
        drivers = {d: v / (starts["driver", d, None] + 5) for d, v in left.items()}
        left = defaultdict(float)
        for d, c, y, place in rows:
            left[c, y] += place - mean - drivers[d]
        cars = defaultdict(float, {k: v / (starts["car", *k] + 5) for k, v in left.items()})
    want = {("driver", d, None): v for d, v in drivers.items()} | {("car", *k): v for k, v in cars.items()}
    got = {(r.kind, r.id, r.year): r for r in analytics.driver_car_split(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(got[k].starts == starts[k] and got[k].effect == pytest.approx(v, abs=1e-9) for k, v in want.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_profile_counts(spark, data_root, folder):
    con = duck(str(data_root / folder))
    got = {(r.table_name, r.column_name): r for r in analytics.source_profile(spark, str(data_root / folder)).collect()}
    assert len(got) == sum(len(ddl.split(",")) for ddl in SOURCE_DDL.values())
    for (table, column), row in got.items():
        rows, nulls, distinct, blank = con.execute(
            f"""SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}"),
                count(*) FILTER (typeof("{column}") = 'VARCHAR' AND trim(CAST("{column}" AS VARCHAR)) IN ('', '\\N')) FROM {table}"""
        ).fetchone()
        assert (row.row_count, row.null_count, row.blank_count) == (rows, nulls, blank), (table, column)
        assert abs(row.distinct_approx - distinct) <= (1 if distinct < 10 else distinct / 10), (table, column)


def test_profile_of_an_empty_table(spark):
    rows = profiling.profile(spark.createDataFrame([], "a STRING, b INT"), "Empty").collect()
    assert [tuple(r) for r in rows] == [("empty", "a", 0, 0, 0, 0), ("empty", "b", 0, 0, 0, 0)]


def test_rejoin_of_a_lone_car_and_of_a_tie():
    lone = rejoin_rows(np.array([7]), np.array([90_000]), 25_000).iloc[0]
    assert (lone.rejoin_position, lone.places_lost) == (1, 0) and lone[["gap_ahead_ms", "gap_behind_ms"]].isna().all()
    tied = rejoin_rows(np.array([2, 1, 3]), np.array([100, 100, 25_100]), 25_000)
    assert tied["driverId"].tolist() == [1, 2, 3]
    assert tied["rejoin_position"].tolist() == [3, 3, 3] and tied["places_lost"].tolist() == [2, 1, 0]
    assert tied["gap_ahead_ms"].tolist() == [0, 0, 50_000] and tied["gap_behind_ms"].isna().all()


def test_rejoins_of_several_laps_at_once_equal_each_lap_alone():
    rng = np.random.default_rng(3)
    laps, drivers = np.repeat([1, 2, 5], 9), np.tile(np.arange(9), 3)
    times = laps * 90_000 + rng.integers(0, 60_000, 27)
    together = rejoin_rows(drivers, times, 25_000, laps)
    for lap in (1, 2, 5):
        alone = rejoin_rows(drivers[laps == lap], times[laps == lap], 25_000).drop(columns="lap")
        assert together[together["lap"] == lap].drop(columns="lap").reset_index(drop=True).equals(alone)
