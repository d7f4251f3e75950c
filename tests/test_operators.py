"""Hand-built edge cases for the operators, with odd rows: NULLs, ties, repeats, bad strings."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paddock.functions import era_from_year, lap_time_to_ms, race_time_to_ms
from paddock.operators import cleaning, features, gold, history, insights, laps, quality
from paddock.plans.batch import enforce_result_keys, raw_lap_fastest_from_text
from paddock.sources import read_source, run_folder, write_table
from paddock.sources.schemas import SOURCE_DDL
from paddock.streaming.race_state import derive


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_lap_time_parsing_is_strict(spark):
    cases = {
        "1:32.456": 92456, "0:59.999": 59999, "12:03.004": 723004, "1:75.000": 135000,
        "59.999": None, "1:32.45": None, "1:34:50.616": None, "": None, None: None, " 1:32.456": None,
        "1:32.456\n": None, "99999999999999999999:00.000": None, "\\N": None,
    }
    got = one_col(spark, list(cases)).select("v", lap_time_to_ms("v").alias("ms")).collect()
    assert {r.v: r.ms for r in got} == cases


def test_race_time_parsing(spark):
    cases = {"1:34:50.616": 5690616, "+5.478": None, "1:32.456": None, "+1:03.370": None, None: None}
    got = one_col(spark, list(cases)).select("v", race_time_to_ms("v").alias("ms")).collect()
    assert {r.v: r.ms for r in got} == cases


def test_engine_eras(spark):
    years = [1976, 1977, 1988, 1989, 2005, 2006, 2013, 2014, None]
    got = one_col(spark, years, "int").select("v", era_from_year(F.col("v")).alias("e")).collect()
    assert {r.v: r.e for r in got} == {
        1976: "pre-turbo", 1977: "turbo", 1988: "turbo", 1989: "V10", 2005: "V10", 2006: "V8", 2013: "V8",
        2014: "hybrid", None: "hybrid",
    }


def _results(spark, rows):
    cols = SOURCE_DDL["results"]
    base = dict(
        resultId=None, raceId=None, driverId=None, constructorId=None, number=1, grid=1, position=None,
        positionText="R", positionOrder=1, points=0.0, laps=1, time=None, milliseconds=None, fastestLap=None,
        rank=None, fastestLapTime=None, fastestLapSpeed=None, statusId=1,
    )
    names = [c.strip().split(" ")[0] for c in cols.split(",")]
    return spark.createDataFrame([tuple({**base, **r}[n] for n in names) for r in rows], cols)


def test_silver_results_fill_and_flags(spark):
    df = _results(spark, [dict(resultId=1, raceId=1, driverId=1, position=None, positionOrder=18,
                               time="1:34:50.616", milliseconds=None)])
    r = cleaning.silver_results(df).collect()[0]
    assert (r.position, r.position_was_missing, r.race_duration_ms) == (18, True, 5690616)


def test_silver_laps_number_wins_and_unusable_rows_drop(spark):
    laps_df = spark.createDataFrame(
        [(1, 1, 1, 1, "1:30.000", 91000), (1, 1, 2, 1, "1:30.000", None), (1, 1, 3, 1, "bad", None)],
        SOURCE_DDL["lap_times"],
    )
    got = {r.lap: r.lap_time_ms for r in cleaning.silver_lap_times(laps_df).collect()}
    assert got == {1: 91000, 2: 90000}


def test_orphans_count_null_keys(spark):
    results = _results(spark, [dict(resultId=1, raceId=99, driverId=1), dict(resultId=2, raceId=None, driverId=1)])
    races = spark.createDataFrame([(1,)], "raceId BIGINT")
    assert quality.orphans(results, races, ["raceId"]).count() == 2


def test_pit_summary_counts_and_means(spark):
    pits = spark.createDataFrame(
        [(1, 1, 1, 10, "12:00:00", "20.0", 20000), (1, 1, 2, 20, "12:30:00", "22.0", 22000),
         (1, 1, 3, 30, "13:00:00", "x", None)],
        SOURCE_DDL["pit_stops"],
    )
    r = gold.pit_summary(pits).collect()[0]
    assert (r.pit_stop_count, r.total_pit_stop_ms, r.avg_pit_stop_ms) == (3, 42000, 21000.0)


def test_fastest_lap_tie_takes_earliest_lap(spark):
    laps_df = spark.createDataFrame(
        [(1, 1, 7, 1, "1:30.000", 90000), (1, 1, 3, 1, "1:30.000", 90000), (1, 1, 5, 1, None, 95000)],
        SOURCE_DDL["lap_times"],
    )
    r = laps.fastest_lap(cleaning.silver_lap_times(laps_df)).collect()[0]
    assert (r.fastest_lap_number, r.fastest_lap_ms) == (3, 90000)


def test_constructor_race_count_counts_a_race_once(spark):
    results = _results(spark, [dict(resultId=1, raceId=1, driverId=1, constructorId=5),
                               dict(resultId=2, raceId=1, driverId=2, constructorId=5)])
    races = spark.createDataFrame([(1, 2000)], "raceId BIGINT, year INT")
    teams = spark.createDataFrame([(5, "t", "T", None, "u")], SOURCE_DDL["constructors"])
    r = gold.dim_constructor(teams, results, races).collect()[0]
    assert (r.race_count, r.first_season, r.era_classification) == (1, 2000, "V10")


def test_dominance_runs_break_on_gaps(spark):
    years = [2000, 2001, 2002, 2004]
    races = spark.createDataFrame(
        [(i, y, 1, dt.date(y, 6, 1)) for i, y in enumerate(years, start=1)], "raceId BIGINT, year INT, round INT, date DATE"
    )
    standings = spark.createDataFrame(
        [(i, i, 7, 10.0, 1, "1", 1) for i in range(1, 5)], SOURCE_DDL["constructor_standings"]
    )
    got = sorted((r.from_year, r.seasons) for r in insights.dominance_windows(standings, races).collect())
    assert got == [(2000, 3), (2004, 1)]


def test_points_form_across_seasons(spark):
    races = spark.createDataFrame(
        [(1, 2000, 1, dt.date(2000, 3, 1)), (2, 2000, 2, dt.date(2000, 4, 1)),
         (3, 2001, 1, dt.date(2001, 3, 1)), (4, 2001, 2, dt.date(2001, 4, 1))],
        "raceId BIGINT, year INT, round INT, date DATE",
    )
    standings = spark.createDataFrame(
        [(i, i, 9, p, 1, "1", 0) for i, p in zip(range(1, 5), [10.0, 25.0, 8.0, 20.0])], SOURCE_DDL["driver_standings"]
    )
    got = sorted((r.raceId, r.race_points, r.points_form) for r in features.driver_points_form(standings, races).collect())
    assert got == [(1, 10.0, None), (2, 15.0, 10.0), (3, 8.0, 25.0), (4, 12.0, 33.0)]


def test_pre_race_standing_ignores_same_race_and_other_seasons(spark):
    races = spark.createDataFrame(
        [(1, 2000, 1, dt.date(2000, 3, 1)), (2, 2000, 2, dt.date(2000, 4, 1)), (3, 2001, 1, dt.date(2001, 3, 1))],
        "raceId BIGINT, year INT, round INT, date DATE",
    )
    results = _results(spark, [dict(resultId=r, raceId=r, driverId=9) for r in (1, 2, 3)])
    standings = spark.createDataFrame(
        [(10, 1, 9, 10.0, 2, "2", 0), (11, 1, 9, 12.0, 1, "1", 0), (20, 2, 9, 30.0, 1, "1", 1)],
        SOURCE_DDL["driver_standings"],
    )
    got = {r.resultId: (r.pre_race_position, r.pre_race_points) for r in
           features.pre_race_standing(results, standings, races).collect()}
    assert got == {1: (None, None), 2: (1, 12.0), 3: (None, None)}


def test_stints_restart_after_pit_lap():
    import pandas as pd

    race = pd.DataFrame({"driverId": [1] * 5, "lap": [1, 2, 3, 4, 5], "cumulative_ms": [90, 180, 290, 380, 470],
                         "pit_flag": [False, False, True, False, False]})
    assert derive(race.sample(frac=1, random_state=1))["stint_lap"].tolist() == [1, 2, 3, 1, 2]


def _brute_pagerank(n_ids, edges, reset=0.15, iters=10):
    ids = sorted(n_ids)
    n = len(ids)
    out = {}
    for s, d, w in edges:
        out.setdefault(s, []).append((d, w))
    rank = {i: 1.0 / n for i in ids}
    for _ in range(iters):
        dangling = sum(rank[i] for i in ids if sum(w for _, w in out.get(i, [])) <= 0)
        new = {i: reset / n + (1 - reset) * dangling / n for i in ids}
        for s, links in out.items():
            tot = sum(w for _, w in links)
            if tot > 0:
                for d, w in links:
                    new[d] += (1 - reset) * rank[s] * w / tot
        rank = new
    return rank


def test_scd2_merge_closes_changed_and_absent_rows(spark):
    snap1 = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "id BIGINT, nat STRING")
    dim = history.scd2_initial(snap1)
    snap2 = spark.createDataFrame([(1, "A"), (2, "Z"), (3, None), (4, "N")], "id BIGINT, nat STRING")
    merged = history.scd2_merge(dim.filter("id != 3").unionByName(dim.filter("id = 3")), snap2.filter("id != 1"),
                                "2024-07-01", "id", ["id", "nat"])
    got = sorted((r.id, r.nat, str(r.effective_start_date), str(r.effective_end_date), r.is_current)
                 for r in merged.collect())
    assert got == [
        (1, "A", "1900-01-01", "2024-07-01", False),
        (2, "B", "1900-01-01", "2024-07-01", False),
        (2, "Z", "2024-07-01", "9999-12-31", True),
        (3, None, "1900-01-01", "9999-12-31", True),
        (4, "N", "2024-07-01", "9999-12-31", True),
    ]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, 10), (2, 20)], "k BIGINT, v INT")
    updates = spark.createDataFrame([(2, 21), (3, 30)], "k BIGINT, v INT")
    once = history.upsert(target, updates, ["k"])
    twice = history.upsert(once, updates, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, 10), (2, 21), (3, 30)]


def test_dynamic_overwrite_keeps_other_partitions(spark):
    path = f"{run_folder(spark, 'test_partitions')}/t"
    write_table(spark.createDataFrame([(1, 2020), (2, 2021)], "id INT, year INT"), path, ["year"])
    history.reload_partitions(spark.createDataFrame([(3, 2021)], "id INT, year INT"), path, ["year"])
    assert sorted((r.id, r.year) for r in spark.read.parquet(path).collect()) == [(1, 2020), (3, 2021)]


def test_csv_source_reads_nulls_quotes_and_bad_values(spark, tmp_path):
    folder = str(tmp_path)
    with open(f"{folder}/constructors.csv", "w") as fh:
        fh.write('constructorId,constructorRef,name,nationality,url\n')
        fh.write('1,a,"a ""b"", c",\\N,u\n')
        fh.write('x,b,B,N,u\n')
        fh.write('3,c\n')
    got = sorted(read_source(spark, folder, "constructors", "csv").collect(), key=lambda r: str(r.constructorRef))
    assert (got[0].name, got[0].nationality) == ('a "b", c', None)
    assert got[1].constructorId is None
    assert (got[2].constructorId, got[2].name) == (3, None)


def test_raw_lap_lines_skip_headers_and_malformed(spark, tmp_path):
    folder = str(tmp_path)
    with open(f"{folder}/laps.txt", "w") as fh:
        fh.write("raceId,driverId,lap,position,time,milliseconds\n")
        fh.write("1,1,1,1,1:30.000,90000\n")
        fh.write("raceId,driverId,lap,position,time,milliseconds\n")
        fh.write("1,1,2,1,\\N,89000\n")
        fh.write("1,1,3,1,1:20.000,\\N\n")
        fh.write("1,1,4,1,1:10.000,\n")
        fh.write("1,x,5,1,1:00.000,60000\n")
        fh.write("1,1,6,1\n")
    r = raw_lap_fastest_from_text(spark, f"{folder}/laps.txt").collect()
    assert [(x.fastest_lap_number, x.fastest_lap_ms, x.fastest_lap_time) for x in r] == [(2, 89000, None)]


def test_quarantine_fail_mode_writes_nothing(spark):
    results = _results(spark, [dict(resultId=1, raceId=1, driverId=1, constructorId=1),
                               dict(resultId=2, raceId=2, driverId=1, constructorId=1)])
    races = spark.createDataFrame([(1,)], "raceId BIGINT")
    drivers = spark.createDataFrame([(1,)], "driverId BIGINT")
    teams = spark.createDataFrame([(1,)], "constructorId BIGINT")
    out = run_folder(spark, "test_quarantine")
    with pytest.raises(quality.IntegrityError):
        enforce_result_keys(spark, results, races, drivers, teams, out, "fail")
    assert not os.path.exists(out.removeprefix("file:"))
    rejected = enforce_result_keys(spark, results, races, drivers, teams, out, "quarantine")
    assert [(r.resultId, r.failed_check) for r in rejected.collect()] == [(2, "race")]
    assert [r.resultId for r in spark.read.parquet(f"{out}/clean").collect()] == [1]


def test_partition_merge_rewrites_touched_partitions_only(spark):
    root = run_folder(spark, "test_merge")
    rows = [(1, 1, None, 10), (2, 1, None, 20), (3, 1, 2000, 30), (4, 1, 2001, 40)]
    write_table(spark.createDataFrame(rows, "raceId BIGINT, lap INT, year INT, v INT"), f"{root}/t", ["year"])
    updates = spark.createDataFrame([(1, 1, None, 11), (5, 1, 2000, 50)], "raceId BIGINT, lap INT, year INT, v INT")
    for i in range(2):
        history.merge_into_partitions(spark, f"{root}/t", updates, ["raceId", "lap"], ["year"], f"{root}/s{i}")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/t").select("raceId", "lap", "year", "v").collect())
    assert got == [(1, 1, None, 11), (2, 1, None, 20), (3, 1, 2000, 30), (4, 1, 2001, 40), (5, 1, 2000, 50)]


def test_quarantine_report_mode_keeps_every_row(spark):
    results = _results(spark, [dict(resultId=1, raceId=1, driverId=1, constructorId=1),
                               dict(resultId=2, raceId=1, driverId=7, constructorId=None)])
    races = spark.createDataFrame([(1,)], "raceId BIGINT")
    drivers = spark.createDataFrame([(1,)], "driverId BIGINT")
    teams = spark.createDataFrame([(1,)], "constructorId BIGINT")
    out = run_folder(spark, "test_report")
    rejected = enforce_result_keys(spark, results, races, drivers, teams, out, "report")
    assert [(r.resultId, r.failed_check) for r in rejected.collect()] == [(2, "driver")]
    assert sorted(r.resultId for r in spark.read.parquet(f"{out}/clean").collect()) == [1, 2]


def test_preview_is_an_ordered_top_k(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (None, "n"), (2, "b")], "k INT, v STRING")
    assert [r.v for r in laps.preview(df, ["k"], 3).collect()] == ["n", "a", "b"]
