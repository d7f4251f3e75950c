"""Laws for the fitted models and error bounds for the approximate queries (no exact SQL answer)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from oracle import duck
from paddock.plans import analytics, modeling


def test_random_forest_is_deterministic(spark, sf_dir):
    a = sorted(tuple(r) for r in modeling.q3_random_forest(spark, sf_dir).collect())
    b = sorted(tuple(r) for r in modeling.q3_random_forest(spark, sf_dir).collect())
    assert a == b


def test_feature_importance_laws(spark, sf_dir):
    rows = {r.feature: r.importance for r in modeling.feature_importance(spark, sf_dir).collect()}
    assert set(rows) == {
        "constructorId", "circuitId", "grid", "qualifying_position", "gap_best_ms", "circuit_podium_rate",
        "pre_race_position", "prior_pit_stops",
    }
    assert all(v >= 0 for v in rows.values())
    assert sum(rows.values()) == pytest.approx(1.0, abs=1e-6)


def test_category_encoding_orders_by_frequency_then_text(spark, sf_dir):
    rows = modeling.category_encoding(spark, sf_dir).collect()
    for cat in ("constructorId", "circuitId"):
        known = sorted([r for r in rows if r.category == cat and r.value is not None], key=lambda r: r.idx)
        assert [r.idx for r in known] == list(range(len(known)))
        keys = [(-r.n, r.value) for r in known]
        assert keys == sorted(keys)
        unseen = [r for r in rows if r.category == cat and r.value is None]
        assert len(unseen) == 1 and unseen[0].idx == len(known)


def test_lap_quantiles_within_rank_tolerance(spark, sf_dir):
    got = {(r.circuitId, r.year): r for r in analytics.lap_time_quantiles_approx(spark, sf_dir).collect()}
    con = duck(sf_dir)
    groups = con.execute(
        """
        SELECT ra.circuitId, ra.year, list(coalesce(l.milliseconds,
            CASE WHEN regexp_full_match(l.time, '[0-9]+:[0-9]{2}\\.[0-9]{3}')
                 THEN CAST(split_part(l.time, ':', 1) AS BIGINT) * 60000
                      + CAST(substr(split_part(l.time, ':', 2), 1, 2) AS BIGINT) * 1000
                      + CAST(substr(split_part(l.time, ':', 2), 4, 3) AS BIGINT) END) ORDER BY 1) AS v
        FROM lap_times l JOIN races ra ON l.raceId = ra.raceId
        WHERE coalesce(l.milliseconds, CASE WHEN regexp_full_match(l.time, '[0-9]+:[0-9]{2}\\.[0-9]{3}') THEN 0 END)
              IS NOT NULL
        GROUP BY 1, 2
        """
    ).fetchall()
    assert len(groups) == len(got)
    for circuit, year, values in groups:
        values = sorted(values)
        n = len(values)
        row = got[(circuit, year)]
        assert row.laps == n
        assert row.p50_ms <= row.p90_ms
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_driver_reach_within_bounds(spark, sf_dir):
    got = {r.circuitId: r for r in analytics.circuit_driver_reach_approx(spark, sf_dir).collect()}
    exact = duck(sf_dir).execute(
        "SELECT ra.circuitId, count(*), count(DISTINCT r.driverId) FROM results r JOIN races ra ON r.raceId = ra.raceId GROUP BY 1"
    ).fetchall()
    assert len(exact) == len(got)
    for circuit, starts, drivers in exact:
        row = got[circuit]
        assert row.starts == starts
        bound = 1 if drivers < 10 else 0.1 * drivers
        assert abs(row.drivers_approx - drivers) <= bound


def test_pagerank_jobs_sum_to_one(spark, sf_dir):
    from paddock.plans import graphs

    for job in (graphs.lineage_pagerank, graphs.career_pagerank):
        total = job(spark, sf_dir).agg(F.sum("rank")).first()[0]
        assert total == pytest.approx(1.0, abs=1e-9)


def test_components_match_union_find(spark, sf_dir):
    from paddock.plans import graphs

    con = duck(sf_dir)
    ids = [r[0] for r in con.execute("SELECT constructorId FROM constructors").fetchall()]
    edges = con.execute(
        """SELECT DISTINCT fromConstructorId, toConstructorId FROM constructor_lineage
           WHERE fromConstructorId IN (SELECT constructorId FROM constructors)
             AND toConstructorId IN (SELECT constructorId FROM constructors)"""
    ).fetchall()
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.constructorId: (r.component, r.component_size) for r in graphs.lineage_components(spark, sf_dir).collect()}
    assert got == want


def test_driver_consistency_exact_parts_and_iqr_bounds(spark, sf_dir):
    got = {(r.raceId, r.driverId): r for r in analytics.driver_consistency(spark, sf_dir).collect()}
    exact = duck(sf_dir).execute(
        """
        WITH l AS (SELECT raceId, driverId, coalesce(milliseconds,
            CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\\.[0-9]{3}')
                 THEN CAST(split_part(time, ':', 1) AS BIGINT) * 60000
                      + CAST(substr(split_part(time, ':', 2), 1, 2) AS BIGINT) * 1000
                      + CAST(substr(split_part(time, ':', 2), 4, 3) AS BIGINT) END) AS ms FROM lap_times)
        SELECT raceId, driverId, count(*), avg(ms), stddev_samp(ms), list(ms ORDER BY ms)
        FROM l WHERE ms IS NOT NULL GROUP BY 1, 2
        """
    ).fetchall()
    assert len(exact) == len(got)
    for race, driver, n, mean, sd, values in exact:
        row = got[(race, driver)]
        assert row.laps == n and row.mean_ms == pytest.approx(mean)
        assert (row.stddev_ms is None and sd is None) or row.stddev_ms == pytest.approx(sd)
        assert 0 <= row.iqr_ms <= values[-1] - values[0]


def test_podium_cross_validation_grid_and_best(spark, sf_dir):
    rows = modeling.podium_cross_validation(spark, sf_dir).collect()
    assert len({(r.maxDepth, r.maxIter, r.stepSize) for r in rows}) == len(rows) >= 8
    for param in ("maxDepth", "maxIter", "stepSize"):
        assert len({getattr(r, param) for r in rows}) >= 2
    assert all(0.0 <= r.mean_auc <= 1.0 for r in rows)
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].mean_auc == max(r.mean_auc for r in rows)


def test_model_jobs_report_holdout_auc(spark, data_root):
    sf = str(data_root / "sf0.1")
    (podium,) = modeling.podium_model_job(spark, sf).collect()
    assert podium.train_rows > 0 and podium.test_rows > 0 and podium.test_auc >= 0.6
    q3 = {r.model: r for r in modeling.q3_model_job(spark, sf).collect()}
    assert set(q3) == {"logistic", "random_forest"}
    assert all(0.6 <= r.test_auc <= 1.0 for r in q3.values())
