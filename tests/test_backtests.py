"""Models judged on held-out folds and seasons learn nothing from them. The rows are made up."""

from __future__ import annotations

import random

import pytest
from paddock.plans import modeling

DDL = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, circuitId BIGINT, year INT, is_podium INT, grid INT, "
    "qualifying_position INT, gap_best_ms INT, circuit_podium_rate DOUBLE, pre_race_position INT, prior_pit_stops INT"
)


@pytest.fixture(scope="module")
def entries():
    rng, rows = random.Random(6), []
    for race in range(60):
        for car in range(10):
            grid = (car + race) % 10
            podium = int(rng.random() < (0.8 if 0 < grid < 4 else 0.1))
            maybe = lambda v: None if rng.random() < 0.2 else v
            rows.append((len(rows), race, car, maybe(car % 4), race % 3, 2003 + race // 10, podium, grid, maybe(grid), maybe(grid * 50), maybe(0.5), None, maybe(1)))
    return rows


def test_later_seasons_never_reach_a_backtest(spark, entries):
    found = {r.year: r for r in modeling.backtest_seasons(spark.createDataFrame(entries, DDL), 2003).collect()}
    assert [(y, r.train_rows, r.test_rows) for y, r in sorted(found.items())] == [(2003 + i, 100 * i, 100) for i in range(6)]
    assert found[2003].model_auc is None and all(r.model_auc > 0.6 for y, r in found.items() if y > 2004)
    season = [e for e in entries if e[5] == 2005]
    score = lambda e: e[7] or 99
    pairs = [(score(a) < score(b)) + (score(a) == score(b)) / 2 for a in season for b in season if a[6] > b[6]]
    assert found[2005].grid_auc == pytest.approx(sum(pairs) / len(pairs))
    turned = [(*e[:3], 77, e[4], e[5], 1 - e[6], *e[7:]) if e[5] > 2006 else e for e in entries]
    again = {r.year: r for r in modeling.backtest_seasons(spark.createDataFrame(turned, DDL), 2003).collect()}
    assert all(again[y] == found[y] for y in range(2003, 2007)) and again[2008].model_auc != found[2008].model_auc
