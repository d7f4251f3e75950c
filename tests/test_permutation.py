"""The permutation test of home points against all choices of results."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pytest

from paddock.operators.permutation import home_points_test

ROWS = [
    *[(1, p, h) for p, h in [(25.0, True), (10.0, False), (0.0, False), (0.0, False), (18.0, True), (1.0, False), (10.0, False)]],
    *[(2, p, h) for p, h in [(0.0, True), (0.5, False), (8.0, False), (8.0, False)]],
    *[(3, 4.0, h) for h in (True, True, False)], (4, 9.0, True), (5, 9.0, False), (5, 9.0, False),
]


def test_p_values_are_close_to_exact_ones(spark):
    drivers, exact, totals = defaultdict(list), {}, {0.0: 1.0}
    for driver, points, home in ROWS:
        drivers[driver].append((points, home))
    for driver, rows in drivers.items():
        starts = sum(h for _, h in rows)
        if 0 < starts < len(rows):
            sums = [sum(c) for c in itertools.combinations([p for p, _ in rows], starts)]
            observed = sum(p for p, h in rows if h)
            exact[driver] = (starts, observed, sum(s >= observed for s in sums) / len(sums))
            added = defaultdict(float)
            for (total, chance), s in itertools.product(totals.items(), sums):
                added[total + s] += chance / len(sums)
            totals = added
    observed = sum(e[1] for e in exact.values())
    exact[None] = (sum(e[0] for e in exact.values()), observed, sum(c for t, c in totals.items() if t >= observed))
    table = spark.createDataFrame(ROWS, "driverId BIGINT, points DOUBLE, is_home BOOLEAN")
    found = {r.driverId: r for r in home_points_test(table).collect()}
    assert {d: r[1:3] for d, r in found.items()} == {d: e[:2] for d, e in exact.items()}
    assert all(found[d].p_value == pytest.approx(p, abs=0.015) and found[d].significant == (found[d].p_value < 0.05) for d, (*_, p) in exact.items())
    assert sorted(home_points_test(table.repartition(3).orderBy("points")).collect(), key=str) == sorted(found.values(), key=str)
    assert home_points_test(table.limit(0)).count() == 0
