"""Routes, connectors and leverage against plain versions on small made-up networks."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from paddock.operators import links


def _all_shortest(pairs: list[tuple], start) -> dict:
    """All shortest paths from a vertex to each vertex, followed one by one."""
    near = defaultdict(set)
    for u, v in pairs:
        if u != v:
            near[u].add(v)
            near[v].add(u)
    paths, ends = {start: [[start]]}, [start]
    while ends:
        new = defaultdict(list)
        for u in ends:
            for v in near[u] - set(paths):
                new[v] += [[*p, v] for p in paths[u]]
        paths |= new
        ends = list(new)
    return paths


def test_routes_equal_a_plain_search(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(25), rng.randrange(25)) for _ in range(24)] + [(30, 31), (31, 30), (40, 40), *itertools.pairwise(range(50, 57))]
    edges = spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")
    expected = []
    for a in {v for p in pairs for v in p}:
        expected += [(a, b, len(paths[0]) - 1, min(paths)) for b, paths in _all_shortest(pairs, a).items() if a < b]
    assert sorted(map(tuple, links.shortest_routes(edges).collect())) == sorted(expected)
    assert [tuple(r) for r in links.shortest_routes(edges, 56, 51).collect()] == [(51, 56, 5, [51, 52, 53, 54, 55, 56])]
    assert links.shortest_routes(edges, 50, 30).count() == 0
    with pytest.raises(ValueError):
        links.shortest_routes(edges, 50)


def _careers(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(f"d{rng.randrange(14)}", f"c{rng.randrange(9)}", float(rng.choice([0, 1, 4, 10]))) for _ in range(count)]
    return [*rows, ("d90", "c90", 5.0), ("d91", "c1", 0.0), rows[0]]


def test_connectors_equal_counted_paths(spark):
    for count in (14, 30):
        careers = _careers(count, count)
        pairs = [(d, c) for d, c, _ in careers]
        score, total = defaultdict(float), 0
        for a, b in itertools.combinations(sorted({c for _, c in pairs}), 2):
            paths = _all_shortest(pairs, a).get(b, [])
            total += len(paths[0]) - 1 if paths else 0
            for d in [v for p in paths for v in p if v[0] == "d"]:
                score[int(d[1:])] += 1 / len(paths)
        found = links.team_connectors(spark.createDataFrame(careers, "src STRING, dst STRING, points DOUBLE")).collect()
        assert {r.driverId: r.teams for r in found} == {int(d[1:]): len({c for e, c in pairs if e == d}) for d, _ in pairs}
        assert {r.driverId: round(r.connector_score, 9) for r in found} == {r.driverId: round(score[r.driverId], 9) for r in found}
        assert sum(r.connector_score for r in found) == pytest.approx(total / 2)


def test_leverage_equals_power_iteration(spark):
    careers = _careers(7, 30)
    weight = defaultdict(float)
    for d, c, points in careers:
        weight[d, c] += points
    ids = sorted({v for pair in weight for v in pair})
    w = np.zeros((len(ids), len(ids)))
    for (d, c), points in weight.items():
        w[ids.index(d), ids.index(c)] = w[ids.index(c), ids.index(d)] = points
    for factor in (1, 8):
        edges = spark.createDataFrame([(d, c, p * factor) for d, c, p in careers], "src STRING, dst STRING, points DOUBLE")
        found = {(f"d{r.driverId}", f"c{r.constructorId}"): r for r in links.team_leverage(edges).collect()}
        assert set(found) == set(weight)
        for (d, c), row in found.items():
            home = np.eye(len(ids))[ids.index(d)]
            at = home
            for _ in range(300):
                out = w.sum(axis=1)
                moved = (at * 0.85 * (out > 0) / np.where(out > 0, out, 1)) @ w
                at = moved + home * (1 - moved.sum())
            assert row.leverage == pytest.approx(at[ids.index(c)], abs=1e-3) and row.points == weight[d, c] * factor
