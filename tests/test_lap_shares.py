"""However many laps there are, a task that handles whole races or cars gets a small share of them."""

from __future__ import annotations

import pytest

from paddock.operators import debriefs, insights, laps, tyres
from test_plans import plan_text


@pytest.mark.parametrize("job", ["debrief", "strategy", "undercut"])
def test_parts_follow_the_laps(spark, monkeypatch, job):
    monkeypatch.setattr(laps, "TASK_LAPS", 10)
    ran = spark.range(1000).selectExpr("id % 50 AS raceId", "id % 20 AS driverId", "CAST(id AS INT) AS lap", "CAST(id % 20 + 1 AS INT) AS position", "90000 AS lap_time_ms")
    stops = spark.range(50).selectExpr("id AS raceId", "1L AS driverId", "CAST(id AS INT) AS lap")
    results = spark.range(50).selectExpr("id AS raceId", "1L AS driverId", "1L AS constructorId", "3 AS grid")
    races = spark.range(50).selectExpr("id AS raceId", "2000 AS year")
    found = {
        "debrief": lambda: debriefs.race_debrief(results, ran, stops),
        "strategy": lambda: tyres.stint_laps(ran, stops),
        "undercut": lambda: insights.undercut_pioneers(ran, stops, results, races),
    }[job]()
    assert "100), REPARTITION_BY_NUM" in plan_text(found)
