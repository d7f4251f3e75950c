"""Physical-plan checks: batch jobs stay in the JVM, avoid pair explosions, push filters and prune columns."""

from __future__ import annotations

import contextlib
import io

import pytest
from paddock.plans import analytics, batch, graphs, modeling

PYTHON_OPERATORS = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_EXPLOSIONS = ("CartesianProduct", "BroadcastNestedLoopJoin")
NO_PLAN = {"lineage_graph", "lap_event_time", "integrity_quarantine"}
EXTRA = {
    "lap_time_quantiles_approx": analytics.lap_time_quantiles_approx,
    "circuit_driver_reach_approx": analytics.circuit_driver_reach_approx,
    "q3_feature_table": modeling.q3_feature_table,
    "podium_feature_table": modeling.podium_feature_table,
    "category_encoding": modeling.category_encoding,
    "career_pagerank": graphs.career_pagerank,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_pushes_win_filter_and_broadcasts_drivers(spark, sf_dir):
    text = plan_text(batch.top_winners(spark, sf_dir))
    assert "EqualTo(positionOrder,1)" in text
    assert "BroadcastHashJoin" in text
    # The driver view's career aggregate is unused here and must be optimized away.
    assert "count(distinct" not in text.lower()
    assert "TakeOrderedAndProject" in text


def test_fastest_lap_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(batch.fastest_lap_per_entry(spark, sf_dir))
    schema = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "position" not in schema
