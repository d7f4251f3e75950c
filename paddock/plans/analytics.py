"""Insight jobs over the source folder; each returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import debriefs, insights, permutation, profiling, reconciliation, rivals, tyres
from paddock.operators.laps import fastest_lap
from paddock.plans.common import Tables
from paddock.sources import SOURCE_TABLES, union_all


def circuit_points_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuits ranked by mean constructor points per race."""
    t = Tables(spark, tables_dir)
    return insights.circuit_points_return(t["results"], t["races"], t["circuits"])


def grid_to_finish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish and places gained by starting slot, circuit and engine era."""
    t = Tables(spark, tables_dir)
    return insights.grid_to_finish(t["results"], t["races"])


def grid_podium_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Podium share by grid slot and circuit."""
    t = Tables(spark, tables_dir)
    return insights.grid_podium_rate(t["results"], t["races"])


def pit_strategy_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per entry and mean stop time by decade."""
    t = Tables(spark, tables_dir)
    return insights.pit_strategy_by_decade(t["results"], t["races"], t["pit_stops"])


def undercut_pioneers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undercut attempts, successes and first success year per constructor."""
    t = Tables(spark, tables_dir)
    return insights.undercut_pioneers(t["lap_times"], t["pit_stops"], t["results"], t["races"])


def dominance_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive constructor titles."""
    t = Tables(spark, tables_dir)
    return insights.dominance_windows(t["constructor_standings"], t["races"])


def _home_and_away(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return insights.home_and_away(spark, t["results"], t["races"], t["circuits"], t["drivers"])


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away mean points per driver with Welch's t."""
    return insights.home_advantage(_home_and_away(spark, tables_dir))


def home_advantage_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each driver's home points, and those of all, would be if home made no difference."""
    return permutation.home_points_test(_home_and_away(spark, tables_dir))


def wet_circuit_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constructor points at wet circuits against their season mean."""
    t = Tables(spark, tables_dir)
    return insights.wet_circuit_performance(t["results"], t["races"])


def fastest_lap_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best race lap per circuit and season since 1989, with year-on-year change."""
    t = Tables(spark, tables_dir)
    return insights.fastest_lap_trend(t["results"], t["races"])


def reliability_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons where the runner-up's mechanical failures plausibly cost the title."""
    t = Tables(spark, tables_dir)
    return insights.reliability_titles(t["driver_standings"], t["results"], t["races"], t["finish_status"])


def lap_time_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile lap time per circuit and season."""
    t = Tables(spark, tables_dir)
    return insights.lap_time_quantiles(t.laps_s, t["races"])


def circuit_driver_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts and approximate distinct drivers per circuit."""
    t = Tables(spark, tables_dir)
    return insights.circuit_driver_reach(t["results"], t["races"])


def constructor_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mechanical failure rate per constructor and season."""
    t = Tables(spark, tables_dir)
    return insights.constructor_reliability(t["results"], t["races"], t["finish_status"])


def qualifying_to_race_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between a driver's best qualifying time and fastest race lap, per race."""
    t = Tables(spark, tables_dir)
    return insights.qualifying_to_race_pace(t.qualifying_s, fastest_lap(t.laps_s))


def driver_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap-time spread per driver and race."""
    return insights.driver_consistency(Tables(spark, tables_dir).laps_s)


def tyre_degradation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much slower a car gets with every lap of a stint."""
    t = Tables(spark, tables_dir)
    return tyres.tyre_degradation(tyres.stint_laps(t.laps_s, t["pit_stops"]))


def race_strategy_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stops cost least at each circuit."""
    t = Tables(spark, tables_dir)
    return tyres.race_strategy_plan(tyres.stint_laps(t.laps_s, t["pit_stops"]), t["races"])


def teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which driver beat the other in the same car, per season."""
    t = Tables(spark, tables_dir)
    return rivals.teammate_head_to_head(t["results"], t["races"], t["qualifying"])


def driver_car_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of a finishing position is the driver and how much the car."""
    t = Tables(spark, tables_dir)
    return rivals.driver_car_split(t["results"], t["races"])


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, blanks and distinct values of every column of every source table."""
    t = Tables(spark, tables_dir)
    return union_all([profiling.profile(t[name], name) for name in SOURCE_TABLES])


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where results disagree with the same car's laps or qualifying entry."""
    t = Tables(spark, tables_dir)
    return reconciliation.source_reconciliation(t["results"], t["lap_times"], t["qualifying"])


def race_debrief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each car won and lost places: at the start, on track or around pit stops."""
    t = Tables(spark, tables_dir)
    return debriefs.race_debrief(t["results"], t["lap_times"], t["pit_stops"])


def circuit_deciding_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether qualifying or race pace better tells who finishes ahead at each circuit."""
    t = Tables(spark, tables_dir)
    return debriefs.circuit_deciding_factor(t["results"], t["races"], t.qualifying_s, t.laps_s)
