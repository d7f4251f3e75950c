"""Race insights: circuit returns, grid effects, pit strategy, undercuts, dominance,
home advantage, wet-weather form, lap-time trends, reliability and title outcomes.

All are grouped aggregations and window functions over the fact grain. Windows
without a partition key only run over outputs bounded by a reference table or
the calendar (circuits, decades, seasons), never over event rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import era_from_year, lap_time_to_ms
from paddock.operators.laps import deal_laps

# Status values counted as mechanical failures (matched trimmed and case-folded).
MECHANICAL_STATUSES = [
    "engine", "gearbox", "transmission", "clutch", "hydraulics", "electrical", "radiator",
    "suspension", "brakes", "differential", "overheating", "mechanical", "fuel pressure", "oil leak",
    "power unit", "turbo", "water pressure", "throttle", "steering", "exhaust", "driveshaft", "fire",
    "wheel",
]

# Driver nationality to home country.
NATIONALITY_COUNTRY = {
    "Aldorian": "Aldoria",
    "Brevanian": "Brevania",
    "Calveran": "Calvera",
    "Dorslander": "Dorsland",
    "Estmarker": "Estmark",
    "Fenwyrish": "Fenwyr",
    "Galdovan": "Galdova",
    "Hestrian": "Hestria",
    "Isolandic": "Isoland",
    "Jarvonian": "Jarvonia",
    "Korvethi": "Korveth",
    "Lunescan": "Lunesca",
}

# Circuits with a history of wet races; a parameter of wet_circuit_performance.
DEFAULT_WET_CIRCUITS = [1, 2, 3]


def _fold(c) -> F.Column:
    return F.lower(F.trim(c))


def results_with_race(results: DataFrame, races: DataFrame, cols=("year", "circuitId")) -> DataFrame:
    """Results of known races with race attributes (inner join; planner picks the strategy)."""
    return results.join(races.select("raceId", *cols), "raceId", "inner")


def circuit_points_return(results: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Mean constructor points per race at each circuit, ranked (ties share a rank)."""
    rows = results_with_race(results.filter(F.col("constructorId").isNotNull()), races, ("circuitId",))
    per_entry = rows.groupBy("raceId", "constructorId", "circuitId").agg(F.sum("points").alias("total"))
    per_circuit = per_entry.groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("race_entries"), F.avg("total").alias("avg_points")
    )
    ranked = per_circuit.withColumn(
        "points_rank", F.rank().over(Window.orderBy(F.col("avg_points").desc()))
    )
    names = F.broadcast(circuits.select("circuitId", F.col("name").alias("circuit_name")))
    return ranked.join(names, "circuitId", "left").select(
        "circuitId", "circuit_name", "race_entries", "avg_points", "points_rank"
    )


def grid_to_finish(results: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, mean finish and mean places gained by circuit, engine era and grid slot."""
    rows = results_with_race(results.filter(F.col("grid") > 0), races)
    return (
        rows.withColumn("era", era_from_year(F.col("year")))
        .groupBy("circuitId", "era", "grid")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.avg("positionOrder").alias("avg_finish"),
            F.avg(F.col("grid") - F.col("positionOrder")).alias("avg_gain"),
        )
    )


def grid_podium_rate(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of starts from each grid slot at each circuit that finish on the podium."""
    rows = results_with_race(results.filter(F.col("grid") > 0), races, ("circuitId",))
    podium = F.coalesce(F.col("position").between(1, 3), F.lit(False))
    return (
        rows.groupBy("circuitId", "grid")
        .agg(F.count(F.lit(1)).alias("starts"), F.count_if(podium).alias("podiums"))
        .withColumn("podium_rate", F.col("podiums") / F.col("starts"))
    )


def pit_strategy_by_decade(results: DataFrame, races: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stops per entry and mean stop time per decade, and the change in stops per entry."""
    pit_races = pit_stops.select("raceId").distinct()
    entries = results_with_race(results.join(pit_races, "raceId", "left_semi"), races, ("year",)).filter(
        F.col("year").isNotNull()
    )
    summary = pit_stops.groupBy("raceId", "driverId").agg(
        F.count("stop").alias("stops"), F.sum("milliseconds").cast("bigint").alias("stop_ms")
    )
    per_entry = entries.select("raceId", "driverId", "year").join(summary, ["raceId", "driverId"], "left").select(
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"),
        F.coalesce("stops", F.lit(0)).alias("stops"),
        F.coalesce("stop_ms", F.lit(0)).alias("stop_ms"),
    )
    by_decade = per_entry.groupBy("decade").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("stops").alias("avg_stops"),
        F.sum("stops").alias("_stops"),
        F.sum("stop_ms").alias("_ms"),
    )
    return by_decade.select(
        "decade",
        "entries",
        "avg_stops",
        F.when(F.col("_stops") > 0, F.col("_ms") / F.col("_stops")).alias("avg_stop_ms"),
        (F.col("avg_stops") - F.lag("avg_stops").over(Window.orderBy("decade"))).alias("stops_change"),
    )


def undercut_pioneers(lap_times: DataFrame, pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Undercut attempts and successes per constructor, and the year of the first success.

    Car A pits on lap p while running directly behind car B (one place back on
    lap p-1); B's first stop after p comes on lap q in p+1..p+3. The undercut works
    if A is ahead of B on lap q+1. Every step is an equi-join on race, driver and
    lap; the three-lap window is expanded into three keys rather than joined by a
    range condition.
    """
    pos = (
        deal_laps(lap_times.filter(F.col("position") > 0).select("raceId", "driverId", "lap", "position"), lap_times.count(), "raceId", "driverId", "lap")
        .groupBy("raceId", "driverId", "lap")
        .agg(F.min("position").alias("position"))
    )
    pits = pit_stops.select("raceId", "driverId", "lap").distinct()

    def placed(moments: DataFrame, car: str, lap: str, out: str, how: str = "inner") -> DataFrame:
        """Add a car's position on a lap. Laps stay partitioned as they are; only the few pit moments move to them."""
        keyed = moments.withColumnsRenamed({car: "driverId", lap: "lap"})
        found = keyed.join(pos, ["raceId", "driverId", "lap"], how)
        return found.withColumnsRenamed({"driverId": car, "lap": lap, "position": out})

    stops = pits.select("raceId", F.col("driverId").alias("a"), F.col("lap").alias("p"), (F.col("lap") - 1).alias("before"))
    behind = placed(stops, "a", "before", "a_pos").withColumn("b_pos", F.col("a_pos") - 1)
    leaders = pos.select("raceId", F.col("lap").alias("before"), F.col("position").alias("b_pos"), F.col("driverId").alias("b"))
    pairs = behind.join(leaders, ["raceId", "before", "b_pos"]).filter("a <> b").select("raceId", "a", "p", "b")
    answers = pairs.withColumn("q", F.explode(F.sequence(F.col("p") + 1, F.col("p") + 3))).join(
        pits.select("raceId", F.col("driverId").alias("b"), F.col("lap").alias("q")), ["raceId", "b", "q"]
    )
    settled = answers.groupBy("raceId", "a", "p", "b").agg((F.min("q") + 1).alias("after"))
    attempts = placed(placed(settled, "a", "after", "a_after", "left"), "b", "after", "b_after", "left").withColumn(
        "success", F.coalesce(F.col("a_after") < F.col("b_after"), F.lit(False))
    )
    teams = results.groupBy("raceId", F.col("driverId").alias("a")).agg(F.min("constructorId").alias("constructorId"))
    scored = (
        attempts.join(teams, ["raceId", "a"])
        .filter(F.col("constructorId").isNotNull())
        .join(races.select("raceId", "year"), "raceId", "left")
    )
    return scored.groupBy("constructorId").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("success").alias("successes"),
        F.min(F.when(F.col("success"), F.col("year"))).alias("first_success_year"),
    )


def final_races(standings: DataFrame, races: DataFrame) -> DataFrame:
    """(year, raceId) of each season's last race that has standings rows.

    Order is date, round, raceId; the arg-max is one aggregate of a struct.
    """
    with_standings = races.join(standings.select("raceId").distinct(), "raceId", "left_semi")
    return (
        with_standings.groupBy("year")
        .agg(F.max(F.struct("date", "round", "raceId")).alias("_last"))
        .select("year", F.col("_last.raceId").alias("raceId"))
    )


def dominance_windows(constructor_standings: DataFrame, races: DataFrame) -> DataFrame:
    """Runs of consecutive seasons won by one constructor, with the next champion."""
    finals = final_races(constructor_standings, races)
    champions = (
        constructor_standings.filter(F.col("position") == 1)
        .join(finals, "raceId")
        .groupBy("year")
        .agg(F.min("constructorId").alias("constructorId"))
    )
    by_team = Window.partitionBy("constructorId").orderBy("year")
    runs = (
        champions.withColumn("_grp", F.col("year") - F.row_number().over(by_team))
        .groupBy("constructorId", "_grp")
        .agg(F.min("year").alias("from_year"), F.max("year").alias("to_year"))
    )
    nxt = champions.select((F.col("year") - 1).alias("to_year"), F.col("constructorId").alias("next_champion"))
    return runs.join(nxt, "to_year", "left").select(
        "constructorId",
        "from_year",
        "to_year",
        (F.col("to_year") - F.col("from_year") + 1).cast("int").alias("seasons"),
        "next_champion",
    )


def home_and_away(
    spark: SparkSession,
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    nationality_country: dict[str, str] | None = None,
) -> DataFrame:
    """Results of drivers and circuits with a known country, and whether each was at home (``is_home``)."""
    mapping = nationality_country or NATIONALITY_COUNTRY
    lookup = spark.createDataFrame(
        [(k.strip().lower(), v.strip().lower()) for k, v in mapping.items()], "nat STRING, home STRING"
    )
    countries = lookup.select(F.col("home").alias("country_key")).distinct()
    return (
        results_with_race(results, races, ("circuitId",))
        .join(F.broadcast(circuits.select("circuitId", _fold(F.col("country")).alias("country_key"))), "circuitId")
        .join(F.broadcast(countries), "country_key", "left_semi")
        .join(F.broadcast(drivers.select("driverId", _fold(F.col("nationality")).alias("nat"))), "driverId")
        .join(F.broadcast(lookup), "nat")
        .withColumn("is_home", F.col("home") == F.col("country_key"))
    )


def home_advantage(rows: DataFrame) -> DataFrame:
    """Home and away mean points per driver with Welch's t statistic, from :func:`home_and_away`."""
    home_pts = F.when(F.col("is_home"), F.col("points"))
    away_pts = F.when(~F.col("is_home"), F.col("points"))
    stats = rows.groupBy("driverId").agg(
        F.count_if("is_home").alias("home_starts"),
        F.count_if(~F.col("is_home")).alias("away_starts"),
        F.avg(home_pts).alias("home_avg"),
        F.avg(away_pts).alias("away_avg"),
        F.var_samp(home_pts).alias("_vh"),
        F.var_samp(away_pts).alias("_va"),
    )
    denom = F.sqrt(F.col("_vh") / F.col("home_starts") + F.col("_va") / F.col("away_starts"))
    welch = F.when(
        (F.col("home_starts") >= 2) & (F.col("away_starts") >= 2) & (denom != 0),
        (F.col("home_avg") - F.col("away_avg")) / denom,
    )
    return stats.select("driverId", "home_starts", "away_starts", "home_avg", "away_avg", welch.alias("welch_t"))


def wet_circuit_performance(results: DataFrame, races: DataFrame, wet_circuits=None) -> DataFrame:
    """Constructor mean points at wet circuits against its season mean, per year."""
    wet = F.col("circuitId").isin(list(wet_circuits or DEFAULT_WET_CIRCUITS))
    rows = results_with_race(results.filter(F.col("constructorId").isNotNull()), races)
    return (
        rows.groupBy("constructorId", "year")
        .agg(
            F.count_if(wet).alias("_wet_rows"),
            F.avg(F.when(wet, F.col("points"))).alias("wet_avg"),
            F.avg("points").alias("season_avg"),
        )
        .filter(F.col("_wet_rows") > 0)
        .select("constructorId", "year", "wet_avg", "season_avg", (F.col("wet_avg") - F.col("season_avg")).alias("delta"))
    )


def fastest_lap_trend(results: DataFrame, races: DataFrame, from_year: int = 1989) -> DataFrame:
    """Best race lap per circuit and season from ``from_year``, with its change on the previous season."""
    rows = results_with_race(results, races).filter(F.col("year") >= from_year)
    best = (
        rows.withColumn("ms", lap_time_to_ms("fastestLapTime"))
        .filter(F.col("ms").isNotNull())
        .groupBy("circuitId", "year")
        .agg(F.min("ms").alias("best_ms"))
    )
    prev = F.lag("best_ms").over(Window.partitionBy("circuitId").orderBy("year"))
    return best.select(
        "circuitId",
        era_from_year(F.col("year")).alias("era"),
        "year",
        "best_ms",
        (F.col("best_ms") - prev).cast("int").alias("change_ms"),
    )


def reliability_titles(
    driver_standings: DataFrame,
    results: DataFrame,
    races: DataFrame,
    finish_status: DataFrame,
    mechanical=None,
) -> DataFrame:
    """Seasons where the runner-up's mechanical failures, valued at their mean
    points per classified finish, exceed the title gap."""
    finals = final_races(driver_standings, races)
    at_final = driver_standings.join(finals, "raceId")
    top = at_final.filter(F.col("position").isin(1, 2)).groupBy("year").agg(
        F.min(F.when(F.col("position") == 1, F.struct("driverId", "points"))).alias("_c"),
        F.min(F.when(F.col("position") == 2, F.struct("driverId", "points"))).alias("_r"),
    )
    # One row per season: bounded by the calendar, so broadcasting it is safe.
    seasons = top.filter(F.col("_c").isNotNull() & F.col("_r").isNotNull()).select(
        "year",
        F.col("_c.driverId").alias("champion"),
        F.col("_r.driverId").alias("runner_up"),
        (F.col("_c.points") - F.col("_r.points")).alias("gap"),
    )
    mech = [m.lower() for m in (mechanical or MECHANICAL_STATUSES)]
    status = finish_status.select("statusId", _fold(F.col("status")).isin(mech).alias("_mech"))
    runner_rows = (
        results_with_race(results, races, ("year",))
        .join(F.broadcast(seasons.select("year", F.col("runner_up").alias("driverId"))), ["year", "driverId"])
        .join(F.broadcast(status), "statusId", "left")
    )
    lost = runner_rows.groupBy("year").agg(
        F.count_if(F.coalesce(F.col("_mech"), F.lit(False))).alias("failures"),
        F.coalesce(F.avg(F.when(F.col("position").isNotNull(), F.col("points"))), F.lit(0.0)).alias("_mean"),
    )
    out = seasons.join(lost, "year", "left").select(
        "year",
        "champion",
        "runner_up",
        "gap",
        F.coalesce(F.col("failures"), F.lit(0).cast("bigint")).alias("failures"),
        (F.coalesce(F.col("failures"), F.lit(0)) * F.coalesce(F.col("_mean"), F.lit(0.0))).alias("points_lost"),
    )
    return out.withColumn("decided", F.col("points_lost") > F.col("gap"))


def lap_time_quantiles(silver_laps: DataFrame, races: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th-percentile lap time per circuit and season.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    shuffle carries sketches, not laps; rank error is at most ``1/accuracy`` of
    the group size.
    """
    rows = silver_laps.join(races.select("raceId", "circuitId", "year"), "raceId")
    return rows.groupBy("circuitId", "year").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("lap_time_ms", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "circuitId", "year", "laps", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms")
    )


def circuit_driver_reach(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Starts and an approximate distinct-driver count per circuit (HyperLogLog++)."""
    rows = results_with_race(results, races, ("circuitId",))
    return rows.groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("starts"),
        F.approx_count_distinct("driverId", rsd).alias("drivers_approx"),
    )


def constructor_reliability(results: DataFrame, races: DataFrame, finish_status: DataFrame, mechanical=None) -> DataFrame:
    """Mechanical failures per constructor and season: starts, failures and failure rate."""
    mech = [m.lower() for m in (mechanical or MECHANICAL_STATUSES)]
    status = F.broadcast(finish_status.select("statusId", _fold(F.col("status")).isin(mech).alias("_mech")))
    rows = results_with_race(results.filter(F.col("constructorId").isNotNull()), races, ("year",)).join(
        status, "statusId", "left"
    )
    return (
        rows.groupBy("constructorId", "year")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.count_if(F.coalesce(F.col("_mech"), F.lit(False))).alias("mechanical_failures"),
        )
        .withColumn("failure_rate", F.col("mechanical_failures") / F.col("starts"))
    )


def qualifying_to_race_pace(qualifying: DataFrame, fastest_laps: DataFrame) -> DataFrame:
    """Per race and driver: best qualifying time against fastest race lap, and their difference.

    ``qualifying`` is Silver qualifying (the row with the smallest qualifyId per
    race and driver is used); ``fastest_laps`` is the fastest lap per entry.
    """
    best = (
        qualifying.filter(F.col("best_qualifying_ms").isNotNull())
        .groupBy("raceId", "driverId")
        .agg(F.min(F.struct("qualifyId", "best_qualifying_ms")).alias("_q"))
        .select("raceId", "driverId", F.col("_q.best_qualifying_ms").alias("best_qualifying_ms"))
    )
    return best.join(fastest_laps.select("raceId", "driverId", "fastest_lap_ms"), ["raceId", "driverId"]).select(
        "raceId", "driverId", "best_qualifying_ms", "fastest_lap_ms",
        (F.col("fastest_lap_ms") - F.col("best_qualifying_ms")).alias("pace_delta_ms"),
    )


def driver_consistency(silver_laps: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Spread of each driver's lap times within a race: laps, mean, sample standard
    deviation, and the approximate interquartile range (quantile sketches per group)."""
    return silver_laps.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("lap_time_ms").alias("mean_ms"),
        F.stddev_samp("lap_time_ms").alias("stddev_ms"),
        F.percentile_approx("lap_time_ms", [0.25, 0.75], accuracy).alias("_q"),
    ).select(
        "raceId", "driverId", "laps", "mean_ms", "stddev_ms",
        (F.col("_q")[1] - F.col("_q")[0]).alias("iqr_ms"),
    )
