"""Point-in-time model features: labels, rolling history, as-of standings, gaps.

History is ordered by race date, then round, then raceId, never by id alone, and
the current race never contributes to its own features. Windows over an
entity's history (a driver races in most races) run through the skew-safe
sequence helpers: rows are numbered per entity and windowed in bounded chunks,
so no task holds one entity's whole history. Windows over one race are
partitioned by race, which is bounded by the field size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import lap_time_to_ms
from paddock.operators import sequences
from paddock.operators.sequences import CONTEXT, ORD
from paddock.sources.sinks import run_concurrently

DEFAULT_Q3_CUTOFF = 10
HOLDOUT_YEARS = (2022, 2023, 2024)


def in_q3(position: F.Column, cutoff: int = DEFAULT_Q3_CUTOFF) -> F.Column:
    """1 when the qualifying position is within the cutoff, 0 when beyond it, NULL when unknown."""
    return F.when(position.isNull(), F.lit(None).cast("int")).when(position <= cutoff, 1).otherwise(0)


def is_podium(position: F.Column) -> F.Column:
    """1 for a classified finish in the top three (source position), else 0."""
    return F.when(position.between(1, 3), 1).otherwise(0)


def label_in_q3(qualifying: DataFrame, cutoff: int = DEFAULT_Q3_CUTOFF) -> DataFrame:
    return qualifying.select("qualifyId", "raceId", "driverId", in_q3(F.col("position"), cutoff).alias("in_q3"))


def label_is_podium(results: DataFrame) -> DataFrame:
    return results.select("resultId", "raceId", "driverId", is_podium(F.col("position")).alias("is_podium"))


def _with_race(df: DataFrame, races: DataFrame, cols=("date", "round", "year")) -> DataFrame:
    return df.join(races.select("raceId", *cols), "raceId", "inner")


def rolling_q3_rate(qualifying: DataFrame, races: DataFrame, sessions: int = 5) -> DataFrame:
    """Share of top-ten sessions over the driver's previous ``sessions`` sessions."""
    rows = _with_race(qualifying, races).withColumn("in_q3", in_q3(F.col("position")))
    frame, w = sequences.with_lookback(rows, ["driverId"], ["date", "round", "raceId", "qualifyId"], sessions)
    return (
        frame.withColumn("q3_rate", F.avg("in_q3").over(w.rowsBetween(-sessions, -1)))
        .filter(~F.col(CONTEXT))
        .select("qualifyId", "raceId", "driverId", "q3_rate")
    )


def points_form(standings: DataFrame, races: DataFrame, entity: str, id_col: str, previous: int = 3) -> DataFrame:
    """Points scored per race from season-to-date standings, and their sum over the
    ``previous`` races before each one (across seasons)."""
    order = ["date", "round", "raceId", id_col]
    # A season of one entity fits a plain window; only the history over all seasons needs the chunked one.
    season = Window.partitionBy(entity, "year").orderBy(*order)
    per_race = _with_race(standings, races).withColumn(
        "race_points", F.col("points") - F.coalesce(F.lag("points").over(season), F.lit(0.0))
    )
    history, w3 = sequences.with_lookback(per_race, [entity], order, previous)
    return (
        history.withColumn("points_form", F.sum("race_points").over(w3.rowsBetween(-previous, -1)))
        .filter(~F.col(CONTEXT))
        .select(id_col, "raceId", entity, "race_points", "points_form")
    )


def driver_points_form(driver_standings: DataFrame, races: DataFrame) -> DataFrame:
    return points_form(driver_standings, races, "driverId", "driverStandingsId")


def constructor_points_form(constructor_standings: DataFrame, races: DataFrame) -> DataFrame:
    return points_form(constructor_standings, races, "constructorId", "constructorStandingsId")


def gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each session time and the best time minus the fastest of that race.

    The per-race minimums are a grouped aggregate joined back on raceId, so a
    race with very many rows is combined map-side rather than held in one window.
    """
    parsed = qualifying.withColumns({f"_{q}": lap_time_to_ms(q) for q in ("q1", "q2", "q3")}).withColumn(
        "_best", F.least("_q1", "_q2", "_q3")
    )
    names = ("q1", "q2", "q3", "best")
    poles = parsed.groupBy("raceId").agg(*[F.min(f"_{n}").alias(f"_pole_{n}") for n in names])
    gaps = {f"gap_{n}_ms": (F.col(f"_{n}") - F.col(f"_pole_{n}")).cast("int") for n in names}
    return parsed.join(poles, "raceId").select(
        "qualifyId", "raceId", "driverId", *[v.alias(k) for k, v in gaps.items()]
    )


def circuit_podium_rate(results: DataFrame, races: DataFrame) -> DataFrame:
    """A constructor's podium share in earlier races at the same circuit.

    Results are first reduced to one row per race and constructor, so a
    teammate's result in the same race cannot leak into the feature. Earlier
    totals are running sums per (constructor, circuit).
    """
    per_race = (
        results.filter(F.col("constructorId").isNotNull())
        .groupBy("raceId", "constructorId")
        .agg(F.count(F.lit(1)).alias("cars"), F.count_if(F.col("position").between(1, 3)).alias("podiums"))
    )
    rows = _with_race(per_race, races, ("circuitId", "date", "round"))
    totals = sequences.running_totals(
        rows, ["constructorId", "circuitId"], ["date", "round", "raceId"],
        {"_p": F.col("podiums"), "_c": F.col("cars")},
    )
    prior = F.col(ORD)
    return totals.select(
        "raceId", "constructorId", "circuitId", prior.alias("prior_races"),
        F.when(prior > 0, F.col("_p_before") / F.col("_c_before")).alias("podium_rate"),
    )


def pre_race_standing(results: DataFrame, driver_standings: DataFrame, races: DataFrame) -> DataFrame:
    """As-of lookup: the driver's latest standings of the same season strictly before each race.

    Result rows (probes) and standings rows form one ordered stream per driver and
    season; a race's probes sort before its own standings, and standings of one race by
    id. Each probe takes the last standings row before it.
    """
    when = ["driverId", "year", "date", "round", "raceId"]
    probes = _with_race(results, races).select(*when, "resultId")
    standing = F.struct(F.col("position").alias("pre_race_position"), F.col("points").alias("pre_race_points"))
    standings = _with_race(driver_standings, races).select(*when, F.col("driverStandingsId").alias("_sid"), standing.alias("_standing"))
    stream = Window.partitionBy("driverId", "year").orderBy("date", "round", "raceId", F.col("_sid").asc_nulls_first())
    latest = F.last("_standing", ignorenulls=True).over(stream.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = probes.unionByName(standings, allowMissingColumns=True).withColumn("_latest", latest)
    return merged.filter(F.col("resultId").isNotNull()).select("resultId", "raceId", "driverId", "_latest.*")


def prior_race_pit_stops(results: DataFrame, races: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Pit stops the driver made at their previous race with a results row (0 if none; NULL if no previous race)."""
    entries = _with_race(results.select("raceId", "driverId").distinct(), races, ("date", "round"))
    frame, w = sequences.with_lookback(entries, ["driverId"], ["date", "round", "raceId"], 1)
    prev = frame.withColumn("prev_raceId", F.lag("raceId").over(w)).filter(~F.col(CONTEXT))
    stops = pit_stops.groupBy("raceId", "driverId").agg(F.count("stop").alias("_stops"))
    return prev.join(
        stops.select(F.col("raceId").alias("prev_raceId"), "driverId", "_stops"), ["prev_raceId", "driverId"], "left"
    ).select(
        "raceId", "driverId",
        F.when(F.col("prev_raceId").isNotNull(), F.coalesce(F.col("_stops"), F.lit(0).cast("bigint"))).alias(
            "prior_pit_stops"
        ),
    )


def first_by_id(df: DataFrame, keys: list[str], id_col: str, cols: list[str]) -> DataFrame:
    """Values of the row with the smallest ``id_col`` per key (one aggregate, map-side combined)."""
    best = F.min(F.struct(F.col(id_col), *[F.col(c) for c in cols])).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def season_bounds(df: DataFrame, before: int = HOLDOUT_YEARS[0]) -> tuple[int | None, int | None]:
    """Smallest and largest training year (two scalars collected to the driver)."""
    row = df.filter(F.col("year") < before).agg(F.min("year").alias("a"), F.max("year").alias("b")).first()
    return row["a"], row["b"]


def season_norm(a: int | None, b: int | None) -> F.Column:
    if a is None or b is None or a == b:
        return F.lit(None).cast("double")
    return (F.col("year") - F.lit(a)) / F.lit(b - a)


def q3_feature_table(
    qualifying: DataFrame, races: DataFrame, driver_standings: DataFrame, constructor_standings: DataFrame
) -> DataFrame:
    """One row per qualifying entry: top-ten label and history known before the session."""
    base = _with_race(qualifying, races, ("circuitId", "year")).select(
        "qualifyId", "raceId", "driverId", "constructorId", "circuitId", "year",
        in_q3(F.col("position")).alias("in_q3"),
    )
    # Each history is sorted by a job of its own; they run side by side.
    found = run_concurrently({
        "rate": lambda: rolling_q3_rate(qualifying, races).select("qualifyId", "q3_rate"),
        "driver": lambda: driver_points_form(driver_standings, races),
        "constructor": lambda: constructor_points_form(constructor_standings, races),
        "bounds": lambda: season_bounds(base),
    })
    form = lambda name: first_by_id(found[name], ["raceId", f"{name}Id"], f"{name}StandingsId", ["points_form"])
    joined = (
        base.join(found["rate"], "qualifyId", "left")
        .join(form("driver").withColumnRenamed("points_form", "driver_form"), ["raceId", "driverId"], "left")
        .join(form("constructor").withColumnRenamed("points_form", "constructor_form"), ["raceId", "constructorId"], "left")
    )
    a, b = found["bounds"]
    return joined.select(
        "qualifyId", "raceId", "driverId", "constructorId", "circuitId", "year", "in_q3", "q3_rate",
        "driver_form", "constructor_form", season_norm(a, b).alias("season_norm"),
    )


def podium_feature_table(
    results: DataFrame, races: DataFrame, qualifying: DataFrame, driver_standings: DataFrame, pit_stops: DataFrame
) -> DataFrame:
    """One row per race entry: podium label and features known before the race."""
    base = _with_race(results, races, ("circuitId", "year")).select(
        "resultId", "raceId", "driverId", "constructorId", "circuitId", "year",
        is_podium(F.col("position")).alias("is_podium"), "grid",
    )
    quali = qualifying.join(gap_to_pole(qualifying).select("qualifyId", "gap_best_ms"), "qualifyId")
    quali_first = first_by_id(
        quali.withColumnRenamed("position", "qualifying_position"), ["raceId", "driverId"], "qualifyId",
        ["qualifying_position", "gap_best_ms"],
    )
    found = run_concurrently({
        "rate": lambda: circuit_podium_rate(results, races),
        "pits": lambda: prior_race_pit_stops(results, races, pit_stops),
    })
    cpr = found["rate"].select("raceId", "constructorId", F.col("podium_rate").alias("circuit_podium_rate"))
    pre = pre_race_standing(results, driver_standings, races).select("resultId", "pre_race_position")
    return (
        base.join(quali_first, ["raceId", "driverId"], "left")
        .join(cpr, ["raceId", "constructorId"], "left")
        .join(pre, "resultId", "left")
        .join(found["pits"], ["raceId", "driverId"], "left")
        .select(
            "resultId", "raceId", "driverId", "constructorId", "circuitId", "year", "is_podium", "grid",
            "qualifying_position", "gap_best_ms", "circuit_podium_rate", "pre_race_position", "prior_pit_stops",
        )
    )


def holdout_split(year: F.Column, test_years=HOLDOUT_YEARS) -> F.Column:
    return F.when(year.isin(list(test_years)), F.lit("test")).otherwise(F.lit("train"))


def category_encoding(train: DataFrame, columns=("constructorId", "circuitId")) -> DataFrame:
    """Index of each category value: by training frequency descending, ties by text ascending.

    One extra row per category (value NULL) holds the index shared by NULL and
    by values unseen in training; its ``n`` counts NULL training rows. The
    columns are unpivoted into (category, value) so one aggregate and one window
    per category (bounded by the reference tables) do the work.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (
        train.select(F.explode(pairs).alias("_kv"))
        .select("_kv.*")
        .groupBy("category", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("category").orderBy(F.col("n").desc(), F.col("value").asc())
    known = counts.filter(F.col("value").isNotNull()).withColumn("idx", (F.row_number().over(order) - 1).cast("int"))
    unseen = counts.groupBy("category").agg(
        F.lit(None).cast("string").alias("value"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n"),
        F.count_if(F.col("value").isNotNull()).cast("int").alias("idx"),
    )
    return known.select("category", "value", "n", "idx").unionByName(unseen)
