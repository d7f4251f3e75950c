"""Is a group's total larger than chance allows? A permutation test on counts.

If home made no difference, any of a driver's results could have been the home ones. Which
results are drawn does not matter, only how often each number of points is, so results are
first counted per driver and points. A draw then takes as long for a million results as for
ten, and Spark only moves the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.sinks import shared_root

#: The standard error of a p-value is at most 0.5 / sqrt(DRAWS), here 0.0035.
DRAWS = 20_000
ALPHA = 0.05
#: Drivers are drawn for side by side in this many tasks.
TASKS = 64


def home_points_test(rows: DataFrame, draws: int = DRAWS, alpha: float = ALPHA) -> DataFrame:
    """Test home points per driver, and for all drivers together (``driverId`` NULL).

    ``rows`` has ``driverId``, ``points`` and ``is_home``, one row per result. Drivers without results on both sides are left out. ``p_value``
    estimates how many of all choices of that many results have at least the driver's home points. For the row of all drivers,
    each driver's results are drawn independently and the totals are added. Draws are seeded by driver, so the same rows give the same values.
    """
    counted = rows.groupBy("driverId", F.coalesce("points", F.lit(0.0)).alias("points")).agg(
        F.count(F.lit(1)).alias("results"), F.count_if("is_home").alias("home")
    )

    def draw(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, found, drawn_total = list(tables), [], np.zeros(draws)
        if not counts:
            return
        for driver, own in pd.concat(counts).groupby("driverId"):
            own = own.sort_values("points")
            starts = int(own["home"].sum())
            if not 0 < starts < own["results"].sum():
                continue
            points = own["points"].to_numpy()
            total = float(points @ own["home"].to_numpy())
            drawn = np.random.default_rng(abs(int(driver))).multivariate_hypergeometric(own["results"].to_numpy(), starts, draws) @ points
            found.append((driver, starts, total, float(np.mean(drawn >= total - 1e-9)), None))
            drawn_total += drawn
        if not found:
            return
        found.append((None, sum(f[1] for f in found), sum(f[2] for f in found), None, drawn_total))
        yield pd.DataFrame(found, columns=["driverId", "home_starts", "home_points", "p_value", "drawn"]).astype({"driverId": "Int64"})

    schema = "driverId long, home_starts long, home_points double, p_value double, drawn array<double>"
    shared_root(rows.sparkSession)
    tested = counted.repartition(TASKS, "driverId").mapInPandas(draw, schema).checkpoint(eager=True)
    totals = tested.filter("driverId is null").select("home_starts", "home_points", F.posexplode("drawn")).groupBy("pos").agg(
        *[F.sum(c).alias(c) for c in ("home_starts", "home_points", "col")]
    )
    # Every draw carries the same observed totals.
    chance = totals.agg(
        F.max("home_starts").alias("home_starts"), F.max("home_points").alias("home_points"),
        F.avg((F.col("col") >= F.col("home_points") - 1e-9).cast("double")).alias("p_value"),
    ).filter("home_starts is not null")
    every = chance.select(F.lit(None).cast("bigint").alias("driverId"), "home_starts", "home_points", "p_value")
    return tested.filter("driverId is not null").drop("drawn").unionByName(every).withColumn("significant", F.col("p_value") < alpha)
