"""Do the source tables agree about the same car in the same race?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import lap_time_to_ms

CAR = ["raceId", "driverId"]


def source_reconciliation(results: DataFrame, lap_times: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Every disagreement of a results row with the car's laps and qualifying entry, with both values.

    Checks the number of laps (in races that have laps), the race time (if exactly the laps driven are timed), the
    fastest lap and the constructor. A value missing on either side is no disagreement. Repeated results rows are checked one by one.
    """
    timed = lap_times.withColumn("ms", F.coalesce("milliseconds", lap_time_to_ms("time")))
    laps = timed.groupBy(*CAR, "lap").agg(F.min("ms").alias("ms"))
    driven = F.col("ms").isNotNull() & (F.col("lap") > 0)
    cars = laps.groupBy(*CAR).agg(
        F.max("lap").alias("last_lap"),
        F.min("ms").alias("best_ms"),
        F.count_if(driven).alias("timed_laps"),
        F.max(F.when(driven, F.col("lap"))).alias("last_timed"),
        F.sum(F.when(driven, F.col("ms").cast("long"))).alias("total_ms"),
    )
    entries = qualifying.filter("qualifyId IS NOT NULL").groupBy(*CAR).agg(F.min(F.struct("qualifyId", "constructorId")).alias("entry"))
    with_laps = lap_times.select("raceId", F.lit(True).alias("has_laps")).distinct()
    joined = results.join(cars, CAR, "left").join(entries, CAR, "left").join(with_laps, "raceId", "left")
    # As many timed laps as driven, the last of them the last one driven: none is missing and none is left over.
    complete = (F.col("timed_laps") == F.col("laps")) & (F.col("last_timed") == F.col("laps"))
    checks = {
        "laps": ("laps", F.when(F.col("has_laps"), F.coalesce("last_lap", F.lit(0)))),
        "race_time": ("milliseconds", F.when(complete, F.col("total_ms"))),
        "fastest_lap": (lap_time_to_ms("fastestLapTime"), F.col("best_ms")),
        "constructor": ("constructorId", F.col("entry.constructorId")),
    }
    value = lambda c: (F.col(c) if isinstance(c, str) else c).cast("long")
    found = [
        F.struct(F.lit(name).alias("check_name"), value(ours).alias("result_value"), value(theirs).alias("source_value"))
        for name, (ours, theirs) in checks.items()
    ]
    return joined.select("resultId", F.inline(F.array(*found))).filter("result_value <> source_value")
