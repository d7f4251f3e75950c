"""The chunked sequence helpers equal plain per-key windows, across many chunk boundaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators import sequences
from paddock.operators.sequences import CONTEXT, ORD


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # one hot key holds most rows; some values are NULL
        key = 1 if rng.random() < 0.7 else rng.randint(2, 40)
        value = None if rng.random() < 0.1 else rng.randint(0, 9)
        rows.append((key, rng.randint(1950, 2024), i, value))
    return spark.createDataFrame(rows, "k BIGINT, t INT, id BIGINT, v INT").repartition(7)


@pytest.mark.parametrize("chunk", [3, 16, 1000, 100_000])
def test_ordinals_and_lookback_match_plain_windows(spark, skewed, chunk):
    k = 2
    frame, w = sequences.with_lookback(skewed, ["k"], ["t", "id"], k, chunk=chunk)
    got = (
        frame.select(
            "id", ORD, F.avg("v").over(w.rowsBetween(-k, -1)).alias("a"), F.lag("id").over(w).alias("prev"), CONTEXT
        )
        .filter(~F.col(CONTEXT))
        .drop(CONTEXT)
    )
    plain = Window.partitionBy("k").orderBy("t", "id")
    want = skewed.select(
        "id",
        (F.row_number().over(plain) - 1).alias(ORD),
        F.avg("v").over(plain.rowsBetween(-k, -1)).alias("a"),
        F.lag("id").over(plain).alias("prev"),
    )
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("chunk", [2, 50, 100_000])
def test_running_totals_match_plain_windows(spark, skewed, chunk):
    got = sequences.running_totals(skewed, ["k"], ["t", "id"], {"s": F.coalesce(F.col("v"), F.lit(0))}, chunk=chunk)
    plain = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = skewed.select("id", F.coalesce(F.sum(F.coalesce(F.col("v"), F.lit(0))).over(plain), F.lit(0)).alias("s_before"))
    assert sorted(got.select("id", "s_before").collect()) == sorted(want.collect())


@pytest.mark.parametrize("chunk", [4, 100_000])
def test_running_totals_without_keys(spark, skewed, chunk):
    got = sequences.running_totals(skewed, [], ["id"], {"s": F.coalesce(F.col("v"), F.lit(0))}, chunk=chunk)
    plain = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = skewed.select("id", F.coalesce(F.sum(F.coalesce(F.col("v"), F.lit(0))).over(plain), F.lit(0)).alias("s_before"))
    assert sorted(got.select("id", "s_before").collect()) == sorted(want.collect())
