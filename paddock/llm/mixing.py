"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. The rates
stay as close as possible (in relative entropy, between 0 and ``MOST_COPIES``) to 1
while each source's words add up to its target. The solution of that convex problem
is an exponential tilt: the odds of a document's rate are ``exp(tilt * size)`` times
the odds of rate 1, with one tilt per source. Newton steps find the tilts; each step
is one aggregate over (source, size) counts, so documents are never revisited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import WORD, cut, number_rows

MOST_COPIES = 3


def source_targets(cells: DataFrame, weights: list[float], most: float = MOST_COPIES) -> DataFrame:
    """One row per source: its words, and the words that the mix should take from it.

    Sources in code point order, null last, take ``weights`` in turn. Targets share all
    words by weight; none exceeds ``most`` times its source, and what is cut off there
    is shared among the others by weight. With caps sorted by cap over weight, a source
    is capped just when its cap lies below the share that is left for it.
    """
    whole, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = (
        cells.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
        .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("all_words", F.sum("source_size").over(whole))
    )
    tightest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = tightest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("all_words") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = totals.withColumn("level", left / open_weight).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    # The first uncapped source has the largest level: each later one is worked out as if those before it were capped.
    shared = F.max(F.when(~F.col("capped"), F.col("level"))).over(whole)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(shared * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"), "capped")


def _rate(tilt: Column, size: Column, most: float) -> Column:
    """``most`` / (1 + (most - 1) exp(-tilt size)): 1 without tilt, within 0 and ``most``."""
    return most / (1 + (most - 1) * F.exp(-F.greatest(F.least(tilt * size, F.lit(500.0)), F.lit(-500.0))))


def solve_tilts(cells: DataFrame, targets: DataFrame, most: float = MOST_COPIES, close: float = 1e-6, max_steps: int = 200) -> DataFrame:
    """Add ``tilt`` to ``targets`` so that each source's expected words meet its target.

    Newton's method on the dual, whose gradient rises with the tilt; a step that leaves
    the interval known to hold the root is replaced by its middle, and without such an
    interval a step at most doubles the tilt. Capped and empty sources need no tilt.
    """
    unit = cells.groupBy("source").agg((F.sum(F.col("docs") * F.col("size") ** 2) / F.sum(F.col("docs") * F.col("size"))).alias("unit"))
    state = cut(
        targets.join(unit.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .drop("_s")
        .withColumns({"tilt": F.lit(0.0), "low": F.lit(float("-inf")), "high": F.lit(float("inf")), "gap": F.lit(float("inf"))})
    )
    for _ in range(max_steps):
        open_ = state.filter(~F.col("capped") & (F.col("gap") > close)).select(F.col("source").alias("_s"), "tilt", "unit")
        x = F.col("size") / F.col("unit")
        rate = _rate(F.col("tilt"), x, most)
        words = F.col("docs") * F.col("size") * rate
        sums = (
            cells.join(open_, F.col("source").eqNullSafe(F.col("_s")))
            .groupBy("_s")
            .agg(F.sum(words).alias("got"), F.sum(words * (1 - rate / most) * x).alias("slope"))
        )
        over = F.col("got") - F.col("target")
        low = F.when(over < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        reach = F.greatest(F.lit(1.0), F.abs("tilt"))
        step = F.greatest(-reach, F.least(reach, -over / F.greatest(F.col("slope"), F.lit(1e-300))))
        stepped = F.col("tilt") + step
        inside = (stepped > low) & (stepped < high)
        moved = F.when(inside, stepped).otherwise((low + high) / 2)
        gap = F.abs(over) / F.col("target")
        state = cut(
            state.join(sums, F.col("source").eqNullSafe(F.col("_s")), "left").select(
                "source", "source_size", "target", "capped", "unit",
                F.when(F.col("got").isNull() | (gap <= close), F.col("tilt")).otherwise(moved).alias("tilt"),
                F.when(F.col("got").isNull(), F.col("low")).otherwise(low).alias("low"),
                F.when(F.col("got").isNull(), F.col("high")).otherwise(high).alias("high"),
                F.coalesce(gap, F.when(F.col("gap") <= close, F.col("gap")), F.lit(0.0)).alias("gap"),
            )
        )
        if not state.filter(~F.col("capped") & (F.col("gap") > close)).take(1):
            return state.select("source", "source_size", "target", "capped", (F.col("tilt") / F.col("unit")).alias("tilt"))
    raise RuntimeError(f"no tilt found within {max_steps} steps")


def cell_copies(cells: DataFrame, tilts: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Whole copies for each (source, size): the rates' running sum, rounded.

    Cells are taken from the longest documents down, so what rounding leaves over in
    words shrinks with the size, to half the longest document at most. One document
    of the size nearest to that rest then gains or loses a copy.
    """
    rate = F.when(F.col("capped"), F.lit(float(most))).otherwise(_rate(F.col("tilt"), F.col("size"), float(most)))
    rated = cells.join(tilts.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    down = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    summed = rated.withColumn("sum", F.round(F.sum(F.col("docs") * rate).over(down)))
    before = F.lag("sum", 1, 0.0).over(Window.partitionBy("source").orderBy(F.desc("size")))
    copies = F.greatest(F.lit(0), F.least(F.col("docs") * most, (F.col("sum") - before).cast("bigint")))
    whole = Window.partitionBy("source")
    placed = summed.withColumn("copies", copies).withColumn("rest", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole))
    can = F.when(F.col("rest") > 0, F.col("copies") < F.col("docs") * most).otherwise(F.col("copies") > 0)
    miss = F.abs(F.abs("rest") - F.col("size"))
    best = F.min(F.when(can & (miss < F.abs("rest")), F.struct(miss.alias("miss"), F.col("size").alias("size")))).over(whole)
    change = F.when(F.col("size") == best["size"], F.signum("rest").cast("bigint")).otherwise(0)
    return placed.select("source", "size", "docs", "source_size", "target", (F.col("copies") + change).alias("copies"))


def mix(docs: DataFrame, weights: list[float], key: str = "doc_id", most: int = MOST_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs ``key``, ``text`` and ``source``; other columns are not read. A size is the number of words, 0
    for null and blank texts, which take part but add nothing. Returns one row per
    input row, repeated ones included: ``key``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies`` (0 to ``most``). The same rows give the same copies: within a source and
    size, a hash of the key decides who gets the odd ones. An empty table gives an
    empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = cut(docs.select(F.col(key).alias("_key"), F.col("source"), size.alias("size")))
    cells = cut(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")))
    tilts = solve_tilts(cells, cut(source_targets(cells, weights, most)), most)
    copies = cell_copies(cells, tilts, most).withColumn("_cell", F.struct("source", "size")).drop("source", "size")
    dealt = sized.select("_key", F.struct("source", "size").alias("_cell"), F.xxhash64("_key").alias("_order"))
    numbered = number_rows(dealt, "_cell", "_order").withColumnRenamed("_cell", "_own")
    odd = (F.col("slot") < F.col("copies") % F.col("docs")).cast("bigint")
    return numbered.join(copies, F.col("_own") == F.col("_cell")).select(
        F.col("_key").alias(key), "_own.source", "_own.size", "source_size", "target",
        (F.floor(F.col("copies") / F.col("docs")) + odd).alias("copies"),
    )
