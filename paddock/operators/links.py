"""How teams and drivers are linked: routes, connectors and leverage in undirected networks.

Each search runs from all its starting points at once as joins of a frontier with the
links. Networks of teams and drivers are bounded by the reference tables; their sizes do not grow with the races.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.graph import CONSTRUCTOR_PREFIX, DRIVER_PREFIX
from paddock.sources.sinks import shared_root


def _written(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def both_ways(edges: DataFrame) -> DataFrame:
    """Distinct links (u, v) and (v, u) of edges (src, dst), without loops."""
    one = edges.filter("src <> dst").select(F.col("src").alias("u"), F.col("dst").alias("v"))
    return one.unionByName(one.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def shortest_routes(edges: DataFrame, first: int | None = None, second: int | None = None) -> DataFrame:
    """A shortest route between two vertices (between every two, if none are given), edges followed either way.

    Returns ``a`` < ``b``, ``hops`` and ``route``, the vertices from a to b; of several shortest routes the one
    with the smaller vertex where they first differ. Vertices without a route have no row.
    Both ends search at once and meet halfway, so each only spreads over half the distance.
    """
    links = _written(both_ways(edges))
    vertices = links.select(F.col("u").alias("node")).distinct()
    given = sorted(v for v in (first, second) if v is not None)
    ends = {"a": given[:1], "b": given[1:] or given[:1]} if given else {"a": [], "b": []}
    if len(given) == 1:
        raise ValueError("give both ends or none")
    level = {e: _written((vertices.filter(F.col("node").isin(ids)) if ids else vertices).select(
        F.col("node").alias(e), "node", F.array("node").alias("route"))) for e, ids in ends.items()}
    seen = {e: df.select(e, "node") for e, df in level.items()}
    found: DataFrame | None = None

    def spread(end: str) -> DataFrame:
        further = level[end].join(links, F.col("node") == F.col("u")).drop("node", "u").withColumnRenamed("v", "node")
        grown = F.concat("route", F.array("node")) if end == "a" else F.concat(F.array("node"), "route")
        new = further.withColumn("route", grown).join(seen[end], [end, "node"], "left_anti").groupBy(end, "node").agg(F.min("route").alias("route"))
        level[end] = _written(new)
        seen[end] = _written(seen[end].unionByName(level[end].select(end, "node")))
        return level[end]

    def meet(hops: int) -> None:
        nonlocal found
        rest = level["b"].select("b", "node", F.slice("route", F.lit(2), F.size("route")).alias("_rest"))
        whole = level["a"].join(rest, "node").filter("a < b").groupBy("a", "b").agg(F.min(F.concat("route", "_rest")).alias("route"))
        new = whole.select("a", "b", F.lit(hops).alias("hops"), "route")
        found = _written(new if found is None else found.unionByName(new.join(found, ["a", "b"], "left_anti")))

    hops = 0
    meet(hops)
    while not spread("a").isEmpty():
        meet(hops + 1)
        spread("b")
        meet(hops + 2)
        hops += 2
    return found


def betweenness(edges: DataFrame, is_end: Column) -> DataFrame:
    """How much each vertex lies on the shortest paths between the vertices for which ``is_end`` (of ``node``) holds.

    ``score`` sums, over all unordered pairs of such ends, the share of their shortest paths that pass through the vertex.
    Paths are counted outwards from each end; then every vertex passes its credit back to its predecessors, in proportion to their paths.
    """
    links = _written(both_ways(edges))
    vertices = _written(links.select(F.col("u").alias("node")).distinct())
    start = vertices.filter(is_end).select(F.col("node").alias("end"), "node", F.lit(1.0).alias("paths"))
    levels = [_written(start)]
    seen = levels[0].select("end", "node")
    while True:
        further = levels[-1].join(links, F.col("node") == F.col("u")).groupBy("end", F.col("v").alias("node")).agg(F.sum("paths").alias("paths"))
        new = _written(further.join(seen, ["end", "node"], "left_anti"))
        if new.isEmpty():
            break
        levels.append(new)
        seen = seen.unionByName(new.select("end", "node"))

    own = F.when(is_end, 1.0).otherwise(0.0)
    credited = levels[-1].withColumn("credit", own)
    scores = vertices.select("node", F.lit(0.0).alias("score"))
    for level in reversed(levels[1:-1]):
        shares = credited.withColumn("_share", F.col("credit") / F.col("paths")).join(links, F.col("node") == F.col("u"))
        shares = shares.groupBy("end", F.col("v").alias("node")).agg(F.sum("_share").alias("_share"))
        passed = level.join(shares, ["end", "node"], "left").withColumn("_through", F.coalesce(F.col("_share") * F.col("paths"), F.lit(0.0)))
        passed = _written(passed)
        scores = scores.unionByName(passed.select("node", (F.col("_through") / 2).alias("score")))
        credited = passed.select("end", "node", "paths", (own + F.col("_through")).alias("credit"))
    return scores.groupBy("node").agg(F.sum("score").alias("score"))


def team_connectors(edges: DataFrame) -> DataFrame:
    """Drivers of the driver-constructor network, their number of teams, and how much they link teams that way."""
    pairs = edges.select("src", "dst").distinct()
    scores = betweenness(pairs, F.col("node").startswith(CONSTRUCTOR_PREFIX))
    teams = pairs.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("teams"))
    return teams.join(scores, "node").select(
        F.substring("node", len(DRIVER_PREFIX) + 1, 20).cast("bigint").alias("driverId"), "teams", F.col("score").alias("connector_score")
    )


def _product(left: DataFrame, right: DataFrame) -> DataFrame:
    """The product of two sparse matrices (row, col, value)."""
    onward = right.select(F.col("row").alias("col"), F.col("col").alias("_to"), F.col("value").alias("_by"))
    return left.join(onward, "col").groupBy("row", F.col("_to").alias("col")).agg(F.sum(F.col("value") * F.col("_by")).alias("value"))


def _sum(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right).groupBy("row", "col").agg(F.sum("value").alias("value"))


def team_leverage(edges: DataFrame, reset: float = 0.15, error: float = 1e-4) -> DataFrame:
    """For each driver and constructor pair, the share of a random walk from the driver that is spent at the constructor.

    The walk follows the points between drivers and constructors and jumps back to its driver with probability ``reset``
    at every step. From one constructor it reaches the next by way of a driver, so all walks share one matrix between
    constructors. Its powers are summed by doubling: after n rounds walks of 2**n such steps are counted, and what is left is below ``error``.
    """
    pairs = _written(edges.groupBy(F.col("src").alias("driver"), F.col("dst").alias("team")).agg(F.sum("points").alias("points")))
    weighted = pairs.filter("points > 0")
    leaves = lambda end: weighted.groupBy(end).agg(F.sum("points").alias("_all"))
    go_on = 1 - reset
    chance = (F.col("points") / F.col("_all")).alias("value")
    joins = weighted.join(leaves("driver"), "driver").select(F.col("driver").alias("row"), F.col("team").alias("col"), chance)
    parts = weighted.join(leaves("team"), "team").select(F.col("team").alias("row"), F.col("driver").alias("col"), chance)
    power = _written(_product(parts, joins).withColumn("value", F.col("value") * go_on**2))
    visits = weighted.select(F.col("team").alias("row"), F.col("team").alias("col"), F.lit(1.0).alias("value")).distinct()
    left = go_on**2
    while True:
        visits = _written(_sum(visits, _product(power, visits)))
        if left < error:
            break
        power, left = _written(_product(power, power)), left**2
    shares = _product(joins, visits).select(F.col("row").alias("driver"), F.col("col").alias("team"), (F.col("value") * reset * go_on).alias("leverage"))
    number = lambda name, prefix: F.substring(name, len(prefix) + 1, 20).cast("bigint")
    return pairs.join(shares, ["driver", "team"], "left").select(
        number("driver", DRIVER_PREFIX).alias("driverId"), number("team", CONSTRUCTOR_PREFIX).alias("constructorId"),
        "points", F.coalesce("leverage", F.lit(0.0)).alias("leverage"),
    )
