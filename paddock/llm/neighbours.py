"""Approximate nearest neighbours with a graph built by NN-descent.

Every vector keeps its ``NEIGHBOURS`` nearest found so far. They start out as the nearest
among vectors that share a close landmark. Each round then joins every vector with its
neighbours, in both directions, and compares those with each other: a neighbour's
neighbour is likely a neighbour. Rounds go on until few edges change, so a poor start
costs more rounds, not neighbours. Queries walk the graph greedily: the nearest nodes found
so far are expanded until none of them has an unvisited neighbour that is nearer.

Graph and walk compare vectors rounded to a byte per component; the final ranking uses the
originals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import cut

NEIGHBOURS = 32
#: The graph is done when a round replaces no more than this share of its edges. The walk makes up for
#: edges still missing: it then finds 96 % of the true ten nearest among 51,282 vectors of 64 components.
SETTLED = 0.05
#: Nodes that a query keeps as the nearest so far.
POOL = 192
#: Landmarks are a sample of about so many vectors; each vector joins those nearest to it.
LANDMARKS, JOINED = 256, 3
#: Most vectors of a landmark that are compared with each other at once.
PART = 1024


def encode(vectors: np.ndarray) -> list[bytes]:
    """A 32-bit scale, then each component as a signed byte."""
    scale = (np.abs(vectors).max(axis=1) / 127).astype("<f4")
    scale[scale == 0] = 1  # too small for 32 bits
    small = np.clip(np.rint(vectors / scale[:, None]), -127, 127).astype(np.int8)
    return [s.tobytes() + v.tobytes() for s, v in zip(scale, small, strict=True)]


def decode(codes: pa.Array) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    return raw[:, 4:].view(np.int8).astype(np.float32) * raw[:, :4].copy().view("<f4")


def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and of ``b``."""
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def nearest(rows: DataFrame, group: str, order: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each group; Spark drops others before it shuffles them."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("_place", place).filter(F.col("_place") <= count).drop("_place")


def offers(groups: pa.Array) -> pa.Array:
    """For each member (node, code, worst, fresh) of a group its nearest others, if nearer than its worst neighbour.

    Pairs without a fresh member have met before. More than ``NEIGHBOURS`` offers from one group could never all be kept.
    """
    counts, parts = [], []
    for group in groups:
        members = group.values
        node, worst, fresh = (members.field(n).to_numpy(zero_copy_only=False) for n in ("node", "worst", "fresh"))
        vectors = decode(members.field("code"))
        between = apart(vectors, vectors)
        np.fill_diagonal(between, np.inf)
        between[np.ix_(~fresh, ~fresh)] = np.inf
        if len(node) > NEIGHBOURS + 1:
            worst = np.minimum(worst, np.nextafter(np.partition(between, NEIGHBOURS - 1, axis=1)[:, NEIGHBOURS - 1], np.float32(np.inf)))
        i, j = np.nonzero(between < worst[:, None])
        counts.append(len(i))
        parts.append((node[i], node[j], between[i, j]))
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0)] * 3
    kinds = {"node": pa.int64(), "other": pa.int64(), "distance": pa.float32()}
    flat = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), flat)


def _offered(members: DataFrame, *group: str) -> DataFrame:
    """Offers (node, other, distance) from each group of (node, code, worst, fresh)."""
    gathered = members.groupBy(*group).agg(F.collect_list(F.struct("node", "code", "worst", "fresh")).alias("members"))
    compare = F.arrow_udf(offers, "array<struct<node:long,other:long,distance:float>>")
    return gathered.filter(F.exists("members", lambda m: m["fresh"])).select(F.inline(compare("members")))


def build_graph(nodes: DataFrame) -> DataFrame:
    """Edges (node, other, distance, fresh) to up to ``NEIGHBOURS`` near vectors for each of ``nodes`` (node, code, landmarks).

    Two neighbours of a node are compared once, when the later of them has just become one.
    A changed edge is always shorter than the one it replaces, so the rounds come to an end.
    """
    far, fresh = F.lit(float("inf")).cast("float"), F.lit(True).alias("fresh")
    joined = nodes.select("node", "code", F.explode("landmarks").alias("landmark"), far.alias("worst"), fresh)
    sizes = joined.groupBy("landmark").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    dealt = joined.join(sizes, "landmark").withColumn("part", F.pmod(F.xxhash64("node", "landmark"), "parts"))

    def best(edges: DataFrame) -> DataFrame:
        distinct = edges.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
        return cut(nearest(distinct, "node", ["distance", "other"], NEIGHBOURS))

    edges = best(_offered(dealt, "landmark", "part").select("*", fresh))
    while edges.filter("fresh").count() > SETTLED * edges.count():
        worst = edges.groupBy("node").agg(F.when(F.count(F.lit(1)) == NEIGHBOURS, F.max("distance")).alias("worst"))
        known = nodes.select("node", "code").join(worst, "node", "left").withColumn("worst", F.coalesce("worst", far))
        near = both_ways(edges).unionByName(nodes.select("node", F.col("node").alias("other"), F.lit(False).alias("fresh")))
        members = near.withColumnsRenamed({"node": "hub", "other": "node"}).join(known, "node")
        edges = best(edges.withColumn("fresh", F.lit(False)).unionByName(_offered(members, "hub").select("*", fresh)))
    return edges


def both_ways(edges: DataFrame) -> DataFrame:
    """Each node's neighbours and up to as many nodes that have it as theirs, as (node, other, fresh).

    The cap keeps popular nodes from gathering the whole graph; it costs some recall, never a row.
    """
    turned = edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance", "fresh")
    back = nearest(turned, "node", ["distance", "other"], NEIGHBOURS).drop("distance")
    return edges.select("node", "other", "fresh").unionByName(back).groupBy("node", "other").agg(F.max("fresh").alias("fresh"))


def walk(queries: DataFrame, nodes: DataFrame, edges: DataFrame, max_steps: int = 100) -> DataFrame:
    """The ``POOL`` nearest nodes (query_id, node, distance) that a greedy walk finds for each of ``queries`` (query_id, aim, starts)."""

    @F.arrow_udf("float")
    def distance(aims: pa.Array, codes: pa.Array) -> pa.Array:
        return pa.array(((decode(aims) - decode(codes)) ** 2).sum(axis=1) if len(aims) else [], pa.float32())

    near = cut(both_ways(edges).groupBy("node").agg(F.collect_list("other").alias("others")))

    def scored(found: DataFrame) -> DataFrame:
        full = found.join(nodes.select("node", "code"), "node").join(queries.select("query_id", "aim"), "query_id")
        return full.select("query_id", "node", distance("aim", "code").alias("distance"), F.lit(False).alias("expanded"))

    pool = cut(scored(queries.select("query_id", F.explode("starts").alias("node")).distinct()))
    for _ in range(max_steps):
        fresh = pool.filter(~F.col("expanded"))
        if not fresh.take(1):
            return pool
        reached = fresh.join(near, "node").select("query_id", F.explode("others").alias("node")).distinct()
        new = scored(reached.join(pool, ["query_id", "node"], "left_anti"))
        pool = cut(nearest(pool.withColumn("expanded", F.lit(True)).unionByName(new), "query_id", ["distance", "node"], POOL))
    raise RuntimeError(f"the walk did not end within {max_steps} steps")


def _euclidean(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) ** 2)
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def search(vectors: DataFrame, is_query: Column, count: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows that the graph search finds for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the Euclidean distance in double precision, nearest
    first, ties to the smaller key. A row is no neighbour of its own. Vectors that are null,
    empty or zero, hold null or non-finite components, or differ in length from most others take no part. Equal vectors are one node
    of the graph. A key that repeats counts once with each of its vectors, and asks with the smallest of them. Other columns are not read. An empty table gives an empty result.
    """
    whole = F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(key).alias("_key"), F.col(vector).alias("_vector"), is_query.alias("_asks"))
    rows = rows.filter(whole & F.exists("_vector", lambda x: x != 0))
    size = rows.agg(F.mode(F.size("_vector"))).first()[0]
    if size is None:
        return rows.select(F.col("_key").alias("query_id"), F.lit(0).alias("rank"), F.col("_key").alias(key), F.lit(0.0).alias("score"))
    rows = rows.filter(F.size("_vector") == F.lit(size))

    # Of equal vectors, the smallest keys are all that a result can hold.
    ranked = F.row_number().over(Window.partitionBy("_vector").orderBy("_key"))
    first = rows.select("_vector", "_key").distinct().withColumn("_place", ranked).filter(F.col("_place") <= count + 1)
    distinct = cut(first.groupBy("_vector").agg(F.array_sort(F.collect_list("_key")).alias("keys")).withColumn("node", F.monotonically_increasing_id()))
    total = distinct.count()
    sample = distinct.filter(F.pmod(F.xxhash64("node"), F.lit(max(1, total // LANDMARKS))) == 0).select("node", "_vector").collect()
    marks = np.array([r.node for r in sample], np.int64)
    places = np.array([r._vector for r in sample], np.float32).reshape(len(sample), -1)

    @F.arrow_udf("code binary, landmarks array<long>")
    def place(arrays: pa.Array) -> pa.Array:
        stacked = arrays.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(arrays), -1)
        best = np.argsort(apart(stacked, places), axis=1)[:, :JOINED] if len(arrays) else np.zeros((0, 1), int)
        return pa.StructArray.from_arrays([pa.array(encode(stacked) if len(arrays) else [], pa.binary()), pa.array(list(marks[best]), pa.list_(pa.int64()))], ["code", "landmarks"])

    nodes = cut(distinct.withColumn("_placed", place("_vector")).select("node", "keys", "_vector", "_placed.*"))
    edges = build_graph(nodes)
    asking = rows.filter("_asks").groupBy(F.col("_key").alias("query_id")).agg(F.min("_vector").alias("_vector")).join(nodes, "_vector")
    starts = F.array_union("landmarks", F.array("node"))
    queries = cut(asking.select("query_id", F.col("code").alias("aim"), starts.alias("starts"), F.col("_vector").alias("wanted")))
    pool = walk(queries, nodes, edges)
    found = pool.select("query_id", "node").join(nodes.select("node", "keys", "_vector"), "node").join(queries.select("query_id", "wanted"), "query_id")
    scored = found.withColumn("score", _euclidean(F.col("wanted"), F.col("_vector"))).select("query_id", "score", F.explode("keys").alias(key))
    scored = scored.groupBy("query_id", key).agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", key))
    ranked = scored.filter(F.col(key) != F.col("query_id")).withColumn("rank", rank).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", key, "score")
