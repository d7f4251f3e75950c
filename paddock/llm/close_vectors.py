"""Link vectors of equal label whose cosine reaches a threshold, without comparing all pairs.

For unit vectors a cosine bound is a bound on the squared distance. Split into
``BLOCKS`` blocks of coordinates, two vectors within that bound must stay within a
proportional share of it in at least one block. So each block is joined by range on its
own, and the union of what the joins find is verified exactly. A random rotation
beforehand spreads distances evenly over the blocks.

The range joins use a grid on a block's first two coordinates: a vector belongs to one cell and
visits the neighbouring cells that it could have a partner in, but only those that come after its own,
so that each pair meets once per block.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import components, cut, forest

BLOCKS = 8
#: Vectors of one cell that are compared with each other or with as many others in one piece of work.
PART = 2048
_PAIRS = 50_000
#: Keeps rounding from losing a pair whose distance meets the budget exactly.
_SLACK = 1e-9


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _turned(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ _rotation(vectors.shape[1])


def _edges(size: int) -> list[int]:
    """Where the blocks begin, and the end; fewer blocks for vectors of few components."""
    return np.unique(np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)).tolist()


def _budgets(size: int, threshold: float) -> np.ndarray:
    """Each block's share of the largest squared distance, by its number of coordinates."""
    return (2 - 2 * threshold) * np.diff(_edges(size)) / size + _SLACK


def grid_cells(vectors: np.ndarray, threshold: float) -> list[list[tuple]]:
    """For each vector its cells (block, x, y, home)."""
    size = vectors.shape[1]
    turned, out = _turned(vectors), [[] for _ in vectors]
    for block, (first, last, budget) in enumerate(zip(_edges(size), _edges(size)[1:], _budgets(size, threshold), strict=False)):
        reach = float(np.sqrt(budget))
        spot = turned[:, [first, min(first + 1, last - 1)]] / (2 * reach)
        cell = np.floor(spot).astype(int)
        before, after = spot - cell <= 0.5 + _SLACK, spot - cell >= 0.5 - _SLACK
        near = {-1: before, 0: np.ones_like(before), 1: after}
        for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1)):
            for i in np.flatnonzero(near[dx][:, 0] & near[dy][:, 1]).tolist():
                out[i].append((block, int(cell[i, 0]) + dx, int(cell[i, 1]) + dy, dx == dy == 0))
    return out


def links_in_block(vectors: np.ndarray, first: np.ndarray, second: np.ndarray, home: np.ndarray, block: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of a vector in ``first`` and one in ``second`` of whose blocks this is the first within budget.

    Other blocks' joins find the same pair; only the first of them reports it. At
    least one of the two must be at ``home`` in the cell. If both parts are the same, each pair comes once.
    """
    size = vectors.shape[1]
    edges, budgets, turned = _edges(size), _budgets(size, threshold), _turned(vectors)
    part = turned[:, edges[block] : edges[block + 1]].astype(np.float32)
    norms = (part**2).sum(axis=1)
    # A quick look in single precision, with room for its rounding; what passes is verified below.
    between = part[first] @ part[second].T
    between *= -2
    between += norms[first][:, None]
    between += norms[second]
    i, j = np.nonzero(between <= budgets[block] + 1e-5)
    i, j = first[i], second[j]
    met = home[i] | home[j]
    if first is second:
        met &= i < j
    i, j = i[met], j[met]
    kept = np.zeros(len(i), bool)
    lengths = (vectors**2).sum(axis=1)
    for at in range(0, len(i), _PAIRS):
        a, b = i[at : at + _PAIRS], j[at : at + _PAIRS]
        linked = (vectors[a] * vectors[b]).sum(axis=1) / np.sqrt(lengths[a] * lengths[b]) >= threshold
        where = np.flatnonzero(linked)
        shares = np.add.reduceat((turned[a[where]] - turned[b[where]]) ** 2, edges[:-1], axis=1)
        kept[at + where] = (shares <= budgets).argmax(axis=1) == block
    return i[kept], j[kept]


def near_duplicates(vectors: DataFrame, threshold: float, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``threshold`` (over 0), in double precision.

    Returns one row per input row: ``key``, ``n_links`` (other rows linked directly) and ``component_id`` (smallest key
    reachable by links, its own included). Vectors that are null, empty, zero or have null or non-finite components, and
    those without a label, link with nothing. Equal vectors of a label link with each other and
    are compared with others once. Other columns are not read. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(key).alias("_key"), F.col(vector).alias("_vector"), F.col(label).alias("_label"))
    whole = F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.filter(F.col("_label").isNotNull() & whole & F.exists("_vector", lambda x: x != 0))

    @F.arrow_udf("array<struct<block:int,x:int,y:int,home:boolean>>")
    def cells_of(arrays: pa.Array) -> pa.Array:
        out: list = [None] * len(arrays)
        lengths = arrays.value_lengths().to_numpy()
        for size in np.unique(lengths):
            same = np.flatnonzero(lengths == size)
            stacked = arrays.take(pa.array(same)).flatten().to_numpy().astype(np.float64).reshape(-1, size)
            for i, cells in zip(same, grid_cells(stacked, threshold), strict=True):
                out[i] = [dict(zip(("block", "x", "y", "home"), c, strict=True)) for c in cells]
        return pa.array(out, pa.list_(pa.struct([("block", pa.int32()), ("x", pa.int32()), ("y", pa.int32()), ("home", pa.bool_())])))

    distinct = usable.groupBy("_label", "_vector").agg(F.min("_key").alias("least"), F.count(F.lit(1)).alias("copies"))
    distinct = cut(distinct.withColumn("node", F.monotonically_increasing_id()).withColumn("cells", cells_of("_vector")))
    cell = ["_label", "_size", "block", "x", "y"]
    met = distinct.select("_label", F.size("_vector").alias("_size"), "node", F.inline("cells"))
    sizes = met.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.max("home").alias("lived_in")).filter("n > 1 and lived_in")
    parts = sizes.select(*cell, F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    member = F.struct("part", "home", "node", "copies", F.col("_vector").alias("vector"))
    pieces = (
        distinct.select("_label", F.size("_vector").alias("_size"), "node", "copies", "_vector", F.inline("cells"))
        .join(parts, cell)
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy(*cell, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(member).alias("members"))
    )

    @F.arrow_udf("array<struct<node:long,root:long,links:long>>")
    def compare(blocks: pa.Array, members: pa.Array) -> pa.Array:
        out = []
        for block, group in zip(blocks.to_pylist(), members, strict=True):
            part, home, node, copies = (group.values.field(n).to_numpy(zero_copy_only=False) for n in ("part", "home", "node", "copies"))
            stacked = group.values.field("vector").flatten().to_numpy().astype(np.float64).reshape(len(node), -1)
            first = np.flatnonzero(part == part.min())
            second = first if len(first) == len(part) else np.flatnonzero(part == part.max())
            i, j = links_in_block(stacked, first, second, home, block, threshold)
            links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
            links, root = links.astype(np.int64), forest(len(node), i, j)
            out.append([{"node": node[k], "root": node[root[k]], "links": links[k]} for k in np.flatnonzero(links).tolist()])
        return pa.array(out, pa.list_(pa.struct([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])))

    found = cut(pieces.select(F.inline(compare("block", "members"))))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = distinct.select("_label", "_vector", "node", "least", "copies").join(counts, "node", "left").join(roots, "node", "left")
    named = named.withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = named.join(least, "root").select("_label", "_vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(classes, ["_label", "_vector"], "left").select(
        F.col("_key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "_key").alias("component_id")
    )
