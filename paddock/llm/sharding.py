"""Place documents in shards by a weighted hash tree.

A tree names regions, their racks and the racks' shards with their weights. Each
document descends it level by level: every child draws a number from a hash of the
document's key and the child's name, scaled by the child's weight, and the least
draw wins. Children get documents in proportion to their weights, and a changed
weight changes only that child's draws, so documents move only into or out of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import cut, number_rows

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 with weight 1, filled in order into racks and regions."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    No other node's weight changes, so the new shard takes documents from all others and none moves between those.
    """
    return {**tree, f"added{shard}": {f"added{shard}/rack": {shard: weight}}}


def _draw(key: Column, children: Column) -> Column:
    """The child (name, weight) with the least of the exponential draws ``-ln(u) / weight``."""
    def drawn(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(2**53)
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(F.filter(children, lambda c: c["weight"] > 0), drawn))["name"]


def _level(nodes: dict[str, dict[str, float]]) -> Column:
    """A map from a parent's name to its children."""
    pairs = []
    for parent, children in nodes.items():
        pairs += [F.lit(parent), F.array(*[F.struct(F.lit(str(n)).alias("name"), F.lit(float(w)).alias("weight")) for n, w in children.items()])]
    return F.create_map(*pairs)


def shard_of(df: DataFrame, key: str, tree: Tree, out: str = "shard") -> DataFrame:
    """Add column ``out`` (int): the shard that the key descends to. Equal keys, null included, share a shard."""
    if any(not math.isfinite(w) or w < 0 for racks in tree.values() for shards in racks.values() for w in shards.values()):
        raise ValueError("weights must be finite and not negative")
    regions = {"": {region: sum(sum(s.values()) for s in racks.values()) for region, racks in tree.items()}}
    racks = {region: {rack: sum(s.values()) for rack, s in inner.items()} for region, inner in tree.items()}
    shards = {rack: inner for within in tree.values() for rack, inner in within.items()}
    name = F.coalesce(F.col(key).cast("string"), F.lit(""))
    return (
        df.withColumn("_node", _draw(name, F.element_at(_level(regions), F.lit(""))))
        .withColumn("_node", _draw(name, F.element_at(_level(racks), F.col("_node"))))
        .withColumn(out, _draw(name, F.element_at(_level(shards), F.col("_node"))).cast("int"))
        .drop("_node")
    )


def place(docs: DataFrame, tree: Tree, grown: Tree, key: str = "doc_id") -> DataFrame:
    """Each document's shard, its slot there, and its shard in the ``grown`` tree.

    ``docs`` needs ``key`` and ``text``; other columns are not read. Returns one row per input row: ``key``,
    ``size`` (UTF-8 bytes plus 1; 1 for a null text), ``text_crc32`` (of the empty
    text for null), ``shard``, ``slot`` (from 0 without gaps within the shard) and
    ``grown_shard``. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        F.col(key).alias("_key"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = cut(shard_of(shard_of(slim, "_key", tree), "_key", grown, "grown_shard"))
    return number_rows(placed, "shard", "_key").withColumnRenamed("_key", key)
