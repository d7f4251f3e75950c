"""A trie of the turn sequences that conversations share, with totals over every subtree.

Conversations that begin alike share nodes, so a node tells how many conversations go
through it and how many tokens storing its beginning once would save. Totals over
subtrees are rolled up by centroid decomposition: taking a component's centroid out
leaves parts of at most half its weight. What hangs below the centroid is summed once
and added to the nodes between the centroid and the component's top; the parts are
split further in the same way. The number of splits grows with the logarithm of the
table's size, whether the trie is wide or as deep as one endless conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import WORD, cut

#: Components up to this many nodes are split further within one task, larger ones by Spark jobs.
PART = 50_000
#: Turns of one conversation that are handled together.
CHUNK = 4096
NODE, PARENT, TOP, CENTRE = (["node_a", "node_b"], ["parent_a", "parent_b"], ["top_a", "top_b"], ["centre_a", "centre_b"])


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``depth``: each turn's place in its conversation, from 1.

    Rows go by ``turn``, null first, ties by ``role`` and ``text``, whose nulls become empty.
    Ranges of rows are numbered side by side, so a long conversation is shared by tasks.
    Rows without a ``conv_id`` are left out.
    """
    filled = turns.filter("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    # The ranges only need the beginning of a text, which sorts like the whole.
    ranges = filled.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
    ordered = cut(ranges.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("_at", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_range", F.shiftright("_at", 33))
    spans = ordered.groupBy("conv_id", "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = ordered.join(spans, ["conv_id", "_range"])
    return numbered.select("conv_id", "turn", "role", "text", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("depth"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, 0 included: the node there, its parent, and the conversation's length.

    A node's name combines the hashes of all turns up to it, each hashed with its depth, in
    two words of 64 bits. Taking the last turn's hash out again gives the parent's name.
    """
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    steps = number_turns(turns).select(
        "conv_id", "depth", F.floor((F.col("depth") - 1) / CHUNK).alias("_chunk"),
        F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
        *[F.xxhash64(F.lit(seed), "depth", digest).alias(f"_{name}") for seed, name in enumerate("ab")],
    )
    chunks = steps.groupBy("conv_id", "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), *[F.bit_xor(f"_{c}").alias(f"_sum_{c}") for c in "ab"]
    )
    own = Window.partitionBy("conv_id")
    earlier = own.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        "conv_id", "_chunk", F.sum("_n").over(own).alias("length"),
        *[F.coalesce(F.bit_xor(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in "ab"],
    )
    so_far = Window.partitionBy("conv_id", "_chunk").orderBy("depth")
    running = steps.withColumns({f"_run_{c}": F.bit_xor(f"_{c}").over(so_far) for c in "ab"}).join(chunks, ["conv_id", "_chunk"])
    node = {c: F.col(f"_run_{c}").bitwiseXOR(F.col(f"_before_{c}")) for c in "ab"}
    below = running.select(
        "conv_id", "depth", *[node[c].alias(f"node_{c}") for c in "ab"],
        *[node[c].bitwiseXOR(F.col(f"_{c}")).alias(f"parent_{c}") for c in "ab"], "words", "length",
    )
    lengths = chunks.filter("_chunk = 0").select("conv_id", "length")
    if conversations is not None:
        ids = conversations.select("conv_id").filter("conv_id is not null").distinct()
        lengths = lengths.join(ids, "conv_id", "full").select("conv_id", F.coalesce("length", F.lit(0)).alias("length"))
    none, zero = F.lit(None).cast("bigint"), F.lit(0).cast("bigint")
    tops = lengths.select("conv_id", zero, zero, zero, none, none, zero, "length")
    return cut(below.union(tops))


def split_forest(up: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` over each node's subtree, by centroid decomposition.

    ``up`` holds each node's parent, or the node itself for a top; ``weight`` a positive
    number that is larger than those of the node's children together.
    """
    up, weight, sums, live = up.copy(), weight.copy(), np.zeros_like(values), np.arange(len(up))
    centre = np.zeros_like(up)

    def follow(nodes: np.ndarray) -> np.ndarray:
        """The top above each node, in steps that double."""
        jump = up.copy()
        while True:
            further = jump[jump[nodes]]
            if (further == jump[nodes]).all():
                return further
            jump[nodes] = further

    while len(live):
        top = follow(live)
        heavy = 2 * weight[live] > weight[top]
        path, path_top = live[heavy], top[heavy]
        order = np.lexsort((weight[path], path_top))
        first = np.r_[True, np.diff(path_top[order]) != 0]
        found = path[order][first]
        centre[path_top[order][first]] = found
        up[found] = found
        under = follow(live)
        below = under == centre[top]
        total = np.zeros_like(values)
        np.add.at(total, under[below], values[live[below]])
        own = centre[path_top]
        sums[path] += total[own]
        above = path != own
        weight[path[above]] -= weight[own[above]]
        children = live[below & (up[live] == under) & (live != under)]
        up[children] = children
        keep = np.ones(len(up), bool)
        keep[found] = False
        live = live[keep[live]]
    return sums


def _equal(left: list[str], right: list[str]) -> Column:
    return (F.col(left[0]) == F.col(right[0])) & (F.col(left[1]) == F.col(right[1]))


def _split_large(nodes: DataFrame, paths: DataFrame, values: list[str], part: int) -> DataFrame:
    """Split components at their centroids until none has more than ``part`` nodes.

    Returns the nodes with their component's top, their remaining weight, and ``above_<value>``:
    what was cut off below them. At most one component in ``part`` nodes is large, so the tables
    of large components are small beside the nodes and are sent to all tasks.
    """
    zero = F.lit(0).cast("bigint")
    left = nodes.withColumns({**dict.fromkeys(TOP, zero), **{f"above_{v}": zero for v in values}})
    columns, done = left.columns, []
    while True:
        sizes = left.groupBy(*TOP).agg(F.count(F.lit(1)).alias("_n"), F.max("weight").alias("_whole")).filter(F.col("_n") > part)
        large = cut(sizes.drop("_n"))
        if large.isEmpty():
            break
        done.append(left.join(F.broadcast(large), TOP, "left_anti"))
        left = left.join(F.broadcast(large), TOP)
        heavy = F.col("weight") * 2 > F.col("_whole")
        lightest = F.min(F.struct("weight", *NODE, "depth")).alias("_c")
        centres = left.filter(heavy).groupBy(*TOP).agg(lightest).select(
            *TOP, F.col("_c.node_a").alias("centre_a"), F.col("_c.node_b").alias("centre_b"),
            F.col("_c.depth").alias("_depth"), F.col("_c.weight").alias("_cut"),
        )
        centres = F.broadcast(cut(centres))
        # Conversations through a centroid, with the child that they go on to.
        onward = paths.join(centres.select(*CENTRE), _equal(PARENT, CENTRE)).select(
            "conv_id", *CENTRE, F.col("node_a").alias("_child_a"), F.col("node_b").alias("_child_b")
        )
        marked = left.join(centres, TOP).join(onward, ["conv_id", *CENTRE], "left")
        at = _equal(NODE, CENTRE)
        below = F.col("_child_a").isNotNull() & (F.col("depth") > F.col("_depth"))
        place = F.when(at, "centre").when(below, "below").when(heavy, "path").otherwise("aside")
        marked = cut(marked.withColumn("_place", place))
        totals = marked.filter("_place in ('centre', 'below')").groupBy(*TOP).agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
        marked = marked.join(F.broadcast(totals), TOP)
        added = {
            v: F.when(F.col("_place") == "centre", F.col(f"_total_{v}") - F.col(v))
            .when(F.col("_place") == "path", F.col(f"_total_{v}")).otherwise(0)
            for v in values
        }
        moved = {f"above_{v}": F.col(f"above_{v}") + added[v] for v in values}
        moved["weight"] = F.when(F.col("_place") == "path", F.col("weight") - F.col("_cut")).otherwise(F.col("weight"))
        for top, node, child in zip(TOP, NODE, ("_child_a", "_child_b"), strict=True):
            moved[top] = F.when(F.col("_place") == "centre", F.col(node)).when(F.col("_place") == "below", F.col(child)).otherwise(F.col(top))
        left = cut(marked.withColumns(moved).select(*columns))
    for finished in done:
        left = left.unionByName(finished.select(*columns))
    return left


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str], part: int = PART) -> DataFrame:
    """Sum each of ``values`` over every node's subtree: ``conv_id``, ``depth`` and the sums."""
    split = _split_large(nodes, paths, values, part)
    tasks = -(-nodes.count() // part) or 1
    schema = ", ".join(f"{c} long" for c in ["conv_id", "depth", *values])

    def roll_up(table: pa.Table) -> pa.Table:
        column = {c: table.column(c).to_numpy() for c in table.column_names if c not in PARENT}
        parents = [table.column(c).fill_null(0).to_numpy() for c in PARENT]
        here = np.arange(len(table))
        up = pd.MultiIndex.from_arrays([column[c] for c in NODE]).get_indexer(pd.MultiIndex.from_arrays(parents))
        # A parent counts if it is in the same component; the root has none.
        up = np.where((up >= 0) & (column["depth"] > 0), up, here)
        up = np.where((column["top_a"][up] == column["top_a"]) & (column["top_b"][up] == column["top_b"]), up, here)
        sums = split_forest(up, column["weight"], np.stack([column[v] for v in values], axis=1))
        found = [sums[:, i] + column[f"above_{v}"] for i, v in enumerate(values)]
        return pa.table([column["conv_id"], column["depth"], *found], names=["conv_id", "depth", *values])

    dealt = split.withColumn("_task", F.pmod(F.xxhash64(*TOP), F.lit(tasks)))
    return dealt.groupBy("_task").applyInArrow(lambda table: roll_up(table.drop(["_task"])), schema)


def _ends(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids: decimal, ascending, comma-joined.

    Ids are joined in blocks of neighbouring numbers, which bounds a block; the blocks of a node then stream by in order.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = paths.filter("depth = length").groupBy(*NODE, F.shiftright("conv_id", 16).alias("_block")).agg(ids.alias("_ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)], [*NODE, "ends_sha256"])

        for batch in batches:
            done = []
            for a, b, _, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (a, b) == now:
                    state.update(b",")
                else:
                    if now:
                        done.append((*now, state.hexdigest()))
                    now, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield rows(done)
        if now:
            yield rows([(*now, state.hexdigest())])

    in_order = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "_block")
    return in_order.mapInArrow(digest, "node_a long, node_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part: int = PART) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Rows go by turn, null first, ties by role
    and text; a null role or text is empty; repeated rows are turns of their own; rows without a ``conv_id`` are left out.
    ``conversations`` may name further ids, whose conversations have no turns. An empty table gives an empty result.

    A node is named by ``conv_id``, the smallest conversation through it, and ``depth``. ``parent_conv_id`` names its parent
    (null for the root), ``n_convs`` counts the conversations through it, ``n_children`` its children. Over its subtree, itself
    included, ``n_leaves`` counts nodes without children and ``saved_tokens`` adds up the words that need not be stored again:
    those of a node's last text for all its conversations but one. ``ends_sha256`` is a digest of the conversations that end there.
    """
    paths = _paths(turns, conversations)
    counted = paths.groupBy(*NODE, "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if(F.col("length") == F.col("depth")).alias("_ends"),
        # Turns from here on, over all conversations: more than those of all children together.
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        F.max("words").alias("words"), *[F.max(c).alias(c) for c in PARENT],
    )
    nodes = cut(counted)
    valued = nodes.withColumns({
        "n_leaves": (F.col("_ends") == F.col("n_convs")).cast("bigint"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")
    }).select(*NODE, *PARENT, "conv_id", "depth", "weight", "n_leaves", "saved_tokens")
    sums = subtree_sums(valued, paths, ["n_leaves", "saved_tokens"], part)
    names = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.filter("depth > 0").groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children")).withColumnsRenamed(dict(zip(PARENT, NODE, strict=True)))
    none = F.sha2(F.lit("").cast("binary"), 256)
    return (
        nodes.join(names, PARENT, "left").join(children, NODE, "left").join(_ends(paths), NODE, "left").join(sums, ["conv_id", "depth"])
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))
    )
