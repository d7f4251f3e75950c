"""Pack documents into as few token sequences of a fixed length as possible.

Documents longer than a sequence are cut so that all pieces but the first fill a
sequence each. What is left to pack, at most one short piece per document, goes to a
grouping genetic algorithm: an individual is a set of bins, a child takes the
well-filled bins of one parent, drops the other parent's bins that hold the same
documents, and puts the documents displaced by that where they fit best.

Documents are dealt into blocks of bounded size. Several islands evolve each block on
their own, in tasks of their own, and pass their best individual on to the next
island between epochs.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import cut
from paddock.llm.tokens import encode_documents, encoding

BLOCK_PIECES = 30_000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 3, 4


class Bins:
    """Bins with some free room each, found by best fit: the bin with the least room that is enough."""

    def __init__(self, room: list[int], capacity: int):
        self.room = room
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0  # bit r is set if some bin has room r
        self.capacity = capacity
        for i, r in enumerate(room):
            self._file(i, r)

    def _file(self, i: int, room: int) -> None:
        if room:
            self.by_room[room].append(i)
            self.open |= 1 << room

    def add(self, size: int) -> int:
        fitting = self.open >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            i = self.by_room[room].pop()
            if not self.by_room[room]:
                self.open ^= 1 << room
        else:
            i, room = len(self.room), self.capacity
            self.room.append(room)
        self.room[i] = room - size
        self._file(i, room - size)
        return i


def best_fit(sizes: np.ndarray, order: np.ndarray, labels: np.ndarray, room: list[int], capacity: int) -> np.ndarray:
    """Put the pieces of ``order`` into the bins, in that order; returns the bins' numbers without gaps."""
    bins = Bins(room, capacity)
    labels[order] = [bins.add(s) for s in sizes[order].tolist()]
    return np.unique(labels, return_inverse=True)[1]


def fitness(sizes: np.ndarray, labels: np.ndarray, capacity: int) -> float:
    """Fewer bins are better, then fuller ones: between 0 and 1 more for each bin saved."""
    fill = np.bincount(labels, sizes) / capacity
    return float((fill**2).mean() - len(fill))


def cross(sizes: np.ndarray, base: np.ndarray, donor: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child with a random part of ``donor``'s full bins and what of ``base`` goes with them."""
    fill = np.bincount(donor, sizes)
    injected = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.3)
    taken = injected[donor]
    broken = np.zeros(base.max() + 1, bool)
    broken[base[taken]] = True
    # The least-filled bins of the base are opened up as well, or nothing could improve on them.
    held = np.bincount(base, sizes)
    broken |= held < capacity * 0.98
    displaced = np.flatnonzero(broken[base] & ~taken)
    labels = np.where(taken, donor + len(broken), base)
    labels[displaced] = -1
    kept = labels >= 0
    names, labels[kept] = np.unique(labels[kept], return_inverse=True)
    room = (capacity - np.bincount(labels[kept], sizes[kept], minlength=len(names))).astype(int).tolist()
    jitter = sizes[displaced] * (1 + rng.random(len(displaced)) * 0.02)
    return best_fit(sizes, displaced[np.argsort(-jitter, kind="stable")], labels, room, capacity)


def evolve(sizes: np.ndarray, settlers: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best grouping that an island finds, starting from ``settlers``."""
    rng = np.random.default_rng(seed)
    people = list(settlers)
    while len(people) < POPULATION:
        jitter = sizes * (1 + rng.random(len(sizes)) * 0.02 * len(people))
        people.append(best_fit(sizes, np.argsort(-jitter, kind="stable"), np.zeros(len(sizes), np.int64), [], capacity))
    score = lambda labels: fitness(sizes, labels, capacity)
    least = -(-int(sizes.sum()) // capacity)
    for _ in range(GENERATIONS):
        people.sort(key=score, reverse=True)
        if people[0].max(initial=-1) + 1 <= least:
            break
        children = [cross(sizes, people[0], people[i], capacity, rng) for i in range(1, POPULATION)]
        people = sorted(people + children, key=score, reverse=True)[:POPULATION]
    return max(people, key=score)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int, end_id: int, text: str, with_ids: bool) -> DataFrame:
    """Where each document is cut, a row per piece. A null text is empty; every text ends with ``end_id``."""

    kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    ddl = "piece:int,start:long,length:long,ids_crc32:long" + (",ids:array<int>" if with_ids else "")

    @F.arrow_udf(f"array<struct<{ddl}>>")
    def cut_up(texts: pa.Array) -> pa.Array:
        bpe, rows, kept, first = encoding(ranks_file), [], [np.zeros(0, "<i4")], [0]
        for body in texts:
            ids = np.array([*encode_documents(bpe, body.as_py() or ""), end_id], "<i4")
            starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
            ends = [*starts[1:], len(ids)]
            rows += [(i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(starts, ends, strict=True))]
            first.append(len(rows))
            if with_ids:
                kept.append(ids)
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())]
        if with_ids:
            ends = np.cumsum([0, *(r[2] for r in rows)])
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept), pa.int32())))
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(columns, [*kinds, "ids"][: len(columns)]))

    # Were the pieces a column first, Spark would test them for emptiness by encoding every text twice.
    return docs.select("_key", F.inline(cut_up(text)))


def group_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bins for pieces (``id``, ``length``) shorter than ``capacity``: one row (id, block, bin, offset) each."""
    blocks = 1 + pieces.count() // BLOCK_PIECES
    members = F.array_sort(F.collect_list(F.struct("id", "length")))
    block = pieces.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(members.alias("members"))
    block = cut(block)
    islands = block.select("block", "members.length", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    settled = islands.withColumn("settlers", F.array().cast("array<binary>"))

    def epoch(number: int):
        @F.arrow_udf("labels binary, score double")
        def live(sizes: pa.Array, settlers: pa.Array, seeds: pa.Array) -> pa.Array:
            labels, scores = [], []
            for size, packed, seed in zip(sizes, settlers, seeds.to_pylist(), strict=True):
                size = size.values.to_numpy()
                best = evolve(size, [np.frombuffer(p, np.int32).astype(np.int64) for p in packed.as_py()], capacity, abs(seed) + number)
                labels.append(best.astype(np.int32).tobytes())
                scores.append(fitness(size, best, capacity))
            return pa.StructArray.from_arrays([pa.array(labels, pa.binary()), pa.array(scores, pa.float64())], ["labels", "score"])

        return live

    for number in range(EPOCHS):
        # One island per task: their work is long, their data small.
        spread = settled.repartition(max(1, min(blocks * ISLANDS, 2000)), "block", "island")
        lived = cut(spread.withColumn("best", epoch(number)("length", "settlers", F.xxhash64("block", "island"))).select("block", "island", "best"))
        arrived = lived.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("best.labels").alias("guest"))
        elites = lived.join(arrived, ["block", "island"]).select("block", "island", F.array("best.labels", "guest").alias("settlers"))
        settled = islands.join(elites, ["block", "island"])
    best = lived.groupBy("block").agg(F.max_by("best.labels", "best.score").alias("labels"))

    @F.arrow_udf("array<struct<bin:int,offset:long>>")
    def offsets(sizes: pa.Array, labels: pa.Array) -> pa.Array:
        out = []
        for size, label in zip(sizes, labels, strict=True):
            size, label = size.values.to_numpy(), np.frombuffer(label.as_py(), np.int32)
            order = np.argsort(label, kind="stable")
            before = np.cumsum(size[order]) - size[order]
            first = np.append(True, np.diff(label[order]) != 0)
            at = np.empty(len(size), np.int64)
            at[order] = before - before[np.flatnonzero(first)[np.cumsum(first) - 1]]
            out.append([{"bin": b, "offset": o} for b, o in zip(label.tolist(), at.tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("bin", pa.int32()), ("offset", pa.int64())])))

    placed = block.join(best, "block").withColumn("places", offsets("members.length", "labels"))
    return placed.select("block", F.inline(F.arrays_zip("members.id", "places"))).select("id", "block", "places.bin", "places.offset")


def pack(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Where each document's tokens go.

    Returns a row per piece: ``key``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` within the sequence, and with ``with_ids`` the tokens as ``ids``. Only documents over
    ``capacity`` tokens are cut. A null or empty text is its end token alone; repeated rows are packed one
    by one; other columns are not read. An empty table gives an empty result.
    """
    tokens = token_pieces(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), ranks_file, capacity, end_id, "_text", with_ids)
    pieces = cut(tokens.withColumn("id", F.monotonically_increasing_id()))
    short = F.col("length") < capacity
    groups = group_pieces(pieces.filter(short).select("id", "length"), capacity)
    columns = [F.col("_key").alias(key), "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    # Blocks count up from 0 and have fewer than 2**31 bins; sequences of one full piece count down.
    packed = pieces.join(groups, "id").select(*columns, (F.shiftleft("block", 31) + F.col("bin")).alias("sequence_id"), "offset")
    full = pieces.filter(~short).select(*columns, (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)
