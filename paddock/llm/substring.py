"""Remove long word sequences that occurred before, anywhere in the corpus.

A window is ``WINDOW`` consecutive words of one document. Two passes over the texts
find the windows whose word sequence occurs more than once:

1. Each window has an anchor, the run of ``GRAM`` words in it with the least hash.
   Equal windows have equal anchors, so an anchor occurs at least as often as any of
   its windows. Tasks count anchors (about one for seven windows) in sparse count-min
   sketches, which are added up block by block.
2. Only windows whose anchor the sketch counts twice or more are grouped by a 96-bit
   hash of their words, which finds each sequence's first occurrence exactly. The
   sketch never counts too low, so no repeated window is missed.

The merged sketch has a bit per counter and at most ``2 * 2**MAX_BITS`` of them (64 MB), which
is what tasks receive. Corpora beyond some ten billion words fill it up: the second pass
then groups more windows, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import whole_texts

WINDOW, GRAM = 20, 8
MIN_BITS, MAX_BITS = 20, 28
_BLOCK_BITS = 20
_ROWS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]
#: Words of a long text, and windows of many short ones, that are handled at once.
SEGMENT, BUNDLE = 100_000, 1_000_000
#: Windows that one group holds on average.
GROUP_WINDOWS = 1_000_000
_NO_KEY = 2**63 - 1
_FLAGGED = "part long, hash binary, more binary, doc binary, tag binary, start binary"


@lru_cache(maxsize=1)
def _numbers() -> tuple[np.ndarray, np.ndarray, int, int]:
    """Two random numbers per byte value; an odd base of the polynomial hash and its inverse."""
    bytes_ = np.random.default_rng(20).integers(0, 2**64, (2, 256), np.uint64)
    base = 0xD6E8FEB86659FD93
    return bytes_[0], bytes_[1], base, pow(base, -1, 2**64)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    _, _, base, inverse = _numbers()
    power = lambda b: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(length, b, np.uint64)]))
    return power(base), power(inverse)


class Segment:
    """Hashes of all runs of words in a list of words."""

    def __init__(self, words: list[bytes]):
        joined = np.frombuffer(b" ".join(words), np.uint8)
        spaces = np.flatnonzero(joined == 32)
        self.starts, self.ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
        # Rounded up, so that few lengths of the power tables are ever needed.
        self.up, self.down = _powers(1 << max(16, int(len(joined)).bit_length()))
        self.joined = joined

    def runs(self, length: int, which: int = 0) -> np.ndarray:
        """A hash for each run of ``length`` words: its bytes as a polynomial, shifted to begin at power 0."""
        terms = _numbers()[which][self.joined] * self.up[: len(self.joined)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        first, last = self.starts[: len(self.starts) - length + 1], self.ends[length - 1 :]
        return (sums[last] - sums[first]) * self.down[first]


def _extreme(values: np.ndarray, width: int, of) -> np.ndarray:
    """``of`` (minimum or maximum) over each ``width`` consecutive values, by doubling."""
    have = 1
    while have * 2 <= width:
        values, have = of(values[:-have], values[have:]), have * 2
    return of(values[: len(values) - (width - have)], values[width - have :])


def _anchors(segment: Segment) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's hash for each window, and the hashes of all runs that are an anchor, once each."""
    grams = segment.runs(GRAM)
    grams = (grams ^ (grams >> np.uint64(32))) * _ROWS[1]
    width = WINDOW - GRAM + 1
    lowest = _extreme(grams, width, np.minimum)
    around = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    return lowest, grams[grams == _extreme(around, width, np.maximum)]


def _segments(text: bytes) -> Iterator[tuple[int, Segment]]:
    """A text in segments with their first word's place; consecutive ones share all but one word of a window."""
    words = text.split()
    for at in range(0, len(words) - WINDOW + 1, SEGMENT):
        yield at, Segment(words[at : at + SEGMENT + WINDOW - 1])


def _slots(hashes: np.ndarray, row: np.uint64, bits: int) -> np.ndarray:
    return (hashes * row) >> np.uint64(64 - bits)


def _packed(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table.column(name)])


def repeated_anchors(docs: DataFrame, text: str, bits: int) -> list[np.ndarray]:
    """The merged sketch: for each of its rows, a bit per counter that says whether it reached 2."""
    in_block = np.uint64((1 << _BLOCK_BITS) - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(hashes: list[np.ndarray]) -> pa.RecordBatch:
            found, rows, blocks, counters = np.concatenate(hashes), [], [], []
            for row, factor in enumerate(_ROWS):
                slots, n = np.unique(_slots(found, factor, bits), return_counts=True)
                cuts = np.flatnonzero(np.diff(slots >> np.uint64(_BLOCK_BITS))) + 1
                marked = (((slots & in_block) << np.uint64(1)) | (n > 1)).astype(np.uint32)
                for first, part in zip(np.append(0, cuts), np.split(marked, cuts), strict=True):
                    rows.append(row)
                    blocks.append(int(slots[first] >> np.uint64(_BLOCK_BITS)))
                    counters.append(part.tobytes())
            return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(blocks, pa.int32()), pa.array(counters, pa.binary())], ["row", "block", "counters"])

        kept, size = [], 0
        for batch in batches:
            for doc in whole_texts(batch.column(0)):
                for _, segment in _segments(doc):
                    kept.append(_anchors(segment)[1])
                    size += len(kept[-1])
                    if size >= BUNDLE:
                        yield parts(kept)
                        kept, size = [], 0
        if kept:
            yield parts(kept)

    def add(table: pa.Table) -> pa.Table:
        marked = _packed(table, "counters", np.uint32)
        total = np.bincount(marked >> 1, minlength=1 << _BLOCK_BITS) + np.bincount(marked[(marked & 1) == 1] >> 1, minlength=1 << _BLOCK_BITS)
        repeated = np.packbits(total > 1, bitorder="little").tobytes()
        return pa.table({"row": table["row"][:1], "block": table["block"][:1], "repeated": pa.array([repeated], pa.binary())})

    partial = docs.select(text).mapInArrow(count, "row int, block int, counters binary")
    merged = partial.groupBy("row", "block").applyInArrow(add, "row int, block int, repeated binary")
    sketch = [np.zeros(1 << (bits - 3), np.uint8) for _ in _ROWS]
    step = 1 << (_BLOCK_BITS - 3)
    for r in merged.toLocalIterator():
        sketch[r.row][r.block * step : (r.block + 1) * step] = np.frombuffer(r.repeated, np.uint8)
    return sketch


def _rows(part: np.ndarray, columns: list[np.ndarray | None]) -> pa.RecordBatch:
    """One row per value of ``part``, with each column's values for it packed into bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.diff(part)) + 1
    packed = [
        pa.nulls(len(cuts) + 1, pa.binary()) if c is None else pa.array([x.tobytes() for x in np.split(c[order], cuts)], pa.binary())
        for c in columns
    ]
    names = ["part", "hash", "more", "doc", "tag", "start"]
    return pa.RecordBatch.from_arrays([pa.array(part[np.append(0, cuts)], pa.int64()), *packed], names)


def _later(hash_: np.ndarray, more: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows have an equal one with a smaller (doc, start)."""
    order = np.lexsort((start, doc, more, hash_))
    h, m, d, s = hash_[order], more[order], doc[order], start[order]
    new = np.append(True, (h[1:] != h[:-1]) | (m[1:] != m[:-1]))
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.empty(len(h), bool)
    later[order] = (d != d[first]) | (s != s[first])
    return later


def repeated_windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Windows that occurred before: one row (doc, tag, starts) per document that has any.

    ``doc`` is the key (for null the largest long, so such rows come last), ``tag`` the CRC-32 of
    the text and ``starts`` the windows' first words as packed 32-bit integers.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = min(MAX_BITS, max(MIN_BITS, (size // 2).bit_length()))
    groups = 1 + size // (6 * GROUP_WINDOWS)
    sketch = spark.sparkContext.broadcast(repeated_anchors(docs, text, bits))
    doc_group = lambda doc: ((doc.astype(np.uint64) * _ROWS[0]) >> np.uint64(32)).astype(np.int64) % groups

    def seen_twice(anchors: np.ndarray) -> np.ndarray:
        held = np.ones(len(anchors), bool)
        for factor, counters in zip(_ROWS, sketch.value, strict=True):
            slots = _slots(anchors, factor, bits)
            held &= (counters[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return held

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows to group, by hash; those with an equal earlier one in the same bundle are settled at once."""
        def bundle(found: list[tuple]) -> Iterator[pa.RecordBatch]:
            hash_, more, start = (np.concatenate([f[i] for f in found]) for i in range(3))
            lengths = [len(f[0]) for f in found]
            doc = np.repeat(np.array([f[3] for f in found], np.int64), lengths)
            tag = np.repeat(np.array([f[4] for f in found], np.uint32), lengths)
            later = _later(hash_, more, doc, start)
            if later.any():
                yield _rows(-1 - doc_group(doc[later]), [None, None, doc[later], tag[later], start[later]])
            first = ~later
            yield _rows((hash_[first] >> np.uint64(32)).astype(np.int64) % groups, [x[first] for x in (hash_, more, doc, tag, start)])

        found, total = [], 0
        for batch in batches:
            for doc, tag, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), whole_texts(batch.column(2)), strict=True):
                for at, segment in _segments(body):
                    held = np.flatnonzero(seen_twice(_anchors(segment)[0]))
                    if len(held):
                        more = (segment.runs(WINDOW, 1)[held] >> np.uint64(32)).astype(np.uint32)
                        found.append((segment.runs(WINDOW)[held], more, (held + at).astype(np.uint32), doc, tag))
                        total += len(held)
                if total >= BUNDLE:
                    yield from bundle(found)
                    found, total = [], 0
        if found:
            yield from bundle(found)

    def settle(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:
            return table.set_column(0, "part", pa.array([-1 - p for p in table["part"].to_pylist()], pa.int64()))
        hash_, more, doc, tag, start = (_packed(table, n, t) for n, t in (("hash", np.uint64), ("more", np.uint32), ("doc", np.int64), ("tag", np.uint32), ("start", np.uint32)))
        later = _later(hash_, more, doc, start)
        if not later.any():
            return table.slice(0, 0)
        return pa.Table.from_batches([_rows(doc_group(doc[later]), [None, None, doc[later], tag[later], start[later]])])

    def by_document(table: pa.Table) -> pa.Table:
        doc, tag, start = (_packed(table, n, t) for n, t in (("doc", np.int64), ("tag", np.uint32), ("start", np.uint32)))
        order = np.lexsort((start, tag, doc))
        doc, tag, start = doc[order], tag[order], start[order]
        cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(tag) != 0)) + 1
        at = np.append(0, cuts)
        starts = pa.array([s.tobytes() for s in np.split(start, cuts)], pa.binary())
        return pa.table({"doc": pa.array(doc[at], pa.int64()), "tag": pa.array(tag[at].astype(np.int64)), "starts": starts})

    keyed = docs.select(F.coalesce(F.col(key), F.lit(_NO_KEY)).cast("long").alias("doc"), F.crc32(text).alias("tag"), text).filter(F.col("tag").isNotNull())
    settled = keyed.mapInArrow(candidates, _FLAGGED).groupBy("part").applyInArrow(settle, _FLAGGED)
    return settled.groupBy("part").applyInArrow(by_document, "doc long, tag long, starts binary")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every word that lies in a window whose word sequence starts earlier in the corpus.

    Earlier means in a document with a smaller ``key`` (an integer; null counts as the largest) or further
    ahead in the same one. Windows are judged on the input, not on what is left. Adds to each row ``kept`` (the words that
    stay, joined by one space), ``n_words`` and ``n_removed``, replacing columns of these names. Null texts count as empty and
    keep an empty text; texts under ``WINDOW`` words lose nothing. Rows that repeat key and text
    are one document, so each stays whole where the other does. An empty table gives an empty result.
    """
    found = repeated_windows(docs, key, text).withColumnsRenamed({"doc": "_doc", "tag": "_tag", "starts": "_starts"})

    @F.arrow_udf("kept string, n_words long, n_removed long")
    def drop(texts: pa.Array, starts: pa.Array) -> pa.Array:
        kept, words_in, removed = [], [], []
        for body, packed in zip(whole_texts(texts), starts, strict=True):
            words = body.split()
            words_in.append(len(words))
            if packed.is_valid:
                begins = np.unique(np.frombuffer(packed.as_buffer(), np.uint32))  # rows that repeat a document give each twice
                steps = np.zeros(len(words) + 1, np.int64)
                steps[begins] += 1
                steps[begins + WINDOW] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
            removed.append(words_in[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(words_in), pa.array(removed)], ["kept", "n_words", "n_removed"])

    same = (F.coalesce(F.col(key), F.lit(_NO_KEY)) == F.col("_doc")) & (F.crc32(text) == F.col("_tag"))
    # Not deterministic to Spark, so that a filter on the result doesn't cut every text twice.
    joined = docs.join(found, same, "left").withColumn("_out", drop.asNondeterministic()(F.col(text), F.col("_starts")))
    return joined.withColumns({c: F.col(f"_out.{c}") for c in ("kept", "n_words", "n_removed")}).drop("_doc", "_tag", "_starts", "_out")
