"""Align the tokens of two tokenizers over the same texts.

Both cut a text into tokens, and wherever a token of each ends at the same byte, a group
ends. Long texts are aligned in byte ranges: a range gives a fragment of an open start (its
tokens up to the first common end), the groups closed after it, and an open end. Two
neighbouring fragments combine into one of the same form, in whatever order neighbours are
combined, so the ranges of one text can be handled by many tasks and merged as a tree.
The tokenizers may even cut a text into ranges at different places.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import cut, whole_texts
from paddock.llm.tokens import encode, encoding
from paddock.sources.sinks import run_folder

#: Characters of a text that are aligned in one piece.
RANGE = 65_536
#: Neighbouring fragments that one task combines at a time.
FAN = 8
#: Both vocabularies have fewer ids than this.
IDS = 1 << 16
#: Pairs of tokens for which a block of documents looks up counts at once.
BLOCK = 1_000_000

#: Where the first tokenizer always starts a new token: after a letter or digit, before anything else.
_CUT_A = re.compile(r"[^\W_](?=[\W_])")
#: Where the second one does: before a blank that follows something else. It can't encode a last blank on its own.
_CUT_B = re.compile(r"[^ ](?= .)", re.DOTALL)


class Tokens(NamedTuple):
    """Token ids and the byte at which each token ends."""

    ids: np.ndarray
    ends: np.ndarray

    def between(self, after: int, last: int) -> Tokens:
        part = slice(*np.searchsorted(self.ends, [after, last], "right"))
        return Tokens(self.ids[part], self.ends[part])


Both = tuple[Tokens, Tokens]
_NONE: Both = (Tokens(np.zeros(0, np.int32), np.zeros(0, np.int64)),) * 2


class Groups(NamedTuple):
    """Closed groups: their numbers of tokens, ids as text, and how often each pair of overlapping tokens occurs."""

    n_a: int
    n_b: int
    count: int
    text: str
    pairs: np.ndarray
    links: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        pairs, at = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        links = np.bincount(at, np.concatenate([self.links, other.links]), len(pairs)).astype(np.int64)
        text = ";".join(filter(None, [self.text, other.text]))
        return Groups(self.n_a + other.n_a, self.n_b + other.n_b, self.count + other.count, text, pairs, links)


NO_GROUPS = Groups(0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))


class Fragment(NamedTuple):
    """A stretch of text: tokens up to the first common end (all, if there is none), groups closed since, and the rest."""

    head: Both
    closed: Groups | None
    tail: Both
    sound: bool = True


@lru_cache(maxsize=1)
def _written() -> list[str]:
    """Every id followed by each separator, so that a token's text is looked up and not formatted."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(IDS)]


def groups_of(a: Tokens, b: Tokens) -> Groups:
    """The groups of tokens that begin and end together."""
    n_a, n_b = len(a.ids), len(b.ids)
    if not n_a:
        return NO_GROUPS
    ends = np.concatenate([a.ends, b.ends])
    order = np.argsort(ends, kind="stable")  # merges the two sorted runs
    ends, from_a = ends[order], order < n_a
    again = np.r_[False, ends[1:] == ends[:-1]]
    # Between two neighbouring ends lies exactly one token of each, and each overlapping pair has one such stretch.
    first = ~again
    before_a = (np.cumsum(from_a) - from_a)[first]
    before_b = (np.cumsum(~from_a) - ~from_a)[first]
    links = np.sort(a.ids[before_a].astype(np.int64) << 32 | b.ids[before_b])
    starts = np.flatnonzero(np.r_[True, links[1:] != links[:-1]])
    # Tokens go by group, those of A first: a token moves up by the other side's tokens before it.
    last_a, last_b = np.zeros(n_a, bool), np.zeros(n_b, bool)
    last_b[order[again] - n_a] = True
    last_a[order[np.flatnonzero(again) - 1]] = True
    starts_a, starts_b = np.r_[0, np.flatnonzero(last_a) + 1], np.r_[0, np.flatnonzero(last_b) + 1]
    written = np.empty(n_a + n_b, np.int32)
    written[np.arange(n_a) + starts_b[np.cumsum(last_a) - last_a]] = a.ids + IDS * last_a
    written[np.arange(n_b) + starts_a[np.cumsum(last_b) - last_b + 1]] = b.ids + 2 * IDS * last_b
    text = "".join(map(_written().__getitem__, written.tolist()))[:-1]
    return Groups(n_a, n_b, len(starts_a) - 1, text, links[starts], np.diff(np.r_[starts, len(links)]))


def fragment(a: Tokens, b: Tokens) -> Fragment:
    """Align the tokens of one stretch, whose start need not be the start of a group."""
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    if not len(common):
        return Fragment((a, b), None, _NONE)
    first, last = common[0], common[-1]
    head, middle, tail = ((a.between(*ends), b.between(*ends)) for ends in ((-1, first), (first, last), (last, np.iinfo(np.int64).max)))
    return Fragment(head, groups_of(*middle), tail)


def combine(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches. Associative."""
    sound = left.sound and right.sound
    loose = left.head if left.closed is None else left.tail
    between = fragment(*(Tokens(*map(np.concatenate, zip(l, r, strict=True))) for l, r in zip(loose, right.head, strict=True)))
    if between.closed is None:
        return Fragment(between.head, None, _NONE, sound) if left.closed is None else left._replace(tail=between.head, sound=sound)
    head, closed, tail = between.head, between.closed, between.tail
    if left.closed is not None:
        head, closed = left.head, left.closed + groups_of(*head) + closed
    if right.closed is not None:
        closed, tail = closed + right.closed, right.tail
    return Fragment(head, closed, tail, sound)


@lru_cache(maxsize=2)
def _pieces(model_file: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    """A sentence-piece model, the bytes of each of its tokens and their number."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    spelled = [model.id_to_piece(i) for i in range(model.vocab_size())]
    spelled = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(spelled)]
    return model, spelled, np.array([len(p) for p in spelled])


@lru_cache(maxsize=2)
def _lengths(ranks_file: str) -> np.ndarray:
    bpe = encoding(ranks_file)
    return np.array([len(bpe.decode_single_token_bytes(i)) for i in range(bpe.n_vocab)])


def encode_range(a_text: str, a_start: int, b_text: str, b_start: int, ranks_file: str, model_file: str) -> tuple[Tokens, Tokens, bool]:
    """The tokens of a range of a text, and whether they spell it. ``a_text`` and ``b_text`` start with a blank if not empty.

    A byte-level vocabulary spells every text; the sentence-piece model may not.
    """
    model, spelled, lengths = _pieces(model_file)
    a_ids = np.array(encode(encoding(ranks_file), a_text), np.int32)
    # The model itself puts a blank before what it encodes.
    b_list = model.encode(b_text[1:]) if b_text else []
    b_ids = np.array(b_list, np.int32)
    a, b = Tokens(a_ids, a_start + np.cumsum(_lengths(ranks_file)[a_ids])), Tokens(b_ids, b_start + np.cumsum(lengths[b_ids]))
    return a, b, b"".join([spelled[i] for i in b_list]) == b_text.encode()


def ranges(text: str, size: int = RANGE) -> list[tuple[str, int, str, int]]:
    """Cut a text, a blank before it, into ranges that each tokenizer can encode on its own, and say at which byte they start."""
    text = " " + text
    sides = []
    for safe in (_CUT_A, _CUT_B):
        found = [safe.search(text, at) for at in range(size, len(text), size)]
        cuts = [0, *[m.end() if m else len(text) for m in found], len(text)]
        parts = [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        starts = np.cumsum([0, *[len(p.encode()) for p in parts[:-1]]]).tolist()
        sides.append((parts, starts))
    return list(zip(*sides[0], *sides[1], strict=True))


_SCHEMA = "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, links array<int>"
_ARROW = pa.schema([("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("block", "n_a", "n_b", "n_groups", "n_links")],
                    ("groups_sha256", pa.string()), *[(n, pa.list_(pa.int32())) for n in ("a", "b", "links")]])


def _row(doc_id: int | None, block: int, g: Groups) -> tuple:
    """A document's numbers."""
    digest = hashlib.sha256(g.text.encode()).hexdigest() if g.count else ""
    return doc_id, block, g.n_a, g.n_b, g.count, int(g.links.sum()), digest, g.pairs >> 32, g.pairs & 0xFFFFFFFF, g.links


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = []
    for values, field in zip(zip(*rows, strict=True), _ARROW, strict=True):
        if pa.types.is_list(field.type):
            offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(offsets, np.concatenate(values).astype(np.int32)))
        else:
            columns.append(pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(columns, schema=_ARROW)


def _aligned(docs: DataFrame, ranks_file: str, model_file: str, size: int) -> DataFrame:
    """Each document's numbers and pairs. ``docs`` has ``doc_id`` and ``text``. Blocks of documents hold a limited number of pairs."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), whole_texts(batch.column("text")), strict=True):
                text = " " + text.decode() if text else ""
                a, b, sound = encode_range(text, 0, text, 0, ranks_file, model_file)
                rows.append(_row(doc_id, block, groups_of(a, b) if sound else NO_GROUPS))
                held += len(rows[-1][-1])
                if held > BLOCK:
                    block, held = block + 1, 0
            if rows:
                yield _batch(rows)

    def to_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), whole_texts(batch.column("text")), strict=True):
                parts = ranges(text.decode(), size)
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(parts)), pa.array(range(len(parts))), *map(pa.array, zip(*parts, strict=True))],
                                                 ["row", "at", "a_text", "a_start", "b_text", "b_start"])

    @F.arrow_udf("binary")
    def align(*columns: pa.Array) -> pa.Array:
        made = []
        for part in zip(*(c.to_pylist() for c in columns), strict=True):
            a, b, sound = encode_range(*part, ranks_file, model_file)
            made.append(pickle.dumps(fragment(a, b)._replace(sound=sound)))
        return pa.array(made, pa.binary())

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        merged = reduce(combine, map(pickle.loads, table.column("fragment").to_pylist()))
        return pa.table([table.column("row")[:1], pa.array([table.column("at")[0].as_py() // FAN]), pa.array([pickle.dumps(merged)], pa.binary())],
                        names=["row", "at", "fragment"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "fragment")), strict=True):
                whole = pickle.loads(packed)
                groups = groups_of(*whole.head) + whole.closed if whole.sound and whole.closed else NO_GROUPS
                yield _batch([_row(doc_id, -1 - row, groups)])

    short = F.coalesce(F.length("text"), F.lit(0)) <= size
    long = cut(docs.filter(~short).withColumn("row", F.monotonically_increasing_id()))
    parts = long.select("row", "text").mapInArrow(to_ranges, "row long, at long, a_text string, a_start long, b_text string, b_start long")
    spread = parts.repartition("row", "at")
    fragments = spread.select("row", "at", align("a_text", "a_start", "b_text", "b_start").alias("fragment"))
    left = -(-(long.agg(F.max(F.length("text"))).first()[0] or 0) // size) + 1
    while left > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("at") / FAN).alias("to")).applyInArrow(
            lambda table: merge(table.select(["row", "at", "fragment"])), "row long, at long, fragment binary")
        left = -(-left // FAN)
    merged = long.select("doc_id", "row").join(fragments.select("row", "fragment"), "row").mapInArrow(finish, _SCHEMA)
    return docs.filter(short).mapInArrow(whole, _SCHEMA).unionByName(merged)


def align_documents(docs: DataFrame, ranks_file: str, model_file: str, key: str = "doc_id", text: str = "text", size: int = RANGE) -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary (A) with those of a sentence-piece model (B).

    Returns one row per document: ``key`` (an integer), ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens that overlap),
    ``groups_sha256`` over the ids of each group, and two figures that tell how usual a document's pairs are: ``count_sum`` adds up how often
    each link's pair of ids is linked in all documents, ``n_best`` counts links whose pair is the most frequent one of its B id.

    Both tokenizers see the text with a blank before it. Null and empty texts, and those that the model does not spell exactly, have
    no tokens: zeros and an empty digest. Repeated rows and rows without a key count like any other; an empty table gives an
    empty result; other columns are not read.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "alignment")
    _aligned(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")), ranks_file, model_file, size).write.parquet(folder)
    made = spark.read.parquet(folder)

    # Each block of documents asks once for the counts of its own pairs, however many pairs the corpus has.
    asked = cut(made.select("block", F.inline(F.arrays_zip("a", "b", "links"))).groupBy("block", "a", "b").agg(F.sum("links").alias("links")))
    counts = cut(asked.groupBy("a", "b").agg(F.sum("links").alias("count")))
    best = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("best")))  # one row per B id
    known = asked.select("block", "a", "b").join(counts.join(best, "b"), ["a", "b"])

    def look_up(docs: pa.Table, known: pa.Table) -> pa.Table:
        code = lambda a, b: a.to_numpy().astype(np.int64) << 32 | b.to_numpy()
        keys = code(known.column("a"), known.column("b"))
        order = np.argsort(keys)
        count, best = (known.column(c).to_numpy()[order] for c in ("count", "best"))
        a, b, links = (docs.column(c).combine_chunks() for c in ("a", "b", "links"))
        at = np.searchsorted(keys[order], code(a.flatten(), b.flatten()))
        links, owner = links.flatten().to_numpy(), np.repeat(np.arange(len(docs)), a.value_lengths().to_numpy())
        sums = np.zeros((2, len(docs)), np.int64)
        if len(at):
            np.add.at(sums[0], owner, np.where(count[at] == best[at], links, 0))
            np.add.at(sums[1], owner, count[at] * links)
        kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    found = made.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(look_up, schema)
    return found.select(F.col("doc_id").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
