"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

A fingerprint condenses a text's word shingles into 64 bits; texts that share most
shingles differ in few bits. Candidates come from covering locality-sensitive
hashing: for radius ``r`` there are ``2**(r + 1) - 1`` bit masks, built so that for
any ``r`` bit positions some mask leaves all of them out. Two fingerprints within
the radius therefore agree on at least one masked value and always meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import components, cut, forest, whole_texts

BITS = 64
#: Fingerprints of one bucket that are compared in one piece of work.
BLOCK = 1024


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority vote, bit by bit, over the XXH64 values (seed 42) of all word shingles.

    ASCII letters are lower-cased. A text with fewer words than a shingle counts as
    one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last, strict=False)], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65536):
        octets = hashes[part : part + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add column ``out`` (long): the fingerprint of each whole text; null texts count as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in whole_texts(texts)], np.uint64).view(np.int64))

    return docs.withColumn(out, of(F.col(text)))


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bit positions are all unset in at least one of them.

    Each position gets a non-zero vector of ``radius + 1`` bits; mask ``v`` has the
    positions whose vector has an odd overlap with ``v``. ``radius`` vectors never span
    the whole space, so some ``v`` is orthogonal to all of them.
    """
    count = 2 ** (radius + 1) - 1
    return [sum(((v & (1 + i % count)).bit_count() & 1) << i for i in range(BITS)) for v in range(1, count + 1)]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def close_pairs_forest(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Pairs are compared inside the buckets of every mask. A bucket gives a spanning
    forest of its links instead of all of them, so dense groups of copies stay
    linear. A bucket over ``BLOCK`` values is split by hash, and each two of its parts
    meet in a piece of work of their own: nothing is left out and no task grows with
    the bucket. Tables and bucket sizes are joined by sorting: Spark takes the tables for as
    small as the fingerprints they repeat for every mask, and would send them to every machine.
    """
    values = prints.select("fingerprint").distinct()
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    tables = values.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"), "fingerprint"
    )
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    sizes = tables.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    part: Column = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = tables.hint("merge").join(sizes.select("table", "bucket", parts.alias("parts")), ["table", "bucket"]).withColumn("part", part)
    blocks = (
        met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("table", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def links(members: pa.Array) -> pa.Array:
        out = []
        for group in members:
            v = np.sort(group.values.to_numpy(zero_copy_only=False).view(np.uint64))
            if len(v) == 2:
                root = np.array([0, 0 if int(v[0] ^ v[1]).bit_count() <= radius else 1])
            else:
                root = forest(len(v), *np.nonzero(np.bitwise_count(v[:, None] ^ v[None, :]) <= radius))
            moved = np.flatnonzero(root != np.arange(len(v)))
            signed = v.view(np.int64)
            out.append([{"a": a, "b": b} for a, b in zip(signed[moved].tolist(), signed[root[moved]].tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return blocks.select(F.inline(links("members")))


def near_duplicates(docs: DataFrame, shingle: int, radius: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``key``, ``fingerprint`` (long) and
    ``component_id``, the smallest key reachable (itself included). Null and wordless
    texts have fingerprint 0 and link like any other. Repeated rows keep a row each;
    an empty table gives an empty result; a null key never becomes a component's
    name unless all its keys are null. Other columns are not read. What grows with the
    documents is joined by sorting, so that none of it passes through Spark's driver.
    """
    prints = cut(with_fingerprints(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), shingle, "_text").drop("_text"))
    roots = components(close_pairs_forest(prints, radius))
    first = prints.groupBy("fingerprint").agg(F.min("_key").alias("least"))
    linked = first.join(roots.hint("merge"), first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    ids = linked.join(named.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(ids.hint("merge"), "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")


def hex_digits(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
