"""The corpus operators applied to whole tables: one function of (spark, tables_dir) per question."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import alignment, close_vectors, language, mixing, neighbours, packing, secret_scan, sharding, simhash, substring, url_rules
from paddock.llm.common import read
from paddock.llm.url_rules import Rule

SHINGLE_WORDS, MAX_BITS = 4, 4
MIX_WEIGHTS = [5, 2, 1]
SHARDS = 16
MIN_COSINE = 0.93
SEQUENCE_TOKENS, END_ID = 1024, 2
URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(read(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources at weights 5, 2, 1 takes from each document."""
    mixed = mixing.mix(read(spark, tables_dir, "documents"), MIX_WEIGHTS)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies", "source")


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 16 shards by key, and where each would be with one shard more."""
    tree = sharding.even_tree(SHARDS)
    placed = sharding.place(read(spark, tables_dir, "documents"), tree, sharding.with_shard(tree, SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow, and by which rule."""
    judged = url_rules.judge(read(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occurred before."""
    left = substring.remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of them, by a hash of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, as told by a model that learned from three quarters of them."""
    docs = read(spark, tables_dir, "documents")
    model = language.train(docs.filter(~held_out()), tokenizer_file("piece_bpe_32k.model"))
    return language.predict(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS, END_ID)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal label and a cosine of at least 0.93, and which one to keep."""
    groups = close_vectors.near_duplicates(read(spark, tables_dir, "embeddings"), MIN_COSINE)
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.search(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: how many of the basic kinds, and where all of them are."""
    basic = ["assign", "access", "hex"]
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in basic]
    base = listed(F.filter("spans", lambda s: s.kind.isin(basic)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in each document."""
    docs = read(spark, tables_dir, "documents")
    return alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
