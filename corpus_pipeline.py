"""Turn raw documents into packed token sequences for training.

Each stage is a function of (spark, docs, tables_dir) that works on all documents its predecessor kept; its result is
written as Parquet and read again. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm import language, mixing, packing, simhash, substring
from paddock.llm.queries import END_ID, MAX_BITS, MIX_WEIGHTS, SEQUENCE_TOKENS, SHINGLE_WORDS, read, tokenizer_file
from paddock.sources.sinks import run_folder


def _identity() -> Column:
    """What makes two rows the same document: id and text. Comparing it puts smaller ids first."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("digest"))


def _set_apart(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """Rename columns that a stage does not use, so that none clashes with what an operator adds; and how to select all as they were."""
    names = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c not in used}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def _one_of_each(docs: DataFrame) -> DataFrame:
    """Rows that repeat an ``_id`` go."""
    return docs.withColumn("_row", F.row_number().over(Window.partitionBy("_id").orderBy("_id"))).filter("_row = 1").drop("_row")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told: those with a letter. A missing ``lang`` is filled in."""
    model = language.train(docs, tokenizer_file("piece_bpe_32k.model"))
    apart, columns = _set_apart(docs, "text", "lang")
    told = language.predict(apart, model).filter("score > 0")
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*columns)


def one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id.

    Ids are joined by sorting: there are nearly as many as documents, and Spark would send them all through its driver.
    """
    named = docs.withColumn("_id", _identity())
    first = simhash.near_duplicates(named, SHINGLE_WORDS, MAX_BITS, key="_id").select(F.col("component_id").alias("_first")).distinct()
    return _one_of_each(named.join(first.hint("merge"), F.col("_id").eqNullSafe(F.col("_first")), "left_semi")).select(*docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occurred before. Documents without any stay as they are, those with nothing else go."""
    apart, columns = _set_apart(docs, "doc_id", "text", "n_chars")
    cut = substring.remove_repeats(apart).filter("n_removed < n_words or n_words = 0")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    named = docs.withColumn("_id", _identity())
    copies = mixing.mix(named, MIX_WEIGHTS, key="_id").groupBy(F.col("_id").alias("_same")).agg(F.sum("copies").cast("int").alias("_copies"))
    taken = _one_of_each(named).join(copies.filter("_copies > 0").hint("merge"), F.col("_id").eqNullSafe(F.col("_same")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's tokens and their place in a sequence."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS, END_ID, with_ids=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_per_group),
    ("repeated passages", new_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``tables_dir``."""
    docs, folder = read(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
