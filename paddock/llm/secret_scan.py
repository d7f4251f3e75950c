"""Find secrets such as passwords and access keys in texts, by rules looked up in a trigram index.

A text can only match a regular expression if it holds certain three-letter strings. These
are worked out from each rule as alternatives of trigrams that must all occur: ``tok``,
``oke`` and ``ken`` for ``token``. The index lists the documents of each such trigram; where the
lists of an alternative intersect lie the rule's candidates, and only on their texts does
its expression run. A rule without a trigram that must occur, such as any long number,
runs on every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import cut

GAP = "\0"
#: Alternatives that are told apart within one rule; beyond them its trigrams are loosened, not its matches.
MOST = 500
#: Trigrams of one alternative that are looked up, each a bit of a number.
LOOKED_UP = 60


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and how many characters its ``group`` has at least.

    Matches are the leftmost ones that do not overlap; those whose group is too short then go.
    The syntax must mean the same in Java and Python.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]


def _texts(parsed: Iterator) -> set[str]:
    """What a parsed expression can match, with a gap where anything may stand."""
    found = {""}
    for op, value in parsed:
        if op is ops.LITERAL:
            part = {chr(value).lower()}
        elif op is ops.IN and len(value) <= 4 and all(kind is ops.LITERAL for kind, _ in value):
            part = {chr(code).lower() for _, code in value}
        elif op is ops.BRANCH:
            part = set().union(*map(_texts, value[1]))
        elif op is ops.SUBPATTERN:
            part = _texts(value[3])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
            least, most, inner = value
            once = _texts(inner) if least or most == 1 else {GAP}
            part = once if most == 1 else {text + GAP for text in once}
            part |= set() if least else {""}
        else:
            part = {GAP}
        found = {a + b for a, b in product(found, part)} if len(found) * len(part) <= MOST else {GAP}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which occurs as a whole in every text that matches; none if there is no such condition."""
    sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2) if GAP not in t[i : i + 3]) for t in _texts(_parser.parse(pattern))}
    least = [s for s in sets if not any(other < s for other in sets)]
    return sorted(least, key=sorted) if frozenset() not in sets else []


def _matches(text: Column, rule: Rule) -> Column:
    """A rule's matches in a text, each with the characters before it since the last one."""
    pattern = F.lit(rule.pattern)
    long_enough = lambda m: F.char_length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least
    pairs = F.zip_with(
        F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, m: F.struct(F.char_length(gap).alias("gap"), F.char_length(m).alias("chars"), long_enough(m).alias("good")),
    )
    numbered = F.transform(F.filter(pairs, lambda p: p.chars.isNotNull()), lambda p, i: F.struct(
        F.lit(rule.kind).alias("kind"), i.alias("at"), p.gap.alias("gap"), p.chars.alias("chars"), p.good.alias("good")))
    return F.when(text.rlike(rule.pattern), numbered)


def _all(found: list[Column]) -> Column:
    return F.flatten(F.array_compact(F.array(*found)))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``spans``, an array of (start, kind, stop).

    Places count characters (code points), the stop excluded; spans go by start, then by the order of the rules. Spans of one kind
    never overlap. A null text is empty. Repeated rows keep a row each, as do rows without a key; an empty table gives an empty result. Other
    columns are not read.
    """
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    clauses = [(rule, sorted(grams)[:LOOKED_UP]) for rule, query in queries.items() for grams in query]
    grams = sorted({gram for _, needed in clauses for gram in needed})
    named = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    # Rows with the same key and text hold the same secrets, so together they name a document.
    named = named.withColumn("_doc", F.struct("_key", F.xxhash64("_text").alias("digest"))).withColumn("_lower", F.lower("_text"))

    everywhere = [_matches(F.col("_text"), rule) for rule, query in queries.items() if not query]
    no_match = F.array().cast("array<struct<kind:string,at:int,gap:int,chars:int,good:boolean>>")
    held = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(F.contains("_lower", F.lit(g)), F.lit(g)) for g in grams]))
    index = cut(named.select("_key", "_doc", held.alias("_grams"), _all([no_match, *everywhere]).alias("_found")))
    found = index.select("_doc", F.inline("_found"))

    if clauses:
        spark = docs.sparkSession
        postings = index.select("_doc", F.explode("_grams").alias("gram"))
        lookups = [(rule.kind, number, gram, 1 << bit) for number, (rule, needed) in enumerate(clauses) for bit, gram in enumerate(needed)]
        wanted = F.broadcast(spark.createDataFrame(lookups, "kind string, clause int, gram string, bit long"))
        whole = F.element_at(F.lit([(1 << len(needed)) - 1 for _, needed in clauses]).cast("array<long>"), F.col("clause") + 1)
        met = postings.join(wanted, "gram").groupBy("_doc", "clause", "kind").agg(F.bit_or("bit").alias("bits")).filter(F.col("bits") == whole)
        candidates = cut(met.groupBy("_doc").agg(F.collect_set("kind").alias("_kinds")))
        # Texts without the rarest trigram of any alternative are no candidates and need not be moved.
        common = {row.gram: row["count"] for row in postings.groupBy("gram").count().collect()}
        rarest = sorted({min(needed, key=lambda g: common.get(g, 0)) for _, needed in clauses})
        plausible = F.greatest(F.lit(False), *[F.contains("_lower", F.lit(g)) for g in rarest])
        texts = named.filter(plausible).select("_doc", "_text").join(candidates, "_doc")
        tried = [F.when(F.array_contains("_kinds", rule.kind), _matches(F.col("_text"), rule)) for rule, query in queries.items() if query]
        found = found.unionByName(texts.select("_doc", F.inline(_all([no_match, *tried]))))

    order = F.array_position(F.lit([rule.kind for rule in rules]), F.col("kind"))
    so_far = Window.partitionBy("_doc", "kind").orderBy("at")
    placed = found.distinct().withColumn("stop", F.sum(F.col("gap") + F.col("chars")).over(so_far)).filter("good")
    spans = placed.groupBy("_doc").agg(F.array_sort(F.collect_list(F.struct(
        (F.col("stop") - F.col("chars")).alias("start"), order.alias("order"), "kind", "stop"))).alias("spans"))
    named_spans = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.stop.alias("stop")))
    return index.select("_key", "_doc").join(spans, "_doc", "left").select(F.col("_key").alias(key), named_spans.alias("spans"))
