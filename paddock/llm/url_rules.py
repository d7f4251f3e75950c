"""Allow and block URLs by pattern rules, indexed by their rarest literal token.

Running every rule on every URL would cost rules times URLs. Instead each rule is
filed under one token that any matching URL must contain: of its literal tokens, the
one that the fewest of the URLs at hand have. A URL's own tokens then fetch the few
rules worth trying, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[0-9A-Za-z]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, with paths that start with ``path``; ``*`` in a path stands for any text."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def pattern(self) -> re.Pattern[str]:
        path = ".*".join(map(re.escape, self.path.split("*")))
        return re.compile(rf"(?:[^/]*\.)?{re.escape(self.host)}{path or '(?=/|$)'}", re.DOTALL)

    def tokens(self) -> set[str]:
        """Tokens that every matching URL has whole: none beside a ``*`` or cut off by the rule's end."""
        ends = "" if self.path else "/"
        text = self.name + ends
        return {
            m[0] for m in TOKEN.finditer(text) if m.end() < len(text) and text[m.end()] != "*" and text[m.start() - 1 : m.start()] != "*"
        }


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(urls: DataFrame, wanted: set[str]) -> dict[str, int]:
    """How many URLs (columns ``host`` and ``path``) have each wanted token; as many numbers as tokens at most."""
    tokens = F.array_distinct(F.regexp_extract_all(F.concat_ws("/", "host", "path"), F.lit(f"({TOKEN.pattern})"), 1))
    found = urls.select(F.explode(F.array_intersect(tokens, F.array(*map(F.lit, sorted(wanted))))).alias("token"))
    return {r.token: r["count"] for r in found.groupBy("token").count().collect()}


def index_rules(rules: list[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token; those without a whole token are under the empty string, for every URL."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    The longest fitting rule decides (of equally long ones the first in text order, block after
    allow); without one, ``rule`` is null and the verdict is ``default``. A null URL or one without
    ``://`` has an empty host and path and fits no rule. Columns of these names are
    replaced. ``rules`` is sent to every task: it must fit in memory there, as up to a
    million rules do. An empty table gives an empty result.
    """
    parsed = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    wanted = set().union(*(rule.tokens() for rule in rules))
    counts = token_counts(parsed.select("host", "path"), wanted) if wanted else Counter()
    index = pages.sparkSession.sparkContext.broadcast(index_rules(rules, counts))
    patterns: dict[Rule, re.Pattern[str]] = {}

    def longest(host: str, path: str) -> Rule | None:
        if not host:
            return None
        address, found = host + path, []
        for token in ["", *set(TOKEN.findall(address))]:
            for rule in index.value.get(token, ()):
                if rule not in patterns:
                    patterns[rule] = rule.pattern()
                if patterns[rule].match(address):
                    found.append(rule)
        return min(found, key=lambda r: (-len(r.name), r.name, r.verdict), default=None)

    @F.arrow_udf("rule string, verdict string")
    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best = [longest(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        names = pa.array([r and r.name for r in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array([r.verdict if r else default for r in best], pa.string())], ["rule", "verdict"])

    judged = parsed.withColumn("_best", decide("host", "path"))
    return judged.withColumns({"rule": F.col("_best.rule"), "verdict": F.col("_best.verdict")}).drop("_best")
