"""Secret scans against plain regular expressions. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from paddock.llm import secret_scan
from paddock.llm.secret_scan import Rule


def plain_spans(text: str | None, rules: list[Rule]) -> list[tuple]:
    found = [
        (m.start(), number, rule.kind, m.end())
        for number, rule in enumerate(rules)
        for m in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(m[rule.group]) >= rule.least
    ]
    return [(start, kind, stop) for start, _, kind, stop in sorted(found)]


def test_spans_equal_plain_matches(spark, odd_docs, no_docs):
    rng = random.Random(3)
    bits = ["password", "PassWd", "token", "api_key", "APIKEY", "secret", '"', "'", " ", " ", ":", "=", "abc", "hunter22", "é", "𝔘", "\n",
            "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "-----BEGIN RSA PRIVATE KEY-----", "x", "\x0b", "K"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(300)]
    texts += ["", None, "secret=token:abcdefgh", "token = " * 4000, "0123456789abcdef" * 5000, "token=abcdef " * 3000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "token=abcdef"), (None, "token=abcdef"), (5, texts[5]), (5, "secret: abcdef")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id BIGINT, text STRING, spans STRING").repartition(5)
    found = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in secret_scan.find_secrets(docs).collect()), key=repr)
    assert found == sorted(((i, plain_spans(t, secret_scan.RULES)) for i, t in rows), key=repr)
    assert sum(len(s) for _, s in found) > 3000
    assert secret_scan.find_secrets(odd_docs).count() == odd_docs.count() and secret_scan.find_secrets(no_docs).count() == 0


def test_rules_of_one_sort_only(spark):
    docs = spark.createDataFrame([(1, "AKIA" + "A" * 16), (2, "ab" * 12)], "doc_id BIGINT, text STRING")
    for kind, holder in (("access", 1), ("hex", 2)):
        rules = [r for r in secret_scan.RULES if r.kind == kind]
        assert {r.doc_id: len(r.spans) for r in secret_scan.find_secrets(docs, rules).collect()} == {holder: 1, 3 - holder: 0}


def test_trigram_queries():
    query = lambda p: [sorted(s) for s in secret_scan.trigram_query(p)]
    assert query("token") == [["ken", "oke", "tok"]]
    assert query("(?i:Key|word)s?") == [["key"], ["ord", "wor"]]
    assert query("ab?cd") == [["abc", "bcd"], ["acd"]]
    assert query("[0-9]{24,}") == query("(abc)*") == query("ab|token") == []
    assert query("(abc)+d.e[xy]zz") == [["abc", "exz", "xzz"], ["abc", "eyz", "yzz"]]


def test_a_match_always_holds_a_whole_alternative():
    rng = random.Random(9)
    for pattern in ["(ab|c)+d?e{2}f", "a[bc]d(ef|gh)?i", "x(y(z|w)|v)*uts", "qu(ick|ack)+s"]:
        for _ in range(3000):
            text = "".join(rng.choices("abcdefghiquckstxyzwv", k=30))
            if re.search(pattern, text):
                assert any(all(g in text for g in grams) for grams in secret_scan.trigram_query(pattern)) or not secret_scan.trigram_query(pattern)
