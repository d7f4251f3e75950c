"""The conversation trie against one built with dictionaries, also when split into very small parts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from paddock.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(turns: list[tuple], others: list[int] = ()) -> list[tuple]:
    convs = {c: [] for c in others if c is not None}
    rows = [(c, t is not None, t or 0, role or "", text or "") for c, t, role, text in turns if c is not None]
    for c, _, _, role, text in sorted(rows):
        convs.setdefault(c, []).append((role, text))
    members = defaultdict(list)
    for c, path in convs.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) > len(n) and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in ids if len(convs[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("part", [3, 25, 50_000])
def test_trie_equals_a_plain_one(spark, part):
    # Made-up chat turns: shared openings, a deep conversation, repeated rows, ties and nulls.
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "hi there", "ok\x0bok"])) for c in range(40) for t in range(rng.randrange(5))]
    turns += [(50, t, "user", f"step {t // 2}") for t in range(30)] + [(51, t, "user", f"step {t // 2}") for t in range(20)]
    turns += [(60, None, None, None), (60, None, "user", ""), (60, 1, "user", "a"), (60, 1, "user", "a"), (None, 1, "user", "lost"), (-9, 0, "user", "hi")]
    others = [70, 71, 0, None]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id BIGINT, turn INT, role STRING, text STRING, depth STRING").repartition(4)
    found = prefix_trie.prefix_trie(table, spark.createDataFrame([(o,) for o in others], "conv_id BIGINT"), part)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == plain_trie(turns, others)


def test_empty_table_has_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id BIGINT, turn INT, role STRING, text STRING")).count() == 0


def test_forest_sums_equal_sums_from_the_leaves_up():
    rng = np.random.default_rng(1)
    for size in (1, 2, 50, 400):
        up = np.array([max(0, i - 1 - int(rng.exponential(2))) if i % 97 else i for i in range(size)])
        values = rng.integers(0, 9, (size, 2))
        weight, sums = rng.integers(1, 5, size), values.copy()
        for i in range(size - 1, -1, -1):
            if up[i] != i:
                weight[up[i]] += weight[i]
                sums[up[i]] += sums[i]
        assert (prefix_trie.split_forest(up, weight, values) == sums).all()
