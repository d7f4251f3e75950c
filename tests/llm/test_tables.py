"""Mixing, sharding, packing, URL rules, vectors and the pipeline on small tables with odd rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from paddock.llm import close_vectors, mixing, neighbours, packing, sharding, url_rules

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_mix_meets_its_targets(spark, sf_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = mixing.mix(docs, [5, 2, 1]).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) < 0.02 * target[s] for s in target) and {r.copies for r in rows} <= {0, 1, 2, 3}
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5), [5, 2, 1]).collect())
    odd = mixing.mix(odd_docs.withColumn("size", F.lit("clash")), [1]).collect()
    assert len(odd) == odd_docs.count() and {r.size for r in odd if r.doc_id in (0, 1, 2)} == {0}
    assert mixing.mix(no_docs, [1]).count() == 0


def test_targets_share_what_caps_cut_off(spark):
    cells = spark.createDataFrame([("a", 1, 10), ("b", 1, 100), (None, 1, 200)], "source STRING, size BIGINT, docs BIGINT")
    assert {r.source: round(r.target, 6) for r in mixing.source_targets(cells, [5, 2, 1]).collect()} == {"a": 30, "b": 186.666667, None: 93.333333}


def test_equal_sources_share_all_words_by_weight(spark):
    cells = spark.createDataFrame([(s, 1, 100) for s in "abcd"], "source STRING, size BIGINT, docs BIGINT")
    targets = {r.source: r.target for r in mixing.source_targets(cells, [5, 2, 1, 5]).collect()}
    assert targets == pytest.approx({"a": 2000 / 13, "b": 800 / 13, "c": 400 / 13, "d": 2000 / 13})


def test_a_new_shard_takes_rows_only_into_itself(odd_docs, no_docs):
    tree = sharding.even_tree(3)
    rows = sharding.place(odd_docs.withColumn("shard", F.lit("clash")), tree, sharding.with_shard(tree, 3)).collect()
    assert len(rows) == odd_docs.count() and all(r.grown_shard in (r.shard, 3) for r in rows)
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in range(3))
    assert sharding.place(no_docs, tree, tree).count() == 0


def test_weights_move_only_what_they_must(spark):
    tree = {"a": {"a1": {0: 1.0, 1: 1.0}}, "b": {"b1": {2: 1.0}, "b2": {3: 1.0}}}
    heavier = {"a": {"a1": {0: 1.0, 1: 1.0}}, "b": {"b1": {2: 1.0}, "b2": {3: 3.0}}}
    both = sharding.shard_of(sharding.shard_of(spark.range(20_000), "id", tree, "was"), "id", heavier, "now").groupBy("was", "now").count().collect()
    share = Counter()
    for r in both:
        share[r.now] += r["count"] / 20_000
        assert r.now in (2, 3) or r.now == r.was
    assert abs(share[3] - 0.5) < 0.02 and abs(share[0] - 1 / 6) < 0.02


def test_packing_holds_every_token_once(odd_docs, no_docs):
    coder = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rows = packing.pack(odd_docs.withColumn("length", F.lit("clash")), RANKS, capacity=64, with_ids=True).collect()
    texts = Counter(tuple([*coder.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in odd_docs.collect())
    parts: dict = {}
    for r in rows:
        parts.setdefault((r.doc_id, r.start), []).append(r)
        assert len(r.ids) == r.length <= 64 and (r.piece == 0 or r.length == 64)
    assert sum(len(t) * n for t, n in texts.items()) == sum(r.length for r in rows)
    long = sorted((r for r in rows if r.doc_id == 12), key=lambda r: r.piece)
    assert tuple(i for r in long for i in r.ids) in texts
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) and b[1] + b[2] <= 64 for a, b in zip(places, places[1:], strict=False))
    assert packing.pack(no_docs, RANKS).count() == 0


def test_crossover_keeps_every_piece_and_room():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 100, 500)
    best = packing.evolve(sizes, [], 100, 1)
    assert np.bincount(best, sizes).max() <= 100 and len(set(best.tolist())) <= math.ceil(sizes.sum() / 100) * 1.05


def test_longest_rule_wins(spark):
    rules = [url_rules.Rule(*r) for r in (("org", "/", "allow"), ("a.org", "/x", "block"), ("b.com", "", "block"), ("c.com", "/*/ad", "block"))]
    urls = ["http://a.org/x1", "HTTP://www.A.org/y?x", "http://a.org", "http://nota.org/x", "https://b.com", "http://b.com.au/", "http://c.com/1/2/ads", "c.com/q/ad", None, "", "http://://"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id BIGINT, url STRING, host STRING")
    got = [(r.rule, r.verdict) for r in url_rules.judge(pages, rules).orderBy("page_id").collect()]
    assert got == [("a.org/x", "block"), ("org/", "allow"), (None, "allow"), ("org/", "allow"), ("b.com", "block"), (None, "allow"), ("c.com/*/ad", "block"), *[(None, "allow")] * 4]
    assert url_rules.judge(pages.limit(0), rules).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.12 * (i % 5)).tolist(), i % 2) for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, rows[0][1], rows[0][1]]
    return spark.createDataFrame([*rows, *[(300 + i, v, 0) for i, v in enumerate(odd)], (400, rows[0][1], None)], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")


def _matrix(rows):
    usable = [r for r in rows if r.embedding and None not in r.embedding and all(map(math.isfinite, r.embedding)) and any(r.embedding)]
    return usable, np.array([r.embedding for r in usable])


@pytest.mark.parametrize("part", [8, 2048])
def test_vector_links_match_all_pairs(vectors, monkeypatch, part):
    monkeypatch.setattr(close_vectors, "PART", part)
    usable, x = _matrix(vectors.filter("label is not null").collect())
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r.label for r in usable])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    ids = np.array([r.vec_id for r in usable])
    component = ids.copy()
    for _ in ids:
        component = np.array([component[row].min() for row in linked])
    want = {i: (n - 1, c) for i, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), component.tolist(), strict=True)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in close_vectors.near_duplicates(vectors.withColumn("n_links", F.lit("clash")), 0.93).collect()}
    assert got == {r.vec_id: want.get(r.vec_id, (0, r.vec_id)) for r in vectors.collect()}
    assert close_vectors.near_duplicates(vectors.limit(0), 0.93).count() == 0


def test_neighbours_are_mostly_the_nearest(vectors):
    usable, x = _matrix(vectors.collect())
    ids = np.array([r.vec_id for r in usable])
    found = neighbours.search(vectors.withColumn("score", F.lit("clash")), F.col("vec_id") % 20 == 0).collect()
    hits = 0
    asked = [i for i in ids.tolist() if i % 20 == 0]
    for i in asked:
        away = np.linalg.norm(x - x[ids == i][0], axis=1)
        away[ids == i] = np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == i)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(math.isclose(m[2], away[ids == m[1]][0], abs_tol=1e-9) for m in mine)
        hits += len({m[1] for m in mine} & set(ids[np.lexsort((ids, away))[:10]].tolist()))
    assert len(found) == 10 * len(asked) and hits >= 0.9 * len(found)
    assert neighbours.search(vectors.limit(0), F.lit(True)).count() == 0


def test_graph_finds_neighbours_that_start_in_other_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 4)
    monkeypatch.setattr(neighbours, "NEIGHBOURS", 10)
    x = np.random.default_rng(7).normal(size=(1500, 6)).astype(np.float32)
    rows = [(i, bytearray(code), [0, 1, 2]) for i, code in enumerate(neighbours.encode(x))]
    edges = neighbours.build_graph(spark.createDataFrame(rows, "node BIGINT, code BINARY, landmarks ARRAY<BIGINT>")).collect()
    away = neighbours.apart(x, x)
    np.fill_diagonal(away, np.inf)
    nearest = {(i, j) for i, row in enumerate(np.argsort(away, axis=1)[:, :10].tolist()) for j in row}
    recall = len(nearest & {(e.node, e.other) for e in edges}) / len(nearest)
    assert recall >= 0.95


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        kept = []
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs.withColumn("_size", F.lit(1)) if number == 0 else docs, "").write.parquet(str(tmp_path / f"{name}{number}"))
            docs = spark.read.parquet(str(tmp_path / f"{name}{number}"))
            kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name == "odd":
            assert kept[0] == {*range(4, 14), None} and {5, 7, 8, 10} <= kept[1] and not {6, 11} & kept[1]
            assert kept[2] == kept[1] - {7 if 7 not in kept[2] else -1}


def test_repeated_keys_take_one_place_each(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(60)]
    repeated = [*rows, *[rows[0]] * 3, *[rows[7]] * 2, (8, rows[9][1])]
    found = neighbours.search(spark.createDataFrame(repeated, "vec_id BIGINT, embedding ARRAY<DOUBLE>"), F.col("vec_id") < 2).collect()
    for query in (0, 1):
        mine = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in mine] == list(range(1, 11)) and len({i for _, i in mine}) == 10


def test_packed_ids_are_those_of_the_vocabulary(spark):
    whole = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>x", "<|endoftext|", "no end", "tail <|endoftext|>", "  <|endoftext|>\n\n  y"]
    packed = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"), RANKS, with_ids=True)
    assert {r.doc_id: list(r.ids) for r in packed.collect()} == {i: [*whole.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_pipeline_stages_keep_the_tables_own_columns(spark, odd_docs):
    own = {"n_words": 777, "n_removed": 778, "kept": "own", "score": 0.5, "lang_pred": "own", "copies": 779, "size": 780, "target": "own"}
    docs = odd_docs.withColumns({c: F.lit(v) for c, v in own.items()})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert left.select(*own).distinct().collect() == [tuple(own.values())]


@pytest.mark.parametrize("stage", [corpus_pipeline.one_per_group, corpus_pipeline.mixed_sources])
def test_document_ids_are_not_sent_to_every_machine(spark, odd_docs, stage):
    kept = stage(spark, odd_docs, "")
    assert kept.collect()  # the plan is final once it has run
    ids = [line for line in kept._jdf.queryExecution().executedPlan().toString().splitlines() if "BroadcastExchange" in line and "digest" in line]
    assert not ids


def test_a_group_offers_each_member_its_nearest_new_pairs():
    x = np.random.default_rng(3).normal(size=(50, 8)).astype(np.float32)
    codes, away = neighbours.encode(x), neighbours.apart(x, x)
    np.fill_diagonal(away, np.inf)

    def offered(fresh):
        members = [{"node": i, "code": c, "worst": np.inf, "fresh": i in fresh} for i, c in enumerate(codes)]
        kinds = pa.struct([("node", pa.int64()), ("code", pa.binary()), ("worst", pa.float32()), ("fresh", pa.bool_())])
        return {(o["node"], o["other"]) for o in neighbours.offers(pa.array([members], pa.list_(kinds)))[0].as_py()}

    assert offered(set()) == set()
    assert offered({4}) == {p for i in range(50) if i != 4 for p in ((i, 4), (4, i))} - {(4, i) for i in np.argsort(away[4])[neighbours.NEIGHBOURS :]}
    assert all(len([o for o in offered(set(range(50))) if o[0] == i]) >= neighbours.NEIGHBOURS for i in (0, 49))
