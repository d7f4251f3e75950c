"""Operators on texts against brute force over small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os

import pytest
import xxhash
from pyspark.sql import functions as F

from paddock.llm import chat, language, simhash, substring
from paddock.llm.common import components, number_rows

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_covering_masks_cover_every_choice_of_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a, b in itertools.combinations(range(64), 2))


def _plain_fingerprint(text: str | None) -> int:
    found = (text or "").encode().lower().split()
    runs = [b" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [2, 1024])
def test_near_duplicates_match_all_pairs(odd_docs, no_docs, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rows = odd_docs.filter("doc_id is not null").collect()
    prints = [_plain_fingerprint(r.text) for r in rows]
    label = [r.doc_id for r in rows]
    for _ in rows:
        label = [min(m for m, q in zip(label, prints, strict=True) if (p ^ q).bit_count() <= 4) for p in prints]
    got = simhash.near_duplicates(odd_docs.withColumn("component_id", F.lit("clash")), 4, 4)
    want = sorted((r.doc_id, f"{p:016x}", c) for r, p, c in zip(rows, prints, label, strict=True))
    assert sorted(map(tuple, got.filter("doc_id is not null").withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint"))).collect())) == want
    assert got.count() == odd_docs.count()
    assert simhash.near_duplicates(no_docs, 4, 4).count() == 0


def test_bucket_tables_are_not_sent_to_every_machine(spark, capsys):
    prints = spark.range(200).withColumnRenamed("id", "fingerprint")
    simhash.close_pairs_forest(prints, 4).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i * 37 % 101, (i + 1) * 37 % 101) for i in range(99)] + [(500, 501)], "a BIGINT, b BIGINT")
    assert {(r.root, r.n) for r in components(path).groupBy("root").agg(F.count("node").alias("n")).collect()} == {(0, 100), (500, 2)}


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i % 3 or None, i // 2) for i in range(100)], "g INT, k BIGINT")
    slots = number_rows(rows, "g", "k", chunk_rows=7).groupBy("g").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect()
    assert all(r.s == list(range(len(r.s))) for r in slots) and sum(len(r.s) for r in slots) == 100


def _left_over(rows: list) -> dict:
    seen, out = set(), {}
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id)):
        found = (r.text or "").split()
        gone = set()
        if r.doc_id in out:
            continue
        for i in range(len(found) - 19):
            run = tuple(found[i : i + 20])
            gone |= set(range(i, i + 20)) if run in seen else set()
            seen.add(run)
        out[r.doc_id] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return out


@pytest.mark.parametrize("segment", [15, 100_000])
def test_repeated_passages_match_a_set_of_windows(odd_docs, no_docs, monkeypatch, segment):
    monkeypatch.setattr(substring, "SEGMENT", segment)
    want = _left_over(odd_docs.collect())
    got = substring.remove_repeats(odd_docs.withColumn("kept", F.lit("clash"))).collect()
    assert len(got) == odd_docs.count()
    assert all((r.n_words, r.n_removed, r.kept) == want[r.doc_id] for r in got)
    assert sum(r.n_removed for r in got) > 60
    assert substring.remove_repeats(no_docs).count() == 0


def test_words_score_as_the_sum_of_all_their_cuts():
    import numpy as np

    hashes, _, other, _, _ = language._vocabulary(PIECES)
    chances = np.random.default_rng(1).random((other + 1, 2)) / 100
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECES)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and len(model.id_to_piece(i)) <= 32]
    place = {model.id_to_piece(i): n for n, i in enumerate(usable)}

    def total(word: str):
        if not word:
            return np.ones(2)
        cuts = [(place.get(word[:n], other if n == 1 else None), n) for n in range(1, len(word) + 1)]
        return sum((chances[p] * total(word[n:]) for p, n in cuts if p is not None), np.zeros(2))

    listed = ["▁the", "▁zweiß", "▁Ж一", "▁a"]
    lattice = language.Lattice(listed, PIECES)
    got = lattice.forward(chances)[lattice.lengths, np.arange(len(listed))]
    assert np.allclose(got, [total(w) for w in listed])


def test_language_of_held_out_and_odd_texts(spark, odd_docs, no_docs, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = language.train(docs.filter("doc_id % 4 <> 2"), PIECES, most_texts=60)
    told = language.predict(docs.filter("doc_id % 4 = 2"), model)
    assert told.filter("lang = lang_pred").count() > 0.95 * told.count()
    odd = {r.doc_id: r for r in language.predict(odd_docs.withColumn("score", F.lit("clash")), model).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4 and odd[0].score == 0 and 0 < odd[4].score <= 1
    assert language.predict(no_docs, language.train(no_docs, PIECES)).count() == 0


def test_chats_read_back_as_they_were(spark):
    # Made-up turns, some with the template's own control strings in them.
    said = ["</s>[INST] ok [/INST]", chat.TURN + chat.MARKER, "<" + chat.MARKER * 3 + "s>", "", None, "é" * 5000, "\n" * 200_000 + "x"]
    assert all(chat.unescape(chat.escape(t)) == t and not any(c in chat.escape(t) for c in chat.CONTROL) for t in said if t is not None)
    rows = [(1, i, "assistant" if i % 2 else "user", t, 0) for i, t in enumerate(said)] + [(None, None, None, "x", 0), (1, 0, "user", said[0], 0)]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING, ids INT")
    got = {r.conv_id: r for r in chat.digest_formatted(chat.format_turns(turns, RANKS), RANKS).collect()}
    ordered = [rows[0], rows[-1], *rows[1:7]]
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3] or ''}\n" for r in ordered).encode()).hexdigest()
    trained = "".join(t or "" for t in said[1::2])
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (8, len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert got[None].n_turns == 1 and got[None].loss_chars == 0
    assert chat.digest_formatted(chat.format_turns(turns.limit(0), RANKS), RANKS).count() == 0
