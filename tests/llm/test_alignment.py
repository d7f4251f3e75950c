"""Token alignment against a plain one, whole and in ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paddock.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_alignment(docs: list[tuple]) -> list[tuple]:
    """Every pair of tokens compared by its byte ranges, with the libraries' own encoders."""
    bpe = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelling = {chr(c): c for c in letters} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in letters)}
    made = []
    for doc_id, text in docs:
        whole = (" " + (text or "")).encode()
        a = bpe.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        a_bytes = [bytes(spelling[c] for c in bpe.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            made.append((doc_id, [], [], [], []))
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        a_from, b_from = [0, *a_ends], [0, *b_ends]
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if a_from[i] < b_ends[j] and b_from[j] < a_ends[i]]
        ends = sorted(set(a_ends) & set(b_ends))
        inside = lambda ids, stops, low, high: ",".join(str(i) for i, e in zip(ids, stops, strict=True) if low < e <= high)
        groups = [f"{inside(a, a_ends, low, high)}|{inside(b, b_ends, low, high)}" for low, high in zip([0, *ends], ends, strict=False)]
        made.append((doc_id, a, b, groups, links))
    counts = Counter(link for *_, links in made for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (doc_id, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for doc_id, a, b, groups, links in made
    ]


def odd_text(rng: random.Random, parts: int) -> str:
    # Made-up text of words, figures, blanks, rare letters and strings that look like special tokens.
    bits = ["word", "Wörter ", " ", "  ", "\n", "\t", "don't ", "12345", "½", "中文字", "🙂", "<s>", "<|endoftext|>", "é", "_x_", "...", "internationalisation", "\x00"]
    return "".join(rng.choices(bits, k=parts))


@pytest.mark.parametrize("size", [7, 90, 65_536])
def test_alignment_equals_a_plain_one(spark, size):
    rng = random.Random(size)
    docs = [(i, odd_text(rng, rng.randrange(90))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, " "), (53, "a▁b"), (53, "a▁b"), (54, "x" * 300), (None, "no key"), (3, docs[3][1]), (3, "another")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id BIGINT, text STRING, n_a STRING").repartition(3)
    found = alignment.align_documents(table, RANKS, MODEL, size=size).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_alignment(docs), key=repr)


def test_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id BIGINT, text STRING"), RANKS, MODEL).count() == 0


def test_fragments_combine_in_any_order():
    rng = np.random.default_rng(2)
    seen = lambda f: [np.asarray(x).tolist() for both in (f.head, f.tail) for t in both for x in t] + [f.closed and [np.asarray(x).tolist() for x in f.closed]]
    for _ in range(200):
        sides = [np.flatnonzero(rng.random(60) < 0.3) + 1 for _ in range(2)]
        cuts = [np.sort(rng.integers(0, 61, 4)) for _ in range(2)]
        parts = []
        for i in range(5):
            tokens = [alignment.Tokens(e.astype(np.int32), e).between([-1, *c][i], [*c, 99][i]) for e, c in zip(sides, np.sort(cuts, axis=0), strict=True)]
            parts.append(alignment.fragment(*tokens))
        # Ranges of the two sides may overlap only with their neighbours.
        left = reduce(alignment.combine, parts)
        right = reduce(lambda a, b: alignment.combine(b, a), reversed(parts))
        assert seen(left) == seen(right) == seen(alignment.fragment(*[alignment.Tokens(e.astype(np.int32), e) for e in sides]))
