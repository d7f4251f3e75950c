"""Tell the language of a text with unigram models over a fixed public vocabulary.

Each language has a probability for every piece of the vocabulary. A word can be cut
into pieces in many ways; its probability is the sum over all of them, which a forward
algorithm adds up from left to right. Segmentations never cross words, so a text's
log-probability is the sum over its words. The piece probabilities are learned by
expectation-maximisation over the same sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import cut

LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNDETERMINED = "und"
#: Longer runs of letters are cut into parts of so many characters.
LONGEST = 32
#: Words handled at once, and words whose score a process remembers.
BUNCH, REMEMBERED = 8192, 300_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """The text's runs of letters in lower case, each led by the vocabulary's word-start mark."""
    found = []
    for run in LETTERS.findall(text.lower()):
        found.append("▁" + run[:LONGEST])
        found.extend(run[i : i + LONGEST] for i in range(LONGEST, len(run), LONGEST))
    return found


@lru_cache(maxsize=1)
def _vocabulary(model_file: str) -> tuple[np.ndarray, np.ndarray, int, int, np.ndarray]:
    """Sorted hashes of the pieces, their places, the number of pieces, the longest piece's length, and whether a piece's hash begins with given 20 bits."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    text = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [p for p in map(model.id_to_piece, text) if len(p) <= LONGEST]
    hashes = np.array([reduce(lambda h, c: (h * int(_BASE) + ord(c)) % 2**64, piece, 0) for piece in pieces], np.uint64)
    order = np.argsort(hashes)
    begun = np.zeros(1 << 20, bool)
    begun[hashes >> np.uint64(44)] = True
    return hashes[order], order, len(pieces), max(map(len, pieces)), begun


class Lattice:
    """All ways to cut some words into pieces.

    ``steps[length - 1][at]`` has the words with a piece of that length at that place, and the pieces. A
    character that is no piece counts as the piece "other".
    """

    def __init__(self, words: list[str], model_file: str):
        hashes, places, other, longest, begun = _vocabulary(model_file)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(self.lengths.max(initial=1))
        codes = np.zeros((width, len(words)), np.uint64)
        filled = np.arange(width)[:, None] < self.lengths
        codes.T[filled.T] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.steps: list[list[tuple[np.ndarray, np.ndarray]]] = []
        run = np.zeros_like(codes)
        for length in range(1, min(longest, width) + 1):
            run = run[: width - length + 1] * _BASE + codes[length - 1 :]
            # Most runs are no piece, which their first bits mostly tell without a search.
            at, word = np.nonzero(filled[length - 1 :] & (begun[run >> np.uint64(44)] if length > 1 else True))
            wanted = run[at, word]
            near = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            hit = hashes[near] == wanted
            piece = np.where(hit, places[near], other)
            if length > 1:
                at, word, piece = at[hit], word[hit], piece[hit]
            cuts = np.searchsorted(at, np.arange(1, width - length + 1))
            self.steps.append(list(zip(np.split(word, cuts), np.split(piece, cuts), strict=True)))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """``[place, word, language]``: probability of the word up to each place. ``chances``: ``[piece, language]``."""
        sums = np.zeros((int(self.lengths.max(initial=1)) + 1, len(self.lengths), chances.shape[1]))
        sums[0] = 1
        for end in range(1, len(sums)):
            for length in range(1, min(end, len(self.steps)) + 1):
                word, piece = self.steps[length - 1][end - length]
                sums[end, word] += sums[end - length, word] * chances[piece]
        return sums

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each language uses each piece in words that it has ``counts[word, language]`` times."""
        ahead = self.forward(chances)
        back = np.zeros_like(ahead)
        each = np.arange(len(self.lengths))
        back[self.lengths, each] = counts / ahead[self.lengths, each]
        used = np.zeros_like(chances)
        for start in range(len(ahead) - 2, -1, -1):
            for length in range(1, min(len(ahead) - 1 - start, len(self.steps)) + 1):
                word, piece = self.steps[length - 1][start]
                part = chances[piece] * back[start + length, word]
                back[start, word] += part
                np.add.at(used, piece, part * ahead[start, word])
        return used


@dataclass(frozen=True)
class LanguageModel:
    """``chances[piece, language]`` and each language's share of the training texts."""

    model_file: str
    languages: list[str]
    shares: np.ndarray
    chances: np.ndarray


def train(
    labelled: DataFrame, model_file: str, most_texts: int = 1000, rounds: int = 3, text: str = "text", lang: str = "lang", key: str = "doc_id"
) -> LanguageModel:
    """Learn the piece probabilities of every language in ``labelled``.

    Rows without text or language are left out; if none is left, the only language is ``und``. Of each language about ``most_texts`` texts are read, those
    with the least hash of ``key``; the rest only count for the languages' shares. What
    reaches the Spark driver has the vocabulary's size for each language.
    """
    usable = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key).alias("order"))
    totals = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel(model_file, [UNDETERMINED], np.ones(1), np.ones((_vocabulary(model_file)[2] + 1, 1)))
    languages = sorted(totals)
    fraction = F.create_map(*[x for name in languages for x in (F.lit(name), F.lit(min(1.0, most_texts / totals[name])))])
    chosen = usable.filter(F.pmod("order", F.lit(1_000_000)) < F.ceil(fraction[F.col("lang")] * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter((name, w) for name, body in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True) for w in words_of(body))
            if seen:
                names, words = zip(*seen, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())], ["lang", "word", "n"])

    words = chosen.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    words = cut(words.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    pieces = _vocabulary(model_file)[2] + 1
    chances = np.full((pieces, len(languages)), 1 / pieces)
    for _ in range(rounds):
        known = chances

        def expect(batches: Iterator[pa.RecordBatch], known: np.ndarray = known) -> Iterator[pa.RecordBatch]:
            used = np.zeros_like(known)
            for batch in batches:
                for at in range(0, len(batch), BUNCH):
                    part = batch.slice(at, BUNCH)
                    counts = np.zeros((len(part), len(languages)))
                    counts[np.arange(len(part)), [languages.index(x) for x in part["lang"].to_pylist()]] = part["n"]
                    used += Lattice(part["word"].to_pylist(), model_file).expected(known, counts)
            piece, language = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(used[piece, language])], ["piece", "language", "n"])

        sums = words.mapInArrow(expect, "piece long, language long, n double").groupBy("piece", "language").agg(F.sum("n"))
        used = np.zeros_like(chances)
        for piece, language, n in sums.collect():
            used[piece, language] = n
        chances = (used + 0.1) / (used + 0.1).sum(axis=0)
    return LanguageModel(model_file, languages, np.array([totals[x] for x in languages]) / sum(totals.values()), chances)


class Scorer:
    """Log-probabilities of words in each language, remembered for words seen before."""

    def __init__(self, model: LanguageModel):
        self.model, self.place = model, {}
        self.scores = np.zeros((0, len(model.languages)))

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of words and its log-probability in each language."""
        if len(self.place) > REMEMBERED:
            self.place, self.scores = {}, self.scores[:0]
        found = [words_of(t or "") for t in texts]
        new = sorted({w for words in found for w in words if w not in self.place}, key=len)
        fresh = [self.scores]
        for at in range(0, len(new), BUNCH):
            lattice = Lattice(new[at : at + BUNCH], self.model.model_file)
            fresh.append(np.log(lattice.forward(self.model.chances)[lattice.lengths, np.arange(len(lattice.lengths))]))
        self.scores = np.concatenate(fresh)
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
        sums = [self.scores[list(map(self.place.__getitem__, words))].sum(axis=0) if words else np.zeros(len(self.model.languages)) for words in found]
        return np.array([len(words) for words in found]), np.array(sums).reshape(len(texts), -1)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, replacing columns of these names.

    ``lang_pred`` is the most probable of the learned languages given the whole text and ``score`` its
    probability (0 to 1); of equally probable ones the first in text order wins. A null text or one without a letter is ``und`` with score 0; no other has score 0. Every row stays; an empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[Scorer] = []

    @F.arrow_udf("lang_pred string, score double")
    def guess(texts: pa.Array) -> pa.Array:
        if not scorers:
            scorers.append(Scorer(shared.value))
        names, scores = [], []
        for at in range(0, len(texts), 500):
            words, logs = scorers[0].texts(texts.slice(at, 500).to_pylist())
            logs = logs + np.log(shared.value.shares)
            best = logs.argmax(axis=1)
            sure = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            names += [shared.value.languages[b] if n else UNDETERMINED for b, n in zip(best, words, strict=True)]
            scores.append(np.where(words > 0, sure, 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang_pred", "score"])

    # Not deterministic to Spark, so that a filter on the result doesn't score every text twice.
    guessed = docs.withColumn("_guess", guess.asNondeterministic()(F.col(text)))
    return guessed.withColumns({"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}).drop("_guess")
