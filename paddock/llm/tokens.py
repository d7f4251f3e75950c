"""Byte-level BPE token ids from a public vocabulary file."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import tiktoken

#: How the vocabulary's byte-pair merges split text beforehand.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_BLANK = re.compile(r"\s{100000,}")


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoder of a rank file (a base64 token and its id per line), loaded once per process.

    It knows no special tokens: their strings in a text are ordinary text.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``, which may hold blank stretches of any length.

    The split pattern steps back over a stretch character by character, which runs out of
    stack at about a million. Very long ones are therefore split off here, as the
    pattern would: all but the last character, which goes with what follows.
    """
    ids, at = [], 0
    for blank in _LONG_BLANK.finditer(text):
        stop = blank.end() - (blank.end() < len(text))
        ids += bpe.encode_ordinary(text[at : blank.start()]) + bpe._encode_single_piece(text[blank.start() : stop])
        at = stop
    return ids + bpe.encode_ordinary(text[at:])


#: A text may hold this string to end one document and begin the next.
END_OF_TEXT = "<|endoftext|>"


def encode_documents(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """Like :func:`encode`, but ``END_OF_TEXT`` is the one token after the vocabulary's last."""
    first, *others = text.split(END_OF_TEXT)
    ids = encode(bpe, first)
    for part in others:
        ids += [bpe.n_vocab, *encode(bpe, part)]
    return ids
