"""Format conversations as token ids with a loss mask.

The output is assembled from tokens, not from one long string: roles and texts are
encoded on their own and reserved ids mark where a turn begins, where its text
begins and where it ends. No text can produce a reserved id. So that the output is
safe as a string too, control strings that occur in a text are broken up by a
marker, which reading back takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tokens import encode, encoding

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that chat templates use to steer a model.
CONTROL = [TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
MARKER = "\u2060"  # word joiner: takes no room
_CONTROL = re.compile("|".join(re.escape(c) for c in CONTROL))


def escape(text: str) -> str:
    """Double every marker, then put one after the first character of each control string."""
    return _CONTROL.sub(lambda m: m[0][0] + MARKER + m[0][1:], text.replace(MARKER, MARKER * 2))


def unescape(text: str) -> str:
    """Undo :func:`escape`: of each pair of markers one stays, a single one goes."""
    return re.sub(f"{MARKER}({MARKER}?)", r"\1", text)


def format_turns(conversations: DataFrame, ranks_file: str) -> DataFrame:
    """One row per turn: ``conv_id``, ``start``, ``ids`` and ``loss``.

    ``ids`` are the turn's tokens, ``loss`` has a 1 for those to train on (the texts of
    ``assistant`` turns) and ``start`` is the number of the conversation's tokens before
    them; in this order the rows make up the conversation, however long it is. Rows
    go by turn, null first, ties by role and text; repeated rows are turns of their own. A null text is empty, a null
    role an empty role. Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read. An empty table gives an empty result.
    """

    @F.arrow_udf("ids array<int>, loss array<tinyint>")
    def assemble(roles: pa.Array, texts: pa.Array) -> pa.Array:
        bpe = encoding(ranks_file)
        turn, text_at, end = range(bpe.n_vocab + 1, bpe.n_vocab + 4)
        ids, loss = [], []
        for role, text in zip(roles.to_pylist(), texts.to_pylist(), strict=True):
            head = [turn, *encode(bpe, escape(role)), text_at]
            body = encode(bpe, escape(text))
            steps = np.zeros(len(head) + len(body) + 2, np.int8)
            if role == "assistant":
                steps[len(head)] += 1
                steps[len(head) + len(body)] -= 1
            ids.append(np.array([*head, *body, end], np.int32))
            loss.append(np.cumsum(steps[:-1], dtype=np.int8))
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.int8()))], ["ids", "loss"])

    filled = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # Not deterministic to Spark, so that the count of a turn's tokens doesn't encode it again.
    made = filled.withColumn("_made", assemble.asNondeterministic()("role", "text")).withColumn("_n", F.size("_made.ids"))
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("bigint")
    return made.select("conv_id", start.alias("start"), "_made.ids", "_made.loss")


def digest_formatted(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """Read formatted turns back: one row per conversation with what it holds.

    ``n_turns``; ``turns_sha256`` over role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` of all text under the loss mask; ``formatted_chars``, the
    length of the output as a string. Turns stream by in order, so a conversation's
    length does not matter.
    """

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks_file)
        text_of = lambda ids: bpe.decode_bytes(ids).decode()
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        now, state, done = None, None, []

        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)], names)

        def close() -> None:
            turns, whole, chars, loss, length = state
            done.append((now, turns, whole.hexdigest(), chars, loss.hexdigest(), length))

        for batch in batches:
            for conv, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "ids", "loss")), strict=True):
                conv, ids, mask = conv.as_py(), ids.values.to_numpy(), mask.values.to_numpy().astype(bool)
                if state is None or conv != now:
                    if state is not None:
                        close()
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                marks = np.flatnonzero(ids > bpe.n_vocab)
                role, text = (text_of(ids[a + 1 : b].tolist()) for a, b in zip(marks, marks[1:], strict=False))
                state[0] += 1
                state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                trained = unescape(text_of(ids[mask].tolist()))
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(TURN) + len(role) + len(TEXT) + len(text) + len(END)
            if done:
                yield rows(done)
                done = []
        if state is not None:
            close()
            yield rows(done)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    in_order = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return in_order.mapInArrow(read_back, schema)
