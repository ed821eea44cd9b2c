"""Chat conversations as token sequences with a loss mask.

Role and text of a turn are encoded by themselves and joined by reserved ids, which no text
can produce.  Control strings that stand in a text are escaped all the same, so that the
sequence also reads correctly once it is written out as text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.byte_bpe import Codec, codec

#: Marks of the template, in the order of their reserved ids after the vocabulary.
TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Strings that this template or others give a meaning.
CONTROLS = (*MARKS, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROLS))


def escape(text: str) -> str:
    r"""Puts a backslash after the first character of control strings, and of those that have some there."""
    return _PLAIN.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def assemble(segments: list[tuple[np.ndarray, bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of segments, each with whether it is learned.

    The mask is the running sum of +1 where a learned segment starts and -1 where it ends.
    """
    ends = np.cumsum([len(ids) for ids, _ in segments])
    change = np.zeros(ends[-1] + 1, np.int64)
    for (ids, learned), end in zip(segments, ends, strict=True):
        if learned:
            change[end - len(ids)] += 1
            change[end] -= 1
    return np.concatenate([ids for ids, _ in segments]), np.cumsum(change[:-1]) > 0


def turn_rows(roles: Iterable[str | None], texts: Iterable[str | None], own: Codec, learned: tuple[str, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Token ids and loss mask of each turn; null roles and texts count as empty."""
    marks = [np.array([len(own.tokens) + i], np.int32) for i in range(len(MARKS))]
    # One column after the other: the codec may forget the chunks of one while it learns those of the next.
    encoded = zip(roles, *(list(own.encode([escape(x or "") for x in column])) for column in (roles, texts)), strict=True)
    return [
        assemble([(marks[0], False), (np.frombuffer(r, "<i4"), False), (marks[1], False), (np.frombuffer(t, "<i4"), role in learned), (marks[2], False)])
        for role, r, t in encoded
    ]


def turn_tokens(role: Column, text: Column, ranks, learned: tuple[str, ...] = ("assistant",)) -> Column:
    """Struct ``ids, loss`` of a turn; null roles and texts count as empty."""

    @F.pandas_udf("ids array<int>, loss array<boolean>")
    def tokens(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        own = codec(ranks.value)
        for roles, texts in batches:
            yield pd.DataFrame(turn_rows(roles, texts, own, learned), columns=["ids", "loss"])

    return tokens(role, text)


def format_conversations(turns: DataFrame, ranks, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Token sequences of conversations (columns ``key``, ``order``, ``role``, ``text``), a row for each turn.

    The rows ``key, start, ids, loss`` of a conversation follow each other in the order of its
    turns (null last; ties by role and text); ``start`` is where the turn's first token stands
    in the conversation.  Turns are encoded wherever they lie, and a conversation of any
    length then passes one task turn by turn.
    """
    encoded = turns.select(F.col(key).alias("key"), F.col(order).alias("order"), "role", "text", turn_tokens(F.col("role"), F.col("text"), ranks).alias("t"))
    sorted_turns = encoded.repartition("key").sortWithinPartitions("key", F.col("order").asc_nulls_last(), "role", "text")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = object(), 0
        for batch in batches:
            starts = []
            for at, ids in zip(batch["key"].to_pylist(), batch["ids"], strict=True):
                last, total = at, total if at == last else 0
                starts.append(total)
                total += len(ids.values)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(starts, pa.int64()), batch["ids"], batch["loss"]], ["key", "start", "ids", "loss"])

    kind = dict(turns.dtypes)[key]
    rows = sorted_turns.select("key", "t.ids", "t.loss").mapInArrow(place, f"key {kind}, start long, ids array<int>, loss array<boolean>")
    return rows.withColumnRenamed("key", key)


def read_turn(ids: np.ndarray, loss: np.ndarray, own: Codec) -> tuple[str, str, str | None, int]:
    """Role, text and learned text (null: none) of a turn's tokens, and its length when written out."""
    first = len(own.tokens)
    marks = np.flatnonzero(ids >= first)
    if (ids[marks] - first).tolist() != [0, 1, 2]:
        raise ValueError("not the tokens of one turn")
    role, text = (own.decode(ids[a + 1 : b]).decode() for a, b in zip(marks[:-1], marks[1:], strict=True))
    learned = unescape(own.decode(ids[loss]).decode()) if loss.any() else None
    return unescape(role), unescape(text), learned, len(role) + len(text) + sum(map(len, MARKS))


def read_back(formatted: DataFrame, ranks) -> DataFrame:
    """What conversations say, read from the rows of ``format_conversations`` in their own order.

    For each: ``n_turns``; ``turns_sha256`` over role, line feed, text and line feed of each
    turn; ``loss_chars`` and ``loss_sha256`` of all text under the mask; ``formatted_chars``.
    """
    key, kind = formatted.dtypes[0]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value)
        names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        open_one: list = []

        def closed(rows: list, key_type: pa.DataType) -> pa.RecordBatch:
            values = [[k, n, said.hexdigest(), c, learned.hexdigest(), f] for k, n, said, c, learned, f in rows]
            return pa.RecordBatch.from_arrays([pa.array(c, t or key_type) for c, t in zip(zip(*values, strict=True), types, strict=True)], names)

        key_type = None
        for batch in batches:
            key_type, done = batch[0].type, []
            rows = zip(batch[0].to_pylist(), batch["ids"], batch["loss"], strict=True)
            for at, turns in groupby(rows, lambda row: row[0]):
                if not open_one or open_one[0] != at:
                    done += [open_one] if open_one else []
                    open_one = [at, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for _, ids, loss in turns:
                    role, text, learned, length = read_turn(ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False), own)
                    open_one[1] += 1
                    open_one[2].update(f"{role}\n{text}\n".encode())
                    open_one[3] += len(learned or "")
                    open_one[4].update((learned or "").encode())
                    open_one[5] += length
            if done:
                yield closed(done, key_type)
        if open_one:
            yield closed([open_one], key_type)

    columns = f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(digest, columns).withColumnRenamed("key", key)
