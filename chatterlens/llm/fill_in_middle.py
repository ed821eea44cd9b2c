"""Fill-in-the-middle: a text cut into prefix, middle and suffix, with the middle moved to the end.

A text is a run of units, by default its lines.  One match of a repeated group over the whole
text keeps the end of every repetition; these ends give the number of units and both cuts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What stands before each part in the output.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINES = r"[^\n]*\n|[^\n]+"


class Rearranged(NamedTuple):
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def rearrange(text: str | None, key: object, unit: str = LINES, seed: int = 7, share: int = 100, suffix_first: int = 50) -> Rearranged:
    """Cuts a text (null: empty) at two unit ends drawn from a hash of ``seed`` and ``key``.

    ``share`` percent of texts are rearranged, of those ``suffix_first`` percent with the
    suffix mark first and the prefix next to the middle (form ``spm``), others prefix first
    (``psm``).  Empty texts, and those that hold one of the marks, stay plain.  ``unit`` must
    match all parts of any text.
    """
    text = text or ""
    ends = regex.fullmatch(f"({unit})*", text).ends(1)
    n = len(ends)
    digest = sha256(f"{seed}:{key}".encode()).hexdigest()
    cut, other, drawn, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or drawn % 100 >= share:
        return Rearranged(n, "plain", None, None, text)
    start, end = (ends[i - 1] if i else 0 for i in sorted((cut % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        return Rearranged(n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}")
    return Rearranged(n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")


def restore(output: str, form: str) -> str:
    """The text that ``rearrange`` made ``output`` of."""
    if form == "plain":
        return output
    first, second = (SUFFIX, PREFIX) if form == "spm" else (PREFIX, SUFFIX)
    head, _, middle = output.removeprefix(first).partition(MIDDLE)
    one, _, two = head.partition(second)
    return two + middle + one if form == "spm" else one + middle + two


def fill_in_middle(text: Column, key: Column, **options) -> Column:
    """``rearrange`` for whole texts: a struct of n, form, prefix_chars, middle_chars and output.

    The same text and key always give the same output; a null key is a key of its own.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, keys in batches:
            rows = pd.DataFrame([rearrange(t, k, **options) for t, k in zip(texts, keys, strict=True)], columns=Rearranged._fields)
            yield rows.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return of(text, key.cast("string"))


def restored(output: Column, form: Column) -> Column:
    """``restore`` for whole outputs."""

    @F.pandas_udf("string")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for outputs, forms in batches:
            yield pd.Series([restore(o, f) for o, f in zip(outputs, forms, strict=True)], dtype=object)

    return of(output, form)
