"""Rank files of byte-level vocabularies, and the pre-tokens their texts split into."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import regex

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The characters that ``\s`` stands for in SPLIT (Unicode White_Space).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A run of other characters with the blank before it always splits in the same way,
#: whatever surrounds it, so its tokens can be kept and used again.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class ChunkTable:
    """A value for each distinct chunk of the texts seen, worked out once and kept.

    ``solve`` gives the values of a list of distinct pre-tokens (as bytes), ``join`` makes
    one value of those of a chunk.  The table has two generations of half of ``limit`` chunks
    each.  When the newer one is full, the older one goes, with all chunks that were not used
    since the last change; so frequent ones stay and the size does not depend on the amount
    of text.
    """

    def __init__(self, solve: Callable[[list[bytes]], Iterable[Any]], join: Callable, limit: int = 300_000):
        self.solve, self.join, self.limit = solve, join, limit
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, Any] = {}
        self.older: dict[str, Any] = {}

    def _learn(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self.known]
        if len(self.known) + len(new) > self.limit // 2:
            self.known, self.older, new = {}, self.known, list(chunks)
        self.known.update((c, self.older[c]) for c in new if c in self.older)
        new = [c for c in new if c not in self.known]
        parts = [self.split(c) for c in new]
        words = list({p for ps in parts for p in ps})
        value = dict(zip(words, self.solve([w.encode("utf-8", "replace") for w in words]), strict=True))
        self.known.update((c, value[ps[0]] if len(ps) == 1 else self.join([value[p] for p in ps])) for c, ps in zip(new, parts, strict=True))

    def values(self, texts: Iterable[str | None], block: int = 500_000) -> Iterator[Iterator[Any]]:
        """For each text (null: empty) the values of its chunks in order; works on ``block`` characters at a time."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append(CHUNK.findall(text or ""))
            size += len(text or "")
            if size >= block:
                yield from self._flush(held)
                held, size = [], 0
        yield from self._flush(held)

    def _flush(self, held: list[list[str]]) -> Iterator[Iterator[Any]]:
        self._learn(set().union(*held))
        get = self.known.__getitem__
        return (map(get, chunks) for chunks in held)
