"""What a Python worker keeps from one batch of rows to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_held: dict[Hashable, object] = {}


def kept(key: Hashable, build: Callable[[], T]) -> T:
    """The object built for ``key``, built anew only if another one came between.

    Workers live on from stage to stage; holding one object at a time keeps the tables of a
    finished stage from adding to those of the next.
    """
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]
