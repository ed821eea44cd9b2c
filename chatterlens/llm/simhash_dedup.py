"""Near duplicates by SimHash and a self-join of a binary trie.

A fingerprint bit is 1 if it is set in over half of the hashes of a text's shingles.
Distinct fingerprints are the leaves of a binary trie; two nodes are walked down together,
their differing bits add up, and a pair is dropped once it has more than allowed.

Tasks share the trie as subtrees.  The bits are cut into ``distance + 2`` blocks, and two
fingerprints within the distance agree on at least two of them.  For each choice of two
blocks there is a trie that has these first, and its subtrees below them are joined each
with itself.  A fingerprint stands in a subtree once, however many documents have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chatterlens.llm.components import smallest_reachable
from chatterlens.session import checkpoint

BITS = 64


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, over their XXH64 with seed 42.

    A to Z count as lower case; words are runs without white space (U+0020, U+0009 to U+000D).
    Fewer words than ``shingle`` make one shingle; no word gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, max(1, len(words) - shingle + 1))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprints of whole texts as signed 64-bit integers."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).astype(np.int64))

    return of(text)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` members the smallest one that the links ``a``-``b`` lead to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return root


def trie_links(keys: np.ndarray, fixed: int, distance: int, most: int = 1 << 20) -> np.ndarray:
    """Self-join of the subtrees below the first ``fixed`` bits of sorted, distinct ``keys``.

    Returns for each key the index of the smallest key that it is linked to, directly or by
    others of its subtree; a link is a pair with at most ``distance`` differing bits.  Works on
    ``most`` node pairs at a time.
    """
    n = len(keys)
    top = keys >> np.uint64(BITS - fixed)
    starts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]])) if n else np.zeros(0, np.int64)
    ends = np.append(starts[1:], n)
    several = ends - starts > 1
    starts, ends = starts[several], ends[several]
    # A node is a range of keys; a pair of nodes: the two ranges, and the differing bits so far.
    work = [(fixed, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    root = np.arange(n)
    while work:
        depth, pairs = work.pop()
        if depth == BITS:
            root = _roots(n, np.concatenate([np.arange(n), pairs[0]]), np.concatenate([root, pairs[2]]))
            continue
        if pairs.shape[1] > most:
            half = pairs.shape[1] // 2
            work += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
        ones = np.concatenate([[0], np.cumsum((keys & bit) != 0)])
        a, a_end, b, b_end, differ = pairs
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ]),
            np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same],
        ], axis=1)
        a, a_end, b, b_end, differ = below
        alone = (a == b) & (a_end - a < 2)
        work.append((depth + 1, below[:, (a < a_end) & (b < b_end) & (differ <= distance) & ~alone]))
    return root


def _first_blocks(keys: np.ndarray, blocks: int, chosen: tuple[int, ...]) -> np.ndarray:
    """``keys`` with the bits of the chosen blocks moved to the front."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    order = [*chosen, *(i for i in range(blocks) if i not in chosen)]
    out = np.zeros_like(keys)
    for i in order:
        width = np.uint64(edges[i + 1] - edges[i])
        out = (out << width) | ((keys >> np.uint64(BITS - edges[i + 1])) & ((np.uint64(1) << width) - np.uint64(1)))
    return out


def links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of column ``fingerprint``.

    They join exactly the fingerprints that pairs within ``distance`` bits join, directly or
    over others, but don't repeat what follows from other links of the same subtree.
    """
    blocks = distance + 2
    choices = list(combinations(range(blocks), 2))
    edges = [BITS * i // blocks for i in range(blocks + 1)]

    def block(i: int) -> Column:
        return F.shiftrightunsigned("fingerprint", BITS - edges[i + 1]).bitwiseAND(F.lit((1 << edges[i + 1] - edges[i]) - 1))

    subtrees = F.array(*(F.struct(F.lit(n).alias("choice"), block(i).alias("one"), block(j).alias("two")) for n, (i, j) in enumerate(choices)))
    dealt = fingerprints.select("fingerprint").distinct().select("fingerprint", F.inline(subtrees)).repartition("choice", "one", "two")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [batch[["fingerprint", "choice"]].to_numpy() for batch in batches]
        if not rows:
            return
        rows = np.concatenate(rows)
        for n, (i, j) in enumerate(choices):
            own = rows[rows[:, 1] == n, 0].astype(np.uint64)
            keys = _first_blocks(own, blocks, (i, j))
            order = np.argsort(keys)
            fixed = edges[i + 1] - edges[i] + edges[j + 1] - edges[j]
            root = trie_links(keys[order], fixed, distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            own = own[order].astype(np.int64)
            yield pd.DataFrame({"a": own[linked], "b": own[root[linked]]})

    return dealt.mapInPandas(join, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents belong together if a chain of fingerprints that differ in ``distance`` bits or
    fewer joins them; ``component_id`` is the smallest key of those (null if all are null).
    """
    marked = checkpoint(documents.select(F.col(key).alias("id"), fingerprint(F.col(text), shingle).alias("fingerprint")))
    first = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    root = smallest_reachable(links(first, distance)).select(F.col("node").alias("fingerprint"), "root")
    groups = first.join(root, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    member = groups.join(smallest, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(member, "fingerprint").select(F.col("id").alias(key), digits.alias("fingerprint"), "component_id")


def one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents that remain when one of each group of near duplicates stays.

    It is one with the group's smallest key; among rows with the same key, that of the
    smallest content hash, and one of rows that are equal throughout.  A null key comes last.
    """
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(F.col(key), F.lit(2**63 - 1)).alias("id"), F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns]).alias("content"))
    marked = checkpoint(rows.select("id", "content", fingerprint(F.col(f"row.`{text}`"), shingle).alias("fingerprint")))
    first = marked.groupBy("fingerprint").agg(F.min(F.struct("id", "content")).alias("first"))
    root = smallest_reachable(links(first, distance)).select(F.col("node").alias("fingerprint"), "root")
    groups = first.join(root, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    stays = groups.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    return rows.join(stays, ["id", "content"], "left_semi").dropDuplicates(["id", "content"]).select("row.*")
