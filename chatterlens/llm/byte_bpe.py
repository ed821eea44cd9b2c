"""Byte-level BPE encoding by merge replay over whole blocks of text.

The distinct pre-tokens of a block form one sequence.  An inverted index leads from each
mergeable pair to the positions where it stands; merges are taken in rank order, and each
one touches only its positions and their neighbours.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm.pretokens import ChunkTable, read_ranks
from chatterlens.llm.worker import kept

#: Stands between two pre-tokens; no merge contains it.
GAP = (1 << 20) - 1


class MergeReplay:
    """Encodes many byte strings at once with the merges that ``ranks`` implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        self.merges = {
            ranks[token[:cut]] << 20 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.of_bytes = np.full((256, 256), -1, np.int64)
        for left in range(256):
            for right in range(256):
                pair = int(self.byte_ids[left]) << 20 | int(self.byte_ids[right])
                self.of_bytes[left, right] = self.merges.get(pair, -1)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum(lengths + 1) - 1
        ids = self.byte_ids[raw]
        ids[ends] = GAP
        pair_rank = self.of_bytes[raw[:-1], raw[1:]]
        pair_rank[ends[:-1]] = -1
        pair_rank[ends - 1] = -1
        at = np.flatnonzero(pair_rank >= 0)
        at = at[np.argsort(pair_rank[at], kind="stable")]
        ranks, first = np.unique(pair_rank[at], return_index=True)
        index = {r: p.tolist() for r, p in zip(ranks.tolist(), np.split(at, first[1:]), strict=False)}
        done = np.array(self._replay(ids.tolist(), index))
        kept = np.concatenate([[0], np.cumsum((done >= 0) & (done != GAP))]) * 4
        data = done[(done >= 0) & (done != GAP)].astype("<u4").tobytes()
        stops = kept[ends].tolist()
        return [data[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)]

    def _replay(self, ids: list[int], index: dict[int, list[int]]) -> list[int]:
        """``ids`` after all merges, -1 where a token went into the one before it."""
        merges = self.merges.get
        numbers = list(range(-1, len(ids) + 1))
        before, after = numbers[:-2], numbers[2:]  # the same number objects, held once
        pair = [-1] * len(ids)  # the merge that the token here and the next one allow
        for rank, places in index.items():
            for i in places:
                pair[i] = rank
        queue = list(index)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            places = index.pop(rank)
            places.sort()
            for n, i in enumerate(places, 1):
                if pair[i] != rank:
                    continue
                j = after[i]
                k, h = after[j], before[i]
                ids[i], ids[j], after[i], before[k] = rank, -1, k, i
                pair[i] = pair[j] = -1
                lowest = rank
                for left, key in ((i, rank << 20 | ids[k]), (h, ids[h] << 20 | rank)):
                    new = merges(key)
                    if new is not None:
                        pair[left] = new
                        if new in index:
                            index[new].append(left)
                        else:
                            index[new] = [left]
                            heapq.heappush(queue, new)
                        lowest = min(lowest, new)
                    elif left >= 0:
                        pair[left] = -1
                if lowest < rank:  # that merge comes before the rest of this one
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(queue, rank)
                    index[rank] += places[n:]
                    break
        return ids


class Codec:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.table = ChunkTable(MergeReplay(ranks).encode, b"".join)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, texts) -> Iterator[bytes]:
        return map(b"".join, self.table.values(texts))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def codec(rank_data: bytes) -> Codec:
    """The codec of a vocabulary, kept by the Python process."""
    return kept(("codec", rank_data), lambda: Codec(read_ranks(rank_data)))


def shared_ranks(spark: SparkSession, path: str):
    """The content of a rank file (under 2 MB for the public ones), sent once to each executor."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_text(text: Column, ranks) -> Column:
    """Token ids of whole texts (null: none) under the vocabulary that ``shared_ranks`` gave."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(ranks.value)
        for texts in batches:
            # Only some texts of a batch, and their ids, are held as Python objects at a time.
            for at in range(0, len(texts), 500):
                encoded = list(own.encode(texts.slice(at, 500).to_pylist()))
                ends = np.cumsum([0, *(len(x) // 4 for x in encoded)])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))

    return ids(text)


def decode_ids(ids: Column, ranks) -> Column:
    """The bytes that token ids stand for (null: none)."""

    @F.pandas_udf("binary")
    def data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(ranks.value)
        for rows in batches:
            yield pd.Series([b"" if x is None else own.decode(np.asarray(x)) for x in rows], dtype=object)

    return data(ids)


def round_trip(text: Column, ranks) -> Column:
    """Encodes and decodes whole texts: ``n_tokens``, and digests of the ids and of the decoded bytes.

    A null text counts as empty.  ``ids_sha256`` is over the ids as little-endian unsigned
    32-bit integers.  Ids and bytes stay in the task, one text at a time.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(ranks.value)
        for texts in batches:
            rows = [(len(x) // 4, hashlib.sha256(x).hexdigest(), hashlib.sha256(own.decode(np.frombuffer(x, "<u4"))).hexdigest()) for x in own.encode(texts)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
