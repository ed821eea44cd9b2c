"""Token counts under a unigram model, worked out along a trie of pre-tokens.

Distinct pre-tokens are inserted into a trie.  Each node holds the forward score of its
prefix, the best sum of piece scores that spells it, so pre-tokens with a common start
share that work; the node where a pre-token ends has its number of pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterlens.llm.pretokens import ChunkTable, read_ranks
from chatterlens.llm.worker import kept


def unigram_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities by Zipf's law: a vocabulary lists its merged pieces by frequency.

    Single bytes stand first in the list whatever their frequency; they score as its last
    piece, so that they only spell what no longer piece does.
    """
    merged = sorted((t for t in ranks if len(t) > 1), key=ranks.get)
    total = sum(1 / n for n in range(1, len(merged) + 2))
    scores = {t: -math.log(n * total) for n, t in enumerate(merged, 1)}
    last = -math.log((len(merged) + 1) * total)
    return scores | {bytes([b]): last for b in range(256)}


class PrefixTrie:
    """Forward scores of all prefixes of the words it is given."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        self.longest = max(map(len, scores))

    def counts(self, words: list[bytes]) -> list[int]:
        """Number of pieces in the best spelling of each word (at equal score: the fewest)."""
        scores, longest = self.scores.get, self.longest
        children: list[dict[int, int]] = [{}]
        forward, pieces = [0.0], [0]
        out = []
        for word in words:
            node, path = 0, [0]
            for end, byte in enumerate(word, 1):
                below = children[node].get(byte)
                if below is None:
                    best, fewest = -math.inf, 0
                    for start in range(max(0, end - longest), end):
                        score = scores(word[start:end])
                        if score is not None:
                            prefix = path[start]
                            score += forward[prefix]
                            if score > best or score == best and pieces[prefix] < fewest:
                                best, fewest = score, pieces[prefix] + 1
                    below = children[node][byte] = len(children)
                    children.append({})
                    forward.append(best)
                    pieces.append(fewest)
                node = below
                path.append(node)
            out.append(pieces[node])
        return out


def _counter(rank_data: bytes) -> ChunkTable:
    return kept(("counts", rank_data), lambda: ChunkTable(PrefixTrie(unigram_scores(read_ranks(rank_data))).counts, sum))


def token_count(text: Column, ranks) -> Column:
    """Number of unigram tokens of whole texts; 0 for null and empty ones.

    ``ranks`` is what ``byte_bpe.shared_ranks`` returns for the vocabulary's rank file.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = _counter(ranks.value)
        for texts in batches:
            yield pd.Series([sum(v) for v in table.values(texts)], dtype="int64")

    return count(text)
