"""Quality rules: counts of symbols and repeats, and a likelihood ratio against trusted text.

Words and pairs of neighbouring words are hashed into buckets.  Two multinomials over the
buckets, one of trusted documents and one of the whole collection, give each document a
log-likelihood ratio; divided by its number of n-grams it is compared with a threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space is the blank and U+0009 to U+000D, which are also what bytes.split() splits at.
SYMBOL = re.compile(rb"[#*$%&|<>]")
BUCKETS = 1 << 14
#: The trusted multinomial starts from that of all texts, which weighs so many n-grams.  It
#: keeps n-grams that few trusted texts had a chance to show from counting against others.
PRIOR = 200_000


def buckets(words: list[bytes]) -> np.ndarray:
    """Buckets of the words, then of the pairs of neighbours; letter case does not matter."""
    one = np.fromiter(map(crc32, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (one[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
    return np.concatenate([one * np.uint64(0x9E3779B97F4A7C15), two]) >> np.uint64(64 - 14)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Number of words that stand in a window of ``window`` words which the text has more than once."""
    if len(words) < window + 1:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    if len(number) == len(words):
        return 0
    size = len(words) - window + 1
    key = ids[:size]
    for k in range(1, window):
        # Renumbered at each step, so that the products stay small however many words there are.
        key = np.unique(key * len(number) + ids[k : size + k], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(key)[key] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[again + k] = True
    return int(covered.sum())


def base_counts(text: str, data: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a text, given also as bytes and words."""
    blank = sum(map(text.count, "\t\n\x0b\x0c\r "))
    lines = [x for x in data.split(b"\n") if x and not x.isspace()] if b"\n" in data else []
    return len(words), len(text) - blank, len(SYMBOL.findall(data)), len(lines) - len(set(lines)), repeated_words(words)


def ngram_log_ratio(texts: DataFrame, trusted: Column, language: Column | None = None) -> np.ndarray:
    """Log of the buckets' share in trusted texts over that in all texts; counts every row of ``texts``.

    ``trusted`` marks trusted rows.  Without any, all ratios are 0.  Trusted texts of each
    ``language`` weigh as much as the language does in all texts, so that one with few
    trusted texts isn't taken for a sign of bad ones.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pd.DataFrame]:
            for name, (raw, target) in totals.items():
                at = np.flatnonzero(raw)
                yield pd.DataFrame({"language": name, "bucket": at, "raw": raw[at], "target": target[at]})
            totals.clear()

        for batch in batches:
            for text, good, name in zip(batch["text"], batch["trusted"], batch["language"], strict=True):
                found = np.bincount(buckets((text or "").lower().encode("utf-8", "replace").split()).astype(np.int64), minlength=BUCKETS)
                if name not in totals:
                    if len(totals) == 100:  # 25 MB
                        yield from counted()
                    totals[name] = np.zeros((2, BUCKETS), np.int64)
                totals[name][0] += found
                if good:
                    totals[name][1] += found
        yield from counted()

    language = F.lit("") if language is None else F.coalesce(language, F.lit(""))
    rows = texts.select("text", F.coalesce(trusted, F.lit(False)).alias("trusted"), language.alias("language"))
    counts = rows.mapInPandas(count, "language string, bucket long, raw long, target long")
    sums = counts.groupBy("language", "bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).persist()
    try:
        total = sums.agg(F.sum("raw")).first()[0] or 1
        same = Window.partitionBy("language")
        share = F.sum("raw").over(same) / total
        # The prior is split among the languages by their shares too.
        like_trusted = share * (F.col("target") + PRIOR * F.col("raw") / total) / (F.sum("target").over(same) + PRIOR * share)
        shares = sums.select("bucket", (F.col("raw") / total).alias("raw"), like_trusted.alias("target"))
        ratio = np.zeros(BUCKETS)
        for row in shares.groupBy("bucket").agg(F.log(F.sum("target") / F.sum("raw")).alias("ratio")).toLocalIterator():  # BUCKETS rows at most
            ratio[row["bucket"]] = row["ratio"]
    finally:
        sums.unpersist()
    return ratio


def rules(text: Column, log_ratio: np.ndarray, threshold: float = -0.04) -> Column:
    """A struct of the base counts, ``base_failed``, ``ratio`` and ``kept`` for whole texts.

    A text fails the base rules with fewer than 50 words, or with more than half of its words
    in repeated three-word windows.  It is kept if it passes them and its mean log-likelihood
    ratio is at least ``threshold``.  A null text has no words.
    """
    table = log_ratio.astype("float32")
    columns = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long", "base_failed": "boolean", "ratio": "double", "kept": "boolean"}

    @F.pandas_udf(", ".join(f"{k} {v}" for k, v in columns.items()))
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                text = text or ""
                data = text.encode("utf-8", "replace")
                words = data.split()
                counts = base_counts(text, data, words)
                failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
                ratio = float(table[buckets(text.lower().encode("utf-8", "replace").split())].mean(dtype="float64")) if words else 0.0
                rows.append((*counts, failed, ratio, not failed and ratio >= threshold))
            yield pd.DataFrame(rows, columns=list(columns))

    return judge(text)
