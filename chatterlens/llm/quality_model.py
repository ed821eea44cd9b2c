"""Document quality by hierarchical empirical Bayes.

A logistic model reads each text and gives its log-odds of being wanted.  These are
averaged over every site and every section of a site; the averages of sparse groups are
shrunk towards the level above (section to site, site to all documents) by as much as the
spread between groups justifies.  The prior that results moves the document's own odds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.session import checkpoint

WORD = re.compile(r"[^\W\d_]+")
SYMBOLS = "#*$%&|<>!"


@dataclass(frozen=True)
class TextModel:
    """Log-odds of a text from its style and from words that tell wanted and unwanted texts apart."""

    telling: dict[str, float]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, text: str | None) -> float:
        x = (features(text or "", self.telling) - self.mean) / self.scale
        return float(np.clip(self.weights[0] + x @ self.weights[1:], -30, 30))


def features(text: str, telling: dict[str, float]) -> np.ndarray:
    """Shares of symbols, upper-case words and words that repeat the one before; length; telling words."""
    words = text.split()
    n = len(words) or 1
    told = [telling[w] for w in telling.keys() & set(WORD.findall(text.lower()))]
    return np.array([
        sum(map(text.count, SYMBOLS)) / (len(text) or 1),
        sum(map(str.isupper, words)) / n,
        sum(map(eq, words, words[1:])) / n,
        math.log(n),
        sum(x for x in told if x > 0),
        sum(x for x in told if x < 0),
    ])


def telling_words(texts: list[str], wanted: np.ndarray, least: float = 20.0) -> dict[str, float]:
    """Log-odds of words whose share of wanted texts differs beyond chance (likelihood ratio of ``least``)."""
    counts = Counter(), Counter()
    for text, good in zip(texts, wanted, strict=True):
        counts[int(good)].update(set(WORD.findall(text.lower())))
    bad_texts, good_texts = int((~wanted).sum()), int(wanted.sum())
    told = {}
    for word in counts[0].keys() | counts[1].keys():
        bad, good = counts[0][word], counts[1][word]
        share = (bad + good) / len(texts)
        g = 2 * sum(
            k * math.log(k / (n * p))
            for k, n, p in ((bad, bad_texts, share), (good, good_texts, share), (bad_texts - bad, bad_texts, 1 - share), (good_texts - good, good_texts, 1 - share))
            if k
        )
        if g >= least:
            told[word] = math.log((good + 0.5) / (good_texts + 1)) - math.log((bad + 0.5) / (bad_texts + 1))
    return told


def fit(texts: Iterable[str | None], wanted: Iterable[bool], steps: int = 30, ridge: float = 1.0) -> TextModel:
    """Fits the text model by Newton's method; without examples of both kinds every text gets even odds."""
    texts, y = [t or "" for t in texts], np.array(list(wanted), bool)
    if not y.any() or y.all():
        return TextModel({}, np.zeros(6), np.ones(6), np.zeros(7))
    # Words are chosen on one half and weighed on the other, so that chance finds count little.
    half = np.arange(len(y)) % 2 == 0
    telling = telling_words([t for t, h in zip(texts, half, strict=True) if h], y[half]) if y[half].any() and not y[half].all() else {}
    x = np.array([features(t, telling) for t in texts])
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    x = np.column_stack([np.ones(len(y)), (x - mean) / scale])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (y - p) - penalty @ weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, gradient)
    return TextModel(telling, mean, scale, weights)


def labelled_sample(texts: DataFrame, labels: DataFrame, rows: int = 8_000) -> pd.DataFrame:
    """``text`` and ``wanted`` of at most ``rows`` labelled documents, chosen by a hash of their id.

    A document is wanted if its quality is 1 and it isn't toxic (``labels``: doc_id, quality,
    toxic; a null label counts as 0).
    """
    chosen = (
        labels.where("doc_id is not null")
        .select("doc_id", (F.expr("coalesce(quality, 0) = 1 and coalesce(toxic, 0) = 0")).alias("wanted"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "wanted")
        .limit(rows)
    )
    return texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "wanted").select("text", "wanted").toPandas()


def evidence(text: Column, model: TextModel) -> Column:
    """The model's log-odds of whole texts; a null text counts as empty."""

    @F.pandas_udf("double")
    def log_odds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.log_odds(t) for t in texts], dtype="float64")

    return log_odds(text)


def _with_strength(groups: DataFrame) -> DataFrame:
    """Adds ``k``: how many documents the mean of the level above counts for.

    The spread of group means beyond what sampling explains is the prior's variance.
    """
    mean, prior = F.expr("good / n"), F.col("above")
    within = prior * (1 - prior)
    spread = groups.agg(
        (F.sum(F.col("n") * (mean - prior) ** 2) / F.sum("n")).alias("seen"),
        (F.sum(within) / F.sum("n")).alias("chance"),
        (F.sum(within * F.col("n")) / F.sum("n")).alias("within"),
    )
    k = F.expr("case when seen > chance then greatest(within / (seen - chance) - 1, 1) else 1e9 end")
    return groups.crossJoin(F.broadcast(spread.select(F.coalesce(k, F.lit(1e9)).alias("k"))))


def site_priors(scored: DataFrame) -> DataFrame:
    """``prior_shift`` for each ``site`` and ``section`` of rows with ``log_odds``.

    It is the log-odds of the section's shrunk mean less those of all documents.
    """
    p = 1 / (1 + F.exp(-F.col("log_odds")))
    sections = checkpoint(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(p).alias("good")))
    total = sections.agg((F.sum("good") / F.sum("n")).alias("above"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).crossJoin(F.broadcast(total))
    sites = _with_strength(sites).select(F.col("site").alias("of"), F.col("above").alias("overall"), F.expr("(good + k * above) / (n + k)").alias("above"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    logit = "ln(greatest({0}, 1e-9) / greatest(1 - {0}, 1e-9))"
    return checkpoint(
        _with_strength(sections)
        .withColumn("mean", F.expr("(good + k * above) / (n + k)"))
        .select("site", "section", F.expr(f"{logit.format('mean')} - {logit.format('overall')}").alias("prior_shift"))
    )


def judge(documents: DataFrame, model: TextModel, site: str = "source", section: str = "lang", text: str = "text") -> DataFrame:
    """All rows of ``documents`` as struct ``row``, and struct ``quality``: evidence, prior_shift, score and kept.

    ``score`` is the probability that the document is wanted, ``kept`` whether it is at least
    a half.  Null sites and sections are groups like any other.  Each text is read twice:
    for the group means, and for its own verdict.
    """
    judged = documents.select(F.struct("*").alias("row"))
    parts = {"log_odds": evidence(F.col(f"row.`{text}`"), model), "site": F.col(f"row.`{site}`"), "section": F.col(f"row.`{section}`")}
    scored = judged.withColumns(parts)
    priors = site_priors(scored.drop("row")).withColumnsRenamed({"site": "s1", "section": "s2"})
    scored = scored.join(priors, F.col("site").eqNullSafe(F.col("s1")) & F.col("section").eqNullSafe(F.col("s2")), "left")
    shift = F.coalesce("prior_shift", F.lit(0.0))
    score = 1 / (1 + F.exp(-(F.col("log_odds") + shift)))
    verdict = F.struct(F.col("log_odds").alias("evidence"), shift.alias("prior_shift"), score.alias("score"), (score >= 0.5).alias("kept"))
    return scored.select("row", verdict.alias("quality"))
