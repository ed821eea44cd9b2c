"""Topic models of many windows at once.

Each window has its own LDA model, fitted by variational Bayes (Blei, Ng and Jordan 2003, in the
form of Hoffman, Blei and Bach 2010).  A pass infers the topics of all documents under the
models so far, and adds up, by window and term, how many occurrences fell to each topic; these
sums are the next models.  All windows share the passes, so their number does not count, and a
window with very many documents is inferred in chunks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.session import checkpoint

WINDOW = ["window_start", "window_end"]
#: Documents in a chunk, which one task infers together.
CHUNK = 2_000


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the log gamma function for positive numbers."""
    small, x = np.zeros_like(x), x.copy()
    for _ in range(6):
        small -= 1 / x
        x += 1
    square = 1 / (x * x)
    return small + np.log(x) - 0.5 / x - square * (1 / 12 - square * (1 / 120 - square / 252))


def log_means(parameters: np.ndarray) -> np.ndarray:
    """Exponential of the expected logs of Dirichlet variables, one for each row of ``parameters``."""
    return np.exp(digamma(parameters) - digamma(parameters.sum(axis=1, keepdims=True)))


def topic_occurrences(doc: np.ndarray, term: np.ndarray, count: np.ndarray, model: np.ndarray, passes: int = 30) -> np.ndarray:
    """Expected occurrences of each term in each topic, for documents given as (doc, term, count) entries.

    ``model`` has a row of Dirichlet parameters over the terms for each topic.
    """
    topics, terms = model.shape
    docs = int(doc.max()) + 1
    words = [row.take(term) for row in log_means(model)]
    share = np.ones((topics, docs))
    for _ in range(passes):
        *by_topic, total = digamma(np.vstack([share, share.sum(axis=0)]))
        weight = [np.exp(row - total).take(doc) for row in by_topic]
        for of_topic, word in zip(weight, words, strict=True):
            of_topic *= word
        scale = count / (sum(weight) + 1e-100)
        for of_topic in weight:
            of_topic *= scale
        new = 1 / topics + np.stack([np.bincount(doc, w, docs) for w in weight])
        change, share = np.abs(new - share).mean(), new
        if change < 1e-3:
            break
    return np.stack([np.bincount(term, w, terms) for w in weight])


def term_entries(docs: pa.ListArray, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (doc, term, count) entries of documents given as lists of tokens, by document and term.

    A term is its position in ``terms``.  Documents without any are left out and the others numbered from 0.
    """
    term = pc.fill_null(pc.index_in(docs.flatten(), value_set=terms), -1).to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(docs)), pc.fill_null(pc.list_value_length(docs), 0).to_numpy(zero_copy_only=False))
    entry, count = np.unique((doc * len(terms) + term)[term >= 0], return_counts=True)
    return np.unique(entry // len(terms), return_inverse=True)[1], entry % len(terms), count


def _chunks(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Term counts of the documents in chunks: a row for each has arrays doc, term and occurrences."""
    sizes = docs.groupBy(*WINDOW).agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
    terms = vocabulary.groupBy(*WINDOW).agg(F.array_sort(F.collect_list(F.struct("term_id", "term"))).alias("v")).select(*WINDOW, F.col("v.term").alias("terms"))
    dealt = docs.select(*WINDOW, F.xxhash64("text", "created_at").alias("doc"), "tokens").join(sizes, WINDOW)
    # In the order of their hashes, so that reruns add up in the same order.
    gathered = dealt.groupBy(*WINDOW, F.pmod("doc", "chunks").alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("doc", "tokens"))).alias("d"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                entries = term_entries(batch["tokens"][i].values, batch["terms"][i].values)
                if len(entries[0]):
                    arrays = [pa.array([e], pa.list_(pa.int32())) for e in entries]
                    yield pa.RecordBatch.from_arrays([*(batch[w].slice(i, 1) for w in WINDOW), *arrays], [*WINDOW, "doc", "term", "occurrences"])

    schema = "window_start timestamp, window_end timestamp, doc array<int>, term array<int>, occurrences array<int>"
    return gathered.join(terms, WINDOW).select(*WINDOW, F.col("d.tokens").alias("tokens"), "terms").mapInArrow(count, schema)


def _start(topic: int, seed: int) -> Column:
    """A parameter near 1 for each term, so that topics can grow apart; the same for the same seed."""
    return 0.8 + F.pmod(F.xxhash64("term_id", F.lit(topic), F.lit(seed)), F.lit(1_000)) / 2_500


def window_topics(docs: DataFrame, vocabulary: DataFrame, topics: int = 3, iterations: int = 10, seed: int = 20) -> DataFrame:
    """``window_start``, ``window_end``, ``topic`` (from 1), ``term_id``, ``term`` and its ``weight``, for each window's own model.

    ``docs`` has the window, text, created_at and tokens of each document, and ``vocabulary``
    the term_id (from 0) and term of each window's terms.
    """
    names = [f"topic_{k}" for k in range(1, topics + 1)]
    chunks = checkpoint(_chunks(docs, vocabulary))

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                found = topic_occurrences(row["doc"].astype(np.intp), row["term"].astype(np.intp), row["occurrences"], np.stack([row[n] for n in names]))
                seen = np.flatnonzero(found.sum(axis=0))
                yield pd.DataFrame({"window_start": row["window_start"], "window_end": row["window_end"], "term_id": seen, **dict(zip(names, found[:, seen], strict=True))})

    schema = "window_start timestamp, window_end timestamp, term_id int, " + ", ".join(f"{n} double" for n in names)
    fitted = vocabulary.select(*WINDOW, "term_id", *(_start(k, seed).alias(n) for k, n in enumerate(names)))
    for _ in range(iterations):
        # Every term occurs in some document of its window, so positions in the arrays are term ids.
        models = fitted.groupBy(*WINDOW).agg(F.array_sort(F.collect_list(F.struct("term_id", *names))).alias("e")).select(*WINDOW, *(F.col(f"e.{n}").alias(n) for n in names))
        found = chunks.join(models, WINDOW).mapInPandas(infer, schema)
        fitted = checkpoint(found.groupBy(*WINDOW, "term_id").agg(*((F.sum(n) + 1 / topics).alias(n) for n in names)))
    by_topic = fitted.join(vocabulary.select(*WINDOW, "term_id", "term"), [*WINDOW, "term_id"]).select(
        *WINDOW, "term_id", "term", F.posexplode(F.array(*names)).alias("topic", "weight"))
    total = F.sum("weight").over(Window.partitionBy(*WINDOW, "topic"))
    return by_topic.select(*WINDOW, (F.col("topic") + 1).alias("topic"), "term_id", "term", (F.col("weight") / total).alias("weight"))
