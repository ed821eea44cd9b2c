"""Topic model jobs: LDA invariants, reproducibility, planted topics, empty vocabularies."""

from __future__ import annotations

import math
import random
from collections import Counter

import model
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatterlens.operators import topics as L
from chatterlens.operators.window_topics import digamma, log_means, term_entries, topic_occurrences, window_topics
from chatterlens.plans import posts
from chatterlens.plans import topics as K
from chatterlens.sources.stores import read_results


def test_lda_invariants_and_rerun(spark, small_tables):
    vocab = K.vocabulary(spark, small_tables).collect()
    first = {(r.topic, r.term): r.weight for r in K.lda_fit(spark, small_tables).collect()}
    again = {(r.topic, r.term): r.weight for r in K.lda_fit(spark, small_tables).collect()}
    assert first == again
    assert len(first) == 3 * len(vocab)
    assert all(w > 0 for w in first.values())
    for t in (1, 2, 3):
        assert abs(sum(w for (k, _), w in first.items() if k == t) - 1.0) < 1e-6
    top = K.describe_topics(spark, small_tables).collect()
    assert len(top) <= 30 and {r.topic for r in top} == {1, 2, 3}
    terms = {r.term_id: r.term for r in vocab}
    for r in top:
        assert abs(first[(r.topic, terms[r.term_id])] - r.weight) < 1e-12
    for t in (1, 2, 3):
        ws = [r.weight for r in sorted(top, key=lambda r: r.rank) if r.topic == t]
        assert ws == sorted(ws, reverse=True)


def test_topic_backfill_counts_are_exact(spark, small_tables, scratch):
    rows = K.topic_backfill(spark, small_tables, scratch + "/topics").collect()
    assert 0 < len(rows) <= 30
    docs = K.window_documents(spark, small_tables).collect()
    counts = Counter(t for d in docs for t in d.tokens)
    vocab = {t for t, _, _ in model.vocabulary([d.tokens for d in docs])}
    for r in rows:
        assert r.token in vocab and r["count"] == counts[r.token] and r.topic in (1, 2, 3)
    again = K.topic_backfill(spark, small_tables, scratch + "/topics").count()
    assert again == len(rows)


def test_planted_topics_are_recovered(spark):
    rng = random.Random(7)
    groups = [[f"{p}{i}" for i in range(8)] for p in ("coat", "shoe", "bag")]
    rows = []
    for d in range(900):
        g = groups[d % 3]
        rows.append((d, [rng.choice(g) for _ in range(12)]))
    docs = spark.createDataFrame(rows, "d int, tokens array<string>")
    terms = L.collect_vocabulary(L.vocabulary(docs))
    fitted = L.fit_lda(docs, terms, ["d"], subsampling_rate=1.0, max_iter=30)
    top = L.top_terms(L.topic_distributions(spark, fitted, terms), 5).collect()
    found = {frozenset(r.term.rstrip("0123456789") for r in top if r.topic == t) for t in (1, 2, 3)}
    assert found == {frozenset({"coat"}), frozenset({"shoe"}), frozenset({"bag"})}


def test_windows_without_vocabulary_give_no_rows(spark):
    docs = spark.createDataFrame(
        [("2024-01-01 00:00:00", "2024-01-01 00:01:00", ["a", "b"]),
         ("2024-01-01 00:00:00", "2024-01-01 00:01:00", ["a"]),
         ("2024-01-01 00:00:20", "2024-01-01 00:01:20", ["c"])],
        "window_start string, window_end string, tokens array<string>",
    ).withColumn("window_start", F.to_timestamp("window_start")).withColumn(
        "window_end", F.to_timestamp("window_end"))
    assert L.window_vocabulary(docs).count() == 0
    assert L.window_vocabulary(docs, min_df=2).collect()[0].term == "a"


def test_per_window_models(spark, small_tables, scratch):
    rows = K.topic_model_per_window(spark, small_tables, scratch + "/per_window").collect()
    docs = K.window_documents(spark, small_tables).collect()
    counts = Counter((d.window_start, t) for d in docs for t in d.tokens)
    per_window = Counter(r.window_start for r in rows)
    assert rows and max(per_window.values()) <= 30
    for r in rows:
        assert r["count"] == counts[(r.window_start, r.token)] and r.topic in (1, 2, 3)


def test_planted_topics_of_several_windows(spark):
    rng = random.Random(3)
    rows = []
    for w, names in enumerate((("coat", "shoe", "bag"), ("hat", "sock", "belt"))):
        for d in range(240):
            words = [f"{names[d % 3]}{i}" for i in range(8)]
            rows.append((w, f"d{d}", [rng.choice(words) for _ in range(12)]))
    docs = spark.createDataFrame(rows, "w int, text string, tokens array<string>").selectExpr(
        "timestamp_seconds(w * 20) window_start", "timestamp_seconds(w * 20 + 60) window_end", "text", "cast(null as string) created_at", "tokens")
    fitted = window_topics(docs, L.window_vocabulary(docs), iterations=25)
    tops: dict = {}
    for r in fitted.where("weight > 0.05").collect():
        tops.setdefault((r.window_start, r.topic), set()).add(r.term.rstrip("0123456789"))
    assert sorted(map(sorted, tops.values())) == [["bag"], ["belt"], ["coat"], ["hat"], ["shoe"], ["sock"]]
    totals = fitted.groupBy("window_start", "topic").agg(F.sum("weight").alias("t")).collect()
    assert len(totals) == 6 and all(abs(r.t - 1) < 1e-9 for r in totals)


def test_digamma():
    # Known values: minus Euler's constant at 1, and the recurrence.
    assert abs(digamma(np.array([1.0]))[0] + 0.5772156649015329) < 1e-9
    x = np.array([0.01, 0.3, 2.5, 40.0])
    assert np.allclose(digamma(x + 1) - digamma(x), 1 / x)


def test_entries_of_tokenized_documents():
    docs = pa.array([["hat"], ["bag", "shoe", "bag", "hat"], [], ["hat", None], None, ["coat", "bag"]], pa.list_(pa.string()))
    doc, term, count = term_entries(docs[1:], pa.array(["bag", "coat", "shoe"]))
    assert list(zip(doc, term, count, strict=True)) == [(0, 0, 2), (0, 2, 1), (1, 0, 1), (1, 1, 1)]


def test_occurrences_are_shared_out_as_by_one_document_after_the_other():
    docs = [{0: 2, 1: 1}, {1: 4}, {0: 1, 2: 3, 3: 1}]
    model = np.array([[5.0, 1.0, 0.5, 2.0], [0.4, 3.0, 2.0, 1.0], [1.0, 1.0, 6.0, 0.7]])
    expected = np.zeros(model.shape)
    for counts in docs:
        share = np.ones((1, 3))
        for _ in range(5):
            weight = {t: log_means(share)[0] * log_means(model)[:, t] for t in counts}
            weight = {t: n * weight[t] / weight[t].sum() for t, n in counts.items()}
            share = 1 / 3 + sum(weight.values())[None, :]
        for t, w in weight.items():
            expected[:, t] += w
    doc, term, count = np.array([(d, t, n) for d, counts in enumerate(docs) for t, n in counts.items()]).T
    assert np.allclose(topic_occurrences(doc, term, count, model, passes=5), expected)


def test_sentiment_by_topic(spark, small_tables, scratch):
    found = {r.topic: (r.posts, r.avg_polarity) for r in K.topic_sentiment(spark, small_tables, scratch).collect()}
    vocabulary = {r.term for r in K.vocabulary(spark, small_tables).collect()}
    polarity = {(r.partition, r.offset): r.polarity for r in posts.score_sentiment(spark, small_tables).collect()}
    terms = {(r.partition, r.offset): frozenset(Counter(t for t in r.tokens if t in vocabulary).items())
             for r in K.prepare_tokens(spark, small_tables).collect()}
    without = [polarity[k] for k, t in terms.items() if not t]
    assert found[0][0] == len(without) and abs(found[0][1] - sum(without) / len(without)) < 1e-9
    assert set(found) <= {0, 1, 2, 3} and sum(n for n, _ in found.values()) == len(polarity)
    assert abs(sum(n * p for n, p in found.values()) - sum(polarity.values())) < 1e-6 * len(polarity)
    topics = {}
    for r in read_results(spark, scratch, K.POST_TOPIC_SCHEMA).collect():
        topics.setdefault(terms[r.partition, r.offset], set()).add(r.topic)
    assert all(len(t) == 1 for t in topics.values()) and len(topics) > 3


def test_coherence_of_listed_terms(spark):
    docs = spark.createDataFrame([(["a", "b", "x"],), (["b", "a", "a", "x"],), (["a", "c", "x"],), (["x"],)], "tokens array<string>")
    topics = {1: "ab", 2: "bc", 3: "x", 4: "ba"}
    listed = spark.createDataFrame([(k, n, t) for k, ts in topics.items() for n, t in enumerate(ts)], "topic int, rank int, term string")
    got = {r.topic: ("".join(r.terms), r.coherence) for r in L.topic_coherence(docs, listed, ["topic"]).collect()}
    ab = math.log(0.5 / (0.75 * 0.5)) / -math.log(0.5)
    assert got == {1: ("ab", pytest.approx(ab)), 2: ("bc", -1.0), 3: ("x", 0.0), 4: ("ba", pytest.approx(ab))}
    everywhere = spark.createDataFrame([(["a", "b"],)] * 2, "tokens array<string>")
    assert L.topic_coherence(everywhere, listed.where("topic = 1"), ["topic"]).first().coherence == 1.0


def test_one_topic_count_is_chosen(spark, tables):
    rows = K.choose_topic_count(spark, tables).collect()
    docs = [set(r.tokens) for r in K.documents(spark, tables).collect()]
    words = {r.term for r in K.vocabulary(spark, tables).collect()}
    assert sorted((r.topic_count, r.topic) for r in rows) == ([(k, t) for k in range(2, 7) for t in range(1, k + 1)] if words else [])

    def share(*terms):
        return sum(d.issuperset(terms) for d in docs) / len(docs)

    def measure(a, b):
        both = share(a, b)
        return -1.0 if not both else 1.0 if both == 1 else math.log(both / share(a) / share(b)) / -math.log(both)

    means = {}
    for r in rows:
        pairs = [measure(a, b) for i, a in enumerate(r.terms) for b in r.terms[:i]]
        assert len(set(r.terms)) == len(r.terms) == min(10, len(words)) and words.issuperset(r.terms)
        assert r.coherence == pytest.approx(sum(pairs) / len(pairs) if pairs else 0.0)
        means.setdefault(r.topic_count, []).append(r.coherence)
    best = max(means, key=lambda k: (sum(means[k]) / k, -k), default=None)
    assert {r.topic_count for r in rows if r.chosen} == ({best} if rows else set())
