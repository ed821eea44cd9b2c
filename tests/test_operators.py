"""DataFrame operators on small hand-built tables."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chatterlens.operators import records as R
from chatterlens.operators import reports as Q
from chatterlens.operators import topics as L
from chatterlens.operators.sentiment import hashtag_mentions, score_posts, window_hashtag_sentiment
from chatterlens.functions.lexicon import LexiconEntry
from chatterlens.sources.tables import MESSAGE_SCHEMA

T0 = datetime(2024, 1, 1)


def messages(spark, values, start=T0, step=1.0, partition=0):
    rows = []
    for i, v in enumerate(values):
        raw = v if isinstance(v, (bytes, type(None))) else v.encode()
        rows.append((b"1", raw, "posts", partition, i, start + timedelta(seconds=step * i), 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def post(text="hi", tags=None, created="Mon Jan 01 00:00:01 +0000 2024", **extra):
    # A made-up post record for the test.
    obj = {"created_at": created, "id": extra.pop("id", 1), "text": text}
    if tags is not None:
        obj["extended_tweet"] = {"entities": {"hashtags": [{"text": t} for t in tags]}}
    obj.update(extra)
    return json.dumps(obj)


def test_parse_edge_cases(spark):
    values = [
        post(tags=["A", "A", "a"]),
        post(tags=[]),
        post(entities={"hashtags": [{"text": "Top"}]}),
        json.dumps({"text": "x", "created_at": "c", "extended_tweet": {"entities": {"hashtags": [{"indices": [1]}]}}}),
        json.dumps({"text": "x", "created_at": "c", "extended_tweet": "{\"entities\": {}}"}),
        json.dumps({"text": "x", "extended_tweet": {"entities": {"hashtags": [{"text": "B"}]}}}),
        json.dumps({"limit": {"track": 5}}),
        "{oops",
        "",
        "\r\n",
        None,
        json.dumps({"delete": {"status": {"id": 1}}}),
        json.dumps({"text": "café 😀", "created_at": "c"}),
    ]
    df = messages(spark, values)
    parsed = {r.offset: r for r in R.parse_posts(df).collect()}
    assert parsed[0].hashtags == ["A", "A", "a"]
    assert [parsed[i].hashtags for i in (1, 2, 3, 4)] == [None, None, None, None]
    assert parsed[5].hashtags == ["B"] and parsed[5].created_at is None
    assert all(parsed[i].text is None for i in (6, 7, 8, 9, 10, 11))
    assert parsed[12].text == "café 😀"
    kinds = {r.offset: (r.kind, r.missing) for r in R.classify_messages(df).collect()}
    assert kinds[0] == ("post", [])
    assert kinds[1] == ("post", ["hashtags"])
    assert kinds[5] == ("post", ["created_at"])
    assert [kinds[i][0] for i in (6, 7, 8, 9, 10, 11)] == ["limit", "malformed", "empty", "empty", "null", "delete"]
    complete = R.drop_incomplete(R.parse_posts(df)).collect()
    assert [r.offset for r in complete] == [0]
    nested = {r.offset: r.hashtag_texts for r in R.nested_entities(df).collect()}
    assert nested[3] == [None] and nested[1] == [] and nested[4] is None
    assert 7 not in nested and 10 not in nested


def test_copies_count_once(spark):
    df = messages(spark, [post(tags=["x"]), post(tags=["y"])])
    doubled = df.unionByName(df.filter(F.col("offset") == 0))
    assert R.parse_posts(doubled).count() == 2
    resent = doubled.unionByName(df.filter(F.col("offset") == 1).withColumn("offset", F.lit(7).cast("long")))
    dedup = {r.post_id: r for r in R.dedup_posts(resent).collect()}
    assert dedup[1].copies == 3 and dedup[1].offset == 0


LEX = [LexiconEntry("good", "word", 0.5, 0.5), LexiconEntry("bad", "word", -0.5, 0.5)]


def test_hashtag_sentiment_counts_repeats(spark):
    values = [post("good", ["A", "A"]), post("bad", ["A", "B"]), post("good", ["a"])]
    df = R.drop_incomplete(R.parse_posts(messages(spark, values, step=1.0)))
    rows = {(r.hashtag): (r.avg_polarity, r.mentions)
            for r in window_hashtag_sentiment(hashtag_mentions(score_posts(df, LEX))).collect()}
    assert rows["A"] == (pytest.approx(1 / 6), 3)
    assert rows["B"] == (-0.5, 1) and rows["a"] == (0.5, 1)


def test_vocabulary_example(spark):
    docs = spark.createDataFrame([(1, ["a", "a", "a", "b"]), (2, ["b", "c"]), (3, ["b", "c"])],
                                 "d int, tokens array<string>")
    assert [tuple(r) for r in L.vocabulary(docs).collect()] == [(0, "b", 3, 3)]
    empty = L.vocabulary(docs, min_df=4)
    assert empty.count() == 0


def test_topic_assignment_example(spark):
    listed = spark.createDataFrame(
        [(1, 1, "coat"), (1, 2, "sale"), (2, 1, "sale"), (2, 2, "shoe"), (3, 1, "bag")],
        "topic int, rank int, term string")
    docs = spark.createDataFrame(
        [(1, ["coat"] * 4 + ["sale"] * 7 + ["shoe"] * 3 + ["bag"] * 5 + ["hat"] * 9)],
        "d int, tokens array<string>")
    got = sorted(tuple(r) for r in L.topic_token_counts(docs, listed).collect())
    assert got == [("bag", 5, 3), ("coat", 4, 1), ("sale", 7, 1), ("shoe", 3, 2)]


def test_stand_in_topics_share_terms(spark):
    vocab = spark.createDataFrame([(i, f"t{i}", 100 - i, 5) for i in range(30)],
                                  "term_id int, term string, tf bigint, df bigint")
    listed = L.stand_in_topics(vocab).collect()
    assert len(listed) == 30
    assert L.assign_topic(L.stand_in_topics(vocab)).count() == 26


def store(spark, rows):
    return spark.createDataFrame(
        [(bytes([0, 0, 0, i // 256, 0, 0, 0, 0, 1, 0, 0, i % 256]), (T0, T0 + timedelta(seconds=5)), h, v)
         for i, (h, v) in enumerate(rows)],
        "_id binary, window struct<start: timestamp, end: timestamp>, hashtag string, avg_polarity double")


def test_reports(spark):
    s = store(spark, [("old", -1.0)] + [("x", 1.0)] + [("x", 0.0)] * 59)
    latest = Q.latest_sentiment(s).collect()
    assert len(latest) == 60 and "old" not in {r.hashtag for r in latest}
    summary = {r.hashtag: r for r in Q.sentiment_summary(Q.latest_sentiment(s)).collect()}
    assert summary["x"].windows == 60 and summary["x"].sum_of_means == pytest.approx(1.0)
    topics = spark.createDataFrame(
        [(b"\x01", "sale", 7, 1), (b"\x02", "sale", 2, 3), (b"\x03", "hat", 1, 2)],
        "_id binary, token string, count bigint, topic int")
    matrix = {r.token: (r.topic_1, r.topic_2, r.topic_3) for r in Q.topic_matrix(topics).collect()}
    assert matrix == {"sale": (7, None, 2), "hat": (None, 1, None)}
    rank = {r._id[-1]: r.recency for r in Q.result_order_key(s).collect()}
    assert rank[60] == 1 and rank[0] == 61


def test_merge_prefers_new_rows(spark):
    stored = store(spark, [("x", 0.1), ("x", 0.2), ("y", 0.3)])
    fresh = spark.createDataFrame([(T0, T0 + timedelta(seconds=5), "y", 0.9, 2)],
                                  "window_start timestamp, window_end timestamp, hashtag string, avg_polarity double, mentions bigint")
    got = {r.hashtag: (r.avg_polarity, r.mentions, r.source) for r in Q.merge_sentiment(stored, fresh).collect()}
    assert got == {"x": (0.2, None, "store"), "y": (0.9, 2, "new")}


def test_lexicon_join_matches_embedded_scores(spark):
    from chatterlens.operators.sentiment import score_text, score_text_by_join

    lex_rows = [("good", 0.7, 0.6, "word", None), ("bad", -0.7, 0.7, "word", None),
                ("very", None, None, "intensifier", 1.3), ("not", None, None, "negator", -0.5),
                ("meh", -0.2, None, "word", None)]
    lexicon = spark.createDataFrame(lex_rows, "term string, polarity double, subjectivity double, "
                                              "kind string, factor double")
    texts = ["not very good", "Good bad", "meh", "very", None, "", "not good not bad very bad"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    entries = [LexiconEntry(t, k, p, s, f) for t, p, s, k, f in lex_rows]
    a = {r.k: (r.polarity, r.subjectivity) for r in score_text(df, entries).collect()}
    b = {r.k: (r.polarity, r.subjectivity) for r in score_text_by_join(df, lexicon, ["k"]).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or abs(x - y) < 1e-12


def test_stop_word_join_matches_embedded_filter(spark):
    from chatterlens.functions.text import remove_words
    from chatterlens.operators.tokens import remove_words_by_join

    docs = spark.createDataFrame([(1, ["The", "cat", "and", "the", "hat"]), (2, ["the"]), (3, [])],
                                 "k int, tokens array<string>")
    words = spark.createDataFrame([("the",), ("and",)], "word string")
    a = {r.k: r.t for r in docs.select("k", remove_words("tokens", ["the", "and"]).alias("t")).collect()}
    b = {r.k: r.tokens for r in remove_words_by_join(docs, words, ["k"]).collect()}
    assert a == b == {1: ["cat", "hat"], 2: [], 3: []}


def test_jobs_switch_to_joins_for_large_lookups(spark, small_tables, monkeypatch):
    from chatterlens.operators import lookups
    from chatterlens.plans import posts as P
    from chatterlens.plans import topics as K

    embedded = {(r.window_start, r.hashtag): (r.avg_polarity, r.mentions)
                for r in P.hashtag_sentiment(spark, small_tables).collect()}
    docs = {(r.partition, r.offset): r.tokens for r in K.prepare_tokens(spark, small_tables).collect()}
    monkeypatch.setattr(lookups, "MAX_LEXICON_TERMS", 5)
    monkeypatch.setattr(lookups, "MAX_STOP_WORDS", 5)
    joined = {(r.window_start, r.hashtag): (r.avg_polarity, r.mentions)
              for r in P.hashtag_sentiment(spark, small_tables).collect()}
    assert joined.keys() == embedded.keys()
    assert all(abs(joined[k][0] - embedded[k][0]) < 1e-9 and joined[k][1] == embedded[k][1]
               for k in embedded)
    assert {(r.partition, r.offset): r.tokens for r in K.prepare_tokens(spark, small_tables).collect()} == docs
