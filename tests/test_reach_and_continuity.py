"""Reports on accounts, post times, deleted posts and stored topics, over made-up rows."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from chatterlens.operators import records as R
from chatterlens.operators import reports as Q
from chatterlens.operators import sentiment as S
from chatterlens.plans import posts as P
from chatterlens.sources.tables import MESSAGE_SCHEMA

T0 = datetime(2026, 3, 2, 9, 0, 0)


def test_every_author_counts_once(spark):
    rows = [("sale", 1, 0.0)] * 9 + [("sale", 2, 1.0), ("sale", None, 1.0), ("Sale", 2, 0.5)]
    got = {r.hashtag: r for r in S.hashtag_reach(spark.createDataFrame(rows, "hashtag string, author_id bigint, polarity double")).collect()}
    assert tuple(got["sale"])[1:] == pytest.approx((10, 2, 0.9, 0.1, 0.5))
    assert tuple(got["Sale"])[1:] == pytest.approx((1, 1, 1.0, 0.5, 0.5))


def test_windows_by_created_at(spark):
    rows = [
        ("Mon Mar 02 09:00:01 +0000 2026", T0 + timedelta(seconds=2.5), "a", 1.0),
        ("Xyz Mar 02 10:00:04 +0100 2026", T0 + timedelta(seconds=5), "a", 0.0),  # another offset, and no weekday
        ("Mon Feb 30 09:00:01 +0000 2026", T0, "a", 1.0),
        ("2026-03-02 09:00:01", T0, "a", 1.0),
        ("", T0, "a", 1.0),
    ]
    found = S.sentiment_by_created_at(spark.createDataFrame(rows, "created_at string, timestamp timestamp, hashtag string, polarity double"))
    (row,) = found.selectExpr("string(window_start)", "hashtag", "avg_polarity", "mentions", "moved", "avg_lag_seconds").collect()
    assert tuple(row) == ("2026-03-02 09:00:00", "a", 0.5, 2, 1, 1.25)


def test_created_at_and_record_time_count_the_same_mentions(spark, small_tables):
    by_post = P.hashtag_sentiment_by_created_at(spark, small_tables).groupBy("hashtag").sum("mentions").collect()
    by_record = P.hashtag_sentiment(spark, small_tables).groupBy("hashtag").sum("mentions").collect()
    assert sorted(map(tuple, by_post)) == sorted(map(tuple, by_record))


def test_deleted_posts_go_whenever_the_notice_comes(spark):
    big = 2**53 + 1
    values = [
        {"delete": {"status": {"id": big}}}, {"id": big, "text": "x"}, {"id": big - 1, "text": "y"}, {"id": 7, "text": "z"},
        {"id": 7, "text": "z"}, {"delete": {"status": {"id": 7}}}, {"delete": {"status": {"id": "8"}}}, {"id": 8}, {"text": "no id"},
    ]
    rows = [(None, json.dumps(v).encode(), "t", 0, n, T0, 0) for n, v in enumerate(values)]
    left = R.without_deleted(*R.posts_and_deletions(spark.createDataFrame(rows + rows[:3], MESSAGE_SCHEMA)))
    assert sorted((r.offset, r.post_id) for r in left.collect()) == [(2, big - 1), (7, 8), (8, None)]


def test_topics_continue_those_with_most_common_tokens(spark):
    def batch(second, writer, *topics):
        tokens = [(topic, token) for topic, listed in enumerate(topics, 1) for token in listed.split()]
        return [(second.to_bytes(4, "big") + writer * 5 + n.to_bytes(3, "big"), t, 1, k) for n, (k, t) in enumerate(tokens)]

    rows = batch(100, b"a", "bag", "sale coat") + batch(110, b"b", "coat sale") + batch(120, b"a", "coat coat") + batch(130, b"a", "coat sale", "hat", "bag shoe")
    found = Q.topic_continuity(spark.createDataFrame(rows, "_id binary, token string, count bigint, topic int"))
    got = {(int(r.s), r.writer[:2], r.topic): (r.tokens, r.previous_topic, r.shared) for r in found.selectExpr("unix_seconds(inserted_at) s", "*").collect()}
    assert got == {
        (100, "61", 1): (1, None, 0), (100, "61", 2): (2, None, 0), (110, "62", 1): (2, None, 0),
        (130, "61", 1): (2, 2, 2), (130, "61", 2): (1, None, 0), (130, "61", 3): (2, 1, 1),
    }
