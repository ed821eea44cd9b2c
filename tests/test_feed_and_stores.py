"""The running producer, result stores by format, and stream settings."""

from __future__ import annotations

import glob
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chatterlens.plans import posts, streams
from chatterlens.operators import topics as L
from chatterlens.plans.topics import window_documents
from chatterlens.sources.stores import SENTIMENT_COLLECTION, TOPIC_COLLECTION, ResultStore
from chatterlens.sources.tables import read_messages, read_table
from chatterlens.streaming import apps as A


def published(df):
    return sorted((r.source_partition, r.source_offset, bytes(r.key), bytes(r.value)) for r in df.collect())


def arrive(records, folder, number):
    """One more file of records."""
    records.coalesce(1).write.parquet(f"{folder}/input/{number:03d}")
    for f in glob.glob(f"{folder}/input/{number:03d}/*"):
        os.utime(f, (1_700_000_000 + number, 1_700_000_000 + number))


def test_feed_publishes_each_record_once_over_batches_and_restarts(spark, small_tables, scratch):
    messages = read_messages(spark, small_tables)
    terms = read_table(spark, small_tables, "tracked_terms")
    for i in range(3):
        arrive(messages.where(F.col("offset") % 3 == i), scratch, i)

    def run():
        records = A.record_stream(spark, f"{scratch}/input/*", max_files_per_trigger=1)
        query = A.start_feed(records, terms, f"{scratch}/topic", f"{scratch}/checkpoint", A.BACKFILL)
        A.run_until_done(query)
        return A.published_total(query)

    expected = published(posts.publish_feed(spark, small_tables))
    assert run() == len(expected)
    assert published(spark.read.parquet(f"{scratch}/topic")) == expected
    # Records that arrive again after a stop, long after their first copies.
    arrive(messages.where("offset < 200"), scratch, 3)
    assert run() == len(expected)
    assert published(spark.read.parquet(f"{scratch}/topic")) == expected


def test_feed_reports_its_count_until_stopped(spark, small_tables, scratch):
    arrive(read_messages(spark, small_tables), scratch, 0)
    records = A.record_stream(spark, f"{scratch}/input/*")
    query = A.start_feed(records, read_table(spark, small_tables, "tracked_terms"), f"{scratch}/topic", f"{scratch}/checkpoint")
    seen = []

    def show(total):
        seen.append(total)
        if total:
            query.stop()

    try:
        A.report_published(query, show, every=1.0)
    finally:
        query.stop()
    assert seen[-1] == posts.publish_feed(spark, small_tables).count()


def sentiment_rows(df):
    return sorted((r.window_start, r.window_end, r.hashtag, r.avg_polarity) for r in df.collect())


def test_stores_of_two_formats_hold_the_same(spark, small_tables, scratch):
    found = {}
    for fmt in ("json", "orc"):
        store = ResultStore(fmt, {"path": f"{scratch}/{fmt}/{{collection}}"})
        found[fmt] = sentiment_rows(streams.external_results(spark, small_tables, store, f"{scratch}/run_{fmt}"))
        topics = store.read(spark, TOPIC_COLLECTION)
        assert topics.count() > 0 and topics.where("topic not between 1 and 3 or count < 1").count() == 0
    expected = sentiment_rows(streams.stream_sentiment(spark, small_tables))
    assert [r[:3] for r in found["json"]] == [r[:3] for r in found["orc"]] == [r[:3] for r in expected]
    assert all(abs(a[3] - b[3]) < 1e-9 and abs(a[3] - c[3]) < 1e-9 for a, b, c in zip(found["json"], found["orc"], expected, strict=True))


def test_store_completes_a_batch_that_was_cut_off(spark, scratch):
    store = ResultStore("json", {"path": f"{scratch}/{{collection}}"})
    store.create(spark, SENTIMENT_COLLECTION)
    batch = spark.sql("select timestamp'2024-01-01 00:00:00' + make_interval(0,0,0,0,0,0,id * 5) window_start, "
                      "timestamp'2024-01-01 00:00:05' + make_interval(0,0,0,0,0,0,id * 5) window_end, "
                      "'Tag' || id hashtag, id / 7 avg_polarity, id mentions from range(9)")
    key = ["window_start", "window_end", "hashtag"]
    store.batch_writer(SENTIMENT_COLLECTION, key)(batch.where("mentions < 4"), 3)  # as if the write had stopped there
    again = store.batch_writer(SENTIMENT_COLLECTION, key)
    for _ in range(2):
        again(batch, 3)
    again(batch, 4)
    stored = store.read(spark, SENTIMENT_COLLECTION)
    assert stored.where("batch_id = 3").count() == stored.where("batch_id = 4").count() == 9
    assert stored.where("batch_id = 3").select(*key, "avg_polarity").exceptAll(batch.select(*key, "avg_polarity")).count() == 0


def test_store_needs_a_place_for_the_collection():
    with pytest.raises(ValueError):
        ResultStore("jdbc", {"url": "jdbc:some:database"})


def test_stream_with_other_windows(spark, small_tables):
    from chatterlens.operators.sentiment import window_hashtag_sentiment

    latest = posts.drop_incomplete(spark, small_tables).agg(F.max("timestamp")).first()[0]
    expected = window_hashtag_sentiment(posts._mentions(spark, small_tables), "30 seconds", "10 seconds")
    expected = {(r.window_start, r.hashtag): r for r in expected.collect() if r.window_end <= latest - timedelta(seconds=20)}
    found = {(r.window_start, r.hashtag): r for r in streams.stream_settings(spark, small_tables).collect()}
    assert found.keys() == expected.keys() and found
    assert all(found[k].mentions == e.mentions and abs(found[k].avg_polarity - e.avg_polarity) < 1e-9 for k, e in expected.items())


def test_topic_stream_counts_closed_windows(spark, small_tables, scratch):
    latest = read_messages(spark, small_tables).agg(F.max("timestamp")).first()[0]
    docs = window_documents(spark, small_tables).where(F.col("window_end") <= F.lit(latest - timedelta(minutes=1)))
    expected = L.topic_token_counts(docs, L.stand_in_topics(L.vocabulary(docs)))
    first = streams.stream_topics_stand_in(spark, small_tables, scratch)
    assert sorted(first.select("token", "count", "topic").collect()) == sorted(expected.collect()) != []
    assert streams.stream_topics_stand_in(spark, small_tables, scratch).count() == len(first.collect())
