"""Streaming jobs: watermark behaviour over scripted batches, restarts, idempotent sinks."""

from __future__ import annotations

import glob
import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chatterlens.functions.lexicon import LexiconEntry
from chatterlens.plans import streams as S
from chatterlens.sources.stores import read_results, write_batch
from chatterlens.sources.tables import MESSAGE_SCHEMA
from chatterlens.streaming import apps as A

T0 = datetime(2024, 1, 1)
# A test lexicon: each word carries one polarity, and none begins or ends with a
# character that the link trim removes.
LEX = [LexiconEntry("up", "word", 1.0, 1.0), LexiconEntry("mid", "word", 0.5, 0.5),
       LexiconEntry("flat", "word", 0.0, 0.0), LexiconEntry("sad", "word", -1.0, 1.0)]
WORD = {1.0: "up", 0.5: "mid", 0.0: "flat", -1.0: "sad"}

BATCHES = [
    [(1, 1.0), (4, 0.0), (5, 0.5)],
    [(9, 0.5), (3, -1.0)],
    [(12, 1.0)],
    [(13, 0.0)],
    [(2, 1.0), (21, 0.0)],
]


def write_batches(spark, folder):
    offset = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for sec, pol in batch:
            # A made-up post for the test.
            value = json.dumps({"created_at": "Mon Jan 01 00:00:00 +0000 2024", "text": WORD[pol],
                                "extended_tweet": {"entities": {"hashtags": [{"text": "h"}]}}})
            rows.append((b"1", value.encode(), "posts", 0, offset, T0 + timedelta(seconds=sec), 0))
            offset += 1
        path = f"{folder}/input/{i:03d}"
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for f in glob.glob(f"{path}/*"):
            os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))


def test_watermark_over_scripted_batches(spark, scratch):
    write_batches(spark, scratch)
    records = A.record_stream(spark, f"{scratch}/input/*", max_files_per_trigger=1)
    q = A.start_sentiment(records, LEX, f"{scratch}/results", f"{scratch}/checkpoint", A.BACKFILL)
    A.run_until_done(q)
    got = {(r.window_start, r.batch_id): (r.avg_polarity, r.mentions)
           for r in A.read_sentiment_results(spark, f"{scratch}/results").collect()}
    by_start = {k[0]: (k[1], v) for k, v in got.items()}
    assert set(by_start) == {T0, T0 + timedelta(seconds=5), T0 + timedelta(seconds=10)}
    assert by_start[T0][1] == (0.0, 3)
    assert by_start[T0 + timedelta(seconds=5)][1] == (0.5, 2)
    assert by_start[T0 + timedelta(seconds=10)][1] == (0.5, 2)
    assert by_start[T0][0] < by_start[T0 + timedelta(seconds=10)][0]
    dropped = sum(r["rows_dropped_by_watermark"] for r in A.watermark_report(q))
    assert dropped >= 1


def test_stream_equals_batch_on_closed_windows_and_restart_adds_nothing(spark, small_tables, scratch):
    from chatterlens.plans.posts import drop_incomplete, hashtag_sentiment

    first = S.stream_sentiment(spark, small_tables, scratch).collect()
    latest = drop_incomplete(spark, small_tables).agg(F.max("timestamp")).first()[0]
    batch = {(r.window_start, r.hashtag): (r.avg_polarity, r.mentions)
             for r in hashtag_sentiment(spark, small_tables).collect()
             if r.window_end <= latest - timedelta(seconds=5)}
    streamed = {(r.window_start, r.hashtag): (r.avg_polarity, r.mentions) for r in first}
    assert streamed.keys() == batch.keys()
    assert all(abs(streamed[k][0] - batch[k][0]) < 1e-9 and streamed[k][1] == batch[k][1] for k in batch)
    again = S.stream_sentiment(spark, small_tables, scratch).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_redelivered_batch_replaces_its_rows(spark, scratch):
    schema, table = "batch_id bigint, token string, count bigint", f"{scratch}/t"

    def batch(*rows):
        return spark.createDataFrame(rows, "token string, count bigint")

    def stored():
        return sorted((r.batch_id, r.token, r["count"]) for r in read_results(spark, table, schema).collect())

    assert stored() == []
    write_batch(batch(("a", 1), ("b", 2)), table, 3)
    write_batch(batch(("d", 4)), table, 4)
    write_batch(batch(("a", 5)), table, 3)
    assert stored() == [(3, "a", 5), (4, "d", 4)]
    # A write that stopped before its commit leaves part files without the marker.
    batch(("half", 0)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/batch_id=4/write=2")
    assert stored() == [(3, "a", 5), (4, "d", 4)]
    write_batch(batch(("e", 6)), table, 4)
    assert stored() == [(3, "a", 5), (4, "e", 6)]


def test_a_post_in_several_windows_is_tokenized_once(spark, scratch, monkeypatch):
    tokenize, given = A.K.token_documents_with, []

    def counted(posts, *rest):
        given.append(posts.count())
        return tokenize(posts, *rest)

    monkeypatch.setattr(A.K, "token_documents_with", counted)
    # Made-up posts, each in three windows.
    rows = [(T0 + timedelta(seconds=20 * w), T0 + timedelta(seconds=20 * w + 60), f"brand shoes {'abc'[n]}", None) for w in range(3) for n in range(3)]
    batch = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, text string, created_at string")
    stop_words = spark.createDataFrame([("a",)], "word string")
    A.topic_batch(spark, stop_words, scratch, A.stand_in_topics())(batch, 0)
    assert given == [3]
    found = {r["token"]: r["count"] for r in A.read_topic_results(spark, scratch).collect()}
    assert found == {"brand": 9, "shoe": 9, "b": 3, "c": 3}


def test_ingest_keeps_raw_values_of_non_posts_only(spark):
    # Made-up records.
    rows = [(None, v, "posts", 0, n, T0, 0) for n, v in enumerate([b'{"text": "up"}', b'{"limit": {"track": 1}}', b"{", None])]
    found = {r["offset"]: (r["kind"], r["value"] and bytes(r["value"])) for r in A.ingested_records(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert found == {0: ("post", None), 1: ("limit", rows[1][1]), 2: ("malformed", b"{"), 3: ("null", None)}


def test_ingest_quarantines_non_posts(spark, small_tables, scratch):
    posts = S.ingest_messages(spark, small_tables, scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.filter(F.col("kind") == "post").count() == 0
    kinds = {r.kind for r in quarantine.select("kind").distinct().collect()}
    assert kinds <= {"limit", "delete", "malformed", "empty", "null"}
    assert quarantine.filter((F.col("kind") == "null") != F.col("value").isNull()).count() == 0
    n = posts.count()
    assert S.ingest_messages(spark, small_tables, scratch).count() == n


def test_sentiment_plan_stays_in_the_jvm(spark, small_tables):
    records = S._records(spark, small_tables)
    stream = A.sentiment_stream(records, LEX)
    plan = stream._jdf.queryExecution().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
