"""Streams that watch the feed: equal results however records arrive, and after restarts."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chatterlens.operators import sentiment as S
from chatterlens.operators.lookups import lexicon_entries
from chatterlens.plans import streams
from chatterlens.sources.tables import MESSAGE_SCHEMA, read_messages, read_table
from chatterlens.streaming import apps as A
from chatterlens.streaming import watch as M
from test_feed_and_stores import arrive

T0 = datetime(2026, 3, 2, 9, 0, 0)


def rounded(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def in_turn(spark, scratch, start, *arrivals):
    """Run a stream over each of the arrivals, stopping it in between."""
    for number, records in enumerate(arrivals):
        arrive(records, scratch, number)
        A.run_until_done(start(A.record_stream(spark, f"{scratch}/input/*", max_files_per_trigger=1)))


def thirds(messages):
    """Records in three arrivals, each partition in the order of its offsets."""
    ends = messages.groupBy("partition").agg(F.max("offset").alias("last"))
    cut = messages.join(ends, "partition").withColumn("_n", F.floor(3 * F.col("offset") / (F.col("last") + 1)))
    return [cut.where(F.col("_n") == n).select(*messages.columns) for n in range(3)]


def test_flow_counts_on_after_restarts(spark, small_tables, scratch):
    messages = read_messages(spark, small_tables)
    again = messages.where("offset < 50")
    in_turn(spark, scratch, lambda records: M.start_monitor(records, scratch, A.BACKFILL), *reversed(thirds(messages)), again)
    assert rounded(M.read_flow(spark, scratch)) == rounded(streams.stream_feed_monitor(spark, small_tables))


def test_silent_minutes(spark, scratch):
    rows = [(None, b"{}", "t", 0, n, T0 + timedelta(seconds=s), 0) for n, s in enumerate([10, 50, 185])]
    in_turn(spark, scratch, lambda records: M.start_monitor(records, scratch, A.BACKFILL), spark.createDataFrame(rows, MESSAGE_SCHEMA))
    got = M.read_flow(spark, scratch).orderBy("window_start").select("records", "posts", "running_total", "silent_minutes")
    assert [tuple(r) for r in got.collect()] == [(2, 2, 2, 0), (1, 1, 3, 2)]


def test_late_posts_correct_their_window_once(spark, small_tables, scratch):
    small_tables = small_tables.replace("sf0.001", "sf0.01")  # the smallest tables have no late post with hashtags
    lexicon = lexicon_entries(read_table(spark, small_tables, "lexicon"))
    start = lambda records: M.start_corrections(records, lambda posts: S.score_posts(posts, lexicon), scratch, A.BACKFILL)
    messages = read_messages(spark, small_tables)
    in_turn(spark, scratch, start, *thirds(messages))
    corrected = M.read_corrected(spark, scratch)
    expected = rounded(streams.stream_corrections(spark, small_tables))
    assert expected and rounded(corrected.where("late_mentions > 0")) == expected
    assert M.read_late_posts(spark, scratch).select(F.sum(F.size("hashtags"))).first()[0] == sum(r[4] for r in expected)
    # A batch delivered again finds itself in the windows.
    table = M.corrected_windows(scratch)
    stored = table.read(spark)
    newest = stored.where(F.col("batch_id") == stored.agg(F.max("batch_id")).first()[0])
    table.merge(newest, M.add_to_windows)
    assert rounded(M.read_corrected(spark, scratch)) == rounded(corrected)


def post(offset, seconds, tag, text):
    """A made-up record: a post with one hashtag."""
    value = {"id": offset, "created_at": "x", "text": text, "extended_tweet": {"entities": {"hashtags": [{"text": tag}]}}}
    return (None, json.dumps(value).encode(), "t", 0, offset, T0 + timedelta(seconds=seconds), 0)


@pytest.mark.parametrize("gap,expected", [(0.3, [(5, 0.0, 0.5)]), (0.5, [])])
def test_alerts_over_batches(spark, scratch, gap, expected):
    lexicon = spark.createDataFrame([("fine", 0.5, 0.5, "word", None)], "term string, polarity double, subjectivity double, kind string, factor double")
    first = [post(n, 6 * n, "bag", "fine") for n in range(10)] + [post(10, 70, "bag", "plain")]
    second = [post(11 + n, 80 + n, "bag", "plain") for n in range(4)] + [post(20, 200, "hat", "plain")]
    settings = M.AlertSettings(gap=gap)
    start = lambda records: M.start_alerts(records, lexicon_entries(lexicon), scratch, A.BACKFILL, settings)
    in_turn(spark, scratch, start, *(spark.createDataFrame(rows, MESSAGE_SCHEMA) for rows in (first, second)))
    assert [tuple(r) for r in M.read_alerts(spark, scratch).select("mentions", "avg_polarity", "baseline").collect()] == expected
