"""Streaming jobs over the record table, drained once (backfill) and read back.

Each job streams ``messages`` from its first record with the declared record
schema, into result tables and checkpoints under a fresh run folder of the
session's shared checkpoint folder, waits until the stream has drained, and
returns what the sink holds.  Running the same job against an existing run
folder resumes from its checkpoint and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators.lookups import scoring_lexicon
from chatterlens.plans.posts import PARSED_RECORDS, SCORED_POSTS
from chatterlens.plans.topics import documents, stand_in
from chatterlens.operators import topics as L
from chatterlens.session import run_folder
from chatterlens.sources.stores import SENTIMENT_COLLECTION, TOPIC_RESULT_SCHEMA, ResultStore, read_results, write_batch
from chatterlens.sources.tables import read_table, table_glob
from chatterlens.operators import sentiment as S
from chatterlens.streaming import apps as A
from chatterlens.streaming import watch as M


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    path, base = table_glob(tables_dir, "messages")
    return A.record_stream(spark, path, base_path=base)


def stream_source(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every record read as a stream, unchanged."""
    base = folder or run_folder(spark, "stream_source")
    q = A.start_source_mirror(_records(spark, tables_dir), f"{base}/records",
                              f"{base}/checkpoint")
    A.run_until_done(q)
    return A.read_mirror(spark, f"{base}/records")


def ingest_messages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Posts table built from the record stream; non-posts land in quarantine."""
    base = folder or run_folder(spark, "ingest_messages")
    q = A.start_ingest(_records(spark, tables_dir), f"{base}/posts",
                       f"{base}/quarantine", f"{base}/checkpoint")
    A.run_until_done(q)
    return A.read_ingested_posts(spark, f"{base}/posts")


def _run_sentiment(spark: SparkSession, tables_dir: str, base: str,
                   trigger: A.Trigger = A.BACKFILL):
    lexicon = scoring_lexicon(read_table(spark, tables_dir, "lexicon"))
    q = A.start_sentiment(_records(spark, tables_dir), lexicon,
                          f"{base}/results", f"{base}/checkpoint", trigger)
    return q


PROGRESS_COLUMNS = "batch_id bigint, input_rows bigint, watermark string, rows_dropped_by_watermark bigint"


def write_progress(spark: SparkSession, query, path: str) -> None:
    """Store a drained query's per-batch progress: rows in, watermark, rows dropped late."""
    rows = [(r["batch_id"], r["input_rows"], r["watermark"], r["rows_dropped_by_watermark"])
            for r in A.watermark_report(query)]
    spark.createDataFrame(rows, PROGRESS_COLUMNS).write.mode("append").parquet(path)


def stream_sentiment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Closed 5-second hashtag windows, each appended once after it closes.

    Records behind the 5-second watermark are dropped; the count per batch
    goes to ``<folder>/progress``.
    """
    base = folder or run_folder(spark, "stream_sentiment")
    q = _run_sentiment(spark, tables_dir, base)
    A.run_until_done(q)
    write_progress(spark, q, f"{base}/progress")
    return A.read_sentiment_results(spark, f"{base}/results")


def sentiment_sink(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The sentiment results table after every batch has been delivered twice."""
    base = folder or run_folder(spark, "sentiment_sink")
    A.run_until_done(_run_sentiment(spark, tables_dir, base))
    stored = A.read_sentiment_results(spark, f"{base}/results")
    batches = [r.batch_id for r in stored.select("batch_id").distinct().collect()]
    for b in batches:
        write_batch(stored.filter(F.col("batch_id") == b), f"{base}/results", b)
    return A.read_sentiment_results(spark, f"{base}/results")


def stream_trigger(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The sentiment stream on a 5-second processing-time trigger, stopped once drained."""
    base = folder or run_folder(spark, "stream_trigger")
    q = _run_sentiment(spark, tables_dir, base, A.SENTIMENT_TRIGGER)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return A.read_sentiment_results(spark, f"{base}/results")


def stream_settings(spark: SparkSession, tables_dir: str, folder: str | None = None,
                    settings: A.SentimentSettings = A.SentimentSettings("30 seconds", "10 seconds", "20 seconds")) -> DataFrame:
    """The sentiment stream with other windows and another watermark."""
    base = folder or run_folder(spark, "stream_settings")
    lexicon = scoring_lexicon(read_table(spark, tables_dir, "lexicon"))
    A.run_until_done(A.start_sentiment(_records(spark, tables_dir), lexicon, f"{base}/results", f"{base}/checkpoint", A.BACKFILL, settings))
    return A.read_sentiment_results(spark, f"{base}/results").drop("batch_id")


def _run_topics(spark: SparkSession, tables_dir: str, results, checkpoint: str, report: A.TopicReport | None = None):
    stop = read_table(spark, tables_dir, "stop_words")
    return A.start_topics(spark, _records(spark, tables_dir), stop, results, checkpoint, A.BACKFILL, report=report)


def stream_topics(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Topic term counts of a new LDA model per micro-batch of closed windows."""
    base = folder or run_folder(spark, "stream_topics")
    A.run_until_done(_run_topics(spark, tables_dir, f"{base}/results", f"{base}/checkpoint"))
    return A.read_topic_results(spark, f"{base}/results")


def stream_topics_stand_in(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The topic stream with fixed topics from each batch's vocabulary instead of a fitted model."""
    base = folder or run_folder(spark, "stream_topics_stand_in")
    A.run_until_done(_run_topics(spark, tables_dir, f"{base}/results", f"{base}/checkpoint", A.stand_in_topics()))
    return A.read_topic_results(spark, f"{base}/results").drop("window_end")


def external_results(spark: SparkSession, tables_dir: str, store: ResultStore | None = None, folder: str | None = None) -> DataFrame:
    """Both analyses stored in a store given by its format and options; returns the stored sentiment."""
    base = folder or run_folder(spark, "external_results")
    store = store or ResultStore("orc", {"path": f"{base}/{{collection}}"})
    lexicon = scoring_lexicon(read_table(spark, tables_dir, "lexicon"))
    A.run_until_done(A.start_sentiment(_records(spark, tables_dir), lexicon, store, f"{base}/checkpoints/sentiment", A.BACKFILL),
                     _run_topics(spark, tables_dir, store, f"{base}/checkpoints/topics"))
    return store.read(spark, SENTIMENT_COLLECTION).select("window_start", "window_end", "hashtag", "avg_polarity")


def stream_publish_feed(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The topic that the running producer fills with posts that mention a tracked term."""
    base = folder or run_folder(spark, "stream_publish_feed")
    A.run_until_done(A.start_feed(_records(spark, tables_dir), read_table(spark, tables_dir, "tracked_terms"),
                                  f"{base}/topic", f"{base}/checkpoint", A.BACKFILL))
    return spark.read.parquet(f"{base}/topic")


def stream_feed_monitor(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Records, posts and the running total of every minute of the feed, and the silences between."""
    base = folder or run_folder(spark, "stream_feed_monitor")
    A.run_until_done(M.start_monitor(_records(spark, tables_dir), base, A.BACKFILL))
    return M.read_flow(spark, base)


def sentiment_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None,
                     settings: M.AlertSettings = M.AlertSettings()) -> DataFrame:
    """Minutes in which a hashtag's sentiment fell well below its own recent level."""
    base = folder or run_folder(spark, "sentiment_alerts")
    lexicon = scoring_lexicon(read_table(spark, tables_dir, "lexicon"))
    A.run_until_done(M.start_alerts(_records(spark, tables_dir), lexicon, base, A.BACKFILL, settings))
    return M.read_alerts(spark, base)


def stream_corrections(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Windows that late posts corrected: their sentiment as published and as it is now."""
    base = folder or run_folder(spark, "stream_corrections")
    lexicon = read_table(spark, tables_dir, "lexicon")
    score = lambda posts: S.score_posts_with_lexicon(posts, lexicon, A.RECORD_KEY)
    A.run_until_done(M.start_corrections(_records(spark, tables_dir), score, base, A.BACKFILL))
    return M.read_corrected(spark, base).where("late_mentions > 0")


def stream_both(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Both analyses from one source definition, running together until drained.

    Returns the number of stored rows of each analysis per batch.
    """
    base = folder or run_folder(spark, "stream_both")
    records = _records(spark, tables_dir)
    lexicon = scoring_lexicon(read_table(spark, tables_dir, "lexicon"))
    sq = A.start_sentiment(records, lexicon, f"{base}/sentiment/results",
                           f"{base}/sentiment/checkpoint", A.BACKFILL)
    stop = read_table(spark, tables_dir, "stop_words")
    tq = A.start_topics(spark, records, stop, f"{base}/topics/results", f"{base}/topics/checkpoint", A.BACKFILL)
    A.run_until_done(sq, tq)
    s = A.read_sentiment_results(spark, f"{base}/sentiment/results").groupBy("batch_id").count()
    t = A.read_topic_results(spark, f"{base}/topics/results").groupBy("batch_id").count()
    return (s.select(F.lit("sentiment").alias("analysis"), "batch_id", F.col("count").alias("rows"))
            .unionByName(t.select(F.lit("topics").alias("analysis"), "batch_id",
                                  F.col("count").alias("rows"))))


def topic_sink(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stand-in topic counts written as one batch, then delivered again."""
    base = folder or run_folder(spark, "topic_sink")
    docs, listed = stand_in(spark, tables_dir)
    counts = L.topic_token_counts(docs, listed)
    latest = documents(spark, tables_dir, ["timestamp"]).agg(F.max("timestamp").alias("m")).first()["m"]
    batch = counts.withColumn("window_end", F.lit(latest))
    for _ in range(2):
        write_batch(batch, f"{base}/results", 0)
    return read_results(spark, f"{base}/results", TOPIC_RESULT_SCHEMA)


LATE_DATA_COLUMNS = "analysis string, batch_id bigint, input_rows bigint, watermark string, " \
    "rows_dropped_by_watermark bigint"


def late_data_report(spark: SparkSession, source: str, base_path: str | None, lexicon_dir: str,
                     folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Run both watermarked analyses over a record stream and report late drops per batch.

    The sentiment windows use a 5-second watermark and the topic windows a
    1-minute one; records arriving behind a watermark are dropped from state
    and counted in the query progress, which this report lists batch by batch.
    """
    lexicon = scoring_lexicon(read_table(spark, lexicon_dir, "lexicon"))
    records = A.record_stream(spark, source, max_files_per_trigger, base_path)
    sq = A.start_sentiment(records, lexicon, f"{folder}/sentiment/results",
                           f"{folder}/sentiment/checkpoint", A.BACKFILL)
    tq = A.start_topic_windows(records, f"{folder}/topics/results", f"{folder}/topics/checkpoint",
                               A.BACKFILL)
    A.run_until_done(sq, tq)
    rows = [("sentiment", *[r[k] for k in ("batch_id", "input_rows", "watermark",
                                            "rows_dropped_by_watermark")])
            for r in A.watermark_report(sq)]
    rows += [("topics", *[r[k] for k in ("batch_id", "input_rows", "watermark",
                                         "rows_dropped_by_watermark")])
             for r in A.watermark_report(tq)]
    return spark.createDataFrame(rows, LATE_DATA_COLUMNS)


# DuckDB SQL stating what the streams that watch the feed hold once all records have arrived.
FEED_FLOW_SQL = PARSED_RECORDS.rstrip() + """,
minutes AS (SELECT time_bucket(INTERVAL 1 minute, "timestamp") AS window_start, count(*) AS records,
                   count(*) FILTER (kind = 'post') AS posts
            FROM posts WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT window_start, window_start + INTERVAL 1 minute AS window_end, records, posts,
       sum(records) OVER (ORDER BY window_start)::BIGINT AS running_total,
       coalesce(date_diff('minute', lag(window_start) OVER (ORDER BY window_start), window_start) - 1, 0) AS silent_minutes
FROM minutes
"""

_COMPLETE = """,
complete AS (SELECT partition, "offset", "timestamp", hashtags, polarity FROM scored
             WHERE "timestamp" IS NOT NULL AND created_at IS NOT NULL AND hashtags IS NOT NULL)"""

SENTIMENT_ALERTS_SQL = SCORED_POSTS.rstrip() + _COMPLETE + """,
minutes AS (SELECT time_bucket(INTERVAL 1 minute, "timestamp") AS window_start, hashtag, count(*) AS mentions, sum(polarity) AS total
            FROM (SELECT "timestamp", unnest(hashtags) AS hashtag, polarity FROM complete) GROUP BY 1, 2),
measured AS (SELECT *, total / mentions AS avg_polarity, sum(total) OVER before / sum(mentions) OVER before AS baseline
             FROM minutes WINDOW before AS (PARTITION BY hashtag ORDER BY window_start
                                            RANGE BETWEEN INTERVAL 10 minute PRECEDING AND INTERVAL 1 minute PRECEDING))
SELECT window_start, window_start + INTERVAL 1 minute AS window_end, hashtag, mentions, avg_polarity, baseline
FROM measured WHERE mentions >= 5 AND baseline - avg_polarity > 0.3 + 1e-9
  AND window_start + INTERVAL 1 minute <= (SELECT max("timestamp") - INTERVAL 5 second FROM complete)
"""

CORRECTED_SENTIMENT_SQL = SCORED_POSTS.rstrip() + _COMPLETE + """,
placed AS (SELECT *, time_bucket(INTERVAL 5 second, "timestamp") AS window_start,
                  max("timestamp") OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM complete),
mentions AS (SELECT window_start, coalesce(latest >= window_start + INTERVAL 10 second, false) AS late, unnest(hashtags) AS hashtag, polarity
             FROM placed)
SELECT window_start, window_start + INTERVAL 5 second AS window_end, hashtag, count(*) AS mentions,
       count(*) FILTER (late) AS late_mentions, avg(polarity) FILTER (NOT late) AS published_polarity, avg(polarity) AS avg_polarity
FROM mentions GROUP BY window_start, hashtag HAVING count(*) FILTER (late) > 0
"""
