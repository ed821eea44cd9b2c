"""The streaming applications: source mirror, ingest, sentiment and topics.

All jobs read the record topic from its earliest record with the declared
record schema (a Kafka topic, or a folder of Parquet files offline), keep
their offsets in a checkpoint, and write through ``foreachBatch`` into tables
partitioned by ``batch_id``.  A batch that is delivered again after a restart
overwrites its own partition, so restarts never add rows.

Event time is the record timestamp.  The sentiment stream holds 5-second
windows until the watermark (5 s behind the latest complete post) passes their
end, then emits each window once.  The topic stream de-duplicates posts per
1-minute window sliding by 20 s (watermark 1 minute) and fits a new LDA model
on every micro-batch of closed windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.lexicon import LexiconEntry
from chatterlens.operators import publish as P
from chatterlens.operators import records as R
from chatterlens.operators import sentiment as S
from chatterlens.operators import tokens as K
from chatterlens.operators import topics as L
from chatterlens.operators import windows as W
from chatterlens.sources.stores import (
    SENTIMENT_COLLECTION,
    SENTIMENT_RESULT_SCHEMA,
    TOPIC_COLLECTION,
    TOPIC_RESULT_SCHEMA,
    ResultStore,
    read_results,
    write_batch,
)
from chatterlens.sources.tables import MESSAGE_SCHEMA, read_message_stream

RECORD_KEY = ["partition", "offset"]


@dataclass(frozen=True)
class SentimentSettings:
    """Windows of the sentiment stream (a new one every ``slide``) and how late a record may be."""

    window: str = S.SENTIMENT_WINDOW
    slide: str | None = None
    watermark: str = "5 seconds"


@dataclass(frozen=True)
class TopicSettings:
    """Windows of the topic stream, how late a record may be, and the size of its models."""

    window: str = L.WINDOW_LENGTH
    slide: str = L.WINDOW_SLIDE
    watermark: str = "1 minute"
    vocab_size: int = L.VOCAB_SIZE
    min_df: int = L.MIN_DF
    topics: int = L.TOPICS


@dataclass(frozen=True)
class Trigger:
    """How often a query runs: a processing-time interval, or drain once and stop."""

    processing_time: str | None = None
    available_now: bool = False

    def kwargs(self) -> dict:
        if self.available_now:
            return {"availableNow": True}
        if self.processing_time:
            return {"processingTime": self.processing_time}
        return {}


BACKFILL = Trigger(available_now=True)
SENTIMENT_TRIGGER = Trigger(processing_time="5 seconds")
TOPIC_TRIGGER = Trigger(processing_time="20 seconds")


def parsed_stream(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parsed post fields of a record stream (one row per delivered record)."""
    return R.parsed_records(records, carry)


def start_query(df: DataFrame, name: str, checkpoint: str, trigger: Trigger,
           batch_fn: Callable[[DataFrame, int], None], mode: str = "append") -> StreamingQuery:
    """Start a query that hands each of its micro-batches to ``batch_fn``."""
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(batch_fn))
    kw = trigger.kwargs()
    if kw:
        writer = writer.trigger(**kw)
    return writer.start()


# --- source mirror and ingest ------------------------------------------------

def start_source_mirror(records: DataFrame, out_path: str, checkpoint: str,
                        trigger: Trigger = BACKFILL) -> StreamingQuery:
    """Copy every record, unchanged, into a Parquet table (exactly-once file sink)."""
    writer = (records.select(*MESSAGE_SCHEMA.fieldNames()).writeStream
              .queryName("source_mirror").format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    kw = trigger.kwargs()
    if kw:
        writer = writer.trigger(**kw)
    return writer.start()


def read_mirror(spark: SparkSession, out_path: str) -> DataFrame:
    """The mirrored records, one row per (partition, offset)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out_path).distinct()


INGEST_POST_SCHEMA = ("partition int, offset bigint, timestamp timestamp, created_at string, "
                      "text string, hashtags array<string>")
INGEST_POST_COLUMNS = ["partition", "offset", "timestamp", "created_at", "text", "hashtags"]


def ingested_records(batch: DataFrame) -> DataFrame:
    """The post columns and kind of every record, and the ``value`` of those that are no posts."""
    value = F.when(F.col("kind") != "post", F.col("value")).alias("value")
    return R.parsed_records(batch, carry=("value",)).select(*INGEST_POST_COLUMNS, "kind", value)


def ingest_batch(posts_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """Write one micro-batch: posts to the posts table, everything else to quarantine."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ingested_records(batch).persist()
        try:
            posts = R.distinct_records(parsed.filter(F.col("kind") == "post").select(*INGEST_POST_COLUMNS))
            write_batch(posts, posts_path, batch_id)
            others = R.distinct_records(parsed.filter(F.col("kind") != "post").select(
                "partition", "offset", "timestamp", "kind", "value"))
            write_batch(others, quarantine_path, batch_id)
        finally:
            parsed.unpersist()
    return write


def start_ingest(records: DataFrame, posts_path: str, quarantine_path: str, checkpoint: str,
                 trigger: Trigger = BACKFILL) -> StreamingQuery:
    """Parse the record stream into a posts table and a quarantine table."""
    return start_query(records, "ingest_messages", checkpoint, trigger,
                  ingest_batch(posts_path, quarantine_path))


def read_ingested_posts(spark: SparkSession, posts_path: str) -> DataFrame:
    """The posts table, one row per record, whatever batches re-delivered it."""
    return read_results(spark, posts_path, INGEST_POST_SCHEMA).distinct()


# --- sentiment ---------------------------------------------------------------

def sentiment_stream(records: DataFrame, lexicon: list[LexiconEntry] | DataFrame,
                     settings: SentimentSettings = SentimentSettings()) -> DataFrame:
    """Closed hashtag windows of a record stream (append mode).

    ``lexicon`` holds the entries to embed in the plan, or is a table to join with.
    """
    complete = R.drop_incomplete(parsed_stream(records).select(
        "partition", "offset", "timestamp", "created_at", "text", "hashtags"))
    timed = complete.withWatermark("timestamp", settings.watermark)
    if isinstance(lexicon, DataFrame):
        scored = S.score_posts_of_stream(timed, lexicon)
    else:
        scored = S.score_posts(timed.dropDuplicatesWithinWatermark(RECORD_KEY), lexicon)
    return S.window_hashtag_sentiment(S.hashtag_mentions(scored), settings.window, settings.slide)


def batch_writer(results: str | ResultStore, collection: str, key: list[str]) -> Callable[[DataFrame, int], None]:
    """Stores micro-batches in a results folder, or in ``collection`` of a store where ``key`` names a row of a batch."""
    if isinstance(results, ResultStore):
        return results.batch_writer(collection, key)
    return lambda batch, batch_id: write_batch(batch, results, batch_id)


def start_sentiment(records: DataFrame, lexicon: list[LexiconEntry] | DataFrame, results: str | ResultStore,
                    checkpoint: str, trigger: Trigger = SENTIMENT_TRIGGER,
                    settings: SentimentSettings = SentimentSettings()) -> StreamingQuery:
    """Run the sentiment analysis into a results folder or the store's collection ``sentiment_analysis``."""
    if isinstance(results, ResultStore):
        results.create(records.sparkSession, SENTIMENT_COLLECTION)
    return start_query(sentiment_stream(records, lexicon, settings), "stream_sentiment", checkpoint, trigger,
                  batch_writer(results, SENTIMENT_COLLECTION, ["window_start", "window_end", "hashtag"]))


def read_sentiment_results(spark: SparkSession, results_path: str) -> DataFrame:
    return read_results(spark, results_path, SENTIMENT_RESULT_SCHEMA)


# --- topics ------------------------------------------------------------------

def topic_window_stream(records: DataFrame, settings: TopicSettings = TopicSettings()) -> DataFrame:
    """Sliding-window de-duplicated posts of a record stream (append mode).

    The watermark follows all records, so notices close windows too.
    """
    parsed = parsed_stream(records.withWatermark("timestamp", settings.watermark))
    posts = R.with_text(parsed.select("partition", "offset", "timestamp", "created_at", "text"))
    return L.window_dedup(posts.dropDuplicatesWithinWatermark(RECORD_KEY), settings.window, settings.slide)


#: Reports the terms of a batch's topics: from (session, documents, key columns) to
#: (token, count, topic) rows, or None without a vocabulary.
TopicReport = Callable[[SparkSession, DataFrame, list[str]], "DataFrame | None"]


def fitted_topics(settings: TopicSettings = TopicSettings(), seed: int = L.SEED) -> TopicReport:
    """A new LDA model for every batch."""
    return lambda spark, docs, keys: L.fitted_topic_counts(
        spark, docs, keys, settings.vocab_size, settings.min_df, seed, settings.topics)


def stand_in_topics(settings: TopicSettings = TopicSettings()) -> TopicReport:
    """Fixed topics from the batch's vocabulary, for checking counts without a model."""
    def report(spark: SparkSession, docs: DataFrame, keys: list[str]) -> DataFrame:
        vocabulary = L.vocabulary(docs, settings.vocab_size, settings.min_df)
        return L.topic_token_counts(docs, L.stand_in_topics(vocabulary, k=settings.topics))
    return report


def topic_batch(spark: SparkSession, stop_words: DataFrame, results: str | ResultStore,
                report: TopicReport) -> Callable[[DataFrame, int], None]:
    """Report the topics of a micro-batch of closed windows and store their term counts.

    A post is in several windows, but each text is tokenized once.
    """
    keys = ["window_start", "window_end", "text", "created_at"]
    store = batch_writer(results, TOPIC_COLLECTION, ["token"])

    def write(batch: DataFrame, batch_id: int) -> None:
        windows = batch.select(*keys).persist()
        texts = K.token_documents_with(windows.select("text").distinct(), stop_words, ["text"], ["text"])
        docs = windows.join(texts, "text").select(*keys, "tokens").persist()
        try:
            latest = docs.agg(F.max("window_end").alias("m")).first()["m"]
            if latest is None:
                return
            counts = report(spark, docs, keys)
            if counts is not None:
                store(counts.withColumn("window_end", F.lit(latest)), batch_id)
        finally:
            docs.unpersist()
            windows.unpersist()
    return write


def start_topics(spark: SparkSession, records: DataFrame, stop_words: DataFrame, results: str | ResultStore,
                 checkpoint: str, trigger: Trigger = TOPIC_TRIGGER, settings: TopicSettings = TopicSettings(),
                 report: TopicReport | None = None) -> StreamingQuery:
    """Run the topic analysis into a results folder or the store's collection ``topic_modelling``."""
    if isinstance(results, ResultStore):
        results.create(spark, TOPIC_COLLECTION)
    return start_query(topic_window_stream(records, settings), "stream_topics", checkpoint, trigger,
                  topic_batch(spark, stop_words, results, report or fitted_topics(settings)))


def read_topic_results(spark: SparkSession, results_path: str) -> DataFrame:
    return read_results(spark, results_path, TOPIC_RESULT_SCHEMA)


# --- publishing --------------------------------------------------------------

def feed_stream(records: DataFrame, terms: DataFrame, key: str | None = P.PRODUCER_KEY) -> DataFrame:
    """Outgoing records for the posts of a record stream that mention a tracked term, each once.

    A record is known by its partition and offset, which stay in the query's state for good:
    however far apart copies arrive, and after any restart, it is published once.
    """
    posts = parsed_stream(records, carry=("value",)).filter((F.col("kind") == "post") & F.col("text").isNotNull())
    kept = W.matching_texts(posts, terms, [*RECORD_KEY, "value"]).dropDuplicates(RECORD_KEY)
    return P.outgoing_records(kept, key)


def start_feed(records: DataFrame, terms: DataFrame, topic: str, checkpoint: str,
               trigger: Trigger = Trigger(), kafka_servers: str | None = None) -> StreamingQuery:
    """Publish posts that mention a tracked term as they arrive, until stopped.

    ``topic`` is a folder, which gets each record exactly once, or a Kafka topic, which may
    get the records of an interrupted batch again.
    """
    feed = feed_stream(records, terms)
    if kafka_servers:
        writer = (feed.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic))
    else:
        writer = feed.writeStream.format("parquet").option("path", topic)
    return writer.queryName("publish_feed").option("checkpointLocation", checkpoint).trigger(
        **(trigger.kwargs() or {"processingTime": "0 seconds"})).start()


def published_total(query: StreamingQuery) -> int:
    """How many records a feed has published since its first start, by its latest progress."""
    progress = query.lastProgress
    return sum(op["numRowsTotal"] for op in progress["stateOperators"]) if progress else 0


def report_published(query: StreamingQuery, show: Callable[[int], None], every: float = 10.0) -> None:
    """Pass the running count of a feed to ``show`` whenever it has grown, until the query ends."""
    shown, running = -1, True
    while running:
        running = not query.awaitTermination(every)
        total = published_total(query)
        if total > shown:
            show(total)
            shown = total


# --- helpers -----------------------------------------------------------------

def record_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                  base_path: str | None = None) -> DataFrame:
    """The one source definition both analyses share."""
    return read_message_stream(spark, source, max_files_per_trigger, base_path)


def run_until_done(*queries: StreamingQuery) -> None:
    """Wait for drain-once queries to stop; re-raise a failure of any of them."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")


def watermark_report(query: StreamingQuery) -> list[dict]:
    """Per micro-batch: input rows, watermark and rows dropped as late by each stateful step."""
    out = []
    for p in query.recentProgress:
        dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))
        out.append({
            "batch_id": p.get("batchId"),
            "input_rows": p.get("numInputRows"),
            "watermark": p.get("eventTime", {}).get("watermark"),
            "rows_dropped_by_watermark": dropped,
        })
    return out


def topic_window_counts_batch(results_path: str) -> Callable[[DataFrame, int], None]:
    """Store the number of distinct posts of each closed topic window."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("posts"))
        write_batch(counts, results_path, batch_id)
    return write


def start_topic_windows(records: DataFrame, results_path: str, checkpoint: str,
                        trigger: Trigger = TOPIC_TRIGGER, settings: TopicSettings = TopicSettings()) -> StreamingQuery:
    """The topic stream's window de-duplication alone, storing per-window post counts."""
    return start_query(topic_window_stream(records, settings), "topic_windows", checkpoint, trigger,
                  topic_window_counts_batch(results_path))
