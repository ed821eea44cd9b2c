"""Command line: publish the keyword-filtered feed, or run the streaming analyses.

    python -m chatterlens.cli publish --tables DIR --topic NAME [--out PATH | --kafka SERVERS] [--follow]
    python -m chatterlens.cli sentiment --tables DIR --results PATH [--checkpoint PATH]
    python -m chatterlens.cli topics --tables DIR --results PATH [--checkpoint PATH]
    python -m chatterlens.cli both --tables DIR --checkpoint PATH --store FORMAT --store-option NAME=VALUE ...
    python -m chatterlens.cli monitor | alerts | corrections --tables DIR --results PATH

``publish --follow`` keeps running and publishes posts as they arrive.  With ``--store``, results
go to the collections sentiment_analysis and topic_modelling of a store such as a database;
``{collection}`` in an option stands for the collection's name.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from chatterlens.operators.lookups import scoring_lexicon
from chatterlens.operators.publish import write_to_topic
from chatterlens.operators.sentiment import score_posts_with_lexicon
from chatterlens.plans.posts import publish_feed
from chatterlens.sources.stores import ResultStore
from chatterlens.sources.tables import read_kafka_stream, read_table, table_glob
from chatterlens.streaming import apps as A
from chatterlens.streaming import watch as M


def _session() -> SparkSession:
    # RocksDB keeps the ids of published records on disk instead of in memory.
    return (SparkSession.builder.appName("chatterlens")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.streaming.stateStore.providerClass",
                    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider").getOrCreate())


def _records(spark: SparkSession, args, topic: str):
    if args.kafka:
        return read_kafka_stream(spark, args.kafka, topic)
    path, base = table_glob(args.tables, "messages")
    return A.record_stream(spark, path, base_path=base)


def _option(text: str) -> tuple[str, str]:
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"{text} is not NAME=VALUE")
    return name, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatterlens")
    sub = parser.add_subparsers(dest="command", required=True)

    pub = sub.add_parser("publish", help="keyword-filter the feed and publish it to a topic")
    pub.add_argument("--tables", required=True)
    pub.add_argument("--topic", required=True, help="target topic name")
    pub.add_argument("--out", help="topic folder for a file-based topic")
    pub.add_argument("--kafka", help="Kafka bootstrap servers")
    pub.add_argument("--follow", action="store_true", help="run until stopped, publishing posts as they arrive")
    pub.add_argument("--source-topic", default="style_posts", help="Kafka topic to follow")
    pub.add_argument("--checkpoint", help="where a followed feed keeps its state (default: beside the topic folder)")
    pub.add_argument("--once", action="store_true", help="with --follow: stop when all available posts are published")

    sentiment, topics = A.SentimentSettings(), A.TopicSettings()
    for name in ("sentiment", "topics", "both"):
        p = sub.add_parser(name, help=f"run the {name} stream")
        p.add_argument("--tables", required=True)
        p.add_argument("--results", help="folder for the result tables")
        p.add_argument("--store", metavar="FORMAT", help="write results to a store of this Spark format instead")
        p.add_argument("--store-option", type=_option, action="append", default=[], metavar="NAME=VALUE")
        p.add_argument("--checkpoint", help="default: within the results folder")
        p.add_argument("--kafka", help="read the topic from these Kafka bootstrap servers")
        p.add_argument("--topic", default="style_posts")
        p.add_argument("--once", action="store_true", help="drain what is available and stop")
        if name != "topics":
            p.add_argument("--sentiment-window", default=sentiment.window)
            p.add_argument("--sentiment-slide", default=sentiment.slide, help="default: windows don't overlap")
            p.add_argument("--sentiment-watermark", default=sentiment.watermark)
        if name != "sentiment":
            p.add_argument("--topic-window", default=topics.window)
            p.add_argument("--topic-slide", default=topics.slide)
            p.add_argument("--topic-watermark", default=topics.watermark)
            p.add_argument("--vocabulary", type=int, default=topics.vocab_size, help="greatest number of terms")
            p.add_argument("--min-documents", type=int, default=topics.min_df, help="documents that a term must be in")
            p.add_argument("--topic-count", type=int, default=topics.topics)

    alerts = M.AlertSettings()
    for name, what in (("monitor", "count records and posts per minute"), ("alerts", "report hashtags whose sentiment falls"),
                       ("corrections", "correct published sentiment by late posts")):
        p = sub.add_parser(name, help=what)
        p.add_argument("--tables", required=True)
        p.add_argument("--results", required=True, help="folder for the tables and the checkpoint")
        p.add_argument("--kafka", help="read the topic from these Kafka bootstrap servers")
        p.add_argument("--topic", default="style_posts")
        p.add_argument("--once", action="store_true", help="drain what is available and stop")
        if name == "alerts":
            p.add_argument("--gap", type=float, default=alerts.gap, help="how far below its baseline")
            p.add_argument("--least-mentions", type=int, default=alerts.least_mentions)
            p.add_argument("--baseline-minutes", type=int, default=alerts.baseline_minutes)
    return parser


def _publish(spark: SparkSession, args) -> None:
    target = args.topic if args.kafka else (args.out or args.topic)

    def show(total: int) -> None:
        print(f"published {total} records to {args.topic}", flush=True)

    if args.follow:
        terms = read_table(spark, args.tables, "tracked_terms")
        trigger = A.BACKFILL if args.once else A.Trigger()
        query = A.start_feed(_records(spark, args, args.source_topic), terms, target,
                             args.checkpoint or f"{target}_checkpoint", trigger, args.kafka)
        A.report_published(query, show)
        A.run_until_done(query)
        return
    records = publish_feed(spark, args.tables)
    write_to_topic(records, target, "kafka" if args.kafka else "parquet", args.kafka)
    show(records.agg({"published": "max"}).first()[0] or 0)


def _analyse(spark: SparkSession, args) -> None:
    store = ResultStore(args.store, dict(args.store_option)) if args.store else None
    checkpoint = args.checkpoint or f"{args.results}/_checkpoints"
    records = _records(spark, args, args.topic)
    queries = []
    if args.command in ("sentiment", "both"):
        lexicon = scoring_lexicon(read_table(spark, args.tables, "lexicon"))
        queries.append(A.start_sentiment(
            records, lexicon, store or f"{args.results}/sentiment", f"{checkpoint}/sentiment",
            A.BACKFILL if args.once else A.SENTIMENT_TRIGGER,
            A.SentimentSettings(args.sentiment_window, args.sentiment_slide, args.sentiment_watermark)))
    if args.command in ("topics", "both"):
        stop = read_table(spark, args.tables, "stop_words")
        queries.append(A.start_topics(
            spark, records, stop, store or f"{args.results}/topics", f"{checkpoint}/topics",
            A.BACKFILL if args.once else A.TOPIC_TRIGGER,
            A.TopicSettings(args.topic_window, args.topic_slide, args.topic_watermark,
                            args.vocabulary, args.min_documents, args.topic_count)))
    if args.once:
        A.run_until_done(*queries)
    else:
        spark.streams.awaitAnyTermination()


def _watch(spark: SparkSession, args) -> None:
    records, trigger = _records(spark, args, args.topic), A.BACKFILL if args.once else A.SENTIMENT_TRIGGER
    if args.command == "monitor":
        query = M.start_monitor(records, args.results, trigger)
    else:
        lexicon = read_table(spark, args.tables, "lexicon")
        if args.command == "alerts":
            settings = M.AlertSettings(args.gap, args.least_mentions, args.baseline_minutes)
            query = M.start_alerts(records, scoring_lexicon(lexicon), args.results, trigger, settings)
        else:
            query = M.start_corrections(records, lambda posts: score_posts_with_lexicon(posts, lexicon, A.RECORD_KEY), args.results, trigger)
    A.run_until_done(query)


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "publish":
        _publish(_session(), args)
        return 0
    if args.command in ("monitor", "alerts", "corrections"):
        _watch(_session(), args)
        return 0
    if not args.results and not (args.store and args.checkpoint):
        parser.error("give --results, or --store with --checkpoint")
    _analyse(_session(), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
