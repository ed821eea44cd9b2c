"""Streams that watch the feed while it runs: its flow, sentiment alerts, and corrections by late posts.

Each keeps its tables in one folder, beside the checkpoint of its query.  They can be read at any
time, and a batch that is delivered again after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.lexicon import LexiconEntry
from chatterlens.operators import records as R
from chatterlens.operators import sentiment as S
from chatterlens.operators import windows as W
from chatterlens.session import checkpoint
from chatterlens.sources.partitions import PartitionedTable
from chatterlens.sources.stores import read_batch_before, read_results, write_batch
from chatterlens.streaming.apps import RECORD_KEY, SENTIMENT_TRIGGER, SentimentSettings, Trigger, parsed_stream, sentiment_stream, start_query

WINDOW_KEY = ["window_start", "window_end"]


# --- the flow of records -----------------------------------------------------

FLOW_SCHEMA = "batch_id bigint, window_start timestamp, window_end timestamp, records bigint, posts bigint"


def start_monitor(records: DataFrame, folder: str, trigger: Trigger = SENTIMENT_TRIGGER) -> StreamingQuery:
    """Count the records and posts of every minute as they arrive, however late.

    A record is known by its partition and offset, which stay in the query's state for good.
    Every batch stores what it adds to each minute.
    """
    kinds = parsed_stream(records).select(*RECORD_KEY, "timestamp", "kind").dropDuplicates(RECORD_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(F.window("timestamp", W.MINUTE).alias("w")).agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("kind") == "post").alias("posts"))
        write_batch(added.select("w.start", "w.end", "records", "posts").toDF(*WINDOW_KEY, "records", "posts"), f"{folder}/flow", batch_id)

    return start_query(kinds, "feed_monitor", f"{folder}/checkpoint", trigger, write)


def read_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Records and posts per minute, the running total, and the minutes of silence before each.

    There is one row per minute, so their order is no work for more than one task.
    """
    minutes = read_results(spark, f"{folder}/flow", FLOW_SCHEMA).groupBy(*WINDOW_KEY).agg(
        F.sum("records").alias("records"), F.sum("posts").alias("posts"))
    silence = F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_end").over(Window.orderBy("window_start")))
    return W.running_totals(minutes, "records", "window_start", "running_total").withColumn(
        "silent_minutes", F.coalesce(F.floor(silence / 60), F.lit(0)))


# --- alerts ------------------------------------------------------------------

@dataclass(frozen=True)
class AlertSettings:
    """When a hashtag is reported: ``least_mentions`` in a minute, with a mean polarity more than
    ``gap`` below that of the ``baseline_minutes`` before."""

    gap: float = 0.3
    least_mentions: int = 5
    baseline_minutes: int = 10


#: Means that differ by the gap exactly may come out this much further apart.
ROUNDING = 1e-9

ALERT_SCHEMA = "batch_id bigint, window_start timestamp, window_end timestamp, hashtag string, mentions bigint, avg_polarity double, baseline double"
MINUTE_SCHEMA = "window_start timestamp, window_end timestamp, hashtag string, avg_polarity double, mentions bigint"


def alerts(minutes: DataFrame, settings: AlertSettings = AlertSettings()) -> DataFrame:
    """The rows of ``minutes`` (hashtag sentiment per minute) that fall below their baseline.

    Every mention counts once in a baseline.  A hashtag has one row per minute, so the window
    over it holds few rows however often it is mentioned.
    """
    seconds = F.unix_seconds("window_start")
    before = Window.partitionBy("hashtag").orderBy(seconds).rangeBetween(-60 * settings.baseline_minutes, -1)
    baseline = F.sum(F.col("avg_polarity") * F.col("mentions")).over(before) / F.sum("mentions").over(before)
    fallen = F.col("baseline") - F.col("avg_polarity") > settings.gap + ROUNDING
    return minutes.withColumn("baseline", baseline).where(fallen & (F.col("mentions") >= settings.least_mentions)).select(
        *WINDOW_KEY, "hashtag", "mentions", "avg_polarity", "baseline")


def start_alerts(records: DataFrame, lexicon: list[LexiconEntry] | DataFrame, folder: str,
                 trigger: Trigger = SENTIMENT_TRIGGER, settings: AlertSettings = AlertSettings()) -> StreamingQuery:
    """Append an alert for every hashtag that falls below its own recent level, once its minute has closed.

    A batch hands the minutes that later baselines need to the next one.
    """
    minutes = sentiment_stream(records, lexicon, SentimentSettings(window=W.MINUTE))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed = batch.select(*WINDOW_KEY, "hashtag", "avg_polarity", "mentions", F.lit(True).alias("_new"))
        recent = read_batch_before(spark, f"{folder}/recent", batch_id, MINUTE_SCHEMA).withColumn("_new", F.lit(False))
        known = checkpoint(recent.unionByName(closed))
        start = F.unix_seconds("window_start")
        first_new, last = known.agg(F.min(F.when(F.col("_new"), start)), F.max(start)).first()
        found = alerts(known.drop("_new"), settings)
        # Minutes close in order: those before the batch's first one were reported by earlier batches.
        write_batch(found.where(start >= F.lit(first_new)), f"{folder}/alerts", batch_id)
        needed = start >= F.lit(last) - 60 * settings.baseline_minutes
        write_batch(known.where(needed).drop("_new"), f"{folder}/recent", batch_id)

    return start_query(minutes, "sentiment_alerts", f"{folder}/checkpoint", trigger, write)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_results(spark, f"{folder}/alerts", ALERT_SCHEMA).drop("batch_id")


# --- corrections -------------------------------------------------------------

LATEST_SCHEMA = "partition int, latest timestamp"
LATE_SCHEMA = ("batch_id bigint, partition int, offset bigint, timestamp timestamp, "
               "hashtags array<string>, polarity double, latest timestamp")
CORRECTED_SCHEMA = ("window_start timestamp, window_end timestamp, hashtag string, mentions bigint, late_mentions bigint, "
                    "in_time_total double, late_total double, batch_id bigint")


def corrected_windows(folder: str) -> PartitionedTable:
    """The stored windows, kept by ten minutes, so that a late post rewrites few of them."""
    return PartitionedTable(f"{folder}/windows", CORRECTED_SCHEMA, F.floor(F.unix_seconds("window_start") / 600))


def add_to_windows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored windows with the mentions of a batch added; those that have them already stay as they are."""
    key = [*WINDOW_KEY, "hashtag"]
    have = stored.select(*key, F.col("batch_id").alias("_has"))
    missing = new.join(have, (new.hashtag == have.hashtag) & (new.window_start == have.window_start) & (have["_has"] >= new.batch_id), "left_anti")
    sums = [F.sum(c).alias(c) for c in ("mentions", "late_mentions", "in_time_total", "late_total")]
    return stored.unionByName(missing.select(stored.columns)).groupBy(*key).agg(*sums, F.max("batch_id").alias("batch_id"))


def start_corrections(records: DataFrame, score: Callable[[DataFrame], DataFrame], folder: str,
                      trigger: Trigger = SENTIMENT_TRIGGER, late_after: int = 5) -> StreamingQuery:
    """Keep hashtag sentiment per 5-second window, and correct it by posts that come after its publication.

    ``score`` adds the polarity to posts.  A window counts as published for a partition
    once a complete post there is ``late_after`` seconds past its end.  Posts after that
    are late: they change the stored window and are kept in a table of their own.
    Partitions must arrive in the order of their offsets.
    """
    posts = R.drop_incomplete(parsed_stream(records).select(*R.POST_COLUMNS)).dropDuplicates(RECORD_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scored = checkpoint(score(batch).select(*RECORD_KEY, "timestamp", "hashtags", "polarity"))
        before = read_batch_before(spark, f"{folder}/latest", batch_id, LATEST_SCHEMA)
        carried = before.withColumnRenamed("latest", "_carried")
        seen = W.latest_before(scored, ["hashtags", "polarity"]).join(carried, "partition", "left")
        window = F.window("timestamp", S.SENTIMENT_WINDOW)
        placed = seen.withColumn("latest", F.greatest("latest", "_carried")).drop("_carried").withColumn("w", window)
        behind = F.unix_micros("latest") - F.unix_micros("w.end") >= late_after * 1_000_000
        placed = checkpoint(placed.withColumn("late", F.coalesce(behind, F.lit(False))))

        late = placed.where("late").drop("w", "late")
        write_batch(late, f"{folder}/late_posts", batch_id)
        newest = before.union(scored.select("partition", F.col("timestamp").alias("latest")))
        write_batch(newest.groupBy("partition").agg(F.max("latest").alias("latest")), f"{folder}/latest", batch_id)
        mentions = placed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                 F.explode("hashtags").alias("hashtag"), "polarity", "late")
        sums = mentions.groupBy(*WINDOW_KEY, "hashtag").agg(
            F.count(F.lit(1)).alias("mentions"), F.count_if("late").alias("late_mentions"),
            F.sum(F.when(F.col("late"), 0.0).otherwise(F.col("polarity"))).alias("in_time_total"),
            F.sum(F.when(F.col("late"), F.col("polarity")).otherwise(0.0)).alias("late_total"))
        corrected_windows(folder).merge(sums.withColumn("batch_id", F.lit(batch_id).cast("long")), add_to_windows)

    return start_query(posts, "sentiment_corrections", f"{folder}/checkpoint", trigger, write)


def read_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """All stored windows: mentions, the late ones, mean polarity as published and as corrected."""
    in_time = F.col("mentions") - F.col("late_mentions")
    published = F.when(in_time > 0, F.col("in_time_total") / in_time)
    return corrected_windows(folder).read(spark).select(
        *WINDOW_KEY, "hashtag", "mentions", "late_mentions", published.alias("published_polarity"),
        ((F.col("in_time_total") + F.col("late_total")) / F.col("mentions")).alias("avg_polarity"))


def read_late_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that came after their window was published; their number can be read while the stream runs."""
    return read_results(spark, f"{folder}/late_posts", LATE_SCHEMA)
