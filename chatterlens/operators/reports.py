"""Dashboard reports over the result stores.

"Latest" means the greatest ``_id``; Spark compares binary values as unsigned
bytes left to right, which is exactly insert order, so ``orderBy(desc(_id))
.limit(n)`` plans as a ``TakeOrderedAndProject``: each task keeps its own top
``n`` and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.operators.windows import global_row_number
from chatterlens.sources.stores import flatten_sentiment_store

LATEST_ROWS = 60


def latest_rows(store: DataFrame, n: int = LATEST_ROWS) -> DataFrame:
    """The ``n`` rows with the greatest ``_id``."""
    return store.orderBy(F.desc("_id")).limit(n)


def latest_sentiment(store: DataFrame, n: int = LATEST_ROWS) -> DataFrame:
    return flatten_sentiment_store(latest_rows(store, n))


def latest_topics(store: DataFrame, n: int = LATEST_ROWS) -> DataFrame:
    return latest_rows(store, n).select("_id", "token", "count", "topic")


def sentiment_summary(latest: DataFrame) -> DataFrame:
    """Per hashtag: unweighted mean and sum of the stored window means, and their number."""
    return latest.groupBy("hashtag").agg(
        F.avg("avg_polarity").alias("avg_of_means"),
        F.sum("avg_polarity").alias("sum_of_means"),
        F.count(F.lit(1)).alias("windows"),
    )


def topic_matrix(latest: DataFrame, topics: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Tokens by topic number, summed counts; null where a token has no row for a topic."""
    pivoted = latest.groupBy("token").pivot("topic", list(topics)).agg(F.sum("count"))
    return pivoted.select(
        "token", *[F.col(str(t)).cast("long").alias(f"topic_{t}") for t in topics])


def relate_results(sentiment_store: DataFrame, topic_store: DataFrame) -> DataFrame:
    """Full outer join of the two stores on equal ``_id``."""
    s = flatten_sentiment_store(sentiment_store).withColumnRenamed("_id", "_sid")
    t = topic_store.select(F.col("_id").alias("_tid"), "token", "count", "topic")
    joined = s.join(t, s["_sid"] == t["_tid"], "full_outer")
    return joined.select(
        F.coalesce("_sid", "_tid").alias("_id"),
        "window_start", "window_end", "hashtag", "avg_polarity", "token", "count", "topic")


def _unsigned(b):
    return F.conv(F.hex(b), 16, 10).cast("long")


def decode_object_id(id_col: str = "_id") -> list:
    """inserted_at, writer and counter from a 12-byte id."""
    c = F.col(id_col)
    return [
        F.timestamp_seconds(_unsigned(F.substring(c, 1, 4))).alias("inserted_at"),
        F.lower(F.hex(F.substring(c, 5, 5))).alias("writer"),
        _unsigned(F.substring(c, 10, 3)).cast("int").alias("counter"),
    ]


def result_order_key(store: DataFrame) -> DataFrame:
    """Decode every id and rank rows by recency (1 = newest), without a one-task sort."""
    decoded = store.select("_id", *decode_object_id())
    ranked = global_row_number(decoded, [F.desc("_id")], "recency")
    return ranked.select("_id", "inserted_at", "writer", "counter", "recency")


def topic_continuity(store: DataFrame) -> DataFrame:
    """Each stored topic with the topic of its writer's previous batch that it shares most tokens with.

    A batch is the rows with one insert second and writer.  Groups that hold a token twice
    are rows inserted again after a restart, and are left out.
    """
    rows = store.select(*decode_object_id()[:2], "topic", "token")
    batch = ["inserted_at", "writer"]
    again = rows.groupBy(*batch, "token").count().filter("count > 1").select(*batch).distinct()
    rows = rows.join(again, batch, "left_anti")
    before = F.lag("inserted_at").over(Window.partitionBy("writer").orderBy("inserted_at"))
    batches = rows.select(*batch).distinct().withColumn("previous_at", before)
    topics = rows.groupBy(*batch, "topic").agg(F.count(F.lit(1)).alias("tokens"))
    earlier = rows.select(F.col("inserted_at").alias("previous_at"), "writer", "token", F.col("topic").alias("previous_topic"))
    common = rows.join(batches, batch).join(earlier, ["previous_at", "writer", "token"]).groupBy(
        *batch, "topic", "previous_topic").agg(F.count(F.lit(1)).alias("shared"))
    closest = common.groupBy(*batch, "topic").agg(F.max(F.struct("shared", (-F.col("previous_topic")).alias("minus"))).alias("best"))
    return topics.join(closest, [*batch, "topic"], "left").select(
        *batch, "topic", "tokens", (-F.col("best.minus")).cast("int").alias("previous_topic"),
        F.coalesce("best.shared", F.lit(0)).cast("long").alias("shared"))


def newest_per_key(rows: DataFrame, key: list[str], order: str, value: str) -> DataFrame:
    """For each key, the ``value`` of the row with the greatest ``order`` (a partial aggregate)."""
    return rows.groupBy(*key).agg(F.max_by(value, order).alias(value))


MERGE_KEY = ["window_start", "window_end", "hashtag"]
MERGED_SCHEMA = "window_start timestamp, window_end timestamp, hashtag string, avg_polarity double, mentions bigint, source string"


def stored_sentiment(store: DataFrame) -> DataFrame:
    """The newest stored row of each window and hashtag, as rows of the merged table."""
    rows = newest_per_key(flatten_sentiment_store(store), MERGE_KEY, "_id", "avg_polarity")
    return rows.select(*MERGE_KEY, "avg_polarity", F.lit(None).cast("long").alias("mentions"), F.lit("store").alias("source"))


def fresh_sentiment(fresh: DataFrame) -> DataFrame:
    """Freshly computed window sentiment as rows of the merged table."""
    return fresh.select(*MERGE_KEY, "avg_polarity", "mentions", F.lit("new").alias("source"))


def newer_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The new rows, and the old ones of other windows and hashtags."""
    return old.join(new, MERGE_KEY, "left_anti").unionByName(new)


def merge_sentiment(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert fresh window sentiment over the stored rows, one row per window and hashtag."""
    return newer_rows(stored_sentiment(stored), fresh_sentiment(fresh))
