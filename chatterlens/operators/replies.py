"""Who answers whom: threads of replies, and the accounts that others listen to.

Both follow links between posts.  A step is a join over the links that are still open, and its
result is checkpointed, so that plans stay short and a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.session import checkpoint

DAMPING = 0.85


def first_posts(posts: DataFrame, columns: list[str]) -> DataFrame:
    """``post_id`` and ``columns`` of the first record of every post id (by time, partition, offset)."""
    first = F.min(F.struct("timestamp", "partition", "offset", *columns)).alias("first")
    found = posts.filter((F.col("kind") == "post") & F.col("post_id").isNotNull())
    return found.groupBy("post_id").agg(first).select("post_id", *[F.col(f"first.{c}").alias(c) for c in columns])


def thread_starts(replies: DataFrame) -> DataFrame:
    """``post_id``, ``start`` and ``steps`` up to it for the replies ``post_id``, ``answered_id`` of a thread.

    Every post that is answered but no reply itself starts a thread.  Replies in a circle, and
    those below one, are left out.  An open reply looks twice as far up in each step, so the
    number of steps grows with the logarithm of the deepest thread.
    """
    links = replies.select("post_id", F.col("answered_id").alias("up"), F.lit(1).alias("steps"))
    above = replies.select(F.col("post_id").alias("up"), F.lit(True).alias("open"))
    marked = checkpoint(links.join(above, "up", "left").select("post_id", "up", "steps", F.coalesce("open", F.lit(False)).alias("open")))
    done, waiting = [marked.where("not open")], marked.where("open")
    left, before = waiting.count(), None
    # Threads have replies at every depth: if a step closes none, only circles are left.
    while left and left != before:
        known = done[0]
        for more in done[1:]:
            known = known.union(more)
        higher = known.union(waiting).select(F.col("post_id").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), "open")
        met = checkpoint(waiting.drop("open").join(higher, "up").select("post_id", F.col("_up").alias("up"), (F.col("steps") + F.col("_steps")).alias("steps"), "open"))
        done.append(met.where("not open"))
        waiting = met.where("open")
        left, before = waiting.count(), left
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found.select("post_id", F.col("up").alias("start"), "steps")


def reply_threads(posts: DataFrame) -> DataFrame:
    """Size, depth and mean polarity of the replies under each post that began a thread.

    ``posts`` has post_id (unique), answered_id and polarity (null without text).  A reply to a
    post that ``posts`` lacks starts a thread of its own.
    """
    posts = checkpoint(posts.select("post_id", "answered_id", "polarity"))
    held = posts.select(F.col("post_id").alias("answered_id"))
    replies = posts.join(held, "answered_id", "left_semi")
    placed = thread_starts(replies).join(posts.select("post_id", "polarity"), "post_id")
    threads = placed.groupBy("start").agg(
        F.count(F.lit(1)).alias("replies"), F.max("steps").cast("int").alias("depth"), F.avg("polarity").alias("reply_polarity"))
    return threads.withColumnRenamed("start", "post_id").join(posts, "post_id").select(
        "post_id", "replies", "depth", "polarity", "reply_polarity")


def votes(posts: DataFrame) -> DataFrame:
    """``voter``, ``account`` and how many ``votes``: posts by the one that answer the other."""
    given = posts.where("author_id <> answered_id")
    return given.groupBy(F.col("author_id").alias("voter"), F.col("answered_id").alias("account")).agg(F.count(F.lit(1)).alias("votes"))


def influence(given: DataFrame, damping: float = DAMPING, precision: float = 1e-9) -> DataFrame:
    """PageRank of all accounts of ``votes``, with the votes that each got and from how many others.

    Accounts without votes of their own spread their influence evenly, as the random jump does.
    Both only scale the result, so every account starts with a weight of 1, passes on what it
    got last, and all are divided by their sum in the end.  Once no account is passed more than
    ``precision``, no result can grow by a larger share than that.
    """
    given = checkpoint(given)
    cast = given.groupBy("voter").agg(F.sum("votes").alias("cast"))
    shares = checkpoint(given.join(cast, "voter").select("voter", "account", (damping * F.col("votes") / F.col("cast")).alias("share")))
    start = given.select(F.col("voter").alias("account")).union(given.select("account")).distinct()
    passed: Column = F.sum(F.col("share") * F.col("weight")).alias("weight")
    newest = checkpoint(start.withColumn("weight", F.lit(1.0)))
    weights, greatest = newest, 1.0
    while greatest is not None and greatest > precision:
        got = newest.withColumnRenamed("account", "voter").join(shares, "voter")
        newest = checkpoint(got.groupBy("account").agg(passed))
        weights = weights.union(newest)
        greatest = newest.agg(F.max("weight")).first()[0]
    total = checkpoint(weights.groupBy("account").agg(F.sum("weight").alias("weight")))
    everything = total.agg(F.sum("weight")).first()[0] or 1.0
    got = given.groupBy("account").agg(F.sum("votes").alias("replies"), F.count(F.lit(1)).alias("repliers"))
    return total.join(got, "account", "left").select(
        F.col("account").alias("account_id"),
        F.coalesce("replies", F.lit(0)).alias("replies"),
        F.coalesce("repliers", F.lit(0)).alias("repliers"),
        (F.col("weight") / everything).alias("influence"))
