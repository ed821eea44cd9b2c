"""Sentiment operators: score posts, then aggregate per hashtag and window.

Posts are scored once, before the hashtag fan-out, so a post with many tags is
scored a single time.  Aggregations are algebraic (count, sum, avg, sketches),
so Spark combines them map-side; a hot hashtag such as a promotion account's
tag is reduced per task before the shuffle instead of piling into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions.lexicon import (
    DEFAULT_NEGATOR_FACTOR,
    INTENSIFIER,
    NEGATOR,
    WORD,
    LexiconEntry,
    lexicon_table,
    scores_of_entries,
    sentiment_scores,
)
from chatterlens.functions.text import clean_text, letter_tokens

SENTIMENT_WINDOW = "5 seconds"
TREND_WINDOW = "1 minute"


def score_column(text: Column, entries: list[LexiconEntry]) -> Column:
    return sentiment_scores(text, lexicon_table(entries))


def score_text(df: DataFrame, entries: list[LexiconEntry], text_col: str = "text",
               prefix: str = "") -> DataFrame:
    """Add ``polarity`` and ``subjectivity`` of a text column."""
    s = score_column(F.col(text_col), entries)
    return df.withColumns({
        f"{prefix}polarity": s.getField("polarity"),
        f"{prefix}subjectivity": s.getField("subjectivity"),
    })


def score_posts(posts: DataFrame, entries: list[LexiconEntry]) -> DataFrame:
    """Add text_cleaned and its polarity and subjectivity, as the sentiment analysis does."""
    cleaned = posts.withColumn("text_cleaned", clean_text("text"))
    return score_text(cleaned, entries, "text_cleaned")


def hashtag_mentions(scored_posts: DataFrame) -> DataFrame:
    """One row per hashtag element of each post, carrying the post's polarity."""
    return scored_posts.select(
        "timestamp", F.explode("hashtags").alias("hashtag"), "polarity")


def window_hashtag_sentiment(mentions: DataFrame, duration: str = SENTIMENT_WINDOW, slide: str | None = None) -> DataFrame:
    """Mean polarity and mention count per event-time window (a new one every ``slide``) and hashtag."""
    agg = mentions.groupBy(F.window("timestamp", duration, slide).alias("w"), "hashtag").agg(
        F.avg("polarity").alias("avg_polarity"),
        F.count(F.lit(1)).alias("mentions"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "hashtag", "avg_polarity", "mentions",
    )


#: A post's own time, such as ``Mon Mar 02 09:00:27 +0000 2026``; the weekday is not checked.
CREATED_AT = r"^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})\z"


def sentiment_by_created_at(mentions: DataFrame, seconds: int = 5) -> DataFrame:
    """Mean polarity per hashtag and window of the posts' own time, and how far record time is off.

    ``mentions`` has created_at, timestamp, hashtag and polarity; those without a valid
    created_at are left out.  ``moved`` counts mentions whose record time lies in another window.
    """
    written = F.try_to_timestamp(F.nullif(F.regexp_extract("created_at", CREATED_AT, 1), F.lit("")), F.lit("MMM dd HH:mm:ss Z yyyy"))
    timed = mentions.withColumn("written", written).filter(F.col("written").isNotNull())
    window_of = lambda t: F.floor(F.unix_micros(t) / (seconds * 1_000_000))
    lag = (F.unix_micros("timestamp") - F.unix_micros("written")) / 1_000_000
    agg = timed.groupBy(F.window("written", f"{seconds} seconds").alias("w"), "hashtag").agg(
        F.avg("polarity").alias("avg_polarity"),
        F.count(F.lit(1)).alias("mentions"),
        F.count_if(window_of(F.col("timestamp")) != window_of(F.col("written"))).alias("moved"),
        F.avg(lag).alias("avg_lag_seconds"),
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "hashtag", "avg_polarity", "mentions", "moved", "avg_lag_seconds")


def hashtag_reach(mentions: DataFrame) -> DataFrame:
    """How many authors carry each hashtag, the busiest one's share, and polarity by mention and by author.

    Mentions without an ``author_id`` are left out.  They are first combined for each
    author, so a promoted hashtag is one row for each account when it is counted.
    """
    by_author = mentions.filter(F.col("author_id").isNotNull()).groupBy("hashtag", "author_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("polarity").alias("total"))
    return by_author.groupBy("hashtag").agg(
        F.sum("n").alias("mentions"),
        F.count(F.lit(1)).alias("authors"),
        (F.max("n") / F.sum("n")).alias("top_author_share"),
        (F.sum("total") / F.sum("n")).alias("avg_polarity"),
        F.avg(F.col("total") / F.col("n")).alias("author_avg_polarity"),
    )


def top_hashtags(window_sentiment: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned hashtags of each window (ties by hashtag)."""
    w = Window.partitionBy("window_start").orderBy(F.desc("mentions"), F.asc("hashtag"))
    ranked = window_sentiment.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "window_start", "window_end", "rank", "hashtag", "mentions", "avg_polarity")


def hashtag_trends(mentions: DataFrame, duration: str = TREND_WINDOW) -> DataFrame:
    """Per hashtag and window: mentions, mean polarity, change from the window before."""
    along = Window.partitionBy("hashtag").orderBy("window_start")
    adjoins = F.lag("window_end").over(along) == F.col("window_start")
    before = F.when(adjoins, F.lag("mentions").over(along)).otherwise(F.lit(0))
    return window_hashtag_sentiment(mentions, duration).select(
        "window_start", "window_end", "hashtag", "mentions", "avg_polarity",
        (F.col("mentions") - before).alias("mentions_change"),
    )


def polarity_quantiles(mentions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of mention polarity per hashtag.

    ``percentile_approx`` is a mergeable sketch, so the rank error stays within
    ``n / accuracy`` however skewed the hashtags are.
    """
    q = F.percentile_approx("polarity", [0.5, 0.9], accuracy)
    return mentions.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("mentions"), q.alias("_q")).select(
        "hashtag", "mentions",
        F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))


def top_mentioned(mentions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned hashtags overall, with their mention counts.

    Counting is a partial aggregate over the distinct hashtags, so its state
    is bounded by the hashtag vocabulary and the counts are exact; the top-k
    is a ``TakeOrderedAndProject`` with no global sort.
    """
    counts = mentions.groupBy("hashtag").agg(F.count(F.lit(1)).cast("double").alias("est_mentions"))
    return counts.orderBy(F.desc("est_mentions"), F.asc("hashtag")).limit(k)


def _entries_table(lexicon: DataFrame) -> DataFrame:
    """``_t``, a lower-cased term, and ``_e``, its entry as the scoring expressions take it."""
    code = F.when(F.col("kind") == "word", WORD).when(F.col("kind") == "intensifier", INTENSIFIER).when(F.col("kind") == "negator", NEGATOR)
    factor = F.coalesce(F.col("factor"), F.when(code == NEGATOR, DEFAULT_NEGATOR_FACTOR).otherwise(1.0))
    return lexicon.filter(code.isNotNull()).select(
        F.lower("term").alias("_t"), F.struct(code.alias("kind"), "polarity", "subjectivity", factor.alias("factor")).alias("_e"))


def score_posts_of_stream(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``timestamp``, ``hashtags`` and ``polarity`` of a stream's posts, for a lexicon too large to embed.

    Tokens meet the lexicon in a join and are gathered again by record, which also drops copies
    of it.  A post waits in the state until the watermark of ``posts`` has passed its time.
    """
    record = ["timestamp", "partition", "offset", "hashtags"]
    tokens = posts.select(*record, F.posexplode_outer(letter_tokens(clean_text("text"))).alias("_i", "_t"))
    found = tokens.join(_entries_table(lexicon), "_t", "left")
    gathered = found.groupBy(*record).agg(F.array_sort(F.collect_set(F.struct("_i", "_e"))).alias("_entries"))
    return gathered.select("timestamp", "hashtags", scores_of_entries(F.col("_entries._e"))["polarity"].alias("polarity"))


def score_text_by_join(df: DataFrame, lexicon: DataFrame, key: list[str], text_col: str = "text",
                       prefix: str = "") -> DataFrame:
    """The same scores as ``score_text`` for a lexicon too large to embed in a plan.

    Tokens are exploded with their positions and joined with the lexicon; the
    two entries before each token come from a window over the record's own
    tokens (one short post per group); hits are averaged per record and
    joined back, so records without hits score 0.0.
    """
    lex = _entries_table(lexicon).select(
        "_t", F.col("_e.kind").alias("_k"), F.col("_e.polarity").alias("_p"),
        F.col("_e.subjectivity").alias("_s"), F.col("_e.factor").alias("_f"))
    # Copies of a record share its key and text; each text is tokenized once.
    texts = df.filter(F.col(text_col).isNotNull()).select(*key, text_col).distinct()
    toks = texts.select(*key, F.posexplode(letter_tokens(F.col(text_col))).alias("_i", "_t"))
    e = toks.join(lex, "_t", "left")
    w = Window.partitionBy(*key).orderBy("_i")
    e = e.select(*key, "_k", "_p", "_s",
                 F.lag("_k", 1).over(w).alias("_k1"), F.lag("_f", 1).over(w).alias("_f1"),
                 F.lag("_k", 2).over(w).alias("_k2"), F.lag("_f", 2).over(w).alias("_f2"))
    mult = F.when(F.col("_k1") == INTENSIFIER, F.col("_f1")).otherwise(F.lit(1.0))
    neg = (F.when(F.col("_k1") == NEGATOR, F.col("_f1"))
           .when((F.col("_k1") == INTENSIFIER) & (F.col("_k2") == NEGATOR), F.col("_f2"))
           .otherwise(F.lit(1.0)))
    clamp = lambda x, lo, hi: F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))
    hits = e.filter(F.col("_k") == WORD).select(
        *key, (clamp(F.col("_p") * mult, -1.0, 1.0) * neg).alias("_hp"),
        clamp(F.col("_s") * mult, 0.0, 1.0).alias("_hs"))
    per_record = hits.groupBy(*key).agg(F.avg("_hp").alias("_ap"), F.avg("_hs").alias("_as"))
    out = df.join(per_record, key, "left")
    present = F.col(text_col).isNotNull()
    return out.withColumns({
        f"{prefix}polarity": F.when(present, F.coalesce("_ap", F.lit(0.0))),
        f"{prefix}subjectivity": F.when(present, F.coalesce("_as", F.lit(0.0))),
    }).drop("_ap", "_as")


def score_with_lexicon(df: DataFrame, lexicon: DataFrame, key: list[str], text_col: str = "text",
                       prefix: str = "") -> DataFrame:
    """Score with the lexicon embedded when it fits the plan bound, else by a join."""
    from chatterlens.operators.lookups import LookupTooLarge, lexicon_entries

    try:
        entries = lexicon_entries(lexicon)
    except LookupTooLarge:
        return score_text_by_join(df, lexicon, key, text_col, prefix)
    return score_text(df, entries, text_col, prefix)


def score_posts_with_lexicon(posts: DataFrame, lexicon: DataFrame, key: list[str]) -> DataFrame:
    """``score_posts`` for a lexicon table of any size."""
    cleaned = posts.withColumn("text_cleaned", clean_text("text"))
    return score_with_lexicon(cleaned, lexicon, key, "text_cleaned")
