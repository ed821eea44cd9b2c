"""Jobs over the record topic: decoding, parsing, cleaning, keywords, sentiment.

Every job takes ``(spark, tables_dir)``: the folder holding ``messages`` and
the lookup tables as Parquet.  Records count once per (partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions import text as T
from chatterlens.operators import windows as W
from chatterlens.operators import associations as N
from chatterlens.operators import records as R
from chatterlens.operators import publish as P
from chatterlens.operators import replies as C
from chatterlens.operators import sentiment as S
from chatterlens.session import checkpoint, run_folder
from chatterlens.sources.partitions import PartitionedTable, all_rows
from chatterlens.sources.tables import read_messages, read_table

KEY = ["partition", "offset"]


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post columns of every delivered row; jobs de-duplicate their own narrow output."""
    return R.post_fields(read_messages(spark, tables_dir))


def _posts_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.with_text(_posts(spark, tables_dir))


def _lexicon_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def _text_step(spark: SparkSession, tables_dir: str, fn, out: str = "text_out") -> DataFrame:
    return R.distinct_records(
        _posts_with_text(spark, tables_dir).select(*KEY, fn(F.col("text")).alias(out)))


# --- records -----------------------------------------------------------------

def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's value as UTF-8 text next to its record time."""
    return R.decode_messages(read_messages(spark, tables_dir))


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post fields (record time, created_at, text, hashtags) of every record."""
    return R.parse_posts(read_messages(spark, tables_dir))


def nested_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hashtag text members under the extended part of every JSON object."""
    return R.nested_entities(read_messages(spark, tables_dir))


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag lists (null when none) of every JSON object."""
    return R.extract_hashtags(read_messages(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts complete enough for the sentiment analysis."""
    return R.distinct_records(R.drop_incomplete(_posts(spark, tables_dir)))


def validate_messages(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Kind of every record and the post fields it lacks.

    Non-post records are written to a quarantine table, and the number of
    records of each kind to a report table beside it (``<quarantine>_kinds``).
    """
    classified = R.classify_messages(read_messages(spark, tables_dir))
    target = quarantine_path or run_folder(spark, "quarantine")
    fixed = checkpoint(classified)
    fixed.filter(F.col("kind") != "post").write.mode("errorifexists").parquet(target)
    R.kind_counts(fixed).write.mode("errorifexists").parquet(f"{target}_kinds")
    return fixed


def record_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of records of each kind."""
    return R.kind_counts(R.classify_messages(read_messages(spark, tables_dir)))


def dedup_messages(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """One row per post id with its first record and the number of copies seen.

    The records are merged into a ledger of (post id, partition, offset), kept by ranges of
    post ids.  A run reads and rewrites only the ranges of its own posts, and one over the
    same records adds nothing.
    """
    schema = "post_id bigint, partition int, offset bigint, timestamp timestamp"
    ledger = PartitionedTable(ledger_path or run_folder(spark, "post_ledger"), schema, R.id_range())
    ledger.merge(R.post_id_records(read_messages(spark, tables_dir)), all_rows)
    return R.first_records(ledger.read(spark))


def purge_deleted_posts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Add the posts of ``messages`` to a stored table, and remove all that a delete notice names.

    Notices are stored too, since one may come before its post.  Both tables are kept by
    ranges of post ids, and a run rewrites only the ranges of its own posts and notices.
    """
    base = folder or run_folder(spark, "stored_posts")
    stored = PartitionedTable(f"{base}/posts", "partition int, offset bigint, post_id bigint, timestamp timestamp, "
                              "created_at string, text string, hashtags array<string>", R.id_range())
    notices = PartitionedTable(f"{base}/notices", "post_id bigint", R.id_range())
    posts, named = R.posts_and_deletions(read_messages(spark, tables_dir))
    notices.merge(named, all_rows)
    touched = stored.parts_of(named)
    known = notices.read(spark, touched | stored.parts_of(posts))
    stored.merge(posts, lambda old, new: R.without_deleted(all_rows(old, new), known), touched)
    return stored.read(spark)


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than 5 s behind an earlier record of their partition."""
    recs = R.distinct_records(read_messages(spark, tables_dir).select("partition", "offset", "timestamp"))
    return W.late_records(recs, 5.0)


def ingest_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per minute and the running total."""
    recs = R.distinct_records(read_messages(spark, tables_dir).select("partition", "offset", "timestamp"))
    return W.ingest_counts(recs)


# --- text cleaning -----------------------------------------------------------

def strip_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_step(spark, tables_dir, T.strip_links)


def strip_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_step(spark, tables_dir, T.strip_mentions)


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_step(spark, tables_dir, T.strip_punctuation)


def strip_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_step(spark, tables_dir, T.strip_numbers)


def strip_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_step(spark, tables_dir, T.strip_hashtags)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_step(spark, tables_dir, T.clean_text, "text_cleaned")


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text and created_at: the two columns the topic analysis keeps."""
    return R.distinct_records(_posts_with_text(spark, tables_dir).select(
        *KEY, T.clean_text("text").alias("text_cleaned"), "created_at"))


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag occurrence, with its 1-based position."""
    tagged = R.extract_hashtags(read_messages(spark, tables_dir))
    return tagged.select(*KEY, F.posexplode("hashtags").alias("pos", "hashtag")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")).select(*KEY, "pos", "hashtag")


def split_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text split at the literal delimiter 't_end', one row per piece."""
    pieces = R.distinct_records(_posts_with_text(spark, tables_dir).select(
        *KEY, F.split("text", "t_end", -1).alias("_pieces")))
    return pieces.select(*KEY, F.posexplode("_pieces").alias("pos", "segment")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")).select(*KEY, "pos", "segment")


# --- keywords ----------------------------------------------------------------

def track_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning a tracked term, with the matching terms."""
    return W.track_terms(_posts_with_text(spark, tables_dir), read_table(spark, tables_dir, "tracked_terms"))


def keyword_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per tracked term and minute."""
    matches = W.term_mentions(_posts_with_text(spark, tables_dir), read_table(spark, tables_dir, "tracked_terms"),
                              [*KEY, "timestamp"])
    return W.keyword_counts(matches)


def sentiment_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cleaned-text polarity of the posts mentioning each tracked term, per minute."""
    scored = S.score_posts_with_lexicon(_posts_with_text(spark, tables_dir),
                                        _lexicon_table(spark, tables_dir), KEY)
    matches = W.term_mentions(scored, read_table(spark, tables_dir, "tracked_terms"), [*KEY, "timestamp", "polarity"])
    return W.keyword_counts(matches, {"avg_polarity": F.avg("polarity")})


def term_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags that go with each tracked term, and how far above chance."""
    return N.term_associations(_posts(spark, tables_dir), read_table(spark, tables_dir, "tracked_terms"))


def _post_records(spark: SparkSession, tables_dir: str, terms: DataFrame | None = None) -> DataFrame:
    """Post records with their raw value bytes, one row per record.

    With ``terms``, only records whose text mentions one of them; the match
    runs per delivered row, before copies are dropped.
    """
    columns = [*KEY, "timestamp", "value"]
    rows = R.parsed_records(read_messages(spark, tables_dir), carry=("value",)).filter(
        F.col("kind") == "post")
    if terms is not None:
        rows = W.matching_texts(R.with_text(rows), terms, columns)
    return R.distinct_records(rows.select(*columns))


def publish_messages(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Publish every post record under the constant key; returns what the topic folder then holds."""
    target = topic or run_folder(spark, "published_messages")
    P.write_to_topic(P.outgoing_records(_post_records(spark, tables_dir)), target)
    return spark.read.parquet(target)


def publish_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning a tracked term, as outgoing records with the running delivery count."""
    return P.feed(_post_records(spark, tables_dir, read_table(spark, tables_dir, "tracked_terms")))


# --- sentiment ---------------------------------------------------------------

def polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity in [-1, 1] of each post's raw text."""
    posts = _posts_with_text(spark, tables_dir)
    scored = S.score_with_lexicon(posts, _lexicon_table(spark, tables_dir), KEY)
    return R.distinct_records(scored.select(*KEY, "polarity"))


def subjectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjectivity in [0, 1] of each post's raw text."""
    posts = _posts_with_text(spark, tables_dir)
    scored = S.score_with_lexicon(posts, _lexicon_table(spark, tables_dir), KEY)
    return R.distinct_records(scored.select(*KEY, "subjectivity"))


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text with its polarity and subjectivity."""
    scored = S.score_posts_with_lexicon(_posts_with_text(spark, tables_dir),
                                        _lexicon_table(spark, tables_dir), KEY)
    return R.distinct_records(scored.select(*KEY, "text_cleaned", "polarity", "subjectivity"))


def _mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    complete = R.drop_incomplete(_posts(spark, tables_dir))
    scored = S.score_posts_with_lexicon(complete, _lexicon_table(spark, tables_dir), KEY)
    once = R.distinct_records(scored.select(*KEY, "timestamp", "hashtags", "polarity"))
    return S.hashtag_mentions(once)


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean post polarity per hashtag in each 5-second event-time window."""
    return S.window_hashtag_sentiment(_mentions(spark, tables_dir), S.SENTIMENT_WINDOW)


def hashtag_sentiment_by_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean polarity per hashtag and 5-second window of the posts' own time."""
    complete = R.drop_incomplete(_posts(spark, tables_dir))
    scored = S.score_posts_with_lexicon(complete, _lexicon_table(spark, tables_dir), KEY)
    once = R.distinct_records(scored.select(*KEY, "timestamp", "created_at", "hashtags", "polarity"))
    return S.sentiment_by_created_at(once.withColumn("hashtag", F.explode("hashtags")))


def hashtag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts behind each hashtag, and its polarity when every account counts once."""
    parsed = R.parsed_records(read_messages(spark, tables_dir), integers={"author_id": "user.id"})
    complete = R.drop_incomplete(parsed.select(*R.POST_COLUMNS, "author_id"))
    scored = S.score_posts_with_lexicon(complete, _lexicon_table(spark, tables_dir), KEY)
    once = R.distinct_records(scored.select(*KEY, "author_id", "hashtags", "polarity"))
    return S.hashtag_reach(once.withColumn("hashtag", F.explode("hashtags")))


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most mentioned hashtags of each 5-second window."""
    return S.top_hashtags(hashtag_sentiment(spark, tables_dir), 10)


def hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag and minute: mentions, mean polarity, change from the minute before."""
    return S.hashtag_trends(_mentions(spark, tables_dir), S.TREND_WINDOW)


def approx_polarity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of mention polarity per hashtag."""
    return S.polarity_quantiles(_mentions(spark, tables_dir))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most mentioned hashtags over the whole table."""
    complete = R.distinct_records(R.drop_incomplete(_posts(spark, tables_dir)).select(*KEY, "hashtags"))
    mentions = complete.select(F.explode("hashtags").alias("hashtag"))
    return S.top_mentioned(mentions, 10)


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete posts per 5-second window."""
    complete = R.drop_incomplete(_posts(spark, tables_dir))
    return W.window_counts(R.distinct_records(complete.select(*KEY, "timestamp")), W.TUMBLING)


def sliding_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with text per 1-minute window sliding every 20 seconds."""
    posts = R.distinct_records(_posts_with_text(spark, tables_dir).select(*KEY, "timestamp"))
    return W.window_counts(posts, W.SLIDING_LENGTH, W.SLIDING_SLIDE)


# --- replies -----------------------------------------------------------------

def reply_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads of replies, and how they feel compared with the post that began them."""
    parsed = R.parsed_records(read_messages(spark, tables_dir), integers={"answered_id": "in_reply_to_status_id"})
    scored = S.score_posts_with_lexicon(parsed, _lexicon_table(spark, tables_dir), KEY)
    polarity = F.when(F.col("text").isNotNull(), F.col("polarity"))
    return C.reply_threads(C.first_posts(scored.withColumn("polarity", polarity), ["answered_id", "polarity"]))


def influential_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by the replies they get from others who are answered themselves."""
    members = {"author_id": "user.id", "answered_id": "in_reply_to_user_id"}
    parsed = R.parsed_records(read_messages(spark, tables_dir), integers=members)
    return C.influence(C.votes(C.first_posts(parsed, list(members))))


# DuckDB SQL, over views named after the tables, stating what the record-level jobs
# return; the tests compare each job with its statement.
# PARSED_RECORDS is the shared start: one row per record, its kind, and the post
# fields read from JSON only when the value is an object.
PARSED_RECORDS = r"""
WITH r AS (SELECT DISTINCT partition, "offset", "timestamp"::TIMESTAMP AS "timestamp", value
           FROM messages),
d AS (SELECT partition, "offset", "timestamp", value, decode(value) AS s FROM r),
k AS (SELECT *, CASE WHEN s IS NULL THEN 'null'
                     WHEN regexp_full_match(s, '[ \t\r\n]*') THEN 'empty'
                     WHEN NOT json_valid(s) THEN 'malformed'
                     WHEN json_type(s) <> 'OBJECT' THEN 'malformed'
                     WHEN list_contains(json_keys(s), 'limit') THEN 'limit'
                     WHEN list_contains(json_keys(s), 'delete') THEN 'delete'
                     ELSE 'post' END AS kind
      FROM d),
o AS (SELECT *, kind IN ('post', 'limit', 'delete') AS is_object FROM k),
f AS (SELECT partition, "offset", "timestamp", value, kind, is_object,
             CASE WHEN is_object AND json_type(s, '$.created_at') = 'VARCHAR'
                  THEN json_extract_string(s, '$.created_at') END AS created_at,
             CASE WHEN is_object AND json_type(s, '$.text') = 'VARCHAR'
                  THEN json_extract_string(s, '$.text') END AS text,
             CASE WHEN is_object AND json_type(s, '$.extended_tweet.entities.hashtags') = 'ARRAY'
                  THEN list_transform(json_extract(s, '$.extended_tweet.entities.hashtags')::JSON[],
                                      lambda x: CASE WHEN json_type(x, '$.text') = 'VARCHAR'
                                                     THEN json_extract_string(x, '$.text') END)
             END AS hashtag_texts
      FROM o),
posts AS (SELECT *, CASE WHEN len(list_filter(hashtag_texts, lambda x: x IS NOT NULL)) > 0
                         THEN list_filter(hashtag_texts, lambda x: x IS NOT NULL) END AS hashtags
          FROM f)
"""

DECODED_MESSAGES_SQL = """
SELECT DISTINCT partition, "offset", "timestamp"::TIMESTAMP AS "timestamp", decode(value) AS message
FROM messages
"""

PARSED_POSTS_SQL = PARSED_RECORDS + """
SELECT partition, "offset", "timestamp", created_at, text, hashtags FROM posts
"""

COMPLETE_POSTS_SQL = PARSED_RECORDS + """
SELECT partition, "offset", "timestamp", created_at, text, hashtags FROM posts
WHERE "timestamp" IS NOT NULL AND created_at IS NOT NULL AND text IS NOT NULL
  AND hashtags IS NOT NULL
"""

RECORD_KINDS_SQL = PARSED_RECORDS + """
SELECT partition, "offset", kind,
       CASE WHEN kind = 'post' THEN list_filter(
           [CASE WHEN created_at IS NULL THEN 'created_at' END,
            CASE WHEN text IS NULL THEN 'text' END,
            CASE WHEN hashtags IS NULL THEN 'hashtags' END], lambda x: x IS NOT NULL) END AS missing
FROM posts
"""

HASHTAG_TEXTS_SQL = PARSED_RECORDS + """
SELECT partition, "offset", hashtag_texts FROM posts WHERE is_object
"""

HASHTAG_LISTS_SQL = PARSED_RECORDS + """
SELECT partition, "offset", hashtags FROM posts WHERE is_object
"""

HASHTAG_OCCURRENCES_SQL = PARSED_RECORDS + """
SELECT partition, "offset", pos::INTEGER AS pos, hashtags[pos] AS hashtag
FROM (SELECT partition, "offset", hashtags, generate_subscripts(hashtags, 1) AS pos
      FROM posts WHERE hashtags IS NOT NULL)
"""

TEXT_SEGMENTS_SQL = PARSED_RECORDS + """
SELECT partition, "offset", pos::INTEGER AS pos, pieces[pos] AS segment
FROM (SELECT partition, "offset", pieces, generate_subscripts(pieces, 1) AS pos
      FROM (SELECT partition, "offset", string_split(text, 't_end') AS pieces
            FROM posts WHERE text IS NOT NULL))
"""

POSTS_PER_5S_SQL = PARSED_RECORDS + """
SELECT time_bucket(INTERVAL 5 second, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 second, "timestamp") + INTERVAL 5 second AS window_end,
       count(*) AS posts
FROM posts
WHERE created_at IS NOT NULL AND text IS NOT NULL AND hashtags IS NOT NULL
GROUP BY 1, 2
"""

POSTS_PER_SLIDING_MINUTE_SQL = PARSED_RECORDS + """
SELECT window_start, window_start + INTERVAL 60 second AS window_end, count(*) AS posts
FROM (SELECT time_bucket(INTERVAL 20 second, "timestamp") - k * INTERVAL 20 second AS window_start
      FROM posts, (SELECT unnest([0, 1, 2]) AS k)
      WHERE text IS NOT NULL)
GROUP BY 1
"""

PUBLISHED_POSTS_SQL = PARSED_RECORDS + """
SELECT partition AS source_partition, "offset" AS source_offset, 'key'::BLOB AS key, value
FROM posts WHERE kind = 'post'
"""

RECORDS_PER_MINUTE_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", "timestamp" FROM messages),
w AS (SELECT time_bucket(INTERVAL 1 minute, "timestamp"::TIMESTAMP) AS window_start,
             count(*) AS records
      FROM r GROUP BY 1)
SELECT window_start, window_start + INTERVAL 1 minute AS window_end, records,
       sum(records) OVER (ORDER BY window_start) AS running_total
FROM w
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", "timestamp" FROM messages),
l AS (SELECT partition, "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM r)
SELECT partition, "offset", "timestamp"::TIMESTAMP AS "timestamp",
       (epoch_us(prior) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM l WHERE (epoch_us(prior) - epoch_us("timestamp")) / 1e6 > 5
"""


def _re(pattern: str, replacement: str, inner: str) -> str:
    return f"regexp_replace({inner}, '{pattern}', '{replacement}', 'g')"


_LINKS = f"trim({_re(T._SHORT_LINK, '', _re(T._HTTP_LINK, '', 'text'))}, '{T.LINK_TRIM}')"
_MENTIONS = _re(T._HANDLE, "", _re(T._RETWEET, "", "text"))
_PUNCT = _re(T._PUNCT_RUN, " ", "text")
_NUMBERS = _re(T._DIGITS, "", "text")
_HASHTAGS = _re(T._HASHTAG, "", "text")
_CLEANED = _re(T._DIGITS, "", _re(T._PUNCT_RUN, " ", _re(
    T._HANDLE, "", _re(T._RETWEET, "", _LINKS))))


def _text_sql(expr: str, name: str) -> str:
    return PARSED_RECORDS + f"""
SELECT partition, "offset", {expr} AS {name} FROM posts WHERE text IS NOT NULL
"""


WITHOUT_LINKS_SQL = _text_sql(_LINKS, "text_out")
WITHOUT_MENTIONS_SQL = _text_sql(_MENTIONS, "text_out")
WITHOUT_PUNCTUATION_SQL = _text_sql(_PUNCT, "text_out")
WITHOUT_NUMBERS_SQL = _text_sql(_NUMBERS, "text_out")
WITHOUT_HASHTAGS_SQL = _text_sql(_HASHTAGS, "text_out")
CLEANED_TEXT_SQL = _text_sql(_CLEANED, "text_cleaned")
CLEANED_WITH_CREATED_AT_SQL = PARSED_RECORDS + f"""
SELECT partition, "offset", {_CLEANED} AS text_cleaned, created_at FROM posts WHERE text IS NOT NULL
"""


# Lexicon scoring in SQL: letter runs of the lower-cased cleaned text, looked up
# in a map of the lexicon; intensifier and negator rules as in the job.
def _scored_posts(text_expr: str) -> str:
    return PARSED_RECORDS.rstrip().rstrip('"') + f""",
lex AS (SELECT map_from_entries(list({{'k': term, 'v': {{'kind': kind, 'p': polarity,
                                       's': subjectivity, 'f': coalesce(factor, CASE kind WHEN 'negator' THEN -0.5 ELSE 1.0 END)}}}}))
               AS m
        FROM lexicon WHERE kind IN ('word', 'intensifier', 'negator')),
toks AS (SELECT posts.*, {text_expr} AS text_cleaned FROM posts WHERE text IS NOT NULL),
ents AS (SELECT toks.*, list_transform(regexp_extract_all(lower(text_cleaned), '\\p{{L}}+'),
                                       lambda t: m[t]) AS e
         FROM toks, lex),
hits AS (SELECT ents.*, list_filter(list_transform(e, lambda x, i: CASE WHEN x.kind = 'word' THEN {{
           'p': CASE WHEN x.p IS NULL THEN NULL ELSE
                least(greatest(x.p * (CASE WHEN i > 1 AND e[i - 1].kind = 'intensifier'
                                           THEN e[i - 1].f ELSE 1.0 END), -1.0), 1.0)
                * (CASE WHEN i > 1 AND e[i - 1].kind = 'negator' THEN e[i - 1].f
                        WHEN i > 2 AND e[i - 1].kind = 'intensifier' AND e[i - 2].kind = 'negator'
                        THEN e[i - 2].f ELSE 1.0 END) END,
           's': CASE WHEN x.s IS NULL THEN NULL ELSE
                least(greatest(x.s * (CASE WHEN i > 1 AND e[i - 1].kind = 'intensifier'
                                           THEN e[i - 1].f ELSE 1.0 END), 0.0), 1.0) END
         }} END), lambda h: h IS NOT NULL) AS h
         FROM ents),
scored AS (SELECT hits.*,
             coalesce(list_avg(list_filter(list_transform(h, lambda x: x.p), lambda v: v IS NOT NULL)), 0.0)
               AS polarity,
             coalesce(list_avg(list_filter(list_transform(h, lambda x: x.s), lambda v: v IS NOT NULL)), 0.0)
               AS subjectivity
           FROM hits)
"""


SCORED_POSTS = _scored_posts(_CLEANED)
SCORED_RAW_POSTS = _scored_posts("text")

SCORED_TEXT_SQL = SCORED_POSTS + """
SELECT partition, "offset", text_cleaned, polarity, subjectivity FROM scored
"""

HASHTAG_SENTIMENT_SQL = SCORED_POSTS + """
SELECT time_bucket(INTERVAL 5 second, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 second, "timestamp") + INTERVAL 5 second AS window_end,
       hashtag, avg(polarity) AS avg_polarity, count(*) AS mentions
FROM (SELECT "timestamp", unnest(hashtags) AS hashtag, polarity FROM scored
      WHERE created_at IS NOT NULL AND hashtags IS NOT NULL)
GROUP BY 1, 2, 3
"""

RAW_POLARITY_SQL = SCORED_RAW_POSTS + """
SELECT partition, "offset", polarity FROM scored
"""

RAW_SUBJECTIVITY_SQL = SCORED_RAW_POSTS + """
SELECT partition, "offset", subjectivity FROM scored
"""

TOP_HASHTAGS_SQL = SCORED_POSTS + """, hs AS (
SELECT time_bucket(INTERVAL 5 second, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 second, "timestamp") + INTERVAL 5 second AS window_end,
       hashtag, avg(polarity) AS avg_polarity, count(*) AS mentions
FROM (SELECT "timestamp", unnest(hashtags) AS hashtag, polarity FROM scored
      WHERE created_at IS NOT NULL AND hashtags IS NOT NULL)
GROUP BY 1, 2, 3)
SELECT window_start, window_end, rank::INTEGER AS rank, hashtag, mentions, avg_polarity
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY mentions DESC, hashtag)
               AS rank FROM hs)
WHERE rank <= 10
"""

HASHTAG_TRENDS_SQL = SCORED_POSTS + """, m AS (
SELECT time_bucket(INTERVAL 1 minute, "timestamp") AS window_start, hashtag,
       avg(polarity) AS avg_polarity, count(*) AS mentions
FROM (SELECT "timestamp", unnest(hashtags) AS hashtag, polarity FROM scored
      WHERE created_at IS NOT NULL AND hashtags IS NOT NULL)
GROUP BY 1, 2)
SELECT a.window_start, a.window_start + INTERVAL 1 minute AS window_end, a.hashtag, a.mentions,
       a.avg_polarity, a.mentions - coalesce(b.mentions, 0) AS mentions_change
FROM m a LEFT JOIN m b
  ON b.hashtag = a.hashtag AND b.window_start = a.window_start - INTERVAL 1 minute
"""

_TERM_HITS = """
term_hits AS (SELECT p.partition, p."offset", p."timestamp", p.text, t.term
         FROM posts p, tracked_terms t
         WHERE p.text IS NOT NULL
           AND CASE WHEN contains(lower(p.text), lower(t.term)) THEN
               regexp_matches(lower(p.text), '(^|[^\\p{L}\\p{N}_])' || regexp_escape(lower(t.term))
                                             || '([^\\p{L}\\p{N}_]|$)') END)
"""

TRACKED_POSTS_SQL = PARSED_RECORDS.rstrip().rstrip('"') + "," + _TERM_HITS + """
SELECT partition, "offset", any_value(text) AS text,
       list_sort(list_distinct(list(lower(term)))) AS matched_terms
FROM term_hits GROUP BY partition, "offset"
"""

KEYWORD_MINUTES_SQL = PARSED_RECORDS.rstrip().rstrip('"') + "," + _TERM_HITS + """
SELECT term, time_bucket(INTERVAL 1 minute, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 minute, "timestamp") + INTERVAL 1 minute AS window_end,
       count(*) AS posts
FROM term_hits GROUP BY 1, 2, 3
"""

KEYWORD_SENTIMENT_SQL = SCORED_POSTS.rstrip().rstrip('"') + "," + _TERM_HITS + """
SELECT h.term, time_bucket(INTERVAL 1 minute, h."timestamp") AS window_start,
       time_bucket(INTERVAL 1 minute, h."timestamp") + INTERVAL 1 minute AS window_end,
       count(*) AS posts, avg(s.polarity) AS avg_polarity
FROM term_hits h JOIN scored s ON s.partition = h.partition AND s."offset" = h."offset"
GROUP BY 1, 2, 3
"""

WINDOW_DISTINCT_POSTS_SQL = PARSED_RECORDS + """
SELECT window_start, window_start + INTERVAL 60 second AS window_end, text, created_at,
       count(*) AS posts
FROM (SELECT time_bucket(INTERVAL 20 second, "timestamp") - k * INTERVAL 20 second AS window_start,
             text, created_at
      FROM posts, (SELECT unnest([0, 1, 2]) AS k)
      WHERE text IS NOT NULL)
GROUP BY window_start, text, created_at
"""

FIRST_RECORD_PER_POST_SQL = PARSED_RECORDS.rstrip().rstrip('"') + """,
ids AS (SELECT partition, "offset", "timestamp", json_extract(s, '$.id')::BIGINT AS post_id
        FROM o WHERE kind = 'post' AND json_type(s, '$.id') IN ('UBIGINT', 'BIGINT')),
firsts AS (SELECT post_id, min({'t': "timestamp", 'p': partition, 'o': "offset"}) AS f,
                  count(*) AS copies
           FROM ids GROUP BY post_id)
SELECT post_id, f.p AS partition, f.o AS "offset", f.t AS "timestamp", copies FROM firsts
"""

MERGED_SENTIMENT_SQL = HASHTAG_SENTIMENT_SQL.replace(
    "SELECT time_bucket(INTERVAL 5 second", ", fresh AS (SELECT time_bucket(INTERVAL 5 second", 1
).rstrip() + """),
stored AS (SELECT "window"."start"::TIMESTAMP AS window_start,
                  "window"."end"::TIMESTAMP AS window_end, hashtag,
                  arg_max(avg_polarity, _id) AS avg_polarity
           FROM sentiment_store GROUP BY 1, 2, 3)
SELECT coalesce(f.window_start, s.window_start) AS window_start,
       coalesce(f.window_end, s.window_end) AS window_end,
       coalesce(f.hashtag, s.hashtag) AS hashtag,
       CASE WHEN f.hashtag IS NOT NULL THEN f.avg_polarity ELSE s.avg_polarity END AS avg_polarity,
       f.mentions AS mentions,
       CASE WHEN f.hashtag IS NOT NULL THEN 'new' ELSE 'store' END AS source
FROM fresh f FULL OUTER JOIN stored s
  ON f.window_start = s.window_start AND f.window_end = s.window_end AND f.hashtag = s.hashtag
"""

RECORDS_PER_KIND_SQL = PARSED_RECORDS + """
SELECT kind, count(*) AS records FROM posts GROUP BY kind
"""

REPLY_THREADS_SQL = SCORED_POSTS.replace("WITH r AS", "WITH RECURSIVE r AS", 1).rstrip() + """,
numbered AS (SELECT partition, "offset", "timestamp", json_extract(s, '$.id')::BIGINT AS post_id,
                    CASE WHEN json_type(s, '$.in_reply_to_status_id') IN ('UBIGINT', 'BIGINT')
                         THEN json_extract(s, '$.in_reply_to_status_id')::BIGINT END AS answered_id
             FROM o WHERE kind = 'post' AND json_type(s, '$.id') IN ('UBIGINT', 'BIGINT')),
first_ones AS (SELECT * FROM numbered
               QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY "timestamp", partition, "offset") = 1),
felt AS (SELECT n.post_id, n.answered_id, s.polarity
         FROM first_ones n LEFT JOIN scored s ON s.partition = n.partition AND s."offset" = n."offset"),
placed AS (SELECT post_id, post_id AS start, 0 AS steps FROM felt
           WHERE answered_id IS NULL OR answered_id NOT IN (SELECT post_id FROM felt)
           UNION ALL
           SELECT f.post_id, p.start, p.steps + 1 FROM placed p JOIN felt f ON f.answered_id = p.post_id)
SELECT p.start AS post_id, count(*) AS replies, max(p.steps)::INTEGER AS depth,
       any_value(b.polarity) AS polarity, avg(f.polarity) AS reply_polarity
FROM placed p JOIN felt f ON f.post_id = p.post_id JOIN felt b ON b.post_id = p.start
WHERE p.steps > 0 GROUP BY p.start
"""

TERM_ASSOCIATIONS_SQL = PARSED_RECORDS.rstrip() + "," + _TERM_HITS.rstrip() + """,
tagged AS (SELECT partition, "offset", unnest(list_distinct(hashtags)) AS hashtag FROM posts
           WHERE text IS NOT NULL AND hashtags IS NOT NULL),
of_tagged AS (SELECT DISTINCT h.partition, h."offset", h.term FROM term_hits h
              JOIN tagged t ON t.partition = h.partition AND t."offset" = h."offset"),
per_hashtag AS (SELECT hashtag, count(*) AS n FROM tagged GROUP BY hashtag),
per_term AS (SELECT term, count(*) AS n FROM of_tagged GROUP BY term),
shared AS (SELECT term, hashtag, count(*) AS posts FROM of_tagged JOIN tagged USING (partition, "offset") GROUP BY ALL)
SELECT s.term, s.hashtag, s.posts,
       s.posts * (SELECT count(DISTINCT (partition, "offset")) FROM tagged)::DOUBLE / (t.n * h.n) AS lift,
       EXISTS (SELECT 1 FROM tracked_terms k WHERE lower(k.term) IN (lower(s.hashtag), '#' || lower(s.hashtag))) AS tracked
FROM shared s JOIN per_term t ON t.term = s.term JOIN per_hashtag h ON h.hashtag = s.hashtag
"""
