"""Record-level operators: de-duplicate, decode, classify and parse post records.

A record is identified by ``(partition, offset)``; rows sharing that pair are
exact copies (export duplicates), so every job counts a record once.  The
de-duplication runs after parsing and projection, so the shuffle carries only
the narrow parsed columns, never the raw JSON payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.session import checkpoint

RECORD_KEY = ["partition", "offset"]

KINDS = ["post", "limit", "delete", "malformed", "empty", "null"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``.

    Rows sharing a record key are exact copies, and every column here is
    derived from the record alone, so a plain ``distinct`` over the narrow
    projection removes them: a hash aggregate with no buffer, combined map-side.
    """
    return df.distinct()


def message_text(value: Column | str = "value") -> Column:
    """The binary value as UTF-8 text (no JSON unescaping)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def parsed_json(message: Column) -> Column:
    """The message as a variant array of one element; null unless it is one valid JSON value.

    The brackets make text after the value an error.
    """
    return F.try_parse_json(F.concat(F.lit("["), message, F.lit("]")))


def _member(json: Column, path: str, kind: str = "variant") -> Column:
    return F.try_variant_get(json, path, kind)


def _text_member(json: Column, path: str) -> Column:
    """A member that is a JSON string; null if it is missing or of another type."""
    return F.when(F.schema_of_variant(_member(json, path)) == "STRING", _member(json, path, "string"))


def is_object(message: Column, json: Column) -> Column:
    """Whether the message is one JSON object: valid, starting with a brace, and alone."""
    starts = message.rlike("^[ \\t\\r\\n]*\\{")
    return F.coalesce(starts & json.isNotNull() & _member(json, "$[1]").isNull(), F.lit(False))


def kind_of(message: Column, json: Column, object_found: Column) -> Column:
    """'null', 'empty', 'malformed', 'limit', 'delete' or 'post' from a message and its ``parsed_json``."""
    return (
        F.when(message.isNull(), F.lit("null"))
        .when(message.rlike("^[ \\t\\r\\n]*\\z"), F.lit("empty"))
        .when(~object_found, F.lit("malformed"))
        .when(_member(json, "$[0].limit").isNotNull(), F.lit("limit"))
        .when(_member(json, "$[0].delete").isNotNull(), F.lit("delete"))
        .otherwise(F.lit("post"))
    )


def hashtag_texts(json: Column) -> Column:
    """``extended_tweet.entities.hashtags[*].text``, one for each element.

    Null where a level is missing or of another type; an element without a JSON string
    as its text gives null.
    """
    tags = _member(json, "$[0].extended_tweet.entities.hashtags", "array<variant>")
    return F.transform(tags, lambda tag: _text_member(tag, "$.text"))


def hashtags_of(texts: Column) -> Column:
    """Non-null hashtag texts in order; null when none remain."""
    return F.when(F.exists(texts, lambda t: t.isNotNull()), F.filter(texts, lambda t: t.isNotNull()))


def _integer_member(json: Column, path: str) -> Column:
    """A member that is a 64-bit JSON integer; null if it is missing or of another type."""
    return F.when(F.schema_of_variant(_member(json, path)) == "BIGINT", _member(json, path, "bigint"))


def parsed_records(messages: DataFrame, carry: tuple[str, ...] = (), integers: dict[str, str] | None = None) -> DataFrame:
    """Parse every record once: kind plus the post fields, before de-duplication.

    Columns: partition, offset, timestamp, the ``carry`` columns, kind,
    is_object, created_at, text, post_id, hashtag_texts, hashtags, and one for each
    of ``integers``, which names integer members by their path (``user.id``).  Fields
    are null unless the value is a JSON object.  Of a member that is named twice, the last
    one counts; Spark accepts such objects by a setting of the session.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    message, json, found = F.col("message"), F.col("_json"), F.col("_object")
    staged = (
        messages.select("partition", "offset", "timestamp", *carry, message_text("value").alias("message"))
        .withColumn("_json", parsed_json(message))
        .withColumn("_object", is_object(message, json))
        .withColumn("_texts", F.when(found, hashtag_texts(json)))
    )
    fields = F.struct(
        kind_of(message, json, found).alias("kind"),
        found.alias("is_object"),
        F.when(found, _text_member(json, "$[0].created_at")).alias("created_at"),
        F.when(found, _text_member(json, "$[0].text")).alias("text"),
        F.when(found, _integer_member(json, "$[0].id")).alias("post_id"),
        F.col("_texts").alias("hashtag_texts"),
        hashtags_of(F.col("_texts")).alias("hashtags"),
        *(F.when(found, _integer_member(json, f"$[0].{path}")).alias(name) for name, path in (integers or {}).items()),
    )
    # The fields leave through a one-row generator.  Filters on them (text
    # present, post kind, ...) then stay above it, instead of being pushed
    # into the scan with the JSON parse copied into every predicate.
    return staged.select("partition", "offset", "timestamp", *carry, F.inline(F.array(fields)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, timestamp and the value as text, one row per record."""
    return distinct_records(messages.select(
        "partition", "offset", "timestamp", message_text("value").alias("message")))


def classify_messages(messages: DataFrame) -> DataFrame:
    """kind of every record and, for posts, which of created_at/text/hashtags are missing."""
    rec = parsed_records(messages)
    missing = F.array_compact(F.array(
        F.when(F.col("created_at").isNull(), F.lit("created_at")),
        F.when(F.col("text").isNull(), F.lit("text")),
        F.when(F.col("hashtags").isNull(), F.lit("hashtags")),
    ))
    return distinct_records(rec.select(
        "partition", "offset", "kind",
        F.when(F.col("kind") == "post", missing).alias("missing"),
    ))


def kind_counts(classified: DataFrame) -> DataFrame:
    """Number of records of each kind."""
    return classified.groupBy("kind").agg(F.count(F.lit(1)).alias("records"))


POST_COLUMNS = ["partition", "offset", "timestamp", "created_at", "text", "hashtags"]


def post_fields(messages: DataFrame) -> DataFrame:
    """The post columns of every delivered row, copies included.

    Jobs compute their per-record columns on this frame, map-side, and only
    then call ``distinct_records`` on the narrow result: the expensive text
    work runs where the data is read, and the shuffle carries results.
    """
    return parsed_records(messages).select(*POST_COLUMNS)


def parse_posts(messages: DataFrame) -> DataFrame:
    """partition, offset, timestamp, created_at, text, hashtags: one row per record."""
    return distinct_records(post_fields(messages))


def nested_entities(messages: DataFrame) -> DataFrame:
    """The raw hashtag ``text`` members of every JSON-object record."""
    rec = parsed_records(messages).filter(F.col("is_object"))
    return distinct_records(rec.select("partition", "offset", "hashtag_texts"))


def extract_hashtags(messages: DataFrame) -> DataFrame:
    """The hashtag list of every JSON-object record (null when it has none)."""
    rec = parsed_records(messages).filter(F.col("is_object"))
    return distinct_records(rec.select("partition", "offset", "hashtags"))


def drop_incomplete(posts: DataFrame) -> DataFrame:
    """Posts with record time, created_at, text and a hashtag list."""
    return posts.dropna(subset=["timestamp", "created_at", "text", "hashtags"])


def with_text(posts: DataFrame) -> DataFrame:
    """Posts whose text is present."""
    return posts.filter(F.col("text").isNotNull())


DELETED_POST_COLUMNS = ["partition", "offset", "post_id", "timestamp", "created_at", "text", "hashtags"]


def posts_and_deletions(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Post records with their id and post columns, and the distinct ids that delete notices name."""
    rec = parsed_records(messages, integers={"deleted_id": "delete.status.id"})
    rec = checkpoint(distinct_records(rec.filter(F.col("kind").isin("post", "delete")).select(*DELETED_POST_COLUMNS, "kind", "deleted_id")))
    named = rec.filter((F.col("kind") == "delete") & F.col("deleted_id").isNotNull())
    return rec.filter(F.col("kind") == "post").select(*DELETED_POST_COLUMNS), named.select(F.col("deleted_id").alias("post_id")).distinct()


def without_deleted(posts: DataFrame, named: DataFrame) -> DataFrame:
    """Posts whose id is not among the ``named`` ones; posts without an integer id stay."""
    return posts.join(named, "post_id", "left_anti").select(posts.columns)


#: Ids rise with time, so posts of a few minutes share the bits above these.
ID_BITS = 42


def id_range() -> Column:
    """The range of ids that a post belongs to."""
    return F.coalesce(F.shiftright("post_id", ID_BITS).cast("string"), F.lit("none"))


def dedup_posts(messages: DataFrame) -> DataFrame:
    """One row per post id: its first record (by time, partition, offset) and copies seen.

    Re-sent posts carry the same id at another offset; export copies share the
    offset too.  ``min`` over a struct is a partial aggregate, so a hot id is
    combined map-side instead of landing whole in one task.
    """
    return first_records(post_id_records(messages))


LEDGER_COLUMNS = ["post_id", "partition", "offset", "timestamp"]


def post_id_records(messages: DataFrame) -> DataFrame:
    """(post_id, partition, offset, timestamp) of every post record with an integer id."""
    rec = parsed_records(messages).filter((F.col("kind") == "post") & F.col("post_id").isNotNull())
    return distinct_records(rec.select(*LEDGER_COLUMNS))


def first_records(ledger: DataFrame) -> DataFrame:
    """One row per post id from a record ledger: its first record and the copies seen."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return ledger.groupBy("post_id").agg(first, F.count(F.lit(1)).alias("copies")).select(
        "post_id",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("timestamp"),
        "copies",
    )
