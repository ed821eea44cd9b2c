"""Jobs of the topic analysis: tokens, vocabulary, LDA and topic term counts.

Documents are the posts with text, tokenized by the full preparation chain,
one per record.  The LDA-based jobs fit MLlib's online variational LDA with a
fixed seed over a fixed document layout, so reruns give the same model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.functions import text as T
from chatterlens.operators import topics as L
from chatterlens.operators import records as R
from chatterlens.operators import sentiment as S
from chatterlens.operators import tokens as K
from chatterlens.operators.window_topics import window_topics
from chatterlens.session import checkpoint, run_folder
from chatterlens.sources.stores import (
    TOPIC_RESULT_SCHEMA,
    WINDOW_TOPIC_RESULT_SCHEMA,
    read_results,
    write_batch,
)
from chatterlens.sources.tables import read_messages, read_table

KEY = ["partition", "offset"]
WINDOW_KEY = ["window_start", "window_end"]


def _stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post columns of every delivered row with text (copies included)."""
    return R.with_text(R.post_fields(read_messages(spark, tables_dir)))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _posts(spark, tables_dir).select(*KEY, T.clean_text("text").alias("text_cleaned"))


def documents(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """partition, offset (plus ``keep``) and tokens of every post with text, once per record."""
    cols = KEY + (keep or [])
    return R.distinct_records(K.token_documents_with(_posts(spark, tables_dir), _stop_words(spark, tables_dir), cols, cols))


def window_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sliding-window de-duplicated posts, tokenized (a post may appear in three windows).

    Tokens are a function of the text, so each record is tokenized once where
    it is read, and the window de-duplication, which drops copies of a record
    too, carries its tokens along.
    """
    tokenized = K.token_documents_with(_posts(spark, tables_dir), _stop_words(spark, tables_dir),
                                       ["timestamp", "text", "created_at"], ["text"])
    placed = tokenized.withColumn("w", F.window("timestamp", L.WINDOW_LENGTH, L.WINDOW_SLIDE))
    return placed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "text", "created_at", "tokens").distinct()


# --- token preparation -------------------------------------------------------

def shrink_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_records(_cleaned(spark, tables_dir).select(
        *KEY, T.shrink_whitespace("text_cleaned").alias("document")))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_records(_cleaned(spark, tables_dir).select(
        *KEY, T.tokenize("text_cleaned").alias("tokens")))


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_records(_cleaned(spark, tables_dir).select(
        *KEY, T.normalize_tokens(T.tokenize("text_cleaned")).alias("tokens")))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_records(K.kept_documents(_posts(spark, tables_dir), _stop_words(spark, tables_dir), KEY, KEY))


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(spark, tables_dir)


def finish_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """created_at and the final ordered token array of every post with text."""
    return documents(spark, tables_dir, ["created_at"]).select(*KEY, "created_at", "tokens")


def prepare_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record time and the final tokens of every post with text."""
    return documents(spark, tables_dir, ["timestamp"]).select(*KEY, "timestamp", "tokens")


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.explode_tokens(documents(spark, tables_dir), KEY).select(*KEY, "pos", "token")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.token_counts(documents(spark, tables_dir))


def window_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sliding window and distinct (text, created_at)."""
    return L.window_dedup(R.parse_posts(read_messages(spark, tables_dir)))


def approx_distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct (text, created_at) pairs per sliding window.

    Each window keeps a DataSketches HLL sketch (lgK 14, at most 16 KB) of the
    pair's 64-bit hash instead of the texts: exact while small, about 0.8%
    relative error beyond, and mergeable across tasks and micro-batches.
    """
    posts = R.distinct_records(_posts(spark, tables_dir).select(
        *KEY, "timestamp", "text", "created_at"))
    pair_hash = F.xxhash64("text", "created_at")
    agg = posts.groupBy(F.window("timestamp", L.WINDOW_LENGTH, L.WINDOW_SLIDE).alias("w")).agg(
        F.hll_sketch_agg(pair_hash, 14).alias("_sketch"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.hll_sketch_estimate("_sketch").cast("double").alias("distinct_posts_est"))


# --- vocabulary and vectors --------------------------------------------------

def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.vocabulary(documents(spark, tables_dir))


def term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = checkpoint(documents(spark, tables_dir))
    return L.term_vectors(docs, L.vocabulary(docs), KEY)


def empty_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A vocabulary per sliding window; windows without qualifying terms give no rows."""
    return L.window_vocabulary(window_documents(spark, tables_dir))


# --- stand-in topics ---------------------------------------------------------

def stand_in(spark: SparkSession, tables_dir: str):
    """The documents, tokenized once, and the stand-in topics built from their vocabulary."""
    docs = checkpoint(documents(spark, tables_dir))
    return docs, L.stand_in_topics(L.vocabulary(docs))


def topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, listed = stand_in(spark, tables_dir)
    return listed.select("topic", "rank", "term")


def assign_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, listed = stand_in(spark, tables_dir)
    return L.assign_topic(listed)


def topic_term_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, listed = stand_in(spark, tables_dir)
    return L.filter_to_topics(K.token_counts(docs), listed)


def topic_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, listed = stand_in(spark, tables_dir)
    return L.topic_token_counts(docs, listed)


# --- fitted models -----------------------------------------------------------

def _empty_distribution(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "topic int, term_id int, term string, weight double")


def _fitted(spark: SparkSession, tables_dir: str):
    """The vocabulary and the fitted model; documents are cached for the two passes."""
    docs = documents(spark, tables_dir).persist()
    try:
        terms = L.collect_vocabulary(L.vocabulary(docs))
        model = L.fit_lda(docs, terms, KEY) if terms else None
    finally:
        docs.unpersist()
    return terms, model


def lda_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic's probability over the vocabulary."""
    terms, model = _fitted(spark, tables_dir)
    if model is None:
        return _empty_distribution(spark).select("topic", "term", "weight")
    return L.topic_distributions(spark, model, terms).select("topic", "term", "weight")


def describe_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's ten heaviest terms."""
    terms, model = _fitted(spark, tables_dir)
    if model is None:
        return spark.createDataFrame([], "topic int, rank int, term_id int, weight double")
    return L.top_terms(L.topic_distributions(spark, model, terms)).select(
        "topic", "rank", "term_id", "weight")


def _empty_counts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "token string, count bigint, topic int")


def topic_backfill(spark: SparkSession, tables_dir: str, results_path: str | None = None,
                   batch_id: int = 0) -> DataFrame:
    """The whole topic analysis as one batch over the table, written as one result batch."""
    docs = window_documents(spark, tables_dir).persist()
    try:
        counts = L.fitted_topic_counts(spark, docs, WINDOW_KEY + ["text", "created_at"])
        if counts is None:
            return _empty_counts(spark)
        path = results_path or run_folder(spark, "topic_backfill")
        latest = docs.agg(F.max("window_end").alias("window_end")).first()["window_end"]
        write_batch(counts.withColumn("window_end", F.lit(latest)), path, batch_id)
    finally:
        docs.unpersist()
    return read_results(spark, path, TOPIC_RESULT_SCHEMA).filter(
        F.col("batch_id") == batch_id).select("token", "count", "topic")


def topic_model_per_window(spark: SparkSession, tables_dir: str, results_path: str | None = None,
                           seed: int = L.SEED) -> DataFrame:
    """One three-topic model per sliding window; each window's top terms with their counts.

    All windows are fitted together, and their token counts come from one aggregation.
    """
    docs = checkpoint(window_documents(spark, tables_dir))
    vocab = checkpoint(L.window_vocabulary(docs))
    fitted = window_topics(docs, vocab, L.TOPICS, L.MAX_ITER, seed)
    heaviest = Window.partitionBy(*WINDOW_KEY, "topic").orderBy(F.desc("weight"), "term_id")
    listed = fitted.withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= L.TERMS_PER_TOPIC)
    topic_of = listed.groupBy(*WINDOW_KEY, "term_id").agg(F.min("topic").alias("topic"))
    out = vocab.join(topic_of, [*WINDOW_KEY, "term_id"]).select(
        *WINDOW_KEY, F.col("term").alias("token"), F.col("tf").alias("count"), "topic")
    path = results_path or run_folder(spark, "topic_model_per_window")
    write_batch(out, path, 0)
    return read_results(spark, path, WINDOW_TOPIC_RESULT_SCHEMA).drop("batch_id")


POST_TOPIC_SCHEMA = "batch_id bigint, partition int, offset bigint, topic int, polarity double"


def topic_sentiment(spark: SparkSession, tables_dir: str, posts_path: str | None = None) -> DataFrame:
    """Number of posts of each topic and their mean polarity.

    Every post gets the topic of the fitted three-topic model that has the greatest share in
    it, or 0 without a vocabulary term; these are written to a table of their own.
    """
    scored = S.score_posts_with_lexicon(_posts(spark, tables_dir), read_table(spark, tables_dir, "lexicon"), KEY)
    columns = [*KEY, "polarity"]
    docs = checkpoint(R.distinct_records(K.token_documents_with(scored, _stop_words(spark, tables_dir), columns, KEY)))
    terms = L.collect_vocabulary(L.vocabulary(docs))
    found = L.document_topics(docs, terms, L.fit_lda(docs, terms, KEY)) if terms else docs.withColumn("topic", F.lit(0))
    path = posts_path or run_folder(spark, "post_topics")
    write_batch(found.select(*KEY, "topic", "polarity"), path, 0)
    return read_results(spark, path, POST_TOPIC_SCHEMA).groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("avg_polarity"))


def choose_topic_count(spark: SparkSession, tables_dir: str, counts: range = range(2, 7)) -> DataFrame:
    """Models with several numbers of topics, how well the terms of each topic belong together, and the best number.

    The posts are tokenized once.  One model is fitted for each number, over all documents.
    """
    docs = checkpoint(documents(spark, tables_dir))
    terms = L.collect_vocabulary(L.vocabulary(docs))
    schema = "topic_count int, topic int, rank int, term string"
    listed = [(k, topic, rank, terms[term]) for k in counts if terms
              for topic, ids in enumerate(L.top_term_ids(L.fit_lda(docs, terms, KEY, k=k)), 1)
              for rank, term in enumerate(ids, 1)]
    measured = L.topic_coherence(docs, spark.createDataFrame(listed, schema), ["topic_count", "topic"])
    best = measured.groupBy("topic_count").agg(F.avg("coherence").alias("mean")).orderBy(F.desc("mean"), "topic_count").first()
    return measured.withColumn("chosen", F.col("topic_count") == F.lit(best.topic_count if best else None))


# DuckDB SQL stating what the token steps before stemming return.
def _token_sql(expr: str, name: str) -> str:
    from chatterlens.plans.posts import PARSED_RECORDS, _CLEANED

    return PARSED_RECORDS.rstrip().rstrip('"') + f""",
cleaned AS (SELECT partition, "offset", {_CLEANED} AS c FROM posts WHERE text IS NOT NULL),
sw AS (SELECT list(lower(word)) AS words FROM stop_words)
SELECT partition, "offset", {expr} AS {name} FROM cleaned, sw
"""


_WS = T.WHITESPACE
_SHRUNK = f"regexp_replace(regexp_replace(c, '[{_WS}]+', ' ', 'g'), '^ | $', '', 'g')"
_TOKENS = f"regexp_extract_all(c, '[^{_WS}]+')"
_LETTERS = (f"list_filter(list_transform({_TOKENS}, lambda t: regexp_replace(t, '\\P{{L}}+', '', 'g')),"
            " lambda t: t <> '')")
_KEPT = f"list_filter({_LETTERS}, lambda t: NOT list_contains(words, lower(t)))"

SHRUNK_TEXT_SQL = _token_sql(_SHRUNK, "document")
RAW_TOKENS_SQL = _token_sql(_TOKENS, "tokens")
LETTER_TOKENS_SQL = _token_sql(_LETTERS, "tokens")
KEPT_TOKENS_SQL = _token_sql(_KEPT, "tokens")
