"""Topic modelling: window de-duplication, vocabulary, term vectors and LDA.

The vocabulary is at most ``vocab_size`` terms, so it is the one thing that
reaches the driver (as the ``CountVectorizerModel`` vocabulary and the LDA
topic matrix); documents and counts stay distributed.  Joins against the
vocabulary or a topic's term list broadcast a side whose size is bounded by
construction (``vocab_size`` and ``3 * terms_per_topic`` rows).
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.operators.tokens import token_counts
from chatterlens.session import checkpoint

VOCAB_SIZE = 500
MIN_DF = 3
TOPICS = 3
MAX_ITER = 10
SUBSAMPLING_RATE = 0.05
TERMS_PER_TOPIC = 10
SEED = 20
WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "20 seconds"


def window_dedup(posts: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """One row per sliding window and distinct (text, created_at), with its record count."""
    agg = posts.filter(F.col("text").isNotNull()).groupBy(
        F.window("timestamp", length, slide).alias("w"), "text", "created_at").agg(
        F.count(F.lit(1)).alias("posts"))
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "text", "created_at", "posts")


def term_statistics(docs: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per token (and group): tf, its occurrences, and df, the documents holding it.

    Each token row carries whether it is the first occurrence in its document,
    so tf and df come from one partial aggregate.
    """
    group = group or []
    marked = docs.select(*group, F.inline(F.transform(
        "tokens",
        lambda t, i: F.struct(
            t.alias("token"),
            (F.array_position("tokens", t) == i + 1).cast("int").alias("first")),
    )))
    return marked.groupBy(*group, "token").agg(
        F.count(F.lit(1)).alias("tf"), F.sum("first").alias("df"))


def vocabulary(docs: DataFrame, vocab_size: int = VOCAB_SIZE, min_df: int = MIN_DF) -> DataFrame:
    """The ``vocab_size`` most frequent tokens with df >= ``min_df``; term_id by rank."""
    stats = term_statistics(docs).filter(F.col("df") >= min_df)
    top = stats.orderBy(F.desc("tf"), F.asc("token")).limit(vocab_size)
    w = Window.orderBy(F.desc("tf"), F.asc("token"))
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("term_id"),
        F.col("token").alias("term"),
        F.col("tf").cast("long").alias("tf"),
        F.col("df").cast("long").alias("df"),
    )


def window_vocabulary(docs: DataFrame, vocab_size: int = VOCAB_SIZE, min_df: int = MIN_DF) -> DataFrame:
    """A vocabulary per window; windows with no qualifying token give no rows."""
    keys = ["window_start", "window_end"]
    stats = term_statistics(docs, keys).filter(F.col("df") >= min_df)
    w = Window.partitionBy(*keys).orderBy(F.desc("tf"), F.asc("token"))
    ranked = stats.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= vocab_size)
    return ranked.select(
        *keys,
        (F.col("_rank") - 1).cast("int").alias("term_id"),
        F.col("token").alias("term"),
        F.col("tf").cast("long").alias("tf"),
        F.col("df").cast("long").alias("df"),
    )


def term_vectors(docs: DataFrame, vocab: DataFrame, keys: list[str]) -> DataFrame:
    """Long-form document vectors: ``keys``, term_id and count (>= 1)."""
    per_doc = docs.select(*keys, F.inline(F.transform(
        F.array_distinct("tokens"),
        lambda t: F.struct(
            t.alias("term"),
            F.size(F.filter("tokens", lambda x: x == t)).cast("long").alias("count")),
    )))
    small_vocab = F.broadcast(vocab.select("term", "term_id"))
    return per_doc.join(small_vocab, "term").select(*keys, "term_id", "count")


def collect_vocabulary(vocab: DataFrame, vocab_size: int = VOCAB_SIZE) -> list[str]:
    """Vocabulary terms ordered by term_id; bounded by ``vocab_size``."""
    rows = vocab.orderBy("term_id").limit(vocab_size).collect()
    return [r.term for r in rows]


def fit_lda(docs: DataFrame, terms: list[str], keys: list[str], k: int = TOPICS,
            max_iter: int = MAX_ITER, subsampling_rate: float = SUBSAMPLING_RATE,
            seed: int = SEED, partitions: int | None = None):
    """Fit online-variational LDA on the documents' vocabulary counts.

    The documents are hash-partitioned on their key and sorted inside each
    partition, so a rerun over the same data and layout samples the same
    documents and yields the same model.
    """
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = docs.select(*keys, "tokens").repartition(n, *keys).sortWithinPartitions(*keys)
    vectors = cv.transform(laid_out).select("features").persist()
    try:
        lda = LDA(k=k, maxIter=max_iter, optimizer="online", subsamplingRate=subsampling_rate,
                  seed=seed, featuresCol="features")
        model = lda.fit(vectors)
    finally:
        vectors.unpersist()
    return model


def document_topics(docs: DataFrame, terms: list[str], model) -> DataFrame:
    """``docs`` with ``topic``: the one (from 1) with the greatest share, the lowest on a tie; 0 without a term."""
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")
    inferred = model.transform(cv.transform(docs)).withColumn("_shares", vector_to_array("topicDistribution"))
    greatest = F.array_max("_shares")
    topic = F.when(greatest > 0, F.array_position("_shares", greatest)).otherwise(0).cast("int")
    return inferred.withColumn("topic", topic).select(*docs.columns, "topic")


def topic_distributions(spark: SparkSession, model, terms: list[str]) -> DataFrame:
    """One row per topic (1-based) and term: topic, term_id, term and weight."""
    described = model.describeTopics(maxTermsPerTopic=len(terms))
    rows = described.select(
        (F.col("topic") + 1).cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("_r", "_tw"),
    ).select(
        "topic",
        F.col("_tw.termIndices").cast("int").alias("term_id"),
        F.col("_tw.termWeights").cast("double").alias("weight"),
    )
    vocab = spark.createDataFrame([(i, t) for i, t in enumerate(terms)], "term_id int, term string")
    return rows.join(F.broadcast(vocab), "term_id").select("topic", "term_id", "term", "weight")


def top_term_ids(model, n: int = TERMS_PER_TOPIC) -> list[list[int]]:
    """Each topic's ``n`` heaviest term ids (ties by term id), from the model's topic matrix.

    The matrix is vocabulary-size by the number of topics, so this runs on
    the driver; the order within a topic is by normalized weight, which is
    the order of the raw weights.
    """
    matrix = model.topicsMatrix().toArray()
    out = []
    for k in range(matrix.shape[1]):
        col = matrix[:, k]
        out.append(sorted(range(len(col)), key=lambda i: (-col[i], i))[:n])
    return out


def top_terms(distributions: DataFrame, n: int = TERMS_PER_TOPIC) -> DataFrame:
    """Each topic's ``n`` heaviest terms, ranked 1 upward (ties by term_id)."""
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term_id"))
    ranked = distributions.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= n)


def stand_in_topics(vocab: DataFrame, n: int = TERMS_PER_TOPIC, step: int = 8,
                    k: int = TOPICS) -> DataFrame:
    """Fixed topics from the vocabulary: topic t lists term_id step*(t-1) .. step*(t-1)+n-1."""
    starts = F.array(*[F.lit(t) for t in range(1, k + 1)])
    listed = vocab.select("term_id", "term", F.explode(F.filter(
        starts,
        lambda t: (F.col("term_id") >= (t - 1) * step) & (F.col("term_id") <= (t - 1) * step + n - 1),
    )).alias("topic"))
    return listed.select(
        F.col("topic").cast("int").alias("topic"),
        (F.col("term_id") - (F.col("topic") - 1) * step + 1).cast("int").alias("rank"),
        "term", "term_id")


def assign_topic(topic_terms: DataFrame) -> DataFrame:
    """Each listed term with the lowest topic number that lists it."""
    return topic_terms.groupBy(F.col("term").alias("token")).agg(
        F.min("topic").cast("int").alias("topic"))


def filter_to_topics(counts: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Token counts whose token some topic lists (the term list is at most k*n rows)."""
    listed = F.broadcast(topic_terms.select(F.col("term").alias("token")).distinct())
    return counts.join(listed, "token", "left_semi")


def topic_token_counts(docs: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """(token, count, topic) for every listed term that occurs in the documents."""
    counts = filter_to_topics(token_counts(docs), topic_terms)
    return counts.join(F.broadcast(assign_topic(topic_terms)), "token").select(
        "token", F.col("count").cast("long").alias("count"), "topic")


def fitted_topic_counts(spark: SparkSession, docs: DataFrame, keys: list[str],
                        vocab_size: int = VOCAB_SIZE, min_df: int = MIN_DF,
                        seed: int = SEED, k: int = TOPICS) -> DataFrame | None:
    """The whole topic analysis on one batch of documents; None for an empty vocabulary."""
    terms = collect_vocabulary(vocabulary(docs, vocab_size, min_df), vocab_size)
    if not terms:
        return None
    model = fit_lda(docs, terms, keys, k=k, seed=seed)
    listed = top_terms(topic_distributions(spark, model, terms))
    return topic_token_counts(docs, listed)


def topic_coherence(docs: DataFrame, listed: DataFrame, group: list[str]) -> DataFrame:
    """How well the terms of each topic belong together: ``group``, terms (by rank) and coherence.

    Coherence is the mean over all pairs of a topic's terms of their normalized pointwise mutual
    information over the documents: -1 for a pair never found together, 1 for one in every
    document, 0 for a topic without pairs.  ``listed`` has ``group``, rank and term and must be
    small; a document is cut down to its terms before its pairs are counted.
    """
    listed = listed.select(*group, "rank", "term").persist()
    try:
        wanted = sorted(r.term for r in listed.select("term").distinct().collect())
        found = docs.select(F.array_sort(F.array_intersect("tokens", F.lit(wanted) if wanted else F.array().cast("array<string>"))).alias("t"))
        # A term with itself stands for the documents that have it.
        pairs = F.flatten(F.transform("t", lambda a, i: F.transform(F.filter("t", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
        counted = checkpoint(found.select(F.inline(pairs)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
        total = float(docs.count())
        single = counted.where("a = b").select(F.col("a").alias("term"), (F.col("n") / total).alias("p"))
        terms = listed.join(single, "term", "left")
        left, right = (terms.select(*group, F.col("term").alias(t), F.col("p").alias(f"p_{t}")) for t in "ab")
        together = left.join(right, group).where("a < b").join(counted, ["a", "b"], "left").withColumn("both", F.col("n") / total)
        measure = F.when(F.col("both").isNull(), -1.0).when(F.col("both") == 1, 1.0).otherwise(
            F.log(F.col("both") / (F.col("p_a") * F.col("p_b"))) / -F.log("both"))
        means = together.groupBy(*group).agg(F.avg(measure).alias("coherence"))
        terms = listed.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t"))
        return checkpoint(terms.join(means, group, "left").select(*group, F.col("_t.term").alias("terms"), F.coalesce("coherence", F.lit(0.0)).alias("coherence")))
    finally:
        listed.unpersist()
