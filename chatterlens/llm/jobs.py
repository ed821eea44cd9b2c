"""The operators applied to the tables of a folder: ``documents``, ``pages``, ``labels``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm import (
    byte_bpe,
    fill_in_middle,
    filter_audit,
    html_text,
    language_id,
    minhash_dedup,
    quality_model,
    quality_rules,
    simhash_dedup,
    source_mix,
    token_counts,
)
from chatterlens.llm.pretokens import rank_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept from training: the CRC-32 of its id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram tokens of every document."""
    ranks = byte_bpe.shared_ranks(spark, rank_file())
    return _table(spark, folder, "documents").select("doc_id", token_counts.token_count(F.col("text"), ranks).alias("n_tokens"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, and its length in code points."""
    pages = _table(spark, folder, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = _table(spark, folder, "documents")
    words = language_id.labelled_words(documents.where(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), language_id.language(F.col("text"), words).alias("p")).select("doc_id", "held_out", "p.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is wanted, by its text and by its source and language there."""
    documents = _table(spark, folder, "documents")
    sample = quality_model.labelled_sample(documents, _table(spark, folder, "labels"))
    model = quality_model.fit(sample["text"], sample["wanted"])
    return quality_model.judge(documents, model).select("row.doc_id", "row.source", "row.lang", "quality.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources takes from every document."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", source_mix.word_count(F.col("text")).alias("words"))
    mixed = source_mix.mix(sized, F.col("words"))
    return mixed.select("row.doc_id", "row.source", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash and group of near duplicates of every document: three-word shingles, two bits."""
    return simhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules for every document.

    Trusted are all those labelled good and not toxic; the counts they are compared with cover
    all documents.
    """
    good = _table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    # Merged at every size, so that the plan for many labels is the one for few.
    marked = documents.join(good.withColumn("trusted", F.lit(True)).hint("merge"), "doc_id", "left")
    ratio = quality_rules.ngram_log_ratio(marked, F.col("trusted"), F.col("lang"))
    return documents.select("doc_id", quality_rules.rules(F.col("text"), ratio).alias("r")).select("doc_id", "r.*")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    ranks = byte_bpe.shared_ranks(spark, rank_file())
    return _table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("r")).select("doc_id", "r.*")


def alike_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document: two-word shingles, Jaccard similarity of 0.8."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and digests of the result and of the text restored from it."""
    moved = _table(spark, folder, "documents").select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("m")).select("doc_id", "m.*")
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in every order, and the good and toxic documents among it."""
    labels = _table(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit(filter_audit.failure_counts(_table(spark, folder, "documents"), labels))
