"""From raw documents to token ids: the stages of a training set, one after the other.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept.
The columns of ``documents`` stay as they are until the last stage, which returns the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm import byte_bpe, language_id, quality_model, simhash_dedup, source_mix
from chatterlens.llm.jobs import held_out
from chatterlens.llm.pretokens import rank_file
from chatterlens.session import run_folder


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: those without letters."""
    words = language_id.labelled_words(docs.where(~held_out()))
    found = docs.select(F.struct("*").alias("row"), language_id.language(F.col("text"), words).alias("p"))
    return found.where(F.col("p.lang_pred") != language_id.UNDETERMINED).select("row.*")


def of_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely unwanted than wanted."""
    sample = quality_model.labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    judged = quality_model.judge(docs, quality_model.fit(sample["text"], sample["wanted"]))
    return judged.where("quality.kept").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash_dedup.one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that each source has its share of the words."""
    return source_mix.repeated(source_mix.mix(docs, source_mix.word_count(F.col("text"))))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = byte_bpe.shared_ranks(spark, rank_file())
    return docs.select("doc_id", "source", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))


STAGES = [
    ("language", with_language),
    ("quality", of_quality),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents``; each stage's result is written to the shared checkpoint folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
