"""Jobs over the result stores: the dashboard's reads and sheets, ids, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import reports as Q
from chatterlens.plans.posts import hashtag_sentiment
from chatterlens.session import run_folder
from chatterlens.sources.partitions import PartitionedTable, all_rows
from chatterlens.sources.stores import flatten_sentiment_store, register_view
from chatterlens.sources.tables import read_table

SENTIMENT_VIEW = "sentiment_results"


def _sentiment_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_store")


def _topic_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_store")


def result_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sentiment rows, flattened and registered as a SQL view."""
    register_view(flatten_sentiment_store(_sentiment_store(spark, tables_dir)), SENTIMENT_VIEW)
    return spark.sql(
        f"SELECT _id, window_start, window_end, hashtag, avg_polarity FROM {SENTIMENT_VIEW}")


def result_order_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded ids and recency rank of every stored sentiment row."""
    return Q.result_order_key(_sentiment_store(spark, tables_dir))


def latest_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.latest_sentiment(_sentiment_store(spark, tables_dir))


def latest_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.latest_topics(_topic_store(spark, tables_dir))


def sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment sheet: per hashtag over the newest 60 stored rows."""
    return Q.sentiment_summary(latest_sentiment(spark, tables_dir))


def topic_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic sheet: tokens by topic over the newest 60 stored rows."""
    return Q.topic_matrix(latest_topics(spark, tables_dir))


def topic_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored topic linked to the one it continues."""
    return Q.topic_continuity(_topic_store(spark, tables_dir))


def relate_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.relate_results(_sentiment_store(spark, tables_dir), _topic_store(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sheets from one refresh, in long form: sheet, label, measure, value."""
    summary = sentiment_summary(spark, tables_dir)
    matrix = topic_matrix(spark, tables_dir)
    s_long = summary.select(
        F.lit("sentiment").alias("sheet"), F.col("hashtag").alias("label"),
        F.explode(F.array(
            F.struct(F.lit("avg_of_means").alias("measure"), F.col("avg_of_means").alias("value")),
            F.struct(F.lit("sum_of_means").alias("measure"), F.col("sum_of_means").alias("value")),
            F.struct(F.lit("windows").alias("measure"), F.col("windows").cast("double").alias("value")),
        )).alias("m"))
    t_long = matrix.select(
        F.lit("topics").alias("sheet"), F.col("token").alias("label"),
        F.explode(F.array(*[
            F.struct(F.lit(f"topic_{t}").alias("measure"), F.col(f"topic_{t}").cast("double").alias("value"))
            for t in (1, 2, 3)])).alias("m"))
    return s_long.unionByName(t_long).select("sheet", "label", "m.measure", "m.value")


def sentiment_merge(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert fresh window sentiment into the stored results; returns the merged table.

    The table is kept by hours of window start, and a merge reads and rewrites only the hours of
    its fresh rows.  It begins with the rows of ``sentiment_store``; merging the same
    fresh rows again changes nothing.
    """
    hour = F.date_format("window_start", "yyyy-MM-dd-HH")
    table = PartitionedTable(table_path or run_folder(spark, "sentiment_merge"), Q.MERGED_SCHEMA, hour)
    if not table.manifest(spark):
        table.merge(Q.stored_sentiment(_sentiment_store(spark, tables_dir)), all_rows)
    table.merge(Q.fresh_sentiment(hashtag_sentiment(spark, tables_dir)), Q.newer_rows)
    return table.read(spark)


# DuckDB SQL, over views named after the tables, stating what the
# store reports return.
LATEST_SENTIMENT_SQL = """
SELECT _id, "window"."start"::TIMESTAMP AS window_start, "window"."end"::TIMESTAMP AS window_end,
       hashtag, avg_polarity
FROM sentiment_store ORDER BY _id DESC LIMIT 60
"""

LATEST_TOPICS_SQL = """
SELECT _id, token, "count", topic FROM topic_store ORDER BY _id DESC LIMIT 60
"""

SENTIMENT_SUMMARY_SQL = """
WITH latest AS (SELECT hashtag, avg_polarity FROM sentiment_store ORDER BY _id DESC LIMIT 60)
SELECT hashtag, avg(avg_polarity) AS avg_of_means, sum(avg_polarity) AS sum_of_means,
       count(*) AS windows
FROM latest GROUP BY hashtag
"""

TOPIC_MATRIX_SQL = """
WITH latest AS (SELECT token, "count", topic FROM topic_store ORDER BY _id DESC LIMIT 60)
SELECT token,
       sum(CASE WHEN topic = 1 THEN "count" END) AS topic_1,
       sum(CASE WHEN topic = 2 THEN "count" END) AS topic_2,
       sum(CASE WHEN topic = 3 THEN "count" END) AS topic_3
FROM latest GROUP BY token
"""

RELATED_RESULTS_SQL = """
SELECT coalesce(s._id, t._id) AS _id, s."window"."start"::TIMESTAMP AS window_start,
       s."window"."end"::TIMESTAMP AS window_end, s.hashtag, s.avg_polarity, t.token, t."count",
       t.topic
FROM sentiment_store s FULL OUTER JOIN topic_store t ON s._id = t._id
"""

SENTIMENT_SCAN_SQL = """
SELECT _id, "window"."start"::TIMESTAMP AS window_start, "window"."end"::TIMESTAMP AS window_end,
       hashtag, avg_polarity
FROM sentiment_store
"""

DECODED_IDS_SQL = """
SELECT _id,
       to_timestamp(('0x' || substr(hex(_id), 1, 8))::BIGINT)::TIMESTAMP AS inserted_at,
       lower(substr(hex(_id), 9, 10)) AS writer,
       ('0x' || substr(hex(_id), 19, 6))::INTEGER AS counter,
       row_number() OVER (ORDER BY _id DESC) AS recency
FROM sentiment_store
"""
