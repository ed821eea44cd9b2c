"""Readers for the record topic and the lookup tables.

Tables live as Parquet under one folder: ``{tables_dir}/{name}.parquet``.  The
record topic has the fixed schema a Kafka source produces, so the same
operators run on a Kafka stream, a file stream or a batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The record schema of a Kafka source (key, value, topic, partition, offset, ...).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LEXICON_SCHEMA = "term string, polarity double, subjectivity double, kind string, factor double"
STOP_WORDS_SCHEMA = "word string"
TRACKED_TERMS_SCHEMA = "term string, added_at timestamp"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that yields fewer splits than there are cores.

    Parquet splits by row group, so a file written as one row group is read by
    one task, and all per-record parsing would run on a single core.  A large
    table already arrives in many splits and is left untouched (no shuffle).
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record topic as a batch table, with its declared schema."""
    return spread(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, "messages")))


def table_glob(tables_dir: str, name: str) -> tuple[str, str]:
    """A glob matching exactly one table file, and its folder as the base path.

    The file stream source takes folders or globs; a glob over the single
    file lets one table be replayed as a stream.
    """
    base = tables_dir.rstrip("/")
    return f"{base}/[{name[0]}]{name[1:]}.parquet", base


def read_message_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None,
                        base_path: str | None = None) -> DataFrame:
    """The record topic as a stream of Parquet files, from the earliest file.

    The file source records the files it has read in the query checkpoint, so
    a restarted query continues after the last committed batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return reader.load(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """The record topic from a Kafka broker (needs the spark-sql-kafka package)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
