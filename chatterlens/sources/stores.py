"""Result stores: readers for stored results and idempotent batch writers.

Stored rows carry a 12-byte ``_id`` whose byte order is insert order (a 4-byte
big-endian second, a 5-byte writer value, a 3-byte counter).  Our own result
tables are folders partitioned by ``batch_id``.  Every delivery of a batch goes to
a new ``write`` folder of its own there, and readers take the newest complete one:
a batch delivered again replaces its rows, an interrupted write is never read, and
no stored file is deleted.

A ``ResultStore`` is any store that Spark reads and appends to by a format and options, such
as a database.  It has no folders to tell deliveries apart, so a batch that may have been
delivered before only adds those of its rows that the store lacks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatterlens.session import list_names, matching_paths

SENTIMENT_RESULT_SCHEMA = ("batch_id bigint, window_start timestamp, window_end timestamp, "
                           "hashtag string, avg_polarity double, mentions bigint")
TOPIC_RESULT_SCHEMA = "batch_id bigint, window_end timestamp, token string, count bigint, topic int"
WINDOW_TOPIC_RESULT_SCHEMA = ("batch_id bigint, window_start timestamp, window_end timestamp, "
                              "token string, count bigint, topic int")

SENTIMENT_COLLECTION = "sentiment_analysis"
TOPIC_COLLECTION = "topic_modelling"

#: Formats that take the schema from the reader; others, such as databases, have their own.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "xml", "avro")


@dataclass(frozen=True)
class ResultStore:
    """A store of result collections, by a Spark format and its connection options.

    ``{collection}`` in an option stands for the collection's name: ``path=/data/{collection}``
    for files, ``dbtable={collection}`` for a database over JDBC.
    """

    format: str
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not any("{collection}" in value for value in self.options.values()):
            raise ValueError("one option of the store must name the {collection}")

    def _options(self, collection: str) -> dict[str, str]:
        return {name: value.replace("{collection}", collection) for name, value in self.options.items()}

    def append(self, rows: DataFrame, collection: str) -> None:
        rows.write.format(self.format).options(**self._options(collection)).mode("append").save()

    def create(self, spark: SparkSession, collection: str) -> None:
        """Make sure that the collection can be read; rows that it has stay."""
        self.append(spark.createDataFrame([], SCHEMAS[collection]), collection)

    def read(self, spark: SparkSession, collection: str) -> DataFrame:
        """The collection with its declared columns, in order."""
        schema = SCHEMAS[collection]
        reader = spark.read.format(self.format).options(**self._options(collection))
        if self.format.lower() in FILE_FORMATS:
            reader = reader.schema(schema)
        return reader.load().select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])

    def batch_writer(self, collection: str, key: list[str]) -> Callable[[DataFrame, int], None]:
        """Adds micro-batches to a collection; ``key`` names a row within its batch.

        Spark delivers a batch again only as the first one after a start, so later batches are
        added without a look at the store.
        """
        newest: list[int] = []

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            if not newest or batch_id <= newest[-1]:
                stored = self.read(batch.sparkSession, collection)
                rows = rows.join(stored.where(F.col("batch_id") == batch_id).select(*key), key, "left_anti")
            self.append(rows.to(StructType.fromDDL(SCHEMAS[collection])), collection)
            newest.append(batch_id)

        return write


SCHEMAS = {SENTIMENT_COLLECTION: SENTIMENT_RESULT_SCHEMA, TOPIC_COLLECTION: TOPIC_RESULT_SCHEMA}


def flatten_sentiment_store(store: DataFrame) -> DataFrame:
    """_id, window_start, window_end, hashtag, avg_polarity."""
    return store.select(
        "_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "hashtag", "avg_polarity",
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL readers under ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Store a batch in the table at ``path``; its rows replace those of an earlier delivery."""
    folder = f"{path.rstrip('/')}/batch_id={batch_id}"
    writes = [int(n.removeprefix("write=")) for n in list_names(df.sparkSession, folder) if n.startswith("write=")]
    df.drop("batch_id").write.format(fmt).save(f"{folder}/write={max(writes, default=0) + 1}")


def newest_writes(spark: SparkSession, path: str, batch_id: int | None = None) -> list[str]:
    """The folder of the newest complete write of every batch, or of one."""
    newest: dict[str, int] = {}
    for done in matching_paths(spark, f"{path.rstrip('/')}/batch_id={'*' if batch_id is None else batch_id}/write=*/_SUCCESS"):
        batch, _, write = done.removesuffix("/_SUCCESS").rpartition("/write=")
        newest[batch] = max(int(write), newest.get(batch, 0))
    return [f"{batch}/write={write}" for batch, write in newest.items()]


def read_results(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a batch-partitioned result table with the columns of ``schema``, in order.

    Partition discovery infers ``batch_id`` from folder names, so every column
    is cast back to its declared type; a table with no batch yet is empty.
    """
    empty = spark.createDataFrame([], schema)
    folders = newest_writes(spark, path)
    if not folders:
        return empty
    df = spark.read.format(fmt).option("basePath", path).load(folders)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in empty.schema.fields])


def read_batch_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the newest batch before ``batch_id`` stored at ``path``: state that one batch hands to the next."""
    numbers = [int(n.removeprefix("batch_id=")) for n in list_names(spark, path) if n.startswith("batch_id=")]
    earlier = max((n for n in numbers if n < batch_id), default=None)
    if earlier is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*newest_writes(spark, path, earlier))
