"""The producer side: keyword-filter the feed and publish records to a topic.

Outgoing records use one constant key.  Kafka then sends every record to one
partition, which is what a consumer relying on a single ordered partition
expects; pass ``key=None`` to spread records over partitions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.windows import global_row_number

PRODUCER_KEY = "key"


def outgoing_records(posts: DataFrame, key: str | None = PRODUCER_KEY,
                     extra: list[str] | None = None) -> DataFrame:
    """source_partition, source_offset, key bytes and the unchanged value bytes."""
    key_col = F.lit(key).cast("binary") if key is not None else F.lit(None).cast("binary")
    return posts.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        key_col.alias("key"),
        "value",
        *(extra or []),
    )


def feed(kept: DataFrame, key: str | None = PRODUCER_KEY) -> DataFrame:
    """Kept posts as outgoing records, numbered 1.. in (timestamp, partition, offset) order."""
    numbered = global_row_number(
        kept.select("partition", "offset", "timestamp", "value"),
        [F.col("timestamp"), F.col("partition"), F.col("offset")], "published")
    return outgoing_records(numbered, key, ["published"])


def write_to_topic(records: DataFrame, target: str, fmt: str = "parquet",
                   kafka_servers: str | None = None) -> None:
    """Write outgoing records to a Kafka topic, or append them to a topic folder."""
    if fmt == "kafka":
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", target).save())
        return
    records.write.mode("append").format(fmt).save(target)
