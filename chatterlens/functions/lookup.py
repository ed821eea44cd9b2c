"""Constant-time lookups in small dimension tables embedded in a plan.

Spark looks a key up in a literal map by scanning its keys, which is fine for
a few dozen entries and slow for thousands.  A ``HashedTable`` splits the
entries into buckets by the CRC-32 of the key's UTF-8 bytes and embeds an
array of small maps; a lookup indexes the array by the key's bucket, then
scans only that bucket.  CRC-32 is the same standard checksum in Python's
``zlib`` and Spark's ``crc32``, so the table is built without a Spark job and
the lookup always agrees with it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRIES_PER_BUCKET = 4
SINGLE_MAP_LIMIT = 32


def bucket_count(n: int) -> int:
    return 1 if n <= SINGLE_MAP_LIMIT else max(1, n // ENTRIES_PER_BUCKET)


def key_bucket(key: str, buckets: int) -> int:
    """The bucket of ``key``: CRC-32 of its UTF-8 bytes modulo ``buckets``."""
    return zlib.crc32(key.encode("utf-8")) % buckets


def bucket_of(key: Column, buckets: int) -> Column:
    """The same bucket, computed by Spark."""
    return F.pmod(F.crc32(key.cast("binary")), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class HashedTable:
    """An embedded ``key -> value`` table with constant-time lookup."""

    table: Column
    buckets: int
    value_type: str

    def lookup(self, key: Column) -> Column:
        """The value for ``key``, or null."""
        if self.buckets == 1:
            return F.try_element_at(self.table, key)
        bucket = F.get(self.table, bucket_of(key, self.buckets))
        return F.try_element_at(bucket, key)

    def contains(self, key: Column) -> Column:
        return self.lookup(key).isNotNull()


def hashed_table(entries: dict[str, Column], value_type: str) -> HashedTable:
    """Build a ``HashedTable`` from keys and literal value columns."""
    keys = sorted(entries)
    n = bucket_count(len(keys))
    map_type = f"map<string,{value_type}>"

    def literal_map(ks: list[str]) -> Column:
        if not ks:
            return F.create_map().cast(map_type)
        pairs = []
        for k in ks:
            pairs += [F.lit(k), entries[k]]
        return F.create_map(*pairs).cast(map_type)

    if n == 1:
        return HashedTable(literal_map(keys), 1, value_type)
    groups: list[list[str]] = [[] for _ in range(n)]
    for k in keys:
        groups[key_bucket(k, n)].append(k)
    return HashedTable(F.array(*[literal_map(g) for g in groups]), n, value_type)
