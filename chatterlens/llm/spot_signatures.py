"""Document fingerprints from spot signatures.

An anchor is a very common word.  It makes a signature with the chain of content words that
follow it, so signatures stand where prose stands, and an edit changes only those near it.
A fingerprint is the set of a text's signatures.  Two fingerprints are compared by their
Jaccard likeness; sets whose sizes alone keep it under a bound aren't compared.

To find similar documents in a collection, sets are partitioned by their length, and within a
partition only those meet that share one of their rarest signatures: two sets that share
enough of all must share one of so many of the rarest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chatterlens.llm.components import smallest_reachable
from chatterlens.llm.minhash_dedup import candidates, closest_hubs, jaccard
from chatterlens.session import checkpoint

WORD = re.compile(r"[^\W_]+")

#: Common words of English, German, French and Spanish.
ANCHORS = frozenset(
    "the of and to in is that for it was with by this be are as on at from"
    " der die das und in den von zu mit ist im für auf nicht ein eine als auch"
    " le la les de des du et un une est que qui dans pour par sur au"
    " el los las del y en una es por con para se su no".split()
)
#: Beyond so many content words in a row each of them is an anchor too, so that lists and tables have signatures.
STRETCH = 12


class Signatures:
    """Signature sets of texts; keeps what it knows of words, up to a bound."""

    def __init__(self, anchors: frozenset[str] = ANCHORS, chain: int = 2, limit: int = 500_000):
        self.anchors, self.chain, self.limit = anchors, chain, limit
        self.known: dict[str, int] = {}

    def of(self, text: str) -> np.ndarray:
        """Sorted, distinct 32-bit signatures; a text with too few words has one of all its characters."""
        words = WORD.findall(text.lower())
        known = self.known
        if len(known) > self.limit:
            known.clear()
        codes = list(map(known.get, words))
        if None in codes:
            for i, code in enumerate(codes):
                if code is None:
                    word = words[i]
                    codes[i] = known[word] = crc32(word.encode("utf-8", "replace")) << 1 | (word in self.anchors)
        codes = np.array(codes, np.uint64)
        common = (codes & np.uint64(1)).astype(bool)
        content = np.flatnonzero(~common)
        if len(content) < self.chain:
            return np.array([crc32(text.encode("utf-8", "replace"))], np.uint32)
        at = np.arange(len(codes))
        since = at - np.maximum.accumulate(np.where(common, at, -1))
        spots = np.flatnonzero(common | (since > STRETCH))
        following = np.searchsorted(content, spots, "right")
        enough = following <= len(content) - self.chain
        spots, following = spots[enough], following[enough]
        mixed = codes[spots]
        for k in range(self.chain):
            mixed = (mixed ^ codes[content[following + k]]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        if not len(mixed):
            return np.array([crc32(text.encode("utf-8", "replace"))], np.uint32)
        return np.unique((mixed >> np.uint64(16)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets, 0 if it can't reach ``least`` by their sizes."""
    small, large = sorted((len(a), len(b)))
    if not small or small < least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (small + large - shared)


def to_text(signatures: np.ndarray) -> str:
    """Eight lowercase hexadecimal digits for each signature, in ascending order."""
    return signatures.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4")


def fingerprint(text: Column) -> Column:
    """Fingerprints of whole texts (null: empty); equal texts have equal ones."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Signatures()
        for texts in batches:
            yield pd.Series([to_text(own.of(t or "")) for t in texts], dtype=object)

    return of(text)


def similarity(one: Column, other: Column, least: float = 0.0) -> Column:
    """Likeness of two fingerprints (0 to 1); null if one is null."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(from_text(x), from_text(y), least) for x, y in zip(a, b, strict=True)], dtype="float64")

    return compare(one, other)


def compare_versions(text: Column, edited: Column, following: Column) -> Column:
    """Fingerprints of a text and of its edited version, and how like the first is to others.

    Struct ``fingerprint, edited_fingerprint, near_edited, near_next``; null texts count as
    empty.  If ``following`` is the text of the next row, its signatures are used again there.
    """

    @F.pandas_udf("fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        own = Signatures()
        last: tuple[str, np.ndarray] = "", own.of("")
        for texts in batches:
            rows = []
            for one, two, three in zip(*texts, strict=True):
                a = last[1] if (one or "") == last[0] else own.of(one or "")
                b = own.of(two or "")
                last = three or "", own.of(three or "")
                rows.append((to_text(a), to_text(b), likeness(a, b), likeness(a, last[1])))
            yield pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return compare(text, edited, following)


def signature_set(text: Column) -> Column:
    """A struct of ``n`` (number of signatures), ``same`` (equal for equal sets) and ``all`` signatures of whole texts."""

    @F.pandas_udf("n long, same binary, all array<int>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = Signatures()
        for texts in batches:
            sets = [own.of(t or "").view(np.int32) for t in texts]
            yield pd.DataFrame({"n": [len(s) for s in sets], "same": [xxh3_128_digest(s.tobytes()) for s in sets], "all": sets})

    return of(text)


def rare_lists(sets: DataFrame, least: float = 0.8, short: int = 20) -> DataFrame:
    """Inverted lists ``key``, ``id``, ``n``, ``long`` of the rarest signatures of ``sets`` (id, n, all), by set length.

    Lengths are cut where they grow by 1 / ``least``, so similar sets are in the same or in
    neighbouring partitions; each set is listed in its own and the next one.  Signatures that
    no other set has count as the rarest and are in no list.  ``long`` tells whether a list has
    more than ``short`` sets.
    """
    entries = sets.select("id", "n", F.explode("all").alias("signature"))
    counts = entries.groupBy("signature").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = entries.join(counts, "signature").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "signature"))).alias("shared"))
    # So many of the rarest can't all be missing in a set that is similar enough.
    rarest = F.col("n") - F.ceil(F.col("n") * least - 1e-6) + 1 - (F.col("n") - F.size("shared"))
    band = F.floor(F.ln("n") / (math.log(1 / least) + 1e-9))
    listed = shared.where(rarest > 0).select("id", "n", band.alias("band"), F.explode(F.slice("shared", F.lit(1), rarest.cast("int"))).alias("s"))
    listed = listed.select("id", "n", F.explode(F.array("band", F.col("band") + 1)).alias("band"), "s.signature")
    listed = listed.select(F.xxhash64("band", "signature").alias("key"), "id", "n")
    lengths = listed.groupBy("key").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    return listed.join(lengths, "key").select("key", "id", "n", (F.col("length") > short).alias("long"))


def similar_sets(sets: DataFrame, least: float = 0.8) -> DataFrame:
    """Links ``a``, ``b`` between ``sets`` (id, n, all) with a Jaccard likeness of at least ``least``.

    Sets of a short list are all compared; those of a long one, the mark of a large family of
    copies, with a few that stand for it, so that a list costs no more than its length.
    """
    lists = checkpoint(rare_lists(sets, least))
    whole = sets.select("id", "all")
    compared = checkpoint(jaccard(candidates(lists, least, hubs=16), whole))
    again = jaccard(closest_hubs(lists, compared, least), whole)
    return compared.union(again).where(F.col("jaccard") >= least - 1e-9).select("a", "b")


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``key`` and ``similar_to`` of every row: the smallest key that a chain of links leads to, its own included.

    Documents with equal fingerprints are similar; so are all null and empty texts.  A row
    without a key gets the group of equal fingerprints, or null.
    """
    marked = checkpoint(documents.select(F.col(key).alias("id"), signature_set(F.col(text)).alias("s")).select("id", "s.*"))
    first = marked.where("id is not null").groupBy("same").agg(F.min(F.struct("id", "n", "all")).alias("one"))
    first = checkpoint(first.select("same", "one.*"))
    root = smallest_reachable(similar_sets(first.select("id", "n", "all"), least))
    group = first.join(root, first["id"] == root["node"], "left").select("same", F.coalesce("root", "id").alias("similar_to"))
    return marked.select("id", "same").join(group, "same", "left").select(F.col("id").alias(key), "similar_to")
