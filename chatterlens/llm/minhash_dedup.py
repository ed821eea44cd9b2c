"""Near duplicates by bottom-k sketches of word shingles, each link confirmed on whole sets.

One hash function orders all shingles; a sketch keeps the ``k`` smallest hashes of a text.
Every two neighbours of a sketch are an entry of an inverted index, so unrelated texts that
only share some frequent shingles seldom meet there.  Two sets with a Jaccard similarity of
0.8 share such a pair of neighbours for certain while sketches hold them whole, and but for
some 2 in 10^9 otherwise.

Sets that meet in a short list are all paired.  In a long one, the mark of a large family of
copies, each set is paired with a few hubs, so a list costs no more than its length.  The
sets closest to these become the next hubs: in a family they are the least edited ones, which
others resemble most.  Hubs join most of a family at little cost, but two sets may resemble each
other and no hub.  So the sets of long lists that are still in different groups are compared too:
all those pairs that share one of their rarest shingles, which similar sets always do.  Their sketches
tell first which sets form a family, and whole sets are compared within families only.

What the union of both sketches says about a pair decides whether it is worth comparing whole
sets, and only that comparison makes a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from chatterlens.llm.components import smallest_reachable
from chatterlens.session import checkpoint

#: Pairs whose sketches suggest less than this share of the wanted similarity are dropped:
#: more than five standard deviations of the estimate with 32 hashes.
CLEARLY_LESS = 0.5


def shingle_hashes(text: str | None, shingle: int = 2) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text.

    A to Z count as lower case; words are runs without white space (U+0020, U+0009 to U+000D).
    Fewer words than ``shingle`` make one shingle; a text without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    found = set(map(b" ".join, zip(*(words[i:] for i in range(shingle))))) if len(words) >= shingle else {b" ".join(words)}
    return np.unique(np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found)).view(np.int64))


def sketch(text: Column, shingle: int = 2, k: int = 32) -> Column:
    """A struct of ``n`` (size of the set), ``same`` (equal for equal sets) and ``least`` (its ``k`` smallest hashes)."""

    @F.pandas_udf("n long, same binary, least array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_hashes(t, shingle) for t in texts]
            yield pd.DataFrame({"n": [len(s) for s in sets], "same": [xxh3_128_digest(s.tobytes()) for s in sets], "least": [s[:k].copy() for s in sets]})

    return of(text)


def whole_set(text: Column, shingle: int = 2) -> Column:
    """All hashes of a text's shingles."""

    @F.pandas_udf("array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingle_hashes(t, shingle) for t in texts])

    return of(text)


def inverted_lists(sets: DataFrame, short: int = 20) -> DataFrame:
    """``key``, ``id``, ``n`` and ``long`` for the neighbours in the sketches of ``sets`` (id, n, least) that several sets have.

    ``long`` tells whether more than ``short`` sets have them.
    """
    neighbours = F.transform(F.sequence(F.lit(1), F.size("least") - 1), lambda i: F.xxhash64(F.get("least", i - 1), F.get("least", i)))
    entries = sets.where("size(least) > 1").select("id", "n", F.explode(neighbours).alias("key"))
    lengths = entries.groupBy("key").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    return entries.join(lengths, "key").select("key", "id", "n", (F.col("length") > short).alias("long"))


def _pairs(members: DataFrame, others: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of members (key, id, n) and others of the same key whose sizes allow the similarity."""
    met = members.join(others.select("key", F.col("id").alias("other"), F.col("n").alias("other_n")), "key")
    alike = F.least("n", "other_n") >= similarity * F.greatest("n", "other_n") - 1e-6
    return met.where(alike & (F.col("id") != F.col("other"))).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def candidates(lists: DataFrame, similarity: float = 0.8, hubs: int = 4) -> DataFrame:
    """All pairs of the short lists, and those of the long ones with ``hubs`` sets each."""
    short, long = lists.where("not long"), lists.where("long")
    # The order of hubs is the same in all lists, so those of a family mostly agree on them.
    hub = long.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(hubs)).alias("part")).agg(F.min_by(F.struct("id", "n"), F.xxhash64("id")).alias("hub"))
    return _pairs(short, short, similarity).union(_pairs(long, hub.select("key", "hub.*"), similarity)).distinct()


def closest_hubs(lists: DataFrame, compared: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs of the long lists with the set of each that is most similar to those it was compared with."""
    score = compared.select(F.explode(F.array("a", "b")).alias("id"), "jaccard").groupBy("id").agg(F.avg("jaccard").alias("score"))
    long = lists.where("long").join(score, "id")
    hub = long.groupBy("key").agg(F.max_by(F.struct("id", "n"), F.struct("score", "id")).alias("hub"))
    return _pairs(long, hub.select("key", "hub.*"), similarity).join(compared, ["a", "b"], "left_anti")


def crowded(lists: DataFrame) -> DataFrame:
    """``id`` of the sets that may resemble one they only meet in these ``lists`` (key, id, n).

    Sets with a similarity of 0.8 share at least 0.6 n - 1 neighbours while sketches hold them whole,
    and at least 5 otherwise, but for some 8 in 10^8.  A set with fewer in these lists meets the
    sets it resembles elsewhere too.
    """
    return lists.groupBy("id", "n").count().where(F.col("count") >= F.least(F.lit(5.0), 0.6 * F.col("n") - 1 - 1e-6)).select("id")


def rarest_shared(whole: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``key``, ``id`` and ``root`` for the rarest shingles of ``whole`` sets (id, root, all) that several groups have.

    Two sets with the similarity have at least that share of either in common.  With the shingles
    of both in one order, they therefore share one of those that come before the rest of that size.
    """
    spread = whole.select("id", F.size("all").alias("n"), "root", F.explode("all").alias("key"))
    several = spread.groupBy("key").agg(F.count(F.lit(1)).alias("length"), (F.min("root") < F.max("root")).alias("mixed")).where("length > 1")
    found = spread.join(several, "key").groupBy("id", "n", "root").agg(F.array_sort(F.collect_list(F.struct("length", "key", "mixed"))).alias("s"))
    # Shingles that no other set has come first and lead nowhere; they are left out of ``s``.
    first = F.greatest(F.size("s") - F.ceil(similarity * F.col("n") - 1e-6) + 1, F.lit(0)).cast("int")
    rare = F.filter(F.slice("s", F.lit(1), first), lambda v: v["mixed"])
    return found.select("id", "root", F.explode(rare).alias("v")).select("v.key", "id", "root")


def _tiles(entries: DataFrame, tile: int) -> DataFrame:
    """``entries`` (key, id, root) dealt into tiles ``key``, ``low``, ``high``: every two sets of a key meet in one.

    The sets of a key are dealt into parts of about ``tile``, and every two parts make a tile, so
    a task's memory doesn't grow with the length of a list.
    """
    parts = entries.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / tile).alias("parts"))
    dealt = entries.join(parts, "key").select("key", "id", "root", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return dealt.select("key", "id", "root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def _common(sets: pd.Series, rows: np.ndarray) -> np.ndarray:
    """How many values each set of ``rows`` has in common with every set."""
    _, column, times = np.unique(np.concatenate(sets.to_numpy()), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = np.repeat(np.arange(len(sets)), sets.map(len))[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(rows), len(sets)), np.float32)
    for start in range(0, column.max(initial=-1) + 1, 4_096):
        here = (column >= start) & (column < start + 4_096)
        has = np.zeros((len(sets), min(4_096, column.max() + 1 - start)), np.float32)
        has[owner[here], column[here] - start] = 1
        common += has[rows] @ has.T
    return common


def families(entries: DataFrame, whole: DataFrame, similarity: float = 0.8, k: int = 32, tile: int = 2_000) -> DataFrame:
    """``key``, ``id`` and ``root`` of the sets that may resemble one of another group, by their sketches.

    All sets that chains of such pairs join have the same key.  ``entries`` (key, id, root) tell
    which sets to compare.  A set is in many of their lists, so only its sketch is sent there.
    """
    kind = whole.schema["id"].dataType.simpleString()

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        ids, root, size = rows["id"].to_numpy(), pd.factorize(rows["root"])[0], rows["least"].map(len).to_numpy()
        common = _common(rows["least"], np.arange(len(ids)))
        likely = (common >= CLEARLY_LESS * similarity * np.maximum(size[:, None], size)) & (root[:, None] != root)
        # Every set is linked with the one that it was reached from: no more links than sets.
        reached_from, left = np.full(len(ids), -1), likely.any(axis=1)
        while left.any():
            ahead = [int(left.argmax())]
            left[ahead] = False
            while ahead:
                here = ahead.pop()
                new = np.flatnonzero(likely[here] & left)
                reached_from[new], left[new] = here, False
                ahead.extend(new.tolist())
        found = np.flatnonzero(reached_from >= 0)
        return pd.DataFrame({"a": ids[found], "b": ids[reached_from[found]]})

    # 32 bits of each hash will do to tell which sets are worth a comparison.
    sketches = whole.select("id", F.slice(F.array_sort(F.transform("all", lambda v: F.hash(v))), 1, k).alias("least"))
    # Sketches are small, their comparison is not: it is spread by a number of tasks, not by bytes.
    tasks = int(whole.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _tiles(entries, tile).join(sketches, "id").repartition(tasks, "key", "low", "high")
    likely = dealt.groupBy("key", "low", "high").applyInPandas(join, f"a {kind}, b {kind}")
    reached = smallest_reachable(likely)
    family = reached.select(F.col("node").alias("id"), F.col("root").alias("key")).union(reached.select("root", "root").distinct())
    return family.join(entries.select("id", "root").distinct(), "id").select("key", "id", "root")


def links_between_groups(entries: DataFrame, whole: DataFrame, similarity: float = 0.8, tile: int = 2_000) -> DataFrame:
    """Pairs ``a`` < ``b`` of different groups with the similarity, among all that share a key of ``entries`` (key, id, root).

    Whole sets are only sent where those of a family are compared, each with all others once.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, root, size = rows["id"].to_numpy(), pd.factorize(rows["root"])[0], rows["all"].map(len).to_numpy()
        # The largest group is met by the others only, never by itself.
        others = np.flatnonzero(root != np.bincount(root).argmax())
        common = _common(rows["all"], others)
        union = size[others][:, None] + size - common
        x, y = np.nonzero((common >= similarity * union - 1e-6) & (root[others][:, None] != root))
        return pd.DataFrame({"a": np.minimum(ids[others[x]], ids[y]), "b": np.maximum(ids[others[x]], ids[y])})

    kind = whole.schema["id"].dataType.simpleString()
    alike = _tiles(families(entries, whole, similarity, tile=tile), tile)
    return alike.join(whole.select("id", "all"), "id").groupBy("key", "low", "high").applyInPandas(compare, f"a {kind}, b {kind}").distinct()


def _both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` with the columns of ``rows`` (id, ...) for both sides, as structs ``x`` and ``y``."""
    value = rows.select("id", F.struct(*(c for c in rows.columns if c != "id")).alias("v"))
    first = pairs.join(value.select(F.col("id").alias("a"), F.col("v").alias("x")), "a")
    return first.join(value.select(F.col("id").alias("b"), F.col("v").alias("y")), "b")


def estimate(x: Column, y: Column) -> Column:
    """Jaccard similarity of two sets by the union of their sketches (structs ``n``, ``least``).

    It looks at hashes up to where the shorter reaching sketch ends; a sketch that holds its
    whole set never ends.
    """

    def end(s: Column) -> Column:
        return F.when(F.size(s["least"]) < s["n"], F.array_max(s["least"])).otherwise(F.lit(2**63 - 1))

    upto = F.least(end(x), end(y))
    a, b = (F.filter(s["least"], lambda v: v <= upto) for s in (x, y))
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def jaccard(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """``pairs`` with the Jaccard similarity of their ``whole`` sets (id, all)."""
    common = F.size(F.array_intersect("x.all", "y.all"))
    return _both(pairs, whole).select("a", "b", (common / (F.size("x.all") + F.size("y.all") - common)).alias("jaccard"))


def links(documents: DataFrame, sets: DataFrame, similarity: float = 0.8, shingle: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of ``sets`` (id, n, least) with at least that Jaccard similarity, by their texts in ``documents`` (id, text).

    They join all sets that chains of similar ones join; of a long list, not every pair is returned.
    """
    lists = checkpoint(inverted_lists(sets))
    likely = _both(candidates(lists, similarity), sets).where(estimate(F.col("x"), F.col("y")) >= CLEARLY_LESS * similarity)
    likely = checkpoint(likely.select("a", "b"))
    long = lists.where("long")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("id")).union(crowded(long)).distinct()
    # Merged at every size, so that the plan for large tables is the one for small ones.
    whole = checkpoint(documents.join(wanted.hint("merge"), "id", "left_semi").select("id", whole_set(F.col("text"), shingle).alias("all")))
    compared = checkpoint(jaccard(likely, whole))
    again = jaccard(closest_hubs(lists, compared, similarity), whole)
    near = checkpoint(compared.union(again).where(F.col("jaccard") >= similarity - 1e-9).select("a", "b"))
    root = smallest_reachable(near).withColumnRenamed("node", "id")
    # Lists whose sets are all in one group have nothing left to find.
    grouped = long.join(root, "id", "left").withColumn("root", F.coalesce("root", "id"))
    open_lists = grouped.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    apart = crowded(long.join(open_lists, "key", "left_semi")).join(root, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    entries = checkpoint(rarest_shared(whole.join(apart, "id"), similarity))
    return near.union(links_between_groups(entries, whole, similarity))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, shingle: int = 2) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``component_id`` is the smallest key that a chain of links leads to, the document's own
    included; the document with that key is kept.  Texts without words, and null ones, are
    linked with nothing.  Rows that share a key are judged by their own texts each.  A row
    without a key gets the component of equal texts, or null, and is kept only in the latter
    case.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    marked = checkpoint(rows.select("id", sketch(F.col("text"), shingle).alias("s")).select("id", "s.*"))
    first = marked.where("n > 0 and id is not null").groupBy("same").agg(F.min(F.struct("id", "n", "least")).alias("one"))
    first = checkpoint(first.select("same", "one.*"))
    root = smallest_reachable(links(rows, first.select("id", "n", "least"), similarity, shingle))
    # The first document of a set stands for its copies.
    group = first.join(root, first["id"] == root["node"], "left").select("same", F.coalesce("root", "id").alias("component"))
    found = marked.join(group, "same", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
