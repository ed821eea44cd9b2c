"""Mixing sources to target weights by systematic sampling, in DataFrame operations alone.

Every document of a source is expected the same number of times: the source's target over
its size.  These expectations are summed along the source, from small to large documents,
with one random offset in front; a document is taken once for each whole number that the sum
passes at it.  Small and large documents so come in their true proportion, and what a source
gives differs from its target by about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.session import checkpoint

#: Documents of one source and about one size are dealt into so many groups, so that none
#: of them grows to a task that one executor can't hold.
PARTS = 1024


def word_count(text: Column) -> Column:
    """Number of runs without blanks, tabs and line breaks (U+0009 to U+000D); null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to one row for each source (``source_name``, ``no_source``, ``source_size``).

    Sources in code point order, the null one last, weigh ``weights``, which repeat.  They
    share ``share`` times the size of all; none gets more than ``most`` times its own size,
    and what it can't take goes to the others by weight.

    In the order of limit over weight, the sources up to some point take their limit, and
    those beyond it share the rest: the first source whose share of what is left stays within
    its limit is where that begins.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.row_number().over(Window.orderBy("no_source", "source_name")) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * most
    rows = sizes.withColumn("weight", weight).withColumns({"limit": limit, "fills_at": limit / F.col("weight")})
    by_level = Window.orderBy("fills_at", "no_source", "source_name")
    taken = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(Window.partitionBy()) * share - taken
    rows = rows.withColumn("level", left / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "no_source", "source_name", "level"))).over(Window.partitionBy())["level"]
    return rows.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), "limit"))).drop("weight", "limit", "fills_at", "level")


def mix(documents: DataFrame, size: Column, source: str = "source", key: str = "doc_id", seed: int = 1, **shares) -> DataFrame:
    """All rows of ``documents`` as struct ``row``, and struct ``mix``: size, source_size, target and copies.

    ``copies`` is how often the mix takes the document, at most ``most`` rounded up; ``shares``
    go to ``targets``.  Documents of size 0 count as documents but add nothing.  The same
    rows and seed give the same copies; rows with equal key, size and source may trade theirs.
    """
    group = ["source_name", "no_source", "size_class", "part"]
    rows = documents.select(
        F.struct("*").alias("row"),
        size.alias("size"),
        F.coalesce(F.col(source), F.lit("")).alias("source_name"),
        F.col(source).isNull().alias("no_source"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(PARTS)).alias("part"),
        F.col(key).alias("key"),
    ).withColumn("size_class", F.floor(2 * F.log2(F.col("size") + 1)))
    counts = checkpoint(rows.groupBy(group).agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    of_source = targets(counts.groupBy("source_name", "no_source").agg(F.sum("words").alias("source_size")), **shares)
    along = Window.partitionBy("source_name", "no_source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        counts.withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0)))
        .join(of_source, ["source_name", "no_source"])
        .select(*group, "before", "source_size", "target")
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source_name", "no_source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    place = F.col("before") + F.row_number().over(Window.partitionBy(group).orderBy("size", "key"))
    copies = F.floor(offset + rate * F.col("place")) - F.floor(offset + rate * (F.col("place") - 1))
    return (
        rows.join(places, group)
        .withColumn("place", place)
        .select("row", F.struct("size", "source_size", "target", copies.alias("copies")).alias("mix"))
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: the rows given to ``mix``, each as often as it is taken."""
    times = F.sequence(F.lit(1), F.col("mix.copies").cast("int"))
    return mixed.where("mix.copies > 0").select("row", F.explode(times)).select("row.*")
