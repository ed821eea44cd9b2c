"""Which hashtags go with which tracked terms more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.records import distinct_records
from chatterlens.operators.windows import term_mentions
from chatterlens.session import checkpoint


def term_associations(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Posts that share a tracked term and a hashtag, and how far above chance they are (``lift``).

    ``posts`` has partition, offset, text and hashtags and may hold copies of a record; those
    without text or hashtags are left out.  ``tracked`` tells whether the hashtag, with or
    without its sign, is a tracked term already.
    """
    key = ["partition", "offset"]
    parsed = posts.where("text is not null and hashtags is not null")
    parsed = checkpoint(parsed.select(*key, "text", F.array_distinct("hashtags").alias("hashtags")))
    once = distinct_records(parsed.select(*key, "hashtags"))
    per_hashtag = once.select(F.explode("hashtags").alias("hashtag")).groupBy("hashtag").agg(F.count(F.lit(1)).alias("_carry"))
    matches = checkpoint(term_mentions(parsed, terms, [*key, "hashtags"]))
    per_term = matches.groupBy("term").agg(F.count(F.lit(1)).alias("_mention"))
    both = matches.select("term", F.explode("hashtags").alias("hashtag")).groupBy("term", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    lowered = terms.where("term is not null").select(F.lower("term").alias("_name"))
    names = lowered.union(lowered.where("_name like '#%'").select(F.expr("substring(_name, 2)"))).distinct().withColumn("_known", F.lit(True))
    lift = F.col("posts") * F.lit(float(once.count())) / (F.col("_mention") * F.col("_carry"))
    return both.join(per_term, "term").join(per_hashtag, "hashtag").join(names, F.lower("hashtag") == F.col("_name"), "left").select(
        "term", "hashtag", "posts", lift.alias("lift"), F.coalesce("_known", F.lit(False)).alias("tracked"))
