"""Token preparation for the topic model.

clean -> shrink white space -> split -> keep letters -> drop stop words ->
lower-case Porter stems.  Every step is an array expression on the post's own
row, so the chain needs no shuffle, runs on streams, and keeps posts whose
token list ends up empty.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.porter import porter_stems
from chatterlens.functions.text import letter_words, remove_words


def stem_tokens(tokens: Column) -> Column:
    """Lower-case each token and reduce it to its Porter stem; order and repeats stay."""
    return porter_stems(tokens)


def kept_tokens(text: Column, stop_words: list[str]) -> Column:
    """The token chain up to stemming: clean, shrink, split, keep letters, drop stop words."""
    return remove_words(letter_words(text), stop_words)


def prepare_tokens(text: Column, stop_words: list[str]) -> Column:
    """The full token chain on a raw post text, as one column expression."""
    return stem_tokens(kept_tokens(text, stop_words))


def token_documents(posts: DataFrame, stop_words: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``tokens`` for every post with text."""
    kept = posts.filter(F.col("text").isNotNull()).select(
        *keep, kept_tokens(F.col("text"), stop_words).alias("_kept"))
    return kept.select(*keep, stem_tokens(F.col("_kept")).alias("tokens"))


def explode_tokens(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per token occurrence: ``keys``, 1-based ``pos`` and ``token``."""
    return docs.select(*keys, F.posexplode("tokens").alias("pos", "token")).withColumn(
        "pos", (F.col("pos") + 1).cast("int"))


def token_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every token over all documents (a partial aggregate)."""
    return docs.select(F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("count"))


def remove_words_by_join(docs: DataFrame, words: DataFrame, key: list[str],
                         tokens: str = "tokens", out: str = "tokens") -> DataFrame:
    """Drop stop words listed in a table too large to embed in a plan.

    Tokens are exploded with positions, anti-joined with the lower-cased word
    table, and gathered back per record in their order; records left with no
    token keep an empty list.
    """
    # Copies of a record explode to the same (key, position, token) rows; keep one.
    exploded = docs.select(*key, F.posexplode_outer(tokens).alias("_pos", "_tok")).distinct()
    lowered = words.select(F.lower("word").alias("_w")).distinct()
    kept = exploded.join(lowered, F.lower(exploded["_tok"]) == lowered["_w"], "left_anti")
    gathered = kept.groupBy(*[F.col(k).alias(f"_of_{k}") for k in key]).agg(F.array_sort(F.collect_list(
        F.when(F.col("_tok").isNotNull(), F.struct("_pos", "_tok")))).alias("_gathered"))
    same = reduce(and_, [docs[k].eqNullSafe(gathered[f"_of_{k}"]) for k in key])
    return docs.join(gathered, same, "left").drop(*gathered.columns[:-1], tokens).withColumn(
        out, F.coalesce(F.transform("_gathered", lambda x: x.getField("_tok")),
                        F.array().cast("array<string>"))).drop("_gathered")


def kept_documents(posts: DataFrame, stop_words: DataFrame, keep: list[str], key: list[str],
                   out: str = "tokens") -> DataFrame:
    """``keep`` columns plus ``out``, the tokens before stemming, for a stop-word table of any size.

    The list is embedded in the plan when it fits the bound; otherwise stop
    words are removed by an anti-join on the exploded tokens.
    """
    from chatterlens.operators.lookups import LookupTooLarge, stop_word_list

    try:
        words = stop_word_list(stop_words)
    except LookupTooLarge:
        base = posts.filter(F.col("text").isNotNull()).select(
            *keep, letter_words("text").alias("_all"))
        return remove_words_by_join(base, stop_words, key, "_all", out)
    return posts.filter(F.col("text").isNotNull()).select(*keep, kept_tokens(F.col("text"), words).alias(out))


def token_documents_with(posts: DataFrame, stop_words: DataFrame, keep: list[str],
                         key: list[str]) -> DataFrame:
    """``token_documents`` for a stop-word table of any size."""
    kept = kept_documents(posts, stop_words, keep, key, "_kept")
    return kept.select(*keep, stem_tokens(F.col("_kept")).alias("tokens"))
