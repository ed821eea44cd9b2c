"""Small lookup tables: the sentiment lexicon and stop words.

These dimension tables are embedded in query plans as literals (a hashed
table), which keeps the per-post work stateless and free of
joins.  Each loader checks the table's size first and raises
``LookupTooLarge`` beyond a bound, so a plan never silently ships an unbounded
literal to every task; jobs then score and filter by joins instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.lexicon import LexiconEntry

MAX_LEXICON_TERMS = 20_000
MAX_STOP_WORDS = 20_000


class LookupTooLarge(ValueError):
    """A lookup table exceeds the size that may be embedded in a plan."""


def _bounded_collect(df: DataFrame, limit: int, what: str) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LookupTooLarge(f"{what} has more than {limit} rows")
    return rows


def lexicon_entries(lexicon: DataFrame, limit: int | None = None) -> list[LexiconEntry]:
    """Lexicon rows with a term and a known kind."""
    limit = MAX_LEXICON_TERMS if limit is None else limit
    df = lexicon.select("term", "kind", "polarity", "subjectivity", "factor").filter(
        F.col("term").isNotNull() & F.col("kind").isin("word", "intensifier", "negator"))
    rows = _bounded_collect(df, limit, "lexicon")
    return [LexiconEntry(r.term, r.kind, r.polarity, r.subjectivity, r.factor) for r in rows]


def stop_word_list(stop_words: DataFrame, limit: int | None = None) -> list[str]:
    """Distinct stop words."""
    limit = MAX_STOP_WORDS if limit is None else limit
    df = stop_words.select("word").filter(F.col("word").isNotNull()).distinct()
    return sorted(r.word for r in _bounded_collect(df, limit, "stop word list"))


def scoring_lexicon(lexicon: DataFrame) -> list[LexiconEntry] | DataFrame:
    """The lexicon as entries to embed in a stream's plan, or the table itself, to join, if it is too large."""
    try:
        return lexicon_entries(lexicon)
    except LookupTooLarge:
        return lexicon
