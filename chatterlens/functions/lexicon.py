"""Lexicon sentiment scoring as a stateless column expression.

Follows the lexicon-averaging approach of De Smedt and Daelemans, "Pattern for
Python" (JMLR 2012): tokens are the letter runs of the lower-cased text; a hit
is a token listed as a ``word``; an intensifier just before a hit scales both
of its scores (clamped to range); a negator just before the hit, or just
before that intensifier, multiplies polarity by the negator's factor.  Each
score is the mean over the hits that carry that score (a lexicon word with a
missing score counts only for the other one), 0.0 with no such hit, and null
for null text.

The lexicon is embedded in the plan as a hashed literal table (constant-time
lookup per token), which keeps scoring stateless: it runs unchanged on a
stream, with no join or regrouping per token.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterlens.functions.lookup import HashedTable, hashed_table
from chatterlens.functions.text import letter_tokens

WORD, INTENSIFIER, NEGATOR = 0, 1, 2
_KIND_CODES = {"word": WORD, "intensifier": INTENSIFIER, "negator": NEGATOR}
DEFAULT_NEGATOR_FACTOR = -0.5


@dataclass(frozen=True)
class LexiconEntry:
    term: str
    kind: str
    polarity: float | None = None
    subjectivity: float | None = None
    factor: float | None = None


ENTRY_TYPE = "struct<kind:int,polarity:double,subjectivity:double,factor:double>"


def lexicon_table(entries: list[LexiconEntry]) -> HashedTable:
    """The lexicon as an embedded ``term -> struct<kind, polarity, subjectivity, factor>`` table."""
    return _lexicon_table(tuple(entries))


@lru_cache(maxsize=16)
def _lexicon_table(entries: tuple[LexiconEntry, ...]) -> HashedTable:
    # Building the literal costs one driver round trip per value, so a
    # lexicon's table is built once per process and reused by every plan.
    values: dict[str, Column] = {}
    for e in entries:
        code = _KIND_CODES.get(e.kind)
        if code is None or e.term is None:
            continue
        factor = e.factor
        if factor is None:
            factor = DEFAULT_NEGATOR_FACTOR if code == NEGATOR else 1.0
        values[e.term.lower()] = F.struct(
            F.lit(code).alias("kind"),
            F.lit(e.polarity).cast("double").alias("polarity"),
            F.lit(e.subjectivity).cast("double").alias("subjectivity"),
            F.lit(factor).cast("double").alias("factor"),
        )
    return hashed_table(values, ENTRY_TYPE)


def _clamp(x: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null stays null (``greatest`` alone would skip it)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable."""
    return F.get(F.transform(F.array(value), body), 0)


def sentiment_scores(text: Column, lexicon: HashedTable) -> Column:
    """``struct<polarity double, subjectivity double>`` of a text column."""
    looked_up = F.transform(letter_tokens(text), lexicon.lookup)
    return F.when(text.isNotNull(), scores_of_entries(looked_up))


def scores_of_entries(entries: Column) -> Column:
    """``struct<polarity double, subjectivity double>`` from the lexicon entries of a text's tokens, null where there is none."""
    return _let(entries, _scores_of_entries)


def _scores_of_entries(entries: Column) -> Column:
    def score(e: Column, i: Column) -> Column:
        prev = F.get(entries, i - 1)
        prev2 = F.get(entries, i - 2)
        prev_is_int = F.coalesce(prev.getField("kind") == INTENSIFIER, F.lit(False))
        prev_is_neg = F.coalesce(prev.getField("kind") == NEGATOR, F.lit(False))
        prev2_is_neg = F.coalesce(prev2.getField("kind") == NEGATOR, F.lit(False))
        mult = F.when(prev_is_int, prev.getField("factor")).otherwise(F.lit(1.0))
        neg_factor = (
            F.when(prev_is_neg, prev.getField("factor"))
            .when(prev_is_int & prev2_is_neg, prev2.getField("factor"))
            .otherwise(F.lit(1.0))
        )
        pol = _clamp(e.getField("polarity") * mult, -1.0, 1.0) * neg_factor
        subj = _clamp(e.getField("subjectivity") * mult, 0.0, 1.0)
        return F.when(
            F.coalesce(e.getField("kind") == WORD, F.lit(False)),
            F.struct(pol.alias("p"), subj.alias("s")),
        )

    def summarize(hits: Column) -> Column:
        def mean(field: str) -> Column:
            known = F.filter(hits, lambda h: h.getField(field).isNotNull())
            n = F.size(known)
            total = F.aggregate(known, F.lit(0.0), lambda acc, h: acc + h.getField(field))
            return F.when(n > 0, total / n).otherwise(F.lit(0.0))

        return F.struct(mean("p").alias("polarity"), mean("s").alias("subjectivity"))

    hits = F.filter(F.transform(entries, score), lambda h: h.isNotNull())
    return _let(hits, summarize)
