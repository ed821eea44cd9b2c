"""How filters interact: what each removes in every order, and its fair share by Shapley value.

A document either fails a filter or not, whatever ran before, so a set of filters removes the
documents that fail any of them.  With ``n`` filters there are 2^n sets, the coalitions, and
their removals tell everything: what a filter removes at its step of an order is the
difference of two coalitions, and its Shapley value solves a least squares problem over all.
Only counts for each pattern of failures are needed, however many documents there are.
"""

from __future__ import annotations

import json
from fractions import Fraction
from functools import lru_cache
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


@lru_cache
def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters the factor of every coalition's removal in its Shapley value, times n!.

    The value x minimizes the sum over proper coalitions S of k(S) * (removed(S) - sum of x in S)^2,
    where k(S) = (n - 1) / (comb(n, |S|) * |S| * (n - |S|)), under the constraint that all x add up
    to what all filters remove.  The normal equations with a multiplier for the constraint are
    solved in fractions, once for all removals.
    """
    full = (1 << n) - 1
    member = [[s >> i & 1 for i in range(n)] for s in range(full + 1)]
    kernel = [Fraction(0) if s in (0, full) else Fraction(n - 1, comb(n, sum(member[s])) * sum(member[s]) * (n - sum(member[s]))) for s in range(full + 1)]
    # Row i: derivative by x_i; last row: the constraint.  Right of the bar, one column for each coalition.
    rows = [[sum((k * m[i] * m[j] for k, m in zip(kernel, member, strict=True)), Fraction(0)) for j in range(n)] + [Fraction(1)] + [k * m[i] for k, m in zip(kernel, member, strict=True)] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(s == full) for s in range(full + 1)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [v - rows[r][i] * w for v, w in zip(rows[r], rows[i], strict=True)]
    return [[int(v * factorial(n)) for v in rows[i][n + 1 :]] for i in range(n)]


def failures(text: Column) -> dict[str, Column]:
    """Whether a text (null: empty) fails each filter that looks at it alone.

    A: under 50 words.  B: under 65% of words are distinct.  C: over 5% of characters are A to Z.
    D: a character of ``#$%&*|``.  Words are runs without blanks, tabs and line breaks.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(documents: DataFrame, labels: DataFrame | None = None, part: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``part``, ``failed`` (bits: A is 1, B 2, C 4, D 8, E 16), ``documents`` and how many of them have each label.

    E: a smaller key has the same text; every document of a text fails it but those with the
    smallest key.  A null key is greater than all others.  Parts are strings, null ones empty.
    ``labels`` has the key, each once, and boolean columns.
    """
    alone = sum(F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failures(F.col(text)).values()))
    last = F.lit(2**63 - 1)
    rows = documents.select(
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(key), last).alias("id"),
        F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"),
        alone.alias("alone"),
    )
    each = rows.groupBy("digest", "id", "part", "alone").agg(F.count(F.lit(1)).alias("documents"))
    first = each.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    # The smallest key of a text belongs to the join, so that many copies don't meet in one task.
    judged = each.join(first, ["digest", "id"], "left").withColumn("failed", F.col("alone") + F.when(F.col("first"), 0).otherwise(16))
    marks = [] if labels is None else [c for c in labels.columns if c != key]
    if marks:
        judged = judged.join(labels.select(F.col(key).alias("id"), *marks), "id", "left")
    return judged.groupBy("part", "failed").agg(F.sum("documents").alias("documents"), *(F.sum(F.when(F.col(m), F.col("documents")).otherwise(0)).alias(m) for m in marks))


def audit(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row for each part, order of the filters and step, from ``failure_counts``.

    ``kept`` documents remain after the step; it removed ``removed``, of them ``<label>_lost``
    with each label.  ``redundant`` ones fail the step's filter but were gone; ``unique_fails``
    fail no other.  ``shapley`` is what the filter removes, summed over all orders.  A part
    without documents gives no rows.
    """
    n = len(filters)
    coalitions = range(1 << n)
    marks = [c for c in counts.columns if c not in ("part", "failed", "documents")]

    def removed(what: str) -> Column:
        """What each coalition removes, as an array."""
        return F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(what)).otherwise(0)) for s in coalitions))

    table = counts.groupBy("part").agg(F.sum("documents").alias("all"), *(removed(c).alias(f"by_{c}") for c in ("documents", *marks)))
    shapley = F.array(*(sum(w * F.get("by_documents", F.lit(s)) for s, w in enumerate(weights) if w) for weights in shapley_weights(n)))
    steps = []
    for order in permutations(range(n)):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": name, "step": step, "filter": i, "before": before, "after": before | 1 << i})
            before |= 1 << i
    orders = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, filter int, before int, after int>>")
    at = lambda what, s: F.get(F.col(f"by_{what}"), s)
    full, own = F.lit((1 << n) - 1), F.col("after") - F.col("before")
    gone = at("documents", F.col("after")) - at("documents", F.col("before"))
    return table.withColumn("shapley", shapley).select("*", F.inline(orders)).select(
        "part", "filter_order", "step",
        (F.col("all") - at("documents", F.col("after"))).alias("kept"),
        gone.alias("removed"),
        (at("documents", own) - gone).alias("redundant"),
        (at("documents", full) - at("documents", full.bitwiseXOR(own))).alias("unique_fails"),
        *((at(m, F.col("after")) - at(m, F.col("before"))).alias(f"{m}_lost") for m in marks),
        F.get("shapley", F.col("filter")).alias("shapley"),
    )
