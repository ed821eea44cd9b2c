"""Porter stemming of columns of words and word lists.

Implements M.F. Porter, "An algorithm for suffix stripping", Program 14(3),
1980, as published.  Only a, e, i, o, u and y are ever vowels; y is a vowel
exactly when it follows a consonant.  Words of one or two characters are
returned unchanged.

Posts share most of their words, so Python workers take them as Arrow batches,
stem each distinct word of a batch once, and keep the stems of recent words.

A word's consonant/vowel form is a string over ``C``/``V``.  Because the class
of a letter depends only on the letters before it, the form of a prefix is the
prefix of the form, so each step computes the form of its word once and reads
every stem's form from it.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

#: Words whose stems a worker keeps.
KEPT_WORDS = 100_000

# Suffix rules of steps 2, 3 and 4, as (suffix, replacement), in the paper's order.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
STEP4_RULES = [(suffix, "") for suffix in (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)]


def consonant_vowel_form(word: str) -> str:
    """``V`` for each vowel of the word and ``C`` for each other character."""
    form, before = [], "V"
    for letter in word:
        before = "V" if letter in "aeiou" or (letter == "y" and before == "C") else "C"
        form.append(before)
    return "".join(form)


def _measure(form: str) -> int:
    """Porter's m: the number of vowel-to-consonant transitions."""
    return form.count("VC")


def _ends_cvc(word: str, form: str) -> bool:
    return form[:len(word)].endswith("CVC") and word[-1] not in "wxy"


def _suffix_rules(w: str, rules: list[tuple[str, str]], min_measure: int) -> str:
    """Apply the rule with the longest matching suffix, if its stem qualifies."""
    found = [rule for rule in rules if w.endswith(rule[0])]
    if not found:
        return w
    suffix, replacement = max(found, key=lambda rule: len(rule[0]))
    stem = w[:-len(suffix)]
    if _measure(consonant_vowel_form(stem)) < min_measure or (suffix == "ion" and stem[-1] not in "st"):
        return w
    return stem + replacement


def _step1a(w: str) -> str:
    if w.endswith(("sses", "ies")):
        return w[:-2]
    return w[:-1] if w.endswith("s") and not w.endswith("ss") else w


def _step1b(w: str) -> str:
    form = consonant_vowel_form(w)
    if w.endswith("eed"):
        return w[:-1] if _measure(form[:-3]) > 0 else w
    stem = w[:-2] if w.endswith("ed") else w[:-3] if w.endswith("ing") else ""
    if "V" not in form[:len(stem)]:
        return w
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem[-2:] == stem[-1] * 2 and form[len(stem) - 1] == "C":
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if _measure(form[:len(stem)]) == 1 and _ends_cvc(stem, form) else stem


def _step1c(w: str) -> str:
    return w[:-1] + "i" if w.endswith("y") and "V" in consonant_vowel_form(w[:-1]) else w


def _step5(w: str) -> str:
    form = consonant_vowel_form(w)
    if w.endswith("e"):
        m = _measure(form[:-1])
        if m > 1 or (m == 1 and not _ends_cvc(w[:-1], form)):
            w = w[:-1]
    return w[:-1] if w.endswith("ll") and _measure(form[:len(w)]) > 1 else w


@lru_cache(maxsize=KEPT_WORDS)
def stem(word: str) -> str:
    """The stem of a lower-cased word."""
    if len(word) <= 2:
        return word
    w = _step1c(_step1b(_step1a(word)))
    w = _suffix_rules(_suffix_rules(w, STEP2_RULES, 1), STEP3_RULES, 1)
    return _step5(_suffix_rules(w, STEP4_RULES, 2))


def _stems(words: pa.Array) -> pa.Array:
    coded = words.dictionary_encode()
    return pa.array([stem(w) for w in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


@F.arrow_udf(StringType())
def _stem_words(words: pa.Array) -> pa.Array:
    return _stems(words)


@F.arrow_udf(ArrayType(StringType()))
def _stem_lists(lists: pa.Array) -> pa.Array:
    stems = pa.ListArray.from_arrays(lists.offsets, _stems(lists.values))
    return pc.if_else(lists.is_null(), None, stems) if lists.null_count else stems


def porter_stem(word: Column | str) -> Column:
    """Porter stem of an already lower-cased word; words up to two characters stay."""
    return _stem_words(word)


def porter_stems(words: Column | str) -> Column:
    """The lower-cased Porter stems of a list of words; order and repeats stay."""
    return _stem_lists(F.transform(words, F.lower))
