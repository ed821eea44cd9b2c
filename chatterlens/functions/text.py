"""Post-text cleaning and token expressions.

All patterns are Java regular expressions evaluated inside the JVM, so the
cleaning chain stays in whole-stage code generation.  White space is spelled
out as a character class because Java's ``\\s`` is ASCII-only, while post text
routinely carries no-break and other Unicode spaces.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterlens.functions.lookup import hashed_table

# Unicode white space: the characters for which Python's str.isspace() holds.
WHITESPACE = (
    "\\t-\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# Punctuation replaced by one space:  ! " $ % & ' ( ) * + , - . / : ; < = > ? @
# [ ] ^ _ ` { | } ~  plus U+2022 (bullet) and U+00E2 (a with circumflex).
# '#' and backslash are deliberately absent.
PUNCTUATION = (
    "\\x{21}\\x{22}\\x{24}-\\x{2F}\\x{3A}-\\x{40}\\x{5B}\\x{5D}-\\x{60}"
    "\\x{7B}-\\x{7E}\\x{2022}\\x{E2}"
)

# Characters trimmed from both ends after link removal: the letters of "[link]".
LINK_TRIM = "[]link"

_HTTP_LINK = f"http[^{WHITESPACE}]+"
_SHORT_LINK = f"bit[^\\n]ly/[^{WHITESPACE}]+"
_RETWEET = f"RT[{WHITESPACE}]@[A-Za-z][A-Za-z0-9_-]+"
_HANDLE = "@[A-Za-z][A-Za-z0-9_-]+"
_PUNCT_RUN = f"[{PUNCTUATION}]+"
_DIGITS = "[0-9]+"
_HASHTAG = "#[A-Za-z][A-Za-z0-9_-]+"
_WS_RUN = f"[{WHITESPACE}]+"
_NON_WS_RUN = f"[^{WHITESPACE}]+"
_NON_LETTERS = "\\P{L}+"
_LETTER_RUN = "\\p{L}+"
_NEITHER_LETTER_NOR_SPACE = f"[^\\p{{L}}{WHITESPACE}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_links(text: Column | str, trim_link_chars: bool = True) -> Column:
    """Delete ``http...`` and ``bit?ly/...`` runs, then trim '[link]' characters.

    The trim removes any of the characters ``[ ] l i n k`` from both ends, so
    ``'nice look'`` becomes ``'ce loo'``; pass ``trim_link_chars=False`` to keep
    the ends.
    """
    out = F.regexp_replace(_col(text), _HTTP_LINK, "")
    out = F.regexp_replace(out, _SHORT_LINK, "")
    if trim_link_chars:
        out = F.btrim(out, F.lit(LINK_TRIM))
    return out


def strip_mentions(text: Column | str) -> Column:
    """Delete ``RT @handle`` prefixes, then every remaining ``@handle``."""
    out = F.regexp_replace(_col(text), _RETWEET, "")
    return F.regexp_replace(out, _HANDLE, "")


def strip_punctuation(text: Column | str) -> Column:
    """Replace each run of punctuation characters with a single space."""
    return F.regexp_replace(_col(text), _PUNCT_RUN, " ")


def strip_numbers(text: Column | str) -> Column:
    """Delete ASCII digits; other Unicode digits stay."""
    return F.regexp_replace(_col(text), _DIGITS, "")


def strip_hashtags(text: Column | str) -> Column:
    """Delete ``#tag`` runs (an ASCII letter followed by one or more tag characters)."""
    return F.regexp_replace(_col(text), _HASHTAG, "")


def clean_text(text: Column | str, remove_hashtags: bool = False) -> Column:
    """Links, then handles, then (optionally hashtags,) punctuation, then digits.

    Hashtag removal runs before punctuation when enabled, because the
    punctuation step would otherwise split a tag such as ``#new_in``.
    """
    out = strip_mentions(strip_links(text))
    if remove_hashtags:
        out = strip_hashtags(out)
    return strip_numbers(strip_punctuation(out))


def shrink_whitespace(text: Column | str) -> Column:
    """Collapse white-space runs to one space and trim both ends."""
    collapsed = F.regexp_replace(_col(text), _WS_RUN, " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def tokenize(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(_col(text), F.lit(_NON_WS_RUN), 0)


def normalize_tokens(tokens: Column | str) -> Column:
    """Delete every non-letter character from each token; drop emptied tokens."""
    stripped = F.transform(_col(tokens), lambda t: F.regexp_replace(t, _NON_LETTERS, ""))
    return F.filter(stripped, lambda t: t != F.lit(""))


def letter_words(text: Column | str) -> Column:
    """The letters of each token of the cleaned text, in order; tokens without letters are left out.

    The same words as cleaning, shrinking, splitting and normalizing give one after the other, but
    what is no letter leaves the whole text at once: after punctuation, only white space ends a word.
    """
    spaced = strip_punctuation(strip_mentions(strip_links(text)))
    return F.regexp_extract_all(F.regexp_replace(spaced, _NEITHER_LETTER_NOR_SPACE, ""), F.lit(_LETTER_RUN), 0)


def letter_tokens(text: Column | str) -> Column:
    """Runs of letters of the lower-cased text: the tokens the lexicon scores."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(_LETTER_RUN), 0)


def remove_words(tokens: Column | str, words: list[str]) -> Column:
    """Drop tokens whose lower-case form is in ``words``; order and repeats stay.

    ``words`` is embedded in the plan as a hashed literal table, so callers
    must bound its size (see ``operators.lookups.stop_word_list``).
    """
    lowered = tuple(sorted({w.lower() for w in words}))
    if not lowered:
        return _col(tokens)
    table = _word_table(lowered)
    return F.filter(_col(tokens), lambda t: ~table.contains(F.lower(t)))


@lru_cache(maxsize=16)
def _word_table(words: tuple[str, ...]):
    return hashed_table({w: F.lit(True) for w in words}, "boolean")
