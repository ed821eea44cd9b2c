"""Language identification by cross-parsing against labelled text.

The words of a language's labelled text go into a suffix automaton, which knows all their
substrings.  A text is cut, word by word, into the longest phrases that the automaton
knows; ``phrases * log2(labelled characters) / characters`` estimates the bits a character
takes under that language, and the language with the fewest bits wins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.worker import kept

#: Runs of letters and, since ``re`` has no class for letters alone, of signs like ``½``, ``①`` and ``Ⅷ``.
WORD = re.compile(r"[^\W\d_]+")

#: The language of texts without a letter.
UNDETERMINED = "und"


def words_of(text: str | None) -> list[str]:
    """Lower-case words that have a letter."""
    words = WORD.findall(text.lower()) if text else []
    return words if all(map(str.isalpha, words)) else [w for w in words if any(map(str.isalpha, w))]


class SuffixAutomaton:
    """Recognizes every substring of the words it was built from."""

    def __init__(self, words: list[str]):
        step: list[dict[str, int]] = [{}]
        link, length = [-1], [0]
        for word in words:
            last = 0
            for char in word:
                known = step[last].get(char)
                if known is not None and length[known] == length[last] + 1:
                    last = known
                    continue
                new = len(step)
                step.append({})
                length.append(length[last] + 1)
                link.append(0)
                at = last
                while at >= 0 and char not in step[at]:
                    step[at][char] = new
                    at = link[at]
                if at >= 0:
                    old = step[at][char]
                    if length[old] == length[at] + 1:
                        link[new] = old
                    else:
                        copy = len(step)
                        step.append(dict(step[old]))
                        length.append(length[at] + 1)
                        link.append(link[old])
                        while at >= 0 and step[at].get(char) == old:
                            step[at][char] = copy
                            at = link[at]
                        link[old] = link[new] = copy
                        if known is not None:
                            new = copy
                last = new
        self.step = step

    def phrases(self, text: str) -> int:
        """Number of longest matches that spell ``text``; an unknown character is one by itself."""
        step, root = self.step, self.step[0]
        count, here = 0, root
        for char in text:
            following = here.get(char)
            if following is None:
                count += here is not root
                following = root.get(char)
                if following is None:
                    count += 1
                    here = root
                    continue
            here = step[following]
        return count + (here is not root)


class CrossParser:
    """Bits a character of a text takes under each language; keeps the phrases of words seen."""

    def __init__(self, labelled: dict[str, list[str]], limit: int = 200_000):
        self.languages = sorted(labelled)
        self.automata = [SuffixAutomaton(labelled[x]) for x in self.languages]
        self.weights = np.array([math.log2(2 + sum(map(len, labelled[x]))) for x in self.languages])
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, len(self.languages)), np.int32)

    def bits(self, text: str | None) -> np.ndarray | None:
        """None if the text has no letter."""
        words = words_of(text)
        if not words:
            return None
        rows = self.rows
        if len(rows) > self.limit:
            self._forget()
            rows = self.rows
        places = list(map(rows.get, words))
        if None in places:
            for i, at in enumerate(places):
                if at is None:
                    word = words[i]
                    if (at := rows.get(word)) is None:
                        at = rows[word] = len(rows)
                        if at == len(self.table):
                            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
                        self.table[at] = [a.phrases(f" {word} ") for a in self.automata]
                    places[i] = at
        return self.table[places].sum(axis=0) * self.weights / (sum(map(len, words)) + 2 * len(words))

    def predict(self, text: str | None) -> tuple[str, float]:
        bits = self.bits(text) if self.languages else None
        if bits is None:
            return UNDETERMINED, 0.0
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(4 * (bits[best] - bits)).sum())


def labelled_words(texts: DataFrame, rows: int = 300, chars: int = 100_000) -> dict[str, list[str]]:
    """The most frequent words of a sample of each language's labelled texts (columns ``text``, ``lang``).

    The sample is about ``rows`` whole texts for each language, chosen by a hash of their
    content, and the words kept come to at most ``chars`` characters.  Rows without a text
    or language are left out.
    """
    known = texts.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, rows / size).otherwise(share)
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    counts: dict[str, Counter] = {lang: Counter() for lang in sizes}
    for row in known.where(draw < share).toLocalIterator():
        counts[row["lang"]].update(set(words_of(row["text"])))
    kept = {}
    for lang, words in counts.items():
        ranked = sorted(words, key=lambda w: (-words[w], w))
        ends = np.cumsum([len(w) + 2 for w in ranked])
        if some := [f" {w} " for w in ranked[: int(np.searchsorted(ends, chars, "right"))]]:
            kept[lang] = some
    return kept


def language(text: Column, labelled: dict[str, list[str]]) -> Column:
    """Predicted language and its score of whole texts, as a struct ``lang_pred, score``.

    ``score`` (0 to 1) is the winner's share when each language weighs 2 to the power of
    minus the bits that four characters take; of languages that tie, the first by name wins.  A null text and one without letters give ``und`` and 0;
    so does every text if nothing was labelled.
    """
    model = tuple((lang, "\n".join(words)) for lang, words in sorted(labelled.items()))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = kept(("languages", model), lambda: CrossParser({lang: words.split("\n") for lang, words in model}))
        for texts in batches:
            yield pd.DataFrame(map(parser.predict, texts), columns=["lang_pred", "score"])

    return predict(text)
