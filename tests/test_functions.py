"""Column functions on small hand-written rows: cleaning, tokens, stems, scores, terms."""

from __future__ import annotations

import model
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatterlens.functions import porter
from chatterlens.functions import text as T
from chatterlens.functions.lexicon import LexiconEntry
from chatterlens.functions.porter import porter_stem, porter_stems
from chatterlens.operators.sentiment import score_column


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


CLEANING = [
    ("nice look", "ce loo"),
    ("[link] hat [link]", " hat "),
    ("go bitXly/abc ok", "go  o"),
    ("see https://example.com/a?b=1 now", "see  now"),
    ("x http://e.com y", "x  y"),
    ("RT @shop_1: Sale!", "  Sale "),
    ("@a @_x @9z @ab", " a  x  z "),
    ("bob@example.com", "bob com"),
    ("a\\b #tag", "a\\b #tag"),
    ("don't", "don t"),
    ("château • ok", "ch teau   o"),
    ("H&M 11.11 sale", "H M   sale"),
    ("t_end", "t end"),
    ("2021", ""),
    ("", ""),
    (None, None),
]


def test_letter_words_are_those_of_the_single_steps(spark):
    texts = [t for t, _ in CLEANING] + ["#Cats 12 \u00e9te a1b\u0663c", "Zo\u00eb\u00a0x\u2003y d\u00e2z", "\U0001F600ab \U00010400c\u0301d", " \t9 ", None]
    steps = one_column(spark, texts, lambda c: T.normalize_tokens(T.tokenize(T.shrink_whitespace(T.clean_text(c)))))
    assert one_column(spark, texts, T.letter_words) == steps
    assert ["Cats", "\u00e9te", "abc"] in steps and steps[-2:] == [[], None]


def test_clean_text_examples(spark):
    got = one_column(spark, [c[0] for c in CLEANING], T.clean_text)
    assert got == [c[1] for c in CLEANING]


def test_single_steps(spark):
    assert one_column(spark, ["bob@example.com", "@a @ab"], T.strip_mentions) == ["bob.com", "@a "]
    assert one_column(spark, ["11.11 sale", "١x2"], T.strip_numbers) == [". sale", "١x"]
    assert one_column(spark, ["#a #café #ファッション #new_in"], T.strip_hashtags) == \
        ["#a é #ファッション "]
    assert one_column(spark, ["HTTP://x http://y"], T.strip_links) == ["HTTP://x "]


def test_tokens(spark):
    assert one_column(spark, ["  a　b\t c  ", "   ", ""], T.shrink_whitespace) == ["a b c", "", ""]
    assert one_column(spark, [" a  b c "], T.tokenize) == [["a", "b", "c"]]
    norm = one_column(spark, [["#Cats", "12", "éte", "ファ", "\U0001F600"]], T.normalize_tokens,
                      "array<string>")
    assert norm == [["Cats", "ete", "ファ"]]
    kept = one_column(spark, [["The", "the", "Cats", "and"]], lambda c: T.remove_words(c, ["the", "and"]),
                      "array<string>")
    assert kept == [["Cats"]]


PORTER = {
    "caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "motoring": "motor",
    "hopping": "hop", "filing": "file", "happy": "happi", "sky": "sky",
    "generalizations": "gener", "oscillators": "oscil", "giveaway": "giveawai",
    "agreed": "agre", "relational": "relat", "rate": "rate", "controll": "control", "roll": "roll",
    "syzygy": "syzygi", "toy": "toi", "is": "is", "a": "a",
}


def test_porter_examples(spark):
    words = list(PORTER)
    assert one_column(spark, words, porter_stem) == [PORTER[w] for w in words]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="abcdefgilmnorstuvyz", min_size=1, max_size=14), min_size=1, max_size=30))
def test_porter_matches_the_plain_model(spark, words):
    assert one_column(spark, words, porter_stem) == [model.porter(w) for w in words]


def test_stems_of_word_lists(spark):
    lists = [["Ponies", "CATS", "cats"], None, [], ["agreed", None]]
    assert one_column(spark, lists, porter_stems, "array<string>") == [["poni", "cat", "cat"], None, [], ["agre", None]]


def test_a_batch_stems_each_distinct_word_once(monkeypatch):
    stemmed = []
    monkeypatch.setattr(porter, "stem", lambda word: stemmed.append(word) or word[:-1])
    assert porter._stems(pa.array(["cats", "dogs", None, "cats"])).to_pylist() == ["cat", "dog", None, "cat"]
    assert sorted(stemmed) == ["cats", "dogs"]


LEXICON = [
    LexiconEntry("love", "word", 0.5, 0.6), LexiconEntry("good", "word", 0.7, 0.6),
    LexiconEntry("great", "word", 0.8, 0.75), LexiconEntry("bad", "word", -0.7, 0.7),
    LexiconEntry("terrible", "word", -1.0, 1.0), LexiconEntry("very", "intensifier", factor=1.3),
    LexiconEntry("not", "negator", factor=-0.5), LexiconEntry("no", "negator", factor=-0.5),
    LexiconEntry("never", "negator", factor=-0.5),
]

SCORES = [
    ("Good", 0.7, 0.6), ("very good", 0.91, 0.78), ("not good", -0.35, 0.6),
    ("not very good", -0.455, 0.78), ("very terrible", -1.0, 1.0), ("great but bad", 0.05, 0.725),
    ("just arrived", 0.0, 0.0),
]


def test_sentiment_examples(spark):
    got = one_column(spark, [s[0] for s in SCORES] + [None], lambda c: score_column(c, LEXICON))
    for (text, pol, subj), g in zip(SCORES, got):
        assert g.polarity == pytest.approx(pol) and g.subjectivity == pytest.approx(subj), text
    assert got[-1] is None


@settings(max_examples=12, deadline=None)
@given(st.lists(st.sampled_from(["love", "good", "bad", "very", "not", "x", "Great", "never"]),
                max_size=12))
def test_scores_stay_in_range_and_ignore_case(spark, words):
    text = " ".join(words)
    a, b = one_column(spark, [text, text.upper()], lambda c: score_column(c, LEXICON))
    assert -1.0 <= a.polarity <= 1.0 and 0.0 <= a.subjectivity <= 1.0
    assert a == b


@settings(max_examples=12, deadline=None)
@given(st.text(alphabet="ab1.  \t@#:/htpRT_-", max_size=40))
def test_cleaned_text_has_no_digit_or_punctuation(spark, text):
    [got] = one_column(spark, [text], T.clean_text)
    assert got == model.clean(text)
    assert not any(ch.isdigit() and ch.isascii() for ch in got)
    assert not any(ch in model.PUNCT for ch in got)
