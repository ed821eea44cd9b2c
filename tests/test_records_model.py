"""Record parsing, cleaning and keyword jobs against the plain-Python model."""

from __future__ import annotations

import model
import pytest

from chatterlens.plans import posts as P
from chatterlens.plans import topics as K


def by_key(rows, *cols):
    return {tuple(r[c] for c in ("partition", "offset")): tuple(r[c] for c in cols) for r in rows}


@pytest.fixture(scope="module")
def recs(tables):
    return model.posts(tables)


def test_parse_posts(spark, tables, recs):
    got = by_key(P.parse_posts(spark, tables).collect(), "timestamp", "created_at", "text", "hashtags")
    want = {(p["partition"], p["offset"]): (p["timestamp"], p["created_at"], p["text"], p["hashtags"])
            for p in recs}
    assert len(got) == len(want)
    for k, v in want.items():
        g = got[k]
        assert g[1:] == v[1:], k
        assert g[0].replace(tzinfo=None) == v[0].replace(tzinfo=None)


def test_validate_messages(spark, tables, recs, scratch):
    got = by_key(P.validate_messages(spark, tables, scratch + "/q").collect(), "kind", "missing")
    for p in recs:
        miss = None
        if p["kind"] == "post":
            miss = [n for n in ("created_at", "text", "hashtags") if p[n] is None]
        assert got[(p["partition"], p["offset"])] == (p["kind"], miss)
    assert len(got) == len(recs)


def test_nested_entities_and_hashtags(spark, tables, recs):
    ne = by_key(P.nested_entities(spark, tables).collect(), "hashtag_texts")
    eh = by_key(P.extract_hashtags(spark, tables).collect(), "hashtags")
    objs = [p for p in recs if p["is_object"]]
    assert len(ne) == len(objs) == len(eh)
    for p in objs:
        k = (p["partition"], p["offset"])
        assert ne[k] == (p["hashtag_texts"],)
        assert eh[k] == (p["hashtags"],)


@pytest.mark.parametrize("job,fn", [
    ("strip_links", model.strip_links), ("strip_mentions", model.strip_mentions),
    ("strip_punctuation", model.strip_punctuation), ("strip_numbers", model.strip_numbers),
    ("strip_hashtags", model.strip_hashtags), ("clean_text", model.clean),
])
def test_cleaning_steps(spark, tables, recs, job, fn):
    out = "text_cleaned" if job == "clean_text" else "text_out"
    got = by_key(getattr(P, job)(spark, tables).collect(), out)
    want = {(p["partition"], p["offset"]): (fn(p["text"]),) for p in recs if p["text"] is not None}
    assert got == want


def test_token_chain(spark, tables, recs):
    stop = {r["word"].lower() for r in model.load(tables, "stop_words")}
    got = by_key(K.prepare_tokens(spark, tables).collect(), "tokens")
    want = {(p["partition"], p["offset"]): (model.prepare(p["text"], stop),)
            for p in recs if p["text"] is not None}
    assert got == want


def test_shrink_and_tokenize(spark, tables, recs):
    shrunk = by_key(K.shrink_whitespace(spark, tables).collect(), "document")
    toks = by_key(K.tokenize(spark, tables).collect(), "tokens")
    norm = by_key(K.normalize_tokens(spark, tables).collect(), "tokens")
    for p in recs:
        if p["text"] is None:
            continue
        k = (p["partition"], p["offset"])
        c = model.clean(p["text"])
        assert shrunk[k] == (model.shrink(c),)
        assert toks[k] == (model.tokenize(c),)
        assert norm[k] == (model.normalize(model.tokenize(c)),)


def test_track_terms(spark, tables, recs):
    terms = [r["term"] for r in model.load(tables, "tracked_terms")]
    got = by_key(P.track_terms(spark, tables).collect(), "matched_terms")
    want = {}
    for p in recs:
        if p["text"] is None:
            continue
        m = sorted({t.lower() for t in model.term_matches(p["text"], terms)})
        if m:
            want[(p["partition"], p["offset"])] = (m,)
    assert got == want


def test_polarity_and_subjectivity(spark, tables, recs):
    lex = model.lexicon(tables)
    pol = by_key(P.polarity(spark, tables).collect(), "polarity")
    sub = by_key(P.subjectivity(spark, tables).collect(), "subjectivity")
    scored = by_key(P.score_sentiment(spark, tables).collect(), "text_cleaned", "polarity", "subjectivity")
    for p in recs:
        if p["text"] is None:
            continue
        k = (p["partition"], p["offset"])
        wp, ws = model.scores(p["text"], lex)
        assert model.isclose(pol[k][0], wp) and model.isclose(sub[k][0], ws), (p["text"], pol[k], wp)
        c = model.clean(p["text"])
        cp, cs = model.scores(c, lex)
        assert scored[k][0] == c
        assert model.isclose(scored[k][1], cp) and model.isclose(scored[k][2], cs)


def test_hashtag_sentiment(spark, tables):
    want = {(k[0].replace(tzinfo=None), k[1]): v for k, v in model.hashtag_sentiment(tables).items()}
    rows = P.hashtag_sentiment(spark, tables).collect()
    assert len(rows) == len(want)
    for r in rows:
        avg, n = want[(r["window_start"].replace(tzinfo=None), r["hashtag"])]
        assert r["mentions"] == n
        assert model.isclose(r["avg_polarity"], avg)
        assert (r["window_end"] - r["window_start"]).total_seconds() == 5
