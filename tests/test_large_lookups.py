"""Jobs give the same rows whether a lookup table is embedded in their plan or joined with."""

from __future__ import annotations

import pytest

from chatterlens.operators import lookups
from chatterlens.plans import posts, streams, topics


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", [posts.score_sentiment, topics.remove_stopwords, topics.stem_tokens, topics.empty_vocabulary,
                                 streams.stream_settings, streams.stream_topics_stand_in])
def test_any_size_gives_the_same(spark, small_tables, monkeypatch, job):
    embedded = rows(job(spark, small_tables).drop("batch_id"))
    monkeypatch.setattr(lookups, "MAX_LEXICON_TERMS", 1)
    monkeypatch.setattr(lookups, "MAX_STOP_WORDS", 1)
    assert rows(job(spark, small_tables).drop("batch_id")) == embedded != []
