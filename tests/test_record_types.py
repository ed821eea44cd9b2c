"""Records whose JSON members have unexpected types, or that aren't JSON."""

from __future__ import annotations

import pytest

from chatterlens.functions.text import strip_links
from chatterlens.operators.records import parsed_records

# Made-up record values: what is stored, kind, text, hashtag texts.
RECORDS = [
    ('{"text": 5}', "post", None, None),
    ('{"text": {"a": 1}}', "post", None, None),
    ('{"text": "x", "extended_tweet": "{}"}', "post", "x", None),
    ('{"extended_tweet": {"entities": {"hashtags": [{"text": "a"}, 5, {"text": "b"}, {"text": 7}, null]}}}', "post", None, ["a", None, "b", None, None]),
    ('{"extended_tweet": {"entities": {"hashtags": []}}}', "post", None, []),
    ('{"text": "x"} tail', "malformed", None, None),
    ("{'text': 'x'}", "malformed", None, None),
    ('{"a": 1}, {"b": 2}', "malformed", None, None),
    ("[1]", "malformed", None, None),
    (" \x85", "malformed", None, None),
    (' \n{"limit": null}', "limit", None, None),
    (" \r\n", "empty", None, None),
    (None, "null", None, None),
]


def test_members_count_only_by_their_type(spark):
    rows = [(0, n, None, None if r[0] is None else bytearray(r[0].encode())) for n, r in enumerate(RECORDS)]
    messages = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    found = parsed_records(messages).orderBy("offset").collect()
    assert [(r.kind, r.text, r.hashtag_texts) for r in found] == [r[1:] for r in RECORDS]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\x85", " "])
def test_link_trim_stops_at_a_line_break(spark, end):
    texts = spark.createDataFrame([(f"hat look{end}",), (f"hat look{end}https://a.example/b",), ("nice look",)], "text string")
    assert [r[0] for r in texts.select(strip_links("text")).collect()] == [f"hat look{end}"] * 2 + ["ce loo"]
