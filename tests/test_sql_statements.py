"""Jobs against the DuckDB SQL that states their results, over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import pytest

from chatterlens.plans import posts as P
from chatterlens.plans import reports as Q
from chatterlens.plans import streams as A
from chatterlens.plans import topics as K

CASES = [
    (P.decode_messages, P.DECODED_MESSAGES_SQL, ["partition", "offset"]),
    (P.parse_posts, P.PARSED_POSTS_SQL, ["partition", "offset"]),
    (P.drop_incomplete, P.COMPLETE_POSTS_SQL, ["partition", "offset"]),
    (P.validate_messages, P.RECORD_KINDS_SQL, ["partition", "offset"]),
    (P.record_kind_counts, P.RECORDS_PER_KIND_SQL, ["kind"]),
    (P.nested_entities, P.HASHTAG_TEXTS_SQL, ["partition", "offset"]),
    (P.extract_hashtags, P.HASHTAG_LISTS_SQL, ["partition", "offset"]),
    (P.explode_hashtags, P.HASHTAG_OCCURRENCES_SQL, ["partition", "offset", "pos"]),
    (P.split_segments, P.TEXT_SEGMENTS_SQL, ["partition", "offset", "pos"]),
    (P.tumbling_window, P.POSTS_PER_5S_SQL, ["window_start"]),
    (P.sliding_window, P.POSTS_PER_SLIDING_MINUTE_SQL, ["window_start"]),
    (P.publish_messages, P.PUBLISHED_POSTS_SQL, ["source_partition", "source_offset"]),
    (P.strip_links, P.WITHOUT_LINKS_SQL, ["partition", "offset"]),
    (P.strip_mentions, P.WITHOUT_MENTIONS_SQL, ["partition", "offset"]),
    (P.strip_punctuation, P.WITHOUT_PUNCTUATION_SQL, ["partition", "offset"]),
    (P.strip_numbers, P.WITHOUT_NUMBERS_SQL, ["partition", "offset"]),
    (P.strip_hashtags, P.WITHOUT_HASHTAGS_SQL, ["partition", "offset"]),
    (P.clean_text, P.CLEANED_TEXT_SQL, ["partition", "offset"]),
    (P.project_columns, P.CLEANED_WITH_CREATED_AT_SQL, ["partition", "offset"]),
    (P.ingest_count, P.RECORDS_PER_MINUTE_SQL, ["window_start"]),
    (K.window_dedup, P.WINDOW_DISTINCT_POSTS_SQL, ["window_start", "text", "created_at"]),
    (P.dedup_messages, P.FIRST_RECORD_PER_POST_SQL, ["post_id"]),
    (Q.sentiment_merge, P.MERGED_SENTIMENT_SQL, ["window_start", "window_end", "hashtag"]),
    (K.shrink_whitespace, K.SHRUNK_TEXT_SQL, ["partition", "offset"]),
    (K.tokenize, K.RAW_TOKENS_SQL, ["partition", "offset"]),
    (K.normalize_tokens, K.LETTER_TOKENS_SQL, ["partition", "offset"]),
    (K.remove_stopwords, K.KEPT_TOKENS_SQL, ["partition", "offset"]),
    (P.score_sentiment, P.SCORED_TEXT_SQL, ["partition", "offset"]),
    (P.hashtag_sentiment, P.HASHTAG_SENTIMENT_SQL, ["window_start", "hashtag"]),
    (P.polarity, P.RAW_POLARITY_SQL, ["partition", "offset"]),
    (P.subjectivity, P.RAW_SUBJECTIVITY_SQL, ["partition", "offset"]),
    (P.top_hashtags, P.TOP_HASHTAGS_SQL, ["window_start", "rank"]),
    (P.hashtag_trends, P.HASHTAG_TRENDS_SQL, ["window_start", "hashtag"]),
    (P.track_terms, P.TRACKED_POSTS_SQL, ["partition", "offset"]),
    (P.keyword_mentions, P.KEYWORD_MINUTES_SQL, ["term", "window_start"]),
    (P.sentiment_by_term, P.KEYWORD_SENTIMENT_SQL, ["term", "window_start"]),
    (P.term_associations, P.TERM_ASSOCIATIONS_SQL, ["term", "hashtag"]),
    (P.reply_threads, P.REPLY_THREADS_SQL, ["post_id"]),
    (A.stream_feed_monitor, A.FEED_FLOW_SQL, ["window_start"]),
    (A.sentiment_alerts, A.SENTIMENT_ALERTS_SQL, ["window_start", "hashtag"]),
    (A.stream_corrections, A.CORRECTED_SENTIMENT_SQL, ["window_start", "hashtag"]),
    (P.late_records, P.LATE_RECORDS_SQL, ["partition", "offset"]),
    (Q.latest_sentiment, Q.LATEST_SENTIMENT_SQL, ["_id"]),
    (Q.latest_topics, Q.LATEST_TOPICS_SQL, ["_id"]),
    (Q.sentiment_summary, Q.SENTIMENT_SUMMARY_SQL, ["hashtag"]),
    (Q.topic_matrix, Q.TOPIC_MATRIX_SQL, ["token"]),
    (Q.relate_results, Q.RELATED_RESULTS_SQL, ["_id"]),
    (Q.result_scan, Q.SENTIMENT_SCAN_SQL, ["_id"]),
    (Q.result_order_key, Q.DECODED_IDS_SQL, ["_id"]),
]


def normal(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(normal(x) for x in v)
    return v


def duck(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("messages", "sentiment_store", "topic_store", "lexicon", "stop_words",
                 "tracked_terms"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, tables, job, sql, key):
    df = job(spark, tables)
    cols, rows = duck(tables, sql)
    assert cols == df.columns
    idx = [cols.index(k) for k in key]
    want = sorted((tuple(normal(v) for v in r) for r in rows), key=lambda r: repr([r[i] for i in idx]))
    got = sorted((tuple(normal(v) for v in r) for r in df.collect()),
                 key=lambda r: repr([r[i] for i in idx]))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert a == b
