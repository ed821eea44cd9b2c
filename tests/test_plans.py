"""Physical plans: one JSON parse per record, narrow scans, no Python in the row path."""

from __future__ import annotations

import pytest

from chatterlens.plans import posts as P
from chatterlens.plans import topics as T


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_parses_each_record_once(spark, small_tables):
    plan = plan_of(P.hashtag_sentiment(spark, small_tables))
    assert plan.count("parseJson(") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in \
        P.hashtag_sentiment(spark, small_tables)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_keyword_filter_does_not_copy_the_parse(spark, small_tables):
    plan = plan_of(P.track_terms(spark, small_tables))
    assert plan.count("parseJson(") == 1
    assert "Generate inline" in plan or "Generate" in plan


def test_trends_parse_each_record_once(spark, small_tables):
    assert plan_of(P.hashtag_trends(spark, small_tables)).count("parseJson(") == 1


@pytest.mark.parametrize("job", [T.term_vectors, T.topic_term_filter, T.topic_token_counts])
def test_topic_reports_read_tokens_that_are_stored_once(spark, small_tables, job):
    plan = plan_of(job(spark, small_tables))
    assert "parseJson(" not in plan and "FileScan" not in plan
