"""The command line publishes the keyword-filtered feed and drains the streams."""

from __future__ import annotations

import pytest

from chatterlens.cli import main
from chatterlens.plans.posts import publish_feed
from chatterlens.sources.tables import read_messages
from chatterlens.streaming import watch as M


def test_publish_writes_the_feed(spark, small_tables, scratch):
    assert main(["publish", "--tables", small_tables, "--topic", "feed", "--out", f"{scratch}/topic"]) == 0
    written = spark.read.parquet(f"{scratch}/topic")
    assert written.count() == publish_feed(spark, small_tables).count()
    assert {r.key for r in written.select("key").distinct().collect()} == {b"key"}


def test_both_streams_drain_once(spark, small_tables, scratch):
    assert main(["both", "--tables", small_tables, "--results", f"{scratch}/results", "--once"]) == 0
    assert spark.read.parquet(f"{scratch}/results/sentiment").count() > 0


def test_follow_publishes_what_has_arrived(spark, small_tables, scratch, capsys):
    argv = ["publish", "--tables", small_tables, "--topic", "feed", "--out", f"{scratch}/topic", "--follow", "--once"]
    expected = publish_feed(spark, small_tables).count()
    for _ in range(2):
        assert main(argv) == 0
        assert spark.read.parquet(f"{scratch}/topic").count() == expected
    assert f"published {expected} records to feed" in capsys.readouterr().out


def test_settings_and_store_reach_the_streams(spark, small_tables, scratch):
    assert main(["both", "--tables", small_tables, "--checkpoint", f"{scratch}/checkpoints", "--once",
                 "--store", "json", "--store-option", f"path={scratch}/{{collection}}", "--sentiment-window", "30 seconds",
                 "--sentiment-slide", "10 seconds", "--topic-count", "2", "--vocabulary", "40"]) == 0
    sentiment = spark.read.json(f"{scratch}/sentiment_analysis")
    lengths = sentiment.selectExpr("unix_timestamp(to_timestamp(window_end)) - unix_timestamp(to_timestamp(window_start)) n").distinct()
    assert [r.n for r in lengths.collect()] == [30]
    assert spark.read.json(f"{scratch}/topic_modelling").selectExpr("max(topic)").first()[0] == 2


def test_results_need_a_place(small_tables):
    with pytest.raises(SystemExit):
        main(["sentiment", "--tables", small_tables, "--store", "json"])


def test_watching_streams_fill_their_tables(spark, small_tables, scratch):
    for command in (["monitor"], ["alerts", "--gap", "0.0", "--least-mentions", "1"], ["corrections"]):
        assert main([*command, "--tables", small_tables, "--results", f"{scratch}/{command[0]}", "--once"]) == 0
    records = read_messages(spark, small_tables).select("partition", "offset").distinct().count()
    assert M.read_flow(spark, f"{scratch}/monitor").agg({"running_total": "max"}).first()[0] == records
    assert M.read_alerts(spark, f"{scratch}/alerts").count() > 0
    assert M.read_corrected(spark, f"{scratch}/corrections").count() > 0
