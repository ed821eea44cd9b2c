"""Tables changed in place: deletions, merged sentiment, and the ledger of posts."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chatterlens.plans import posts, reports
from chatterlens.session import list_names
from chatterlens.sources.partitions import PartitionedTable, all_rows
from chatterlens.sources.tables import MESSAGE_SCHEMA

T0 = datetime(2024, 1, 1)
FAR = 1 << 50  # ids this far apart lie in different ranges


def table_of(spark, folder, offset, *values):
    """A ``messages`` table of made-up records; returns its folder."""
    rows = [(None, json.dumps(v).encode(), "posts", 0, offset + i, T0 + timedelta(seconds=offset + i), 0) for i, v in enumerate(values)]
    os.makedirs(folder)
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/messages.parquet")
    return folder


def post(i):
    return {"id": i, "text": f"post {i}", "created_at": "x"}


def notice(i):
    return {"delete": {"status": {"id": i, "user_id": 1}}}


def test_deletions_reach_stored_and_later_posts(spark, scratch):
    first = table_of(spark, f"{scratch}/a", 0, post(1), post(2), post(FAR), {"text": "no id"}, notice(3))
    later = table_of(spark, f"{scratch}/b", 10, notice(2), notice(2), post(3), post(4), notice(FAR * 9))
    store = f"{scratch}/store"

    def stored(tables):
        return sorted((r.offset, r.post_id) for r in posts.purge_deleted_posts(spark, tables, store).collect())

    assert stored(first) == [(0, 1), (1, 2), (2, FAR), (3, None)]
    assert stored(later) == [(0, 1), (2, FAR), (3, None), (13, 4)]
    assert stored(first) == stored(later) == [(0, 1), (2, FAR), (3, None), (13, 4)]
    # The second run left the range of the far post alone.
    assert f"part={FAR >> 42}" not in list_names(spark, f"{store}/posts/change=2")


def test_ledger_reads_only_the_ranges_of_new_posts(spark, scratch):
    first = table_of(spark, f"{scratch}/a", 0, post(1), post(2), post(FAR))
    later = table_of(spark, f"{scratch}/b", 10, post(2), post(5))
    ledger = f"{scratch}/ledger"
    posts.dedup_messages(spark, first, ledger)
    for _ in range(2):
        found = {r.post_id: (r.offset, r.copies) for r in posts.dedup_messages(spark, later, ledger).collect()}
        assert found == {1: (0, 1), 2: (1, 2), 5: (11, 1), FAR: (2, 1)}
    assert [n for n in list_names(spark, f"{ledger}/change=2") if n.startswith("part=")] == ["part=0"]


def test_merged_sentiment_rewrites_its_own_hours(spark, small_tables, scratch):
    merged = reports.sentiment_merge(spark, small_tables, scratch).collect()
    hours = {n for n in list_names(spark, f"{scratch}/change=2") if n.startswith("part=")}
    assert hours and len(hours) < len(PartitionedTable(scratch, "source string", F.lit("")).manifest(spark))
    again = reports.sentiment_merge(spark, small_tables, scratch).collect()
    key = lambda r: (r.window_start, r.window_end, r.hashtag)
    assert sorted(map(key, merged)) == sorted(map(key, again))


def test_interrupted_change_is_not_read(spark, scratch):
    table = PartitionedTable(scratch, "n int", F.col("n") % 3)
    table.merge(spark.range(9).selectExpr("cast(id as int) n"), all_rows)
    # A change whose manifest was never written.
    spark.sql("select 100 n, '1' part").write.partitionBy("part").parquet(f"{scratch}/change=2")
    assert sorted(r.n for r in table.read(spark).collect()) == list(range(9))
    table.replace(spark.createDataFrame([], "n int"), ["0"])
    assert sorted(r.n for r in table.read(spark).collect()) == [1, 2, 4, 5, 7, 8]
    assert table.read(spark, ["0"]).count() == 0 and table.read(spark, ["2"]).count() == 3


def test_members_named_twice_and_missing_factors(spark, scratch):
    from chatterlens.functions.lexicon import LexiconEntry
    from chatterlens.operators import records as R
    from chatterlens.operators import sentiment as S

    value = b'{"text": "a", "created_at": "x", "text": "b"}'
    rows = spark.createDataFrame([(None, value, "posts", 0, 0, T0, 0)], MESSAGE_SCHEMA)
    assert R.classify_messages(rows).first().kind == "post" and R.parse_posts(rows).first().text == "b"
    # A made-up lexicon whose intensifier and negator have no factor.
    entries = [("good", "word", 0.7, 0.6, None), ("very", "intensifier", None, None, None), ("not", "negator", None, None, None)]
    texts = spark.createDataFrame([(1, "very good"), (2, "not very good")], "id int, text string")
    table = spark.createDataFrame(entries, "term string, kind string, polarity double, subjectivity double, factor double")
    for scored in (S.score_text(texts, [LexiconEntry(*e) for e in entries]), S.score_text_by_join(texts, table, ["id"])):
        assert {r.id: (round(r.polarity, 9), r.subjectivity) for r in scored.collect()} == {1: (0.7, 0.6), 2: (-0.35, 0.6)}
