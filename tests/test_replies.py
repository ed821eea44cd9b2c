"""Reply threads and influence, over small made-up graphs and the record table."""

from __future__ import annotations

import json

import numpy as np
import pytest

from chatterlens.operators import replies as C
from chatterlens.plans import posts as P
from chatterlens.sources.tables import read_messages


def threads(spark, *links):
    rows = [(post, answered, polarity) for post, answered, polarity in links]
    found = C.reply_threads(spark.createDataFrame(rows, "post_id bigint, answered_id bigint, polarity double"))
    return {r.post_id: tuple(r)[1:] for r in found.collect()}


def test_threads_of_any_depth(spark):
    big = 2**53
    chain = [(big + n, big + n - 1, 0.5) for n in range(1, 12)]
    got = threads(spark, (1, None, 1.0), (2, 1, None), (3, 1, 0.0), (4, 3, 0.5), (5, 99, None), (6, 5, None), (big, None, None), *chain)
    assert got == {1: (3, 2, 1.0, 0.25), 5: (1, 1, None, None), big: (11, 11, None, 0.5)}


def test_circles_belong_to_no_thread(spark):
    assert threads(spark, (1, 1, 0.0), (2, 1, 0.0), (3, 4, 0.0), (4, 5, 0.0), (5, 3, 0.0), (6, 5, 0.0), (7, None, 0.0), (8, 7, 1.0)) == {7: (1, 1, 0.0, 1.0)}
    assert threads(spark) == {}


def page_rank(votes: dict[tuple[int, int], int]) -> dict[int, float]:
    """The equations of influence, solved directly."""
    accounts = sorted({a for pair in votes for a in pair})
    at, n = {a: i for i, a in enumerate(accounts)}, len(accounts)
    step = np.zeros((n, n))
    for (voter, account), count in votes.items():
        step[at[account], at[voter]] += count
    given = step.sum(axis=0)
    step = np.where(given > 0, step / np.where(given > 0, given, 1), 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    return dict(zip(accounts, solved))


@pytest.mark.parametrize("votes", [
    {(1, 2): 1},
    {(1, 2): 3, (1, 3): 1, (2, 1): 1, (3, 2): 2, (4, 1): 5, (2**60 + 1, 2**60): 1},
])
def test_influence_solves_its_equations(spark, votes):
    given = spark.createDataFrame([(*pair, n) for pair, n in votes.items()], "voter bigint, account bigint, votes bigint")
    got = {r.account_id: r.influence for r in C.influence(given).collect()}
    assert got == pytest.approx(page_rank(votes), rel=1e-7)
    assert sum(got.values()) == pytest.approx(1.0)


def test_no_votes_give_no_accounts(spark):
    assert C.influence(spark.createDataFrame([], "voter bigint, account bigint, votes bigint")).count() == 0


def whole(value):
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def test_influence_over_the_records(spark, tables):
    first = {}
    for r in sorted(read_messages(spark, tables).collect(), key=lambda r: (r.timestamp is not None, r.timestamp, r.partition, r.offset)):
        try:
            post = json.loads(bytes(r.value or b"").decode())
        except ValueError:
            continue
        if isinstance(post, dict) and not {"limit", "delete"} & set(post) and whole(post.get("id")) is not None:
            first.setdefault(post["id"], post)
    votes: dict[tuple[int, int], int] = {}
    for post in first.values():
        author = whole(post["user"].get("id")) if isinstance(post.get("user"), dict) else None
        answered = whole(post.get("in_reply_to_user_id"))
        if author is not None and answered is not None and author != answered:
            votes[author, answered] = votes.get((author, answered), 0) + 1
    got = {r.account_id: r for r in P.influential_accounts(spark, tables).collect()}
    assert {a: r.influence for a, r in got.items()} == pytest.approx(page_rank(votes), rel=1e-7)
    assert {a: r.replies for a, r in got.items() if r.replies} == {a: sum(n for (_, b), n in votes.items() if a == b) for _, a in votes}
    assert {a: r.repliers for a, r in got.items() if r.repliers} == {a: sum(a == b for _, b in votes) for _, a in votes}
