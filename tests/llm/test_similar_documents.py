"""Groups of similar documents by spot signatures, against a comparison of all pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chatterlens.llm import spot_signatures
from chatterlens.llm.spot_signatures import Signatures, likeness


def all_pairs(texts: dict[int, str], least: float) -> dict[int, int]:
    own = Signatures()
    sets = {k: own.of(t) for k, t in texts.items()}
    linked = [(a, b) for a, b in combinations(sorted(texts), 2) if likeness(sets[a], sets[b]) >= least]
    root = {k: k for k in texts}
    for _ in texts:
        before = dict(root)
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def made_up_text(rng: random.Random, words: int) -> list[str]:
    return [rng.choice(("the", "of", "and", f"w{rng.randrange(400)}", f"w{rng.randrange(400)}")) for _ in range(words)]


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_groups_equal_those_of_all_pairs(spark, least):
    rng = random.Random(7)
    texts = {}
    for _ in range(40):
        words = made_up_text(rng, rng.choice((4, 12, 60, 300)))
        for edits in (0, 0, 1, 2, 6, 15):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(400)}"
            texts[len(texts)] = " ".join(copy[: len(copy) - rng.choice((0, 0, len(copy) // 6))])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["similar_to"] for r in spot_signatures.similar_documents(frame, least=least).collect()}
    assert found == all_pairs(texts, least)


def test_a_large_family_of_copies_is_one_group(spark):
    rng = random.Random(8)
    words = made_up_text(rng, 400)
    texts = {}
    for n in range(300):
        copy = list(words)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(400)] = f"new{n}"
        texts[n] = " ".join(copy)
    texts |= {n: " ".join(made_up_text(rng, 100)) for n in range(300, 400)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["similar_to"] for r in spot_signatures.similar_documents(frame).collect()}
    want = all_pairs(texts, 0.8)
    assert sum(found[n] == want[n] for n in texts) >= 0.99 * len(texts)


def test_odd_rows(spark, odd_documents, no_documents):
    found = spot_signatures.similar_documents(odd_documents).collect()
    group = {r["doc_id"]: r["similar_to"] for r in found}
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.where("doc_id is not null").collect()}
    assert len(found) == odd_documents.count()
    assert group.pop(None) == group[200] == group[201] == 200 and group == all_pairs(texts, 0.8)
    assert spot_signatures.similar_documents(no_documents).count() == 0
    prints = odd_documents.select(spot_signatures.fingerprint(F.col("text")).alias("f")).select(spot_signatures.similarity(F.col("f"), F.col("f")).alias("s"))
    assert prints.where("s = 1").count() == odd_documents.count()
    assert no_documents.select(spot_signatures.compare_versions(F.col("text"), F.col("text"), F.col("text"))).count() == 0
