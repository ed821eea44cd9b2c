"""Near duplicates by sketches, fill-in-the-middle texts and the filter audit, against plain versions."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from chatterlens.llm import fill_in_middle, filter_audit, jobs, minhash_dedup


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def plain_groups(rows):
    """Component of every row by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def found_groups(documents):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash_dedup.near_duplicates(documents).collect()}


def family(rng, size, words=60, edits=8):
    """A made-up text and copies of it with up to ``edits`` words replaced."""
    text = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    for _ in range(size):
        copy = list(text)
        for _ in range(rng.randrange(edits)):
            copy[rng.randrange(words)] = f"e{rng.randrange(10**6)}"
        yield " ".join(copy)


def test_near_duplicates_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = [t for size in (2, 3, 5, 9, 15) for _ in range(4) for t in family(rng, size)]
    texts += [" ".join(rng.choice("abcdef") for _ in range(rng.randrange(12))) for _ in range(60)]
    texts += ["the same line in many texts " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(3, 40))) for _ in range(60)]
    rows = list(enumerate(texts, 10))
    rng.shuffle(rows)
    assert found_groups(spark.createDataFrame(rows, "doc_id long, text string")) == plain_groups(rows)


def test_large_family_of_copies_is_one_group(spark):
    rows = list(enumerate(family(random.Random(8), 400, edits=4)))
    assert found_groups(spark.createDataFrame(rows, "doc_id long, text string")) == plain_groups(rows)


def test_no_link_of_a_large_family_is_missed(spark):
    rows = list(enumerate(family(random.Random(320), 200, words=100, edits=20)))
    assert found_groups(spark.createDataFrame(rows, "doc_id long, text string")) == plain_groups(rows)


def test_long_lists_are_compared_in_parts(spark):
    rows = [(i, t, frozenset(shingles(t))) for i, t in enumerate(family(random.Random(3), 90, edits=6))]
    number = {s: n for n, s in enumerate({s for _, _, own in rows for s in own})}
    whole = spark.createDataFrame([(i, [number[s] for s in own]) for i, _, own in rows], "id long, all array<long>")
    entries = whole.select(F.lit(1).alias("key"), "id", (F.col("id") % 40).alias("root"))
    expected = {(i, j) for (i, _, a), (j, _, b) in combinations(rows, 2) if i % 40 != j % 40 and 100 * len(a & b) >= 80 * len(a | b)}
    assert {tuple(r) for r in minhash_dedup.links_between_groups(entries, whole, tile=20).collect()} == expected


def test_sets_with_many_lists_are_in_one_family(spark):
    texts = [t for seed in (4, 5) for t in family(random.Random(seed), 30, edits=6)]
    whole = spark.createDataFrame([(i, sorted(hash(s) for s in shingles(t))) for i, t in enumerate(texts)], "id long, all array<long>")
    entries = whole.select(F.explode("all").alias("key"), "id", F.col("id").alias("root"))
    found = minhash_dedup.families(entries, whole, tile=20).collect()
    assert sorted((r["id"], r["key"]) for r in found) == [(i, i // 30 * 30) for i in range(60)]


def test_near_duplicates_in_tables(spark, small_tables, odd_documents, no_documents):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()]
    found = jobs.alike_documents(spark, small_tables).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_groups(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    odd = minhash_dedup.near_duplicates(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    by_id = {r["doc_id"]: r for r in odd}
    assert by_id[100]["component_id"] == by_id[101]["component_id"] == 3
    assert all(by_id[i]["component_id"] == i and by_id[i]["n_shingles"] == 0 for i in (200, 201, 202))
    assert by_id[None]["component_id"] is None
    assert minhash_dedup.near_duplicates(no_documents).count() == 0


# Texts made up for the test, some with the marks of the format.
TEXTS = ["", None, "one", "a\nb\nc", "\n\n\n", "a\r\nb\n", "x <P> y\nz", "<\nS><M\n>P>", "\U0001f642\n" * 7 + "é", "long line " * 9_000]


@pytest.mark.parametrize("text", TEXTS)
def test_fill_in_middle_goes_back(text):
    forms = set()
    for key in range(40):
        made = fill_in_middle.rearrange(text, key)
        lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
        assert made.n == len(lines) and fill_in_middle.restore(made.output, made.form) == (text or "")
        forms.add(made.form)
        if made.form != "plain":
            h = [int(sha256(f"7:{key}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
            low, high = sorted(x % (len(lines) + 1) for x in h[:2])
            parts = {"<P>": "".join(lines[:low]), "<M>": "".join(lines[low:high]), "<S>": "".join(lines[high:])}
            order = ("<S>", "<P>", "<M>") if h[3] % 100 < 50 else ("<P>", "<S>", "<M>")
            assert made.output == "".join(mark + parts[mark] for mark in order)
            assert (made.prefix_chars, made.middle_chars) == (len(parts["<P>"]), len(parts["<M>"]))
    assert forms == ({"plain"} if not text or "<P>" in text else {"psm", "spm"})


def test_fill_in_middle_of_tables(spark, small_tables, odd_documents, no_documents):
    texts = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    found = jobs.fill_in_middle_documents(spark, small_tables)
    assert found.join(texts, "doc_id").where("restored_sha256 = sha").count() == texts.count()
    odd = odd_documents.select("doc_id", "text", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("m"))
    assert odd.where(fill_in_middle.restored(F.col("m.output"), F.col("m.form")) == F.coalesce("text", F.lit(""))).count() == odd.count()
    assert no_documents.select(fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0


def test_weights_of_three_filters_are_those_of_all_orders():
    weights = filter_audit.shapley_weights(3)
    for i in range(3):
        expected = Counter()
        for order in permutations(range(3)):
            before = sum(1 << j for j in order[: order.index(i)])
            expected[before | 1 << i] += 1
            expected[before] -= 1
        assert [expected[s] if s else 0 for s in range(8)] == weights[i]


def plain_audit(documents, labels):
    """The audit by applying the filters one after the other in each order."""
    seen, fails = {}, {}
    for i, text, _ in documents:
        seen[text or ""] = min(i, seen.get(text or "", i))
    for i, text, _ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  "D": re.search(r"[#$%&*|]", text) is not None, "E": seen[text] < i}
        fails[i] = {f for f, bad in failed.items() if bad}
    out = {}
    for part in {s or "" for _, _, s in documents}:
        own = [i for i, _, s in documents if (s or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                kept = [i for i in left if f not in fails[i]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [len(kept), len(gone), sum(f in fails[i] for i in own) - len(gone), sum(fails[i] == {f} for i in own),
                                                   sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
                left = kept
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_filter_audit(spark, small_tables, odd_documents, no_documents):
    documents = [tuple(r) for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{small_tables}/labels.parquet").collect()}
    found = jobs.filter_interactions(spark, small_tables)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in columns] for r in found.collect()} == plain_audit(documents, labels)
    odd = filter_audit.audit(filter_audit.failure_counts(odd_documents))
    last = odd.where("step = 5").groupBy("filter_order").agg(F.sum("kept").alias("kept")).select("kept").distinct().collect()
    assert len(last) == 1 and odd.count() == 600 * odd.select("part").distinct().count()
    assert filter_audit.audit(filter_audit.failure_counts(no_documents)).count() == 0
