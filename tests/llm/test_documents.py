"""Page text, language, quality, mixing and near duplicates on small rows."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatterlens.llm import html_text, jobs, language_id, quality_model, quality_rules, simhash_dedup, source_mix, spot_signatures
from chatterlens.llm.components import smallest_reachable

PAGE = """<!doctype html><html><head><title>x</title></head><body class="has-sidebar"><header><h1>Site</h1><a href=/>home</a></header>
<div id="cookie-notice">We use cookies, and this long text about them should not be taken for the article.</div>
<div class="wrap"><div class="sidebar"><p>Sidebar text that is long enough to matter, really.</p></div><div class="content"><h2>The headline</h2>
<p>First with <a href="x">a link</a> and <b>bo</b>ld text &amp; more,
 long enough.<p>Second: 1 &lt; 2&nbsp;ok</p><ul><li>one<li>two</ul><form>Name <input></form></div>
<section id="comments"><p>Great article! I read all of it and liked it very much, thanks for this long text.</p></section></div>
<footer>(c) x</footer><script>var a="<p>no</p>"</script></body></html>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (PAGE, "The headline First with a link and bold text & more, long enough. Second: 1 < 2 ok one two"),
        ("just text &amp more", "just text & more"),
        ("", ""),
        ("<p>a<p>b", "a b"),
        ("<body><p>Only one.</p><p>two", "Only one. two"),
        ("<a href='x", ""),
        ("a < b and c > d", "a < b and c > d"),
        ("<div>" * 3000 + "deep", "deep"),
        (f"<body><form id=aspnetForm><input type=hidden value=x>{PAGE[PAGE.index('<header>') : PAGE.index('<form>')]}<label>Name</label><select><option>Mr</select><button>Send</button></div></div></form>", "The headline First with a link and bold text & more, long enough. Second: 1 < 2 ok one two"),
        ("<body><p>Much text stands outside of the form, most of it.</p><form><article>Short.</article><button>Go</button></form>", "Much text stands outside of the form, most of it. Short."),
        ("<body><p>Write to us, we answer soon.</p><form>Name <input> Text <input></form>", "Write to us, we answer soon."),
    ],
)
def test_main_text(page, text):
    assert html_text.Page(page).main_text() == text


def test_automaton_knows_substrings_and_parses_greedily():
    rng = random.Random(2)
    words = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(40)]
    parts = {w[i:j] for w in words for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    automaton = language_id.SuffixAutomaton(words)
    for _ in range(2_000):
        text, n = "".join(rng.choice("abcd") for _ in range(12)), 0
        rest = text
        while rest:
            rest, n = rest[max((j for j in range(1, len(rest) + 1) if rest[:j] in parts), default=1) :], n + 1
        assert automaton.phrases(text) == n


def test_held_out_languages(spark, small_tables, odd_documents):
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    half = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    words = language_id.labelled_words(documents.where(half))
    right = documents.where(~half).select((language_id.language(F.col("text"), words)["lang_pred"] == F.col("lang")).alias("ok")).agg(F.avg(F.col("ok").cast("int"))).first()[0]
    assert right > 0.95
    odd = {r["doc_id"]: r for r in odd_documents.select("doc_id", language_id.language(F.col("text"), words).alias("p")).select("doc_id", "p.*").collect()}
    assert {odd[k]["lang_pred"] for k in (None, 200, 201, 202)} == {"und"} and odd[203]["lang_pred"] != "und"
    assert all(0 <= r["score"] <= 1 for r in odd.values())


def test_languages_of_signs_ties_and_no_rows(no_documents):
    parser = language_id.CrossParser({"b": [" one "], "a": [" one "]})
    assert [parser.predict(t)[0] for t in ("½ ²", "① Ⅷ", "7_", "one", "½ one")] == ["und", "und", "und", "a", "a"]
    assert parser.predict("½ one") == parser.predict("one") == ("a", 0.5)
    assert language_id.labelled_words(no_documents) == {}
    assert no_documents.select(language_id.language(F.col("text"), {})).count() == 0


def test_quality_of_odd_documents(spark, small_tables, odd_documents, no_documents):
    labels = spark.read.parquet(f"{small_tables}/labels.parquet")
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    sample = quality_model.labelled_sample(documents, labels)
    model = quality_model.fit(sample["text"], sample["wanted"])
    judged = quality_model.judge(documents, model).select("row.doc_id", "quality.kept").join(labels, "doc_id")
    clean = judged.where("quality = 1 and toxic = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert clean > 0.95 and judged.where("quality = 0 and kept").count() == 0
    assert quality_model.judge(odd_documents, model).count() == odd_documents.count()
    assert quality_model.judge(no_documents, quality_model.fit([], [])).count() == 0


def test_sparse_groups_shrink_more(spark):
    rows = [("big", "a", 2.0 if n % 10 else -2.0) for n in range(300)] + [("bad", "a", -2.0)] * 300 + [("one", "a", -2.0), (None, None, 2.0)]
    shift = {r["site"]: r["prior_shift"] for r in quality_model.site_priors(spark.createDataFrame(rows, "site string, section string, log_odds double")).collect()}
    assert shift["bad"] < shift["one"] < 0 < shift["big"]


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(3)
    for _ in range(2_000):
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randint(0, 14))]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        assert quality_rules.repeated_words(words) == len({i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)})


def test_rules_of_odd_documents(odd_documents, no_documents):
    ratio = quality_rules.ngram_log_ratio(odd_documents, F.col("lang") == "en")
    rows = {r["doc_id"]: r["r"] for r in odd_documents.select("doc_id", quality_rules.rules(F.col("text"), ratio).alias("r")).collect()}
    assert rows[None]["n_words"] == 0 and rows[200]["base_failed"] and not rows[204]["kept"]
    assert (rows[204]["n_words"], rows[204]["word_chars"], rows[204]["n_repeat_words"]) == (60_000, 120_000, 60_000)
    assert (rows[205]["n_symbols"], rows[205]["n_words"], rows[205]["word_chars"]) == (2, 2, 9)
    assert not quality_rules.ngram_log_ratio(no_documents, F.lit(True)).any()


def test_clean_texts_of_a_language_with_few_trusted_ones_are_kept(spark):
    rng = random.Random(5)

    def made_up(kind):
        return " ".join(f"{kind}{rng.randrange(300)}" for _ in range(100))

    rows = [(lang, made_up(lang), n < trusted) for lang, trusted in (("aa", 100), ("bb", 10)) for n in range(200)]
    rows += [("aa", made_up("spam"), False) for _ in range(20)]
    texts = spark.createDataFrame(rows, "lang string, text string, trusted boolean")
    ratio = quality_rules.ngram_log_ratio(texts, F.col("trusted"), F.col("lang"))
    judged = texts.where("not trusted").select("lang", F.col("text").startswith("spam").alias("spam"), quality_rules.rules(F.col("text"), ratio).alias("r")).collect()
    kept = Counter((r["lang"], r["spam"]) for r in judged if r["r"]["kept"])
    assert kept == {("aa", False): 100, ("bb", False): 190}


def test_every_trusted_document_counts(spark, tmp_path):
    documents = spark.range(21_000).selectExpr("id doc_id", "concat('w', id, ' v', id) text", "'en' lang")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    documents.selectExpr("doc_id", "1 quality", "0 toxic").write.parquet(f"{tmp_path}/labels.parquet")
    # Where all are trusted, trusted and other texts don't differ.
    assert jobs.document_rules(spark, str(tmp_path)).agg(F.max(F.abs("ratio"))).first()[0] < 1e-6


def test_mix_meets_targets(spark, odd_documents, no_documents):
    rng = random.Random(4)
    rows = [(n, rng.choice("aaaaaabcd"), int(rng.paretovariate(1.2) * 20)) for n in range(6_000)]
    frame = spark.createDataFrame([*rows, (None, None, 5)], "doc_id long, source string, words long")
    mixed = source_mix.mix(frame, F.col("words")).select("row.*", "mix.*").toPandas()
    sizes = Counter()
    for _, source, words in [*rows, (None, None, 5)]:
        sizes[source] += words
    names = [*sorted(s for s in sizes if s), None]
    weights, left, targets = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()), {}
    while full := [s for s in names if s not in targets and left * weights[s] / sum(w for t, w in weights.items() if t not in targets) > 2 * sizes[s]]:
        targets |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
    rest = sum(w for t, w in weights.items() if t not in targets)
    targets |= {s: left * weights[s] / rest for s in names if s not in targets}
    for source, part in mixed.groupby(mixed["source"].fillna("none")):
        target = targets[None if source == "none" else source]
        assert part["target"].iloc[0] == pytest.approx(target)
        assert abs((part["copies"] * part["size"]).sum() - target) <= 2 * part["size"].max()
    assert mixed["copies"].between(0, 2).all()
    again = source_mix.mix(odd_documents, source_mix.word_count(F.col("text")))
    assert again.count() == odd_documents.count() and source_mix.repeated(again).columns == odd_documents.columns
    assert source_mix.repeated(source_mix.mix(no_documents, source_mix.word_count(F.col("text")))).count() == 0


def plain_groups(values: list[int], distance: int) -> list[int]:
    root = list(range(len(values)))
    for _ in values:
        for i, j in combinations(range(len(values)), 2):
            if (values[i] ^ values[j]).bit_count() <= distance:
                root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_what_all_pairs_join(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(30)] + [0, 1, 3, 2**64 - 1]
    for value in values[:10]:
        for _ in range(6):
            value ^= sum(1 << b for b in rng.sample(range(64), distance))
            values.append(value)
    values = sorted(set(values))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed * 3], "fingerprint long")
    found = {r["node"]: r["root"] for r in smallest_reachable(simhash_dedup.links(frame, distance)).collect()}
    got, want = [found.get(v, v) for v in signed], plain_groups(values, distance)
    assert all((got[i] == got[j]) == (want[i] == want[j]) for i, j in combinations(range(len(values)), 2))


def test_components_of_long_chains_and_hubs(spark):
    links = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)] + [(7, 7)]
    roots = {r["node"]: r["root"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {n: 0 for n in range(1, 61)} | {n: 100 for n in range(101, 160)}


def test_near_duplicates_of_odd_documents(odd_documents, no_documents):
    found = {r["doc_id"]: r for r in simhash_dedup.near_duplicates(odd_documents).collect()}
    assert found[100]["component_id"] == found[101]["component_id"] == found[3]["component_id"] <= 3
    assert found[None]["component_id"] == 200 and found[202]["fingerprint"] == "0" * 16
    left = simhash_dedup.one_of_each(odd_documents)
    assert left.columns == odd_documents.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({r["component_id"] for r in found.values()})
    assert simhash_dedup.one_of_each(no_documents).count() == simhash_dedup.near_duplicates(no_documents).count() == 0


def test_spot_signatures():
    own = spot_signatures.Signatures()
    text = "The river of many stones is to be crossed by small boats and the old bridge was closed for repairs in spring."
    one, edited, other = own.of(text), own.of(text.replace("spring", "autumn")), own.of("A market in the town sells fresh bread and the baker is proud of it.")
    assert spot_signatures.likeness(one, edited) > 0.6 > 0.1 > spot_signatures.likeness(one, other)
    assert spot_signatures.likeness(one, one) == 1 and spot_signatures.likeness(one, one[:2], least=0.9) == 0
    assert np.array_equal(spot_signatures.from_text(spot_signatures.to_text(one)), one)
    assert len(own.of("")) == len(own.of("x")) == 1
