"""Which part of a page is its article: by names, by what they hold, and by density alone."""

import math
import random
import time

import pytest

from chatterlens.llm import html_text

PROSE = "<p>" + "The old city lies by the river. " * 10 + "</p>"
TEXT = ("The old city lies by the river. " * 10).strip()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<body>{PROSE}<p>See <a href="/travel/hidden-gems">these gems</a></p>', f"{TEXT} See these gems"),
        (f'<body><div title="The hidden city">{PROSE}</div>', TEXT),
        (f'<body><div data-id="ad-12" data-role="alert">{PROSE}</div>', TEXT),
        (f'<body><div id="banner-wrap">{PROSE}</div><div class=footer>(c) us</div>', TEXT),
        (f'<body><h1>Clubs</h1><div class="social-history">{PROSE}</div>', f"Clubs {TEXT}"),
        (f'<article><h1>Clubs</h1><div class="social-history">{PROSE}</div></article>', f"Clubs {TEXT}"),
        (f'<body><div class="search"><main>{PROSE}</main></div><div>{PROSE}</div>', f"{TEXT} {TEXT}"),
        (f"<body><div>{PROSE}</div><div class=comments>{PROSE * 9}</div>", TEXT),
        (f"<body><div class=ad>{PROSE}</div><article><p>Hi</p></article>", "Hi"),
        ("<body><div class=ad>Buy</div><article><p></p></article>", ""),
        (f"<body><div hidden>{PROSE}</div><div style='display: none'>{PROSE}</div><p>Seen", "Seen"),
    ],
)
def test_names_drop_surroundings_but_not_the_article(page, text):
    assert html_text.Page(page).main_text() == text


def test_density_finds_the_article_of_a_page_without_names():
    menu = "".join(f'<a href="/{n}">Part {n}</a> ' for n in range(9))
    notice = "<div><p>We use cookies to make this site work for you. Read on to agree.</p><b>OK</b></div>"
    page = f"<body><div>{menu}</div>{notice}<div><h1>Rivers</h1>{PROSE * 3}</div><div>(c) The publishers of this page</div>"
    assert html_text.Page(page).main_text() == " ".join(["Rivers", TEXT, TEXT, TEXT])
    parts = f"<body><div>{menu}</div><div>{PROSE * 3}</div>{notice}<div>{PROSE * 2}</div>"
    assert html_text.Page(parts).main_text() == " ".join([TEXT] * 5)


def plain_counts(page, node):
    """Characters, linked characters, tags and linked tags of an element, by recursion."""
    own = sum(len(text.strip()) for at, text in page.pieces if at == node)
    children = [plain_counts(page, i) for i, up in enumerate(page.parents) if up == node and not page.dropped[i]]
    chars, links, tags, link_tags = (sum(column) for column in zip((own, 0, 1, 0), *children))
    return (chars, chars, tags, tags) if page.tags[node] == "a" else (chars, links, tags, link_tags)


def test_densities_equal_a_recursive_count():
    rng = random.Random(6)
    for _ in range(100):
        parts = [rng.choice(["<div>", "<p>", "</div>", "</p>", "<a href=x>", "</a>", "<b>", "</b>", "<nav>", "</nav>", "some words ", "more of the text, "]) for _ in range(60)]
        page = html_text.Page("<body>" + "".join(parts))
        all_chars, all_links, _, _ = plain_counts(page, 0)
        for node, found in enumerate(page.densities()):
            c, lc, t, lt = plain_counts(page, node)
            want = 0.0
            if c and not page.dropped[node]:
                base = math.log(c * lc / max(1, c - lc) + all_links / max(1, all_chars) * c + math.e)
                want = c / t * math.log(max(1, c * t / (max(1, lc) * max(1, lt)))) / max(0.1, math.log(base) if base > 1 else 0.1)
            assert found == pytest.approx(want)


@pytest.mark.parametrize("part", ["<x-{0}>", "<b>{0}</i>", "<b><p>", "<ul><li>", "<form><label>", '<a "'])
def test_time_grows_with_the_page(part):
    page = "".join(part.format(n) for n in range(100_000))
    start = time.process_time()
    html_text.Page(page).main_text()
    assert time.process_time() - start < 10


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>a &lt; b"), (3, "<p>a &lt; b"), (4, PROSE * 2_000)]
    pages = spark.createDataFrame(rows, "id int, html string")
    found = [tuple(r) for r in pages.select("id", html_text.main_text(pages["html"]).alias("t")).orderBy("id").collect()]
    assert found == [(1, ""), (2, ""), (3, "a < b"), (3, "a < b"), (4, " ".join([TEXT] * 2_000))]
    assert pages.where("id > 9").select(html_text.main_text(pages["html"])).count() == 0
