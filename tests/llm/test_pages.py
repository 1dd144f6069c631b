"""Page texts, address verdicts and vector search on small rows made up for the tests."""

import numpy as np
import pytest

from bramble.llm import html_text, url_reputation, vector_search

STORY = "<p>The river rose &amp; fell  <b>twi</b>ce that year.</p><p>Nobody was hurt.</p>" * 3
TEXT = " ".join(["The river rose & fell twice that year. Nobody was hurt."] * 3)


@pytest.mark.parametrize("page", [
    f"<nav><a>Home</a></nav><article><h1>Flood</h1>{STORY}</article><footer>Imprint</footer>",
    f"<div class='top-menu'><a>Home</a></div><div id=content><h1>Flood</h1><div>{STORY}</div></div>"
    "<div class='comments'><article><p>First! I was there and saw it all, it was terrible.</p></article></div>",
    f"<script>var a='</p>';</script><div class=cookie-notice>We use cookies.</div><main><h1>Flood</h1>{STORY}"
    "<form>Your name <input></form></main><aside>Read more</aside>",
    f"<body><div class='ad'>Buy now</div><h1>Flood</h1>{STORY}",
    f"<div class='ad'><p>{'Buy two and get three. ' * 60}</p></div><article><h1>Flood</h1>{STORY}</article>",
    f"<h1>Flood</h1>{STORY}<div id=promo-box>{'Buy two and get three. ' * 60}</div>",
    f"<div class='sponsored'><div>{'<p>Buy two and get three.</p>' * 60}</div></div><h1>Flood</h1>{STORY}",
])
def test_only_the_article_is_left(page):
    assert html_text.main_text(page) == "Flood " + TEXT


@pytest.mark.parametrize("page", [
    f"<div class='content with-sidebar'><h1>Flood</h1>{STORY}<div class=sidebar><p>Most read</p></div></div>",
    f"<h1>Flood</h1><div class=no-sidebar>{STORY}</div>",
    f"<h1>Flood</h1><div id=share-page>{STORY}</div>",
    f"<h1>Flood</h1><div class='ads-free'>{STORY}</div>",
    f"<article class='post header-image'><div class=post-header><h1>Flood</h1></div>{STORY}</article>",
    "<h1>Flood</h1>" + STORY.replace("<p>", "<div class='text-widget'><p>").replace("</p>", "</p></div>"),
    f"<h1>Flood</h1>{STORY}<div class=comments>{STORY}{STORY}</div>",
])
def test_a_name_alone_does_not_leave_out_the_article(page):
    assert html_text.main_text(page) == "Flood " + TEXT


@pytest.mark.parametrize("page", [
    "<article><section><h1>Flood</h1>{0}{0}{0}</section><section>{0}</section></article>",
    "<article><header><h1>Flood</h1></header><div>{0}{0}{0}</div><div>{0}</div></article>",
    "<div><div><h1>Flood</h1>{0}{0}{0}</div><div>{0}</div></div><div class=menu>Home</div>",
    "<main><div>{0}{0}{0}{0}</div><div><a>Map</a></div></main><div><a>Imprint</a></div>",
])
def test_all_sections_of_the_article_stay(page):
    text = html_text.main_text(page.format(STORY))
    assert text.removeprefix("Flood ").removesuffix(" Map") == " ".join([TEXT] * 4)
    assert text.endswith("Map") == ("Map" in page)


@pytest.mark.parametrize("page", [
    "<nav><ul>" + "<li><a>Home</a>" * 100 + "</ul></nav><div><h1>Flood</h1>{0}</div>",
    "<nav><ul>" + "<li><a>Home</a>" * 100 + "<ul><li class=menu>Sub</ul></ul></nav><h1>Flood</h1>{0}",
    "<nav>" + "<blockquote>" * 100 + "Home</nav><h1>Flood</h1>{0}",
    "<p class=share>Share<h1>Flood</h1>{0}",
    "<ul><li hidden>Old<li><h1>Flood</h1>{0}</ul>",
    "<dl><dt hidden>Old<dd><h1>Flood</h1>{0}</dl>",
    "<table><tr hidden><td>Old<tr><td hidden>Old<td><h1>Flood</h1>{0}</table>",
    "<html><head><title>Flood</title><body><h1>Flood</h1>{0}",
])
def test_elements_end_without_end_tags(page):
    assert html_text.main_text(page.format(STORY)) == "Flood " + TEXT


def test_many_open_elements_take_little_time():
    page = "<blockquote>" * 50_000 + "word</p></li></ul>" * 50_000
    assert html_text.main_text(page).split() == ["word"] * 50_000


def test_odd_pages():
    for page in (None, "", "<", "<!-- -->", "</p></div>", "<script>never closed"):
        assert html_text.main_text(page) in ("", "<")
    assert html_text.main_text("<p>" + "word " * 100_000) == ("word " * 100_000).strip()


def test_addresses(spark):
    rules = [("block", "net", "/"), ("allow", "b.net", "/en/"), ("block", "org", "/x")]
    urls = {"http://A.b.NET/en/1?q": ("a.b.net", "/en/1", "b.net/en/", "allow"),
            "https://b.net/de#x": ("b.net", "/de", "net/", "block"), None: ("", "", None, "allow"),
            "no scheme": ("", "", None, "allow"), "http://bad.org/y": ("bad.org", "/y", None, "block"),
            "http://once.org/y": ("once.org", "/y", None, "allow"),
            "x://notnet/": ("notnet", "/", None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    outcomes = spark.createDataFrame(
        [("bad.org", 1)] * 60 + [("good.org", 0)] * 300 + [("once.org", 1), (None, 1)],
        "host string, bad int")
    judged = url_reputation.judge_urls(pages, outcomes, rules, 0.5).collect()
    assert {r.page.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == urls
    assert url_reputation.judge_urls(pages, outcomes.limit(0), rules, 0.5).count() == len(urls)


@pytest.mark.parametrize("block", [7, 8192])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", block)
    rng = np.random.default_rng(4)
    vectors = {i: [float(x) for x in rng.integers(-3, 4, 5) / 2] for i in range(60)}
    rows = [*vectors.items(), (60, None), (61, [1.0, None, 0.0, 0.0, 0.0]), (62, [float("nan")] * 5)]
    table = vector_search.whole_components(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 2)
    got = vector_search.nearest(table.where("vec_id % 20 = 0"), table, 4).collect()
    want = []
    for q in (0, 20, 40):
        scores = sorted((-sum(4 * a * b for a, b in zip(vectors[q], v)), i)
                        for i, v in vectors.items() if i != q)
        want += [(q, k + 1, i, int(-s)) for k, (s, i) in enumerate(scores[:4])]
    assert sorted(map(tuple, got)) == want
    assert vector_search.nearest(table.limit(0), table, 4).count() == 0
