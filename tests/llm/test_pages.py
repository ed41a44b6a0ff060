"""Page text and URL lists on small pages and lists made up for the tests."""

from __future__ import annotations

from datetime import datetime

from idharvest.llm.page_text import extracted, main_text, with_templates
from idharvest.llm.url_lists import judged_captures


def test_main_text_of_one_page():
    page = """<html><head><title>t</title><style>p{}</style><script>var a="</p>";</script></head><body><header>top</header><nav><a>m</a></nav>
    <div class="ad">buy</div><article><header><h1>A&amp;B</h1></header><p>one <b>t</b>wo<br>three &lt; 4<p title="a>b">five<!-- no --><aside>side</aside>
    <div id="comments">first!</div><form>name</form></article><footer>&copy;</footer></body></html>"""
    assert main_text(page) == "A&B one two three < 4 five"
    assert main_text("") == "" and main_text("plain  text") == "plain text" and main_text("<p>cut <b") == "cut"


def test_names_around_and_in_an_article_keep_its_text():
    around = "<div>A line that is not of the article</div><div class='{}'><article><p>Text</p></article><div class=sidebar>side</div></div>"
    for name in ("content-sidebar-wrap", "no-sidebar", "has-menu wide", "related-layout"):
        assert main_text(around.format(name)) == "Text"
    assert main_text("<div class='sidebar'><main>Text</main></div>") == "Text"
    inside = "<article><section id='related-work'><h2 id='share'>Related</h2>work</section><section id=menu>and</section><div class='menu-card'>food</div><div class='x share'>tweet</div></article>"
    assert main_text(inside) == "Related work and food"


def test_formulas_and_embedded_text_stay_in_the_article():
    page = "<article><p>where <math><mi>x</mi><mo>=</mo><mn>2</mn></math> is the mass</p><object data=a.svg>A drawing</object><xmp>as typed</xmp></article>"
    assert main_text(page) == "where x=2 is the mass A drawing as typed"


def test_teasers_and_replies_are_not_the_article():
    teasers = "<div class='related-posts'><article>One</article><article>Two</article></div>"
    assert main_text("<div>The text of a page without marks</div>" + teasers) == "The text of a page without marks"
    assert main_text("<article>The text</article>" + teasers) == "The text"
    assert main_text("<main>Short<div id='comments' class='comments-area'><article>A long reply</article></div></main>") == "Short"
    assert main_text("<p>The text</p><aside><article>One</article></aside>") == "The text"


def test_template_of_a_site_is_removed(spark):
    page = lambda k: f"<body><div><p>Welcome to our site</p></div><div><p>Text number {k}</p><p>more</p></div></body>"
    rows = [(k, f"http://a.example/{k}", page(k), "x") for k in range(20)] + [(50, "http://b.example/", page(50), "x"), (51, None, None, "x")]
    got = {r.page_id: r for r in extracted(spark.createDataFrame(rows, "page_id bigint, url string, html string, _host string")).collect()}
    assert got[3].text == "Text number 3" and got[50].text == "Welcome to our site Text number 50 more"
    assert (got[51].text, got[51].n_chars) == ("", 0)


def test_pages_of_a_large_host_meet_its_template_in_parts(spark):
    pages = spark.createDataFrame([(k, None if k % 7 == 0 else f"u{k}", "x", "large" if k % 3 else f"h{k}") for k in range(90)] * 2, "page_id bigint, url string, html string, _host string")
    templates = spark.createDataFrame([("large", [1, 2], 120), ("h3", [3], 2), ("other", [4], 1)], "_host string, _template array<bigint>, _all bigint")
    rows = lambda df: sorted((r.page_id, str(r.url), r._host, r._template) for r in df.collect())
    expected = sorted((k, str(None if k % 7 == 0 else f"u{k}"), "large" if k % 3 else f"h{k}", [1, 2] if k % 3 else [3] if k == 3 else None) for k in range(90) for _ in (0, 1))
    split = with_templates(pages, templates, broadcast_bytes=0, pages_a_part=25)
    assert rows(with_templates(pages, templates)) == rows(split) == expected
    assert split.where("_host = 'large'").select("_part").distinct().count() == 5


def test_captures_are_judged_by_the_list_of_their_time(spark):
    day = lambda d: datetime(2026, 1, d)
    changes = [("bad.example", "x", True, day(5)), ("bad.example", "x", True, day(6)), ("BAD.example", "x", False, day(10)), ("ok.example/in/", "y", True, day(1)), (None, "x", True, day(1))]
    captures = [("http://www.a.bad.example/p", day(d)) for d in (4, 5, 9, 10)] + [("https://ok.example/in/side?q", day(2)), ("https://ok.example/inside", day(2)), ("notbad.example", day(7)), (None, day(7)), ("bad.example", None)]
    rows = [(k, *c, "mine") for k, c in enumerate(captures)] * 2
    got = judged_captures(spark.createDataFrame(rows, "id int, url string, fetched_at timestamp, entry string"), spark.createDataFrame(changes, "entry string, category string, active boolean, changed_at timestamp"))
    assert sorted((r.id, r._blocked) for r in got.collect()) == sorted([(k, k in (1, 2, 4)) for k in range(9)] * 2)
