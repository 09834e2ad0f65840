"""Main text of pages; all pages are made up."""

from __future__ import annotations

import random

from helioframe.llm.html_text import blocks, common_lines, main_text


def texts(spark, rows) -> dict:
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_article_without_its_surroundings(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>";</script></head><body>
    <header><p>Site</p></header><nav><ul><li>Menu</li></ul></nav><div class="ad">Buy</div>
    <article><header><h1>Caf&eacute; &amp; more</h1></header><p><b>First   line,
    still <i>first</i>.<br>Second<p>Third &#8212; <a href="x">link</a>.</p><aside>Side</aside>
    <form><input value="v">Mail</form><div class="related-posts"><p>Other</p></div><!-- <p>no</p> --><ul><li>One<li>Two</ul>
    <section id="comments"><p>Reader: nice</p></section></article><div class="cookie-notice">OK?</div><footer>&copy; x</footer></body></html>"""
    want = "Café & more\nFirst line, still first.\nSecond\nThird — link.\nOne\nTwo"
    got = texts(spark, [(1, "http://a.example/x", page), (2, "http://a.example/x", None), (3, None, ""), (4, "?", "plain < text"), (None, "http://a.example/y", page)])
    assert got == {1: want, 2: "", 3: "", 4: "plain < text", None: want}


def test_pages_without_an_article_lose_lines_shared_with_the_nearest_url(spark):
    frame = "<div>Welcome to the site</div><div>{}</div><div>All rights reserved</div>"
    rows = [(i, f"http://h.example/{p}", frame.format(t)) for i, (p, t) in enumerate([("a/1", "one"), ("a/2", "two"), ("b/1", "three")])]
    rows += [(9, "https://h.example/a/1?x=1", frame.format("one")), (10, "http://alone.example/", frame.format("four"))]
    assert texts(spark, rows) == {0: "one", 1: "two", 2: "three", 9: "one", 10: "Welcome to the site\nfour\nAll rights reserved"}


def test_unclosed_tags_and_common_lines():
    assert blocks("<article><b>a<br><p>b<div>c</article><p>d")[0] == ["a", "b", "c", "d"]
    assert blocks("<article><b>a<br><p>b<div>c</article><p>d")[1] == [True, True, True, False]
    assert common_lines(list("axbyc"), list("abzc")).tolist() == [True, False, True, False, True]
    assert common_lines(list("ab"), list("ba")).sum() == 1
    assert common_lines([], ["a"]).tolist() == []


def test_article_sections_named_after_their_headings_stay():
    names = ["discussion", "related-work", "search", "social", "alert", "ad-hoc-networks"]
    page = "<article>" + "".join(f'<section id="{x}" class="level2"><h2>{x}</h2><p>on {x}</p></section>' for x in names)
    page += '<section aria-label="Discussion">labelled</section><div id="related-posts">x</div><div id="comments">x</div><div class="social">x</div><div role="search">x</div></article><div id="search">x</div>'
    assert blocks(page)[0] == [t for x in names for t in (x, f"on {x}")] + ["labelled"]


def test_classes_of_sections_and_code_listings_keep_their_text():
    page = """<article><pre><code>x = 1 <span class="hljs-comment"># one</span> <span class="token comment"># two</span></code></pre>
    <section class="sec discussion"><p>We discuss.</p></section><p class="no-comments-yet">Text</p><div class="box comments">x</div></article>"""
    assert blocks(page)[0] == ["x = 1 # one # two", "We discuss.", "Text"]


def test_articles_that_the_nearest_page_has_too_are_teasers(spark):
    teaser = "<article><h2>Most read</h2><p>Ten tips</p></article>"
    page = "<article><h1>{0}</h1><p>By our staff</p><p>About {0}</p></article>" + teaser
    rows = [(i, f"http://h.example/{p}", page.format(t)) for i, (p, t) in enumerate([("a/1", "one"), ("a/2", "two"), ("b/1", "three")])]
    rows += [(7, "http://copies.example/x", page.format("same")), (8, "http://copies.example/y", page.format("same")), (9, None, page.format("none"))]
    got = texts(spark, rows)
    assert {i: got[i] for i in range(3)} == {i: f"{t}\nBy our staff\nAbout {t}" for i, t in enumerate(["one", "two", "three"])}
    assert got[7] == got[8] == "same\nBy our staff\nAbout same\nMost read\nTen tips"
    assert got[9].endswith("Ten tips")


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(5)
    for _ in range(200):
        a, b = ([draw.choice("abcde") for _ in range(draw.randrange(25))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        kept = [x for x, k in zip(a, common_lines(a, b)) if k]
        rest = iter(b)
        assert len(kept) == best[-1][-1] and all(x in rest for x in kept)
