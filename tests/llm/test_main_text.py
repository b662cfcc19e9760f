import time

import pytest

from vitalake.llm.main_text import extract_main_text, text_blocks

SCHEMA = "html string, url string, page_id bigint, text int, host string"
PAGE = (  # a made-up page
    '<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>'
    '<nav><ul><li><a href="/a">menu</a></li></ul></nav><!-- ad --><div class="ad">buy</div>'
    '<div class="cookie-notice"><p>we use cookies</p></div><div id="content">{}</div>'
    '<div class="comments"><p>first!</p></div><form>mail <input></form><footer>&copy; us</footer>'
)


def _text(page):
    return "\n".join(t for _, t in text_blocks(page))


def test_blocks_and_references():
    article = "<article><h1>A &amp;  b\n&eacute;</h1><p><b>one<br><p>two <i>th</i>ree</p> loose<ul><li>x<li>y</ul></article>"
    assert _text(PAGE.format(article) + "</body></html>") == "A & b é\none\ntwo three\nloose\nx\ny"
    assert _text(PAGE.format("1 < 2 &lt;b&gt; <a title='a>b'>q</a>")) == "1 < 2 <b> q"


def test_pages_of_a_host_share_a_slot(spark):
    pages = [(PAGE.format(f"<article><p>text {i} {'word ' * 30}</p></article><p>see also</p>"), f"http://a.b/{i}", i, 1, "h")
             for i in range(9)]
    pages += [(None, "http://a.b/x", 20, 1, "h"), ("", None, 21, 1, "h"), ("plain", None, None, 1, "h")]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(pages, SCHEMA)).collect()}
    for i in range(9):
        text = f"text {i} {'word ' * 30}".strip()
        assert got[i] == (text, len(text))
    assert got[20] == got[21] == ("", 0)
    assert got[None] == ("plain", 5)


def _texts(spark, bodies):
    pages = [(PAGE.format(body), f"http://a.b/{i}", i, 1, "h") for i, body in enumerate(bodies)]
    return {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, SCHEMA)).collect()}


@pytest.mark.parametrize("inner", ["section", "div", "ul", "td"])
@pytest.mark.parametrize("outer", ["article", "div"])
def test_containers_in_an_article_keep_headline_and_lead(spark, outer, inner):
    item = f"<{inner}><p>part {{0}} {'word ' * 60}</p></{inner}>"
    got = _texts(spark, [f"<{outer}><h1>head {i}</h1><p>lead {i}</p>{item.format(i)}</{outer}>" for i in range(6)])
    for i in range(6):
        assert got[i] == f"head {i}\nlead {i}\npart {i} {'word ' * 60}".strip()


def test_text_repeated_on_a_host_is_template(spark):
    """The made-up site line has no telling class name, and some pages were fetched several times."""
    numbers = [0] * 9 + list(range(1, 6))
    got = _texts(spark, [f"<section><p>text {i}</p><div class='x'>our site, since 1999</div></section>" for i in numbers])
    assert [got[k] for k in range(len(numbers))] == [f"text {i}" for i in numbers]


def test_articles_are_whole_whatever_they_share(spark):
    """Made-up pages: versions of one article, with a heading that all have."""
    same = "<h2>Summary</h2><p>the same text</p>"
    got = _texts(spark, [f"<p>{'unrelated ' * 50}</p><article>{same}<p>line {i}</p></article>" for i in range(5)])
    assert [got[i] for i in range(5)] == [f"Summary\nthe same text\nline {i}" for i in range(5)]


def test_names_that_only_mention_a_part():
    page = (
        '<body class="home has-sidebar"><div class="layout with-sidebar"><article class="post category-social">'
        '<p>text</p><div class="share-buttons">like</div></article></div><div class="left sidebar-box">other</div>'
    )
    assert _text(page) == "text"


def test_broken_markup_takes_linear_time():
    start = time.monotonic()
    for broken in ("<a ", "<a '", '<a "', "<", "<!", "<div>", "<div></p>"):
        list(text_blocks(broken * 100_000))
    assert time.monotonic() - start < 20


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
