import itertools
import time

import pytest
from pyspark.sql import functions as F

from tablescope.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
<div class="cookie-notice">We use cookies on this site to remember you and what you like to read.</div>
<article><header><h1>Title &amp; more</h1></header><p>First&nbsp;  line<br>goes <b>on.<p>Second &lt;b&gt; para<!-- no -->graph.</p>
<div id="comments"><p>I think that this comment should not be part of the text at all.</p></div></article>
<form>Mail <input> <button>Send</button></form><aside>Related stories for you</aside><footer>&copy; Site</footer></body></html>"""


def test_article_blocks_only():
    assert page_text.main_text(PAGE) == "Title & more\n\nFirst line goes on.\n\nSecond <b> paragraph."


def test_pages_without_named_parts_go_by_density():
    text = "A long enough paragraph of plain running text with more than a dozen words in it, so clearly prose."
    links = "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(6))
    assert page_text.main_text(f"<ul>{links}</ul><div>{text}</div><div>{text}</div><ul>{links}</ul>") == f"{text}\n\n{text}"


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "<!-- open", "<script>x", "</p></div>", "<article>" + "<p>word " * 3000]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string")
    found = [r[0] for r in rows.orderBy("i").select(page_text.extract(F.col("html"))).collect()]
    assert found[:2] == ["", ""] and found[4:7] == ["", "", ""] and found[7].count("word") == 3000


def test_named_page_parts_decide_whatever_the_density():
    sizes = (0, 1, 4, 11, 30, 53, 200)
    for part, before, words, after in itertools.product((-1, 1), sizes, sizes[1:], sizes):
        for links in (0.0, 0.3, 1.0):
            assert page_text.is_article((words, links, before, 0.0, after, 0.0, part)) == (part == 1)


def test_without_named_parts_links_go_and_long_prose_stays():
    around = list(itertools.product((0, 5, 60), (0.0, 1.0), (0, 5, 60), (0.0, 1.0)))
    for (before, before_links, after, after_links), words in itertools.product(around, (2, 6, 20, 30, 100)):
        assert not page_text.is_article((words, 0.9, before, before_links, after, after_links, 0))
        assert words < 20 or page_text.is_article((words, 0.1, before, before_links, after, after_links, 0))


def test_a_short_menu_before_a_long_paragraph():
    text = " ".join(["word"] * 60)
    assert page_text.main_text(f"<header><p>Site name</p></header><p>{text}</p><nav>More</nav>") == text
    menu = "<div><a href='/'>Home</a> <a href='/n'>News</a></div>"
    assert page_text.main_text(f"{menu}<div>{text}</div><div>{text} <a href='/'>more</a></div>{menu}") == f"{text}\n\n{text} more"


@pytest.mark.parametrize("piece", ["<a ", "<div></x>", "<b><div></div>", "<p><b>", "<a '", "</p", "<!-", "<div><p>x</b>"])
def test_broken_markup_takes_linear_time(piece):
    start = time.process_time()
    page_text.main_text("<p>" + "<b>" * 10_000 + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 8
