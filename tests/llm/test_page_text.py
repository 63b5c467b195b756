"""Main text of small sites built here, with templates, broken markup and odd pages."""

from __future__ import annotations

import random
import re
from html import unescape

import pytest

from conftest import data_dir
from loanrisk.llm.page_text import main_text, page_articles, read_page


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<p>b  c<br>d", "a b c d"),
    ("<article><h1>T</h1><p>x<b>y</b>z</article><footer>no</footer>", "T xyz"),
    ("<body><nav>no</nav><div class='ad'>no</div><div>yes<script>no</script></div>", "yes"),
    ("<article><p>one<ul><li>two<li>three</ul><div id='comments'>no</div></article>", "one two three"),
    ("<article>a</article><p>between</p><article>b</article>", "a b"),
    ("</div><table><tr><td>1<td>2<tr><td>3</table>", "1 2 3"), ("<p>&nbsp;&#8364;&unknown; <", "€&unknown; <"),
    ("<b>" * 3000 + "deep", "deep"), ("<header>no</header><main><header><h1>T</h1></header>x</main>", "T x"),
    ("<div class='layout has-sidebar'><p>yes</p></div><div class='x related-posts'>no</div>", "yes"),
    ("<article class='post comments-open'><p>yes</p></article>", "yes"),
    ("<div id='widget'><p>the main text</p><div class='comments'><p>no</p></div></div>", "the main text"),
    ("<article class='widget'><p>the main text</p></article><p>no</p>", "the main text"),
])
def test_text_of_one_page(html, text):
    assert read_page(html)[0] == text


def test_recurring_subtrees_go(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choices("abcdefghijklmnop", k=n))
    rows, expected = [], {}
    for i in range(60):
        body, host = words(20), ("http://One.example/", "https://u@two.example:80/?x")[i % 2]
        frame = "<div>Welcome to site one</div>" if i % 2 == 0 else "<div>Other <i>site</i></div>"
        rows.append((i, host + str(i), f"<body>{frame}<div>{body}</div>{frame}</body>", 5))
        expected[i] = body
    copy = words(30)
    rows += [(100 + i, f"http://one.example/copy{i}", f"<article><p>{copy}</p></article>", 5) for i in range(40)]
    expected |= {100 + i: copy for i in range(40)}
    rows += [(200, None, "<div>Welcome to site one</div>", 5), (201, "not a url", None, 5), (202, "http://one.example", "", 5)]
    expected |= {200: "Welcome to site one", 201: "", 202: ""}
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"))
    assert found.columns == ["page_id", "url", "html", "text"]
    assert {r.page_id: r.text for r in found.collect()} == expected
    assert main_text(found.limit(0)).collect() == []


def test_articles_of_the_page_table(spark):
    folder = data_dir("sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_articles(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1]
        plain = unescape(re.sub("<[^>]*>", "", re.sub("</?(?:p|h1|br)>", " ", article)))
        assert r.text == " ".join(plain.split()) and r.n_chars == len(r.text)
