"""Main text of web pages, without what the pages of a site have in common.

Every element's subtree is hashed while a page is parsed. Spark counts on how
many pages of a host each subtree occurs; those on a large share of the pages are
the site's template and are deleted. Elements that say they are no part of the
article (navigation, adverts, comments and so on) go too, as they may differ from
page to page; but a name alone never deletes most of a page's paragraph text. If a page has article elements, their text is the main text;
otherwise it is all that is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.llm.arrow_rows import with_columns_from

#: A subtree belongs to the template of a host from this many pages and this share of its pages.
MIN_PAGES = 10
MIN_SHARE = 0.3

NO_END_TAG = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time "
             "tt u var wbr".split())
#: Elements whose text is never article text.
NOT_TEXT = set("aside button canvas datalist dialog footer form head iframe menu nav noscript object option script "
               "select style svg template textarea title video audio".split())
NOT_TEXT_ROLES = set("alert banner complementary contentinfo dialog form menu navigation search".split())
#: Classes and ids that mark something other than the article. Only whole names count: "has-sidebar" and
#: "comments-open" tell about the page that they stand around.
NOT_TEXT_NAMES = re.compile(
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)|"
    r"(?:page|site)[_-](?:footer|menu|nav\w*)|"
    r"(?:ads?|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav|newsletter|related|share|sharing|sidebar|social)[_-]"
    r"(?:area|articles|banner|bar|box|buttons?|container|form|icons|links|list|menu|notice|popup|posts|section|wrapper)", re.I)
#: Text of these counts as the article's own inside an article, however often it occurs.
PROSE = set("article blockquote body dd dt h1 h2 h3 h4 h5 h6 html li main p pre td th tr".split())
#: A start tag ends an open element of these kinds, up to the nearest element that holds it.
ENDS = {**{t: {"p"} for t in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                            "header hr main nav ol p pre section table ul".split()},
        "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
        "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
HOLDERS = set("article aside body button div dl fieldset figure footer form header html main nav section table td th".split())


class _Element:
    __slots__ = ("tag", "name", "gone", "in_article", "text", "content", "named", "in_paragraph", "prose")

    def __init__(self, tag: str, name: str, gone: bool, in_article: bool, named: int = 0,
                 in_paragraph: bool = False):
        self.tag, self.name, self.gone, self.in_article = tag, name, gone, in_article
        self.text: list[str] = []
        self.content: list[str] = []
        # Its number if only its name deletes it, and the characters of paragraph text in it.
        self.named, self.in_paragraph, self.prose = named, in_paragraph, 0


class PageParser(HTMLParser):
    """Reads one page; ``template`` holds the subtree hashes to delete, ``spared`` the numbers of elements
    that their names don't delete."""

    def __init__(self, template: frozenset[int] = frozenset(), spared: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.template, self.hashes = template, set()
        self.articles: list[str] = []
        self.spared, self.started, self.named = spared, 0, []
        self.open = [_Element("", "", False, False)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends = ENDS.get(tag)
        if ends:
            holders = HOLDS.get(tag, HOLDERS)
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in ends:
                    self._close(at)
                elif self.open[at].tag in holders:
                    break
        parent = self.open[-1]
        if tag in NO_END_TAG:
            parent.text.append(" ")
            return
        found = dict(attrs)
        name = f"{found.get('class') or ''} {found.get('id') or ''}"
        inside = parent.in_article or tag in ("article", "main")
        gone = (tag in NOT_TEXT or (tag == "header" and not inside) or found.get("role") in NOT_TEXT_ROLES)
        self.started += 1
        named = (not gone and name != " " and tag not in ("html", "body", "main") and self.started not in self.spared
                 and any(map(NOT_TEXT_NAMES.fullmatch, name.split())))
        self.open.append(_Element(tag, name, gone or named, inside, self.started if named else 0,
                                  parent.in_paragraph or tag == "p"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].text.append(data)
        self.open[-1].content.append(data)
        if self.open[-1].in_paragraph:
            self.open[-1].prose += len(data.strip())

    def _close(self, at: int) -> None:
        """End the open elements from ``at`` on."""
        while len(self.open) > at:
            element = self.open.pop()
            parent, edge = self.open[-1], "" if element.tag in INLINE else " "
            whole = "\x1f".join((element.tag, element.name, *element.content))
            digest = xxhash.xxh64_intdigest(whole.encode("utf-8", "surrogatepass")) - (1 << 63)
            parent.content.append(str(digest))
            if not edge and not element.gone:
                parent.text += element.text
                parent.prose += element.prose
                continue
            prose = element.tag in PROSE and element.in_article
            if not prose and element.content:
                self.hashes.add(digest)
            template = digest in self.template and not prose
            if not template and (element.named or not element.gone):
                parent.prose += element.prose
                if element.named:
                    self.named.append((element.named, element.prose))
            if element.gone or template:
                parent.text.append(edge)
            elif element.tag == "article" and not any(e.tag == "article" for e in self.open):
                self.articles += [" ", *element.text]
                parent.text += [" ", *element.text, " "]
            else:
                parent.text += [edge, *element.text, edge]

    def wrappers(self) -> frozenset[int]:
        """Numbers of the elements deleted by name that hold most of the finished page's paragraph text."""
        return frozenset(number for number, prose in self.named if 2 * prose > self.open[0].prose)

    def finish(self) -> str:
        """End the page and return its main text."""
        self.close()
        self._close(1)
        return " ".join("".join(self.articles).split()) or " ".join("".join(self.open[0].text).split())


def read_page(html: str | None, template: frozenset[int] = frozenset()) -> tuple[str, set[int]]:
    """Main text of a page, and the hashes of subtrees that may belong to its site's template."""
    parser = PageParser(template)
    parser.feed(html or "")
    text = parser.finish()
    if wrappers := parser.wrappers():
        again = PageParser(template, wrappers)
        again.feed(html)
        text = again.finish()
    return text, parser.hashes


def with_host(pages: DataFrame) -> DataFrame:
    """``pages`` with the lower-case host of ``url`` in ``__host``, null if there is none."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.withColumn("__host", F.when(host != "", host))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``__host`` and ``__template``, the hashes of subtrees that recur over the host's pages.

    A host's list is short: it has at most ``1 / min_share`` times the subtrees of
    an average page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                # 0 stands for the page itself, so that the pages of a host are counted alongside.
                found = [np.fromiter((0, *read_page(html.as_py())[1]), np.int64) for html in part.column(1)]
                hosts = part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
                yield pa.RecordBatch.from_arrays([hosts, pa.array(np.concatenate(found))], ["__host", "subtree"])

    counts = (with_host(pages).where("__host is not null").select("__host", "html")
              .mapInArrow(run, "__host string, subtree long").groupBy("__host", "subtree").count())
    per_host = counts.where("subtree = 0").select("__host", F.col("count").alias("pages"))
    common = counts.where((F.col("subtree") != 0) & (F.col("count") >= min_pages))
    return (common.join(per_host, "__host").where(F.col("count") >= F.col("pages") * min_share)
            .groupBy("__host").agg(F.collect_list("subtree").alias("__template")))


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``pages`` with the main ``text`` of each ``html``, in one line with single blanks.

    Needs ``url`` and ``html``. Null and empty pages have empty text; pages without
    a host keep what other rules leave. An input column ``text`` is replaced.
    """
    rows = with_host(pages.drop("text"))
    rows = rows.join(site_templates(pages, min_pages, min_share), "__host", "left")

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        names = batch.schema.names
        templates = batch.column(names.index("__template")).to_pylist()
        return [pa.array([read_page(html.as_py(), frozenset(template or ()))[0]
                          for html, template in zip(batch.column(names.index("html")), templates)], pa.string())]

    return with_columns_from(rows, "html", [T.StructField("text", T.StringType())], run).drop("__host", "__template")


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page of ``pages`` and its number of characters."""
    return main_text(spark.read.parquet(f"{tables}/pages.parquet")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
