"""Main text of web pages, without the template that a site repeats on its pages.

Every element of a page gets a digest of its whole subtree. Spark counts on how many pages of
a host each digest occurs, and subtrees found on many of them are deleted as template. What
a single page tells is used too: elements made for navigation, notices, forms or comments are left
out, and if a page marks its article, the text is that of the article. Names such as `no-sidebar` also
stand on elements around the article, so what holds the article stays.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idharvest.llm.textarrays import by_slice
from idharvest.session import BROADCAST_MAX_ROWS, broadcast_if_small, shared_dir

MIN_PAGES = 10
MIN_SHARE = 0.2
BROADCAST_BYTES = 64 << 20  # templates up to this size go to every executor
PAGES_A_PART = 20_000  # beyond it, so many pages of a host meet its template in one task

RAW = "script|style|noscript|template|iframe|textarea|title|svg|select"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:"[^"]*+"|'[^']*+'|[^>"'])*+)>"""
    r"|<(?P<bad_end>/?)(?P<bad_name>[a-z][^\s/>]*+)[^>]*+(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav|navbar|navigation|complementary|contentinfo|breadcrumbs?|cookies?|consent|gdpr"
    r"|notice|newsletter|subscribe|pop-?up|modal|comments?|disqus|replies|share|sharing|social|related|footer"
)
HINTS = re.compile(rf"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:{NAMES})(?![a-z])""", re.I)
WHOLE_NAME = re.compile(NAMES, re.I)
REPLIES = re.compile("comments?|disqus|replies", re.I)  # their articles are not that of the page
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "math", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
INLINE |= {"mi", "mn", "mo", "mrow", "ms", "mtext", "msub", "msup", "msubsup", "mfrac", "msqrt", "mroot", "mover", "munder"}
SKIPPED = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
WHOLE = {"html", "body", "article", "main"}  # never template, whatever they are called
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "th", "tr", "dt", "dd"} | INLINE
#: An element that begins while one of these is open ends it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SPACE = re.compile("[ \t-\r\xa0]+")


@dataclass
class Element:
    name: str
    parent: Element | None
    skipped: bool = False
    in_article: bool = False
    attributes: str = ""
    parts: list[bytes] = field(default_factory=list)
    has_text: bool = False
    digest: int = 0

    def close(self) -> None:
        self.digest = int.from_bytes(blake2b(b"\0".join([self.name.encode(), *self.parts]), digest_size=8).digest(), "big", signed=True)
        if self.parent is not None:
            self.parent.parts.append(self.digest.to_bytes(8, "big", signed=True))
            self.parent.has_text |= self.has_text

    def may_be_template(self) -> bool:
        return self.has_text and self.name not in WHOLE and not (self.in_article and self.name in PROSE)

    def is_called(self, names: re.Pattern[str]) -> bool:
        """Whether a whole class, role or id is one of `names`. In sections and running text, ids are link targets and say nothing."""
        found = NAMED.findall(self.attributes)
        if self.name == "section" or self.name in PROSE:
            found = [x for x in found if x[0].lower() != "id"]
        return any(names.fullmatch(name) for _, *values in found for name in "".join(values).split())


def parse(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The elements of a page in the order of their ends, and its pieces of text; a line end stands between blocks."""
    root = Element("", None)
    open_, elements, pieces = [root], [], []

    def close_to(depth: int) -> None:
        while len(open_) > depth:
            element = open_.pop()
            element.close()
            elements.append(element)

    def add(text: str) -> None:
        if text:
            pieces.append((open_[-1], text))
            if text.strip():
                open_[-1].parts.append(SPACE.sub(" ", text).strip().encode("utf-8", "replace"))
                open_[-1].has_text = True

    at = 0
    for token in TOKEN.finditer(html):
        add(unescape(html[at : token.start()]))
        at = token.end()
        name = (token["name"] or token["bad_name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            pieces.append((open_[-1], "\n"))
        if token["end"] or token["bad_end"]:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].name == name:
                    close_to(depth)
                    break
            continue
        if name in EMPTY:
            continue
        ended = ENDS.get(name, () if name in INLINE else {"p"})
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth].name in ended:
                close_to(depth)
                break
            if open_[depth].name not in PROSE:
                break
        parent = open_[-1]
        inside = parent.in_article or name in ("article", "main")
        element = Element(name, parent, name in SKIPPED or name == "header" and not inside, inside, token["rest"] or "")
        if not element.skipped and name not in WHOLE and HINTS.search(element.attributes):
            element.skipped = not inside or element.is_called(WHOLE_NAME)
        open_.append(element)
    add(unescape(html[at:]))
    close_to(0)
    return elements, pieces


def _left_out(elements: list[Element], template: frozenset[int], kept: frozenset[int] = frozenset()) -> dict[int, bool]:
    """For each element, by id(), whether it is left out; those in `kept` are not skipped."""
    gone: dict[int, bool] = {}
    for element in reversed(elements):  # parents end after their children
        above = element.parent is not None and gone[id(element.parent)]
        gone[id(element)] = above or element.skipped and id(element) not in kept or element.digest in template and element.may_be_template()
    return gone


def _text(elements: list[Element], pieces: list[tuple[Element, str]], gone: dict[int, bool]) -> str:
    article = any(e.in_article and e.has_text and not gone[id(e)] for e in elements)
    text = "".join(t if t == "\n" or not gone[id(e)] and (e.in_article or not article) else "" for e, t in pieces)
    return SPACE.sub(" ", text).strip(" ")


def _around_article(elements: list[Element], pieces: list[tuple[Element, str]], template: frozenset[int], gone: dict[int, bool], n_left: int) -> frozenset[int]:
    """The skipped elements around the page's article, if it is left out with them.

    Teasers and replies are marked as articles too. So the longest one counts, if it is longer than all
    that is left, or if the page marks no other and nothing around it is wholly called a side matter.
    """
    holder: dict[int, int] = {}  # the innermost article around an element, 0 if it is left out there
    for e in reversed(elements):
        out = e.skipped or e.digest in template and e.may_be_template()
        holder[id(e)] = id(e) if e.name in ("article", "main") else 0 if out or e.parent is None else holder[id(e.parent)]
    size = dict.fromkeys(holder.values(), 0)
    for e, text in pieces:
        size[holder[id(e)]] += len(text.strip())
    marked = [e for e in elements if e.name in ("article", "main") and size.get(id(e))]
    article = max(marked, key=lambda e: size[id(e)], default=None)
    if article is None or not gone[id(article)]:
        return frozenset()
    around, above = [], article.parent
    while above is not None:
        if above.skipped:
            around.append(above)
        above = above.parent
    only = len(marked) == 1 and not any(e.name in SKIPPED or e.is_called(WHOLE_NAME) for e in around)
    longest = size[id(article)] > n_left and not any(e.is_called(REPLIES) for e in around)
    return frozenset(map(id, around)) if only or longest else frozenset()


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The text of a page without what it marks as no part of the article, and without subtrees of the template."""
    elements, pieces = parse(html)
    gone = _left_out(elements, template)
    text = _text(elements, pieces, gone)
    if any(gone[id(e)] and e.has_text and e.name in ("article", "main") for e in elements):
        around = _around_article(elements, pieces, template, gone, len(text))
        if around:
            text = _text(elements, pieces, _left_out(elements, template, around))
    return text


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(_host, _template, _all): digests of the subtrees on at least `min_pages` pages of a host and `min_share` of them, and its pages.

    A host's list has at most 1 / `min_share` times as many entries as its pages have elements on average.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(row, d) for row, html in enumerate(batch.column("html").to_pylist()) for d in {e.digest for e in parse(html)[0] if e.may_be_template()}]
        return pa.record_batch({"_host": batch.column("_host").take(pa.array([r for r, _ in found], pa.int64())), "_digest": pa.array([d for _, d in found], pa.int64())})

    rows = _rows(pages)
    counts = rows.select("_host", "html").mapInArrow(by_slice(work, "html"), "_host string, _digest bigint").groupBy("_host", "_digest").agg(F.count(F.lit(1)).alias("_pages"))
    hosts = rows.groupBy("_host").agg(F.count(F.lit(1)).alias("_all"))
    often = counts.where(F.col("_pages") >= min_pages).join(hosts, "_host").where(F.col("_pages") >= min_share * F.col("_all"))
    return often.groupBy("_host").agg(F.collect_list("_digest").alias("_template"), F.max("_all").alias("_all"))


def with_templates(rows: DataFrame, templates: DataFrame, broadcast_bytes: int = BROADCAST_BYTES, pages_a_part: int = PAGES_A_PART) -> DataFrame:
    """`rows` with the `_template` of their `_host`, null if it has none.

    Templates of up to `broadcast_bytes` in all come to the pages, which stay where they are. Beyond that both sides
    are shuffled, and a large host's pages are split over parts that each get a copy of its template.
    """
    size = templates.agg(F.sum(F.octet_length("_host") + 8 * F.size("_template"))).first()[0] or 0
    if size <= broadcast_bytes:
        return rows.join(F.broadcast(templates.select("_host", "_template")), "_host", "left")
    parted = templates.withColumn("_parts", F.ceil(F.col("_all") / pages_a_part).cast("int"))
    large = broadcast_if_small(parted.where("_parts > 1").select("_host", "_parts"), BROADCAST_MAX_ROWS)
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("_parts", F.lit(1))).cast("int")
    lists = parted.select("_host", "_template", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    return rows.join(large, "_host", "left").withColumn("_part", part).join(lists, ["_host", "_part"], "left")


def _rows(pages: DataFrame) -> DataFrame:
    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host_of(F.col("url")).alias("_host"))


def extracted(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages` (page_id, url, html and any other columns).

    Blocks are joined by one space. A null or empty page has an empty text. Pages without a host are
    taken for one site. Repeated rows count as pages each, and get the same text.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("_template").to_pylist()
        texts = [main_text(html, frozenset(known or ())) for html, known in zip(batch.column("html").to_pylist(), lists, strict=True)]
        return pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    shared_dir(pages.sparkSession)
    rows = with_templates(_rows(pages), site_templates(pages, min_pages, min_share).checkpoint())
    texts = rows.select("page_id", "url", "html", "_template").mapInArrow(by_slice(work, "html"), "page_id bigint, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
