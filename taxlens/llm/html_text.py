"""Main text of web pages, with each site's templates removed.

What a site repeats on its pages is template: menus, notices, link boxes.
Every element's subtree is hashed, Spark counts on how many pages of a host
with different texts each hash occurs, and subtrees that recur on many are
deleted.  Copies of one page, such as a print view, count once.  A
host with few pages shows no repetition, so elements that name their purpose,
such as ``nav`` or ``class="cookie-banner"``, go in any case.  Prose inside the
page's article is never taken for template, however often it is quoted.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from .common import read_table

#: Different pages of a host on which a subtree must occur to be a template.
MIN_PAGES = 5

#: A comment, a tag or text.  Outside quotes a tag ends before the next one, so that unclosed tags cost no long search.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\"<>])*+|[^<>]*+)>"
                   r"|<[!?][^>]*+(?:>|\Z)|([^<]+|<)", re.S)
ATTRIBUTE = re.compile(r"(?<![\w:-])([\w:-]++)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
#: Elements open at once; deeper ones stand beside each other, as in browsers.
MAX_DEPTH = 512
#: Elements whose content is not markup.
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "noscript", "iframe", "template")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
         "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
         "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
         "thead", "tr", "ul"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "li", "dt", "dd", "td", "th", "tr", "figcaption"}
#: Elements that an opening tag closes, up to the nearest of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
          "option": ({"option"}, {"select"})}
NEVER_TEXT = {"head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "button",
              "select", "textarea", "dialog", "menu", "svg"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu"}
#: Elements that a form around the whole page holds.
STRUCTURE = {"article", "main", "header", "footer", "nav", "h1"}
#: Words that name something other than the article, and those that may stand beside them in one class name or id.
COMMENTS = r"comments?|disqus|reply|replies|respond"
OTHER = (
    rf"(?:{COMMENTS}|ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|"
    r"subscribe|signup|login|sidebar|side-?bar|widget\w*|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|header|masthead|related|recommended|share|sharing|social|pagination|pager|skip-link|search)")
BESIDE = (
    r"(?:site|page|main|post|top|bottom|left|right|primary|secondary|global|box|bar|list|wrap|wrapper|container|area|section|"
    r"block|links?|posts|articles|items?|buttons?|form|inner|outer|body|text|content|thread|\d+)")
PURPOSE = re.compile(rf"(?:{BESIDE}[_-]+)*{OTHER}(?:[_-]+(?:{OTHER}|{BESIDE}))*", re.I)
#: Names of readers' comments, and names that say enough even of a page's longest element.
COMMENT = re.compile(rf"(?:^|[_-])(?:{COMMENTS})(?:$|[_-])", re.I)
ANY_SIZE = re.compile(rf"(?:^|[_-])(?:{COMMENTS}|sidebar|side-bar|menu|nav|navbar|navigation|footer|cookies?|consent)(?:$|[_-])", re.I)


@dataclass
class Element:
    """An element with its children: texts and elements in page order."""

    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)
    hash: int = 0
    chars: int = 0


def parse(html: str) -> Element:
    """The page's tree; unclosed and misplaced tags are mended as browsers do in common cases."""
    root = Element("html")
    stack, at = [root], 0
    opened: Counter[str] = Counter()

    def close(first: int) -> None:
        opened.subtract(e.tag for e in stack[first:])
        del stack[first:]

    while m := TOKEN.match(html, at):
        at = m.end()
        closing, tag, attributes, text = m.groups()
        if text is not None:
            stack[-1].children.append(unescape(text))
        elif tag is None:
            continue
        elif closing:
            tag = tag.lower()
            for i in range(len(stack) - 1 if opened[tag] else 0, 0, -1):
                if stack[i].tag == tag:
                    close(i)
                    break
                if stack[i].tag in BLOCK and tag not in BLOCK:
                    break
        else:
            tag = tag.lower()
            stops = CLOSES.get(tag, ({"p"}, {"td", "th", "button"}) if tag in BLOCK else (set(), set()))
            for i in range(len(stack) - 1 if any(opened[t] for t in stops[0]) else 0, 0, -1):
                if stack[i].tag in stops[0]:
                    close(i)
                    break
                if stack[i].tag in stops[1] or (stack[i].tag in BLOCK and not stops[1]):
                    break
            element = Element(tag, attributes)
            stack[-1].children.append(element)
            if tag in RAW:
                end = RAW[tag].search(html, at)
                at = end.end() if end else len(html)
            elif tag not in VOID and not attributes.endswith("/") and len(stack) < MAX_DEPTH:
                stack.append(element)
                opened[tag] += 1
    return root


def hash_subtrees(root: Element) -> list[Element]:
    """Set every element's ``hash`` and text length ``chars``; returns all elements, children first."""
    from xxhash import xxh64_intdigest

    order, todo = [], [root]
    while todo:
        order.append(e := todo.pop())
        todo += [c for c in e.children if isinstance(c, Element)]
    order.reverse()
    for e in order:
        parts = [e.tag]
        for c in e.children:
            if isinstance(c, Element):
                parts.append(f"<{c.hash:x}>")
                e.chars += c.chars
            elif text := " ".join(c.split()):
                parts.append(text)
                e.chars += len(text)
        e.hash = xxh64_intdigest("\n".join(parts).encode("utf-8", "replace")) >> 1
    return order


def deletable(html: str | None) -> tuple[int, list[int]]:
    """Hashes of a page's text and of its subtrees that may be template: blocks with text, but no prose of its article."""
    from xxhash import xxh64_intdigest

    order = hash_subtrees(parse(html or ""))
    content = xxh64_intdigest(_text(order, frozenset()).encode("utf-8", "replace")) >> 1
    todo, inside = _articles(order[-1]), set()
    while todo:
        e = todo.pop()
        todo += [c for c in e.children if isinstance(c, Element)]
        if e.tag in PROSE:
            inside.add(id(e))
    return content, list({e.hash for e in order if e.tag in BLOCK and e.chars and id(e) not in inside})


def _holds(e: Element, tags: set[str]) -> bool:
    """Whether an element with one of ``tags`` lies inside ``e``."""
    todo = [e]
    while todo:
        inner = [c for c in todo.pop().children if isinstance(c, Element)]
        if any(c.tag in tags for c in inner):
            return True
        todo += inner
    return False


def _named_otherwise(e: Element, in_article: bool, chars: int, any_size: re.Pattern | None = ANY_SIZE) -> bool:
    """Whether the element's tag, role, class or id says that it is not main text.

    Ids of prose are often made from its words and don't count.  Most names
    say little about an element that holds over half of the page's ``chars``;
    those that ``any_size`` finds hold for every element.  A form around the
    whole page is no form.
    """
    if e.tag == "form" and _holds(e, STRUCTURE if any_size else STRUCTURE | {"p"}):
        return False
    if e.tag in NEVER_TEXT or e.tag == "header" and not in_article:
        return True
    if not e.attributes or e.tag in ("html", "body", "main"):
        return False
    named = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(e.attributes)}
    names = named.get("class", "").split() + ([] if e.tag in PROSE else [named.get("id", "").strip()])
    names = [n for n in names if PURPOSE.fullmatch(n)]
    if e.tag == "article":
        return any(map(COMMENT.search, names))
    return (named.get("role", "").lower() in ROLES or named.get("aria-hidden") == "true"
            or bool(names) and (2 * e.chars <= chars or any_size is not None and any(map(any_size.search, names)))
            or bool(re.search(r"(?:^|\s)hidden(?:\s|=|$)", ATTRIBUTE.sub(" ", e.attributes))))


def _articles(root: Element) -> list[Element]:
    """The page's outermost article and main elements with text, in page order; comments and teasers are none."""
    found, todo = [], [root]
    while todo:
        e = todo.pop()
        if not e.chars or e is not root and _named_otherwise(e, True, root.chars, COMMENT):
            continue
        if e.tag in ("article", "main") or 'articleBody"' in e.attributes or 'role="main"' in e.attributes:
            found.append(e)
        else:
            todo += [c for c in reversed(e.children) if isinstance(c, Element)]
    return found


def main_text(html: str | None, templates: frozenset[int] | set[int] = frozenset()) -> str:
    """Blocks of the main text, joined by empty lines; subtrees whose hash is in ``templates`` are left out."""
    return _text(hash_subtrees(parse(html)), templates) if html else ""


def _text(order: list[Element], templates: frozenset[int] | set[int]) -> str:
    articles = _articles(order[-1])
    tops = articles or order[-1:]
    # Where names leave nothing of a page, its bulk is the text whatever it is called.
    return next(filter(None, ("\n\n".join(b for top in tops for b in _blocks(top, bool(articles), templates, any_size))
                              for any_size in (ANY_SIZE, None))), "")


def _blocks(top: Element, in_article: bool, templates: frozenset[int] | set[int], any_size: re.Pattern | None) -> list[str]:
    """Texts of the blocks of ``top`` in page order."""
    blocks, run = [], []

    def end_block() -> None:
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    todo: list = [top]
    while todo:
        x = todo.pop()
        if x is None:
            end_block()
        elif isinstance(x, str):
            run.append(x)
        elif x.tag == "br":
            run.append(" ")
        elif x is top or not (_named_otherwise(x, in_article, top.chars, any_size) or (
                x.hash in templates and not (in_article and (x.tag in PROSE or x.tag not in BLOCK)))):
            ends = [None] if x.tag in BLOCK else []
            todo += ends + x.children[::-1] + ends
    end_block()
    return blocks


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def template_hashes(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per page (``page``, a hash of address and content) the subtree hashes that recur on its host."""
    shared_dir(pages.sparkSession)

    @F.pandas_udf("content bigint, subtrees array<bigint>")
    def hashed(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([deletable(h) for h in html], columns=["content", "subtrees"])

    read = (pages.select(_page(), _host("url").alias("host"), hashed("html").alias("all"))
            .select("page", "host", "all.*", F.monotonically_increasing_id().alias("nth")).checkpoint())

    def places(pages: DataFrame) -> DataFrame:
        return (pages.select("page", "host", F.explode("subtrees").alias("subtree"))
                .select("page", F.xxhash64("host", "subtree").alias("place"), "subtree"))

    found = places(read)
    # One page stands for all of its host with the same text.
    one = read.groupBy("host", "content").agg(F.min("nth").alias("nth")).select("nth")
    often = (places(read.join(one, "nth", "left_semi")).groupBy("place")
             .agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    return found.join(often, "place").groupBy("page").agg(F.collect_set("subtree").alias("templates"))


def _page() -> Column:
    return F.xxhash64("url", "html").alias("page")


def extract(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``row`` (a struct of all columns of ``pages``) and its main ``text``.

    A null or empty page has an empty text.  Pages without an address share
    one host.  An empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set() if t is None else set(t)) for h, t in zip(html, templates, strict=True)], dtype=object)

    return (pages.select(F.struct("*").alias("row"), _page()).join(template_hashes(pages, min_pages), "page", "left")
            .select("row", text("row.html", "templates").alias("text")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    return (extract(read_table(spark, source_dir, "pages"))
            .select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars")))
