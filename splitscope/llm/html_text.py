"""Extract the main text of web pages by scoring the page's tree.

Every paragraph earns points for its length and commas and passes them to its
ancestors, half as many with each level; links take points away. The container
with the best score is the article. It grows to its parent while siblings hold
a fair share of its points, so an article in several parts stays whole. Menus,
forms, notices, comments and other furniture are cut out beforehand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
FURNITURE_TAGS = frozenset("nav header footer aside form button select textarea script style noscript template svg math "
                           "iframe object canvas audio video dialog menu head title".split())
#: Words in class, id or role that mark furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo consent cookie cookies disqus footer gdpr header menu modal nav navbar navigation newsletter notice "
    "notices popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Those of readers' comments, which can be longer than the article.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
#: A form, or an element marked by its class alone, that holds this share of a page's prose is no furniture.
PROSE_SHARE = 0.6
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 "
                   "h3 h4 h5 h6 hgroup hr html li main ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements that are still open when one of the same kind starts, up to their container.
CLOSED_BY_NEXT = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
                  "th": ("tr", "table"), "option": ("select",)}
ARTICLES = ("article", "main")
_WORDS = re.compile(r"[a-z]+")
#: Comments, elements whose content is no markup, tags, other markup, and a tag cut off at the end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|iframe|noscript)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*\Z",
    re.IGNORECASE | re.DOTALL)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=$|[\s=/])|aria-hidden\s*=\s*["']?true)""", re.IGNORECASE)


class Node:
    __slots__ = ("tag", "parent", "children", "furniture", "doubtful", "points", "score", "chars", "linked", "prose", "has_article")

    def __init__(self, tag: str, parent: Node | None, furniture: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.furniture, self.doubtful, self.prose = tag, parent, furniture, doubtful, 0
        self.children: list[Node | str] = []
        self.points = self.score = 0.0
        self.chars = self.linked = 0
        self.has_article = tag in ARTICLES


class Tree:
    """A page's elements and texts; unclosed and stray tags are mended as browsers do."""

    def __init__(self, html: str) -> None:
        self.root = self.at = Node("html", None)
        self.nodes = [self.root]
        self.open = {"html": 1}
        done = 0
        for found in _MARKUP.finditer(html):
            self._text(html[done:found.start()])
            done = found.end()
            if tag := found["tag"]:
                tag = tag.lower()
                if tag not in ("html", "body"):
                    if found["end"]:
                        self._end(tag)
                    else:
                        self._start(tag, found["attrs"])
        self._text(html[done:])

    def _text(self, text: str) -> None:
        if text:
            self.at.children.append(unescape(text) if "&" in text else text)

    def _close(self, tag: str, limits: tuple[str, ...] = ()) -> None:
        """Leave the nearest open element ``tag``, unless one of ``limits`` is nearer or none is open."""
        if not self.open.get(tag):
            return
        node = self.at
        while node.tag != tag:
            if node.tag in limits:
                return
            node = node.parent
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _start(self, tag: str, attrs: str) -> None:
        if tag in BLOCKS:
            self._close("p", ("table", "td", "th", "button"))
        if tag in CLOSED_BY_NEXT:
            for kind in {"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}.get(tag, (tag,)):
                self._close(kind, CLOSED_BY_NEXT[tag])
        furniture, doubtful = tag in FURNITURE_TAGS, tag == "form"
        if attrs and not furniture:
            marks = {w for m in _MARKS.findall(attrs) for w in _WORDS.findall("".join(m).lower())}
            if tag in ("h1", "h2"):
                marks -= {"header"}  # a title such as "page-header"
            hidden = _HIDDEN.search(attrs) is not None
            furniture = hidden or not FURNITURE_WORDS.isdisjoint(marks)
            doubtful = not hidden and COMMENT_WORDS.isdisjoint(marks)
        node = Node(tag, self.at, furniture, furniture and doubtful)
        self.at.children.append(node)
        if tag not in VOID:
            self.nodes.append(node)
            self.open[tag] = self.open.get(tag, 0) + 1
            self.at = node

    def _end(self, tag: str) -> None:
        self._close(tag, () if tag in ("table", "div", "article", "section", "main") else ("table",))


def _clear_doubtful(nodes: list[Node]) -> None:
    """Take back the marks of doubtful furniture around most of the page's paragraphs."""
    if not any([node.doubtful for node in nodes]):
        return
    for node in reversed(nodes):
        if node.tag == "p" or node.tag != "a" and node.parent is not None and node.parent.tag == "p":
            node.prose += sum([len(c) for c in node.children if isinstance(c, str)])
        if node.parent is not None and (node.doubtful or not node.furniture):
            node.parent.prose += node.prose
    for node in nodes:
        if node.doubtful and node.prose > PROSE_SHARE * nodes[0].prose:
            node.furniture = False


def _measure(nodes: list[Node]) -> None:
    """Fill in text lengths, linked lengths, points and scores from the leaves up."""
    for node in reversed(nodes):  # children come after their parents
        if node.furniture and node.has_article and node.tag not in FURNITURE_TAGS:
            node.furniture = False  # a wrapper such as "with-sidebar"
        texts = [c for c in node.children if isinstance(c, str)]
        own = sum([len(t.strip()) for t in texts])
        node.chars += own
        if node.tag == "a":
            node.linked = node.chars
        plain = node.chars - node.linked
        if node.tag in BLOCKS and plain > 0 and (own or node.tag == "p") and node.tag not in ("html", "h1", "h2", "h3"):
            commas = sum(t.count(",") + t.count("،") + t.count("、") for t in texts)
            node.points = (1 + commas + min(plain / 100, 3)) * plain / node.chars
        parent = node.parent
        if parent is not None:
            parent.has_article |= node.has_article
            if not node.furniture:
                parent.chars += node.chars
                parent.linked += node.linked
                parent.score += node.points + node.score / 2


def _article(nodes: list[Node]) -> Node:
    """The container that holds the page's main text."""
    inside, best = {}, None
    for node in nodes:
        inside[id(node)] = node.furniture or node.parent is not None and inside[id(node.parent)]
        if not inside[id(node)] and node.chars:
            share = 1 - node.linked / node.chars
            rank = (node.tag in ARTICLES and node.chars > node.linked, (node.score + node.points) * share)
            if best is None or rank > best[0]:
                best = (rank, node)
    if best is None:
        return nodes[0]
    (_, score), node = best
    while node.parent is not None and node.tag not in ARTICLES:
        others = [c for c in node.parent.children if isinstance(c, Node) and c is not node and not c.furniture]
        headed = any(c.tag in ("h1", "h2") for c in others)
        if not headed and sum(c.points + c.score for c in others) < 0.2 * score:
            break
        node = node.parent
    while node.parent is not None and node.tag in ARTICLES:  # an article in an outer one, or one of several
        outer = node.parent
        while outer is not None and outer.tag not in ARTICLES:
            outer = outer.parent
        if outer is None:
            break
        node = outer
    return node


def _blocks(node: Node) -> Iterator[str]:
    """Texts of the blocks under a node in page order, white space made single."""
    run: list[str] = []
    stack: list[Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            run.append(item)
            continue
        if item is None or item.tag in BLOCKS:
            if text := " ".join("".join(run).split()):
                yield text
            run = []
        if item is None:
            continue
        if item.tag in ("br", "td", "th"):
            run.append(" ")
        if not item.furniture:
            if item.tag in BLOCKS:
                stack.append(None)
            stack.extend(reversed(item.children))
    if text := " ".join("".join(run).split()):
        yield text


def main_text(html: str | None) -> str:
    """The article of a page, its blocks parted by an empty line; empty if there is none."""
    if not html:
        return ""
    nodes = Tree(html).nodes
    _clear_doubtful(nodes)
    _measure(nodes)
    return "\n\n".join(_blocks(_article(nodes)))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Put ``text`` (the main text, empty if there is none) and ``n_chars`` in place of ``html``.

    Null and empty pages give an empty text. Every row stays, repeated ones too;
    other columns named ``text`` or ``n_chars`` are replaced.
    """
    @F.pandas_udf("string")
    def extracted(values: pd.Series) -> pd.Series:
        return values.map(main_text, na_action=None)

    rest = [F.col(f"`{c}`") for c in pages.columns if c not in (html, "text", "n_chars")]
    return pages.select(*rest, extracted(F.col(f"`{html}`").cast("string")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
