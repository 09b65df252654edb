"""Main text of web pages by scoring the page's tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from quartet.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NEVER_TEXT = frozenset("head script style noscript template svg iframe object canvas "
                       "button select textarea annotation annotation-xml".split())
FORMULA = frozenset("math menclose mfrac mi mmultiscripts mn mo mover mpadded mroot mrow ms mspace "
                    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover "
                    "semantics".split())
#: Elements that do not end the text block around them.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q rp rt ruby s samp small span strike strong sub sup time tt u var "
                   "wbr".split()) | FORMULA | NEVER_TEXT - {"head"}
#: Elements that are page furniture unless the article is inside them.
FURNITURE_TAGS = frozenset("nav footer aside dialog menu".split())
#: Words in class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promoted related replies share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Furniture whose own text can be longer than the article.
LONG_FURNITURE = frozenset(
    "comment comments consent cookie cookies disqus footer modal newsletter notice notices popup "
    "related replies subscribe".split())
#: Words that mark furniture inside an article too, also as a part of a longer name.
SURE_FURNITURE = frozenset(
    "ad ads advert advertisement adverts comment comments consent cookie cookies disqus modal "
    "newsletter popup replies sponsor sponsored subscribe".split())
#: Names that parts of an article have as well.
ARTICLE_PARTS = frozenset("promo promoted related share sharing social".split())
#: Page headers are furniture, headers inside the article hold its title.
HEADER = frozenset({"header", "masthead"})
ARTICLE = frozenset({"article", "main"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
SENTENCE_END = tuple(".!?…。！？")


class Node:
    """An element; what depends on the elements around it is taken over from its parent."""

    __slots__ = ("tag", "parent", "depth", "names", "in_link", "in_article", "hidden", "furniture",
                 "unsure", "block", "closable", "inner_furniture", "titled", "weight", "prose",
                 "points", "chars", "link_chars", "kept")

    def __init__(self, tag: str, parent: Node | None, name: str):
        self.tag, self.parent = tag, parent
        self.names = names = set(re.split(r"[^a-z]+", name))
        self.depth = parent.depth + 1 if parent else 0
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.in_article = tag in ARTICLE or (parent is not None and parent.in_article)
        self.hidden = tag in NEVER_TEXT or (parent is not None and parent.hidden)
        whole = tag in ("html", "body") or self.is_article()
        named = not whole and bool(names & FURNITURE)
        self.furniture = tag in FURNITURE_TAGS or tag == "form" or named or (
            not whole and not self.in_article and (tag == "header" or bool(names & HEADER)))
        #: Inside an article, such a name alone does not make an element furniture.
        self.unsure = (named and self.in_article and tag not in FURNITURE_TAGS and tag != "form"
                       and not names & SURE_FURNITURE
                       and not set(name.split()) & (FURNITURE - ARTICLE_PARTS))
        #: The nearest element that makes a text block, and the one that a new block may end.
        self.block = parent.block if tag in INLINE and parent else self
        passed = tag in HEADINGS or (tag in INLINE and tag not in NEVER_TEXT)
        self.closable = parent.closable if passed and parent else self
        self.inner_furniture = self if self.furniture else parent and parent.inner_furniture
        self.titled = tag == "h1"
        self.weight = self.points = 0.0
        self.prose = self.chars = self.link_chars = 0
        self.kept = False

    def is_article(self) -> bool:
        return self.tag in ARTICLE and not self.names & {"comment", "comments"}

    def up(self) -> Iterator[Node]:
        node = self
        while node is not None:
            yield node
            node = node.parent

    def link_share(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        return self.points * (1 - self.link_share())


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3.0)


def _joined(pieces: list[tuple[Node, str]]) -> str:
    return " ".join("".join(data for _, data in pieces).split())


class PageTree(HTMLParser):
    """Collects a page's text blocks with their place in the tree.

    Sums over everything inside an element are made in one pass from the leaves, so the
    time grows with the page's length, however deep its elements are nested.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.node = Node("", None, "")
        #: All elements; parents come before what they hold.
        self.nodes = [self.node]
        self.open: dict[str, list[Node]] = {}
        #: Each block's element and its pieces of text with their own elements.
        self.pieces: list[tuple[Node, list[tuple[Node, str]]]] = []
        self.text: list[tuple[Node, str]] = []

    def end_block(self) -> None:
        if self.text:
            self.pieces.append((self.node.block, self.text))
            self.text = []

    def blocks(self) -> list[tuple[Node, str]]:
        """The text blocks outside page furniture, counted in all elements around them."""
        if any(node.furniture for node in self.nodes):
            self._hide_furniture()
        blocks = []
        for block, pieces in self.pieces:
            seen = [piece for piece in pieces if piece[1] == " " or not piece[0].hidden]
            text = _joined(seen)
            if text:
                blocks.append((block, text))
                block.chars += len(text)
                block.link_chars += min(
                    sum(len(data.strip()) for node, data in seen if node.in_link), len(text))
        for node in self._inner_first():
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
        return blocks

    def _inner_first(self) -> Iterator[Node]:
        """All elements but the root, each after those that it holds."""
        return (self.nodes[i] for i in range(len(self.nodes) - 1, 0, -1))

    def _hide_furniture(self) -> None:
        """Hide furniture, but no element that wraps the page's article.

        Names such as ``has-sidebar`` mark wrappers like the furniture itself, so the
        points of the text inside and outside decide.  Inside an article, an element
        with an unsure name stays if most of its text is sentences outside links.
        """
        plain, own = 0.0, {}
        for block, pieces in self.pieces:
            whole = _joined(pieces)
            block.chars += len(whole)
            text = _joined([piece for piece in pieces if not piece[0].in_link])
            if not text or block.tag in HEADINGS:
                continue
            if whole.endswith(SENTENCE_END):
                block.prose += len(text)
            points, first = _points(text), pieces[0][0]
            first.weight += points
            if first.inner_furniture is None:
                plain += points
            else:
                own[first.inner_furniture] = own.get(first.inner_furniture, 0.0) + points
        for node in self._inner_first():
            node.parent.weight += node.weight
            node.parent.prose += node.prose
            node.parent.chars += node.chars
            node.parent.titled |= node.titled
        total = self.nodes[0].weight
        article = max((n for n in self.nodes if n.is_article() and not n.hidden),
                      key=lambda n: (n.tag == "main", n.weight), default=None)
        around = set() if article is None else set(article.up())
        for node in self.nodes:
            if node.furniture and not node.hidden:
                if node in around and article.weight > plain:
                    wraps = True
                elif node.unsure:
                    wraps = 2 * node.prose > node.chars
                elif node.tag in FURNITURE_TAGS or node.tag == "header" or 2 * node.weight <= total:
                    wraps = False
                else:
                    wraps = node.titled or (
                        not node.names & LONG_FURNITURE and 10 * plain < node.weight)
                if wraps:
                    plain += own.get(node, 0.0)
                else:
                    node.hidden = True
            node.hidden = node.hidden or (node.parent is not None and node.parent.hidden)
            node.chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append((self.node, " "))
        if tag not in INLINE:
            if not self.node.hidden:
                self.end_block()
            if tag not in VOID:
                self._close_left_open(tag)
        if tag not in VOID:
            name = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
            self.node = Node(tag, self.node, name.lower())
            self.nodes.append(self.node)
            self.open.setdefault(tag, []).append(self.node)

    def _close_left_open(self, tag: str) -> None:
        """A new block ends an open paragraph, and an item ends the item before."""
        last = self.node.closable
        if last.tag == "p" or (last.tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
            self._close(last)

    def _close(self, last: Node) -> None:
        """Leave an open element and all that are open inside it."""
        while self.node is not last.parent:
            self.open[self.node.tag].pop()
            self.node = self.node.parent

    def handle_endtag(self, tag: str) -> None:
        if self.open.get(tag):
            last = self.open[tag][-1]
            if tag not in INLINE and not last.hidden:
                self.end_block()
            self._close(last)

    def handle_data(self, data: str) -> None:
        if not self.node.hidden:
            self.text.append((self.node, data))


def main_text(html: str) -> str:
    """The page's article, blocks joined by blank lines; empty if there is none.

    Every block gives points for its length and commas to the element around it, half
    as many to the next one up, and so on.  An element's points shrink with its share
    of link text.  The best element, the outermost of equals, is kept, grown to the
    article around it, together with siblings that score a fifth as much and the headings
    beside it.  Lists of links are left out, unless they are part of an article.
    """
    page = PageTree()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = page.blocks()
    if not blocks:
        return ""
    for block, text in blocks:
        if block.tag not in HEADINGS:
            inner = block.tag in ("p", "pre", "li", "blockquote") and block.parent
            (inner or block).points += _points(text)
    for node in page._inner_first():
        node.parent.points += node.points / 2
    if page.nodes[0].points:
        best = max((n for n in page.nodes if n.points),
                   key=lambda n: (n.score(), n.in_article, -n.depth))
        if best.link_share() > 0.9 and not best.in_article:
            return ""
    else:
        best = blocks[0][0].parent or blocks[0][0]
    best = next((n for n in best.up() if n.tag in ARTICLE), best)
    enough = 0.2 * best.score()
    for node in page.nodes:
        if node is best:
            node.kept = True
        elif node.tag in ("ul", "ol") and node.link_share() > 0.8 and not node.in_article:
            node.kept = False
        elif node.parent is best.parent:
            node.kept = node.tag in HEADINGS or node.score() >= enough > 0
        else:
            node.kept = node.parent is not None and node.parent.kept
    return "\n\n".join(text for block, text in blocks if block.kept or (
        block is best.parent and _points(text) * (1 - block.link_share()) >= enough > 0))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page from its whole ``html``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out; an element around the article is not, whatever its
    name.  Null and empty pages have the empty text; very long pages are read whole, in
    time that grows with their length.  Returns
    ``page_id``, ``url``, ``text`` and ``n_chars``, one row per input row; repeated
    rows are kept, and an empty table gives no rows.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) if html else "" for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) AS page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
