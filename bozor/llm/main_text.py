"""Main text of web pages by composite text density.

Every node of a page's element tree gets a density: characters per tag, lowered
where links hold much of the text. A node's score is the sum of its children's
densities. The subtree with the highest score is the core of the article. The
lowest density on the path from it up to ``body`` is the page's threshold: parts
beside that path belong to the article too if they are at least as dense, so an
article in several sections stays whole.

Elements that never belong to an article (scripts, menus, page headers and
footers) and elements whose class, id or role names such a part are left out
before densities are computed. A form or a named element that holds most of the
page's text is no such part but a wrapper (``has-sidebar``) and stays. So does
the header of the article itself. What has comments for a title, or is marked
as a comment, is left out whatever its name.

Beside the path, two kinds of parts belong to the article even if they are
thin: all that stands in its ``article`` element, and sections with a heading
next to the one that holds the core. Lists of links never do.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from bozor.sources.tables import table_path

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = set(
    "script style noscript template head title nav footer aside button select textarea "
    "iframe object svg canvas dialog menu".split()
)
BLOCKS = set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 "
    "header hr html li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Tags whose opening closes an element of the named kinds that is still open.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
HOLDERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
# Elements that may stand in a page's head; any other one, or text, ends it.
HEAD_PARTS = set("base link meta noscript script style template title".split())
# Names of reader comments in class, id or role.
COMMENT_NAMES = r"comments?|disqus|replies|guestbook|(?:user|reader|visitor|customer)[_-]?(?:reviews?|feedback|opinions?)"
# Words in class, id or role that name a part outside the article. Those of the second group also occur in the names of
# ordinary sections (related-work, notice-period), so they count only at the end of a name or before a word for layout.
PARTS = re.compile(
    r"(?:^|[\s_-])(?:(?:ads?|adverts?|advertisements?|sponsored|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|"
    r"sidebar|complementary|footer|contentinfo|cookies?|consent|popup|modal|newsletter|subscribe|signup|login|widget|"
    r"pagination|copyright|disclaimer|" + COMMENT_NAMES + r")(?=$|[\s_-])|"
    r"(?:notice|alert|share|sharing|social|related|recommended|search)(?=$|\s|[_-]+(?:articles?|area|banner|bar|block|"
    r"box|buttons?|container|content|form|icons?|inner|items?|links?|list|media|message|news|pages?|posts?|products?|"
    r"section|stories|topics?|videos?|wrap|wrapper|[0-9]+)(?:$|[\s_-])))",
    re.IGNORECASE,
)
HEADER = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?=$|[\s_-])", re.IGNORECASE)
OWN_HEADER = re.compile(r"(?:^|\s)(?:article|entry|post|story)[_-]+header(?=$|[\s_-])", re.IGNORECASE)
# A named element with a greater share of the page's text is a wrapper. What is plainly called an ad or comments
# may well outweigh a short article.
WRAPPER, PLAIN_WRAPPER = 0.5, 0.9
COMMENTS = re.compile(rf"(?:^|[\s_/-])(?:{COMMENT_NAMES}|usercomments)(?=$|[\s_-])", re.IGNORECASE)
# Titles of comment sections, with or without their number.
COMMENTS_TITLE = re.compile(r"[\W\d]*(?:reader |user )?(?:comments?|kommentare?|commentaires?|comentarios?)[\W\d]*", re.IGNORECASE)


class Node:
    __slots__ = ("tag", "parent", "parts", "left_out", "in_article", "most", "chars", "tags", "link_chars", "link_tags", "density", "score")

    def __init__(self, tag: str, parent: Node | None, left_out: bool = False):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        self.parts: list[Node | str] = []
        self.most: float | None = None  # the share of the page's text up to which its name leaves it out
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.score = 0.0


class PageTree(HTMLParser):
    """Builds the element tree; unclosed paragraphs and list items end where a browser ends them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.order = [self.root]

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def _close(self, tags: set[str], within: set[str]) -> None:
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def _end_head(self) -> None:
        node = self.at
        while node.parent and node.tag != "head":
            node = node.parent
        self.at = node.parent or self.at

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (self.at.tag == "head" and tag not in HEAD_PARTS and tag != "html"):
            self._end_head()
        if tag in ("html", "body"):  # one root; a second body tag adds nothing
            return
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"} | LEFT_OUT)
        if tag in CLOSES:
            self._close(CLOSES[tag], HOLDERS.get(tag, set()))
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" for k, _ in attrs)
        own_header = self.at.in_article or OWN_HEADER.search(named)
        node = Node(tag, self.at, self.at.left_out or tag in LEFT_OUT or hidden or (tag == "header" and not own_header))
        marked = " ".join(v for k, v in attrs if v and k in ("itemprop", "itemtype"))
        if COMMENTS.search(named) or COMMENTS.search(marked):
            node.most = PLAIN_WRAPPER
        elif PARTS.search(named) or (not own_header and HEADER.search(named)):
            plain = any(PARTS.fullmatch(name) or HEADER.fullmatch(name) for name in named.split())
            node.most = PLAIN_WRAPPER if plain else WRAPPER
        elif tag == "form":
            node.most = WRAPPER
        self.at.parts.append(node)
        self.order.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("html", "body"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        node = self.at
        while node.parent and node.tag != tag:
            if node.tag in BLOCKS and tag not in BLOCKS and tag not in LEFT_OUT:
                return  # an inline end tag doesn't close a block around it
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data):
        if self.at.tag == "head" and data.strip():
            self._end_head()
        if not self.at.left_out:
            self.at.parts.append(data)


def _own_chars(node: Node) -> int:
    return sum(len("".join(x.split())) for x in node.parts if isinstance(x, str))


def _leave_out_named(order: list[Node]) -> None:
    """Leave out the elements whose names or titles say so, unless they hold most of the text (children follow their parents)."""
    for node in order:
        up = node.parent
        if node.tag in HEADINGS and up.parent and up.tag not in ("article", "main") and not node.left_out:
            first = next((x for x in up.parts if isinstance(x, Node) or x.strip()), None)
            if first is node and COMMENTS_TITLE.fullmatch(" ".join(_blocks(node))):
                up.most = PLAIN_WRAPPER
    if all(node.most is None for node in order):
        return
    held = {id(node): _own_chars(node) for node in order}
    for node in reversed(order):
        if node.parent and not node.left_out:
            held[id(node.parent)] += held[id(node)]
    whole = held[id(order[0])]
    for node in order[1:]:
        named = node.most is not None and held[id(node)] <= node.most * whole
        node.left_out = node.left_out or node.parent.left_out or named


def _density(node: Node, share: float) -> float:
    """Characters per tag, lowered by links; ``share`` is that of link text in the whole page."""
    c, t, lc, lt = node.chars, max(1, node.tags), node.link_chars, max(1, node.link_tags)
    density = c / t
    if lc:
        base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
        density *= max(0.0, math.log(c / lc * t / lt)) / max(1.0, math.log(base) if base > math.e else 1.0)
    return density


def _measure(order: list[Node]) -> float:
    """Counts from the leaves up, then densities and scores. Returns the share of link text in the page."""
    for node in reversed(order):
        if node.left_out:
            continue
        node.chars += _own_chars(node)
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = order[0]
    share = body.link_chars / max(1, body.chars)
    for node in order:
        if node.left_out or not node.chars:
            continue
        node.density = _density(node, share)
        if node.parent and node.tag in BLOCKS:  # bold or linked words are part of their block
            node.parent.score += node.density
    return share


def _sections(node: Node, path: set[int], share: float) -> list[Node]:
    """What a node holds, in page order: its blocks, and each run of text and inline elements between them as one more."""
    sections, run = [], []

    def end() -> None:
        if run:
            text = Node("", None)
            text.parts = run.copy()
            inline = [n for n in run if isinstance(n, Node)]
            text.chars = _own_chars(text) + sum(n.chars for n in inline)
            text.tags = sum(n.tags + 1 for n in inline)
            text.link_chars, text.link_tags = sum(n.link_chars for n in inline), sum(n.link_tags for n in inline)
            if text.chars:
                text.density = _density(text, share)
                sections.append(text)
            run.clear()

    for part in node.parts:
        if isinstance(part, str):
            run.append(part)
        elif part.tag in BLOCKS or id(part) in path:
            end()
            if not part.left_out and part.chars:
                sections.append(part)
        elif not part.left_out:
            run.append(part)
    end()
    return sections


def _titled(node: Node) -> bool:
    """Whether a node opens with a heading."""
    first = next((x for x in node.parts if isinstance(x, Node) or x.strip()), None)
    return isinstance(first, Node) and (first.tag in HEADINGS or first.tag == "header")


def _blocks(top: Node) -> list[str]:
    blocks: list[str] = []
    held: list[str] = []

    def end() -> None:
        text = " ".join("".join(held).split())
        if text:
            blocks.append(text)
        held.clear()

    stack: list[Node | str | None] = [top]
    while stack:  # None marks the end of a block
        part = stack.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            held.append(part)
        elif not part.left_out:
            if part.tag == "br":
                held.append(" ")
            if part.tag in BLOCKS:
                end()
                stack.append(None)
            stack.extend(reversed(part.parts))
    end()
    return blocks


def main_text(html: str | None) -> str:
    """The article of one page, blocks joined by an empty line; empty for null, empty or text-free pages."""
    if not html:
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    order = tree.order
    _leave_out_named(order)
    share = _measure(order)
    body = order[0]
    if not body.chars:
        return ""
    best = max((n for n in order if not n.left_out and n.chars), key=lambda n: n.score)
    if not best.score:
        best = body
    path = {id(body)}
    threshold, node = best.density, best
    while node.parent:
        path.add(id(node))
        node = node.parent
        threshold = min(threshold, node.density)
    chosen, level = [], [body]
    while level:
        node = level.pop()
        if node is best or id(node) not in path:
            chosen.append(node)
            continue
        inside = _sections(node, path, share)
        alike = {n.tag for n in inside if id(n) in path}
        thin = [2 * n.link_chars < n.chars and (node.in_article or (n.tag in alike and _titled(n))) for n in inside]
        dense = [id(n) in path or n.density >= threshold or t for n, t in zip(inside, thin, strict=True)]
        # A heading belongs to the text that it stands above.
        titled = [n.tag in HEADINGS | {"header"} and any(dense[i + 1 : i + 2]) for i, n in enumerate(inside)]
        level += [n for n, d, t in zip(inside, dense, titled, strict=True) if d or t][::-1]
    return "\n\n".join(x for n in chosen for x in _blocks(n))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Pages without html or without any text give an empty text. Repeated rows
    each give a row; other columns are not read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h) for h in batch["html"]]
            yield pd.DataFrame(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]}
            )

    ids = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(run, f"page_id {ids}, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(spark.read.parquet(table_path(root, "pages")))
