"""The main text of web pages by scoring their element trees.

A page is read once, tag by tag, into a tree of block elements; inline tags only tell which text is
linked. Subtrees that are never part of an article (menus, headers, footers, sidebars, notices,
adverts, reader comments) are recognised by their element, role or a whole class name and left out.
Forms and such names also stand on wrappers around a whole page, so those that hold the article stay. A
class name with only one such word among others says little: its element goes if it is mostly links. Each remaining paragraph passes points for its length and commas to its parent, half to the
grandparent, a third to the next and so on. An element's points are discounted by the share of its text that is linked,
and the best one is the article's container. Its siblings are kept however short they are, unless they
are mostly links; so are those of the elements around it within <main>. An enclosing <article> is taken as a whole.

Defined cases: NULL and pages without text give an empty text; unclosed, misplaced and unknown tags
are tolerated; a row loaded twice gives two equal rows.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsift.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>"
    r"|<(?P<raw>script|style|title|textarea|template|iframe|noscript|svg|xmp)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>|[^>]*>?)"
    r"|<[!?/][^>]*>?", re.S | re.I)

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption details summary address hgroup center fieldset legend "
    "nav header footer aside form menu dialog button select option search hr".split())
EMPTY = {"hr"}

# Elements that a new one of the same group ends, if its end tag is missing.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "pre", "blockquote", "figcaption"}

# Never part of an article, by element, role, or a name in the class or id.
OTHER_ELEMENTS = {"nav", "footer", "aside", "menu", "dialog", "button", "select", "search"}
OTHER_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "alert", "alertdialog", "menu"}
OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc "
    "header masthead footer sidebar aside widget related recommended "
    "cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe signup "
    "share sharing social comment comments respond replies disqus login search form".split())
COMMENT_NAMES = {"comment", "comments", "reply", "replies"}

# Words that leave the meaning of such a name as it is: 'main-menu', 'comment-list'.
PLACES = frozenset(
    "site main top bottom left right primary secondary global list item items area box bar block section body "
    "inner outer wrap wrapper container link links button buttons icons".split())
OF_ARTICLE = frozenset("post posts entry article articles page blog".split())

TOPS = {"root", "html", "body", "main"}

# A form with less than this share of the page's paragraphs is not a wrapper around the article.
LITTLE = 0.2
# Shorter text outside paragraphs is a label.
LABEL = 40

ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
NAME = re.compile(r"[a-z]+")


class Node:
    """A block element. ``start`` and ``stop`` delimit its blocks in page order."""

    def __init__(self, tag: str, parent: Node | None, start: int, sign: str = ""):
        self.tag, self.parent, self.start, self.stop, self.sign = tag, parent, start, start, sign
        self.other = sign == "other" or bool(parent and parent.other)
        self.points, self.chars, self.linked = 0.0, 0, 0
        self.children: list[Node] = []
        self.titled = False  # holds or is a main heading, an <article> or <main>
        if parent:
            parent.children.append(self)
        node = self if tag in ("h1", "article", "main") else None
        while node and not node.titled:
            node.titled, node = True, node.parent

    def inside(self, tags: set[str]) -> bool:
        node = self
        while node and node.tag not in tags:
            node = node.parent
        return bool(node)

    def score(self) -> float:
        return self.points * (1 - self.linked / max(self.chars, 1))


class Block(NamedTuple):
    """A run of text, the element that holds it, and how many of its characters are linked."""

    node: Node
    text: str
    linked: int


def sign_of(tag: str, attrs: str, parent: Node) -> str:
    """What tells that the element holds something else than the article: 'other' is certain, 'named' and
    'form' hold unless it wraps the article, 'header' unless it has the page's title, 'word' only if it is mostly
    links; else empty."""
    if tag in OTHER_ELEMENTS:
        return "other"
    sign = "form" if tag == "form" else "header" if tag == "header" and not parent.inside({"article"}) else ""
    if len(attrs) < 4 or tag in ("html", "body", "main"):
        return sign
    found = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attrs)}
    if ("hidden" in found or found.get("aria-hidden") == "true" or found.get("role") in OTHER_ROLES
            or "display:none" in found.get("style", "").replace(" ", "")):
        return "other"
    known = COMMENT_NAMES if tag == "article" or tag in PARAGRAPHS - {"li", "td"} else OTHER_NAMES
    signs = {sign}
    for name in f"{found.get('class', '')} {found.get('id', '')}".split():
        words = set(NAME.findall(name))
        if not words & known or "header" in words and (words & OF_ARTICLE or parent.inside({"article"})):
            continue
        whole = words <= known | PLACES | OF_ARTICLE
        signs.add("word" if not whole else "other" if words & COMMENT_NAMES else "named")
    if sign == "header" and len(signs) > 1:
        return "other"
    return next(s for s in ("other", "form", "header", "named", "word", "") if s in signs)


def judge(root: Node, blocks: list[Block]) -> None:
    """Decides on the elements with a sign that is not certain."""
    def prose(least: int) -> list[int]:
        """Unlinked characters up to each block, without labels."""
        sums = [0]
        for node, text, linked in blocks:
            told = not node.other and (node.tag in PARAGRAPHS or len(text) >= least)
            sums.append(sums[-1] + (len(text) - linked if told else 0))
        return sums

    sums = prose(LABEL)
    if not sums[-1]:
        sums = prose(0)
    chars, links = [0], [0]
    for _, text, linked in blocks:
        chars.append(chars[-1] + len(text))
        links.append(links[-1] + linked)

    titles = [i for i, block in enumerate(blocks) if block.node.tag == "h1" and not block.linked]

    def has_title(node: Node) -> bool:
        """Whether all main headings are in the element, with little else that is linked."""
        inside = titles and node.start <= titles[0] and titles[-1] < node.stop
        return bool(inside) and 2 * (links[node.stop] - links[node.start]) <= chars[node.stop] - chars[node.start]

    open_ = [root]
    while open_:
        node = open_.pop()
        held = sums[node.stop] - sums[node.start]
        if node.parent and node.parent.other:
            node.other = True
        elif node.sign == "form":
            node.other = held < LITTLE * sums[-1] or not held
        elif node.sign == "header":
            node.other = node.parent.tag in TOPS - {"main"} or not has_title(node)
        elif node.sign == "named":
            node.other = 2 * held <= sums[-1] or not node.titled
        elif node.sign == "word":
            node.other = 2 * (links[node.stop] - links[node.start]) > chars[node.stop] - chars[node.start]
        open_ += node.children


def read_blocks(page: str) -> tuple[Node, list[Block]]:
    """The tree, and the blocks of text in page order."""
    root = node = Node("root", None, 0)
    blocks: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    in_link, at = False, 0

    def finish() -> None:
        """What was read since the last boundary becomes a block."""
        text = " ".join(html.unescape("".join(t for t, _ in pieces)).split())
        if text:
            linked = min(len(text), sum(len(t) for t, link in pieces if link))
            blocks.append(Block(node, text, linked))
            node.chars += len(text)
            node.linked += linked
        pieces.clear()

    def leave(tags: set[str], until: set[str] = frozenset()) -> None:
        """Ends the nearest open element of ``tags``, if none of ``until`` is in between."""
        nonlocal node
        found = node
        while found.parent and found.tag not in tags and found.tag not in until:
            found = found.parent
        if found.parent and found.tag in tags:
            while node is not found.parent:
                node.stop = len(blocks)
                node = node.parent

    next_ = page.find("<")
    while next_ >= 0:
        m = MARKUP.match(page, next_)
        if not m:  # a sign of its own, not markup
            next_ = page.find("<", next_ + 1)
            continue
        if next_ > at:
            pieces.append((page[at:next_], in_link))
        at = m.end()
        next_ = page.find("<", at)
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            pieces.append((" ", False))
        elif tag in BLOCKS:
            finish()
            in_link = False
            if m["end"]:
                leave({tag}, set() if tag not in PARAGRAPHS else BLOCKS - PARAGRAPHS)
            elif tag not in EMPTY:
                if node.tag == "p" or tag in CLOSES:
                    leave(CLOSES.get(tag, {"p"}) if node.tag != "p" else {"p"}, BLOCKS - PARAGRAPHS - {"tr"})
                    if node.tag in CLOSES.get(tag, ()):
                        leave(CLOSES[tag], BLOCKS - PARAGRAPHS - {"tr"})
                node = Node(tag, node, len(blocks), "other" if node.other else sign_of(tag, m["attrs"], node))
    pieces.append((page[at:], in_link))
    finish()
    while node:
        node.stop = len(blocks)
        node = node.parent
    judge(root, blocks)
    return root, blocks


def container(root: Node, blocks: list[Block]) -> list[Node]:
    """The elements that together hold the article, in page order."""
    seen = {}
    for node, text, linked in blocks:
        if node.other:
            continue
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        target, level = (node.parent if node.tag in PARAGRAPHS else node) or node, 1
        while target:
            target.points += points / level
            seen[id(target)] = target
            if target is not node:
                target.chars += len(text)
                target.linked += linked
            target, level = target.parent, level + 1
    if not seen:
        return []
    best = max(seen.values(), key=Node.score)
    whole = best
    while whole and whole.tag != "article":
        whole = whole.parent
    if whole:
        return [whole]
    # Wrappers around nothing else are passed, so that parts of the text in wrappers of their own are siblings.
    while best.parent and best.parent.parent and best.parent.tag not in TOPS and not any(
            n.chars and not n.other for n in best.parent.children if n is not best):
        best = best.parent
    if best.parent is None:
        return [best]

    def parts(node: Node) -> list[Node]:
        """The node and those beside it that aren't mostly links, however short."""
        return [n for n in node.parent.children if n is node or not n.other and n.linked < 0.3 * max(n.chars, 1)]

    found = parts(best)
    # All of <main> is the page's own content, so the text goes on beside the containers in it.
    while best.parent.inside({"main"}) and best.parent.tag != "main":
        best = best.parent
        found = [part for n in parts(best) for part in (found if n is best else [n])]
    return found


def main_text(page: str | None) -> str:
    """The article's blocks, joined by empty lines."""
    root, blocks = read_blocks(page or "")
    return "\n\n".join(text for part in container(root, blocks)
                       for node, text, _ in blocks[part.start:part.stop] if not node.other)


@F.arrow_udf(T.StringType())
def main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_texts("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
