"""Main text of web pages by composite text density.

Each node of a page's element tree has a density: characters outside links per
tag. The densities of a node's children are summed, and the subtree with the
largest sum is the heart of the article. The lowest density on the path from the
body to it is the threshold: what stands beside the heart and reaches it belongs
to the article too, and boxes inside the article that stay below it and consist
mostly of links don't. In an article or main element such boxes are its own lists
of sources and stay.

Elements that never hold article text (menus, scripts and the like) are left
out before densities are taken. So are forms, and boxes that their class, id or
role calls adverts, notices, sidebars or reader comments, unless they turn out
to be wrapped around the article. An id may also be the slug of a section's
heading ("discussion", "search-algorithms"); such a box stays if it reads like a
section. Headings and words within a line are never judged by their names.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacepark.llm.common import Batches, add_columns, map_batches
from pacepark.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes noscript template".split())
LEFT_OUT = RAW | frozenset(
    "head nav footer aside button select option datalist menu dialog svg canvas object audio video map".split()
)
BLOCK = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6"
    " header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ARTICLE = frozenset(["article", "main"])
BOXES = frozenset("div section ul ol dl table blockquote figure details".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OWN_LISTS = frozenset("ul ol dl section".split())
PROSE = HEADINGS | {"p"}
# Only these can be left out for their names.
NAMED = BOXES | frozenset("article main header form fieldset center li tr td p".split())

# An element of the left kind ends when one of the right kind begins beside it.
ENDED_BY = {
    "p": BLOCK - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body", "html"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot", "thead"},
    "td": {"td", "th", "tr", "tbody", "tfoot", "thead"},
    "th": {"td", "th", "tr", "tbody", "tfoot", "thead"},
    "tbody": {"tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
}
# An open element outside these is not ended by a tag inside them.
SCOPES = frozenset("html body table td th ul ol dl article section div blockquote main".split())

# Class, id or role names of boxes beside the article, alone or as the first or last part of a name.
_ASIDE = (
    r"(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?\w*|consent|gdpr|notices?|alerts?|popup|modal|overlay"
    r"|nav\w*|menu\w*|breadcrumbs?|side-?bar|widgets?|footer|masthead|toolbar|pagination|pager"
    r"|comments?|comment-?list|disqus\w*|repl(?:y|ies)|respond|discussion|related|recommend\w*|share|sharing|social|subscribe"
    r"|newsletter|login|signup|search|contentinfo|complementary|dialog)"
)
ASIDE_NAME = re.compile(rf"{_ASIDE}(?:[_-].*)?|(?!(?:with|has|no|is|without)[_-]).*[_-]{_ASIDE}", re.IGNORECASE | re.DOTALL)

# Ids that say where a box stands on the page, and nothing else: no slug of a heading.
_PLACE = (
    r"(?:ads?|advert|adsense|banner|sponsors?|promo|cookies?|consent|gdpr|notices?|alerts?|popup|modal|overlay|nav|navigation|navbar|menu"
    r"|breadcrumbs?|side-?bar|widgets?|footer|masthead|toolbar|pagination|pager|comments?|disqus|subscribe|newsletter|login|signup|dialog)"
)
_LAYOUT = (
    r"(?:site|page|global|main|top|bottom|left|right|header|primary|secondary|mobile|user|reader|google|post|article|thread"
    r"|list|box|bar|area|block|wrap|wrapper|container|inner|outer|section|content|form|slot|unit|law|info|\d+)"
)
PLACE_ID = re.compile(rf"(?:{_LAYOUT}[_-]?)*{_PLACE}(?:[_-]?(?:{_PLACE}|{_LAYOUT}))*", re.IGNORECASE)
PAGE_HEADER = re.compile(r"(?!(?:article|post|entry|story|content|section)[_-]?header).*(?:header|banner).*", re.IGNORECASE | re.DOTALL)
COMMENT = re.compile(r"(?:user-?|reader-?)?(?:comment|reply)(?:-(?:body|content|item|entry|\d+))?", re.IGNORECASE)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)(?:>|$)",
    re.DOTALL,
)
_COMMENTS = re.compile(r"comment|disqus|repl(?:y|ies)|respond|discussion", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s"'/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s"']+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


@dataclass(slots=True, eq=False)
class Node:
    """An element with its children and texts in page order."""

    tag: str
    parent: Node | None = None
    parts: list[Node | str] = field(default_factory=list)
    beside: bool = False
    doubtful: bool = False
    comments: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 1

    @property
    def density(self) -> float:
        """Characters outside links per tag."""
        return (self.chars - self.link_chars) / self.tags

    def children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


def within(node: Node | None, tags: frozenset[str] | set[str]) -> Node | None:
    """The nearest of the node and its ancestors that is one of ``tags``."""
    while node is not None and node.tag not in tags:
        node = node.parent
    return node


def attributes_of(written: str) -> dict[str, str]:
    """Attributes of a tag by name in lower case; of repeated ones, the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(written):
        found.setdefault(name.lower(), "".join(values))
    return found


def hidden(attributes: dict[str, str]) -> bool:
    """Whether an element is not shown to readers."""
    return (
        attributes.get("hidden", "until-found").lower() != "until-found"
        or attributes.get("aria-hidden", "").lower() == "true"
        or _NOT_SHOWN.search(attributes.get("style", "")) is not None
    )


def element(tag: str, at: Node, attributes: dict[str, str]) -> Node:
    """A new element in ``at``, marked if it looks as if it held something other than article text."""
    node = Node(tag, at)
    if tag == "form":
        node.beside = True
    if tag not in NAMED:
        return node
    roles = f"{attributes.get('class', '')} {attributes.get('role', '')}".split()
    ids = attributes.get("id", "").split()
    node.comments = any(map(_COMMENTS.search, roles + ids))
    if tag in ARTICLE:
        # Themes list an article's features among its classes; only a comment's own names count.
        node.beside = any(map(COMMENT.fullmatch, roles + ids))
        return node
    node.beside |= any(map(ASIDE_NAME.fullmatch, roles)) or (tag != "p" and any(map(PLACE_ID.fullmatch, ids)))
    # An article may have a header of its own, with its title.
    if tag == "header" or any(map(PAGE_HEADER.fullmatch, roles + ids)):
        node.beside |= not within(at, ARTICLE)
    node.doubtful = not node.beside and tag != "p" and any(map(ASIDE_NAME.fullmatch, ids))
    return node


def without_boxes_beside(nodes: list[Node]) -> list[Node]:
    """``nodes`` without the boxes that look as if they stood beside the article, and do.

    A box stays, as a plain container, if it holds the page's longest article or main
    element. Where no such element stands outside it, it also stays if it holds most
    of the page's text outside links. Reader comments may be longer than the
    article, so theirs must hold the title or all text, too. A box with a doubtful
    id stays if it has headings or paragraphs, no reader comments, and most of its text
    outside links.
    """
    if not any(node.beside or node.doubtful for node in nodes):
        return nodes
    plain, full = {}, {}
    prose, talk = set(), set()
    for node in reversed(nodes):
        children = node.children()
        own = sum(len(_SPACE.sub(" ", part).strip()) for part in node.parts if isinstance(part, str))
        plain[node] = 0 if node.tag == "a" else own + sum(plain[child] for child in children)
        full[node] = own + sum(full[child] for child in children)
        if node.tag in PROSE or not prose.isdisjoint(children):
            prose.add(node)
        if (node.beside and node.comments) or not talk.isdisjoint(children):
            talk.add(node)
        if node.doubtful:
            node.beside = node not in prose or node in talk or plain[node] < full[node] / 2
    everything = plain[nodes[0]]
    marked = max((node for node in nodes if node.tag in ARTICLE and not node.beside and plain[node]), key=plain.get, default=None)
    around, titled = set(), set()
    for found, inner in ((around, [marked]), (titled, [node for node in nodes if node.tag == "h1"])):
        for node in inner:
            while node and node not in found:
                found.add(node)
                node = node.parent
    kept = {nodes[0]}
    for node in nodes[1:]:
        most = plain[node] > everything / 2 and (not node.comments or node in titled or plain[node] == everything)
        most = most and (not marked or within(node, ARTICLE) is not None)
        if node.parent in kept and (not node.beside or node in around or most):
            kept.add(node)
    for node in kept:
        node.parts = [part for part in node.parts if isinstance(part, str) or part in kept]
    return [node for node in nodes if node in kept]


def parse(page: str) -> list[Node]:
    """Nodes of a page's element tree, parents first, without what is left out.

    An element that was never closed ends with its parent, or where an element
    begins that can't stand inside it.
    """
    at = Node("body")
    nodes, opened, position = [at], Counter(), 0
    skipped: list[str] = []
    while position < len(page):
        found = _TOKEN.search(page, position)
        if not skipped:
            at.parts.append(html.unescape(page[position : found.start() if found else None]))
        if not found:
            break
        position = found.end()
        closing, tag, attributes = found.group(1, 2, 3)
        tag = (tag or "").lower()
        if not tag or tag == "html":
            continue
        if tag == "body":
            skipped = [] if skipped[:1] == ["head"] else skipped
        elif not closing and tag in RAW:
            # Nothing inside is markup until the element's own end.
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, position)
            position = end.end() if end else len(page)
        elif closing and skipped:
            if tag in skipped:
                while skipped.pop() != tag:
                    pass
        elif closing:
            if opened[tag]:
                while at.tag != tag:
                    opened[at.tag] -= 1
                    at = at.parent
                opened[tag] -= 1
                at = at.parent
        elif skipped and not (len(skipped) == 1 and tag in ENDED_BY.get(skipped[0], ())):
            if tag not in VOID and not attributes.endswith("/"):
                skipped.append(tag)
        elif tag in VOID:
            at.parts.append(" " if tag == "br" else Node(tag, at) if tag == "hr" else "")
        else:
            skipped = []
            above = at
            while above.parent and above.tag not in SCOPES and tag not in ENDED_BY.get(above.tag, ()):
                above = above.parent
            if above.parent and tag in ENDED_BY.get(above.tag, ()):
                while at is not above.parent:
                    opened[at.tag] -= 1
                    at = at.parent
            named = attributes_of(attributes) if attributes else {}
            if tag in LEFT_OUT or hidden(named):
                skipped = [tag]
            else:
                node = element(tag, at, named)
                at.parts.append(node)
                nodes.append(node)
                opened[tag] += 1
                at = node
    return without_boxes_beside(nodes)


def article(nodes: list[Node]) -> tuple[Node, set[Node]]:
    """The subtree with the article, and the boxes in it that are menus of links."""
    for node in reversed(nodes):
        texts = sum(len(_SPACE.sub(" ", part).strip()) for part in node.parts if isinstance(part, str))
        node.chars += texts
        if node.tag == "a":
            node.link_chars = node.chars
        if node.parent:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.tags += node.tags
    heart = max(nodes, key=lambda node: sum(child.density for child in node.children()))
    path = [heart]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    chosen = within(heart, ARTICLE)
    if chosen:
        # The title may stand above the article element, in the main element around it.
        main = within(chosen.parent, {"main"})
        if not main or sum(node.tag == "article" and within(node.parent, ARTICLE) is main for node in nodes) != 1:
            return chosen, set()
        own, chosen = {chosen}, main
    else:
        # The widest part of the path that has a title or more dense text beside the heart.
        chosen, titled = heart, set()
        for node in nodes:
            at = node if node.tag == "h1" else None
            while at and at not in titled:
                titled.add(at)
                at = at.parent
        for inner, outer in zip(path, path[1:], strict=False):
            beside = [child for child in outer.children() if child is not inner]
            title = inner not in titled and not titled.isdisjoint(beside)
            if title or any(child.chars and (child.tag in HEADINGS or child.density >= threshold) for child in beside):
                chosen = outer
        # Lists of links that follow a paragraph beside them are the article's own, such as its sources.
        own = set()
        for node in path:
            begun = False
            for child in node.children():
                if begun and child.tag in OWN_LISTS:
                    own.add(child)
                begun = begun or (child.tag == "p" and child.chars > 2 * child.link_chars)
    menus = {node for node in nodes if node.tag in BOXES and node.link_chars > node.chars / 2 and node.density < threshold and node is not chosen}
    return chosen, {node for node in menus if not inside(node, own)}


def inside(node: Node | None, boxes: set[Node]) -> bool:
    """Whether a node is one of ``boxes`` or in one."""
    while node is not None and node not in boxes:
        node = node.parent
    return node is not None


def blocks(top: Node, menus: set[Node]) -> list[str]:
    """Texts of the blocks of a subtree without ``menus`` in page order, white space folded."""
    found, now = [], []
    stack: list[Node | str | None] = [top]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            now.append(part)
            continue
        if part is None or part.tag in BLOCK or part.tag == "hr":
            found.append(_SPACE.sub(" ", "".join(now)).strip())
            now = []
        if part is not None and part not in menus:
            if part.tag in BLOCK:
                stack.append(None)
            stack.extend(reversed(part.parts))
    found.append(_SPACE.sub(" ", "".join(now)).strip())
    return [text for text in found if text]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks, parted by an empty line; empty if there is none."""
    if not page:
        return ""
    return "\n\n".join(blocks(*article(parse(page))))


def extract_text(pages: DataFrame, column: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page.

    Null and empty pages have an empty text; pages without markup are all text;
    an existing column named ``into`` is replaced.
    """

    def extract(batches: Batches) -> Batches:
        for batch in batches:
            yield add_columns(batch, {into: pa.array([main_text(p) for p in batch.column(column).to_pylist()], pa.string())})

    return map_batches(pages, extract, T.StructField(into, T.StringType()))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in code points for every row of ``pages``."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
