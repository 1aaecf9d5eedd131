"""Main text of web pages by composite text density.

Every element of a page gets its characters per tag, lowered the more of
them stand in links. Prose has a high density, menus and teasers a low one.
The element whose children have the largest sum of densities is the core of
the article; around it, what is at least as dense as the thinnest element
between the core and the body belongs to the article too, and so does any
prose beside the core, however short.

What a page marks as no article (menus, footers, forms, adverts, comments
and the like) is left out before anything is measured, so that a long footer
can't outweigh a short article. Names can mislead: what may as well be named
for its subject stays if it is prose, and so does what wraps the article.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

# A comment, a declaration, or a tag with its name and attributes; at the end of a cut page, what is left of one.
# A quote opens a value only right after "="; a value without quotes ends at white space or ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^\s>]*+))*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]+)))?""")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe xmp noembed noframes".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())

# Elements, roles and words of classes and ids that mark what isn't the article.
NOISE_TAGS = RAW | set("nav footer aside head template svg math canvas object audio video button select datalist dialog menu".split())
NOISE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
NOISE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo cookie cookies consent gdpr popup "
    "modal newsletter subscribe signup login sidebar aside nav navbar breadcrumb breadcrumbs pagination pager footer "
    "comment comments commentlist disqus respond replies recommended teaser teasers masthead".split()
)
# Words that name a subject as often as a part of the page.
AMBIGUOUS_WORDS = set("promotion banner notice overlay menu navigation share sharing social related widget toolbar".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = set("p blockquote pre".split())

# Marks of elements: none, a word that prose outweighs, a name that a wrapper of the article may have, and a certain one.
PLAIN, AMBIGUOUS, NAMED, CERTAIN = range(4)
# Characters that make a block of text prose rather than a label, and the share of links that it may have.
PROSE_CHARS, PROSE_LINKS = 40, 0.25

# Which open elements a new one closes, if they aren't shielded by one of the others.
BLOCKS = set("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
CLOSES = {name: {"p"} for name in BLOCKS} | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
    "option": {"option"}, "body": {"head"},
}
SHIELDS = set("ul ol dl table button object article section div main body html".split())


class Element:
    """An element with its text, children and measures."""

    __slots__ = ("name", "parent", "parts", "noise", "chars", "tags", "link_chars", "link_tags", "density", "total", "flow", "prose", "free", "title")

    def __init__(self, name: str, parent: Element | None, noise: int = PLAIN):
        self.name, self.parent, self.noise = name, parent, noise
        self.parts: list[Element | str] = []


def mark(name: str, attributes: str, in_article: bool) -> int:
    """How surely an element is marked as something other than the article."""
    if name in NOISE_TAGS or name == "header" and not in_article:
        return CERTAIN
    least = NAMED if name == "form" else PLAIN
    if not attributes.strip() or name in ("html", "body", "main"):
        return least
    own = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in own or own.get("aria-hidden", "").lower() == "true" or re.search(r"display\s*:\s*none", own.get("style", "")):
        return CERTAIN
    if own.get("role", "").lower() in NOISE_ROLES:
        return CERTAIN
    # Headings, and sections of an article, have ids made from heading texts.
    anchor = name in HEADINGS or name == "section" and in_article
    names = re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{own.get('class', '')} {'' if anchor else own.get('id', '')}").lower()
    words = re.split(r"[^a-z]+", names)
    classes = own.get("class", "").lower().split()
    if classes and name not in HEADINGS and AMBIGUOUS_WORDS.issuperset(classes):
        return NAMED  # a class that says nothing else
    return NAMED if not NOISE_WORDS.isdisjoint(words) else max(least, AMBIGUOUS) if not AMBIGUOUS_WORDS.isdisjoint(words) else least


def settle(top: Element) -> None:
    """Clear the marks of elements in ``top``, the marked article or else the page, that are prose or wrap the article."""
    order, stack = [], [top]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(x for x in reversed(node.parts) if isinstance(x, Element) and x.noise != CERTAIN)
    if not any(x.noise for x in order):
        return
    for node in reversed(order):
        inner = [x for x in node.parts if isinstance(x, Element) and x.noise != CERTAIN]
        own = sum(len("".join(x.split())) for x in node.parts if isinstance(x, str))
        node.chars = own + sum(x.chars for x in inner)
        node.link_chars = node.chars if node.name == "a" else sum(x.link_chars for x in inner)
        # Characters outside links that run on in one block; blocks of prose, and these with headings, that no marked element has.
        node.flow = 0 if node.name == "a" else own + sum(x.flow for x in inner if x.name in INLINE)
        node.prose = sum(x.prose for x in inner if not x.noise) + (node.name not in INLINE and node.flow >= PROSE_CHARS)
        node.free = sum(x.free for x in inner if not x.noise) + (node.name not in INLINE and node.flow >= PROSE_CHARS or node.name in HEADINGS)
        node.title = node.name == "h1" or any(x.title for x in inner)
        if node.noise == AMBIGUOUS and node.link_chars <= PROSE_LINKS * node.chars and (node.prose or node.name in HEADINGS):
            node.noise = PLAIN
    most, free = (top.chars - top.link_chars) / 2, top.free
    for node in order:
        if node.noise and node.chars - node.link_chars > most and (node.title or not free) and any(isinstance(x, Element) and x.name not in INLINE for x in node.parts):
            node.noise = PLAIN
            free += node.free


def parsed(html: str) -> Element:
    """The element tree of a page, cut or ill-formed ones included."""
    root = Element("html", None)
    node, at, article = root, 0, None
    while True:
        tag = MARKUP.search(html, at)
        # A "<" that begins no markup is text.
        text = html[at : tag.start() if tag else len(html)]
        if text:
            node.parts.append(unescape(text))
        if not tag:
            settle(article or root)
            return root
        at, name = tag.end(), (tag[2] or "").lower()
        if not name or name == "html":
            continue
        if tag[1]:
            up = node
            while up is not root and up.name != name:
                up = up.parent
            if up is not root:
                node = up.parent
            continue
        up, closes = node, CLOSES.get(name, ())
        while closes and up is not root:
            if up.name in closes:
                node = up.parent
            if up.name in SHIELDS:
                break
            up = up.parent
        new = Element(name, node, mark(name, tag[3], article is not None))
        node.parts.append(new)
        if name in ("article", "main") and article is None and not new.noise:
            article, up = new, node
            while up:  # a wrapper that is named for a part of it
                up.noise, up = PLAIN, up.parent
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
        if name not in VOID:
            node = new


def measure(root: Element) -> list[Element]:
    """Set the measures of all elements that aren't noise; returns them in page order."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(x for x in reversed(node.parts) if isinstance(x, Element) and not x.noise)
    for node in reversed(order):
        inner = [x for x in node.parts if isinstance(x, Element) and not x.noise]
        own = sum(len("".join(x.split())) for x in node.parts if isinstance(x, str))
        node.chars = own + sum(x.chars for x in inner)
        node.tags = sum(x.tags + 1 for x in inner)
        node.link_chars = node.chars if node.name == "a" else sum(x.link_chars for x in inner)
        node.link_tags = sum(x.link_tags + (x.name == "a") for x in inner)
    body = next((x for x in order if x.name == "body"), root)
    links = body.link_chars / max(1, body.chars)
    for node in reversed(order):
        chars, tags = node.chars, max(1, node.tags)
        plain = max(1, chars - node.link_chars)
        base = math.log(chars * node.link_chars / plain + links * chars + math.e)
        ratio = max(1, chars) / max(1, node.link_chars) * tags / max(1, node.link_tags)
        node.density = chars / tags * math.log(max(ratio, 1)) / math.log(max(base, 1 + 1e-9)) if chars else 0.0
        text = sum(len("".join(x.split())) for x in node.parts if isinstance(x, str))
        node.total = text + sum(x.density for x in node.parts if isinstance(x, Element) and not x.noise)
    return order


def is_prose(node: Element) -> bool:
    """Whether an element has paragraphs, short ones too, and few links."""
    if not node.chars or node.link_chars > PROSE_LINKS * node.chars:
        return False
    stack = [node]
    while stack:
        x = stack.pop()
        if x.name in PARAGRAPHS and x.chars > x.link_chars:
            return True
        stack.extend(y for y in x.parts if isinstance(y, Element) and not y.noise)
    return sum(len("".join(x.split())) for x in node.parts if isinstance(x, str)) >= PROSE_CHARS


def article_parts(root: Element) -> tuple[Element, set[int]]:
    """The element around the article, and the ids of its parts that don't belong to it."""
    order = measure(root)
    core = max(order, key=lambda x: x.total)
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(x.density for x in path if x.name != "html" or x is core)
    marked = [i for i, x in enumerate(path) if x.name in ("article", "main")]
    top = marked[0] if marked else 0  # a marked article is whole
    dropped, beside_core = set(), not marked
    for inner, outer in zip(path[top:], path[top + 1 :]):
        others = [x for x in outer.parts if isinstance(x, Element) and x is not inner and not x.noise]
        for x in others:
            if x.density < threshold and x.name not in HEADINGS and not (beside_core and is_prose(x)):
                dropped.add(id(x))
        beside_core = beside_core and not any(x.chars for x in others)  # a wrapper of the core alone stands for it
    return path[-1], dropped


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block; empty if there is none."""
    root, dropped = article_parts(parsed(html or ""))
    blocks: list[list[str]] = [[]]
    stack: list[Element | str | None] = [root]
    while stack:
        x = stack.pop()
        if x is None:
            blocks.append([])
        elif isinstance(x, str):
            blocks[-1].append(x)
        elif x.name == "br":
            blocks[-1].append(" ")
        elif not x.noise and id(x) not in dropped:
            edge = [] if x.name in INLINE else [None]
            stack.extend([*edge, *reversed(x.parts), *edge])
        elif x.name not in INLINE:
            blocks.append([])
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(x for x in lines if x)


def extracted(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with text and n_chars (its code points) in place of the html.

    A null or empty page, and one without an article, has an empty text.
    Columns named text or n_chars before are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    rows = pages.select(*kept, F.col(html_col))
    kind = rows.select(*kept).schema.add("text", StringType()).add("n_chars", LongType())

    def run(batches):
        for batch in batches:
            texts = [main_text(x) for x in batch.column(len(kept)).to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], kind.names)

    return rows.mapInArrow(run, kind)
