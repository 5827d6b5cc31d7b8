"""Main text of web pages by composite text density.

Article text has many characters for each tag and few of them in links; menus and
lists of teasers have the opposite. The characters outside links for each tag are a
node's density. The node whose children have the largest sum of densities holds
the article. The lowest density on the way from the body to that node is the page's
threshold: neighbours along that way that reach it belong to the article too, which
keeps articles that are split into several sections. Headings, leads, short sections and
closing lines are never as dense as that. They belong to the article if they lie in the
same ``article``, ``main`` or element named as content, or between two of its parts, and are
not mostly links.

Elements that rarely hold article text (navigation, footers, forms) and those whose
class or id names them as such (adverts, cookie notices, comments) are left out before
anything is measured. Some pages wrap their article in such an element, so one that holds
most of the page's text outside links stays (four fifths, if that is less than a
paragraph). Comments, footers and the like can be longer than a short article; they stay
only if the rest of the page has no paragraph of text and less than a fifth of it all.
If an ``article`` or ``main`` has a paragraph outside such elements, all others are left out.
Scripts, styles and hidden elements are always left out.

Defined results: a page that is null, empty or has no text gives an empty string.
Broken markup never fails: unclosed elements end with their parent, stray end tags are
ignored and an unclosed comment runs to the end. Text without any tag is the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes noscript template".split())
#: Elements that rarely hold article text; a header does if it belongs to an article.
AROUND = frozenset("nav footer aside form button select dialog menu svg object canvas audio video".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words of a class or id that name parts around an article.
NAMED = frozenset(
    "ad ads advert adverts advertisement advertising banner banners breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter "
    "notice notices popup promo promoted promotion recommended related replies reply search share sharing sidebar "
    "social sponsor sponsored subscribe teaser teasers toolbar widget widgets".split())
#: Words that name an element as the article or a part of it.
CONTENT = frozenset("article content entry main post story text".split())
#: Words that say nothing about what an element holds, as in ``comment-list`` or ``ad-container``.
FILLING = frozenset(
    "area articles bar block body bottom box buttons container group inner item items left links list news outer page "
    "panel posts right section site slot stories thread top unit wrap wrapper".split())
#: Those elements and words whose text is often longer than a short article.
OFTEN_LONG = frozenset(
    "aside comment comments complementary consent cookie cookies dialog disqus footer modal popup recommended related "
    "replies reply sidebar".split())
#: Characters outside links that make a paragraph.
PARAGRAPH_CHARS = 140
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span strike "
    "strong sub sup time tt u var wbr".split())
#: A new element of the first kind ends an open one of the second, unless one of the third lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
PARAGRAPH, TABLE, NOTHING = frozenset({"p"}), frozenset({"table"}), frozenset()
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'){0,99}+|[^>]*)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return tag == "head" or "hidden" in attributes or bool(
        re.search(r"display\s*:\s*none", attributes.get("style", ""), re.I))


def _names(attributes: dict[str, str]) -> list[set[str]]:
    """The words of each class, id and role; ``relatedPosts`` has two. Numbered words count as filling."""
    names = " ".join(attributes.get(a, "") for a in ("class", "id", "role")).split()
    split = (re.findall(r"[^\W_]+", re.sub(r"(?<=[a-z\d])(?=[A-Z])", "-", name)) for name in names)
    return [{"item" if re.search(r"\d", word) else word.lower() for word in words} for words in split]


def _names_around(tag: str, attributes: dict[str, str], in_article: bool) -> set[str]:
    """The element or words that speak for a part around the article.

    A class or id counts as a whole: ``cookie-notice`` and ``comment-list`` name such a part, ``with-sidebar`` doesn't.
    """
    found = {tag} if tag in AROUND or tag == "header" and not in_article else set()
    if tag in ("html", "body", "main"):
        return found
    if attributes.get("aria-hidden", "").lower() == "true":
        found.add("hidden")
    for words in _names(attributes):
        if words <= NAMED | FILLING | CONTENT:
            found |= words & NAMED
    return found


def _is_content(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element is marked as holding an article, by its tag or a whole class, id or role."""
    return tag in ("article", "main") or tag not in INLINE and any(
        words & CONTENT and words <= CONTENT | FILLING for words in _names(attributes))


class _Page:
    """The nodes of a page in document order, with the texts they hold.

    Node 0 stands for the page. ``texts`` has pairs of a node and a piece of text;
    a piece of a space marks the edge of a block. ``around`` has the names that speak
    for a node being a part around the article, ``content`` the nodes marked as holding one.
    """

    def __init__(self, source: str):
        self.parent, self.tags, self.in_link = [-1], [""], [False]
        self.around: dict[int, set[str]] = {}
        self.content: set[int] = set()
        self.texts: list[tuple[int, str]] = []
        self.body = 0
        open_, hidden, at = [0], 0, 0  # open nodes; how many of the last ones are hidden
        count = Counter()  # of open nodes by tag
        last = source.rfind(">") + 1  # no tag ends later
        if "<!--" in source[last:]:
            source = source[:source.index("<!--", last)]
        while m := TOKEN.search(source, at, last):
            if not hidden and m.start() > at:
                self.texts.append((open_[-1], html.unescape(source[at:m.start()])))
            at = m.end()
            closing, tag = m[1], (m[2] or "").lower()
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(source)
            if not tag:
                continue
            if tag not in INLINE and not hidden:
                self.texts.append((open_[-1], " "))
            if closing:
                keep = len(open_) - 1 if count[tag] else len(open_)
                while count[tag] and self.tags[open_[keep]] != tag:
                    keep -= 1
            else:
                ends, within = ENDS.get(tag, (PARAGRAPH if tag not in INLINE else NOTHING, TABLE))
                keep = len(open_)
                if any(count[e] for e in ends):
                    depth = len(open_) - 1
                    while self.tags[open_[depth]] not in ends and self.tags[open_[depth]] not in within and depth:
                        depth -= 1
                    keep = depth if self.tags[open_[depth]] in ends else keep
            hidden = max(0, hidden - (len(open_) - keep))
            count.subtract(self.tags[k] for k in open_[keep:])
            del open_[keep:]
            if closing:
                continue
            self.in_link.append(tag == "a" or self.in_link[open_[-1]])
            self.parent.append(open_[-1])
            self.tags.append(tag)
            if tag == "body" and not self.body:
                self.body = len(self.tags) - 1
            if tag in VOID or m[3].endswith("/") and tag not in RAW:
                continue
            if tag in RAW:  # its text holds no tags
                stop = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(source, at)
                at = source.find(">", stop.end() - 1) + 1 or len(source) if stop else len(source)
                continue
            open_.append(len(self.tags) - 1)
            count[tag] += 1
            attributes = {a[0].lower(): "".join(a[1:]) for a in ATTRIBUTE.findall(m[3])} if m[3] else {}
            hidden += bool(hidden or _is_hidden(tag, attributes))
            if names := _names_around(tag, attributes, count["article"] + count["main"] > (tag in ("article", "main"))):
                self.around[open_[-1]] = names
            elif _is_content(tag, attributes):
                self.content.add(open_[-1])
        if not hidden and at < len(source):
            self.texts.append((open_[-1], html.unescape(source[at:])))


def _characters(page: _Page, left_out: list[bool], in_links: bool = False) -> list[int]:
    """Characters outside links (or those in links) of every node with all it holds."""
    chars = [0] * len(page.tags)
    for k, text in page.texts:
        chars[k] += 0 if page.in_link[k] != in_links or left_out[k] or text.isspace() else len(text)
    for k in range(len(chars) - 1, 0, -1):
        chars[page.parent[k]] += chars[k]
    return chars


def _find_surroundings(page: _Page) -> list[bool]:
    """Whether each node is, or lies in, a part around the article."""
    nothing = [False] * len(page.tags)
    if not page.around:
        return nothing
    long_ = nothing.copy()
    for k in range(1, len(long_)):
        long_[k] = long_[page.parent[k]] or not OFTEN_LONG.isdisjoint(page.around.get(k, ()))
    chars, all_chars = _characters(page, long_), _characters(page, nothing)
    if chars[0] < min(PARAGRAPH_CHARS, all_chars[0] / 5):
        chars = all_chars
    found = nothing.copy()
    for k in range(1, len(found)):
        found[k] = found[page.parent[k]] or k in page.around
    rest = _characters(page, found)
    if any(page.tags[k] in ("article", "main") and rest[k] >= PARAGRAPH_CHARS for k in page.content):
        holds = nothing.copy()  # an article, so a wrapper around all of it stays
        for k in range(len(holds) - 1, 0, -1):
            holds[k] = holds[k] or k in page.content and page.tags[k] in ("article", "main")
            holds[page.parent[k]] = holds[page.parent[k]] or holds[k]
        for k in range(1, len(found)):
            found[k] = found[page.parent[k]] or k in page.around and not holds[k]
        return found
    for k in range(1, len(found)):
        most = 1 / 2 if chars[k] >= PARAGRAPH_CHARS else 4 / 5
        found[k] = found[page.parent[k]] or k in page.around and chars[k] <= most * chars[0]
    # Several such parts can share the whole text, none of them with most of it.
    return found if _characters(page, found)[0] or not chars[0] else nothing


def _densities(page: _Page, left_out: list[bool]) -> list[float]:
    """Characters outside links for each tag, of every node with all it holds."""
    tags = [1] * len(page.tags)
    for k in range(len(tags) - 1, 0, -1):
        tags[page.parent[k]] += tags[k]
    return [c / t for c, t in zip(_characters(page, left_out), tags)]


def _keep_neighbours(page: _Page, way: list[int], kept: list[bool], left_out: list[bool]) -> None:
    """Add the short parts of an article: those beside the nodes of ``way``, which leads up from its densest node."""
    links, plain = _characters(page, left_out, in_links=True), _characters(page, left_out)
    beside: dict[int, list[int]] = {up: [] for up in way}
    for k in range(1, len(kept)):
        if page.parent[k] in beside and not left_out[k]:
            beside[page.parent[k]].append(k)
    marked = [n for n, k in enumerate(way) if k in page.content]
    articles = [n for n in marked if page.tags[way[n]] == "article"]
    root = articles[0] if articles else max(marked, default=-1)
    for n, up in enumerate(way[1:], 1):
        parts = beside[up]
        held = [i for i, k in enumerate(parts) if kept[k] or k in way]
        first, last = (held[0], held[-1]) if held else (0, -1)
        texts = []  # parts that are no headings
        for i, k in enumerate(parts):
            line = page.tags[k] in HEADINGS or page.tags[k] == "p" or page.tags[k] in INLINE
            if n <= root:
                near = True
            elif n <= max(marked, default=-1) or n == 1:  # titles and leads beside the article
                near = first < i < last or page.tags[k] in HEADINGS or n == 1 and line and up != page.body
            else:
                near = first < i < last
            kept[k] = kept[k] or k not in way and near and (line or links[k] <= plain[k])
            if (kept[k] or k in way) and page.tags[k] not in HEADINGS:
                texts.append(i)
        for k in parts[texts[-1] + 1:] if texts else ():  # a heading whose text is left out
            kept[k] = False
        kept[up] = kept[up] or n <= root


def extract_text(source: str | None) -> str:
    """The article of one page: its blocks in page order, joined by single spaces."""
    if not source:
        return ""
    page = _Page(source)
    left_out = _find_surroundings(page)
    density = _densities(page, left_out)
    sums = [0.0] * len(density)
    for k in range(1, len(density)):
        if page.tags[k] not in INLINE:
            sums[page.parent[k]] += density[k]
    inside = [k >= page.body and (k == page.body or not page.body) for k in range(len(density))]
    for k in range(page.body + 1, len(density)):
        inside[k] = inside[k] or inside[page.parent[k]]
    best = max((k for k in range(len(density)) if inside[k]), key=lambda k: (sums[k], -k))
    way = [best]
    while way[-1] != page.body and page.parent[way[-1]] >= 0:
        way.append(page.parent[way[-1]])
    threshold = min(density[k] for k in way)
    above, on_way = set(way[1:]), set(way)
    kept = [k == best or page.parent[k] in above and k not in on_way and density[k] >= threshold > 0
            for k in range(len(density))]
    _keep_neighbours(page, way, kept, left_out)
    links, plain = _characters(page, left_out, in_links=True), _characters(page, left_out)
    for k in range(1, len(kept)):
        up = page.parent[k]  # right in the body, a list of nothing but links is a menu
        is_menu = up == page.body and page.tags[k] in ("ul", "ol", "div", "table") and links[k] and not plain[k]
        kept[k] = kept[k] or kept[up] and up not in above and not is_menu
    return " ".join("".join(text for k, text in page.texts if kept[k] and not left_out[k]).split())


def main_text(source: Column | str) -> Column:
    """The article text of a column of web pages."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([extract_text(p.as_py()) for p in pages], pa.string())

    return extract(source)
