"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block of text is a line, and places where the page
changes from one part to another leave blank lines. Sums of text lengths over a
sliding window of lines surge where the article begins and dive to nothing where
it ends; the text between those points is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines in a window, and the text length at which a window surges.
WINDOW = 3
SURGE = 80

# Comments, whole elements whose content is no text, declarations, and tags with their attributes.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|annotation|select|object|audio|video|canvas)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^\"'>])*+)(?:>|\Z)"
    r"|</?[a-z][^>]*+(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
_PARTS = frozenset("article aside body div footer form header main nav section table".split())
_ASIDE = frozenset("nav footer aside form button menu dialog head".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Names that sites give to parts that are no article.
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter"
    r"|subscribe|signup|login|sidebar|side|comments?|commentlist|respond|replies|discussion|disqus|menu|nav|navbar|navigation"
    r"|breadcrumbs?|pagination|pager|footer|header|masthead|topbar|toolbar|share|sharing|social|related|recommended|widget|search)(?:$|[\s_-])",
    re.I,
)
# Of those, names of parts that never belong to an article, and words that may stand beside them.
_FOREIGN = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent notice notices popup modal"
    " newsletter subscribe signup comment comments commentlist respond replies disqus".split()
)
_PLAIN = frozenset("area bar block body bottom box container content inner item items left list main middle outer panel right section thread top unit widget wrap wrapper".split())
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Part:
    """An element that its tag or name sets apart from the article, unless it turns out to hold it."""

    parent: int
    named: bool  # by its name alone
    foreign: bool  # a name that no part of an article has
    in_article: int  # level of the place where it opens
    wraps: bool  # may be the wrapper of a whole article
    titled: bool = False
    headed: bool = False


@dataclass
class Line:
    """A block of text: the length that counts, that of its links, whether an article (2) or main (1) element
    holds it, and the innermost part it is in. Lines without text are gaps."""

    text: str
    size: int
    linked: int
    level: int
    part: int


def is_foreign(names: str) -> bool:
    """Whether a name, as ``comments`` or ``cookie-notice-box``, says nothing but that the part is no article."""
    for name in names.lower().split():
        words = [word for word in re.split(r"[-_\d]+", name) if word]
        if _FOREIGN.intersection(words) and _FOREIGN.union(_PLAIN).issuperset(words):
            return True
    return False


def page_lines(page: str) -> tuple[list[Line], list[Part]]:
    """All lines of a page and its parts; the first part is the page itself.

    The edge of an article becomes ``WINDOW`` gaps, other edges between parts one.
    """
    lines: list[Line] = []
    parts = [Part(0, False, False, 0, True)]
    words: list[str] = []
    linked = 0
    open_tags: list[str] = []
    open_parts = [(-1, 0)]  # depth and number of the parts around the current place
    articles = mains = links = 0

    def level() -> int:
        return 2 if articles else 1 if mains else 0

    edge = ""

    def gap(count: int, side: str = "") -> None:
        """Blank lines; nested elements that open or close at the same place have one edge together."""
        nonlocal edge
        if not side or side != edge or lines and lines[-1].text:
            lines.extend([Line("", 0, 0, level(), open_parts[-1][1])] * count)
        edge = side

    def end_line() -> None:
        nonlocal linked
        line = " ".join("".join(words).split())
        if line:
            # The page says where its article is: links count as text there.
            size = len(line) if level() else max(0, len(line) - linked)
            lines.append(Line(line, size, linked, level(), open_parts[-1][1]))
        words.clear()
        linked = 0

    def leave(depth: int) -> None:
        """Close all elements from ``depth`` on."""
        nonlocal articles, mains, links
        for tag in open_tags[depth:]:
            articles -= tag == "article"
            mains -= tag == "main"
            links -= tag == "a"
        del open_tags[depth:]
        while open_parts[-1][0] >= depth:
            open_parts.pop()

    def text(part: str) -> None:
        nonlocal linked
        if part:
            part = html.unescape(part)
            words.append(part)
            linked += len(part) * (links > 0)

    at = 0
    for token in _TOKEN.finditer(page):
        text(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text(" ")
            continue
        if tag in _BLOCKS:
            end_line()
        if token["close"]:
            if tag in open_tags:
                depth = len(open_tags) - 1 - open_tags[::-1].index(tag)
                # A stray closing tag of running text does not close the part around it.
                if tag in _PARTS or not _PARTS.intersection(open_tags[depth:]):
                    marked = articles + mains
                    if open_parts[-1][0] >= depth:
                        end_line()  # parts need not be blocks
                    leave(depth)
                    if articles + mains < marked:
                        gap(WINDOW)
                    elif tag in _PARTS:
                        gap(1, "end")
            continue
        if tag in _VOID or token["attributes"].endswith("/"):
            continue
        if tag in _BLOCKS and "p" in open_tags:  # a new block ends an open paragraph
            depth = len(open_tags) - 1 - open_tags[::-1].index("p")
            if not _PARTS.intersection(open_tags[depth:]):
                leave(depth)
        names = " ".join("".join(found) for found in _NAMES.findall(token["attributes"])) if "=" in token["attributes"] else ""
        marked = tag in ("article", "main")
        by_tag = tag in _ASIDE or tag == "header" and not level()
        named = not by_tag and tag not in ("html", "body") and not marked and bool(_ASIDE_NAME.search(names))
        if by_tag or named:
            end_line()
            parts.append(Part(open_parts[-1][1], named, named and is_foreign(names), level(), named or tag == "form"))
            open_parts.append((len(open_tags), len(parts) - 1))
        open_tags.append(tag)
        links += tag == "a"
        around = parts[open_parts[-1][1]]
        around.titled |= tag in ("h1", "main") or tag == "article" and around is parts[0]
        around.headed |= tag in _HEADINGS
        if marked:
            gap(WINDOW)
            articles += tag == "article"
            mains += tag == "main"
        elif tag in _PARTS:
            gap(1, "start")
    text(page[at:])
    end_line()
    return lines, parts


def hidden_parts(lines: list[Line], parts: list[Part]) -> list[bool]:
    """Which parts are no article.

    The part with most text of its own holds the article, where text in a part set
    apart counts a tenth unless the page's title or main element is there. Neither it
    nor what is around it is hidden. Inside an article a
    name such as ``related`` alone hides nothing: the part must also be mostly links, or have
    no heading and too little text to surge. Comments, adverts and notices are hidden anywhere.
    """
    size, whole = [0] * len(parts), [0] * len(parts)
    linked = [0] * len(parts)
    for line in lines:
        size[line.part] += line.size
        whole[line.part] += len(line.text)
        linked[line.part] += line.linked
    weight = [n if p.titled else n / 10 if p.wraps else 0 for n, p in zip(size, parts)]
    weight[0] = max(size[0], SURGE * parts[0].titled)
    holder = weight.index(max(weight))
    around = {0}
    while holder:
        around.add(holder)
        holder = parts[holder].parent
    # Where a main element holds articles, the rest of it is no article.
    article = 2 if any(line.level == 2 and line.part in around for line in lines) else 1
    hidden = [False] * len(parts)
    for i, part in enumerate(parts):
        if i in around:
            continue
        agreed = 2 * linked[i] > whole[i] or size[i] < SURGE and not part.headed
        hidden[i] = hidden[part.parent] or not part.named or part.foreign or part.in_article < article or agreed
    return hidden


def surges(sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches of lines from a surge to the dive after it: first line, end, and highest window sum.

    A window's sum is the text length of ``WINDOW`` lines. A stretch begins at its
    first line with text and dives where a whole window holds none.
    """
    full = np.flatnonzero(sizes)
    if not len(full):
        return []
    sums = np.convolve(sizes, np.ones(WINDOW, np.int64))[WINDOW - 1 :]  # of each line and those after it
    stretches = np.split(full, np.flatnonzero(np.diff(full) > WINDOW) + 1)
    return [(int(s[0]), int(s[-1]) + 1, int(sums[s[0] : s[-1] + 1].max())) for s in stretches]


def main_text(page: str | None) -> str:
    """The article of a page, one block of text a line; empty if there is none.

    The stretch with most text is the core of the article. Others belong to it if
    they surge too. Article and main elements are a hint: with the core in one, any
    text there belongs to it, and text on the other side of its edge only if it
    surges at least half as high as the core.
    """
    lines, parts = page_lines(page or "")
    hidden = hidden_parts(lines, parts)
    shown: list[Line] = []
    for line in lines:
        if not hidden[line.part]:
            shown.append(line)
        elif line.text:
            shown.extend([Line("", 0, 0, 0, 0)] * WINDOW)
    sizes = np.array([line.size for line in shown], np.int64)
    found = surges(sizes)
    if not found:
        return ""
    core = max(found, key=lambda s: max(sizes[s[0] : s[1]].sum(), SURGE * (shown[s[0]].level > 0)))
    level = shown[core[0]].level
    kept = []
    for stretch in found:
        start, end, height = stretch
        there = shown[start].level
        same = there > 0 if level == 2 else there == level
        least = max(SURGE, core[2] / 2) if not same else 1 if level else SURGE
        if stretch == core or height >= least:
            kept.extend(line.text for line in shown[start:end] if line.text)
    return "\n".join(kept)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with one more column, ``main_text``; all rows and columns but the markup stay.

    A null or empty page gives an empty text. Character references are decoded,
    white space inside a block becomes one blank, and blocks are joined by new
    lines in page order. Each page is handled whole and on its own: no shuffle.
    """

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return pages.withColumn("main_text", texts(F.col(html_col).cast("string"))).drop(html_col)
