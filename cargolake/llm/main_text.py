"""Main text of web pages by a maximum-scoring run of tokens.

A page is a row of words and tags.  Words count for content, tags against it,
and how much is learned from pages that mark their article: a tag's weight is
how much more often it stands outside articles than inside.  The main text is
the run of tokens with the largest sum, found in one pass from left to right.
Elements that never hold an article's prose (scripts, menus, forms, asides,
comments and the like) are left out of the run.  They score against it as a whole,
unless they interrupt one text.  A run that lies in a marked article stands for all
of that article, so lists, tables and pictures at its edges stay.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import map_texts, read_corpus

# Pages that weights are learned from, at most.
TRAINING_PAGES = 2000
RAW_ELEMENTS = "script|style|noscript|template|textarea|title|iframe|svg"
# Comments, elements whose content isn't markup, tags, and the text between.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW_ELEMENTS})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements without an end tag, and those that don't end a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
ASIDE_ELEMENTS = frozenset("nav header footer aside form button select dialog menu".split())
# Elements that hold the article itself, whatever their classes say about the page.
FRAME_ELEMENTS = frozenset("html body main article".split())
# Classes, ids and roles that mark an element as no part of an article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer "
    "form menu modal nav navbar navigation newsletter notice popup promo promotion related respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = "article"
ARTICLE_ELEMENTS = frozenset((ARTICLE, "main"))
# Elements whose end tag may be left out: the start tags that end them, and the
# elements around them that keep them open.
CELL_ELEMENTS = frozenset("table caption td th".split())
OPTIONAL_ENDS = (
    (
        frozenset(["p"]),
        frozenset(
            "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
            "header hr li dt dd main menu nav ol p pre section table ul".split()
        ),
        CELL_ELEMENTS | {"button"},
    ),
    (frozenset(["li"]), frozenset(["li"]), CELL_ELEMENTS | {"ul", "ol", "menu"}),
    (frozenset(["dt", "dd"]), frozenset(["dt", "dd"]), CELL_ELEMENTS | {"dl"}),
    (frozenset(["td", "th", "caption"]), frozenset("td th tr thead tbody tfoot".split()), frozenset(["table"])),
    (frozenset(["tr"]), frozenset("tr thead tbody tfoot".split()), frozenset(["table"])),
    (frozenset("thead tbody tfoot".split()), frozenset("thead tbody tfoot".split()), frozenset(["table"])),
)
TABLE_PARTS = CELL_ELEMENTS | frozenset("tr thead tbody tfoot".split())
# Elements that structure a text.  They cost next to nothing where no page taught otherwise.
TEXT_ELEMENTS = TABLE_PARTS | frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre section ul".split()
)
# Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
LETTERS_PER_WORD = 2
LEAST_TAG_SCORE, MOST_TAG_SCORE, UNKNOWN_TAG_SCORE = -40.0, -0.1, -1.0


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, text) of a page's parts: ``text``, ``open`` or ``close``.

    The name of a tag holds its classes, id and role, such as ``div ad``."""
    for found in TOKEN.finditer(page):
        part = found.group()
        if found.group(3):
            name = found.group(3).lower()
            if found.group(2):
                yield "close", name, ""
            else:
                marks = sorted({w for m in ATTRIBUTE.finditer(found.group(4)) for w in (m[2] or m[3] or m[4] or "").lower().split()})
                yield "open", " ".join([name, *marks]), ""
        elif part[0] != "<" or part == "<":
            yield "text", "", part


def is_aside(name: str) -> bool:
    element, *marks = name.split(" ")
    return element in ASIDE_ELEMENTS or element not in FRAME_ELEMENTS and not ASIDE_NAMES.isdisjoint(marks)


class OpenElements:
    """The elements that are open at a place of a page, outermost first."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.counts: Counter = Counter()

    def end(self, kinds: frozenset[str], limits: frozenset[str]) -> None:
        """End the innermost element of ``kinds`` and all in it, if none of
        ``limits`` lies between."""
        if not any(self.counts[kind] for kind in kinds):
            return
        for depth in range(len(self.names) - 1, -1, -1):
            if self.names[depth] in kinds:
                self.counts.subtract(self.names[depth:])
                del self.names[depth:]
                return
            if self.names[depth] in limits:
                return

    def start_tag(self, element: str) -> None:
        for kinds, starts, limits in () if element in INLINE else OPTIONAL_ENDS:
            if element in starts:
                self.end(kinds, limits)
        if element not in VOID:
            self.names.append(element)
            self.counts[element] += 1

    def end_tag(self, element: str) -> None:
        self.end(frozenset([element]), frozenset() if element in TABLE_PARTS else CELL_ELEMENTS)


def count_words(text: str) -> float:
    """Words of a text; scripts without spaces count by their letters."""
    words = len(text.split())
    return words if text.isascii() else max(words, len(UNSPACED.findall(text)) / LETTERS_PER_WORD)


def blocks(page: str) -> Iterator[tuple[str, str, float]]:
    """A page as (tag, '', 0) and ('', text, words) in order.

    What lies in an aside element counts as that element's tag alone.  An aside
    without an end tag ends where a browser ends it.  Inline tags are dropped,
    character references decoded.  Links in lists, as in menus, count no words.
    """
    opened, aside = OpenElements(), 0
    for kind, name, text in tokens(page):
        if kind == "text":
            if not aside:
                text = html.unescape(text)
                yield "", text, 0 if opened.counts["a"] and opened.counts["li"] else count_words(text)
            continue
        element, around = name.split(" ")[0], aside
        if kind == "open":
            opened.start_tag(element)
            within = len(opened.names) - (element not in VOID)
        else:
            opened.end_tag(element)
            within = len(opened.names)
        if aside and within < aside:
            aside = 0
            if kind == "close" and within == around - 1 and element not in ARTICLE_ELEMENTS:
                continue  # the aside's own end
        if aside:
            continue
        if kind == "open" and is_aside(name) and element not in VOID:
            aside = len(opened.names)
            yield name, "", 0
        elif element == "br":
            yield "", " ", 0
        elif element not in INLINE:
            yield ("/" if kind == "close" else "") + name, "", 0


def tag_counts(pages: Iterable[str]) -> tuple[Counter, Counter, int]:
    """How often each tag stands inside and outside of marked articles.

    Only pages that mark exactly one article teach."""
    inside, outside, taught = Counter(), Counter(), 0
    for page in pages:
        parts = [tag for tag, _, _ in blocks(page) if tag]
        names = [tag.split(" ")[0] for tag in parts]
        if names.count(ARTICLE) != 1 or names.count("/" + ARTICLE) != 1:
            continue
        first, last = names.index(ARTICLE), names.index("/" + ARTICLE)
        inside.update(parts[first + 1 : last])
        outside.update(parts[: first + 1] + parts[last:])
        taught += 1
    return inside, outside, taught


def learn_tag_scores(pages: DataFrame, most: int = TRAINING_PAGES) -> dict[str, float]:
    """Scores of tags, from up to ``most`` pages with a marked article, those
    with the smallest hashes.  The rarer a tag is inside articles, the lower."""
    marked = pages.where(F.col("html").contains("<" + ARTICLE)).select("html")
    share = most * 2 / max(marked.count(), 1)
    few = marked.where(F.xxhash64("html").cast("double") / 2.0**64 + 0.5 <= share).orderBy(F.xxhash64("html")).limit(most)
    inside, outside, _ = tag_counts(row.html for row in few.toLocalIterator())
    return {tag: tag_score(inside[tag], outside[tag]) for tag in inside | outside}


def tag_score(inside: int, outside: int) -> float:
    odds = math.log((inside + 0.5) / (outside + 0.5))
    return max(LEAST_TAG_SCORE, min(MOST_TAG_SCORE, 8 * odds + MOST_TAG_SCORE))


def interruptions(parts: list[tuple[str, str, float]]) -> set[int]:
    """Places of the asides that have text before and after them in the article
    they lie in or, outside of articles, in the innermost element with text."""
    found: set[int] = set()
    asides: list[tuple[int, float]] = []  # place, words before it
    opened, names, words = [("", 0, 0.0)], Counter([""]), 0.0  # element, asides and words before it
    for i, (tag, _, more) in enumerate([*parts, ("/", "", 0)]):
        element = tag.split(" ")[0]
        if not tag:
            words += more
        elif tag[0] != "/":
            if is_aside(tag):
                asides.append((i, words))
            elif element not in VOID:
                opened.append((element, len(asides), words))
                names[element] += 1
        elif names[element[1:]]:
            name = None
            while name != element[1:]:  # what is still open in an element ends with it
                name, first, before = opened.pop()
                names[name] -= 1
                if words > before and (name in ARTICLE_ELEMENTS or not any(names[a] for a in ARTICLE_ELEMENTS)):
                    found.update(place for place, seen in asides[first:] if before < seen < words)
                    del asides[first:]
    return found


def marked_article(parts: list[tuple[str, str, float]], first: int, last: int) -> tuple[int, int]:
    """The content of the innermost marked article around ``parts[first:last]``,
    or just these places if none holds them all."""
    opened: list[tuple[str, int]] = []
    for i, (tag, _, _) in enumerate(parts):
        element = tag.split(" ")[0]
        if element in ARTICLE_ELEMENTS:
            opened.append((element, i + 1))
        elif element[1:] in ARTICLE_ELEMENTS and any(element[1:] == name for name, _ in opened):
            name = None
            while name != element[1:]:
                name, start = opened.pop()
                if start <= first and last <= i:
                    return start, i
    return next(((start, len(parts)) for _, start in reversed(opened) if start <= first), (first, last))


def tag_cost(tag: str, scores: dict[str, float]) -> float:
    element = tag.split(" ")[0]
    if (known := scores.get(tag, scores.get(element))) is not None:
        return known
    if is_aside(tag):
        return LEAST_TAG_SCORE
    return MOST_TAG_SCORE if element.lstrip("/") in TEXT_ELEMENTS else UNKNOWN_TAG_SCORE


def main_text(page: str, scores: dict[str, float]) -> str:
    """The text of the best run, a line for each block, white space as single spaces."""
    best, best_run, total, start, parts = 0.0, (0, 0), 0.0, 0, list(blocks(page))
    inside = interruptions(parts)
    for i, (tag, _, words) in enumerate(parts):
        if i in inside:
            continue
        total += tag_cost(tag, scores) if tag else words
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, best_run = total, (start, i + 1)
    if best:
        best_run = marked_article(parts, *best_run)
    lines, line = [], []
    for tag, text, _ in [*parts[slice(*best_run)], ("/", "", 0)]:
        if not tag:
            line.append(text)
        elif line:
            if joined := " ".join("".join(line).split()):
                lines.append(joined)
            line = []
    return "\n".join(lines)


def extract_main_text(pages: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text`` and its length ``n_chars``.

    Null and empty pages and those without text give an empty text.  Whole pages
    are read; unclosed tags and elements end with the page.
    """

    def extract(page: str) -> tuple[str, int]:
        text = main_text(page, scores)
        return text, len(text)

    return map_texts(pages, "html", {"text": "string", "n_chars": "long"}, lambda: lambda texts: list(map(extract, texts)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, learn_tag_scores(pages))
