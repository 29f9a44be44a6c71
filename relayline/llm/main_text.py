"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to lines, one for each block of the page that has text. The text lengths of
neighbouring lines are summed over a sliding window. The main text begins where those sums surge and
ends where they dive to nothing, and everything between is kept, short lines too. Where no sum
surges, the page is short as a whole, and its fullest stretch of text is kept. Text that the markup
itself marks as something else (navigation, forms, adverts, comments and the like) is never kept.
Link text has no length, but is kept between lines that have some.

Where a page marks its article, nothing needs to be guessed from lengths: the main text is all text in
that element, except what is marked as something else.

Null and empty pages have an empty main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.deploy import ship_package
from relayline.sources.tables import read_table

WINDOW_LINES = 3
#: Characters that a window needs for a surge, on pages that don't mark their article.
SURGE_CHARS = 80

#: Elements whose text is never part of an article.
DROPPED = frozenset(
    "head script style noscript template svg math iframe object canvas audio video nav aside footer form "
    "button select textarea input label dialog menu".split()
)
#: Words that mark an element as something else than the article, in its class, id or role.
DROPPED_NAMES = re.compile(
    r"^(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alerts?|sidebar|aside|menu|nav|navbar|"
    r"navigation|breadcrumbs?|footer|masthead|comments?|commentlist|disqus|respond|replies|share|sharing|social|related|"
    r"recommend\w*|newsletter|subscribe|subscription|signup|login|popup|modal|widgets?|toolbar|pagination|pager|copyright|"
    r"complementary|contentinfo|search)$"
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next block begins, closed or not.
SELF_CLOSING = {"p": None, "li": "li", "dt": "dt dd", "dd": "dt dd", "option": "option"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|template|noscript|iframe|svg)\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)


def _is_dropped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in DROPPED or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    if _HIDDEN.search(attributes):
        return True
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            parts = re.split(r"[^a-z]+", name)
            if parts[0] not in ("has", "with", "no", "without") and any(map(DROPPED_NAMES.match, parts)):
                return True
    return False


class Line:
    """The text of one block, how much of it stands outside links, and whether an article holds it."""

    __slots__ = ("parts", "length", "article")

    def __init__(self, article: int) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.article = article


def page_lines(page: str) -> list[Line]:
    """The lines of a page, without text that its markup marks as something else."""
    lines: list[Line] = []
    line = Line(0)
    stack: list[tuple[str, bool, int]] = []  # tag, whether its text is dropped, 1 in main, 2 in an article
    open_tags: Counter[str] = Counter()

    def close(depth: int) -> None:
        open_tags.subtract(tag for tag, _, _ in stack[depth:])
        del stack[depth:]

    at = 0
    for match in [*_MARKUP.finditer(page), None]:
        text = page[at : match.start() if match else len(page)]
        if text and not (stack and stack[-1][1]):
            line.parts.append(text)
            line.length += 0 if open_tags["a"] else len(text.strip())
        if not match:
            break
        at = match.end()
        tag = (match["tag"] or match["raw"] or "").lower()
        if not tag or match["raw"]:
            continue
        if tag not in INLINE:
            lines.append(line)
        if match["close"]:
            # Without an open tag of the name, a search through all others would be in vain.
            for depth in range(len(stack) - 1 if open_tags[tag] else -1, -1, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
        elif tag not in VOID:
            if tag not in INLINE and stack:
                ends = SELF_CLOSING.get(stack[-1][0], "")
                if ends is None or tag in ends.split():
                    close(len(stack) - 1)
            _, dropped, article = stack[-1] if stack else ("", False, 0)
            dropped = dropped or _is_dropped(tag, match["attributes"], article > 0)
            stack.append((tag, dropped, max(article, {"main": 1, "article": 2}.get(tag, 0))))
            open_tags[tag] += 1
        if tag not in INLINE:
            line = Line(stack[-1][2] if stack else 0)
    return [*lines, line]


def _stretches(lengths: list[int], window: int, surge: int) -> list[tuple[int, int]]:
    """The ranges of lines from each surge of the sums to the dive after it."""
    runs: list[list[int]] = []  # lines with a length, apart where a whole window has none
    for k, length in enumerate(lengths):
        if length and runs and k - runs[-1][-1] <= window:
            runs[-1].append(k)
        elif length:
            runs.append([k])
    starts = [next((k for k in run if sum(lengths[k : k + window]) >= surge), None) for run in runs]
    if runs and not any(start is not None for start in starts):
        fullest = max(runs, key=lambda run: sum(lengths[k] for k in run))
        return [(fullest[0], fullest[-1] + 1)]
    return [(start, run[-1] + 1) for start, run in zip(starts, runs) if start is not None]


def main_text(page: str, window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> str:
    """The text between the surge and dive points of a page, with single spaces."""
    found = page_lines(page)
    texts = [" ".join(html.unescape("".join(line.parts)).split()) for line in found]
    lines = [(line, text) for line, text in zip(found, texts) if text]
    marked = max((line.article for line, _ in lines if line.length), default=0)
    if marked:
        return " ".join(text for line, text in lines if line.article >= marked)
    stretches = _stretches([line.length for line, _ in lines], window, surge)
    return " ".join(text for first, end in stretches for _, text in lines[first:end])


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with their main text in place of their markup."""
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page.as_py() or "") for page in batch.column(html_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.string())], [*kept, "text"])

    rows = pages.select(*kept, F.col(html_col).cast("string"))
    schema = rows.select(*kept, F.lit("").alias("text")).schema
    return rows.mapInArrow(texts, schema)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
