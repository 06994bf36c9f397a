"""The main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element becomes one line. The lengths of
the texts are summed over a window that slides down the lines. Where the sum
surges, the main text begins; where it dives to nothing, it ends. Text in links
doesn't count, and elements that never hold main text (menus, forms, adverts,
scripts, comments of readers) leave empty lines, which make the sum dive. They
are told by their tag or by a whole class name, id or role, and count as main
text after all if they hold an article or most of the page's text; comments of
readers don't where the page has an article. Lines in an article or main element
count as long ones, and all others as empty if there are such lines.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from talentlake.llm.batches import small

WINDOW_LINES = 3
SURGE_CHARS = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|select|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<!?(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[?!][^<>]*+>", re.I | re.S)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
_ASIDE = frozenset("nav aside footer form menu dialog button head".split())
_MAIN = frozenset(("article", "main"))
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising advertorial banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice popup "
    "promo related replies respond share sharing sidebar social sponsored subscribe widget".split())
_COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
_NEUTRAL_WORDS = frozenset(  # may stand beside an aside word in one name, as in site-footer or share-buttons
    "area author bar block body bottom box button buttons container form global icons inner item items left links list main message meta "
    "page posts primary right secondary section site slot text thread top unit wrap wrapper".split())
_WORDS = re.compile(r"[^-_:\d]+")


def _is_aside_name(name: str, told_by: frozenset[str] = _ASIDE_WORDS) -> bool:
    words = set(_WORDS.findall(name))
    return not words.isdisjoint(told_by) and words <= _ASIDE_WORDS | _NEUTRAL_WORDS


def _names(attributes: str) -> list[str]:
    return [own for found in _NAMES.findall(attributes) for own in "".join(found).lower().split()]


def _is_aside(name: str, attributes: str, in_main: bool) -> bool:
    if name in _ASIDE or (name == "header" and not in_main):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    return any(map(_is_aside_name, _names(attributes)))


def _ends_of_asides(page: str, marks: list[re.Match]) -> dict[int, int]:
    """Numbers of the opening and closing marks of all elements that may be left
    out: those that hold neither an article or main element nor, unless they are
    comments beside such an element, most of the text."""
    opened: dict[str, list[tuple[int, int, int]]] = {}
    ends, chars, mains, at = [], 0, 0, 0
    for number, mark in enumerate(marks):
        chars += len(page[at:mark.start()].strip())
        at = mark.end()
        name = (mark[3] or "").lower()
        if name and not mark[2]:
            mains += name in _MAIN and not _is_aside(name, mark[4], True)
            opened.setdefault(name, []).append((number, chars, mains))
        elif name and opened.get(name):
            begin, chars_before, mains_before = opened[name].pop()
            if mains <= mains_before:
                ends.append((begin, number, chars - chars_before))
    chars += len(page[at:].strip())
    return {begin: end for begin, end, held in ends
            if 2 * held <= chars or mains and any(_is_aside_name(own, _COMMENT_WORDS) for own in _names(marks[begin][4]))}


def lines_of(page: str) -> list[tuple[str, int, bool]]:
    """The page's lines in order: text, characters outside links, and whether the
    line lies in an article or main element."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    plain = in_link = in_main = 0
    marks = list(_MARKUP.finditer(page))
    ends = _ends_of_asides(page, marks)
    at, skipped_to = 0, -1

    def end_line(gap: int = 0) -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, min(plain, len(text)), in_main > 0))
        lines.extend([("", 0, in_main > 0)] * gap)
        parts.clear()
        plain = 0

    for number, mark in enumerate(marks):
        if number <= skipped_to:
            at = mark.end()
            continue
        if mark.start() > at:
            parts.append(page[at:mark.start()])
            plain += 0 if in_link else len(parts[-1].strip())
        at = mark.end()
        name = (mark[3] or "").lower()
        if not name:
            continue
        closing = bool(mark[2])
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            end_line()
        if not closing and number in ends and _is_aside(name, mark[4], in_main > 0):
            end_line(0 if in_main else 1)
            skipped_to = ends[number]
        elif name in _MAIN:
            in_main = max(0, in_main - 1) if closing else in_main + 1
    parts.append(page[at:])
    plain += len(parts[-1].strip())
    end_line()
    return lines


def main_text(page: str) -> str:
    """The lines between surge and dive, joined by line feeds; empty if the page has no text.

    If an article or main element holds text, each line in such elements is enough for
    a surge, however short, and the sum dives at their borders.
    On pages with less text than a surge needs, the fullest window is the surge."""
    lines = lines_of(page)
    if any(text and inside for text, _, inside in lines):
        weighed, was_inside = [], False
        for text, _, inside in lines:
            if inside != was_inside:
                weighed += [("", 0, inside)] * WINDOW_LINES
            weighed.append((text, SURGE_CHARS if text and inside else 0, inside))
            was_inside = inside
        lines = weighed
    plain = [n for _, n, _ in lines]
    sums = [sum(plain[i:i + WINDOW_LINES]) for i in range(len(lines))]
    surge = min(SURGE_CHARS, max(sums, default=0))
    kept, begin = [], 0
    for i, total in enumerate([*sums, 0]):
        if not total:  # a dive: the next lines hold no text
            if surge and max(sums[begin:i], default=0) >= surge:
                kept += [text for text, _, _ in lines[begin:i] if text]
            begin = i + 1
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (main text, empty if there is none) and ``n_chars``
    (its code points) of every row of ``pages``; a null html counts as empty."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts = [main_text(page or "") for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {key}, url string, text string, n_chars long")
