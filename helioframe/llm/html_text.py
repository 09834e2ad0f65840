"""Main text of web pages: what sets a page apart from the one with the nearest URL, made whole by the structure around it."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.session import ship_package
from helioframe.sources.tables import read_table

# Comments, elements whose content is no text, and single tags.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|button|iframe|object|svg|title)\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>",
    re.S | re.I,
)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FRAME = frozenset("nav footer aside form dialog menu head".split())
MAIN = frozenset(("article", "main"))
NESTED = frozenset("div section article main nav header footer aside form dialog menu ul ol dl table figure details head body span p".split())
NAMED = re.compile(r"""(?:^|\s)(class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscri\w*|signup|paywall|menu|nav|navbar|navigation|breadcrumbs?|"
    r"sidebar|widget|related|recommended|share|sharing|social|comments?|replies|respond|disqus|discussion|footer|masthead|topbar|toolbar|pagination|pager|search|complementary|contentinfo|site-?header|page-?header)(?:$|[\s_-])",
    re.I,
)
#: Ids and labels that mark what is no part of an article around them. Others are often made from its headings, as "discussion" or "related-work".
ASIDE_NAME = re.compile(
    r"(?:ads?|adverts?|advertisements?|ads?[\s_-]?(?:slot|unit|box|container|wrapper|banner|\d)[\w-]*|(?:div-gpt-ad|google_ads|adsense)[\w-]*|sponsored[\s_-](?:content|links|posts?)|"
    r"comments?(?:[\s_-](?:area|section|list|form|thread|wrapper|container))?|respond|disqus[\w-]*|(?:related|recommended)[\s_-](?:posts?|articles?|stories|content|links|news|products|videos)|"
    r"(?:share|sharing|social)[\s_-](?:buttons?|bar|links|icons|tools|share)|cookie[\s_-](?:notice|banner|consent|bar)|newsletter[\s_-]?(?:signup|form|box)?|(?:search|subscribe|signup)[\s_-](?:form|box|bar)|paywall|"
    r"sidebar|navbar|topbar|masthead|breadcrumbs?|(?:site|page|main)[\s_-](?:header|footer|nav|navigation|menu))",
    re.I,
)
SPACES = re.compile(r"\s+")


#: Of the frame's words those that articles use as classes of their own sections.
SECTION_CLASSES = frozenset(("discussion", "search", "alert"))


def _is_aside(tag: str, in_article: bool) -> bool:
    """Whether the names in a start tag mark a part of the frame. In an article, ids, labels and classes count only as whole names."""
    for name, *values in NAMED.findall(tag):
        value, kind = "".join(values), name.lower()
        if not in_article or kind not in ("id", "aria-label", "class"):
            found = ASIDE.search(value)
        elif kind == "class":
            found = any(ASIDE_NAME.fullmatch(c) or ASIDE.fullmatch(c) and c.lower() not in SECTION_CLASSES for c in value.split())
        else:
            found = ASIDE_NAME.fullmatch(value.strip())
        if found:
            return True
    return False


def blocks(page: str) -> tuple[list[str], list[int]]:
    """Text blocks of a page outside its frame, and in which of its article or main elements each stands, counted from 1; 0 is outside of them.

    The frame is what elements or their names mark as menu, header, footer,
    sidebar, notice, advert, form or comments. A header inside an article is
    part of it, and so is a section whose id or label comes from its heading, and all
    that stands in a code listing. Elements that are never closed end with those around them.
    """
    texts: list[str] = []
    inner: list[int] = []
    words: list[str] = []
    open_tags: list[tuple[str, bool, int]] = []  # name, hidden, number of the article
    hidden = False
    main = articles = at = listing = 0

    def flush() -> None:
        text = SPACES.sub(" ", html.unescape("".join(words))).strip()
        words.clear()
        if text:
            texts.append(text)
            inner.append(main)

    for m in TOKEN.finditer(page):
        if not hidden and m.start() > at:
            words.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        if name in ("pre", "code"):
            listing = max(0, listing - 1) if m[2] else listing + 1
        if name in VOID or name not in NESTED:
            continue
        if m[2]:
            k = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), -1)
            # A stray end tag inside a frame does not close what stands around that frame.
            if k >= 0 and (name not in INLINE and name != "p" or k == len(open_tags) - 1):
                del open_tags[k:]
                hidden, main = open_tags[-1][1:] if open_tags else (False, 0)
        else:
            if name == "p" and open_tags and open_tags[-1][0] == "p":
                open_tags.pop()
                hidden, main = open_tags[-1][1:] if open_tags else (False, 0)
            away = name in FRAME or name == "header" and not main or "=" in m[4] and name not in ("body", "article", "main") and not (main and listing) and _is_aside(m[4], main > 0)
            if away and not hidden or name in MAIN and not main:
                flush()
            if name in MAIN and not main:
                main = articles = articles + 1
            hidden = hidden or away
            open_tags.append((name, hidden, main))
    if not hidden:
        words.append(page[at:])
    flush()
    return texts, inner


def common_lines(a: list[str], b: list[str]) -> np.ndarray:
    """Which lines of ``a`` are in a longest common subsequence with ``b``."""
    kept = np.zeros(len(a), bool)
    low = 0
    while low < min(len(a), len(b)) and a[low] == b[low]:
        kept[low] = True
        low += 1
    high = 0
    while high < min(len(a), len(b)) - low and a[-1 - high] == b[-1 - high]:
        high += 1
        kept[-high] = True
    x, y = a[low : len(a) - high], b[low : len(b) - high]
    there = set(y)
    where = [i for i, line in enumerate(x) if line in there]
    if not where:
        return kept
    number = {line: k for k, line in enumerate(there)}
    other = np.array([number[line] for line in y])
    # Row by row: best length with the first lines of x and each prefix of y. Only where it stays the same is kept, in bits.
    best = np.zeros(len(y) + 1, np.int32)
    as_above, as_left = [], []
    for i in where:
        now = best.copy()
        now[1:] = np.maximum(best[1:], np.where(other == number[x[i]], best[:-1] + 1, 0))
        np.maximum.accumulate(now, out=now)
        as_above.append(np.packbits(now[1:] == best[1:]))
        as_left.append(np.packbits(now[1:] == now[:-1]))
        best = now
    r, c = len(where) - 1, len(y) - 1
    while r >= 0 and c >= 0:
        if as_above[r][c >> 3] << (c & 7) & 128:
            r -= 1
        elif as_left[r][c >> 3] << (c & 7) & 128:
            c -= 1
        else:
            kept[low + where[r]] = True
            r, c = r - 1, c - 1
    return kept


PARSED = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("host", pa.string()), ("path", pa.string()),
    ("lines", pa.list_(pa.string())), ("article", pa.list_(pa.int32())), ("alike", pa.int32()), ("shared", pa.list_(pa.bool_())),
])
PAGE = "page_id long, url string, host string, path string, lines array<string>, article array<int>, alike int, shared array<boolean>"


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = [blocks(x or "") for x in b.column("html").to_pylist()]
        lines, article = pa.array([x for x, _ in found], pa.list_(pa.string())), pa.array([x for _, x in found], pa.list_(pa.int32()))
        none = pa.array([-1] * len(found), pa.int32()), pa.nulls(len(found), pa.list_(pa.bool_()))
        yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("page_id", "url", "host", "path")), lines, article, *none], schema=PARSED)


def _alike(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a.split("/"), b.split("/")):
        if x != y:
            break
        n += 1
    return n


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages sorted by host and path, with the lines that each shares with the path before it on its host.

    ``alike`` tells how near that path is; a nearer one found earlier stays.
    Pages with one path are the same page, and its first row stands for it.
    """
    before = now = None
    for b in batches:
        for k in range(0, b.num_rows, 256):
            part = b.slice(k, 256)
            alike, shared = part.column("alike").to_pylist(), part.column("shared").to_pylist()
            for i, page in enumerate(part.select(["host", "path", "lines"]).to_pylist()):
                if now is None or (page["host"], page["path"]) != (now["host"], now["path"]):
                    before, now = now, page
                if before and before["host"] == page["host"] and (near := _alike(before["path"], page["path"])) > alike[i]:
                    alike[i], shared[i] = near, common_lines(page["lines"], before["lines"]).tolist()
            yield pa.RecordBatch.from_arrays([*part.columns[:6], pa.array(alike, pa.int32()), pa.array(shared, pa.list_(pa.bool_()))], schema=PARSED)


def own_text(lines: list[str], article: list[int], shared: list[bool]) -> str:
    """The lines that a page does not share, or the whole articles that have such lines. If none has, the page is a copy and keeps them all."""
    if not any(article):
        return "\n".join(x for x, gone in zip(lines, shared) if not gone)
    own = {a for a, gone in zip(article, shared) if a and not gone} or set(article) - {0}
    return "\n".join(x for x, a in zip(lines, article) if a in own)


def _own_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in _compared(batches):
        rows = zip(*(b.column(c).to_pylist() for c in ("lines", "article", "shared")))
        texts = [own_text(lines, article, shared or [False] * len(lines)) for lines, article, shared in rows]
        yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``, one row for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``. The blocks of each page outside
    its frame are compared, in order, with those of the page on the same host
    whose URL path is nearest. What they don't share is the page's own. An article
    or main element with lines of its own is given whole, since articles of one
    host may have lines in common; one that the other page has too, such as a
    teaser, goes. Without such elements the page's own lines are the text. A page
    alone on its host loses nothing.

    White space inside a block becomes one space, and blocks are joined by a
    line feed. Null or empty html: an empty text. Null url: such a page is
    compared with none. Repeated rows: the same page, never compared
    with itself. Other columns are ignored. An empty table gives an empty
    result.

    Pages are range-sorted by host and path, so a host with very many pages is
    spread over tasks; a page at the edge of a task has its neighbour inside.
    """
    ship_package(pages.sparkSession)
    site = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:www\.)?([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    placed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(site, F.lit("")).alias("host"), F.coalesce(F.regexp_replace(path, r"(\.html?|/)$", ""), F.lit("")).alias("path"), "html")
    near = placed.mapInArrow(_parsed, PAGE).repartitionByRange("host", "path", "page_id")
    # Once up and once down the same partitions, so each page meets both neighbours and only two pages are held at a time.
    upwards = near.sortWithinPartitions("host", "path", "page_id").mapInArrow(_compared, PAGE)
    both = upwards.sortWithinPartitions(F.desc("host"), F.desc("path"), "page_id")
    return both.mapInArrow(_own_texts, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages``."""
    return main_text(read_table(spark, folder, "pages"))
