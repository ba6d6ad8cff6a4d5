"""Main text of web pages.

The main text is found by page differencing: each page is paired with the page
of its host whose URL path is nearest, the lines of both are aligned by their
longest common subsequence, and what they share is deleted. Markup refines
this. Menus, footers, adverts and the like go before the comparison, since
they may differ from page to page. A marked article is judged as one part: it
stays whole if any of its lines is the page's own, since articles may quote the
same passages, and goes if it stands on both pages.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import number_rows

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<more2>[^>]*)>""",
    re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements whose content isn't text.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "math", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header html li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead title tr ul".split()
)
# Elements that never hold the article.
ASIDE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
# Words in a class, id or role that say the same.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice disclaimer alert popup modal overlay sidebar menu menubar nav navbar navigation breadcrumb breadcrumbs "
    "comment comments disqus reply replies share sharing social related recommended newsletter subscribe signup footer "
    "masthead toolbar pagination pager search contentinfo complementary".split()
)

# First words of a class, id or role that set an inner article apart from the one around it.
INNER_WORDS = {"teaser", "teasers", "comment", "reply", "related", "recommended", "promo", "promoted", "sponsored", "advert", "navigation"}


def _is_aside(name: str, more: str, in_article: bool) -> bool:
    if name == "article" and in_article:
        return any(w.split("-")[0] in INNER_WORDS for found in NAMED.findall(more) for w in "".join(found).lower().replace("_", "-").split())
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "article", "main") or "=" not in more:
        return False
    words = {w for found in NAMED.findall(more) for w in re.split(r"[^a-z]+", "".join(found).lower())}
    return bool(words & ASIDE_WORDS) or (not in_article and "header" in words)


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """The blocks of text of a page in order, without what markup sets aside.

    Each comes with the number of the outermost <article> or <main> that it
    lies in, from 1, or 0 if it lies in none.
    """
    blocks: list[tuple[int, str]] = []
    text: list[str] = []
    part = 0
    html, at = html or "", 0
    depth = {"article": 0, "main": 0}
    aside, aside_depth = "", 0

    def close() -> None:
        if line := " ".join("".join(text).split()):
            blocks.append((part if any(depth.values()) else 0, line))
        text.clear()

    while at < len(html):
        tag = TAG.search(html, at)
        if not aside and (plain := html[at : tag.start() if tag else None]):
            text.append(unescape(plain))
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or tag["name2"] or "").lower()
        if not name:
            continue
        ends, more = bool(tag["end"] or tag["end2"]), tag["more"] or tag["more2"] or ""
        if name in RAW and not ends and not more.endswith("/"):
            over = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = over.end() if over else len(html)
            continue
        if aside:
            if name == aside:
                aside_depth += -1 if ends else 1
            own_end = name == aside and not aside_depth
            # A paragraph ends with the next block, and everything ends with its article.
            if own_end or (ends and name != aside and depth.get(name)) or (aside == "p" and name in BLOCKS and not ends):
                aside = ""
            if aside or ends and (own_end or name not in depth):
                continue
        if name in BLOCKS:
            close()
        elif name in ("br", "hr", "img"):
            text.append(" ")
        if not ends and name not in VOID and not more.endswith("/") and _is_aside(name, more, any(depth.values())):
            close()
            aside, aside_depth = name, 1
        elif name in depth:
            part += not ends and not any(depth.values())
            depth[name] = max(0, depth[name] + (-1 if ends else 1))
    close()
    return blocks


def page_lines(html: str | None) -> tuple[list[str], list[str]]:
    """The blocks of text in a page's article, and those that no markup claims."""
    blocks = page_blocks(html)
    return [line for part, line in blocks if part], [line for part, line in blocks if not part]


def unshared(lines: list[int], other: list[int]) -> list[int]:
    """Places of ``lines`` outside its longest common subsequence with ``other``."""
    start = 0
    while start < min(len(lines), len(other)) and lines[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(lines), len(other)) - start and lines[-1 - end] == other[-1 - end]:
        end += 1
    places = defaultdict(list)
    for j in range(len(other) - end - 1, start - 1, -1):
        places[other[j]].append(j)
    # Longest increasing run of matching places: per length, the smallest last place and its link back.
    last: list[int] = []
    links: list[tuple[int, tuple | None]] = []
    for i in range(start, len(lines) - end):
        for j in places.get(lines[i], ()):
            k = bisect_left(last, j)
            link = (i, links[k - 1] if k else None)
            last[k : k + 1], links[k : k + 1] = [j], [link]
    shared, link = set(), links[-1] if links else None
    while link:
        shared.add(link[0])
        link = link[1]
    return [i for i in range(start, len(lines) - end) if i not in shared]


def own_text(blocks: list[tuple[int, str]], other: list[int] | None) -> str:
    """What is left of a page once the lines it shares with another are deleted.

    ``other`` has the hashes of the other page's blocks. Marked parts with a
    line of the page's own stay whole, the other marked parts go. If nothing
    marked is left, one page is a copy of the other and all marked parts stay.
    Pages without any marked text keep their own lines, or all if they have
    none.
    """
    own = [blocks[i] for i in unshared(_hashes(blocks), other)] if other is not None else blocks
    marked = {part for part, _ in own if part} or {part for part, _ in blocks if part}
    return "\n".join([line for part, line in blocks if part in marked] if marked else [line for _, line in own or blocks])


def nearest_pages(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``near_id``: the page of the same host with the nearest URL path.

    Pages are put in order of host and path; the neighbour that shares the
    longer beginning of the path is the nearest, of two alike the earlier.
    """
    parts = F.struct(
        F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    keys = pages.where("page_id is not null").groupBy("page_id").agg(F.min(parts).alias("at")).where("at.host != ''")
    rows = number_rows(keys.select("page_id", "at.host", "at.path"), ["host", "path", "page_id"], "row")

    def next_to(step: int) -> DataFrame:
        other = rows.select(F.col("page_id").alias("near_id"), F.col("host").alias("host2"), F.col("path").alias("path2"), (F.col("row") + step).alias("row"))
        return rows.join(other, "row").where("host = host2")

    def shared(path: str, path2: str) -> int:
        return next((i for i, (a, b) in enumerate(zip(path, path2, strict=False)) if a != b), min(len(path), len(path2)))

    @F.pandas_udf("int")
    def beginning(path: pd.Series, path2: pd.Series) -> pd.Series:
        return pd.Series([shared(a, b) for a, b in zip(path, path2, strict=True)], dtype="int32")

    both = next_to(1).withColumn("step", F.lit(1)).unionByName(next_to(-1).withColumn("step", F.lit(0)))
    best = F.max_by("near_id", F.struct(beginning("path", "path2"), "step"))
    return both.groupBy("page_id").agg(best.alias("near_id"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (``page_id``, ``url``, ``html``) as ``text``.

    Blocks follow in page order, one per line, with character references
    decoded and white space made single. Every page is compared with its
    nearest page, and what both have is deleted: single lines, or a whole
    <article> or <main>, which is never cut; see ``own_text``. Inner articles
    marked as teasers, comments and the like don't count as text. Null and
    empty pages give an empty text. A page without a host or id has no nearest
    page. Repeated rows all come back; other columns are ignored.
    """

    @F.pandas_udf("array<long>")
    def line_hashes(html: pd.Series) -> pd.Series:
        return pd.Series([_hashes(page_blocks(page)) for page in html], dtype=object)

    @F.pandas_udf("string")
    def difference(html: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([own_text(page_blocks(page), near) for page, near in zip(html, other, strict=True)], dtype=object)

    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    # Only hashes of lines travel to the neighbour; the pages themselves move once.
    lines = pages.where("page_id is not null").select(F.col("page_id").alias("near_id"), line_hashes("html").alias("other"))
    others = nearest_pages(pages).join(lines.groupBy("near_id").agg(F.min("other").alias("other")), "near_id")
    judged = pages.join(others.select("page_id", "other"), "page_id", "left")
    return judged.select("page_id", "url", difference("html", "other").alias("text"))


def _hashes(blocks: list[tuple[int, str]]) -> list[int]:
    """One number per block. Marked and unmarked text never count as shared."""
    return [xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), seed=part > 0) >> 1 for part, line in blocks]
