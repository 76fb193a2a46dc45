"""The main text of web pages, by the best-scoring stretch of the page.

A page is a sequence of words and tags. Words score positive and tags
negative, and a linear scan finds the contiguous stretch with the largest sum.
How much a tag costs is learned from labelled pages: those that mark their
main content with a single `article` or `main` element show which tags occur
inside content and which around it, so links and list items of menus cost much
and paragraphs almost nothing. The text of a page is found by these costs
alone, whether or not it has such an element.

Elements beside the article (menus, forms, scripts, sidebars, adverts, notices,
comments and the like) are left out wherever they stand and don't split the
stretch. Most are known by a class, id or role, which can mislead: a name such
as `has-sidebar` may stand on the element around the whole article. So a name
is ignored on a page where it would take away the article. Character
references are decoded, white space inside a block becomes one space, and
blocks are joined by line breaks.

A null or empty page has an empty text. Pages are handled one by one.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, LongType, StringType

from spendcast.llm.tables import table

#: Labelled pages from which the tag weights are learned.
SAMPLE_PAGES = 1000

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*>|[^<]+|<""",
                   re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 "
                    "h3 h4 h5 h6 header hr li main nav ol p pre section table tbody tfoot thead tr ul").split())
#: Elements that hold no part of an article.
LEFT_OUT = frozenset("head nav footer aside button select textarea iframe object dialog menu".split())
#: Words of a class, id or role that speak against an element, as `form` does.
LEFT_OUT_NAMES = frozenset((
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo related "
    "replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget").split())
#: Stands for an element of LEFT_OUT among the names that speak against a text.
ALWAYS = "<>"
#: A name is ignored if it covers so many times the words that no name covers;
#: the second figure holds if it also covers a main heading, or stands on an article.
COVERS, COVERS_HEADING = 9, 1 / 3
#: The least and the most that a tag can cost; a word is worth 1.
LEAST, MOST = 0.01, 5.0


def names_against(tag: str, attributes: str, parent: str) -> list[str]:
    """The names that speak for leaving an element out."""
    if tag in LEFT_OUT or tag == "header" and parent in ("", "html", "body"):
        return [ALWAYS]
    if tag in ("html", "body", "main"):
        return []
    names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower().split() if "=" in attributes else []
    return ["<form>"] * (tag == "form") + [n for n in names if not LEFT_OUT_NAMES.isdisjoint(re.split("[_-]+", n))]


def parse(page: str) -> tuple[list[tuple[str, str, tuple[str, ...]]], set[str]]:
    """(tag, text, names against it) in page order, where a text has an empty
    tag, and the names to ignore."""
    parsed, open_tags, against = [], [], ()
    links, words, heading = 0, Counter(), set()
    for m in TOKEN.finditer(page):
        tag = (m[3] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                parsed.append(("", m[0], against))
                if not links:
                    words[against] += len(m[0].split())
            continue
        if tag == "body" and not m[2]:  # also ends a head that isn't closed
            open_tags, against, links = [], (), 0
        parsed.append((tag, "", against))
        if m[2]:
            if any(tag == t for t, _, _ in open_tags):
                while open_tags:
                    name, against, links = open_tags.pop()
                    if name == tag:
                        break
        elif tag not in VOID and not m[4].endswith("/"):
            new = names_against(tag, m[4], open_tags[-1][0] if open_tags else "")
            open_tags.append((tag, against, links))
            against = (*against, *(n for n in dict.fromkeys(new) if n not in against))
            links += tag == "a"
            heading.update(against if tag in ("h1", "main") else new if tag == "article" else ())
    return parsed, misleading(words, heading)


def misleading(words: Mapping[tuple[str, ...], int], heading: set[str]) -> set[str]:
    """Names that cover the article itself, from the number of words outside
    links by the names against them. One with a heading or else the widest goes
    first, so that names inside it are judged by what it sets free."""
    ignored: set[str] = set()
    while True:
        free, covered = 0, Counter()
        for against, n in words.items():
            left = [a for a in against if a not in ignored]
            if not left:
                free += n
            elif ALWAYS not in left:
                covered.update(dict.fromkeys(left, n))
        wide = [a for a, n in covered.items() if n > free * (COVERS_HEADING if a in heading else COVERS)]
        if not wide:
            return ignored
        ignored.add(max(wide, key=lambda a: (a in heading, covered[a])))


def tag_counts(page: str) -> Counter:
    """How often each tag occurs inside (`+tag`) and outside (`-tag`) the main
    content; nothing for a page that doesn't mark it by a single element."""
    tags = [tag for tag, _, _ in parse(page)[0] if tag]
    for label in ("article", "main"):
        ends = [k for k, tag in enumerate(tags) if tag == label]
        if len(ends) == 2:
            return Counter(("+" if ends[0] < k < ends[1] else "-") + tag for k, tag in enumerate(tags))
    return Counter()


@F.pandas_udf(MapType(StringType(), LongType()))
def counted(pages: pd.Series) -> pd.Series:
    return pages.map(lambda p: dict(tag_counts(p or "")))


def learn_costs(pages: DataFrame, column: str = "html", sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """What each HTML tag costs, from at most `sample` pages: the log odds of
    standing outside the content, within LEAST and MOST.

    `take` reads only the first partitions and brings no page to the caller,
    just its counts of known tags, which are few."""
    known = [*BLOCKS, *VOID, "a", "b", "em", "i", "span", "strong", "td", "th", "u"]
    counts = F.map_filter(counted(column), lambda tag, n: F.substring(tag, 2, 100).isin(known))
    seen: Counter = Counter()
    for row in pages.select(counts.alias("tags")).take(sample):
        seen.update(row["tags"])
    return {t: min(MOST, max(LEAST, math.log((seen["-" + t] + 1) / (seen["+" + t] + 1)))) for t in known}


def main_text(page: str | None, costs: Mapping[str, float]) -> str:
    """The text of the page's best-scoring stretch."""
    parsed, ignored = parse(page or "")
    parsed = [(tag, text, not ignored.issuperset(against)) for tag, text, against in parsed]
    best, best_span, score, start = 0.0, (0, 0), 0.0, 0
    for k, (tag, text, out) in enumerate(parsed):
        if out:
            continue
        score += -costs.get(tag, LEAST) if tag else len(text.split())
        if score <= 0:
            score, start = 0.0, k + 1
        elif score > best:
            best, best_span = score, (start, k + 1)
    start, end = best_span
    while start < end and start and parsed[start - 1][0] not in BLOCKS:  # a block is taken whole
        start -= 1
    while start < end < len(parsed) and parsed[end][0] not in BLOCKS:
        end += 1
    blocks = [[]]
    for tag, text, out in parsed[start:end]:
        if tag in BLOCKS:
            blocks.append([])
        elif not out:
            blocks[-1].append(text or " " * (tag in ("br", "td", "th")))
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """pages with their main text in the column text."""
    costs = learn_costs(pages, column)

    @F.pandas_udf(StringType())
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p, costs) for p in batch], dtype=object)

    return pages.withColumn("text", text_of(column))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page with its main text."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
