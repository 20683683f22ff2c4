"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped and every block element becomes a line, except where the markup
says that it is no part of the article: menus, page headers, footers, sidebars,
notices, adverts, forms and reader comments.  Lines weigh as much as they have text
outside links; if an element marks the article, its lines have full weight and others
none.  Sums over a sliding window of lines surge where the article starts and dive
where it ends; all lines with weight from the first to the last are its text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

WINDOW = 3
#: Windows up to this share of the fullest one lie outside the article.
QUIET = 0.1
#: Longer lines weigh no more than this, so that a huge paragraph doesn't make normal ones look quiet.
FULL_LINE = 200

#: Only three attributes of a tag may hold a ``>``, in up to 1000 characters, so that a
#: page full of open quotes takes no longer than others.
MARKUP = re.compile(
    r"""(?xis) <!--.*?(?:-->|\Z) | <(script|style|noscript|template|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)
      ((?: [^>"'] | "[^">]*" | '[^'>]*' )*+ (?: (?: "[^"]{0,1000}" | '[^']{0,1000}' ) (?: [^>"'] | "[^">]*" | '[^'>]*' )*+ ){0,3}+
       | [^>]*) >
    | <[!?/][^>]*>""")
NAMES = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
ARTICLE = {"article", "main"}
WHOLE = {"html", "body", *ARTICLE}
BESIDE = set("head nav header footer aside form menu dialog button select".split())
#: Words in class, id or role that name something beside the article.
BESIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar aside footer "
    "masthead toolbar comment comments disqus respond replies share sharing social related recommended newsletter "
    "subscribe subscription signup login search".split())
#: Words that say nothing about what a named element holds.  ``related-posts`` lies beside
#: the article, ``related-work`` and ``notice-period`` may be part of it.
NEUTRAL_WORDS = set(
    "a area article articles bar block body bottom box btn button buttons card column container content dialog entry form "
    "global group header icons inner item items js left link links list main message mobile page panel placeholder post posts "
    "primary reader right row secondary section site slot sticky text thread title top unit user widget wrap wrapper".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


class Line(NamedTuple):
    text: str
    in_article: bool
    linked: int  # characters that are link text


def beside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than article text."""
    if tag in BESIDE:
        return tag != "header" or not in_article
    if tag in WHOLE or "=" not in attributes:
        return False
    for found in NAMES.findall(attributes):
        for name in found.strip("\"'").split():
            words = {w.lower() for w in WORDS.findall(name)} - NEUTRAL_WORDS
            if words and words <= BESIDE_WORDS:
                return True
    return False


def closed_tags(html: str) -> set[int]:
    """Where elements start that have an end tag."""
    open_at, closed = defaultdict(list), set()
    for found in MARKUP.finditer(html):
        tag = (found[3] or "").lower()
        if tag and not found[2]:
            open_at[tag].append(found.start())
        elif tag and open_at[tag]:
            closed.add(open_at[tag].pop())
    return closed


def page_lines(html: str) -> list[Line]:
    """The lines of a page that its markup doesn't put beside the article.

    An element without an end tag hides nothing, except a paragraph or the head, which
    need none.
    """
    html = html if html.endswith(">") else html + "<br>"  # a tag that never ends is found at once
    closed = closed_tags(html)
    lines, text = [], []
    at = articles = links = linked = 0
    hidden, depth = "", 0

    def end_line():
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            lines.append(Line(joined, articles > 0, linked))
        text.clear()
        linked = 0

    for found in MARKUP.finditer(html):
        if not hidden and found.start() > at:
            text.append(html[at:found.start()])
            linked += links and found.start() - at
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        closes = bool(found[2])
        if hidden:
            if hidden == "p" and tag not in INLINE or hidden == "head" and tag == "body":
                hidden = ""  # its end tag may be left out
            elif tag == hidden:
                depth += -1 if closes else 1
                hidden = hidden if depth else ""
                continue
            else:
                continue
        if tag not in INLINE:
            end_line()
        if tag in ARTICLE:
            articles = max(articles + (-1 if closes else 1), 0)
        elif tag == "a":
            links = not closes
        ends = tag in ("p", "head") or found.start() in closed
        if not closes and tag not in VOID and ends and beside(tag, found[4] or "", articles > 0):
            end_line()
            hidden, depth = tag, 1
    if not hidden:
        text.append(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The article of a page: its lines joined by one space, empty if there is none."""
    lines = page_lines(html or "")
    if any(line.in_article for line in lines):
        weights = [FULL_LINE * line.in_article for line in lines]
    else:
        weights = [min(max(len(x.text) - x.linked, 0), FULL_LINE) for x in lines]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    quiet = QUIET * max(sums, default=0)
    # The article starts with the first full window and ends with the last line of the last one.
    full = [i for i, total in enumerate(sums) if total > quiet]
    inside = slice(full[0], full[-1] + WINDOW) if full else slice(0)
    return " ".join(line.text for line, weight in zip(lines[inside], weights[inside]) if weight)


def extract_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``(row, text)`` for every row of ``pages``; ``row`` holds the columns
    named in ``keep``, all by default.  A NULL page has an empty text."""
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep or pages.columns]).alias("row"), F.col(html).alias("html"))

    def extract(batches):
        for batch in batches:
            found = [main_text(x.as_py()) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.string())], ["row", "text"])

    return rows.mapInArrow(extract, StructType([rows.schema["row"], StructField("text", StringType())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return extract_text(pages, keep=["page_id", "url"]).select(
        "row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
