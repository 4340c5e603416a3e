"""Main text of web pages by the text that lies on each root-to-leaf tag path.

Menus, adverts and footers put short, unpunctuated strings on their paths;
articles put long, punctuated ones on theirs. Per page and path, text length
and punctuation are added up, smoothed over neighbouring paths and fused into
one score. The articles around the well-scored paths are the main text; a page
without article elements has it in the element that holds all these paths.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.llm.batches import add_columns

# Possessive, and a "<" outside quotes ends the try, so that broken markup is not read again and again.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/><]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+|[^<>]*+)>|<[!?][^<>]*+>""",
    re.S,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style noscript template textarea title iframe svg".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr br".split()
)
# Elements that are hardly ever part of an article, and names in class, id or role that say the same.
ASIDE = set("nav footer aside form button select dialog menu head".split())
_ASIDE_WORD = (
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|"
    r"sidebar|signup|social|sponsored|subscribe|toolbar|widget)"
)
# Words that only say where or in what form such a part stands; "has-sidebar" is no sidebar.
_PLACE = (
    r"(?:site|page|post|main|top|bottom|left|right|primary|secondary|area|bar|box|buttons?|container|form|"
    r"items?|links?|list|posts|section|text|wrapper|[0-9]+)"
)
ASIDE_NAMES = re.compile(
    rf"(?<!\S)(?:{_PLACE}[_-]+)*{_ASIDE_WORD}(?:[_-]+(?:{_ASIDE_WORD}|{_PLACE}))*(?!\S)", re.I)
# These never hold the article, however long their text is.
NEVER_MAIN = re.compile(r"comment|replies|disqus", re.I)
# What closes an open element of the same group without an end tag.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# The path of a text, the text, and the elements around it that look like no article.
Block = tuple[tuple[str, ...], str, tuple[str, ...]]
PUNCTUATION = re.compile(r"[.,;:!?…。、，؟।]")


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, each with its path of block elements.

    The third part names the elements around it that look like no article.
    Text that can't be one, such as that of menus, is left out.

    Path steps are numbered tags, such as ``div3`` for the third element of
    the page if it is a div, so that a path names one element.
    """
    found: list[Block] = []
    stack: list[tuple[str, str, tuple[str, ...] | None]] = []  # tag, numbered tag, elements aside
    text: list[str] = []
    done = count = 0

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        aside = stack[-1][2] if stack else ()
        if words and aside is not None:
            found.append((tuple(step for tag, step, _ in stack if tag not in INLINE), words, aside))

    def close(depth: int) -> None:
        if any(tag not in INLINE for tag, _, _ in stack[depth:]):
            flush()
        del stack[depth:]

    def read(piece: str) -> None:
        if stack and stack[-1][0] == "head" and piece.strip():
            close(len(stack) - 1)  # a head holds no text, so its end tag was left out
        text.append(piece)

    token = TOKEN.search(page)
    while token:
        read(page[done : token.start()])
        done = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            pass
        elif token[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, done)
            done = end.end() if end else len(page)
        elif tag in VOID:
            text.append(" ")
            if tag == "hr":
                flush()
        else:
            if stack and stack[-1][0] == "head":
                close(len(stack) - 1)
            if tag not in INLINE:
                flush()
                if stack and (same := CLOSES.get(tag)):
                    depth = len(stack) - 1
                    while depth >= 0 and stack[depth][0] in INLINE:
                        depth -= 1
                    if depth >= 0 and stack[depth][0] in same:
                        close(depth)
            count += 1
            named = token[3] and " ".join(v for a in ATTRIBUTE.findall(token[3]) for v in a if v)
            top = tag == "header" and not any(t in ("article", "main") for t, _, _ in stack)
            step, aside = f"{tag}{count}", stack[-1][2] if stack else ()
            if aside is not None and tag not in INLINE and tag not in ("html", "body", "article", "main"):
                names = " ".join(ASIDE_NAMES.findall(named)) if named else ""
                if tag in ("nav", "footer", "head") or NEVER_MAIN.search(names):
                    aside = None
                elif tag in ASIDE or top or names:
                    aside = (*aside, step)
            stack.append((tag, step, aside))
        token = TOKEN.search(page, done)
    read(page[done:])
    flush()
    return found


def article_around(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the outermost article element, or else of the main element; empty without one."""
    for tag in ("article", "main"):
        for depth, step in enumerate(path):
            if step.rstrip("0123456789") == tag:
                return path[: depth + 1]
    return ()


def without_asides(found: list[Block]) -> list[tuple[tuple[str, ...], str]]:
    """The blocks outside elements that look like no article.

    An element that holds most of the page's punctuated text is the article or
    surrounds it, whatever its name. Beside an article element it isn't.
    """
    held: dict[str, int] = defaultdict(int)
    total = 0
    known = False
    for path, words, aside in found:
        if PUNCTUATION.search(words):
            total += len(words)
            known = known or (not aside and bool(article_around(path)))
            for step in aside:
                held[step] += len(words)
    main = {step for step, size in held.items() if 2 * size > total}

    def belongs(path: tuple[str, ...], aside: tuple[str, ...]) -> bool:
        article = article_around(path)
        beside = known and not (article and aside[0] in path[len(article) :])
        return main.issuperset(aside) and not beside

    return [(path, words) for path, words, aside in found if not aside or belongs(path, aside)]


def main_text(page: str | None) -> str:
    """The article's blocks joined by line breaks; empty if the page has no text."""
    found = without_asides(blocks(page or ""))
    if not found:
        return ""
    length: dict[tuple[str, ...], float] = defaultdict(float)
    marks: dict[tuple[str, ...], float] = defaultdict(float)
    nodes: dict[tuple[str, ...], int] = defaultdict(int)
    for path, words in found:
        plain = tuple(re.sub(r"\d+\Z", "", step) if step[-1:].isdigit() and step[0] != "h" else step
                      for step in path[-1:])
        parent = path[:-1] + plain  # siblings of one kind share their path
        length[parent] += len(words)
        marks[parent] += len(PUNCTUATION.findall(words))
        nodes[parent] += 1
    paths = list(length)
    ratio = np.array([length[p] / nodes[p] * (1 + marks[p] / nodes[p]) for p in paths])
    padded = np.pad(ratio, 1, mode="edge")
    smooth = 0.25 * padded[:-2] + 0.5 * padded[1:-1] + 0.25 * padded[2:]
    fused = np.sqrt(ratio * smooth) * np.array([length[p] for p in paths])
    chosen = [p for p, s in zip(paths, fused) if s >= 0.1 * fused.max()]
    best = paths[int(fused.argmax())]
    titles = [i for i, (path, _) in enumerate(found) if any(step.startswith("h1") for step in path)]
    if article_around(best):
        roots = {article_around(path) for path in chosen} - {()}
    else:
        root = tuple(os.path.commonprefix([path[:-1] for path in chosen]))
        start = next(i for i, (path, _) in enumerate(found) if path[: len(root)] == root)
        for i in [i for i in titles if i < start][-1:]:  # an element with the headline holds all sections
            wider = tuple(os.path.commonprefix([root, found[i][0][:-1]]))
            if wider and not wider[-1].startswith(("html", "body")):
                root = wider
        roots = {root}
    kept = [any(path[: len(root)] == root for root in roots) for path, _ in found]
    if not any(kept[i] for i in titles):  # the headline can stand before the element with the text
        for i in [i for i in titles if i < kept.index(True)][-1:]:
            kept[i] = True
    return "\n".join(words for (_, words), keep in zip(found, kept) if keep)


def extract_text(pages: DataFrame, html_col: str = "html", drop=()) -> DataFrame:
    """Add ``text``, the main text of every whole page; NULL and empty pages have an empty one."""
    added = T.StructType([T.StructField("text", T.StringType())])
    return add_columns(pages, html_col, added, lambda: lambda t: [[main_text(x) for x in t]], drop)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its number of characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, drop=["html"]).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
