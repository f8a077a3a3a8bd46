"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to one line per block element. Lines of page furniture (menus, page
headers, footers, sidebars, notices, adverts, forms, reader comments) and text that is
only links weigh nothing. Sums of text length over a sliding window of lines show where
the text surges up from nothing and where it dives back; the lines between are a stretch.
An article that the page marks outside its furniture is a stretch of its own and weighs
more. Stretches that hold little beside the heaviest one are left out at both ends, and
around an article also between.

Class names such as ``has-sidebar`` also stand on wrappers of the whole page, so an element
is never furniture by its attributes if it holds most of the page's text and the place where
the main text begins: the first article, ``<main>`` or top heading. Reader comments may be
longer than their article, but they come after that place.

Defined results: a null, empty or text-free page gives an empty text; an element that is
never closed counts as ordinary markup, and a tag that is never closed as text; line breaks and
table cells separate words.
"""

import re
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.batches import text_function
from barforge.sources.tables import read_table

WINDOW = 3
LEAST_SHARE = 0.2
ARTICLE_WEIGHT = 3

#: Elements whose content is never text of the page.
SILENT = set("script style noscript template iframe object svg canvas head title audio video".split())
#: Elements that hold page furniture; a header counts only outside the article, a form
#: only if it doesn't hold most of the page's text.
FURNITURE = set("nav aside footer button select textarea dialog menu".split())
#: Words in class, id or role attributes that mark furniture.
MARKS = set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr
    notice notices alert sidebar menu menus nav navbar navigation breadcrumb breadcrumbs footer comment comments
    replies disqus newsletter subscribe signup popup modal overlay social share sharing related widget widgets
    toolbar masthead complementary contentinfo""".split()
)
COMMENTS = {"comment", "comments", "replies", "disqus"}
BLOCKS = set(
    """address article blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
    h5 h6 header hr html li main nav ol p pre section summary table tbody thead tfoot tr ul aside""".split()
)
SPACES = {"br", "td", "th"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^'"<>]++|"[^"]*"|'[^']*')*+)>""", re.DOTALL
)
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "textarea", "title")}
_MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)


def _tokens(html: str) -> list[tuple]:
    """Text and tags in page order: ``("", text)``, ``("open", name, attributes)``, ``("close", name)``."""
    out, at, never_closed = [], 0, set()
    while match := _TAG.search(html, at):
        if match.start() > at:
            out.append(("", html[at:match.start()]))
        at = match.end()
        if not match[2]:
            continue
        name = match[2].lower()
        if match[1]:
            out.append(("close", name))
        elif name in _RAW_END:
            end = None if name in never_closed else _RAW_END[name].search(html, at)
            if end:
                at = end.end()
            else:
                never_closed.add(name)
        else:
            out.append(("open", name, match[3]))
    if at < len(html):
        out.append(("", html[at:]))
    return out


def _ends(tokens: list[tuple]) -> dict[int, int]:
    """For every opening tag that is closed, the index of its closing tag."""
    ends, open_tags = {}, {}
    for k, token in enumerate(tokens):
        if token[0] == "open" and token[1] not in VOID:
            open_tags.setdefault(token[1], []).append(k)
        elif token[0] == "close" and open_tags.get(token[1]):
            ends[open_tags[token[1]].pop()] = k
    return dict(sorted(ends.items()))


def _words(attributes: str) -> set[str]:
    return {w for m in _MARKED.finditer(attributes) for w in re.split("[^a-z]+", m[1].lower())}


def _is_furniture(name: str, attributes: str, in_article: bool, most: bool) -> bool:
    """``most``: the element holds most of the page's text and the beginning of the main text."""
    if name in SILENT or name in FURNITURE or name == "header" and not in_article:
        return True
    if most or name in ("html", "body", "article", "main"):
        return False
    words = _words(attributes)
    return name == "form" or bool(words & MARKS) or "header" in words and not in_article or bool(_HIDDEN.search(attributes))


def _text_before(tokens: list[tuple], ends: dict[int, int]) -> list[int]:
    """For every token, the characters of text before it, without silent elements and links."""
    before, total, silent = [], 0, -1
    for k, token in enumerate(tokens):
        before.append(total)
        if token[0] == "" and k > silent:
            total += len(token[1].strip())
        elif token[0] == "open" and k in ends and (token[1] in SILENT or token[1] == "a"):
            silent = max(silent, ends[k])
    return [*before, total]


def _wrappers(tokens: list[tuple], ends: dict[int, int]) -> set[int]:
    """The elements that hold most of the page's text and the place where the main text begins.

    On a page without any landmark, that is an element with hardly any text before it. In an
    element marked for comments, articles may be comments too and are no landmarks.
    """
    before = _text_before(tokens, ends)
    first = {name: next((k for k in ends if tokens[k][1] == name), None) for name in ("article", "main", "h1")}

    def begins(k: int) -> bool:
        landmarks = [at for name, at in first.items() if at is not None and (name != "article" or not _words(tokens[k][2]) & COMMENTS)]
        return any(k < at < ends[k] for at in landmarks) if landmarks else 20 * before[k] < before[-1]

    return {k for k in ends if 2 * (before[ends[k]] - before[k]) > before[-1] and begins(k)}


def lines_of(html: str) -> list[tuple[str, int, int]]:
    """Lines with their weights and the number of the article that holds them (0: none).

    Furniture leaves an empty line. ``<main>`` counts as the article of a page without one.
    """
    tokens = _tokens(html)
    ends = _ends(tokens)
    wrappers = _wrappers(tokens, ends)
    lines: list[tuple[str, int, dict[str, int]]] = []
    parts: list[str] = []
    inside = {"article": (0, -1), "main": (0, -1)}
    weight, links, k = 0, 0, 0

    def add(text: str, weight: int):
        lines.append((text, weight, {name: own if k <= end else 0 for name, (own, end) in inside.items()}))

    def close_line():
        nonlocal weight
        if text := " ".join("".join(parts).split()):
            add(text, weight)
        parts.clear()
        weight = 0

    while k < len(tokens):
        kind, value = tokens[k][:2]
        if kind == "":
            text = unescape(value)
            parts.append(text)
            weight += 0 if links else len(text.strip())
        elif kind == "open" and k in ends and _is_furniture(
            value, tokens[k][2], any(k <= end for _, end in inside.values()), k in wrappers
        ):
            close_line()
            add("", 0)
            k = ends[k]
        else:
            if value in BLOCKS:
                close_line()
            elif value in SPACES:
                parts.append(" ")
            if value == "a":
                links = int(kind == "open" and k in ends)
            if kind == "open" and k in ends and value in inside and k > inside[value][1]:
                inside[value] = k + 1, ends[k]
        k += 1
    close_line()
    name = "article" if any(text and own["article"] for text, _, own in lines) else "main"
    return [(text, len(text) if own[name] else weight, own[name]) for text, weight, own in lines]


def _stretches(weights: list[int]) -> list[tuple[int, int, int]]:
    """Weight, first line and end of every stretch between a surge and a dive."""
    sums = [sum(weights[max(0, i - WINDOW + 1):i + 1]) for i in range(len(weights))]
    found, surge = [], None
    for i, (total, own) in enumerate(zip([*sums, 0], [*weights, 0])):
        if surge is None and own:
            surge = i
        elif surge is not None and not total:
            dive = max(j for j in range(surge, i) if weights[j]) + 1
            found.append((sum(weights[surge:dive]), surge, dive))
            surge = None
    return found


def main_text(html: str) -> str:
    """The kept lines, joined by blank lines."""
    lines = lines_of(html)
    stretches, start = [], 0
    for article, group in groupby(lines, key=lambda line: line[2]):
        weights = [weight for _, weight, _ in group]
        if article:
            stretches.append((ARTICLE_WEIGHT * sum(weights), start, start + len(weights)))
        else:
            stretches += [(weight, start + surge, start + dive) for weight, surge, dive in _stretches(weights)]
        start += len(weights)
    heaviest = max(stretches, default=(0, 0, 0))
    if not heaviest[0]:
        return ""
    kept = [(surge, dive) for weight, surge, dive in stretches if weight >= LEAST_SHARE * heaviest[0]]
    if not lines[heaviest[1]][2]:
        kept = [(kept[0][0], kept[-1][1])]
    return "\n\n".join(text for surge, dive in kept for text, _, _ in lines[surge:dive] if text)


def text_column(spark: SparkSession):
    """Column function: html to ``struct<text string>``."""
    return text_function(
        spark, lambda pages: {"text": [main_text(p) for p in pages]}, "text string", {"text": pa.string()}
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page. Columns: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, data_dir, "pages")
    pages = pages.select("page_id", "url", text_column(spark)("html")["text"].alias("text"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
