"""Main text of web pages by the container that the pages of a host agree on.

Each page scores its containers by the running text they hold, and votes for the best one as a *path*: the
tags and classes from the root down, without numbers. The votes of a host's pages are added up in Spark, and
every page is then read again at its host's winning path. A page that lacks this path, or has article text beside
it, keeps its own choice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

#: Elements that never hold article text.
_DROPPED = frozenset("nav header footer aside form menu dialog button select option textarea title head script style "
                     "noscript template iframe object svg canvas audio video map".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style noscript template iframe textarea title svg".split())
#: Names of adverts, consent banners and reader comments, which are no article however long they are.
_FOREIGN = (r"ads?|adslots?|adunits?|adsbygoogle|adverts?|advertisements?|advertising|sponsors?|sponsored|promoted|taboola|outbrain|"
            r"cookies?|consent|gdpr|comments?|commentlist|replies|respond|disqus")
#: Names of what surrounds an article. Page layouts use some of them for the article's own container too.
_AROUND = (r"promos?|banners?|nav|navbar|navigation|menus?|breadcrumbs?|sidebars?|side|widgets?|footers?|headers?|masthead|"
           r"notices?|alerts?|popups?|modal|overlay|newsletters?|subscribe|subscription|signup|login|share|sharing|social|"
           r"related|recommended|pagination|pager|search|contentinfo|complementary")
#: What may stand beside them in a name: ``site-footer`` is a footer, but ``has-sidebar`` is no sidebar.
_NEUTRAL = (r"site|global|page|top|bottom|left|right|main|primary|secondary|inner|outer|inline|mobile|desktop|google|users?|readers?|area|bar|box|"
            r"block|container|content|wrap|wrapper|holder|slot|unit|zone|region|section|module|panel|rail|group|row|column|thread|feed|form|item|"
            r"list|links?|buttons?|posts|articles|[\dx]+")


def _whole_name(words: str, beside: str) -> re.Pattern:
    return re.compile(rf"(?:(?:{beside})[_-]+)*(?:{words})(?:[_-]+(?:{words}|{beside}))*", re.I)


_FOREIGN_NAME = _whole_name(_FOREIGN, f"{_AROUND}|{_NEUTRAL}")
_AROUND_NAME = _whole_name(_AROUND, _NEUTRAL)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset("html body article main section div td table tbody tr center".split())
#: Elements that do not interrupt a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_ARTICLES = ("article", "main")

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S)
_NAMES = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_DIGITS = re.compile(r"\d+")
_LETTER = re.compile(r"\w")
#: Where a word begins in a name like ``adSlot``.
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _surroundings(name: str, rest: str) -> str | None:
    """``"foreign"`` or ``"around"`` if the element's names say so.

    Ids of headings and sections name their topic; only a section of reader comments is known by its id.
    """
    found = None
    for m in _NAMES.finditer(rest):
        labels = (m[2] or m[3] or m[4] or "").split()
        if m[1].lower() == "id" and (name in _HEADINGS or name == "section"):
            labels = labels if name == "section" and labels == ["comments"] else []
        for label in labels:
            label = _HUMP.sub("-", label)
            if _FOREIGN_NAME.fullmatch(label):
                return "foreign"
            if _AROUND_NAME.fullmatch(label):
                found = "around"
    return found


def _marked_parts(html: str) -> Iterator[tuple[tuple[str, ...], bool, str, tuple]]:
    """``(path, in_link, text, marks)`` of every piece of text that may be the article's; a block's border is a space.

    ``marks`` has the position and path of each element around the text that is named like surroundings.
    """
    open_tags: list[tuple[str, bool, tuple[str, ...], tuple]] = []     # tag, whether dropped, path and marks outside it
    dropped, links, headline, at, length = 0, 0, False, 0, len(html)
    path: tuple[str, ...] = ()
    marks: tuple = ()
    while at < length:
        token = _TOKEN.search(html, at)
        end = token.start() if token else length
        if end > at and not dropped:
            yield path, links > 0 and not headline, unescape(html[at:end]), marks
        if not token:
            return
        at = token.end()
        closing, name, rest = token.group(1, 2, 3) if token[2] else token.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name == "a":
            links = 0 if closing else 1
        elif name == "h1":
            headline = not closing
        if name not in _INLINE and not dropped:
            yield path, False, " ", marks
        if closing:
            if any(tag == name for tag, *_ in open_tags):
                while True:
                    tag, was_dropped, path, marks = open_tags.pop()
                    dropped -= was_dropped
                    if tag == name:
                        break
            continue
        if name in _RAW and not rest.endswith("/"):
            close = re.compile(f"</{re.escape(name)}[^>]*+>", re.I).search(html, at)
            at = close.end() if close else length
            continue
        own_header = name == "header" and any(map(_is_article, path))      # it has the headline
        kind = "foreign" if name in _DROPPED and name != "form" and not own_header else None
        if not kind and name not in ("html", "body"):
            kind = (_surroundings(name, rest) if rest else None) or ("around" if name == "form" else None)
        if kind and (rest.endswith("/") or name in ("img", "input", "br", "hr", "meta", "link")):
            continue
        if kind or name in _CONTAINERS:
            open_tags.append((name, kind == "foreign", path, marks))
        if kind == "foreign":
            dropped += 1
        elif kind:
            marks = (*marks, (at, path))
        if name in _CONTAINERS:
            classes = next((m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(rest) if m[1].lower() == "class"), "") if rest else ""
            # Articles side by side are one text, whatever their classes.
            path = (*path, name if name in _ARTICLES else ".".join([name, *sorted(_DIGITS.sub("", classes).split())]))


def _is_article(step: str) -> bool:
    return step.split(".")[0] in _ARTICLES


def _running(in_link: bool, text: str) -> int:
    """Characters of running text; links and mere separators have none."""
    return 0 if in_link or not _LETTER.search(text) else len(text.strip())


def _text_parts(html: str) -> list[tuple[tuple[str, ...], bool, str]]:
    """``(path, in_link, text)`` of every piece of text outside the surroundings.

    An element that is only named like surroundings stays if it holds most of the page's running text, unless an
    article stands beside it.
    """
    parts = list(_marked_parts(html))
    if not any(marks for *_, marks in parts):
        return [part[:3] for part in parts]
    held: dict[tuple, int] = {}
    total, article = 0, False
    for path, in_link, text, marks in parts:
        size = _running(in_link, text)
        total += size
        for mark in marks:
            held[mark] = held.get(mark, 0) + size
        article = article or (size > 0 and not marks and any(map(_is_article, path)))
    stays = {mark for mark, size in held.items() if 2 * size > total and (not article or any(map(_is_article, mark[1])))}
    return [part[:3] for part in parts if stays.issuperset(part[3])]


def _best(parts: list[tuple[tuple[str, ...], bool, str]]) -> tuple[tuple[str, ...], int] | None:
    inside: dict[tuple[str, ...], int] = {}
    total = 0
    for path, in_link, text in parts:
        size = _running(in_link, text)
        if size:
            total += size
            for depth in range(len(path) + 1):
                inside[path[:depth]] = inside.get(path[:depth], 0) + size
    if not inside:
        return None

    def merit(path: tuple[str, ...]) -> tuple:
        named = bool(path) and _is_article(path[-1]) and 2 * inside[path] >= total
        return named, inside[path], len(path)
    best = max(sorted(inside), key=merit)
    return best, inside[best]


def best_path(html: str | None) -> tuple[str, int] | None:
    """The path of the container that holds the page's article, and the characters of running text in it.

    That is the ``article`` or ``main`` with the most running text, if it is half of the page's, or else the innermost
    container with all of it: a headline or lead may stand beside the container of the body.
    """
    best = _best(_text_parts(html or ""))
    return ("/".join(best[0]), best[1]) if best else None


def text_at(html: str | None, path: str | None) -> str:
    """The page's text under ``path``; under its own best path where it has none or no text there.

    The page's own path also counts where ``path`` is no ``article`` or ``main`` and would leave out a part of it.
    """
    parts = _text_parts(html or "")
    steps = tuple(path.split("/")) if path else ()
    if steps and not _is_article(steps[-1]):
        own = (_best(parts) or (steps,))[0]
        if own[:len(steps)] != steps:
            steps = own
    text = _joined(parts, steps)
    if not text and steps:
        text = _joined(parts, (_best(parts) or ((),))[0])
    return text


def _joined(parts: list[tuple[tuple[str, ...], bool, str]], steps: tuple[str, ...]) -> str:
    return " ".join("".join(text if p[:len(steps)] == steps else " " for p, _, text in parts).split())


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [best_path(html.as_py()) or (None, 0) for html in batch["html"]]
        yield pa.record_batch([batch["host"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())],
                              names=["host", "path", "size"])


def _texts(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_at(html.as_py(), path.as_py()) for html, path in zip(batch["html"], batch["path"])]
            yield pa.record_batch([*(batch[c] for c in names), pa.array(texts, pa.string())], names=[*names, "text"])
    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` per row of ``pages(page_id, url, html)``.

    The text is that of the article, without menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments. Character references are decoded, and blocks are joined by one space, as is
    white space within them. Null, empty and text-free pages give an empty text. Pages without a readable URL vote
    together. Every page has a vote of the same weight, whatever its length; ties go to the path with more text,
    then to the first by name. Repeated rows stay; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    votes = (rows.select("host", "html").mapInArrow(_votes, "host string, path string, size bigint").filter("path is not null")
                 .groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"), F.sum("size").alias("size")))
    winners = stored(votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("pages"), -F.col("size"), "path")).alias("path")), "host-paths")
    kept = rows.join(winners, "host", "left").select("page_id", "url", "html", "path")
    types = pages.select("page_id", "url").schema
    texts = kept.mapInArrow(_texts(["page_id", "url"]), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in types) + ", text string")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark, base_dir: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    from tessera.session import read_table

    return extract_main_text(read_table(spark, base_dir, "pages"))
