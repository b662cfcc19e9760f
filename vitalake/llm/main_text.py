"""Main text of web pages: the marked article, or what the host's template leaves.

An article element, or else a main one, is the main text with all containers in
it, whatever it shares with other pages. On pages without either, the template
that pages of a host share is deduced. Every text block has a path (its
containers with their classes). A text that occurs on the same pages as its
path, or on nearly all of them, belongs to the template of the host; pages with
equal blocks count once. What the template leaves is the page's own text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.staging import staged

#: A text on this share of the different pages that have its path is part of the template.
TEMPLATE_SHARE = 0.9
#: Fewer different pages than this do not show a template.
TEMPLATE_PAGES = 3
#: Stands for any text of a path.
WHOLE_PATH = 0

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^\"'<>])*+)>"
    r"|<[!?][^<>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements around which text breaks into blocks.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements that contain others and so make up paths.
_CONTAINERS = frozenset("article aside body div footer form header main nav section table td ul ol".split())
#: Elements, and words in class, id or role, whose content is not part of an article.
_ASIDE = frozenset("nav aside form footer button select dialog menu".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer menu modal nav navbar navigation newsletter notice popup promo related reply share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
#: Elements that hold the article and are never left out for their names.
_FRAMES = frozenset("html body main article".split())
#: First parts of names that tell what an element has or is about, as in "has-sidebar".
_ABOUT = frozenset("about category format has is no not tag tagged topic type with without".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _names_aside(names: str) -> bool:
    """Whether one of the names is that of a menu, an advert or the like."""
    parts = (re.split(r"[^a-z]+", name) for name in names.split())
    return any(p[0] not in _ABOUT and not _ASIDE_WORDS.isdisjoint(p) for p in parts)


def text_blocks(page: str) -> Iterator[tuple[str, str]]:
    """The page's text blocks outside menus, adverts and the like, in order: ``(path, text)``.

    A path is ``article``, ``main`` or nothing, for the element it leads into,
    and a number that stands for the containers on the way.
    White space inside a block is one space and character references are decoded.
    """
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # element, path, left out
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    at = 0

    def block() -> str:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        return text

    for m in _MARKUP.finditer(page):
        if not stack[-1][2]:
            pieces.append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "br":
            pieces.append(" ")
        if name not in _BLOCKS and name not in _ASIDE:
            if not name or name in _VOID or not _NAMES.search(m["attributes"] or "") and not m["close"]:
                continue
        elif text := block():
            yield stack[-1][1], text
        if m["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0) if opened[name] else 0
            if depth and stack[depth][2] != stack[-1][2] and (text := block()):
                yield stack[-1][1], text
            if depth:
                opened.subtract(element for element, _, _ in stack[depth:])
                del stack[depth:]
            continue
        if name in ("p", "li") or name in _VOID:
            if not _NAMES.search(m["attributes"]):
                continue
        names = " ".join("".join(x) for x in _NAMES.findall(m["attributes"])).lower()
        _, path, out = stack[-1]
        in_article = path.startswith(("article", "main"))
        out = out or name in _ASIDE or (name == "header" and not in_article)
        out = out or (name not in _FRAMES and _names_aside(names))
        if name in _CONTAINERS:
            inside = next((kind for kind in ("article", "main") if name == kind or path.startswith(kind)), "")
            path = f"{inside}/{_key(path, name, *re.sub(r'[0-9]+', '', names).split()):x}"
        stack.append((name, path, out))
        opened[name] += 1
    if not stack[-1][2]:
        pieces.append(page[at:])
    if text := block():
        yield stack[-1][1], text


def _key(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode("utf-8", "surrogatepass")) - 2**63


def article_blocks(blocks: list[tuple[str, str]]) -> list[str]:
    """The texts in article elements or, without any, in main ones."""
    for element in ("article", "main"):
        if found := [text for path, text in blocks if path.startswith(element)]:
            return found
    return []


def template_texts(pages: DataFrame) -> DataFrame:
    """``host, template``: keys of the texts, with their paths, that belong to each host's template.

    Pages with a marked article have no need of it and are left out.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                blocks = set(text_blocks(page))
                if article_blocks(list(blocks)):
                    continue
                same = _key(*(part for block in sorted(blocks) for part in block))
                rows += [(host, _key(path), WHOLE_PATH, same) for path in {path for path, _ in blocks}]
                rows += [(host, _key(path), _key(path, text), same) for path, text in blocks]
            yield pd.DataFrame(rows, columns=["host", "path", "text", "page"])

    found = pages.mapInPandas(keys, "host string, path bigint, text bigint, page bigint").distinct()
    # The pages' own texts end here, so what a path has left is as small as the template.
    common = found.groupBy("host", "path", "text").agg(F.count("*").alias("pages")).where(
        F.col("pages") >= TEMPLATE_PAGES
    )
    on_path = F.max("pages").over(Window.partitionBy("host", "path"))  # that of WHOLE_PATH, which counts them all
    return (
        common.withColumn("on_path", on_path)
        .where((F.col("text") != WHOLE_PATH) & (F.col("pages") >= TEMPLATE_SHARE * F.col("on_path")))
        .groupBy("host")
        .agg(F.collect_list("text").alias("template"))
    )


def own_text(page: str, template: set[int]) -> str:
    """The page's main text: its article or else its blocks outside the template, in order."""
    blocks = list(text_blocks(page))
    return "\n".join(article_blocks(blocks) or [text for path, text in blocks if _key(path, text) not in template])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    ``text`` holds the article's blocks joined by line breaks and is empty for a
    page without any; ``n_chars`` counts its characters. Menus, adverts and the
    like are left out, and so is text outside articles that the host repeats on
    its pages. Null html counts as empty, pages without url form one host.
    Repeated rows each get a row; an empty table gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    # Written first, so that their size is known and pages are shuffled only to large ones.
    templates = staged(template_texts(rows.select("host", "html")), "page_templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[str, set[int]] = {}
            texts = []
            for host, page, template in zip(batch["host"], batch["html"], batch["template"]):
                if host not in known:
                    known[host] = set() if template is None else set(template.tolist())
                texts.append(own_text(page, known[host]))
            out = pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts})
            yield out.assign(n_chars=[len(t) for t in texts])

    return (
        rows.join(templates, "host", "left")
        .select("page_id", "url", "host", "html", "template")
        .mapInPandas(extract, "page_id bigint, url string, text string, n_chars bigint")
    )
