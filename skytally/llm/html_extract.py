"""Main text of web pages by the ratios of text and punctuation per tag path."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.words import text_slices

#: Elements whose content is never text of the page.
HIDDEN = frozenset(
    "script style noscript template svg annotation annotation-xml foreignobject iframe object canvas video audio select textarea "
    "button title".split()
)
#: Elements whose text is raw up to their own end tag.
RAW = frozenset("script style textarea title iframe noscript".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end blocks of text; all others are part of the text around them.
BLOCKS = frozenset(
    "html head body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary hgroup header footer nav aside form fieldset legend menu dialog "
    "center search".split()
)
#: Block elements that hold other things than the article.
ASIDE = frozenset("nav aside footer form fieldset menu dialog search".split())
#: Words in a class, id or role that mark such things.
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice "
    "alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar widget related recommended share sharing "
    "social newsletter subscribe signup login search comment comments reply replies disqus footer pagination pager "
    "complementary contentinfo".split()
)
#: Elements that are text of their own. Their names say what they look like, not that they are no part of the article.
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote figcaption".split())
#: Words that may stand beside such a mark in an id. Other ids inside an article are made from its headings.
PLACES = frozenset("section box block area list wrapper wrap container bar panel inner outer buttons links top bottom".split())
#: Those of them that can outgrow the article or hold articles of their own.
FIRM = frozenset("nav aside footer header menu search comment comments reply replies disqus related recommended".split())
#: So many links in a row with nothing but separators between them are a menu.
MENU_LINKS = 3
#: Elements that the start of another one ends, up to the given containers.
_ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|[^<]++|<""", re.S
)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"\w")
_PUNCTUATION = re.compile(r"""[.,;:!?…。，、！？；：]""")

#: Weights that smooth the ratios of neighbouring blocks.
_SMOOTH = np.exp(-0.5 * np.arange(-2, 3) ** 2)
#: Share of the page's mean ratio, weighted by text, from which on a path counts as content.
THRESHOLD = 0.5


@dataclass
class Aside:
    """An element that by its names holds other things than the article, and what it really holds."""

    firm: bool
    main: int = 0
    landmarks: int = 0
    running: int = 0

    def holds_article(self, page: Aside) -> bool:
        """Whether the names mislead: around a main, all articles or most of the page's running text."""
        if self.main or self.firm:
            return self.main > 0
        return 0 < page.landmarks == self.landmarks or 2 * self.running > page.running


def _aside(tag: str, attributes: str, inside: tuple[str, ...]) -> Aside | None:
    if tag in {"html", "body", "article", "main"}:
        return None
    names = {tag} if tag in ASIDE or (tag == "header" and not {"article", "main"} & set(inside)) else set()
    if attributes and tag not in TEXTS:
        for kind, *value in _MARKS.findall(attributes):
            words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", "".join(value)).lower())) - {""}
            if kind.lower() != "id" or not {"article", "main"} & set(inside) or words <= ASIDE_WORDS | PLACES:
                names |= ASIDE_WORDS & words
    return Aside(bool(names & FIRM)) if names else None


def blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """Blocks of visible text with their tag paths, in page order, without menus, adverts and the like.

    Open tags are closed as browsers do: a block ends an open paragraph, a list item the one before.
    A hidden element without an end tag ends with the block around it, or where an article begins.
    Rows of bare links without punctuation are menus, whatever their names, on a page that holds more than those.
    """
    found: list[tuple[tuple[str, ...], tuple[Aside, ...], str]] = []
    links: list[int] = []  # of each block found, if it holds nothing else
    stack: list[tuple[str, tuple[Aside, ...]]] = []  # tag, and the asides that it is or lies in
    hidden: list[tuple[str, int]] = []  # tag, and the number of blocks around it
    page = Aside(False)
    text: list[str] = []
    in_link, counted, linked, plain = False, False, 0, False  # link open and counted, links in this block, words outside them
    at = 0

    def flush() -> None:
        nonlocal linked, plain
        if text:
            if whole := " ".join(unescape("".join(text)).split()):
                around = stack[-1][1] if stack else ()
                found.append((tuple(t for t, _ in stack), around, whole))
                links.append(0 if plain or _PUNCTUATION.search(whole) else linked)
                if _PUNCTUATION.search(whole):
                    for each in (page, *around):
                        each.running += len(whole)
            text.clear()
        linked, plain = 0, False

    def close(depth: int) -> None:
        del stack[depth:]
        while hidden and hidden[-1][1] > depth:
            hidden.pop()

    while match := _TOKEN.match(html, at):
        at = match.end()
        end, tag, attributes = match.group(1, 2, 3)
        if tag is None:
            if not hidden and (match[0] == "<" or match[0][0] != "<"):
                text.append(match[0])
                if not in_link:
                    plain = plain or _WORD.search(unescape(match[0])) is not None
                elif not match[0].isspace():
                    linked += not counted
                    counted = True
            continue
        tag = tag.lower()
        if tag == "a":
            in_link, counted = not end, False
        if not end and tag in RAW:
            ending = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = ending.end() if ending else len(html)
        elif tag in HIDDEN:
            if not end:
                if not attributes.endswith("/"):
                    hidden.append((tag, len(stack)))
            elif opened := [k for k, (t, _) in enumerate(hidden) if t == tag]:
                del hidden[opened[-1] :]
        elif tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br":
                text.append(" ")
        elif tag in BLOCKS:
            flush()
            names = [t for t, _ in stack]
            if end:
                if tag in names:
                    close(len(names) - 1 - names[::-1].index(tag))
                continue
            if tag in {"article", "main"} or (hidden and hidden[-1][0] == "svg"):
                hidden.clear()
            if "p" in names:
                close(names.index("p"))
            ends, within = _ENDED_BY.get(tag, ((), ()))
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in within:
                    break
                if stack[k][0] in ends:
                    close(k)
                    break
            around = stack[-1][1] if stack else ()
            if tag in {"article", "main"}:
                for each in (page, *around):
                    each.landmarks += 1
                    each.main += tag == "main"
            aside = _aside(tag, attributes, tuple(t for t, _ in stack))
            stack.append((tag, (*around, aside) if aside else around))
    flush()
    menus = _menus([(path, text) for path, _, text in found], links)
    return [
        (path, text)
        for (path, around, text), menu in zip(found, menus, strict=True)
        if not menu and "head" not in path and all(a.holds_article(page) for a in around)
    ]


def _menus(found: list[tuple[tuple[str, ...], str]], links: list[int]) -> list[bool]:
    """Whether each block belongs to a run of blocks on one path that hold nothing but several links.

    Headings and table cells never do, nor does a list that the text before it announces with a colon.
    """
    out: list[bool] = []
    before = ""
    for (path, bare), run in groupby(zip(found, links, strict=True), key=lambda b: (b[0][0], b[1] > 0)):
        held = list(run)
        menu = bare and sum(n for _, n in held) >= MENU_LINKS and not before.endswith(":") and not (TEXTS | {"td", "th"}) & set(path)
        out += [menu] * len(held)
        before = held[-1][0][1]
    return [False] * len(out) if all(out) else out


def _common(root: tuple[str, ...], paths: list[tuple[str, ...]]) -> tuple[str, ...]:
    """The innermost element at or around `root` that holds all the paths."""
    for path in paths:
        while path[: len(root)] != root:
            root = root[:-1]
    return root


def main_text(html: str | None) -> str:
    """The article of a page as blocks joined by an empty line; "" for a page without text.

    Each tag path has two ratios: text length and punctuation marks, both per block on that path.
    Smoothed along the page and multiplied, they single out the paths of running text. All blocks
    under the element that holds those paths are the article, so that headings, lists and one-word
    paragraphs stay. It reaches no further than the outermost article or main around the longest
    path, and takes in the title there if it has none of its own.
    """
    found = blocks(html or "")
    if not found:
        return ""
    sizes, marks, counts = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text in found:
        sizes[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        counts[path] += 1
    ratios = np.array([[sizes[p] / counts[p], (marks[p] + 1) / counts[p]] for p, _ in found])
    weights = np.convolve(np.ones(len(found)), _SMOOTH)[2:-2]
    smooth = np.stack([np.convolve(r, _SMOOTH)[2:-2] / weights for r in ratios.T])
    fused = dict.fromkeys(sizes, 0.0)
    for (path, _), score in zip(found, np.sqrt(smooth[0] * smooth[1]), strict=True):
        fused[path] += score / counts[path]
    least = THRESHOLD * sum(fused[p] * sizes[p] for p in sizes) / sum(sizes.values())
    content = [p for p in sizes if fused[p] >= least]
    best = max(content, key=lambda p: (sizes[p], fused[p]))
    outer = next((best[: i + 1] for i, tag in enumerate(best) if tag in {"article", "main"}), ())
    inner = max((i + 1 for i, tag in enumerate(best) if tag in {"article", "main"}), default=len(best) - 1)
    root = _common(best[:inner], [p for p in content if p[: len(outer)] == outer])
    if outer and not any(p[: len(root)] == root and p[-1] == "h1" for p in sizes):
        root = _common(root, [p for p in sizes if p[: len(outer)] == outer and p[-1] == "h1"])
    return "\n\n".join(text for path, text in found if path[: len(root)] == root)


def extract(pages: DataFrame, html_col: str = "html", *, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns `keep` of every page, its main `text`, and `n_chars`, the text's code points.

    Null or empty html gives an empty text. Broken markup is read as far as it goes.
    """
    rows = pages.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.coalesce(F.col(html_col), F.lit("")).alias("text"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            texts = [main_text(x) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=batch.schema.names)

    return rows.mapInArrow(extracted, rows.schema).select(
        *[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], "text", F.char_length("text").cast("long").alias("n_chars")
    )
