"""Main text of web pages by tag-path ratios.

Article text sits in few tag paths (the elements from the root down to a block of
text) that hold much text and punctuation; menus and notices spread little text
over many blocks.  Both ratios are summed up by path, smoothed over the page,
multiplied, and thresholded.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""", re.S)

#: Elements within a line: they don't end a block of text and are no part of a path.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
SKIPPED = frozenset("script style noscript template head title nav footer aside button select textarea iframe svg menu dialog".split())
#: All that may stand in a head: anything else ends it, as its closing tag may be left out.
IN_HEAD = frozenset("title meta link base style script noscript template".split())
#: An element opened here ends an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in class, id or role that suggest parts around an article.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|side|menu|nav\w*|breadcrumbs?|header|masthead|footer|"
    r"comments?|replies|disqus|share|sharing|social|related|recommend\w*|widget|pagination|pager|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
_COMMENTS = re.compile(r"(?:^|[_-])(?:comments?|replies|disqus)(?:$|[_-])", re.I)
#: Headers that belong to an article by their name.
_OWN_HEADER = re.compile(r"(?:^|[_-])(?:entry|post|article|story|content)[_-]+header(?:$|[_-])", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?。，、！？]")


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    #: For each element around the block that may be no article text, the names that say so.
    marks: tuple[frozenset[str], ...] = ()


def _is_around(name: str, path: tuple[str, ...]) -> bool:
    """Whether an element holds something other than article text, whatever its names."""
    return name in SKIPPED or name == "header" and not _in_article(path)


def _in_article(path: tuple[str, ...]) -> bool:
    return any(p == "main" or p.startswith("article") for p in path)


def _marks(name: str, attributes: str, path: tuple[str, ...]) -> frozenset[str]:
    """Names of an element that suggest something other than article text."""
    if name == "form":
        # Some sites put the whole page in one form.
        return frozenset({"form"})
    if not attributes or name in ("html", "body", "article", "main"):
        return frozenset()
    named = {part for found in _NAMED.findall(attributes) for part in found.strip("\"'").split() if _AROUND.search(part) and not _OWN_HEADER.search(part)}
    return frozenset(part for part in named if not (part.lower() == "header" and _in_article(path)))


def _without_marked(blocks: list[Block]) -> list[Block]:
    """Leave out elements by their names, but for names under which most text stands.

    Readers' comments may well be longer than the article, so they only count as
    the page's text if there is hardly any other.
    """

    def common(among: list[Block], share: float) -> set[str]:
        length: dict[str, int] = defaultdict(int)
        for block in among:
            for part in frozenset().union(*block.marks):
                length[part] += len(block.text)
        least = share * sum(len(b.text) for b in among)
        return {part for part, size in length.items() if size > least}

    if not any(b.marks for b in blocks):
        return blocks
    kept = common(blocks, 0.9)
    others = [b for b in blocks if all(names & kept or not any(map(_COMMENTS.search, names)) for names in b.marks)]
    kept |= {part for part in common(others, 0.5) if not _COMMENTS.search(part)}
    return [b for b in others if all(names & kept for names in b.marks)] or others or blocks


def text_blocks(page: str) -> list[Block]:
    """Blocks of text outside menus, notices and the like, with their tag paths.

    Class, id and role only suggest what an element holds: it stays if most of the
    page's text is in elements of that name.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool, tuple[frozenset[str], ...]]] = [("", (), False, ())]
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(Block(stack[-1][1], text, stack[-1][3]))

    at, size = 0, len(page)
    while at < size:
        found = _TOKEN.search(page, at)
        until = found.start() if found else size
        if stack[-1][0] == "head" and (page[at:until].strip() or found and found[2] and not found[1] and found[2].lower() not in IN_HEAD):
            parts.clear()
            stack.pop()
        if until > at and not stack[-1][2]:
            parts.append(page[at:until])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        end_block()
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if stack[-1][0] in CLOSES.get(name, ()) or name not in INLINE and stack[-1][0] == "p":
            stack.pop()
        if name in VOID:
            continue
        _, path, hidden, marks = stack[-1]
        hidden = hidden or _is_around(name, path)
        named = _marks(name, found[3], path)
        stack.append((name, (*path, name), hidden, (*marks, named) if named else marks))
        if name in ("script", "style", "textarea", "title", "noscript", "iframe"):
            closing = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = closing.end() if closing else size
            stack.pop()
    end_block()
    return _without_marked(blocks)


def _smooth(values: np.ndarray) -> np.ndarray:
    """Each value averaged with its neighbours, near ones counting more."""
    kernel = np.array([1.0, 2.0, 4.0, 2.0, 1.0])
    return np.convolve(values, kernel, "same")[: len(values)] / np.convolve(np.ones(len(values)), kernel, "same")[: len(values)] if len(values) >= 5 else values


def content_blocks(blocks: list[Block]) -> list[Block]:
    """Choose the blocks of the article.

    Paths whose smoothed and fused ratio reaches the threshold hold content.  If
    those in <article> elements weigh more than the others, the article is that
    element, and else the one that holds all the others.  It is taken with its
    headings, lists and short paragraphs, so nothing inside it is dropped for being
    short, and with the headings directly before it.
    """
    if not blocks:
        return []
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text, _ in blocks:
        length[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        count[path] += 1
    text_ratio = _smooth(np.array([length[b.path] / count[b.path] for b in blocks]))
    mark_ratio = _smooth(np.array([(1 + marks[b.path]) / count[b.path] for b in blocks]))
    fused = text_ratio * mark_ratio
    by_path: dict[tuple[str, ...], float] = defaultdict(float)
    for block, value in zip(blocks, fused):
        by_path[block.path] = max(by_path[block.path], value * length[block.path] / sum(length.values()))
    threshold = max(by_path.values()) * 0.1
    content = [path for path, value in by_path.items() if value >= threshold]
    inside = [path for path in content if "article" in path]
    outside = [path for path in content if "article" not in path]
    if sum(by_path[path] for path in inside) > sum(by_path[path] for path in outside):
        best = max(inside, key=by_path.__getitem__)
        article = best[: best.index("article") + 1]
    else:
        article = tuple(commonprefix([path[:-1] for path in outside]))
    chosen = [i for i, b in enumerate(blocks) if b.path[: len(article)] == article]
    first = chosen[0]
    while first and HEADINGS.intersection(blocks[first - 1].path):
        first -= 1
    return blocks[first : chosen[0]] + [blocks[i] for i in chosen]


def extract(page: str | None) -> str:
    """The main text of a page: its blocks in order, with an empty line between them."""
    return "\n\n".join(b.text for b in content_blocks(text_blocks(page or "")))


def main_text(pages: DataFrame, html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """Add the main text of every page; null and empty pages, and pages without text, give "".

    Rows are independent of each other: repeated rows repeat, other columns stay
    as they are, and a column already named ``text_col`` is replaced.
    """

    @pandas_udf("string")
    def run(documents: pd.Series) -> pd.Series:
        return pd.Series([extract(page) for page in documents], dtype=object)

    return pages.withColumn(text_col, run(F.col(html_col)))
