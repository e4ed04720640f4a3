"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is cut into blocks at its block-level tags. Each block is described by
its word count and link density, those of its neighbours, the kind of section
it lies in, and how that section compares in size with better ones on the same
page. A decision tree trained on the labelled blocks below decides which blocks
are main text. The work grows in proportion to the length of a page, however
broken its tags are.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.llm.common import map_batches, texts_of

#: One attribute value or other characters of a tag. A quote counts only where a value starts.
_ATTRIBUTE = r"""[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TEXT = r"[^<]++|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?|</(?![a-zA-Z])[^>]*+>?"
#: Text, comments and tags; a tag that never ends runs to the end of the page and has an empty last group.
_TOKEN = re.compile(rf"{_TEXT}|<(/?)([a-zA-Z][^\s/>]*+)((?:{_ATTRIBUTE})*+)(>?)|<", re.S)
#: The same where quotes do not match: tags end at the next angle bracket.
_PLAIN_TOKEN = re.compile(rf"{_TEXT}|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(>?)|<", re.S)
#: Each attribute value, with the attribute's name if it is one of three.
_NAMES = re.compile(r"""(?:(?<![\w-])(class|id|role)\s*+)?=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+)""", re.I)
_LONG_NUMBER = re.compile(r"&#([0-9]{100,}+);?")

#: Elements whose content is never text of the page.
SKIPPED = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg", "iframe", "object"}
#: Those that hold plain characters and run to the end of the page if they are not closed.
RAW = {"script", "style", "title", "textarea", "iframe"}
_CLOSING = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.I) for name in SKIPPED}
#: Elements that end a text block.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
SECTIONS = BLOCKS - {"p", "hr", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "td", "th", "caption"}
#: Sections that hold page furniture, articles of others included, and whole names in class, id or role that say so.
FURNITURE = {"nav", "footer", "aside", "dialog", "menu"}
FURNITURE_NAMES = {
    "ad", "ad-slot", "ads", "advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comment-body",
    "comment-list", "commentlist", "comments", "comments-area", "consent", "cookie", "cookie-banner", "cookie-bar",
    "cookie-consent", "cookie-notice", "cookies", "disqus", "footer", "main-menu", "main-nav", "main-navigation", "masthead",
    "modal", "nav", "nav-menu", "navbar", "navigation", "page-footer", "pagination", "popup", "related", "related-posts",
    "replies", "reply", "site-footer", "site-header", "site-nav", "site-navigation", "sponsor", "sponsored",
}
#: Sections that often hold furniture but may also lie around a whole page, and names that say the same.
MIXED = {"form", "fieldset"}
MIXED_NAMES = {
    "banner", "login", "menu", "newsletter", "notice", "promo", "search", "search-form", "share", "share-buttons",
    "sidebar", "signup", "social", "subscribe", "toolbar", "widget", "widget-area",
}

FEATURES = ("section", "share", "words", "links", "words before", "links before", "words after", "links after")
#: Labelled blocks of each section kind: word count and link density of the block, of the one before and
#: of the one after, and 1 for main text.
ARTICLE_BLOCKS = (
    (60, 0.0, 8, 0.0, 45, 0.0, 1), (8, 0.0, 0, 0.0, 60, 0.0, 1), (2, 0.0, 40, 0.0, 50, 0.0, 1), (1, 0.0, 3, 0.0, 2, 0.0, 1),
    (25, 0.3, 30, 0.0, 12, 0.1, 1), (5, 1.0, 44, 0.0, 70, 0.0, 1), (4, 0.0, 80, 0.0, 6, 0.2, 1), (120, 0.05, 6, 1.0, 5, 1.0, 1),
    (14, 0.0, 4, 0.0, 12, 0.3, 1), (3, 0.0, 1, 1.0, 1, 1.0, 1), (9, 0.0, 10, 0.0, 200, 0.0, 1), (6, 0.5, 20, 0.0, 9, 0.0, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, 1), (5, 1.0, 30, 0.0, 4, 1.0, 1), (6, 0.0, 3, 1.0, 2, 1.0, 1), (20, 0.8, 15, 0.9, 18, 0.7, 1),
    (4, 0.0, 2, 0.0, 3, 1.0, 1), (1, 0.0, 2, 1.0, 1, 1.0, 1), (9, 0.6, 50, 0.0, 6, 0.8, 1), (3, 0.0, 5, 0.0, 0, 0.0, 1),
    (35, 0.7, 40, 0.0, 30, 0.0, 1), (1, 0.0, 0, 0.0, 0, 0.0, 1), (1, 1.0, 0, 0.0, 0, 0.0, 1), (4, 0.0, 2, 0.0, 3, 0.0, 1),
)
OTHER_BLOCKS = (
    (60, 0.0, 8, 0.0, 45, 0.0, 1), (45, 0.1, 60, 0.0, 30, 0.0, 1), (30, 0.0, 4, 1.0, 25, 0.0, 1), (8, 0.0, 0, 0.0, 60, 0.0, 1),
    (3, 0.0, 50, 0.0, 48, 0.0, 1), (90, 0.2, 5, 0.0, 3, 1.0, 1), (12, 0.0, 35, 0.0, 40, 0.0, 1), (22, 0.0, 18, 0.0, 3, 1.0, 1),
    (16, 0.0, 40, 0.0, 2, 0.0, 1), (2, 1.0, 2, 1.0, 2, 1.0, 0), (5, 1.0, 30, 0.0, 4, 1.0, 0), (6, 0.0, 3, 1.0, 2, 1.0, 0),
    (20, 0.8, 15, 0.9, 18, 0.7, 0), (4, 0.0, 2, 0.0, 3, 1.0, 0), (1, 0.0, 2, 1.0, 1, 1.0, 0), (9, 0.6, 50, 0.0, 6, 0.8, 0),
    (3, 0.0, 5, 0.0, 0, 0.0, 0), (35, 0.7, 40, 0.0, 30, 0.0, 0), (2, 0.0, 1, 1.0, 60, 0.0, 1), (4, 0.0, 6, 0.0, 25, 0.0, 1),
    (1, 0.0, 2, 0.0, 20, 0.0, 1), (6, 0.0, 1, 1.0, 9, 0.0, 1), (20, 0.0, 20, 0.0, 0, 0.0, 1), (14, 0.0, 3, 1.0, 1, 1.0, 1),
    (15, 0.1, 5, 0.0, 2, 0.0, 1), (10, 0.0, 1, 1.0, 2, 1.0, 0), (9, 0.0, 40, 0.0, 1, 0.0, 0), (60, 0.9, 50, 0.0, 60, 0.0, 0),
    (25, 0.8, 20, 0.0, 30, 0.0, 0), (2, 1.0, 1, 1.0, 40, 0.0, 0), (3, 1.0, 60, 0.0, 60, 0.0, 0),
    (40, 0.5, 30, 0.0, 30, 0.0, 1), (70, 0.4, 5, 0.0, 2, 0.0, 1), (3, 0.0, 1, 1.0, 5, 0.0, 1), (5, 0.0, 40, 0.0, 5, 0.0, 1),
    (1, 0.0, 0, 0.0, 1, 0.0, 0), (1, 0.0, 1, 0.0, 1, 1.0, 0), (2, 0.0, 1, 0.0, 3, 0.0, 0), (2, 0.0, 2, 0.0, 1, 0.0, 0),
    (5, 0.0, 50, 0.0, 2, 1.0, 1), (5, 0.0, 2, 1.0, 2, 1.0, 0), (4, 0.0, 30, 0.0, 1, 1.0, 1), (4, 0.0, 1, 1.0, 3, 1.0, 0),
)
FURNITURE_BLOCKS = (
    (1, 1.0, 1, 1.0, 1, 1.0, 0), (12, 0.0, 1, 1.0, 9, 0.0, 0), (40, 0.0, 35, 0.0, 50, 0.0, 0), (10, 0.1, 60, 0.0, 0, 0.0, 0),
    (80, 0.0, 5, 0.0, 70, 0.0, 0), (3, 0.0, 12, 0.0, 4, 0.5, 0), (25, 0.3, 30, 0.0, 12, 0.1, 0), (8, 0.0, 0, 0.0, 60, 0.0, 0),
    (150, 0.0, 90, 0.0, 100, 0.0, 0), (5, 1.0, 44, 0.0, 70, 0.0, 0), (2, 0.0, 40, 0.0, 50, 0.0, 0), (6, 0.5, 20, 0.0, 9, 0.0, 0),
)
#: The same with the kind of section and its share (see ``_shares``). Beside a larger article or main part, blocks
#: of plain and mixed sections are furniture whatever they hold; otherwise their numbers decide.
LABELLED_BLOCKS = (
    *((0, share, *block) for share in (0.2, 1.0) for block in ARTICLE_BLOCKS),
    *((kind, share, *block) for kind in (1, 2) for share in (0.72, 1.0) for block in OTHER_BLOCKS),
    *((kind, share, *block[:-1], 0) for kind in (1, 2) for share in (0.05, 0.3, 0.62) for block in OTHER_BLOCKS),
    *((3, share, *block) for share in (0.2, 1.0) for block in FURNITURE_BLOCKS),
)


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 7):
    """Binary decision tree by Gini impurity: a share of main text, or (feature, limit, at most, above)."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            cost = sum(m.sum() * labels[m].mean() * (1 - labels[m].mean()) for m in (low, ~low))
            if best is None or cost < best[0] - 1e-12:
                best = (cost, feature, float(limit), low)
    if best is None:
        return share
    _, feature, limit, low = best
    return feature, limit, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@cache
def block_tree():
    """The tree trained on ``LABELLED_BLOCKS``."""
    table = np.array(LABELLED_BLOCKS, float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_main(tree, block: tuple) -> bool:
    """Whether the tree takes a block for main text."""
    while not isinstance(tree, float):
        feature, limit, low, high = tree
        tree = low if block[feature] <= limit else high
    return tree >= 0.5


def _section(name: str, attributes: str, around: int) -> int:
    """Kind of a section that opens inside one of kind ``around``: 0 article, 1 plain, 2 mixed, 3 furniture.

    The main element leaves any section; an article leaves a mixed one, but
    not furniture, where it is a reader's comment or a teaser.
    """
    if name == "main":
        return 0
    if around == 3 or name in FURNITURE or (name == "header" and around != 0):
        return 3
    names = set()
    if name not in ("html", "body"):
        names.update(" ".join(value.strip("\"'") for name, value in _NAMES.findall(attributes) if name).lower().split())
    if names & FURNITURE_NAMES:
        return 3
    if name == "article":
        return 0
    return 2 if name in MIXED or names & MIXED_NAMES else around


def _decoded(text: str) -> str:
    """``text`` with its character references decoded and white space turned into single spaces."""
    if "&" in text:
        text = html.unescape(_LONG_NUMBER.sub(lambda m: f"&#{m[1].lstrip('0')[:8]};", text))
    return " ".join(text.split())


def _words(text: str) -> int:
    """Words of a decoded text; scripts without spaces count a word for every twelve characters."""
    return max(text.count(" ") + 1, len(text) // 12) if text else 0


@dataclass(frozen=True)
class Block:
    """One text block: its section's kind and number, its word count and link density."""

    text: str
    kind: int
    section: int
    words: int
    links: float


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page, in page order.

    Mixed sections are numbered from 1 on, each with all that it holds but
    articles and furniture; the other kinds have one number, 0.
    """
    blocks, parts, linked = [], [], []
    open_sections: list[tuple[str, int, int]] = [("", 1, 0)]
    open_names: Counter[str] = Counter()
    in_link, at, mixed = False, 0, 0
    unclosed: set[str] = set()
    tokens = _TOKEN

    def close() -> None:
        if text := _decoded("".join(parts)):
            words = _words(text)
            _, kind, section = open_sections[-1]
            blocks.append(Block(text, kind, section, words, min(1.0, _words(_decoded(" ".join(linked))) / words)))
        parts.clear()
        linked.clear()

    while token := tokens.match(page, at):
        if token[2] is not None and not token[4]:
            if tokens is _PLAIN_TOKEN or page.find(">", at) < 0:
                break  # the page ends inside a tag
            tokens = _PLAIN_TOKEN
            continue
        at = token.end()
        name = token[2]
        if name is None:
            text = token[0]
            if not text.startswith(("<!", "<?", "</")):
                parts.append(text)
                if in_link:
                    linked.append(text)
            continue
        name, closing = name.lower(), bool(token[1])
        if name in SKIPPED:
            if not closing and not token[3].endswith("/") and name not in unclosed:
                # What looks like a tag inside, as a comparison in a script does, is none.
                if end := _CLOSING[name].search(page, at):
                    at = end.end()
                elif name in RAW:
                    break
                else:
                    unclosed.add(name)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            close()
            if name in SECTIONS:
                if not closing:
                    _, around, section = open_sections[-1]
                    kind = _section(name, token[3], around)
                    if kind != around:
                        mixed += kind == 2
                        section = mixed if kind == 2 else 0
                    open_sections.append((name, kind, section))
                    open_names[name] += 1
                elif open_names[name]:
                    held = None
                    while held != name:
                        held = open_sections.pop()[0]
                        open_names[held] -= 1
    close()
    return blocks


def _shares(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """For each section, its words outside links as a share of them and those of all better kinds of sections."""
    sizes: dict[tuple[int, int], float] = defaultdict(float)
    for block in blocks:
        sizes[block.kind, block.section] += block.words * (1 - block.links)
    better = {kind: sum(n for (k, _), n in sizes.items() if k < kind) for kind in range(4)}
    return {(kind, k): n / (n + better[kind]) if n else float(not better[kind]) for (kind, k), n in sizes.items()}


def main_text(page: str) -> str:
    """Main text of one page, a line for each block; empty if there is none."""
    blocks = text_blocks(page)
    shares, edge = _shares(blocks), Block("", 0, 0, 0, 0.0)
    tree, lines = block_tree(), []
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge]):
        numbers = (n for b in (block, before, after) for n in (b.words, b.links))
        if is_main(tree, (block.kind, shares[block.kind, block.section], *numbers)):
            lines.append(block.text)
    return "\n".join(lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, from its whole html.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line break. On a page with an article or
    main element, text outside it stays only if there is far more of it. Null and empty pages, and
    pages without main text, give an empty text. Other columns are ignored;
    repeated rows come back repeated.
    """

    def of_batch(batch: pa.RecordBatch) -> dict[str, object]:
        found = [main_text(p.decode()) for p in texts_of(batch["html"])]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": found, "n_chars": [len(t) for t in found]}

    columns = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_batches(columns, "html", of_batch, "page_id long, url string, text string, n_chars long")
