"""The main text of web pages, from flat text blocks and a small decision tree.

Markup cuts a page into blocks of text. Each block is described by its number of words and its
link density, by those of the blocks before and after it, by whether an element around it
names itself as something else than the article (``<nav>``, ``class="sidebar"`` and the like), and
by whether it lies in an article: counts alone cannot tell a short closing sentence from a short
advert, nor a list of sources from a menu. A decision tree that is trained on the labelled blocks
below decides which blocks are main text.

An article is an ``<article>`` or ``<main>`` element or one with a name such as ``post`` or
``entry-content``. Within it, names are read with more care, since its own parts have names too: a class
or id must be a listed name as a whole, or have a part that names adverts, consent or comments. The
ids of headings and sections are link targets made from their titles and say nothing, but for
sections of readers' comments.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import numpy as np
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# Elements whose content is not text of the page.
RAW = frozenset("script style textarea title noscript template iframe svg math object select".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that do not interrupt a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements and names that mark something else than the article.
ASIDE = frozenset("nav footer aside form button menu dialog head fieldset".split())
ASIDE_NAMES = frozenset(
    "ad ads adbox advert advertisement adverts alert author-box banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies disqus dialog footer form gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice notification pagination pager popup promo promotion recommended "
    "related replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "tags teaser toolbar widget".split())
# Listed within an article too, where only whole names count.
ASIDE_COMPOUNDS = frozenset(
    "ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comments-area cookie-banner cookie-notice "
    "newsletter-signup post-navigation post-tags recommended-articles recommended-posts related-articles "
    "related-content related-links related-posts related-stories share-bar share-buttons share-links sharing-buttons "
    "social-buttons social-icons social-links social-media social-share".split())
# Parts of names that tell something else within an article too.
ASIDE_PARTS = frozenset("ad ads advert advertisement adverts comments consent cookie cookies disqus gdpr newsletter".split())
ARTICLE_NAMES = frozenset(
    "article article-body article-content blog-post entry entry-content post post-body post-content story story-body".split())
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())  # their ids come from their titles
COMMENT_IDS = frozenset("comments comment-list comments-area disqus_thread replies respond".split())
RIGHTS = re.compile(r"(?:©|\(c\)|copyright\b)|.*\ball rights reserved\b", re.I | re.S)
# Elements that a start tag of the same kind closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = frozenset("ul ol dl table div section article main body td th blockquote".split())

# Labelled blocks: words and link density of the block, of the one before and of the one after;
# whether an element around it names itself as something else; whether it lies in an article;
# whether the block is main text.
LABELLED = """
12 0.0   0 0.0  40 0.0  0 1 1
 8 0.0   6 1.0  55 0.0  0 0 1
60 0.0   8 0.0  45 0.0  0 1 1
45 0.1  60 0.0  70 0.0  0 1 1
 3 0.0  45 0.0  80 0.0  0 0 1
 2 0.0  30 0.0   2 0.0  0 1 1
 1 0.0   2 0.0   9 1.0  0 1 1
25 0.0  90 0.0  12 0.0  0 0 1
90 0.2  25 0.0   0 0.0  0 1 1
 5 0.0  12 0.0   1 1.0  0 1 1
35 0.3  20 0.0  22 0.0  0 1 1
14 0.4  50 0.1  60 0.0  0 0 1
 1 1.0   0 0.0   1 1.0  0 0 0
 2 1.0   1 1.0   2 1.0  0 0 0
 3 1.0   2 1.0  15 0.0  0 0 0
 6 1.0   3 1.0  40 0.0  0 0 0
 9 0.9  60 0.0   1 1.0  0 0 0
12 0.8   9 0.9   3 1.0  0 0 0
20 1.0  12 0.8  18 1.0  0 0 0
 1 1.0   0 0.0   1 1.0  1 1 0
 2 1.0   1 1.0  12 0.0  1 0 0
12 0.0   2 1.0   9 0.0  1 1 0
 4 0.0  12 0.0  60 0.0  1 0 0
30 0.0  60 0.0  25 0.0  1 1 0
70 0.0  30 0.0  40 0.0  1 0 0
45 0.1  70 0.0   0 0.0  1 1 0
11 0.3  80 0.0   0 0.0  1 0 0
 8 0.0  50 0.0   0 0.0  1 1 0
 9 1.0   0 0.0  40 0.0  0 1 1
 4 1.0   6 0.0  70 0.0  0 1 1
 2 1.0  12 0.0   5 1.0  0 1 1
11 0.9   8 1.0  14 0.8  0 1 1
18 0.8  11 0.9   1 0.0  0 1 1
 1 1.0  50 0.0   2 1.0  1 1 0
 6 1.0   1 1.0  30 0.0  1 1 0
"""


class Block:
    __slots__ = ("parts", "link_words", "aside", "in_article", "text", "words")

    def __init__(self, aside: bool, in_article: bool):
        self.parts, self.link_words, self.aside, self.in_article = [], 0, aside, in_article


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if not attributes:
        return False
    if HIDDEN.search(attributes):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    found = [(kind.lower(), "".join(values)) for kind, *values in NAMES.findall(attributes)]
    if in_article:
        names = " ".join(v for kind, v in found if kind != "id" or tag not in TITLED).lower().split()
        if tag == "section" and any(v.lower() in COMMENT_IDS for kind, v in found if kind == "id"):
            return True
        return any(n in ASIDE_NAMES or n in ASIDE_COMPOUNDS or not ASIDE_PARTS.isdisjoint(re.split(r"[-_]+", n)) for n in names)
    names = " ".join(v for _, v in found).lower().split()
    return any(n in ASIDE_NAMES or not ASIDE_NAMES.isdisjoint(re.split(r"[-_]+", n)) for n in names)


def _is_article(tag: str, attributes: str) -> bool:
    if tag in ("article", "main"):
        return True
    return tag in ("div", "section", "td") and any(
        n in ARTICLE_NAMES for _, *values in NAMES.findall(attributes) for n in "".join(values).lower().split())


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space collapsed."""
    blocks, block = [], Block(False, False)
    stack: list[tuple[str, bool, bool]] = []  # open elements, and whether each is aside, or an article
    aside = links = articles = at = 0

    def text(to: int) -> None:
        if to > at:
            block.parts.append(piece := html[at:to])
            if links:
                block.link_words += len(unescape(piece).split())

    def close(i: int) -> None:
        nonlocal aside, links, articles
        for tag, off, main in stack[i:]:
            aside -= off
            links -= tag == "a"
            articles -= main
        del stack[i:]

    end = len(html)
    while found := TOKEN.search(html, at):
        text(found.start())
        at = found.end()
        closing, tag, attributes = found[1] or found[4], (found[2] or found[5] or "").lower(), found[3] or found[6] or ""
        if not tag:
            continue
        if tag not in INLINE:
            blocks.append(block)
        elif tag in ("br", "img", "wbr"):
            block.parts.append("" if tag == "wbr" else " ")
        if closing:
            if i := next((i for i in range(len(stack), 0, -1) if stack[i - 1][0] == tag), 0):
                close(i - 1)
        elif tag in RAW:
            over = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = over.end() if over else end
        elif tag not in VOID:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in CLOSES.get(tag, ()):
                    close(i)
                    break
                if stack[i][0] in HOLDS:
                    break
            off = _is_aside(tag, attributes, articles > 0)
            main = not off and _is_article(tag, attributes)
            stack.append((tag, off, main))
            aside += off
            links += tag == "a"
            articles += main
        if tag not in INLINE:
            block = Block(aside > 0, articles > 0)
        elif aside and not block.parts:
            block.aside = True
    text(end)
    blocks.append(block)
    for b in blocks:
        words = unescape("".join(b.parts)).split()
        b.text, b.words = " ".join(words), len(words)
        b.aside = b.aside or not b.in_article and RIGHTS.match(b.text) is not None
    return [b for b in blocks if b.words]


def grow(rows: np.ndarray, labels: np.ndarray):
    """A decision tree by Gini impurity: a label, or (feature, limit, tree up to it, tree above it)."""
    if len(set(labels)) == 1:
        return bool(labels[0])
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * (p := labels[part].mean()) * (1 - p) for part in (low, ~low))
            best = min(best, (round(impurity, 9), feature, limit))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@lru_cache(maxsize=1)
def block_tree():
    table = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    return grow(table[:, :-1], table[:, -1])


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, joined by line breaks; '' if there is none."""
    blocks = blocks_of(html or "")
    sizes = [(0, 0.0), *((b.words, b.link_words / b.words) for b in blocks), (0, 0.0)]
    out = []
    for i, b in enumerate(blocks):
        row, node = (*sizes[i + 1], *sizes[i], *sizes[i + 2], b.aside, b.in_article), block_tree()
        while not isinstance(node, bool):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            out.append(b.text)
    return "\n".join(out)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; a null page has the empty text."""
    def run(frames):
        for frame in frames:
            texts = [main_text(h) for h in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    id_type = pages.schema["page_id"].dataType.simpleString()
    # Ids travel as text: pandas would turn a whole-number column with nulls into floats.
    rows = pages.selectExpr("cast(page_id as string) page_id", "url", "html")
    return rows.mapInPandas(run, "page_id string, url string, text string, n_chars long").selectExpr(
        f"cast(page_id as {id_type}) page_id", "url", "text", "n_chars")
