"""Main text of web pages by two passes of block rules.

A page is read as blocks of text. The first pass decides what it can: blocks in
menus, footers, adverts and the like, or made of links, are boilerplate; long
blocks in an article or with the density of stop words that prose has are text,
and on pages in other languages all long blocks. The second pass
lets each undecided block, mostly a short one, inherit the label of the nearest
decided neighbours in its part of the page, and headings what they stand above.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from rxmart.llm.rows import with_text_column

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a all an and are as at be but by can for from had has have he her his i in is it not of on or she that the their they this to was we were which will with you
als am auf aus bei das dem den der des die ein eine einen er es für hat ich ihr im ist mit nach nicht noch oder sich sie sind und von war wie wird zu
au aux avec ce ces dans de du elle est et il ils je la le les leur mais ne nous ou par pas pour que qui sa se ses son sont sur un une vous
al como con del el ella en era esta fue ha hay los las lo más muy no nos o para pero por se sin sobre su sus una y ya
""".split())

BREAKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html
li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as prose, and those that hold page furniture.
SILENT = frozenset("applet audio button canvas datalist head iframe math noembed noframes noscript object option script select style svg template textarea title video".split())
FURNITURE = frozenset("aside dialog footer form menu nav".split())
MAIN = frozenset("article main".split())
HEADINGS = {f"h{n}": n for n in range(1, 7)}
# Words in class, id or role that name page furniture.
FURNITURE_WORDS = frozenset("""
ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr login menu
modal nav navbar navigation newsletter notice notices pagination popup promo promotion related reply replies respond search share sharing sidebar signup skip social
sponsor sponsored subscribe toolbar widget widgets
""".split())
# Words that go with these in a name and say only where the element is or what form it has.
PLACE_WORDS = frozenset("""
area bar block bottom box button buttons container desktop first form global inner item items left link links list mobile post posts primary right second
secondary section site text title top wrapper
""".split())

LONG_BLOCK = 70
PROSE_DENSITY = 0.2
LINK_DENSITY = 0.5
MAX_SECTION_DEPTH = 8
"""Articles nested deeper belong to the one around them."""

OUTSIDE = ("", "", (), 0, 0)

_words = re.compile(r"[a-z]+")
_wide = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff]")  # a character of these scripts says about as much as three letters


def names_furniture(attrs: list) -> bool:
    """Whether a class, id or role as a whole names page furniture: ``site-footer`` does, ``has-sidebar`` doesn't."""
    for key, value in attrs:
        for name in value.lower().split() if key in ("class", "id", "role") and value else ():
            words = set(_words.findall(name))
            if words & FURNITURE_WORDS and words <= FURNITURE_WORDS | PLACE_WORDS:
                return True
    return False


class Block(NamedTuple):
    text: str
    linked: int
    """Characters inside links."""
    section: tuple[int, ...]
    """Numbers of the articles around it, outermost first."""
    furniture: bool
    heading: int
    """1 to 6 for headings, else 0."""
    wrapper: int
    """Number of the innermost element around it that is furniture by name only, or 0."""


class Blocks(HTMLParser):
    """Blocks of a page.

    An element that is furniture by name only isn't if it holds the page's
    <main>, or an <article> and no article outside such elements has long text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str, tuple[int, ...], int, int]] = []  # element, what it holds, section, heading, wrapper
        self.places: dict[str, list[int]] = {}  # where each kind of element is open
        self.breaks: list[int] = []  # where the open blocks are
        self.around = [0]  # for each wrapper the one around it
        self.holds: dict[str, set[int]] = {"main": set(), "article": set()}  # wrappers with such an element
        self.text: list[str] = []
        self.linked = self.links = self.sections = 0
        self.feed(html)
        self.close()
        self.end_block()
        self.mark_wrapped()

    def mark_wrapped(self) -> None:
        """Blocks in wrappers are furniture, unless no article has long text outside them."""
        depth = [0]
        for at in range(1, len(self.around)):
            depth.append(depth[self.around[at]] + (at not in self.holds["main"]))
        open_to = {0} | self.holds["main"] | self.holds["article"]
        least = min((depth[b.wrapper] for b in self.blocks if b.section and b.wrapper in open_to and is_long(b)), default=len(depth))
        self.blocks = [b if b.wrapper in open_to and depth[b.wrapper] <= least else b._replace(furniture=True) for b in self.blocks]

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            _, kind, section, heading, wrapper = self.open[-1] if self.open else OUTSIDE
            self.blocks.append(Block(text, self.linked, section, kind == "furniture", heading, wrapper))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BREAKS:
            self.end_block()
            self.end_implied(tag)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, kind, section, heading, wrapper = self.open[-1] if self.open else OUTSIDE
        if tag in BREAKS:
            heading = HEADINGS.get(tag, 0)
        if tag in SILENT:
            kind = "silent"
        elif tag in MAIN and kind != "silent" and kind != "furniture":
            self.sections += 1
            kind, section = "main", (*section, self.sections)[:MAX_SECTION_DEPTH]
            at = wrapper
            while at and at not in self.holds[tag]:
                self.holds[tag].add(at)
                at = self.around[at]
        elif not kind or kind == "main":
            if tag in FURNITURE or (tag == "header" and kind != "main"):
                kind = "furniture"
            elif tag not in ("html", "body") and names_furniture(attrs):
                self.around.append(wrapper)
                wrapper = len(self.around) - 1
        self.links += tag == "a"
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in BREAKS:
            self.breaks.append(len(self.open))
        self.open.append((tag, kind, section, heading, wrapper))

    def end_implied(self, tag: str) -> None:
        """A new block ends an open paragraph; a new item ends the open item of its list or row."""
        if self.breaks:
            name = self.open[self.breaks[-1]][0]
            if name == "p" or (name == tag and tag in ("li", "dt", "dd", "tr", "td", "th")):
                self.close_from(self.breaks[-1])

    def close_from(self, at: int) -> None:
        while len(self.open) > at:
            name = self.open.pop()[0]
            self.places[name].pop()
            if name in BREAKS:
                self.breaks.pop()
            self.links -= name == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BREAKS:
            self.end_block()
        if self.places.get(tag):
            self.close_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][1] != "silent":
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def is_long(block: Block) -> bool:
    """Whether a block is long and neither furniture nor made of links."""
    if block.furniture or block.linked > LINK_DENSITY * len(block.text):
        return False
    return len(block.text) >= LONG_BLOCK or len(block.text) + 2 * len(_wide.findall(block.text)) >= LONG_BLOCK


def first_pass(block: Block) -> bool | None:
    """True for text, False for boilerplate, None where the block alone can't tell."""
    if block.furniture or block.linked > LINK_DENSITY * len(block.text):
        return False
    if not is_long(block):
        return None
    words = block.text.lower().split()
    return bool(block.section) or sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= PROSE_DENSITY * len(words) or None


def by_length(blocks: list[Block], labels: list[bool | None]) -> list[bool | None]:
    """Where stop words tell less than half of the long text, as in languages without a list here, all long blocks are text."""
    known = sum(len(block.text) for block, label in zip(blocks, labels) if label)
    other = [label is None and is_long(block) for block, label in zip(blocks, labels)]
    if sum(len(block.text) for block, long in zip(blocks, other) if long) <= known:
        return labels
    return [long or label for long, label in zip(other, labels)]


def parts_of(block: Block) -> list[tuple[int, ...]]:
    """The sections that a block belongs to: its own and those around it."""
    return [block.section[:n] for n in range(1, len(block.section) + 1)] or [()]


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Undecided blocks follow the nearest decided neighbours of their section, text before boilerplate.

    Marked furniture inside an article, such as an advert between paragraphs,
    is no neighbour. All undecided blocks of an article without text blocks are
    text; outside articles a block without neighbours is boilerplate, and a
    short one between text and boilerplate follows the nearer.
    """
    counts = [not (block.furniture and block.section) for block in blocks]
    near = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last, found = {}, [None] * len(blocks)
        for i in order:
            if labels[i] is None:
                found[i] = last.get(blocks[i].section)
            elif counts[i]:
                last.update(dict.fromkeys(parts_of(blocks[i]), (labels[i], i)))
        near.append(found)
    with_text = {part for block, label in zip(blocks, labels) if label for part in parts_of(block)}
    out = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        decided = [n for n in (near[0][i], near[1][i]) if n]
        if label is not None:
            out.append(label)
        elif block.section or is_long(block):
            out.append(bool(block.section) and block.section not in with_text or any(d[0] for d in decided))
        else:
            out.append(bool(decided) and min(decided, key=lambda d: (abs(d[1] - i), not d[0]))[0])
    # In articles, undecided headings follow what stands below them, up to the next heading of their rank: text if any of it is.
    text, some = {}, {}  # by section: bit n is set if text, or any block, follows before the next heading of rank n or above
    for i in range(len(blocks) - 1, -1, -1):
        block, rank = blocks[i], blocks[i].heading
        if not block.section or not counts[i]:
            continue
        if rank and labels[i] is None and block.section in with_text and some.get(block.section, 0) >> rank & 1:
            out[i] = bool(text.get(block.section, 0) >> rank & 1)
        for part in parts_of(block):
            if rank:
                text[part], some[part] = (seen.get(part, 0) & (1 << rank) - 1 for seen in (text, some))
            else:
                text[part], some[part] = text.get(part, 0) | 127 * out[i], 127
    return out


def main_text(html: str) -> str:
    """The page's text blocks in page order, one on each line."""
    blocks = Blocks(html).blocks
    texts = second_pass(blocks, by_length(blocks, [first_pass(block) for block in blocks]))
    return "\n".join(block.text for block, text in zip(blocks, texts) if text)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` as ``text_col``, in place of the HTML.

    All rows and other columns stay; a column already named ``text_col`` is
    replaced. Character references are decoded and white space inside a block
    becomes one space. Null, empty and text-free pages give an empty text.
    """
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in column], pa.string())

    return with_text_column(pages, html_col, text_col, "string", texts).drop(html_col)
