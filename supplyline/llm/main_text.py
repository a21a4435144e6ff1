"""The main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A classifier gives each block a cost for
being called content and one for being called boilerplate, from its place in
the page, the names of the elements around it, its length and its links.
Neighbouring blocks pay a penalty for different labels, the more the closer
they stand in the document tree.  The labelling of least total cost is a
minimum cut between two terminals, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that end the block of text before them.
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td "
             "tfoot th thead title tr ul".split())
#: Elements whose text is never shown as text of the page.
SILENT = set("script style noscript template svg math iframe object head title select button textarea option canvas "
             "audio video datalist".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that close an open element of the same kind when they start.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements that may stand in a head; text or any other element ends it, as its end tag may be left out.
IN_HEAD = set("head title base link meta style script noscript template object".split())
SCOPES = {"ul", "ol", "table", "article", "section", "div", "aside", "nav", "footer", "header", "main", "body", "blockquote"}

#: Log odds for content that an element gives to all text below it.
TAGS = {"nav": -14, "footer": -14, "aside": -14, "form": -14, "menu": -14, "dialog": -14, "header": -6, "article": 4, "main": 3,
        "h1": 6, "p": 1, "pre": 1, "blockquote": 1}
#: The same for words in an element's class, id or role: more than long text in a well-named article can make up for.
BAD_NAME = 14
BAD_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                "cookies copyright disqus footer gdpr header login masthead menu menubar modal nav navbar navigation "
                "newsletter notice notification pagination pager paywall popup promo promotion promoted recommended related "
                "replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe tags teaser "
                "toolbar topbar tracking widget complementary contentinfo alert discussion respond outbrain taboola".split())
#: A name that begins like this tells what a page has or is filed under, such as "no-sidebar", not what the element is.
STATES = set("no not with without has is tag category type status format".split())
GOOD_NAMES = set("article content entry main post story text body".split())
WORDS = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")
SCALE = 16
#: Characters outside links from which a text may be the page's article.
LONG_TEXT = 140


class Element(NamedTuple):
    """An open element and what it means for the text below it."""

    tag: str = ""
    number: int = 0
    block: int = 0  # number of the innermost element that makes a block
    parent: int = 0  # the same for the element around that one
    odds: float = 0.0
    silent: bool = False
    penalty: int = 0  # part of the odds that is due to names
    article: int = 0  # number of the nearest article or main element
    around: int = 0  # penalty of names on and around that element


class Block:
    """A piece of text with ``apart``, its steps through the page's blocks from the piece before it."""

    __slots__ = ("parts", "linked", "element", "apart")

    def __init__(self, element: Element, apart: int):
        self.parts: list[str] = []
        self.linked, self.element, self.apart = 0, element, apart


TOP = Element()


def described(attrs: dict[str, str]) -> set[str]:
    """The words by which an element is named, without names that only tell a state."""
    names = " ".join(attrs.get(k, "") for k in ("class", "id", "role")).lower().split()
    return {word for name in names if (words := WORDS.findall(name)) and (len(words) == 1 or words[0] not in STATES) for word in words}


class Blocks(HTMLParser):
    """Collects the blocks of text of a page, in page order.

    Open elements are counted by tag, and those that another one may close are
    also listed apart, so pages with very many unclosed elements take linear time.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.tags: Counter[str] = Counter()
        self.closable: list[int] = []  # places in ``open``
        self.blocks: list[Block] = []
        self.count = self.depth = self.shared = self.last_depth = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head(tag == "body")
        if tag in BLOCKS:
            self.fresh = True
        if tag == "br" and self.blocks:
            self.blocks[-1].parts.append(" ")
        if tag in EMPTY:
            return
        if closed := CLOSES.get(tag):
            self._close(closed)
        elif tag in BLOCKS:
            self._close({"p"})
        self.count += 1
        named = {k: v or "" for k, v in attrs}
        above = self.open[-1] if self.open else TOP
        odds, penalty = float(TAGS.get(tag, 0)), above.penalty
        if tag == "header" and (self.tags["article"] or self.tags["main"]):
            odds = 0.0  # the heading of the article itself
        names = described(named)
        if names & BAD_NAMES and tag not in ("body", "html"):
            odds -= BAD_NAME
            penalty += BAD_NAME
        elif names & GOOD_NAMES:
            odds += 2
        style = named.get("style", "").replace(" ", "").lower()
        hidden = "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in style or "visibility:hidden" in style
        own = (self.count, penalty) if tag in ("article", "main") else (above.article, above.around)
        self.tags[tag] += 1
        if tag in SCOPES or tag in CLOSES:
            self.closable.append(len(self.open))
        self.depth += tag in BLOCKS
        self.open.append(Element(tag, self.count, *((self.count, above.block) if tag in BLOCKS else (above.block, above.parent)),
                                 above.odds + odds, above.silent or tag in SILENT or hidden, penalty, *own))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.fresh = True
        if self.tags[tag]:
            self._drop(tag)

    def _close(self, tags: set[str]) -> None:
        """End an open element of ``tags`` that a new one implies, within the nearest container."""
        for at in reversed(self.closable):
            if self.open[at].tag in tags:
                self._drop(self.open[at].tag)
                break
            if self.open[at].tag in SCOPES:
                break

    def _end_head(self, body: bool = False) -> None:
        """End an open head; with ``body``, also one that holds open elements."""
        if self.tags["head"] and (body or self.open[-1].tag == "head"):
            self._drop("head")

    def _drop(self, tag: str) -> None:
        """End the last open element of a kind and all within it."""
        ended = ""
        while ended != tag:
            ended = self.open.pop().tag
            self.tags[ended] -= 1
            self.depth -= ended in BLOCKS
        self.shared = min(self.shared, self.depth)
        while self.closable and self.closable[-1] >= len(self.open):
            self.closable.pop()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        element = self.open[-1] if self.open else TOP
        if element.silent:
            return
        if self.fresh:
            if not data.strip():
                return
            self.blocks.append(Block(element, self.last_depth + self.depth - 2 * self.shared))
            self.last_depth = self.shared = self.depth
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if self.tags["a"]:
            self.blocks[-1].linked += len(data.strip())


def least_cut(content: list[int], boilerplate: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each node stays on the source's side of the minimum cut.

    Node ``i`` has capacity ``content[i]`` from the source and
    ``boilerplate[i]`` to the sink; ``edges`` have capacity both ways.  Flow is
    pushed along shortest open paths, all paths of one length in one sweep.
    """
    n = len(content)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[int] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: int, back: int) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i in range(n):
        straight = min(content[i], boilerplate[i])  # this much flows through the node alone
        if content[i] > straight:
            join(source, i, content[i] - straight, 0)
        elif boilerplate[i] > straight:
            join(i, sink, boilerplate[i] - straight, 0)
    for a, b, weight in edges:
        join(a, b, weight, weight)

    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            at = queue.popleft()
            for e in out[at]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[at] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                cut = next(i for i, e in enumerate(path) if not room[e])
                at = to[path[cut] ^ 1]
                del path[cut:]
            elif tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if room[e] and level[to[e]] == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    tried[at] += 1
            elif path:
                at = to[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def pardon(blocks: list[tuple[Block, str]]) -> int:
    """The penalty of names that stands around even the least penalised text of some length.

    Names on a wrapper of the whole page say nothing about the text within.
    Comments and teasers have names of their own on or around them. The text of an
    article counts as one, and so does all text outside articles with the same
    penalty; text in menus, footers and the like does not count.
    """
    sizes: Counter[tuple[int, int]] = Counter()
    for block, text in blocks:
        e = block.element
        if e.odds + e.penalty > -3:
            sizes[e.article, e.around if e.article else e.penalty] += max(0, len(text) - block.linked)
    least = min(LONG_TEXT, max(sizes.values(), default=0) / 4)
    return min((penalty for (_, penalty), size in sizes.items() if size >= least), default=0)


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by empty lines; empty if there is none."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = [(b, text) for b in parser.blocks if (text := SPACE.sub(" ", "".join(b.parts)).strip())]
    if not blocks:
        return ""
    content, boilerplate = [], []
    pardoned = pardon(blocks)
    for block, text in blocks:
        e = block.element
        odds = (e.odds + min(e.around if e.article else e.penalty, pardoned) + min(len(text), 400) / 100 - 1
                - 5 * min(1.0, block.linked / len(text)))
        content.append(max(0, round(SCALE * odds)))
        boilerplate.append(max(0, round(-SCALE * odds)))
    edges = []
    last: dict[int, int] = {}
    for i, (block, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, round(SCALE * 3 / (1 + block.apart))))
        before = last.get(block.element.parent)
        if before is not None and before < i - 1:  # blocks under one parent belong together across what stands between them
            edges.append((before, i, SCALE // 2))
        last[block.element.parent] = i
    kept = least_cut(content, boilerplate, edges)
    return "\n\n".join(text for (_, text), keep in zip(blocks, kept) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    A null page counts as empty, repeated rows are read each, an empty table gives
    no rows, and other columns are ignored.
    """
    def each(batches):
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(each, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")
