"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A linear classifier scores each block from the elements around it and the text
itself; the scores become capacities between the block and two terminals, content and boilerplate.  Blocks that
follow each other, or stand in the same element, are joined by smoothness edges, the stronger the
closer they are in the document tree.  The minimum cut of this graph is the labelling that pays least
for going against scores and for separating neighbours.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.llm.storage import read_table

#: Elements whose text is never shown as text.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas", "audio", "video", "select", "textarea", "button", "datalist"}
#: Elements that run on inside a block of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Formulas run on inside a block too.
INLINE |= {"math", "semantics", "annotation", "annotation-xml", "mi", "mn", "mo", "ms", "mtext", "mspace", "mrow", "mfrac", "msqrt", "mroot", "mstyle", "merror", "mpadded", "mphantom", "menclose", "msub", "msup", "msubsup", "munder", "mover", "munderover", "mmultiscripts", "mprescripts", "mtable", "mtr", "mtd"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a new one of the same group ends, where the end tag was left out.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar", "toolbar", "form"}
CONTENT_ELEMENTS = {"article", "main"}
#: Parts of class names and ids that say what an element is for.
BOILERPLATE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "reply", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: What sites call the part for readers.  Ids of that name may as well come from a heading, so only classes count.
READER_CLASSES = {"replies", "responses", "reviews"}
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
#: Those of them that are also common words of headings and topics.
AMBIGUOUS_NAMES = {"banner", "comment", "menu", "modal", "navigation", "notice", "related", "reply", "share", "sharing", "social", "widget"}
#: Parts that only say that an element is a box of some kind.
BOX_NAMES = {"area", "bar", "block", "bottom", "box", "btn", "buttons", "container", "form", "inner", "item", "items", "left", "link", "links", "list", "outer", "right", "section", "slot", "top", "unit", "wrap", "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose short items are judged together.
LISTS = {"ul", "ol", "dl", "table"}
#: Words that turn a name part into a remark on layout, as in "with-sidebar".
LAYOUT_NAMES = {"with", "has", "no", "without"}

#: Weights of the classifier: positive speaks for content.
IN_BOILERPLATE, IN_CONTENT, IN_NAMED_CONTENT, HEADING = -9.0, 3.0, 1.5, 1.0
#: Weight of a name that may as well be the topic of a part of the article; each unlinked word in the element takes PER_WORD off it.
PERHAPS_BOILERPLATE = -6.0
PER_WORD, MOST_WORDS, SENTENCE, LINKED, START = 0.06, 40, 0.6, -3.0, -0.9
#: Unlinked words in the paragraphs of one element that take START off each of them, so the lines of a poem are judged together.
TOGETHER = 100
#: Weight of the edge between neighbours in one element; it falls with the steps to their common element.
SMOOTH = 0.8
#: Weight of the edges from a heading to the text that follows in the same element, from a list to the text
#: on both sides of it, and between list items.
TIED = 2.0

_PARTS = re.compile(r"[A-Za-z][a-z]*")
_ENDS = (".", "!", "?", "…", "。", ":", '."', ".”")


@dataclass
class _Name:
    """A class name or id that speaks for boilerplate, and the unlinked words in its element."""

    certain: bool
    topic: str | None  # the id's letters and digits, if it may come from a heading
    words: int = 0

    def weight(self) -> float:
        return IN_BOILERPLATE if self.certain else min(0.0, PERHAPS_BOILERPLATE + PER_WORD * self.words)


def _letters(text: str) -> str:
    return "".join(filter(str.isalnum, text.lower()))


class _Blocks(HTMLParser):
    """Collects blocks as (text, words in links, score of the elements around, path of open elements, names around).

    ``headings``, ``lists`` and ``paragraphs`` have the numbers of the elements of these kinds.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, float, tuple[int, ...], list[_Name]]] = []
        self.open: list[tuple[str, int, bool, float, list[_Name]]] = []  # tag, number, boilerplate, content score, names
        self.text: list[str] = []
        self.headings: set[int] = set()
        self.lists: set[int] = set()
        self.paragraphs: set[int] = set()
        self.linked = self.count = self.silent = self.links = 0

    def _end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            boilerplate, content = any(x[2] for x in self.open), max((x[3] for x in self.open), default=0.0)
            if any(x[0] in HEADINGS for x in self.open):
                heading = _letters("".join(words))
                for x in self.open:  # an id made from the heading says nothing about the element
                    x[4][:] = [name for name in x[4] if name.topic != heading]
            names = [x[4] for x in self.open if x[4]]
            for name in chain(*names):
                name.words += len(words) - self.linked
            self.blocks.append((" ".join(words), self.linked, IN_BOILERPLATE if boilerplate else content, tuple(x[1] for x in self.open if x[0] not in INLINE), names))
        self.text, self.linked = [], 0

    def _purpose(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, float, list[_Name]]:
        given = {k: v or "" for k, v in attrs if k != "id" or tag not in HEADINGS}
        content = IN_CONTENT if tag in CONTENT_ELEMENTS or given.get("role") in ("main", "article") else 0.0
        if tag == "header":
            return not any(x[3] for x in self.open), 0.0, []
        if tag in BOILERPLATE_ELEMENTS or given.get("role") in BOILERPLATE_ROLES or "hidden" in given or given.get("aria-hidden") == "true":
            return True, content, []
        if tag in ("html", "body") or not ("class" in given or "id" in given):
            return False, content, []
        names, inside = [], content > 0 or any(x[3] for x in self.open)
        for name in f"{given.get('class', '')} {given.get('id', '')}".split():
            parts = {x.lower() for x in _PARTS.findall(name)}
            if parts & LAYOUT_NAMES:
                continue
            for_readers = parts & READER_CLASSES if name != given.get("id") else set()
            if parts & BOILERPLATE_NAMES or for_readers or parts & {"header", "masthead"} and not any(x[3] for x in self.open):
                others = parts - BOILERPLATE_NAMES - BOX_NAMES - for_readers
                topic = _letters(name) if others and name == given.get("id") else None
                names.append(_Name(not inside or not others and not parts & AMBIGUOUS_NAMES, topic))
            elif parts & CONTENT_NAMES:
                content = max(content, IN_NAMED_CONTENT)
        return False, content, names

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self._end_block()
            if tag not in VOID:
                ended = {"p"} | CLOSED_BY.get(tag, set())
                while self.open and (self.open[-1][0] in ended or self.open[-1][0] in INLINE and any(x[0] == "p" for x in self.open[-8:])):
                    self._pop()
        if tag in VOID:
            return
        self.count += 1
        if tag in HEADINGS:
            self.headings.add(self.count)
        elif tag in LISTS:
            self.lists.add(self.count)
        elif tag == "p":
            self.paragraphs.add(self.count)
        self.silent += tag in SILENT
        self.links += tag == "a"
        self.open.append((tag, self.count, *(self._purpose(tag, attrs) if tag not in INLINE or attrs and tag != "a" else (False, 0.0, []))))
        if tag == "body":  # ends a head that was left open
            self.silent = 0

    def _pop(self) -> None:
        tag = self.open.pop()[0]
        self.silent = max(0, self.silent - (tag in SILENT))
        self.links -= tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if any(x[0] == tag for x in self.open):
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            if self.links:
                self.linked += len(data.split())

    def close(self) -> None:
        super().close()
        self._end_block()


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the content side of the minimum cut.

    A node with a positive score is tied to content with that capacity, one with a negative score to
    boilerplate; ``edges`` join nodes both ways.  A node whose tie outweighs all its edges is on that
    side in every minimum cut.  Such nodes are settled first; what remains is solved by maximum flow.
    """
    n = len(scores)
    tie, near = list(scores), [{} for _ in range(n)]
    for i, j, w in edges:
        near[i][j] = near[i].get(j, 0.0) + w
        near[j][i] = near[j].get(i, 0.0) + w
    side: list[bool | None] = [None] * n
    todo = deque(range(n))
    while todo:
        i = todo.popleft()
        if side[i] is None and abs(tie[i]) >= sum(w for j, w in near[i].items() if side[j] is None):
            side[i] = tie[i] > 0
            for j, w in near[i].items():
                if side[j] is None:
                    tie[j] += w if side[i] else -w
                    todo.append(j)
    rest = [i for i in range(n) if side[i] is None]
    if not rest:
        return [bool(x) for x in side]
    # Terminals: n is content, n + 1 boilerplate.
    flow = {i: {j: w for j, w in near[i].items() if side[j] is None} for i in rest} | {n: {}, n + 1: {}}
    for i in rest:
        flow[n][i], flow[i][n + 1] = max(tie[i], 0.0), max(-tie[i], 0.0)
    while True:
        came, todo = {n: n}, deque([n])
        while todo and n + 1 not in came:
            i = todo.popleft()
            for j, w in flow[i].items():
                if w > 1e-9 and j not in came:
                    came[j] = i
                    todo.append(j)
        if n + 1 not in came:
            return [i in came if x is None else x for i, x in enumerate(side)]
        path, j = [], n + 1
        while j != n:
            path.append((came[j], j))
            j = came[j]
        least = min(flow[i][j] for i, j in path)
        for i, j in path:
            flow[i][j] -= least
            flow[j][i] = flow[j].get(i, 0.0) + least


def main_text(html: str) -> str:
    """The blocks of ``html`` on the content side, one to a line, with white space inside a block as one blank."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    scores, edges, last_in = [], [], {}
    list_of = [next((i for i in reversed(b[3]) if i in parser.lists), None) for b in blocks]
    items = Counter(list_of)
    # For a paragraph, the element around it; its paragraphs are judged together.
    around_paragraph = [b[3][-2] if len(b[3]) > 1 and b[3][-1] in parser.paragraphs else None for b in blocks]
    together: Counter[int | None] = Counter()
    for element, (text, linked, *_) in zip(around_paragraph, blocks, strict=True):
        together[element] += text.count(" ") + 1 - linked
    for k, (text, linked, around, path, names) in enumerate(blocks):
        around += min((name.weight() for name in chain(*names)), default=0.0)
        words = text.count(" ") + 1
        heading = not parser.headings.isdisjoint(path)
        start = START if list_of[k] is None else START / items[list_of[k]]
        if around_paragraph[k] is not None:
            start *= max(0.0, 1 - together[around_paragraph[k]] / TOGETHER)
        score = start + HEADING * heading + around + PER_WORD * min(words, MOST_WORDS) + SENTENCE * text.endswith(_ENDS) + LINKED * min(linked / words, 1)
        scores.append(score)
        parent = path[:-1]
        if k:
            other = blocks[k - 1][3]
            common = sum(1 for a, b in zip(path, other, strict=False) if a == b)
            edges.append((k - 1, k, SMOOTH / (1 + max(len(path), len(other)) - common)))
            # What holds the heading or list before this block, if that was one.
            outer = next((n for n, i in enumerate(other) if i in parser.headings or i == list_of[k - 1]), None)
            after_list = heading and list_of[k - 1] is not None  # a heading opens something new, often after a menu
            if outer is not None and common >= outer and not after_list or list_of[k] is not None and common >= path.index(list_of[k]):
                edges.append((k - 1, k, TIED))
        if parent in last_in and last_in[parent] < k - 1:
            edges.append((last_in[parent], k, SMOOTH / 2))
        last_in[parent] = k
    return "\n".join(b[0] for b, content in zip(blocks, minimum_cut(scores, edges), strict=True) if content)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Rows of ``pages`` as the struct ``row``, with the main ``text`` of ``html``.

    Null and empty pages, and pages without content, have an empty text.  Broken markup is read as far as it goes.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return pages.select(F.struct("*").alias("row"), extract(html).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in code points for every row of the ``pages`` table."""
    found = extract_main_text(read_table(spark, folder, "pages"))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
