"""Extract the main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text. A linear classifier turns each block's place and
wording into a cost of calling it boilerplate or content; these are the capacities to
the two terminals of a flow network. Blocks that follow each other or share a parent
element are tied by smoothness edges, so a short or doubtful block sides with its
neighbours. The minimum cut gives the labelling of least total cost.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lurelens.sources.tables import read_table

# Comments, scripts and styles run to their end mark, or to the end of the page without one.
NOT_TEXT = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^<>]*>", re.I | re.S)
# A tag; quoted values may hold tags of their own. What follows a value tells whether its last quote really ends it. Each part is bounded and never read twice, so the search stays linear.
TAG = re.compile(r"""<(/?)([A-Za-z][^\s/<>]*)((?:[^<>"']|"[^"]{0,5000}+"(?=[\s/>])|'[^']{0,5000}+'(?=[\s/>]))*+|[^>]{0,5000}+)>""")
ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without readable page text, form controls included.
SILENT = frozenset("script style noscript template head title iframe object svg math canvas audio video select option textarea button fieldset dialog".split())
# What a head may hold. Anything else ends it, also where its end tag is left out, unless it stands within one of these.
HEAD_CONTENT = frozenset("html head base basefont bgsound link meta title style script noscript template".split())
# Inputs that a reader doesn't fill in.
NO_ANSWER = frozenset("hidden submit button image reset".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset({"ul", "ol", "dl", "table", "select"})

CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main|body|text|prose|blog)(?:$|[\s_-])", re.I)
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|side|aside|widget|footer|foot|header|masthead|topbar|toolbar|"
    r"comments?|commentlist|disqus|repl(?:y|ies)|respond|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|"
    r"related|recommended|recirc\w*|trending|pagination|pager|copyright|legal|disclaimer|tags|hidden|skip|contentinfo|complementary|navigation|dialog)(?:$|[\s_-])", re.I)
# Class names such as "has-sidebar" and "comments-open" describe the page, not the element.
PAGE_STATE = re.compile(r"(?:has|no|with|without)[-_]\S*|\S*[-_](?:open|closed)", re.I)
LANDMARKS = frozenset({"article", "main", "h1"})

# Classifier weights: evidence for content is positive.
WEIGHTS = {
    "article": 3.0, "main": 2.0, "content name": 1.5, "boilerplate name": -8.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "menu": -9.0, "header": -4.0,
    "heading": 0.5, "paragraph": 0.6, "list item": -0.3, "length": 0.5, "link share": -3.0, "form label": -6.0, "bias": 0.3,
}
NEXT_BLOCK = 0.5
SAME_PARENT = 0.7


def is_hidden(values: dict[str, str]) -> bool:
    return "hidden" in values or values.get("aria-hidden") == "true" or bool(re.search(r"display\s*:\s*none", values.get("style", "")))


def attributes(attrs: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attrs)} if attrs.strip(" /") else {}


class Element:
    """An element: its own evidence, whether its text is never read, and the form it lies in."""

    __slots__ = ("tag", "parent", "kind", "silent", "form", "chars", "landmark", "blocks", "labels", "score", "kinds")

    def __init__(self, tag: str, values: dict[str, str], parent: Element | None = None):
        self.tag, self.parent = tag, parent
        self.silent = tag in SILENT or parent is not None and parent.silent or is_hidden(values)
        self.form = parent.form if parent and parent.form else self if tag == "form" else None
        self.chars = self.blocks = self.labels = 0  # of a form: its text blocks, and those next to a control
        self.landmark = False
        self.kind = tag if tag in WEIGHTS else ""
        names = " ".join(n for k in ("class", "id", "role") for n in values.get(k, "").split() if not PAGE_STATE.fullmatch(n))
        if tag not in ("body", "html", "article", "main") and BOILERPLATE_NAMES.search(names):
            self.kind = self.kind or "boilerplate name"
        elif not self.kind and CONTENT_NAMES.search(names):
            self.kind = "content name"

    def settle(self, page_chars: int) -> None:
        """Add up the evidence from the page down to this element; its parent must be settled."""
        self.score, self.kinds = (self.parent.score, self.parent.kinds) if self.parent else (0.0, frozenset())
        kind = self.kind
        if kind == "header" and self.kinds & {"article", "main"}:
            kind = ""  # the heading of the article itself
        if kind == "boilerplate name" and self.landmark and 2 * self.chars > page_chars:
            kind = ""  # a wrapper of the page, whatever its name
        if kind and kind not in self.kinds:
            self.kinds = self.kinds | {kind}
            self.score += WEIGHTS[kind]


class Block:
    __slots__ = ("parts", "linked", "element", "label")

    def __init__(self, element: Element):
        self.parts, self.linked, self.element, self.label = [], 0, element, False


class BlockReader:
    """Collects the text blocks of a page with the element each lies in."""

    def __init__(self, html: str):
        self.stack = [Element("", {})]
        self.elements = self.stack[:]
        self.tags: Counter[str] = Counter()
        self.seen: set[str] = set()  # landmarks
        self.blocks: list[Block] = []
        self.open: Block | None = None
        self.in_link = False
        self.muted: list[str] = []  # a hidden inline element and those of the same name within it
        self.asked: Element | None = None  # the form whose control came last, if no text came since
        html, at = NOT_TEXT.sub("", html), 0
        for m in TAG.finditer(html):
            if m.start() > at:
                self.text(html[at:m.start()])
            at = m.end()
            (self.end_tag if m[1] else self.start_tag)(m[2].lower(), m[3])
        self.text(html[at:])
        for e in reversed(self.elements):
            if e.parent:
                e.parent.chars += e.chars
        for e in self.elements:
            e.settle(self.elements[0].chars)

    def close(self, tags: set[str], barrier: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``barrier`` lies within it."""
        if not any(self.tags[t] for t in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                self.tags.subtract(e.tag for e in self.stack[i:])
                del self.stack[i:]
                return
            if self.stack[i].tag in barrier:
                return

    def start_tag(self, tag: str, attrs: str) -> None:
        if tag not in HEAD_CONTENT:
            self.close({"head"}, frozenset() if tag == "body" else HEAD_CONTENT - {"head"})
        if tag == "a":
            self.in_link = True
        if tag in INLINE:
            if self.muted:
                self.muted += [tag] * (tag == self.muted[0])
            elif attrs and tag not in VOID and is_hidden(attributes(attrs)):
                self.muted = [tag]
            return
        self.open, self.in_link, self.muted = None, False, []
        values = attributes(attrs)
        if tag in ("select", "textarea") or tag == "input" and values.get("type", "").lower() not in NO_ANSWER:
            self.control()
        if tag in CLOSES_PARAGRAPH:
            self.close({"p"}, CLOSES_PARAGRAPH - {"p"})
        elif tag in CLOSES_ITSELF:
            self.close(CLOSES_ITSELF[tag], LISTS)
        if tag not in VOID:
            self.tags[tag] += 1
            self.stack.append(Element(tag, values, self.stack[-1]))
            self.elements.append(self.stack[-1])
            if tag in LANDMARKS and tag not in self.seen and self.stack[-1].kind != "boilerplate name" and not BOILERPLATE_NAMES.search(values.get("class", "")):
                self.seen.add(tag)
                for e in self.stack:
                    e.landmark = True

    def control(self) -> None:
        """Note a form control: the text right before it and right after it are its labels."""
        self.asked = self.stack[-1].form
        if self.asked and self.blocks and self.blocks[-1].element.form is self.asked:
            self.label(self.blocks[-1])

    def label(self, block: Block) -> None:
        if not block.label:
            block.label = True
            block.element.form.labels += 1

    def end_tag(self, tag: str, _: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in INLINE:
            if self.muted and tag == self.muted[0]:
                self.muted.pop()
        else:
            self.open, self.muted = None, []
            self.close({tag})

    def text(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data and not data.isspace():
            self.close({"head"})
        if self.muted or self.stack[-1].silent or self.open is None and (not data or data.isspace()):
            return
        if self.open is None:
            self.open = Block(self.stack[-1])
            self.blocks.append(self.open)
            form = self.open.element.form
            if form:
                form.blocks += 1
                if self.asked is form:
                    self.label(self.open)
            self.asked = None
        self.open.parts.append(entities.unescape(data))
        self.open.element.chars += len(data.strip())
        if self.in_link:
            self.open.linked += len(data)


def content_score(block: Block, text: str) -> float:
    """Evidence that a block is content; negative for boilerplate."""
    tag = block.element.tag
    kind = "heading" if len(tag) == 2 and tag[0] == "h" and tag[1].isdigit() else {"p": "paragraph", "pre": "paragraph", "blockquote": "paragraph", "li": "list item"}.get(tag)
    # Labels are short, and most text of a form that asks questions is next to a control; a form around the whole page has few such places.
    form = block.element.form
    label = form.labels / form.blocks * min(1.0, 80 / len(text)) if block.label else 0.0
    return (WEIGHTS["bias"] + block.element.score + (WEIGHTS[kind] if kind else 0.0) + WEIGHTS["form label"] * label
            + WEIGHTS["length"] * math.log1p(len(text) / 20) + WEIGHTS["link share"] * min(1.0, block.linked / len(text)))


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes to minimise the scores gone against plus the capacities of the edges cut.

    A node with a positive score is tied to the content terminal by that capacity, one
    with a negative score to the other. Flow is sent along shortest paths until no
    path is left; nodes that can still reach the boilerplate terminal are boilerplate.
    """
    links: list[list[list]] = [[] for _ in scores]  # [neighbour, capacity left, index of the opposite link]
    for a, b, capacity in edges:
        links[a].append([b, capacity, len(links[b])])
        links[b].append([a, capacity, len(links[a]) - 1])
    left = list(scores)  # what each node can still take from, or give to, its terminal
    while True:
        # Distances to the boilerplate terminal over links with capacity left.
        distance = [0 if s < -1e-9 else -1 for s in left]
        queue = deque(i for i, d in enumerate(distance) if d == 0)
        while queue:
            node = queue.popleft()
            for to, _, back in links[node]:
                if distance[to] < 0 and links[to][back][1] > 1e-9:
                    distance[to] = distance[node] + 1
                    queue.append(to)
        sources = [i for i, s in enumerate(left) if s > 1e-9 and distance[i] > 0]
        if not sources:
            return [d < 0 for d in distance]
        tried = [0] * len(scores)
        for source in sources:
            path: list[list] = []
            node = source
            while left[source] > 1e-9:
                if distance[node] == 0 and left[node] < -1e-9:
                    flow = min([left[source], -left[node], *(link[1] for link in path)])
                    left[source] -= flow
                    left[node] += flow
                    for link in path:
                        link[1] -= flow
                        links[link[0]][link[2]][1] += flow
                    path, node = [], source
                    continue
                while tried[node] < len(links[node]):
                    link = links[node][tried[node]]
                    if link[1] > 1e-9 and distance[link[0]] == distance[node] - 1:
                        break
                    tried[node] += 1
                else:
                    if not path:
                        break
                    link = path.pop()
                    node = links[link[0]][link[2]][0]
                    tried[node] += 1
                    continue
                path.append(link)
                node = link[0]


def main_text(html: str) -> str:
    """The content blocks of a page in page order, joined by single spaces."""
    found = [(b, t) for b in BlockReader(html).blocks if (t := " ".join("".join(b.parts).split()))]
    scores = [content_score(b, t) for b, t in found]
    edges, last = [], {}
    for i, (block, _) in enumerate(found):
        if i:
            edges.append((i - 1, i, NEXT_BLOCK))
        parent = id(block.element)
        if block.element.tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6"):
            parent = block.element.kinds  # siblings lie in the same regions
        if parent in last:
            edges.append((last[parent], i, SAME_PARENT))
        last[parent] = i
    return " ".join(t for (_, t), keep in zip(found, minimum_cut(scores, edges), strict=True) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Main text of each page: id, the ``keep`` columns, text, n_chars (code points).

    Menus, headers, footers, sidebars, notices, adverts, form controls and their labels,
    scripts and reader comments are left out, and nothing else. Character references are decoded and
    white space inside a block becomes one space. A null, empty or text-free page
    gives an empty text; repeated rows give repeated results.
    """
    fields = {f.name: f.dataType.simpleString() for f in pages.schema}
    kept = [f"_{i}" for i in range(len(keep))]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) if html else "" for html in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    schema = ", ".join([f"id {fields[id_col]}", *(f"{k} {fields[c]}" for k, c in zip(kept, keep, strict=True)), "text string", "n_chars long"])
    found = pages.selectExpr(f"`{id_col}` as id", *(f"`{c}` as {k}" for k, c in zip(kept, keep, strict=True)), f"`{html_col}` as html").mapInPandas(extract, schema)
    return found.toDF(id_col, *keep, "text", "n_chars")


def extract_main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
