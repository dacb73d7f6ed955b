"""The main text of web pages, found by a minimum cut.

A page is a row of text blocks. For each block a classifier gives the cost of
calling it content and of calling it boilerplate. Neighbouring blocks and
blocks of one parent element pay for being labelled differently. The cheapest
labelling as a whole is a minimum cut, so a short paragraph inside an article
follows its surroundings while a menu next to it does not.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.hashing import slices

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is never text of the page.
SKIPPED = frozenset(("script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea"))
#: Those among them that hold plain characters up to their own end tag.
RAW = frozenset(("script", "style", "title", "iframe", "textarea"))
#: Elements of the page's body, which end a head or drawing left open before them.
BODY = frozenset(
    "body main article section nav header footer aside form div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table blockquote"
    " pre address center figure img hr br b i em strong span".split()
)
ENDED_BY = {"head": BODY, "svg": BODY, "select": frozenset(("select", "input", "textarea"))}
#: Elements of a drawing that hold ones of the page.
EMBEDDING = "foreignobject"
#: Elements inside a line of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a following one of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: Evidence for content (positive) or boilerplate (negative) from an element around a block.
ELEMENTS = {"nav": -8, "footer": -8, "aside": -8, "form": -8, "button": -8, "menu": -8, "dialog": -8}
ELEMENTS |= {"header": -5, "article": 4, "main": 3, "p": 1, "h1": 1, "h2": 1, "h3": 1, "blockquote": 1, "pre": 1}
#: The same from the names in its class, id and role, for names made of these words alone.
CLASSES = dict.fromkeys(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb"
    " breadcrumbs sidebar footer comment comments reply replies disqus cookie cookies consent notice notices popup"
    " modal subscribe newsletter signup login share sharing social related recommended widget pagination pager".split(),
    -8,
)
CLASSES |= dict.fromkeys(("article", "content", "entry", "post", "story", "main"), 1)
#: Words that may stand beside those, since they only tell which one it is or where. Others, as in `no-sidebar`, change the meaning.
PLACES = frozenset(
    "site page blog top bottom left right primary secondary header global mobile desktop area list section box bar block"
    " links items buttons text inner".split()
)
#: Elements that hold the page or its article. Their names tell what else is on the page, so none counts against them.
WHOLE = frozenset(("html", "body", "main", "article"))
CERTAIN = -8
LINKED_TEXT, PLAIN_TEXT = -4.0, 1.0
#: Evidence from which a block lies in an article, whose lists of links belong to it; there they cost less.
IN_ARTICLE, LINKED_IN_ARTICLE = 3, -1.5
ADJACENT, SAME_PARENT = 0.8, 1.2


class Block(NamedTuple):
    text: str
    evidence: float
    parent: int
    form: int = 0


class Element(NamedTuple):
    name: str
    evidence: float
    parent: int
    form: int


def named_evidence(attributes: str) -> int:
    """Evidence from the names in class, id and role; the one that speaks most for boilerplate counts."""
    hints = [0]
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = [w.lower() for w in WORD.findall(name)]
            known = [CLASSES[w] for w in words if w in CLASSES]
            if known and all(w in CLASSES or w in PLACES for w in words):
                hints.append(min(known))
    return min(hints) or max(hints)


def blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, with the evidence of the classifier.

    Markup may be broken: unclosed elements end with their parent, and a tag
    or comment cut off at the end of the page is dropped.

    Some sites put whole pages into one form. A form that holds an article or
    main element, or paragraphs with most of the page's text, therefore does
    not count against what is in it.
    """
    found, around = _blocks(html, frozenset())
    most = sum(len(b.text) for b in found) / 2
    written: Counter[int] = Counter()
    for block in found:
        if block.form < 0:
            written[-block.form] += len(block.text)
    around |= {form for form, size in written.items() if size > most}
    found = _blocks(html, frozenset(around))[0] if around else found
    return found


def _blocks(html: str, around: frozenset[int]) -> tuple[list[Block], set[int]]:
    """The blocks, given the numbers of the forms `around` the page, and those of forms that hold an article.

    A block's form is negative in a paragraph.
    """
    found: list[Block] = []
    holding: set[int] = set()
    forms = 0
    open_elements = [Element("", 0.0, 0, 0)]
    parts: list[str] = []
    inline: Counter[str] = Counter()
    unended: set[str] = set()
    count = links = linked = at = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                name, evidence, parent, form = open_elements[-1]
                share = min(1.0, linked / len(text))
                length = min(1.0, len(text) / 200)
                cost = LINKED_IN_ARTICLE if evidence >= IN_ARTICLE else LINKED_TEXT
                evidence += cost * share + PLAIN_TEXT * (length - share)
                found.append(Block(text, evidence, parent, -form if name == "p" else form))
            parts.clear()
        linked = 0

    def raw_end(name: str, at: int) -> int | None:
        """Where the end tag of a raw element ends, if there is one."""
        end = None if name in unended else re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
        if not end:
            unended.add(name)
        return end and end.end()

    def skipped_end(name: str, at: int) -> int:
        """Where a skipped element ends: after its end tag, or where its parent ends or it cannot go on."""
        inner: Counter[str] = Counter()
        outer = {element.name for element in open_elements} | {element for element in inline if inline[element]}
        while tag := TAG.search(html, at):
            at, other = tag.end(), (tag[2] or "").lower()
            if not other:
                continue
            if tag[1]:
                if inner[other]:
                    inner[other] -= 1
                elif other == name:
                    return at
                elif other in outer:
                    return tag.start()
            elif other in ENDED_BY.get(name, ()) and not inner[EMBEDDING]:
                return tag.start()
            elif other in VOID or tag[3].endswith("/"):
                continue
            elif other in RAW:
                at = raw_end(other, at) or at
            else:
                inner[other] += 1
        return len(html)

    while at < len(html):
        tag = TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name not in VOID:
                inline[name] = max(0, inline[name] + (-1 if tag[1] else 1))
            if name == "a":
                links = 0 if tag[1] else 1
            elif name == "br":
                parts.append(" ")
            continue
        close()
        if tag[1]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].name == name:
                    del open_elements[depth:]
                    break
        elif name in SKIPPED:
            if name in RAW:
                at = raw_end(name, at) or len(html)
            elif name != "svg" or not tag[3].endswith("/"):
                at = skipped_end(name, at)
        elif name not in VOID:
            if open_elements[-1].name == "p" or name in SELF_CLOSING and open_elements[-1].name == name:
                open_elements.pop()
            outer = open_elements[-1]
            form = outer.form
            if name == "form":
                form = forms = forms + 1
            elif form and name in ("article", "main"):
                holding.add(form)
            hints = [0 if name == "form" and form in around else ELEMENTS.get(name, 0)]
            if tag[3]:
                named = named_evidence(tag[3])
                hints.append(max(named, 0) if name in WHOLE else named)
            evidence = outer.evidence
            # An advert or form is one inside an article, too.
            evidence = (min(evidence, 0) if min(hints) <= CERTAIN else evidence) + sum(hints)
            count += 1
            open_elements.append(Element(name, evidence, outer.parent if name in ("p", "li") else count, form))
    close()
    return found, holding


def cheapest_labels(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in a minimum cut.

    Node `i` is tied to the source with capacity `evidence[i]` where that is
    positive, and to the sink with `-evidence[i]` where it is negative. An edge
    lets its weight flow either way. Flow is sent from the nearest source-tied
    node to each sink-tied one until none can reach it; the nodes that could
    still pass flow on to it are then the sink's side, and are never visited
    again. Ties are content.
    """
    rest, near = list(evidence), [{} for _ in evidence]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    content = [True] * len(rest)
    for sink in range(len(rest)):
        while rest[sink] < 0 and content[sink]:
            towards, queue, source = {sink: sink}, deque((sink,)), None
            while queue and source is None:
                node = queue.popleft()
                for other in near[node]:
                    if near[other][node] > 1e-9 and other not in towards and content[other]:
                        towards[other] = node
                        queue.append(other)
                        if rest[other] > 1e-9:
                            source = other
                            break
            if source is None:
                for node in towards:
                    content[node] = False
                break
            flow, node = min(rest[source], -rest[sink]), source
            while node != sink:
                flow, node = min(flow, near[node][towards[node]]), towards[node]
            rest[source] -= flow
            rest[sink] = 0.0 if -rest[sink] - flow < 1e-9 else rest[sink] + flow
            node = source
            while node != sink:
                near[node][towards[node]] -= flow
                near[towards[node]][node] += flow
                node = towards[node]
    return content


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by line ends; empty for null, empty or text-free pages."""
    found = blocks(html or "")
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    labels = cheapest_labels([b.evidence for b in found], edges)
    return "\n".join(b.text for b, content in zip(found, labels) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` (code points) of every row of `pages`.

    Repeated rows are extracted each; other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            sizes = pa.array(map(len, texts), pa.int64())
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), sizes]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
