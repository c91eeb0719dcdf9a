"""The main text of web pages, found by scoring the tree of their elements.

Paragraphs earn points for length and commas and pass them to the elements
around them, less with each step outwards. An element's points are discounted
by the share of its text that is links. An article or main element around the
best one is the article. Without these, the best element may be just one section,
so the text around it that isn't mostly links belongs to the article too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from anomalog.llm.storage import prepare_workers

# Elements that end the block of text before them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Elements whose text is never part of an article.
LEFT_OUT = frozenset("head nav header footer aside form button select menu dialog iframe object template noscript".split())

# Those that stand within a sentence, which goes on after them.
LEFT_OUT_INLINE = frozenset("canvas svg math video audio".split())

# Elements whose content is not markup.
RAW = "script|style|textarea|title|xmp"

# Words of a class, id or role that name a page's furniture.
FURNITURE = re.compile(
    r"(?<![a-z])(ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|newsletter|subscri\w+|signup|login|"
    r"side-?bar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|contentinfo|complementary|search|comments?|disqus|replies|respond|"
    r"related|recommended|shar(e|ing)|social|popup|modal|pagination|widget)(?![a-z])"
)
# Names that mark reader comments, adverts and notices, also inside an article.
NEVER_ARTICLE = re.compile(
    r"(?<!\S)(comments?([-_](list|area|section|thread|form|box))?|disqus\w*|replies|ads?|advert\w*|adsense|ad[-_](slot|box|banner|unit)|sponsored|"
    r"cookies?[-_](notice|banner|consent|bar|message)|gdpr|newsletter([-_]\w+)?|notices?)(?!\S)"
)
# Elements whose names say what they are about, not what they are for.
HEADINGS_AND_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())
NEVER_FURNITURE = HEADINGS_AND_PARAGRAPHS | {"html", "body", "article", "main"}

# Elements that mark a named part of an article as furniture.
CONTROLS = frozenset("form button select iframe".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=>/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# Share of links from which text beside the article isn't part of it.
MOST_LINKED = 0.25

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = BLOCKS - {"html", "body"}
SAME_KIND_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|$)|<[!?/][^>]*(?:>|$)", re.I | re.S
)


class Element:
    """An open or closed block element: its place in the tree, points and amounts of text."""

    __slots__ = ("kind", "left_out", "linked", "named", "parent", "points", "size")

    def __init__(self, kind: str, parent: Element | None, left_out: bool) -> None:
        self.kind, self.parent, self.left_out = kind, parent, left_out
        self.named = False  # like furniture, but inside an article
        self.points = 0.0
        self.size = self.linked = 0

    def around(self) -> Iterator[Element]:
        """This element and those around it, outwards."""
        element = self
        while element is not None:
            yield element
            element = element.parent

    def score(self) -> float:
        return self.points * (1 - self.linked / self.size) if self.size else 0.0


def _is_hidden(kind: str, attributes: str) -> bool:
    return bool(attributes) and kind not in ("html", "body", "article", "main") and bool(HIDDEN.search(attributes))


def _is_named(kind: str, attributes: str, names: re.Pattern = FURNITURE) -> bool:
    """Whether a class, id or role names the element like furniture."""
    if kind in NEVER_FURNITURE or not attributes:
        return False
    return bool(names.search(" ".join("".join(m) for m in NAMES.findall(attributes)).lower()))


def _named_furniture(elements: list[Element]) -> set[Element]:
    """Named parts of articles that are furniture by their make-up too: mostly links, with controls, or without headings and paragraphs."""
    named = {e for e in elements if e.named}
    if not named:
        return named
    prose, controls = set(), set()
    for element in elements:
        if element.kind in CONTROLS:
            controls.update(named.intersection(element.around()))
        elif element.kind in HEADINGS_AND_PARAGRAPHS and element.size:
            prose.update(named.intersection(element.around()))
    return {e for e in named if e.linked > MOST_LINKED * e.size or e in controls or e not in prose}


def text_blocks(page: str) -> tuple[list[tuple[Element, str]], list[Element]]:
    """Blocks of text outside furniture, each with its element, and all elements."""
    inner = root = Element("html", None, False)
    elements, blocks = [root], []
    parts: list[str] = []
    linked = at = skipped = 0
    in_link, skipping = False, ""

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((inner, text))
            for element in inner.around():
                element.size += len(text)
                element.linked += min(linked, len(text))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not inner.left_out and not skipped:
            parts.append(text)
            linked += len(text) * in_link

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        kind, closing = (token[3] or "").lower(), bool(token[2])
        if not kind:
            continue
        if skipped and kind in BLOCKS:  # an inline element that was never closed ends here
            skipped = 0
        if skipped:  # inside an inline element that is left out
            if kind == skipping and not token[4].endswith("/"):
                skipped += -1 if closing else 1
            continue
        if kind == "a":
            in_link = not closing
        elif kind == "br":
            add(" ")
        elif kind in BLOCKS or kind in LEFT_OUT:
            end_block()
            in_link = False
            if closing:
                match = next((e for e in inner.around() if e.kind == kind and e.parent), None)
                inner = match.parent if match else inner
                continue
            if kind in VOID:
                continue
            ended = SAME_KIND_ENDS.get(kind, set()) | ({"p"} if kind in ENDS_PARAGRAPH else set())
            while inner.kind in ended:
                inner = inner.parent
            named = _is_named(kind, token[4])
            in_article = named and not _is_named(kind, token[4], NEVER_ARTICLE) and any(e.kind in ("article", "main") for e in inner.around())
            inner = Element(kind, inner, inner.left_out or kind in LEFT_OUT or _is_hidden(kind, token[4]) or named and not in_article)
            inner.named = in_article
            elements.append(inner)
        elif closing or kind in VOID or token[4].endswith("/"):
            continue
        elif kind in LEFT_OUT_INLINE or _is_named(kind, token[4]) or _is_hidden(kind, token[4]):
            skipped, skipping = 1, kind
    add(page[at:])
    end_block()
    if furniture := _named_furniture(elements):
        blocks = [(element, text) for element, text in blocks if furniture.isdisjoint(element.around())]
    return blocks, elements


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one to a line; empty for a null or empty page."""
    blocks, elements = text_blocks(page or "")
    for element, text in blocks:
        points = min(len(text) / 100, 3.0) + text.count(",") + (len(text) >= 25)
        outer = element.parent if element.kind in PARAGRAPHS and element.parent else element
        for step, ancestor in enumerate(outer.around()):
            ancestor.points += points / (1 if step == 0 else 2 * step)
    if not blocks:
        return ""
    best = max(elements, key=Element.score)
    marked = next((e for e in best.around() if e.kind in ("article", "main")), None)
    if marked is None:
        path = set(best.around())
        linked = {e for e in elements if e.parent in path and e not in path and e is not best and e.linked > MOST_LINKED * e.size}
        return "\n".join(text for element, text in blocks if best in element.around() or linked.isdisjoint(element.around()))
    best = marked

    enough = max(10.0, 0.2 * best.score())

    def kept(element: Element) -> bool:
        if element is best:
            return True
        if element.parent is not best.parent or best.parent is None:
            return False
        few_links = element.linked <= MOST_LINKED * element.size
        return element.score() >= enough or few_links and (element.kind in ("h1", "h2") or element.kind == "p" and element.size > 80)

    return "\n".join(text for element, text in blocks if any(map(kept, element.around())))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text, the main text of every page's html.

    Character references are decoded, white space within a block becomes one
    space, and blocks stand on lines of their own. Null, empty and textless
    pages give an empty text. Other columns are ignored.
    """
    prepare_workers(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.record_batch([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
