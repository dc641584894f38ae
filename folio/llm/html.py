"""Renders the visible text of HTML pages with its layout.

A page is read into a tree, adding end tags where HTML implies them and leaving out what browsers do not
show. The tree is then laid out as text: blocks on lines of their own, paragraphs set apart by an empty
line, list items with their marks and nesting, table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.text import chunks

#: Comments and tags. An unfinished one takes the rest of the page, as in browsers, so that no part is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:[!?]|/(?=[^a-zA-Z]))[^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
HIDING = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)

#: Elements without content.
VOID = set("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Elements that can stand in a head; any other one ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that browsers do not show.
UNSEEN = set("head script style title template noscript iframe noembed noframes object audio video canvas datalist svg".split())
#: Elements that stand on lines of their own.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
    "table ul caption".split()
)
#: Blocks with an empty line before and after.
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
#: What an opening tag ends: the open elements it closes, and the elements beyond which it does not look.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "table": ({"table"}, {"td", "th", "caption", "template"}),
}
SECTIONS = {"tbody", "thead", "tfoot"}
#: Parts of a table, with the open elements in which each can stand. A cell outside of a row begins one.
TABLE_PARTS = dict.fromkeys(("caption", "colgroup", *SECTIONS), {"table"}) | {"tr": {"table", *SECTIONS}}
TABLE_PARTS |= dict.fromkeys(("td", "th"), {"table", *SECTIONS, "tr"})
#: Parts of a table that hold only other parts.
BETWEEN_CELLS = {"colgroup", *SECTIONS, "tr"}
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "li", "dt", "dd", "option", "optgroup", "legend", "caption"}
DEEPEST = 200


@dataclass
class Element:
    name: str
    attributes: str = ""
    visible: bool = True
    content: list[Element | str] = field(default_factory=list)

    def __post_init__(self) -> None:
        """Takes ``visible`` from the element around this one, unless its own style says otherwise."""
        if "visib" in self.attributes.lower() and (own := VISIBILITY.findall(self.get("style") or "")):
            self.visible = own[-1].lower() == "visible"

    def get(self, name: str) -> str | None:
        for key, *values in ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return html.unescape("".join(values))
        return None

    def hidden(self) -> bool:
        if self.name in UNSEEN or self.name == "dialog" and self.get("open") is None:
            return True
        if not self.attributes.strip():
            return False
        return self.get("hidden") is not None or bool(HIDING.search(self.get("style") or ""))


def parse(page: str) -> Element:
    """The tree of a page. Elements nested deeper than ``DEEPEST`` join the deepest open one."""
    root = Element("#root")
    stack, at, size = [root], 0, len(page)

    def close(names: set[str], fence: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in fence:
                return
            if stack[depth].name in names:
                del stack[depth:]
                if len(names) == 1:
                    return

    def add(part: Element | str) -> None:
        """Adds content to the open element. What cannot stand in a head ends it; what stands between cells joins the table."""
        if stack[-1].name == "head" and (part.strip() if isinstance(part, str) else part.name not in IN_HEAD):
            stack.pop()
        parent = stack[-1]
        if parent.name in BETWEEN_CELLS and (part.strip() if isinstance(part, str) else part.name not in TABLE_PARTS):
            parent = next(x for x in reversed(stack) if x.name == "table")
        parent.content.append(part)

    def make_room(name: str) -> bool:
        """Ends what is open inside a table up to where its part ``name`` can stand; false outside of tables."""
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name == "template":
                return False
            if stack[depth].name in TABLE_PARTS[name]:
                del stack[depth + 1 :]
                if name in ("td", "th") and stack[depth].name != "tr":
                    row = Element("tr", "", stack[depth].visible)
                    add(row)
                    stack.append(row)
                return True
        return False

    while at < size:
        tag = TOKEN.search(page, at)
        if not tag:
            add(html.unescape(page[at:]))
            break
        if tag.start() > at:
            add(html.unescape(page[at : tag.start()]))
        at = tag.end()
        if not tag[2] or not tag[4]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if name == "br":
                stack[-1].content.append(Element("br"))
            elif any(x.name == name for x in stack[1:]):
                close({name}, set() if name == "table" else {"table"} if name in TABLE_PARTS else {"td", "th", "table"})
            continue
        if name in ENDS_PARAGRAPH:
            close({"p"}, {"td", "th", "button", "table"})
        if name in CLOSES:
            close(*CLOSES[name])
        if name in TABLE_PARTS and not make_room(name):
            continue
        element = Element(name, tag[3], stack[-1].visible)
        add(element)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}[\s/>]", re.IGNORECASE).search(page, at)
            element.content.append(html.unescape(page[at : end.start()] if end else page[at:]))
            at = page.find(">", end.start()) + 1 or size if end else size
        elif name not in VOID and (name in TABLE_PARTS or not tag[3].endswith("/")) and len(stack) < DEEPEST:
            stack.append(element)
    return root


class Page:
    """Text laid out so far: finished lines and the open one."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.open: list[str] = []
        self.gap = False

    def words(self, text: str) -> None:
        """Adds running text, in which white space counts as one space."""
        if words := " ".join(text.split()):
            before = text[0].isspace() and self.open and not self.open[-1].endswith(" ")
            self.open.append(" " * bool(before) + words + " " * text[-1].isspace())
        elif text and self.open and not self.open[-1].endswith(" "):
            self.open.append(" ")

    def end(self, spaced: bool = False) -> None:
        """Ends the open line; ``spaced`` asks for an empty line before whatever follows."""
        line = "".join(self.open).rstrip()
        self.open = []
        if line.strip():
            self.add([line])
        self.gap |= spaced

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


def lay_out(element: Element, page: Page) -> None:
    """Adds the visible text of an element's content to ``page``. Closed ``details`` show their summary only."""
    number, content = 1, element.content
    if element.name == "details" and element.get("open") is None:
        content = [x for x in content if isinstance(x, Element) and x.name == "summary"][:1]
    if element.name == "ol" and re.fullmatch(r"-?\d{1,9}", start := element.get("start") or ""):
        number = int(start)
    for part in content:
        if isinstance(part, str):
            page.words(part if element.visible else "")
        elif part.hidden() or not part.visible and part.name in ("hr", "img", "input"):
            continue
        elif part.name == "br":
            page.end(not page.open)
        elif part.name == "hr":
            page.end(True)
            page.add(["---"])
            page.gap = True
        elif part.name == "img":
            page.words(part.get("alt") or "")
        elif part.name == "input":
            page.words("" if (part.get("type") or "").lower() in ("hidden", "checkbox", "radio") else part.get("value") or "")
        elif part.name == "pre":
            page.end(True)
            text = "".join(texts(part)).expandtabs(8).removeprefix("\n").rstrip()
            page.add(text.split("\n")) if text else None
            page.gap = True
        elif part.name == "li":
            mark = f"{number}. " if element.name == "ol" else "- "
            number += 1
            page.end()
            block(part, page, mark, " " * len(mark))
        elif part.name in ("blockquote", "dd"):
            page.end(part.name == "blockquote")
            block(part, page, "  ", "  ")
            page.gap |= part.name == "blockquote"
        elif part.name == "table":
            page.end(True)
            table(part, page)
            page.gap = True
        elif part.name in BLOCKS:
            page.end(part.name in SPACED)
            lay_out(part, page)
            page.end(part.name in SPACED)
        else:
            lay_out(part, page)


def block(element: Element, page: Page, first: str, rest: str) -> None:
    """Adds an element's lines with ``first`` before the first line and ``rest`` before the others."""
    own = Page()
    lay_out(element, own)
    own.end()
    if own.lines:
        page.add([((first if i == 0 else rest) + line).rstrip() for i, line in enumerate(own.lines)])


def texts(element: Element) -> Iterator[str]:
    for part in element.content:
        if isinstance(part, str):
            yield part if element.visible else ""
        elif part.name == "br":
            yield "\n"
        elif not part.hidden():
            yield from texts(part)


def rows_of(element: Element) -> Iterator[Element]:
    for part in element.content:
        if isinstance(part, Element) and not part.hidden():
            if part.name == "tr":
                yield part
            elif part.name in ("tbody", "thead", "tfoot"):
                yield from rows_of(part)


def span(cell: Element, name: str, most: int) -> int:
    """How many columns or rows a cell covers."""
    number = cell.get(name) or "1"
    return max(1, min(int(number), most)) if re.fullmatch(r"\d{1,9}", number) else 1


def table(element: Element, page: Page) -> None:
    """Adds a table with its columns aligned; what stands outside of cells comes first.

    Cells keep clear of those that reach down from earlier rows. A line far longer than others of its column
    does not widen it, so that the padding stays in proportion to the text.
    """
    loose = [x for x in element.content if isinstance(x, str) or x.name not in ("tr", "tbody", "thead", "tfoot", "colgroup")]
    lay_out(Element("div", "", element.visible, loose), page)
    page.end()
    rows: list[dict[int, list[str]]] = []
    #: For the first column of a cell that covers several rows: the row below it and the column after it.
    taken: dict[int, tuple[int, int]] = {}
    lengths: dict[int, list[int]] = {}
    for number, row in enumerate(rows_of(element)):
        cells, column, narrow = {}, 0, []
        for cell in row.content:
            if isinstance(cell, Element) and cell.name in ("td", "th") and not cell.hidden():
                own = Page()
                lay_out(cell, own)
                own.end()
                while taken.get(column, (0, 0))[0] > number:
                    column = taken[column][1]
                cells[column] = own.lines
                across, down = span(cell, "colspan", 1000), span(cell, "rowspan", 65534)
                if down > 1:
                    taken[column] = number + down, column + across
                if across == 1:
                    narrow.append(column)
                column += across
        for column in narrow if len(cells) > 1 else ():
            lengths.setdefault(column, []).extend(map(len, cells[column] or [""]))
        rows.append(cells)
    starts, at = {}, 0
    for column in sorted({column for cells in rows for column in cells}):
        starts[column] = at
        own = lengths.get(column, [0])
        at += 2 + max(x for x in own if x <= 40 + 8 * sum(own) / len(own))
    lines = []
    for cells in rows:
        for i in range(max(map(len, cells.values()), default=0)):
            line = ""
            for column, own in cells.items():
                if i < len(own) and own[i]:
                    line = (line and line + "  ").ljust(starts[column]) + own[i]
            lines.append(line)
    if any(lines):
        page.add(lines)


def render(source: str) -> str:
    """The visible text of one page."""
    page = Page()
    lay_out(parse(source), page)
    page.end()
    return "\n".join(page.lines)


def render_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``).

    Null HTML gives a null text and a page without visible text an empty one. Repeated rows and null ids
    are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            found = [None if source is None else render(source) for source in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string")
