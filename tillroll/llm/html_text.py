"""Layout-aware text of web pages: all visible text, laid out as a browser would order it.

A tree builder closes elements that the next tag implies to be closed; a walk over the tree skips
what a browser does not show and renders the rest: blocks on lines of their own with a blank line
around paragraphs and headings, list items with their marker and indent, tables with aligned cells.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Nothing in it is read twice: an unclosed tag reaches to the end of the page, an unclosed quote is a character.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
                  re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")

#: A table cell: its text, and how many columns and rows it spans.
Cell = tuple[str, int, int]
WIDEST = 40

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript iframe noembed noframes title datalist object video audio "
                   "canvas".split())
#: Drawings and formulas, and what is not drawn of them.
FOREIGN = frozenset(["svg", "math"])
UNDRAWN = frozenset("desc defs metadata symbol clippath mask marker pattern annotation annotation-xml".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure fieldset".split())
BLOCKS = PARAGRAPHS | frozenset("html body div section article aside header footer nav main address details summary "
                                "form li dt dd figcaption hr legend caption tr center menu dir".split())

#: Which open elements a start tag closes, and the elements beyond which it never looks.
_LIST, _TABLE = frozenset("ul ol menu dir".split()), frozenset(["table"])
CLOSES = {
    "li": (frozenset(["li"]), _LIST), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])), "option": (frozenset(["option"]), frozenset(["select"])),
    "td": (frozenset(["td", "th"]), _TABLE | {"tr"}), "th": (frozenset(["td", "th"]), _TABLE | {"tr"}),
    "tr": (frozenset(["tr", "caption"]), _TABLE),
    **{tag: (frozenset("thead tbody tfoot caption".split()), _TABLE) for tag in ("thead", "tbody", "tfoot")},
    "body": (frozenset(["head"]), frozenset()),
}
_P = frozenset(["p"]), frozenset("table td th caption button object li div foreignobject".split())


class Element:
    """A tag with its attributes and children: elements and strings."""

    __slots__ = ("tag", "attributes", "children", "foreign")

    def __init__(self, tag: str, attributes: str = "", foreign: bool = False):
        self.tag, self.attributes, self.children = tag, attributes, []
        self.foreign = tag in FOREIGN or foreign and tag != "foreignobject"

    def attribute(self, name: str) -> str | None:
        for key, value in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape(value.strip("\"'"))
        return None

    def visible(self) -> bool:
        if self.tag in UNSEEN or self.foreign and self.tag in UNDRAWN:
            return False
        if not self.attributes:
            return True
        low = self.attributes.lower()
        return not ("hidden" in low and self.attribute("hidden") is not None
                    or "style" in low and _UNSEEN_STYLE.search(self.attribute("style") or ""))

    def shown(self) -> list[Element | str]:
        """The children that can be seen: of a select, the chosen option, or all options of a list box."""
        if self.tag != "select":
            return self.children
        options, todo = [], self.children[::-1]
        while todo:
            node = todo.pop()
            if isinstance(node, Element):
                if node.tag == "option":
                    options.append(node)
                else:
                    todo += node.children[::-1]
        size = self.attribute("size") or ""
        if self.attribute("multiple") is not None or size.isdecimal() and int(size) > 1:
            return [x for option in options for x in (" ", option)][1:]
        chosen = [o for o in options if o.attribute("selected") is not None]
        return chosen[-1:] or [o for o in options if o.attribute("disabled") is None][:1]


def parse(html: str) -> Element:
    """The tree of a page, with implied end tags; unclosed elements end with their parent."""
    root = Element("")
    stack = [root]
    at, end = 0, len(html)
    while at < end:
        found = _TAG.search(html, at)
        if not found:
            stack[-1].children.append(html[at:])
            break
        if found[4] == "":
            stack[-1].children.append(html[at:])
            break
        if found.start() > at:
            stack[-1].children.append(html[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            _close(stack, frozenset([tag]), _TABLE if tag not in ("table", "html", "body") else frozenset())
            continue
        if tag in BLOCKS:
            _close(stack, *_P)
        if tag in CLOSES:
            _close(stack, *CLOSES[tag])
        element = Element(tag, found[3], stack[-1].foreign)
        stack[-1].children.append(element)
        if element.foreign and found[3].endswith("/"):
            continue
        if tag in RAW:
            close = re.compile(f"</{tag}[^>]*+(?:>|\\Z)", re.I).search(html, at)
            element.children.append(html[at:close.start() if close else end])
            at = close.end() if close else end
        elif tag not in VOID:
            stack.append(element)
    return root


def _close(stack: list[Element], tags: frozenset[str], bounds: frozenset[str]) -> None:
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag in tags:
            del stack[k:]
            return
        if stack[k].tag in bounds:
            return


class _Page:
    """Lines of text in the making."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.blank = False
        self.indent = self.marker = ""

    def text(self, text: str) -> None:
        text = _BLANKS.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.lstrip(" ")
        self.line += text

    def end_line(self, blank: bool = False, forced: bool = False) -> None:
        line = self.line.rstrip(" ")
        if line or forced:
            if self.blank and self.lines and self.lines[-1]:
                self.lines.append("")
            self.blank = False
            first = self.indent[:len(self.indent) - len(self.marker)] + self.marker
            self.lines.append((first + line).rstrip())
            self.marker = ""
        self.line = ""
        self.blank |= blank

    def verbatim(self, text: str) -> None:
        for k, line in enumerate(text.split("\n")):
            if k:
                self.end_line(forced=True)
            self.line += line.rstrip("\r")

    def result(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def render(html: str | None) -> str | None:
    """The visible text of a page; null for a null page, empty if nothing is visible."""
    if html is None:
        return None
    pages = [_Page()]
    lists: list[list] = []
    tables: list[list[list[Cell]]] = []
    preformatted = 0
    todo: list[tuple[Element | str, bool]] = [(parse(html), False)]
    while todo:
        node, leaving = todo.pop()
        page = pages[-1]
        if isinstance(node, str):
            page.verbatim(unescape(node)) if preformatted else page.text(unescape(node))
            continue
        tag = node.tag
        if not leaving:
            if not node.visible():
                continue
            if tag == "text" and node.foreign:
                page.end_line()
            if tag == "br":
                page.end_line(forced=True)
            if tag in BLOCKS:
                page.end_line(blank=tag in PARAGRAPHS and not (tag in ("ul", "ol") and lists))
            if tag in ("ul", "ol"):
                start = node.attribute("start") or "1"
                lists.append([tag == "ol", int(start) if start.isdecimal() else 1, page.indent])
            elif tag == "li":
                ordered, number, outer = lists[-1] if lists else (False, 1, page.indent)
                page.marker = f"{number}. " if ordered else "- "
                page.indent = outer + " " * len(page.marker)
                if lists:
                    lists[-1][1] += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                pages.append(_Page())
            preformatted += tag == "pre"
            todo.append((node, True))
            todo += [(child, False) for child in reversed(node.shown())]
            continue
        preformatted -= tag == "pre"
        if tag in ("td", "th") and tables:
            cell = pages.pop().result()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((cell, _span(node, "colspan", 1000), _span(node, "rowspan", 65534)))
            continue
        if tag == "text" and node.foreign:
            page.end_line()
        if tag == "table":
            page.end_line()
            for line in _aligned(tables.pop()):
                page.line = line
                page.end_line(forced=True)
        if tag in BLOCKS:
            page.end_line(blank=tag in PARAGRAPHS and not (tag in ("ul", "ol") and len(lists) > 1))
        if tag in ("ul", "ol"):
            page.indent = lists.pop()[2]
        elif tag == "li":
            page.indent, page.marker = (lists[-1][2] if lists else page.indent[:-2]), ""
    return pages[0].result()


def _span(cell: Element, name: str, most: int) -> int:
    value = cell.attribute(name) or "1"
    return min(max(int(value[:9]), 1), most) if value.isdecimal() else 1


def _placed(rows: list[list[Cell]]) -> list[list[tuple[int, list[str], bool]]]:
    """Per row its cells' first column, lines, and whether they span one column; cells from rows above keep their place."""
    placed, above = [], []
    for number, row in enumerate(rows):
        above = sorted(span for span in above if span[2] > number)
        column, k, line, spans = 0, 0, [], []
        for text, across, down in row:
            while k < len(above) and above[k][0] <= column:
                column = max(column, above[k][1])
                k += 1
            line.append((column, text.split("\n"), across == 1))
            if down > 1:
                spans.append((column, column + across, number + down))
            column += across
        above += spans
        placed.append(line)
    return placed


def _aligned(rows: list[list[Cell]]) -> list[str]:
    """Rows of cells as lines, cells of one column starting at the same place.

    Cells longer than ``WIDEST`` don't widen their column, so that one of them does not fill all rows with blanks.
    """
    placed = _placed(rows)
    widths: dict[int, int] = {}
    for row in placed:
        for column, lines, single in row:
            widest = max(map(len, lines))
            widths[column] = max(widths.get(column, 0), widest if single and widest <= WIDEST else 0)
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column] = at
        at += widths[column] + 2
    out = []
    for row in placed:
        if not any(any(lines) for _, lines, _ in row):
            continue
        for k in range(max(len(lines) for _, lines, _ in row)):
            parts, length = [], 0
            for column, lines, _ in row:
                text = lines[k] if k < len(lines) else ""
                blanks = min(max(starts[column] - length, 2 if length and text else 0), 2 * WIDEST)
                parts += [" " * blanks, text]
                length += blanks + len(text)
            out.append("".join(parts).rstrip())
    return out


@F.arrow_udf(StringType())
def _render(html: pa.Array) -> pa.Array:
    return pa.array([render(x.as_py()) for x in html], pa.string())


def visible_text(html: Column | str) -> Column:
    """The visible text of each whole page, laid out in lines; null stays null."""
    return _render(html)
