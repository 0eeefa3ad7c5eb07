"""Text of web pages, laid out as a reader sees it.

The markup is read into a tree; tags that HTML lets authors leave out are
implied.  All visible text is then rendered: blocks on lines of their own,
paragraphs and headings with a blank line around them, list items with their
bullet or number, and short table cells padded so that columns line up.
"""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.tables import read_table

#: A quote delimits a value only right after an equals sign, and only if it closes; elsewhere it is a plain character.
ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?"""
#: A comment, a declaration, a tag with its attributes, or text.  Unclosed markup runs to the end.
TOKENS = re.compile(rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]++|{ATTRIBUTE})*+)(?:>|\Z)|[^<]+|<""", re.S)
ATTRIBUTES = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)))?""")
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
#: White space that HTML collapses; a no-break space stays.
SPACES = re.compile(r"[ \t\n\f\r]+")

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object svg math datalist select textarea audio video canvas".split())
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in "script style textarea title iframe noscript".split()}
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "html body div section article aside header footer nav main address li dt dd form fieldset legend details summary figcaption caption".split()
)
#: What a start tag closes, and the elements within which it looks for it.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
}
FENCES = frozenset({"table", "td", "th", "html", "body"})
#: Elements nested deeper are put side by side at this depth; their text stays.
MAX_DEPTH = 150
#: Cells with longer or more lines are written as blocks of their own.
CELL_WIDTH, CELL_LINES = 60, 8


@dataclass(slots=True)
class Node:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Node | str"] = field(default_factory=list)

    def visible(self) -> bool:
        own = self.attributes
        return self.name not in UNSEEN and "hidden" not in own and not HIDING.search(own.get("style", ""))


def parse(page: str) -> Node:
    """The page's tree below a root without a name."""
    root = Node("")
    open_nodes = [root]
    at = 0
    while token := TOKENS.match(page, at):
        at = token.end()
        closing, name, rest = token.groups()
        if name is None:
            if token[0][:2] not in ("<!", "<?"):
                open_nodes[-1].children.append(html.unescape(token[0]))
            continue
        name = name.lower()
        if closing:
            _close(open_nodes, {name}, FENCES - {name} if name not in ("table", "html", "body") else frozenset())
            continue
        _imply(open_nodes, name)
        node = Node(name, {k.lower(): html.unescape(a or b or c) for k, a, b, c in ATTRIBUTES.findall(rest)} if rest.strip() else {})
        open_nodes[-1].children.append(node)
        if name in RAW:
            end = RAW[name].search(page, at)
            at = end.start() if end else len(page)
        if name not in EMPTY and len(open_nodes) < MAX_DEPTH:
            open_nodes.append(node)
    return root


def _imply(open_nodes: list[Node], name: str) -> None:
    """Close and open what the start tag implies."""
    if name == "body" or name in BLOCKS and name != "html":
        _close(open_nodes, {"head"}, frozenset())
    if name in BLOCKS:
        _close(open_nodes, {"p"}, FENCES)
    if name in CLOSES:
        names, fence = CLOSES[name]
        while _close(open_nodes, names, fence):
            pass
    if name in ("td", "th") and open_nodes[-1].name in ("table", "thead", "tbody", "tfoot"):
        row = Node("tr")
        open_nodes[-1].children.append(row)
        open_nodes.append(row)


def _close(open_nodes: list[Node], names: set[str], fence: frozenset[str] | set[str]) -> bool:
    """Close the innermost open element with one of the names, unless a fence stands before it."""
    for k in range(len(open_nodes) - 1, 0, -1):
        if open_nodes[k].name in names:
            del open_nodes[k:]
            return True
        if open_nodes[k].name in fence:
            break
    return False


class Page:
    """Collects lines; ``gap`` is the number of blank lines due before the next one."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0
        self.mark = ""

    def write(self, text: str) -> None:
        """Inline text, its white space collapsed."""
        text = SPACES.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1:] == " "):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, keep: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text or keep:
            if self.lines:
                self.lines += [""] * self.gap
            self.lines.append(self.mark + text)
            self.mark, self.gap = "", 0

    def block(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)

    def add(self, lines: list[str]) -> None:
        """Finished lines, as they are."""
        for text in lines:
            self.line = [text]
            self.end_line(keep=True)


def _render(node: Node, page: Page) -> None:
    for child in node.children:
        if isinstance(child, str):
            page.write(child)
        elif child.visible():
            _render_element(child, page)


def _render_element(node: Node, page: Page) -> None:
    name = node.name
    if name == "br":
        page.end_line(keep=True)
    elif name == "table":
        page.block(1)
        page.add(_table(node))
        page.block(1)
    elif name in ("ul", "ol"):
        page.block(0 if page.mark else 1)
        page.add(_list(node))
        page.block(1)
    elif name == "pre":
        page.block(1)
        page.add(_preserved(node).strip("\n").split("\n"))
        page.block(1)
    elif name in BLOCKS:
        gap = int(name in PARAGRAPHS)
        page.block(gap)
        _render(node, page)
        page.block(gap)
    else:
        _render(node, page)


def _lines(node: Node) -> list[str]:
    page = Page()
    _render(node, page)
    page.end_line()
    return page.lines


def _preserved(node: Node) -> str:
    return "".join(
        c if isinstance(c, str) else "\n" if c.name == "br" else _preserved(c) if c.visible() else "" for c in node.children
    )


def _list(node: Node) -> list[str]:
    """Items with bullets or numbers, further lines indented under them."""
    out, loose = [], Node("li")
    start = node.attributes.get("start", "")
    number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
    for child in node.children:
        if isinstance(child, Node) and child.name == "li":
            if not child.visible():
                continue
            mark = f"{number}. " if node.name == "ol" else "- "
            number += 1
            lines = _lines(child) or [""]
            out += [(mark + lines[0]).rstrip(), *((" " * len(mark) + line).rstrip() for line in lines[1:])]
        else:
            loose.children = [child]
            if isinstance(child, str) or child.visible():
                holder = Page()
                _render(loose, holder)
                holder.end_line()
                out += [("  " + line).rstrip() for line in holder.lines]
    return out


def _rows(node: Node) -> Iterator[Node]:
    for child in node.children:
        if isinstance(child, str):
            if child.strip():
                yield Node("tr", children=[Node("caption", children=[child])])
        elif child.visible():
            if child.name in ("thead", "tbody", "tfoot"):
                yield from _rows(child)
            else:
                yield child if child.name == "tr" else Node("tr", children=[Node("caption", children=[child])])


def _table(node: Node) -> list[str]:
    """Rows of cells; a column is as wide as its widest short cell, and long cells stand alone."""
    rows: list[list[tuple[int, list[str]]]] = []
    out: list[list[str] | None] = []
    for row in _rows(node):
        cells = [c for c in row.children if isinstance(c, Node) and c.visible() and c.name in ("td", "th")]
        others = [c for c in row.children if c not in cells and (isinstance(c, str) or c.visible())]
        if spare := _lines(Node("div", children=others)):
            out.append(spare)
        if cells:
            spans = [c.attributes.get("colspan", "") for c in cells]
            rows.append([(max(1, int(s)) if re.fullmatch("[0-9]{1,3}", s) else 1, _lines(c)) for s, c in zip(spans, cells, strict=True)])
            out.append(None)
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for span, lines in row:
            if span == 1 and not _is_long(lines):
                widths[at] = max(widths.get(at, 0), *map(len, lines), 0)
            at += span
    text, waiting = [], iter(rows)
    for own in out:
        if own is not None:
            text += own
            continue
        at, side_by_side = 0, []
        for span, lines in next(waiting):
            if _is_long(lines):
                text += _aligned(side_by_side) if side_by_side else []
                text += lines
                side_by_side = []
            else:
                side_by_side.append((sum(widths[c] + 2 for c in range(at, at + span) if c in widths), lines))
            at += span
        text += _aligned(side_by_side) if side_by_side else []
    return text


def _is_long(lines: list[str]) -> bool:
    """Whether a cell stands on lines of its own, since aligning others with it would take much space."""
    return len(lines) > CELL_LINES or any(len(line) > CELL_WIDTH for line in lines)


def _aligned(cells: list[tuple[int, list[str]]]) -> list[str]:
    """Lines of neighbouring cells, each filled up to its room."""
    depth = max(1, *(len(lines) for _, lines in cells))
    return ["".join((lines[k] if k < len(lines) else "").ljust(room - 2) + "  " for room, lines in cells).rstrip() for k in range(depth)]


def page_text(page: str) -> str:
    """All visible text of a page."""
    return "\n".join(_lines(parse(page))).strip("\n")


def visible_text(page: Column) -> Column:
    """The visible text of each page of markup.

    A null page gives null; an empty one, or one without visible text, gives an
    empty text.  Broken markup is read as far as it goes and never fails.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([None if p is None else page_text(p) for p in pages.to_pylist()], pa.string())

    return F.arrow_udf(extract, "string")(page)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return read_table(spark, folder, "pages").select("page_id", visible_text(F.col("html")).alias("text"))
