"""Visible text of web pages, laid out as a browser would.

Tags are read in order onto a stack of open elements, which closes and implies
tags the way HTML's rules do. Text inside hidden elements is skipped. Blocks
start new lines, with a blank line where a browser leaves a margin; list items
get their mark and indentation; a table's cells are aligned in columns.

Of style rules, ``display`` and ``visibility`` count, by the cascade's order.
Selectors of tags, classes and ids are obeyed, also inside or directly inside
one another; rules with other selectors are left out.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.session import configure

TOKEN = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)""",
    re.S,
)
DECLARATION = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([a-z-]+)[^;]*?(!\s*important)?\s*(?:;|\Z)", re.I)
SELECTOR = re.compile(r"(?:[\w-]+|\*)?(?:[.#][\w-]+)*")
CSS_SKIPPED = re.compile(r"""/\*.*?(?:\*/|\Z)|"[^"\n]*"|'[^'\n]*'""", re.S)
LENGTH = r"(\d*\.?\d+)(px|r?em|)"
#: A bound on the screen's size: min-width:9px, or 9px<=width<=99px with either end left out.
SIZE_BOUND = re.compile(rf"(min|max)-(width|height):{LENGTH}|(?:{LENGTH}([<>]=?))?(width|height)(?:([<>]=?){LENGTH})?")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INVISIBLE = set("head title script style template noscript datalist object iframe audio video canvas".split())
RAW = set("script style title textarea iframe noscript".split())
BLOCK = set(
    "address article aside body center dd details dialog div dl dt fieldset figcaption figure footer form header hgroup "
    "html legend li main menu nav section summary blockquote h1 h2 h3 h4 h5 h6 ol p pre table ul hr caption".split()
)
#: Blocks that a browser sets off with a margin.
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
#: An opening tag ends these open elements, up to the nearest of those that hold them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
ENDS["tbody"] = ENDS["tfoot"] = ENDS["thead"]
CELL_GAP = "  "
#: Rows that a cell may span; one with rowspan=0 reaches to the end of its table.
MOST_ROWS = 65_534
#: Parts of drawings and formulas that aren't drawn where they stand.
UNDRAWN = {"svg": set("defs desc metadata symbol clippath mask marker pattern".split()), "math": {"annotation", "annotation-xml"}}
#: The screen that pages are laid out for, in pixels, and what else holds for it.
SCREEN = {"width": 1280, "height": 800}
SCREEN_HAS = set("color hover hover:hover any-hover:hover pointer:fine any-pointer:fine orientation:landscape prefers-color-scheme:light".split())
#: Start tags that leave an open head open.
IN_HEAD = set("base basefont bgsound link meta title script style template noscript noframes".split())


def _has(feature: str) -> bool:
    """Whether a media feature such as ``min-width: 600px`` holds for the screen."""
    feature = "".join(feature.split())
    if not (bound := SIZE_BOUND.fullmatch(feature)):
        return feature in SCREEN_HAS
    end, side, size, unit, low, low_unit, low_sign, range_side, high_sign, high, high_unit = bound.groups()
    pixels = lambda number, unit: float(number) * (1 if unit == "px" else 16)
    meets = lambda a, sign, b: a == b and "=" in sign or (a < b if sign[0] == "<" else a > b)
    if end:
        return meets(SCREEN[side], ">=" if end == "min" else "<=", pixels(size, unit))
    shown = SCREEN[range_side]
    return (not low or meets(pixels(low, low_unit), low_sign, shown)) and (not high or meets(shown, high_sign, pixels(high, high_unit)))


def on_screen(media: str) -> bool:
    """Whether a media query list applies to a desktop screen; features not known here don't hold."""
    for query in media.lower().split(","):
        negated, kind = re.match(r"\s*(?:(not)\b|only\b)?\s*([a-z]*)", query).groups()
        if (kind in ("", "all", "screen") and all(map(_has, re.findall(r"\(([^()]*)\)", query)))) != bool(negated):
            return True
    return False


@dataclass
class Rule:
    """What a style rule says of one property, for elements that its selector meets."""

    weight: tuple[bool, int, int, int]
    name: str
    shows: bool
    #: From the element outwards: its tag, .classes and #ids, and whether the next ones must be its parent's.
    steps: list[tuple[set[str], bool]]


def declarations(style: str) -> list[tuple[str, bool, bool]]:
    """(property, whether it shows the element, important) in order."""
    return [(name.lower(), value.lower() not in ("none", "hidden", "collapse"), bool(important)) for name, value, important in DECLARATION.findall(style)]


def steps_of(selector: str) -> list[tuple[set[str], bool]]:
    steps, child = [], False
    for part in reversed(selector.replace(">", " > ").split()):
        if part == ">":
            steps[-1:] = [(names, True) for names, _ in steps[-1:]]
        elif SELECTOR.fullmatch(part):
            names = re.findall(r"[.#]?[\w-]+", part)
            steps.append(({n if n[0] in ".#" else n.lower() for n in names}, child))
        else:
            return []
    return steps


def rules_of(css: str) -> list[Rule]:
    """The rules of a style sheet that show or hide elements on a desktop screen."""
    css, found, at = CSS_SKIPPED.sub(" ", css), [], 0
    around: list[tuple[str, bool]] = []
    for brace in re.finditer(r"[{}]", css):
        text, at = css[at : brace.start()], brace.end()
        if brace[0] == "{":
            head = text.rpartition(";")[2].strip()
            applies = not around or around[-1][1]
            if head.startswith("@"):
                rule, _, media = head[1:].replace("(", " (", 1).partition(" ")
                applies &= on_screen(media) if rule.lower() == "media" else rule.lower() in ("supports", "layer")
            around.append((head, applies))
        elif around:
            head, applies = around.pop()
            said = declarations(text) if applies and not head.startswith("@") else []
            for steps in filter(None, map(steps_of, head.split(",") if said else [])):
                names = [n[0] for step, _ in steps for n in step]
                ids, classes = names.count("#"), names.count(".")
                found += [Rule((important, ids, classes, len(names) - ids - classes), name, shows, steps) for name, shows, important in said]
    return found


@dataclass
class Layout:
    """Lines of text as they are laid out."""

    lines: list[str] = field(default_factory=list)
    line: str = ""
    blank: bool = False

    def write(self, text: str) -> None:
        """Running text; white space collapses."""
        if text[:1].isspace() and self.line and not self.line.endswith(" "):
            self.line += " "
        if words := " ".join(text.split()):
            self.line += words + " " * text[-1].isspace()

    def end_line(self, blank: bool = False) -> None:
        if self.line.strip():
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.append(self.line.rstrip())
            self.blank = False
        self.line = ""
        self.blank |= blank

    def write_lines(self, lines: list[str]) -> None:
        """Lines whose spaces count."""
        for text in lines:
            self.end_line()
            self.line = text
            if not text.strip() and self.lines:
                self.blank = True


@dataclass
class Element:
    name: str
    hides: bool = False
    layout: Layout | None = None
    rows: list[list[tuple[list[str], int, int]]] | None = None
    span: int = 1
    down: int = 1
    #: Its place among the open elements, and its tag, .classes and #id.
    at: int = 0
    names: set[str] = field(default_factory=set)
    visible: bool = True
    #: Whether only the summary of this element shows.
    folded: bool = False
    count: int = 0
    #: Of a select: its options as (text, selected, disabled), and whether all of them show.
    options: list[tuple[str, bool, bool]] = field(default_factory=list)
    shows_all: bool = False
    selected: bool = False
    disabled: bool = False


def aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Table rows of (lines, columns spanned, rows spanned) as text with aligned columns."""
    widths: dict[int, int] = {}
    taken: dict[int, int] = {}
    placed: list[list[tuple[int, list[str]]]] = []
    for row in rows:
        at, cells, reaching = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for lines, span, down in row:
            while at in taken:
                at += 1
            cells.append((at, lines))
            if span == 1:
                widths[at] = max([widths.get(at, 0), *map(len, lines)])
            if down > 1:
                reaching |= dict.fromkeys(range(at, at + span), down - 1)
            at += span
        taken = reaching
        placed.append(cells)
    text = []
    for cells in placed:
        for i in range(max((len(lines) for _, lines in cells), default=0)):
            line, start, column = "", 0, 0
            for at, lines in cells:
                start += sum(widths.get(c, 0) + len(CELL_GAP) for c in range(column, at))
                column = at
                line = line.ljust(start) + (lines[i] if i < len(lines) else "") + CELL_GAP
            text.append(line.rstrip())
    return text


class Page:
    """The stack of open elements while a page is read."""

    def __init__(self) -> None:
        self.layout = Layout()
        self.open: list[Element] = []
        self.hiding = self.keeps_space = 0
        #: Open elements by tag, and rules by a name that the element must have.
        self.named: dict[str, list[Element]] = defaultdict(list)
        self.lists: list[Element] = []
        self.rules: dict[str, list[tuple[int, Rule]]] = defaultdict(list)
        self.n_rules = 0

    def obey(self, rules: list[Rule]) -> None:
        for rule in rules:
            self.n_rules += 1
            self.rules[min(rule.steps[0][0], default="*")].append((self.n_rules, rule))

    def seen(self) -> bool:
        return not self.hiding and (not self.open or self.open[-1].visible and not self.open[-1].folded)

    def end_head(self) -> None:
        """Both </head> and <body> may be left out: whatever can't stand in a head ends it."""
        if self.open and self.open[-1].name == "head":
            self.close_to(len(self.open) - 1)

    def text(self, raw: str) -> None:
        if raw.strip():
            self.end_head()
        if self.open and self.open[-1].name in ("select", "optgroup"):
            return
        if not self.seen() or not raw or self.open and self.open[-1].name in ("table", "tr", "thead", "tbody", "tfoot") and not raw.strip():
            return
        text = html.unescape(raw)
        if self.keeps_space:
            first, *rest = text.expandtabs().split("\n")
            self.layout.line += first
            self.layout.write_lines(rest)
        else:
            self.layout.write(text)

    def meets(self, steps: list[tuple[set[str], bool]]) -> bool:
        """Whether the open elements meet the outer steps of a selector."""
        at = len(self.open)
        for (_, child), (names, _) in zip(steps, steps[1:], strict=False):
            at -= 1
            while at >= 0 and not names <= self.open[at].names:
                at = -1 if child else at - 1
            if at < 0:
                return False
        return True

    def style(self, element: Element, attributes: str) -> None:
        """Settles whether the element and its text show."""
        name, parent = element.name, self.open[-1] if self.open else None
        found = {k.lower(): a or b or c for k, a, b, c in reversed(ATTRIBUTE.findall(attributes))} if attributes.strip() else {}
        element.names = {name, *("." + c for c in found.get("class", "").split())} | ({"#" + found["id"]} if found.get("id") else set())
        said = [
            ((rule.weight[0], False, *rule.weight[1:], order), rule.name, rule.shows)
            for key in (self.rules.keys() & {*element.names, "*"} if self.rules else ()) for order, rule in self.rules[key]
            if rule.steps[0][0] <= element.names and self.meets(rule.steps)
        ]
        if own := found.get("style"):
            said += [((important, True, 0, 0, 0, i), k, shows) for i, (k, shows, important) in enumerate(declarations(own))]
        last = {k: shows for _, k, shows in sorted(said)} if said else {}
        element.visible = last.get("visibility", parent is None or parent.visible)
        element.folded = name == "details" and "open" not in found
        shows = last.get("display", "hidden" not in found and (name != "dialog" or "open" in found))
        if parent and parent.folded:
            parent.count += name == "summary"
            shows &= name == "summary" and parent.count == 1
        element.hides = not shows or name in INVISIBLE or any(name in names and self.last(drawing) for drawing, names in UNDRAWN.items())

    def start(self, name: str, attributes: str) -> None:
        if name not in IN_HEAD:
            self.end_head()
        if name in BLOCK and self.in_scope("p"):
            self.end("p")
        ended, holders = ENDS.get(name, (set(), set()))
        while (at := self.depth(ended)) > self.depth(holders):
            self.close_to(at)
        if name in ("td", "th") and self.open and self.open[-1].name not in ("tr",) and self.in_scope("table", set()):
            self.start("tr", "")
        if name == "br":
            if not self.hiding:
                self.layout.end_line()
            return
        element = Element(name, at=len(self.open))
        self.style(element, attributes)
        if name in BLOCK and not self.hiding and not element.hides:
            self.layout.end_line(name in SPACED and not (name in ("ul", "ol") and self.in_scope("li", set())))
        if name in VOID:
            return
        self.hiding += element.hides
        self.keeps_space += name in ("pre", "textarea")
        if name in ("select", "option"):
            found = {k.lower() for k, *_ in ATTRIBUTE.findall(attributes)}
            element.shows_all, element.selected, element.disabled = (k in found for k in ("multiple", "selected", "disabled"))
            if name == "option" and self.last("select"):
                element.layout, self.layout = self.layout, Layout()
        elif name == "text" and self.last("svg") and not self.hiding:
            self.layout.write(" ")
        if name == "table":
            element.rows = []
        elif name == "tr" and (table := self.last("table")):
            table.rows.append([])
        elif name in ("td", "th") and self.last("table"):
            spans = {k.lower(): int(n) for k, n in re.findall(r"\b(colspan|rowspan)\s*=\s*[\"']?(\d{1,3})", attributes, re.I)}
            element.span, element.down = max(1, spans.get("colspan", 1)), spans.get("rowspan", 1) or MOST_ROWS
            element.layout, self.layout = self.layout, Layout()
        elif name == "li" and not self.hiding:
            lists = self.lists
            if lists:
                lists[-1].count += 1
            mark = f"{lists[-1].count}. " if lists and lists[-1].name == "ol" else "- "
            if element.visible:
                self.layout.line = "  " * max(0, len(lists) - 1) + mark
        self.open.append(element)
        self.named[name].append(element)
        if name in ("ul", "ol", "menu"):
            self.lists.append(element)

    def last(self, name: str) -> Element | None:
        return self.named[name][-1] if self.named.get(name) else None

    def depth(self, names: set[str]) -> int:
        """The place of the innermost open element of these names, or -1."""
        return max((self.named[n][-1].at for n in names if self.named.get(n)), default=-1)

    def in_scope(self, name: str, ends: set[str] = frozenset({"table", "td", "th", "caption", "button"})) -> bool:
        return self.depth({name}) > self.depth(ends)

    def end(self, name: str) -> None:
        holders = set() if name in ("table", "body", "html") else {"table"} if name in ("tr", "td", "th", "thead", "tbody", "tfoot") else {"td", "th"}
        if (at := self.depth({name})) > self.depth(holders - {name}):
            self.close_to(at)

    def close_to(self, depth: int) -> None:
        """Closes the innermost elements until ``depth`` are open."""
        while len(self.open) > depth:
            element = self.open.pop()
            self.named[element.name].pop()
            if element.name in ("ul", "ol", "menu"):
                self.lists.pop()
            if element.layout:
                self.layout.end_line()
                cell, self.layout = self.layout.lines, element.layout
                if element.name == "option":
                    if not self.hiding and (select := self.last("select")):
                        select.options.append((" ".join(cell), element.selected, element.disabled))
                elif not self.hiding and (table := self.last("table")) and table.rows:
                    table.rows[-1].append((cell, element.span, element.down))
            elif element.name == "select" and element.options and element.visible and not self.hiding:
                chosen = [t for t, selected, _ in element.options if selected][-1:] or [t for t, _, disabled in element.options if not disabled][:1]
                self.layout.write(" ".join([t for t, *_ in element.options] if element.shows_all else chosen))
            elif element.name == "table" and not self.hiding:
                self.layout.write_lines(aligned(element.rows))
            if element.name in BLOCK and not self.hiding:
                self.layout.end_line(element.name in SPACED and not (element.name in ("ul", "ol") and self.in_scope("li", set())))
            self.hiding -= element.hides
            self.keeps_space -= element.name in ("pre", "textarea")


def visible_text(source: str) -> str:
    """The text that a page shows, however long. Broken markup is read as browsers do; nothing visible gives ''."""
    page, at = Page(), 0
    while match := TOKEN.search(source, at):
        page.text(source[at : match.start()])
        at, name = match.end(), (match[2] or "").lower()
        if name and source[at - 1] != ">":
            break  # A tag that the page's end cuts off doesn't count.
        if match[1]:
            page.end(name)
        elif name:
            page.start(name, match[3])
            if name in RAW:
                close = re.compile(rf"</{name}\b", re.I).search(source, at)
                stop = close.start() if close else len(source)
                if name == "style":
                    media = re.search(r"""\bmedia\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", match[3], re.I)
                    if not media or on_screen(media[1] or media[2] or media[3] or ""):
                        page.obey(rules_of(source[at:stop]))
                elif name == "textarea":
                    page.text(source[at:stop].removeprefix("\n"))
                at = stop
    page.text(source[at:])
    page.close_to(0)
    page.layout.end_line()
    return "\n".join(page.layout.lines)


def page_text(source: Column) -> Column:
    """``visible_text`` of each whole page; NULL stays NULL, and repeated rows give the same text."""
    def render(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text, na_action="ignore")

    return F.pandas_udf(render, "string")(source)


def pages_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    configure(spark)
    return spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", page_text(F.col("html")).alias("text"))
