"""XML documents edited as text: only the changed parts differ from the source."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

TAG = re.compile(rb"""<(?:[^>"']|"[^"]*"|'[^']*')*>""")
ORIGIN = re.compile(rb"""(\smajor-origin\s*=\s*)(?:"[^"]*"|'[^']*')""")


@dataclass
class Element:
    """An element and the bytes it takes in the document: its start tag ends at ``tag_end``."""

    name: str
    attributes: dict[str, str]
    start: int
    tag_end: int
    end: int = 0
    children: list[Element] = field(default_factory=list)

    def all(self, path: str) -> list[Element]:
        """The elements below this one that a path of names leads to, in document order."""
        found = [self]
        for name in path.split("/"):
            found = [child for element in found for child in element.children if child.name == name]
        return found


def well_formed(xml: str | None) -> bool:
    """Whether the text is one whole document, with nothing but comments and instructions around its root."""
    try:
        expat.ParserCreate("utf-8").Parse((xml or "").encode(), True)
    except expat.ExpatError:
        return False
    return True


def read_elements(data: bytes) -> Element:
    """The root element of a document, with all elements below it."""
    top = Element("", {}, 0, 0)
    opened = [top]
    parser = expat.ParserCreate("utf-8")

    def begin(name: str, attributes: dict[str, str]) -> None:
        start = parser.CurrentByteIndex
        element = Element(name, attributes, start, TAG.match(data, start).end())
        opened[-1].children.append(element)
        opened.append(element)

    def finish(name: str) -> None:
        element = opened.pop()
        empty = data[element.tag_end - 2 : element.tag_end] == b"/>"
        element.end = element.tag_end if empty else data.index(b">", parser.CurrentByteIndex) + 1

    parser.StartElementHandler, parser.EndElementHandler = begin, finish
    parser.Parse(data, True)
    return top.children[0]


def _month(element: Element) -> bool:
    return ":month:" in element.attributes.get("level", "")


def _before_blanks(data: bytes, at: int) -> int:
    while at and data[at - 1] in b" \t\r\n":
        at -= 1
    return at


def _member_edits(data: bytes, filter_: Element, new_members: list[str]) -> list[tuple[int, int, bytes]]:
    """Replace the month members of a filter; they come after its other members, which stay as they are."""
    groups = filter_.all("groupfilter")
    parent = next((g for g in groups if g.attributes.get("function") == "union"), filter_)
    members = [g for g in parent.all("groupfilter") if "member" in g.attributes]
    months = [g for g in members if _month(g)]
    if not months:
        return []
    known = {g.attributes["member"]: data[g.start : g.end] for g in reversed(months)}
    level = quoteattr(months[0].attributes["level"])
    # Each member goes and comes with the blanks before it, which hold the line break and the indent.
    begins = {g.start: _before_blanks(data, g.start) for g in months}
    blank = data[begins[months[0].start] : months[0].start]
    added = b"".join(
        blank + known.get(m, f"<groupfilter function=\"member\" level={level} member={quoteattr(m)} />".encode())
        for m in new_members[len(members) - len(months) :]
    )
    return [(begins[g.start], g.end, b"") for g in months] + [(members[-1].end, members[-1].end, added)]


def _origin_edit(data: bytes, encoding: Element, origin: str) -> tuple[int, int, bytes]:
    tag, value = data[encoding.start : encoding.tag_end], quoteattr(origin).encode()
    if ORIGIN.search(tag):
        tag = ORIGIN.sub(lambda found: found[1] + value, tag, count=1)
    else:
        name = len(b"<" + encoding.name.encode())
        tag = tag[:name] + b" major-origin=" + value + tag[name:]
    return encoding.start, encoding.tag_end, tag


def roll_document(xml: str, filters: list | None, axes: list | None) -> str:
    """Apply filter and axis changes, which name worksheets, filters and style rules by position."""
    data = xml.encode()
    sheets = read_elements(data).all("worksheets/worksheet")
    edits = []
    for change in filters if filters is not None else []:
        place = sheets[change["ws_pos"]].all("table/view/filter")[change["filter_pos"]]
        edits += _member_edits(data, place, list(change["new_members"]))
    for change in axes if axes is not None else []:
        rule = sheets[change["ws_pos"]].all("table/style/style-rule")[change["rule_pos"]]
        edits.append(_origin_edit(data, rule.all("encoding")[0], change["new_origin"]))
    parts, at = [], 0
    for start, end, text in sorted(edits, key=lambda edit: edit[:2]):
        parts += [data[at:start], text]
        at = end
    return b"".join([*parts, data[at:]]).decode()
