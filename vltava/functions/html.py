"""A small HTML tree for per-page extraction, built on the standard-library ``html.parser``.

``html.parser`` only emits events, so this module keeps a tag stack and applies the HTML rules that matter for
stored news pages: void elements never open, an open ``p`` is closed by the next block-level start tag, an open
``li`` is closed by the next ``li`` of the same list, an end tag closes everything opened after its element,
a stray end tag is ignored, and ``</p>`` with no open ``p`` makes an empty paragraph. Entities are decoded
by the parser. Text inside ``script``, ``style`` and ``template`` is raw data, never markup, and does not count
as element text.

This is per-row helper code: the extraction jobs call it inside ``mapInPandas``, one page at a time.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
CLOSES_P = frozenset(
    (
        "address article aside blockquote details dialog dir div dl fieldset figcaption figure footer form "
        "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul"
    ).split()
)
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template button".split())
RAW_TEXT = frozenset(("script", "style", "template"))


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find(self, tag: str, pred=None) -> Element | None:
        for el in self.iter():
            if el.tag == tag and (pred is None or pred(el)):
                return el
        return None

    def find_all(self, tag: str | tuple, pred=None) -> list[Element]:
        tags = (tag,) if isinstance(tag, str) else tag
        return [el for el in self.iter() if el.tag in tags and (pred is None or pred(el))]

    def text(self) -> str:
        """Its text nodes, each stripped of white space, concatenated without a separator."""
        out = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    if child.tag not in RAW_TEXT:
                        stack.append(iter(child.children))
                        break
                else:
                    piece = child.strip()
                    if piece:
                        out.append(piece)
            else:
                stack.pop()
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _current(self) -> Element:
        return self.stack[-1]

    def _open_index(self, tag: str, boundary: frozenset) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in boundary:
                return -1
        return -1

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._open_index("p", SCOPE_BOUNDARY)
            if i > 0:
                self._close_to(i)
        if tag == "li":
            i = self._open_index("li", SCOPE_BOUNDARY | {"ul", "ol"})
            if i > 0:
                self._close_to(i)
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self._current())
        self._current().children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        i = self._open_index(tag, SCOPE_BOUNDARY if tag == "p" else frozenset())
        if i > 0:
            self._close_to(i)
        elif tag == "p":
            self._current().children.append(Element("p", {}, self._current()))

    def handle_comment(self, data):
        # A comment parts the text around it into two text nodes.
        self._current().children.append(Element("#comment", {}, self._current()))

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        kids = self._current().children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root
