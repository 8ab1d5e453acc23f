"""A small browser-style HTML tree builder on top of the standard library.

Captured shop pages are ordinary, often broken HTML: unclosed documents,
implied end tags, entities and script text that contains markup. Spark's
``xpath`` functions need well-formed XML, so the one piece of per-row Python
in the engine builds a light DOM with the browser's main recovery rules and
answers a few fixed questions about it (see ``page_rules``).

Rules kept from the HTML standard's tree construction:

* void elements never take children; ``<x/>`` on a non-void HTML element is
  an ordinary start tag;
* a start tag of a block element closes an open ``p``; ``li``, ``dd``/``dt``
  and ``option`` close their open siblings; a heading closes an open heading;
* table rows and cells close open ones of the same table only;
* an end tag closes the nearest open element of that name unless a special
  element stands in between, which the end tag of a formatting element leaves
  open; an unmatched end tag is ignored, except ``</p>`` (an empty ``p``) and
  ``</br>`` (a ``br``);
* script, style, title and textarea hold text only; references are decoded in
  text and attribute values; the first of repeated attributes wins;
* the content of ``template`` is left out;
* input end closes everything.
"""

from __future__ import annotations

import html.entities
import re
from collections.abc import Callable, Iterable
from html.parser import HTMLParser

# Elements that never have content (HTML standard, "void elements").
VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param "
    "source track wbr".split()
)

# Start tags that close an open p element (HTML standard, "in body" insertion mode).
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr listing main menu nav ol p "
    "plaintext pre search section summary table ul xmp".split()
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Start tags that close something, or are ignored, or change how text is read.
OPENS_BY_RULE = CLOSES_P | HEADINGS | frozenset("html head body li dd dt option a td th tr title textarea".split())

# The standard's "special" category: an end tag never closes past one of these.
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button "
    "caption center col colgroup dd details dir div dl dt embed fieldset figcaption figure "
    "footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img "
    "input keygen li link listing main marquee menu meta nav noembed noframes noscript "
    "object ol p param plaintext pre script search section select source style summary "
    "table tbody td template textarea tfoot th thead title tr track ul wbr xmp".split()
)

# Formatting elements: their end tag ends the formatting, not the elements in them.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())

# Boundaries of the standard's default element scope.
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
# Those of open paragraphs and of list items.
P_BOUNDARY = SCOPE_BOUNDARY | {"button"}
LI_BOUNDARY = SCOPE_BOUNDARY | {"ol", "ul"}

# Parts of tables: their end tags look past open cells, up to the table.
TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
# Special elements that a new list item may not look past for an open sibling.
_LIST_ITEM_STOP = SPECIAL - {"address", "div", "p"}


# New elements after which a reader may release what it has read of a page.
HELD_ELEMENTS = 5000


class Comment(str):
    """A comment node; it is a child node but contributes no text."""


HTML_SPACE = re.compile("[ \\t\\n\\f\\r]+")
ATTRIBUTE_VALUE = re.compile(r"""=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")
# An ordinary tag and the text up to the next one: no references, and attributes, if any, in double or single quotes.
# Elements whose content is, or may be, text alone are left to the standard library.
ORDINARY_TAG = re.compile(
    r"""<(?!(?i:script|style|title|textarea|iframe|xmp|plaintext|no))(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[ \n]+[a-zA-Z][a-zA-Z0-9_:-]*=(?:"[^"&]*"|'[^'&]*'))*)>(?:([^<&]+)(?=<))?"""
)
ORDINARY_ATTRIBUTE = re.compile(r"""([^\s=]+)=(?:"([^"]*)"|'([^']*)')""")
REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z][a-zA-Z0-9]*;?)")


def attribute_text(written: str) -> str:
    """Decode references in an attribute value; a name without ``;`` stays if ``=``, a letter or a digit follows."""

    def decode(found: re.Match) -> str:
        reference = found.group()
        if reference[1] == "#":
            return html.unescape(reference)
        follows = written[found.end() : found.end() + 1]
        known = reference[1:] in html.entities.html5 and (reference[-1] == ";" or follows != "=")
        return html.entities.html5[reference[1:]] if known else reference

    return REFERENCE.sub(decode, written)


class Element:
    """An element node with its attributes and ordered child nodes."""

    __slots__ = ("tag", "attrs", "children", "parent", "n_elements", "position")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.n_elements = 0
        self.position = 0  # 1-based position among the parent's element children

    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return [name for name in HTML_SPACE.split(value) if name] if value else []

    def text(self) -> str:
        """All descendant text, untrimmed, in document order."""
        parts: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for node in stack[-1]:
                if isinstance(node, Element):
                    stack.append(iter(node.children))
                    break
                if not isinstance(node, Comment):
                    parts.append(node)
            else:
                stack.pop()
        return "".join(parts)

    def sole_string(self) -> str | None:
        """The string of an element with exactly one child, followed down to one text node."""
        node = self
        while True:
            if len(node.children) != 1:
                return None
            child = node.children[0]
            if isinstance(child, Element):
                node = child
                continue
            if isinstance(child, Comment):
                return None
            return child


class _TreeBuilder(HTMLParser):
    def __init__(self, release: Callable[[list[Element]], bool] | None = None):
        super().__init__(convert_charrefs=True)
        self._release = release
        self._held = 0
        self.root = Element("#document", {}, None)
        self.stack: list[Element] = [self.root]
        self._foreign = 0

    # -- helpers -----------------------------------------------------------------
    @property
    def current(self) -> Element:
        return self.stack[-1]

    def _append(self, node) -> None:
        """Add a text or a comment."""
        parent = self.stack[-1]
        if parent.tag == "template":
            return
        children = parent.children
        if type(node) is str and children and type(children[-1]) is str:
            children[-1] = children[-1] + node
        else:
            children.append(node)

    def _as_written(self, attrs) -> list:
        """Attributes with references decoded by the browser's rule for attribute values."""
        start_tag = self.get_starttag_text()
        if not start_tag or "&" not in start_tag:
            return attrs
        written = [m.group(1) or m.group(2) or m.group(3) for m in ATTRIBUTE_VALUE.finditer(start_tag, start_tag.find(" ") + 1 or len(start_tag))]
        with_value = [k for k, (_, value) in enumerate(attrs) if value]
        written = [value for value in written if value]
        if len(written) != len(with_value):
            return attrs
        decoded = dict(zip(with_value, map(attribute_text, written)))
        return [(name, decoded.get(k, value)) for k, (name, value) in enumerate(attrs)]

    def _open(self, tag: str, attrs) -> Element:
        """Add an element; ``attrs`` are pairs as the tokenizer gives them, or the finished dictionary."""
        if type(attrs) is not dict:
            pairs, attrs = self._as_written(attrs) if attrs else (), {}
            for name, value in pairs:
                if name not in attrs:
                    attrs[name] = "" if value is None else value
        parent = self.stack[-1]
        element = Element(tag, attrs, parent)
        self._held += 1
        if parent.tag != "template":  # its content is no part of the document
            parent.n_elements += 1
            element.position = parent.n_elements
            parent.children.append(element)
        return element

    def _open_path(self) -> list[Element]:
        """The element that takes the next node, and all around it."""
        path = [self.current]
        while path[-1].parent is not None:
            path.append(path[-1].parent)
        return path

    def _in_scope(self, tags, boundary=SCOPE_BOUNDARY) -> bool:
        for element in reversed(self.stack):
            if element.tag in tags:
                return True
            if element.tag in boundary:
                return False
        return False

    def _pop_until(self, tags) -> None:
        while len(self.stack) > 1:
            element = self.stack.pop()
            if element.tag in tags:
                return

    def _close_p(self) -> None:
        if self._in_scope(("p",), P_BOUNDARY):
            self._pop_until(("p",))

    def _close_sibling(self, names, boundary) -> None:
        for element in reversed(self.stack):
            if element.tag in names:
                self._pop_until((element.tag,))
                return
            if element.tag in boundary:
                return

    def _end_formatting(self, tag) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                special = any(element.tag in SPECIAL for element in self.stack[i:])
                del self.stack[i : i + 1 if special else None]
                return
            if self.stack[i].tag in SCOPE_BOUNDARY:
                return

    # -- tokens ------------------------------------------------------------------
    def updatepos(self, i, j):
        return j  # line numbers are not asked for

    def parse_starttag(self, i):
        """Read the start tag at ``i``, and with it all ordinary tags and texts that follow; returns where they end."""
        markup = self.rawdata
        token = ORDINARY_TAG.match(markup, i)
        if token is None:
            return super().parse_starttag(i)
        while token is not None:
            end, tag, attrs, text = token.groups()
            if end:
                self.handle_endtag(tag.lower())
            else:
                # The first of repeated attributes wins, so it is put in last.
                found = reversed(ORDINARY_ATTRIBUTE.findall(attrs)) if attrs else ()
                self.handle_starttag(tag.lower(), {name.lower(): a or b for name, a, b in found})
            if text:
                self._append(text)
            i = token.end()
            token = ORDINARY_TAG.match(markup, i)
        return i

    # -- parser callbacks --------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if self._release and self._held >= HELD_ELEMENTS and self._release(self._open_path()):
            self._held = 0
        if self._foreign:
            self.stack.append(self._open(tag, attrs))
            return
        if tag in OPENS_BY_RULE and not self._make_room(tag):
            return
        element = self._open(tag, attrs)
        if tag in VOID:
            return
        self.stack.append(element)
        if tag in ("svg", "math"):
            self._foreign += 1

    def _make_room(self, tag) -> bool:
        """Close what a new element of this name ends; False if it is not to be opened."""
        if tag in ("html", "body", "head") and any(e.tag == tag for e in self.stack):
            return False
        if tag in CLOSES_P:
            self._close_p()
        if tag in HEADINGS and self.current.tag in HEADINGS:
            self.stack.pop()
        elif tag == "li":
            self._close_sibling(("li",), _LIST_ITEM_STOP)
            self._close_p()
        elif tag in ("dd", "dt"):
            self._close_sibling(("dd", "dt"), _LIST_ITEM_STOP)
            self._close_p()
        elif tag == "option" and self.current.tag == "option":
            self.stack.pop()
        elif tag == "a":
            self._end_formatting("a")
        elif tag in ("td", "th"):
            self._close_sibling(("td", "th"), ("tr", "table"))
        elif tag == "tr":
            self._close_sibling(("tr",), ("table",))
        elif tag in ("title", "textarea"):
            self.set_cdata_mode(tag)
        return True

    def handle_startendtag(self, tag, attrs):
        if self._foreign or tag in VOID:
            self._open(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.stack[-1].tag == tag and not self._foreign and tag not in ("html", "body", "head"):
            self.stack.pop()
            return
        if self._foreign:
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == tag:
                    del self.stack[i:]
                    if tag in ("svg", "math"):
                        self._foreign -= 1
                    return
            return
        if tag == "br":
            self._open("br", [])
            return
        if tag == "p":
            if not self._in_scope(("p",), P_BOUNDARY):
                self._open("p", [])
            else:
                self._pop_until(("p",))
            return
        if tag in ("html", "body", "head"):
            return
        if tag in FORMATTING:
            self._end_formatting(tag)
            return
        if tag in SPECIAL:
            tags = HEADINGS if tag in HEADINGS else (tag,)
            boundary = ("table", "template") if tag in TABLE_PARTS else LI_BOUNDARY if tag == "li" else SCOPE_BOUNDARY
            if self._in_scope(tags, boundary):
                self._pop_until(tags)
            return
        for i in range(len(self.stack) - 1, 0, -1):
            element = self.stack[i]
            if element.tag == tag:
                del self.stack[i:]
                return
            if element.tag in SPECIAL:
                return

    def handle_data(self, data):
        if data:
            self._append(html.unescape(data) if self.cdata_elem in ("title", "textarea") else data)

    def handle_comment(self, data):
        self._append(Comment(data))

    unknown_decl = handle_pi = handle_comment


def parse_html(markup: str | Iterable[str] | None, release: Callable[[list[Element]], bool] | None = None) -> Element:
    """Build the tree of one page; a NULL page gives an empty document.

    A long page may come in pieces, each but the first starting with a ``<``.
    On a long page, ``release`` is called now and then with the elements that
    are still open, innermost first. It may read the tree so far, take finished
    nodes out of it, and return whether it did.
    """
    builder = _TreeBuilder(release)
    if markup:
        for piece in (markup,) if isinstance(markup, str) else markup:
            builder.feed(piece.replace("\r\n", "\n").replace("\r", "\n"))
        builder.close()
    return builder.root


def iter_elements(root: Element):
    """All elements below ``root`` in document order."""
    stack = [iter(root.children)]
    while stack:
        for node in stack[-1]:
            if isinstance(node, Element):
                yield node
                stack.append(iter(node.children))
                break
        else:
            stack.pop()
