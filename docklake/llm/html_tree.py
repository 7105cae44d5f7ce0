"""A lenient HTML parser that builds a tree of block elements and a list of their paragraphs.

Like a browser, it closes unclosed elements and ignores unmatched end tags. Parsing is iterative and runs in time
linear in the page size, regardless of nesting depth.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
# Comments, declarations and raw text elements match no named group, so they are skipped.
TOKEN_PATTERN = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\2(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTE_LIST_PATTERN})>?
    | <[^>]*+>?""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The tree doesn't need these tags, and pages often omit them or close them too early.
IGNORED_TAGS = frozenset("html head body tbody tfoot thead".split())
# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}


@dataclass(eq=False)
class Element:
    """An HTML element. ``parent`` is its direct parent and ``container`` is its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    parent: "Element | None" = field(default=None, repr=False)
    container: "Element | None" = field(default=None, repr=False)

    @property
    def block(self) -> "Element":
        """The block that this element's text belongs to."""
        return (
            self if self.container is None or self.tag in BLOCK_TAGS else self.container
        )


# A text fragment, its innermost enclosing element, and whether it is inside a link.
TextRun = tuple[str, Element, bool]


class Page:
    """A parsed page, with ``elements`` in document order (root first) and ``paragraphs`` as lists of text runs.

    A paragraph ends at a block boundary or at two consecutive line breaks.
    """

    def __init__(self, html: str):
        self._current = Element("body")
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._in_link = self._after_break = False
        self.elements = [self._current]
        self.paragraphs: list[list[TextRun]] = [[]]
        for token in TOKEN_PATTERN.finditer(html):
            if token["text"]:
                self._add_text(
                    unescape(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", token["text"]))
                )
            elif token["tag"] and (tag := token["tag"].lower()) not in IGNORED_TAGS:
                if token["closing"]:
                    self._end(tag)
                else:
                    self._start(tag, token["attributes"])

    def _add_text(self, text: str) -> None:
        self.paragraphs[-1].append((text, self._current, self._in_link))
        self._after_break = self._after_break and text.isspace()

    def _end_paragraph(self) -> None:
        if self.paragraphs[-1]:
            self.paragraphs.append([])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._in_link = self._in_link and self._current.tag != "a"
            self._current = self._open[self._current.tag].pop().parent

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_paragraph()
            self._add_text(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self._end_paragraph()
            while (
                block := self._current.block
            ).tag == "p" or block.tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close(block)
        if tag in VOID_TAGS or (
            attribute_text.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        self._current = Element(tag, attributes, self._current, self._current.block)
        self._open[tag].append(self._current)
        self.elements.append(self._current)
        if tag == "a":
            self._in_link = "href" in attributes

    def _end(self, tag: str) -> None:
        self._in_link = self._in_link and tag != "a"
        if tag == "p" or (tag in BLOCK_TAGS and self._open[tag]):
            self._end_paragraph()
        # An inline element's end tag doesn't close the blocks that were opened inside it.
        if self._open[tag] and (
            tag in BLOCK_TAGS or self._open[tag][-1].block is self._current.block
        ):
            self._close(self._open[tag][-1])
