"""Extract the main text of web pages by scoring their DOM trees.

After obvious boilerplate is removed, each paragraph is scored by its length and comma count, and that score is
propagated to its ancestor blocks. Each block's score is then discounted by its link density. The highest-scoring
block is kept, along with any siblings that also look like main content.
"""

import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from docklake.llm.batches import map_texts
from docklake.llm.html_tree import HEADINGS, Element, Page

BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Keywords in a class or id attribute that indicate boilerplate or main content, respectively.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
# Modifier classes such as has-sidebar or tag-cookies don't identify an element's purpose, so they are ignored.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

PARAGRAPH_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th tr".split()
)
PROSE_TAGS = HEADINGS | frozenset("blockquote dl figure ol p pre table ul".split())
COMMAS = ",，、،"
# Fraction of a paragraph's score propagated to each ancestor block, from innermost to outermost.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
CONTENT_BONUS = 1.5
MIN_SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5
MIN_PROSE_AMONG_LINKS = 80


class _Paragraph(NamedTuple):
    text: str
    block: Element
    link_chars: int


def _extract_name_tokens(element: Element) -> set[str]:
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    return {
        token.lower()
        for token in NAME_TOKEN_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", names))
    }


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in BOILERPLATE_TAGS or not attributes:
        return element.tag in BOILERPLATE_TAGS
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        # Avoid false positives: heading IDs repeat the heading text, and code uses highlighting classes like "comment".
        or (
            element.tag not in HEADINGS
            and element.block.tag != "pre"
            and bool(BOILERPLATE_KEYWORDS & _extract_name_tokens(element))
        )
    )


def _with_descendants(elements: list[Element], roots: set[Element]) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return the boilerplate elements, excluding any that wrap the main content or an article with its headline."""
    wrappers, headline_ancestors = set(), set()
    for element in reversed(elements):
        if element.tag == "h1" or element in headline_ancestors:
            headline_ancestors.add(element.parent)
        is_main = element.tag == "main" or (
            element.tag in ("article", "form") and element in headline_ancestors
        )
        if is_main or element in wrappers:
            wrappers |= {element, element.parent}
    candidates = {
        element
        for element in elements
        if element not in wrappers and _is_boilerplate(element)
    }
    article_headers = {
        element
        for element in candidates & headline_ancestors
        if element.container.tag == "article"
    }
    headlines = {
        element
        for element in _with_descendants(elements, article_headers)
        if element.block.tag == "h1"
    }
    return _with_descendants(elements, candidates) - headlines


def _extract_visible_paragraphs(page: Page) -> list[_Paragraph]:
    boilerplate = _find_boilerplate(page.elements)
    paragraphs = []
    for text_runs in page.paragraphs:
        text_runs = [run for run in text_runs if run[1] not in boilerplate]
        if text := " ".join("".join(fragment for fragment, _, _ in text_runs).split()):
            link_chars = sum(
                len(" ".join(fragment.split()))
                for fragment, _, in_link in text_runs
                if in_link
            )
            paragraphs.append(_Paragraph(text, text_runs[0][1].block, link_chars))
    return paragraphs


class _ScoredTree:
    """Character counts and content scores for the blocks that contain text."""

    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]):
        self.chars = Counter()
        self._link_chars = Counter()
        self._paragraphs = Counter()
        for text, block, link_chars in paragraphs:
            self.chars[block] += len(text)
            self._link_chars[block] += link_chars
            self._paragraphs[block] += 1
        for element in reversed(elements[1:]):
            if element in self.chars:
                for totals in (self.chars, self._link_chars, self._paragraphs):
                    totals[element.container] += totals[element]
        self.blocks = [element for element in elements if element in self.chars]
        self._points = Counter()
        for paragraph in paragraphs:
            self._pass_points(paragraph)

    def _pass_points(self, paragraph: _Paragraph) -> None:
        text, block, _ = paragraph
        score = (
            min(len(text) / FULL_PARAGRAPH_CHARS, 1)
            + sum(map(text.count, COMMAS))
            + min(len(text) / 100, 3)
        )
        is_paragraph = self._paragraphs[block] == 1 and (
            block.tag in PARAGRAPH_TAGS or not self.is_content(block)
        )
        ancestor = block.container if is_paragraph and block.container else block
        for weight in ANCESTOR_SCORE_WEIGHTS:
            self._points[ancestor] += weight * score
            if (ancestor := ancestor.container) is None:
                break

    @staticmethod
    def is_content(block: Element) -> bool:
        """Return whether a block's tag, class or id marks it as content."""
        return block.tag in ("article", "main") or bool(
            block.attributes and CONTENT_KEYWORDS & _extract_name_tokens(block)
        )

    def link_density(self, block: Element) -> float:
        """Return the fraction of a block's text that is inside links."""
        return self._link_chars[block] / self.chars[block]

    def score(self, block: Element) -> float:
        """Return a block's score after applying the link density penalty and the content bonus."""
        if block not in self._points:
            return 0.0
        return (
            self._points[block]
            * (1 - self.link_density(block))
            * (CONTENT_BONUS if self.is_content(block) else 1)
        )


def _select_main_blocks(tree: _ScoredTree) -> set[Element]:
    """Return the article enclosing the top-scoring block, or else that block and its content-like siblings."""
    best_block = max(reversed(tree.blocks), key=tree.score)
    threshold = MIN_SIBLING_SCORE_RATIO * tree.score(best_block)
    article = best_block
    while article and article.tag != "article":
        article = article.container
    if article:
        return {article}
    while (
        best_block.container
        and tree.chars[best_block.container] == tree.chars[best_block]
    ):
        best_block = best_block.container
    siblings = (
        block for block in tree.blocks if block.container is best_block.container
    )
    return {best_block} | {
        block
        for block in siblings
        if tree.link_density(block) < MAX_LINK_DENSITY
        and (block.tag in PROSE_TAGS or tree.score(block) > threshold)
    }


def extract_main_text(html: str) -> str:
    """Extract the main text of a single page; see ``main_text``."""
    page = Page(html)
    paragraphs = _extract_visible_paragraphs(page)
    if not paragraphs:
        return ""
    tree = _ScoredTree(page.elements, paragraphs)
    selected = _with_descendants(page.elements, _select_main_blocks(tree))
    containers = (
        block
        for block in tree.blocks
        if block in selected and block.tag not in PARAGRAPH_TAGS
    )
    link_lists = {
        block
        for block in containers
        if tree.link_density(block) > MAX_LINK_DENSITY and block.tag != "article"
    }
    link_list_elements = _with_descendants(page.elements, link_lists)
    return "\n".join(
        text
        for text, block, link_chars in paragraphs
        if block in selected
        and (
            block not in link_list_elements
            or len(text) - link_chars >= MIN_PROSE_AMONG_LINKS
        )
    )


def main_text(html: Column | str) -> Column:
    """Extract each page's article text, dropping menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace within a paragraph is collapsed to a single space, and paragraphs
    are joined with a newline in document order. Article headlines are kept. Score ties go to the last block.
    Malformed HTML is parsed on a best-effort basis; null, empty and boilerplate-only pages return "".
    """
    return map_texts(
        lambda pages: pa.array(map(extract_main_text, pages.to_pylist()), pa.string()),
        html,
        "string",
    )
