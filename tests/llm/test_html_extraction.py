"""Test main-text extraction from HTML. All pages, including the malformed markup, are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from docklake.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import apply_to_texts

FIRST_PARAGRAPH = "The river rose in the night, as it does each spring, and by morning the low fields were under water."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, checked the dykes, and waited for the level to fall."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, about this, that, and more, number {n}</a>'
    for n in range(9)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>Home</nav><article>{ARTICLE_HTML}</article><footer>{FIRST_PARAGRAPH}</footer>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br>\n<br>{SECOND_PARAGRAPH}</table>",
        f'<div class="post">{ARTICLE_HTML}</div><div id="readerComments"><article>{ARTICLE_HTML * 5}</article></div>',
        f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy, now</div><aside>Tip</aside><p>{SECOND_PARAGRAPH}<ul>{LINKS_HTML}</ul>',
        f'<div class="cookie-notice">{FIRST_PARAGRAPH}</div><main>{ARTICLE_HTML}<form><p>Sign up<button>Go</button></form></main>',
        f'<div class="layout has-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{ARTICLE_HTML}</div></div>',
        f'<form><div class="sidebar-layout"><main>{ARTICLE_HTML}</main></div></form>',
        f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div><a href='/'>Back</a></div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f'<title>T</title><script>if (a<b) write("</p><p>x")</script><!-- <p>no</p> --><style>p{{}}</style>{ARTICLE_HTML}',
        f'<ARTICLE><P TITLE="a > b">{FIRST_PARAGRAPH}<span hidden>no</span><p style="display: none">no<p><b>{SECOND_PARAGRAPH}</i></div>',
    ],
)
def test_removes_boilerplate(page):
    assert extract_main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_article_headline_short_lines_lists_and_links():
    page = f"""<article><header><h1>High <em>water</em></h1><p>By a reporter</p></header>
        <section>{ARTICLE_HTML}</section><section><h2 id="related-work">Later</h2><p>No.</p>
        <ul><li>One<li>Two</ul><p><a href="/map">See the map</a></p></section></article>"""
    expected = [
        "High water",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Later",
        "No.",
        "One",
        "Two",
        "See the map",
    ]
    assert extract_main_text(page).split("\n") == expected


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p>  a &amp;lt; b&nbsp;&#233;\n\t&#x1F600; 1 < 2 un<i>broken</i><br>line &am</p>"
    assert extract_main_text(page) == "a &lt; b é 😀 1 < 2 unbroken line &am"


TAGS = "p div a b li td tr h1 h2 article main form header script br svg".split()
HTML_FRAGMENTS = [
    template.format(tag) for tag in TAGS for template in ("<{}>", "</{}>")
]


@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                "<a href=x>",
                "<",
                ">",
                "<!--",
                '<p a="',
                "text, ",
                " ",
                "&#0;",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in extract_main_text("".join(fragments)).splitlines()
    )


def test_handles_empty_deeply_nested_and_large_pages(spark):
    nested_page, oversized_entity_page = (
        "<div><span>" * 30_000 + FIRST_PARAGRAPH,
        f"<p>&#{'9' * 5000};</p>",
    )
    pages = [
        None,
        "",
        "<nav>Home</nav>",
        "plain text",
        nested_page,
        oversized_entity_page,
        f"<article>{ARTICLE_HTML * 15_000}",
    ]
    expected = [
        "",
        "",
        "",
        "plain text",
        FIRST_PARAGRAPH,
        "\ufffd",
        "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 15_000),
    ]
    assert apply_to_texts(spark, main_text, pages) == expected
