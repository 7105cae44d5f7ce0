"""Test the chat template compiler and conversation formatting. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from docklake.llm.chat import (
    DEFAULT_TEMPLATE,
    digest_conversations,
    format_conversations,
    parse_turns,
)
from docklake.llm.chat_syntax import Block, Constant, Print, TemplateError, parse
from docklake.llm.chat_template import FILTERS, ChatTemplate, fold_constants, unescape
from docklake.llm.tables import CORPUS_SCHEMAS
from tests.comparison import assert_same_rows
from tests.llm.corpus import table

CONVERSATION_SCHEMA = CORPUS_SCHEMAS["conversations"]
NUMBERED_TEMPLATE = ChatTemplate(
    """{% set gap = ' ' %}{{ bos }}{% for m in messages -%}
    {{ loop.index }}/{{ loop.length }}{{ gap }}{% generation %}{{ m['content'] }}{% endgeneration %}
    {{- '' if loop.last else ',' }}{% endfor %}{# the end #}.""",
    constants={"bos": "<s>"},
)


def wrap_in_message_loop(body):
    return f"{{% for m in messages %}}{body}{{% endfor %}}"


def digest_row(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ m.role | upper ~ ':' + m.content | trim }}", "USER:hi"),
        ("{{ 1 + 7 % 4 - -1 }} {{ (1 + 7) % 4 }}", "5 0"),
        ("{{ m.role not in ['a', 'b'] and not loop.index0 > 0 }}", "True"),
        (
            "{{ m.name or 'nobody' }} {{ m.name | default(m.role[-1]) }}{{ m.role[9] }}",
            "nobody r",
        ),
        ("{% if m.role == 'a' %}A{% elif loop.first %}B{% else %}C{% endif %}", "B"),
        ("{% set n = m.content | replace('i', 'ello') | length %}{{ n }}", "7"),
        (" a {{- '}} {%\\n' -}} b ", " a}} {%\nb "),
        ("{{ m.role.__class__ }}{{ m.items }}", ""),
    ],
)
def test_renders_expressions_and_statements(body, expected):
    assert (
        ChatTemplate(wrap_in_message_loop(body))
        .render([{"role": "user", "content": " hi "}])
        .text
        == expected
    )


def test_folds_constants_into_plain_text():
    source = "a{% if size > 2 or unknown %}{{ name | upper ~ size + 1 }}{% else %}{{ unknown }}{% endif %}b"
    assert fold_constants(parse(source, FILTERS), {"size": 3, "name": "x"}) == Block(
        (Print(Constant("aX4b")),)
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ m.role.upper() }}"),
        wrap_in_message_loop("{{ __builtins__ }}"),
        wrap_in_message_loop("{{ m.role | eval }}"),
        wrap_in_message_loop("{{ 'x' * 1000000000 }}"),
        wrap_in_message_loop("{{ '%999999999d' % 1 }}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("{% if m %}"),
        wrap_in_message_loop("{{ 'open }}"),
        wrap_in_message_loop("{{ }}"),
        "no loop",
    ],
)
def test_rejects_malformed_templates_and_sandbox_escapes(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


TEXT_FRAGMENTS = [
    "### Assistant:",
    "### Role:",
    "</turn>",
    "</role>",
    "\\",
    "#",
    "<",
    "\n",
    " ",
    "assistant",
    "é",
]
adversarial_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_text, adversarial_text
        ),
        max_size=4,
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(turns):
    rendered = DEFAULT_TEMPLATE.render(
        [{"role": role, "content": text} for role, text in turns]
    )
    assert list(parse_turns(rendered.text)) == turns
    loss_texts = [
        unescape(rendered.text[start:end]) for start, end in rendered.loss_spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant" and text]


def test_chunks_concatenate_to_full_conversation(spark):
    rows = [(1, turn, "user", f"é{turn}") for turn in range(-3, 40, 2)]
    chunks = (
        format_conversations(
            table(spark, rows[::-1], CONVERSATION_SCHEMA), NUMBERED_TEMPLATE, 8
        )
        .orderBy("first_turn")
        .collect()
    )
    assert len(chunks) == 6 and not any(chunk.is_whole for chunk in chunks)
    expected_text = (
        "<s>"
        + ",".join(f"{i}/22 {row[3]}" for i, row in enumerate(rows, start=1))
        + "."
    )
    assert "".join(chunk.text for chunk in chunks) == expected_text
    assert [
        chunk.text[start:end] for chunk in chunks for start, end in chunk.loss_spans
    ] == [row[3] for row in rows]


def test_round_trips_nulls_ties_duplicates_and_large_conversation(spark):
    edge_case_rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "assistant", None),
        (1, 0, "user", "b"),
    ]
    edge_case_rows += [(1, 5, None, "who"), (None, 0, "assistant", "lost")]
    large_conversation = [
        ("assistant" if turn % 2 else "user", f"{turn} " * 900) for turn in range(2500)
    ]
    rows = edge_case_rows + [
        (2, turn, *content) for turn, content in enumerate(large_conversation)
    ]
    expected = [
        digest_row(
            1,
            [
                ("assistant", ""),
                ("user", "b"),
                ("user", "b"),
                ("", "who"),
                ("user", "last"),
            ],
        ),
        digest_row(None, [("assistant", "lost")]),
        digest_row(2, large_conversation),
    ]
    digests_df = digest_conversations(
        format_conversations(table(spark, rows, CONVERSATION_SCHEMA))
    )
    assert_same_rows(digests_df.drop("formatted_chars"), expected)
