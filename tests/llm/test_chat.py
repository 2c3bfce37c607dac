"""Tests for chat formatting. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hailyard.llm.chat import (
    INSTRUCTION_CONTROL_TOKENS,
    conversation_digests,
    format_conversations,
    instruction_template,
    parse_turns,
)
from hailyard.llm.template_syntax import (
    Block,
    Constant,
    Field,
    TemplateError,
    fold,
    parse,
)
from hailyard.llm.templates import ChatTemplate, RenderBuffer, unescape
from tests.compare import collect_by_key, values
from tests.llm.corpus import table, with_clashing_columns

FRAGMENTS = st.sampled_from(
    [
        *INSTRUCTION_CONTROL_TOKENS,
        "\\",
        "<",
        "[",
        "/",
        "s>",
        "INST]",
        "\n",
        "😀",
        "user",
        "{{ 1 }}",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=8).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | TEXTS


def written(template, turns):
    buffer = RenderBuffer()
    for index, (role, text) in enumerate(turns):
        template.write(buffer, role, text, index, len(turns))
    return buffer


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


@given(st.lists(st.tuples(ROLES, TEXTS), min_size=1, max_size=5))
def test_render_and_parse_round_trip(turns):
    rendered = written(instruction_template(), turns)
    assert list(parse_turns(rendered.text)) == turns
    span_texts = [unescape(rendered.text[start:end]) for start, end in rendered.spans]
    assert span_texts == [text for role, text in turns if role == "assistant" and text]
    assert rendered.text.count("</s>") == sum(role == "assistant" for role, _ in turns)


def test_default_template_adds_turn_markers_and_generation_prompt():
    rendered = written(
        instruction_template(True),
        [("system", "Hi"), ("user", "a</s>"), ("assistant", "b\\")],
    )
    assert (
        rendered.text
        == r"<s>[ROLE]system[SAYS]Hi[/ROLE][INST]a<\/s>[/INST][REPLY]b\\</s>[REPLY]"
    )
    assert [rendered.text[start:end] for start, end in rendered.spans] == ["b\\\\"]


@pytest.mark.parametrize(
    "body, expected",
    [
        (
            "{{ loop.index ~ '/' ~ loop.length }}{{ '' if loop.last else ', ' }}",
            "1/2, 2/2",
        ),
        ("{{ m.role | title + ':' + m.text | trim }}", "User:<X>Bot:ok"),
        ("{{ m.text | lower }}", r" <\x> ok"),
        (
            "{% if loop.index0 % 2 == 0 and not m.role in 'robot' %}a{% elif true %}b{% else %}c{% endif %}",
            "ab",
        ),
        ("{{ m.text | length - (1 + 1) or 'none' }}", "3none"),
        (" {#- it's a note -#} {{ '}} \\n' }} \n {{- 7 -}} ", "}} \n7}} \n7"),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert (
        written(
            ChatTemplate(wrap_in_message_loop(body), ["<x>"]),
            [("user", " <X> "), ("bot", "ok")],
        ).text
        == expected
    )


def test_folds_constants_and_eliminates_dead_branches():
    body = "a{{ bos + 'b' | upper }}{% if 1 + 1 > 2 or verbose %}{{ m.role }}{% else %}{{ 3 }}{% endif %}{{ m.text }}"
    tree = parse(wrap_in_message_loop(body), {"bos": "<s>", "verbose": False})
    assert fold(tree.body) == Block((Constant("a<s>B3"), Field("message.text")))


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.text.__class__ }}"),
        wrap_in_message_loop("{{ open('secrets') }}"),
        wrap_in_message_loop("{{ m.text | eval }}"),
        wrap_in_message_loop("{{ '%999999999d' % 1 }}"),
        wrap_in_message_loop("{{ 1 2 }}"),
        wrap_in_message_loop("{{ m.text"),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ m.text }}",
        "no loop",
    ],
)
def test_rejects_unsafe_or_malformed_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


def edge_case_conversations():
    """Return each conversation's rows in turn order, heavily skewed towards one conversation."""
    long_conversation = [
        (7, turn * 10, ("user", "assistant")[turn % 2], f"[INST] {turn} \\")
        for turn in range(300)
    ]
    return [
        *long_conversation,
        *[
            (1, 0, "user", None),
            (1, 1, "assistant", ""),
            (1, 2, None, "who?"),
            (1, None, "assistant", "last"),
        ],
        *[(2, 0, "assistant", "again"), (2, 0, "assistant", "again")],
        *[(None, -1, "user", "</s>"), (None, 5, "assistant", "é😀" * 300_000)],
        (0, 3, "tool", "{}"),
    ]


def test_output_digests_match_input_digests(spark):
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in edge_case_conversations():
        turns_by_conv[conv_id].append((role or "", text or ""))

    def compute_digest(turns):
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        rendered_length = len(written(instruction_template(), turns).text)
        return (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
            rendered_length,
        )

    input_df = with_clashing_columns(
        table(spark, "conversations", edge_case_conversations()[::-1])
    )
    formatted_df = format_conversations(input_df, part_chars=100)
    digests_df = conversation_digests(formatted_df)
    assert collect_by_key(digests_df, *digests_df.columns) == {
        conv_id: compute_digest(turns) for conv_id, turns in turns_by_conv.items()
    }

    parts = sorted(
        values(formatted_df.filter("conv_id = 7"), "first_turn", "is_whole", "text")
    )
    assert len(parts) > 20 and not any(is_whole for _, is_whole, _ in parts)
    assert (
        "".join(text for _, _, text in parts)
        == written(instruction_template(), turns_by_conv[7]).text
    )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [(1, 0, "user", word) for word in "abcde"]
    forward_df, reversed_df = (
        format_conversations(table(spark, "conversations", ordered_rows))
        for ordered_rows in (rows, rows[::-1])
    )
    assert values(conversation_digests(forward_df)) == values(
        conversation_digests(reversed_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        values(
            conversation_digests(
                format_conversations(table(spark, "conversations", []))
            )
        )
        == []
    )
