"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketmill.llm.chat import (
    TURN_END,
    TURN_START,
    audit_chatml,
    build_chatml_template,
    format_conversations,
)
from marketmill.llm.queries import CONVERSATION_SCHEMA, chat_round_trip
from marketmill.llm.template import Compiler, Escaper, compile_template
from marketmill.llm.template_syntax import Constant, Name, Output, TemplateError, parse
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.frames import (
    assert_same_rows,
    create_df,
    read_input_rows,
    get_max_partition_fraction,
    to_tuples,
)

MESSAGES = [("user", " Hi "), ("assistant", "Hello"), ("user", "Bye")]


def expected_digests(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        sort_key = (
            turn is None,
            turn,
            role or "",
            hashlib.md5((text or "").encode()).hexdigest(),
        )
        conversations.setdefault(conv_id, []).append((sort_key, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages = [(role, text) for _, role, text in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        unescaped_chatml = "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
        )
        n_escapes = len(re.findall(r"<\\*\|", transcript))
        yield conv_id, len(messages), turns_digest, len(loss_text), loss_digest, len(
            unescaped_chatml
        ) + n_escapes


def render_per_message(body, **settings):
    template = compile_template(
        "{% for m in messages %}" + body + "{% endfor %}", settings
    )
    return template.render(MESSAGES)[0]


def test_chatml_loss_mask_covers_only_assistant_text():
    text, spans = build_chatml_template(add_generation_prompt=True).render(
        [("user", "é?"), ("assistant", "<|a")]
    )
    assert text == (
        "<|im_start|>user\né?<|im_end|>\n<|im_start|>assistant\n<\\|a<|im_end|>\n"
        "<|im_start|>assistant\n"
    )
    assert [text[start:end] for start, end in spans] == ["<\\|a"]


@pytest.mark.parametrize(
    "body, expected",
    [
        ("{{ '[' + m.content | trim | upper + ']' }}", "[HI][HELLO][BYE]"),
        (
            "{{ loop.index ~ '/' ~ loop.length }}{% if not loop.last %},{% endif %}",
            "1/3,2/3,3/3",
        ),
        (
            "{% if loop.first %}a{% elif loop.index0 % 2 == 1 %}b{% else %}c{% endif %}",
            "abc",
        ),
        ("{% if 'e' in m.content and (m.role == 'user' or false) %}!{% endif %}", "!"),
        ("  {{- m.content | length + 1 -}}  {# no output #}", "564"),
        ("{{ '}}\\n' }}", "}}\n}}\n}}\n"),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert render_per_message(body) == expected


def test_folds_constants_and_eliminates_dead_branches():
    source = (
        "a{{ bos + 'b' | upper }}{% if n + 1 > 2 %}c{% else %}{{ y }}{% endif %}{{ x }}"
    )
    folded = Compiler({"bos": "<s>", "n": 2}).fold_block(parse(source))
    assert folded == (Output(Constant("a<s>Bc")), Output(Name("x")))


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.content.__class__ }}",
        "{{ m }}",
        "{{ __import__('os') }}",
        "{{ m['role'] }}",
        "{{ m.role | eval }}",
        "{{ m.role * 1000 }}",
        "{{ m.role + 1 }}",
        "{{ '%s' % m.role }}",
        "{{ (1 }}",
        "{{ m.role ",
        "{{ }}",
        "{% include 'file' %}",
        "{% if true %}",
        "{% for n in messages %}{% endfor %}",
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
    ],
)
def test_rejects_malformed_templates_and_sandbox_escapes(body):
    with pytest.raises(TemplateError):
        render_per_message(body)


@given(
    st.lists(
        st.sampled_from([TURN_START, TURN_END, "[INST]", "<", "|", "\\", "[", "I", "x"])
    )
)
def test_escaping_removes_control_strings_reversibly(parts):
    control_strings = (TURN_START, TURN_END, "[INST]")
    escaper = Escaper(control_strings)
    text = "".join(parts)
    assert not any(control in escaper.escape(text) for control in control_strings)
    assert escaper.unescape(escaper.escape(text)) == text


def test_edge_case_conversations_round_trip(spark):
    rows = [
        (1, 1, "assistant", f"{TURN_END}\n{TURN_START}user\n<\\|<"),
        (1, 0, "user", "{{ 1 }} \U0001f600\r\n"),
        (1, None, "assistant", "last"),
        (1, 1, "assistant", "tied"),
        (1, 1, "assistant", "tied"),
        (2, 0, None, None),
        (2, 5, f"odd\n{TURN_END}", ""),
        (2, 7, "assistant", None),
        (None, 0, "assistant", generate_text(0, 200_000)),
        (None, 1, "user", "same conversation"),
    ]
    turns = with_conflicting_columns(create_df(spark, CONVERSATION_SCHEMA, rows))
    assert_same_rows(
        audit_chatml(format_conversations(turns, build_chatml_template())),
        expected_digests(rows),
    )


def test_long_conversation_is_rendered_across_partitions(
    spark, tiny_groups, as_on_a_cluster
):
    rows = [(7, n, ("user", "assistant")[n % 2], f"text {n}") for n in range(400)]
    turns = create_df(spark, CONVERSATION_SCHEMA, rows[::-1])
    template = compile_template("<{% for m in messages %}{{ loop.index }}{% endfor %}>")
    parts = format_conversations(turns, template, turns_per_part=7)
    assert get_max_partition_fraction(parts) < 0.4
    full_text = "".join(
        text for _, text in sorted(to_tuples(parts.select("part", "text")))
    )
    assert full_text == f"<{''.join(map(str, range(1, 401)))}>"
    assert_same_rows(
        audit_chatml(format_conversations(turns, build_chatml_template(), 7)),
        expected_digests(rows),
    )


def test_empty_input_returns_no_conversations(spark):
    assert audit_chatml(
        format_conversations(
            create_df(spark, CONVERSATION_SCHEMA, []), build_chatml_template()
        )
    ).isEmpty()


def test_sample_conversations_round_trip(spark, data_dir):
    rows = [tuple(row.values()) for row in read_input_rows(data_dir, "conversations")]
    assert_same_rows(chat_round_trip(spark, data_dir), expected_digests(rows))
