"""All conversations here are made up for the tests."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starloom.llm import (
    HEADER_FORMAT,
    INSTRUCTION_FORMAT,
    format_conversations,
    queries,
)
from starloom.llm.template import ChatTemplate
from starloom.llm.template_syntax import Constant, Output, TemplateError, fold, parse
from starloom.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, read_rows
from tests.support import sort_rows, collect_sorted_rows

FRAGMENTS = [*INSTRUCTION_FORMAT.control_strings, *HEADER_FORMAT.control_strings]
FRAGMENTS += ["\\", "[", "<", "|", "/s>", "INST]", " ", "\n", "é", "user", "assistant"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join)


def make_turns_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def compute_expected_digests(rows):
    rows = sort_rows(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        turns = [row[2:] for row in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_sha, assistant_sha = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        yield conv_id, len(turns), transcript_sha, len(assistant_text), assistant_sha


def test_constant_folding_produces_single_output_node():
    source = (
        "{# tools #}{{ bos + '!' }} {%- if n % 2 == 1 and not off %}odd{% elif never %}{% endif %}"
        "{% for tool in tools %}{{ tool.name }}{{ '.' if loop.last else ',' }}{% endfor %}"
    )
    constants = {
        "bos": "<s>",
        "n": 3,
        "off": False,
        "tools": [{"name": "a"}, {"name": "b"}],
    }
    assert fold(parse(source), constants) == (Output(Constant("<s>!odda,b.")),)


def test_template_renders_loops_conditionals_and_generation_spans():
    body = (
        "{{ loop.index }}/{{ loop.length }} {% if m.role in ['bot'] or false -%} "
        "{% generation %}{{ trim(m['content']) }}{% endgeneration %}"
        "{% else %}{{ length(m.content) - 1 }}{% endif %};"
    )
    messages = [{"role": "user", "content": "abc"}, {"role": "bot", "content": " é😀 "}]
    rendered = ChatTemplate(f"<{wrap_in_message_loop(body)}>").render(messages)
    assert (rendered.text, rendered.generated) == ("<1/2 2;2/2 é😀;>", [(11, 13)])


@pytest.mark.parametrize(
    "body",
    [
        "{{ __import__('os') }}",
        "{{ m.__class__ }}",
        "{{ ''.__class__ }}",
        "{{ m.content.upper() }}",
        "{{ 'a' * 999999999 }}",
        "{{ '%999999999d' % 1 }}",
        "{{ [x for x in m] }}",
        "{{ unknown }}",
        "{{ m.content",
        "{% if m.role %}",
        "{% include 'file' %}",
        "{% for other in messages %}{% endfor %}",
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
    ],
)
def test_rejects_unsupported_syntax_at_compile_time(body):
    with pytest.raises(TemplateError):
        ChatTemplate(wrap_in_message_loop(body))


@given(
    st.sampled_from([INSTRUCTION_FORMAT, HEADER_FORMAT]),
    st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)),
)
def test_escaping_prevents_control_string_injection(chat_format, turns):
    messages = [
        dict(zip(("role", "content"), map(chat_format.escape, turn))) for turn in turns
    ]
    assert chat_format.read_turns(chat_format.compile().render(messages).text) == turns
    assert not any(
        c in message["content"]
        for c in chat_format.control_strings
        for message in messages
    )


def test_formats_conversation_with_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "no</s>"),
        (1, 1, "user", "hi"),
        (1, 0, "system", "be brief"),
    ]
    (row,) = format_conversations(
        make_turns_df(spark, rows), add_generation_prompt=True
    ).collect()
    assert row.text == (
        r"<s>[ROLE]system[/ROLE] be brief</s>[INST] hi [/INST][REPLY] no<\/s></s>[REPLY] "
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"no<\/s>"]


def test_conversation_parts_concatenate_to_full_text(spark):
    rows = [
        (conv, n // 9, "assistant", f"t{n % 4}")
        for conv in (None, 1)
        for n in range(25)
    ]
    turns_df = make_turns_df(spark, [*rows, (2, 0, "user", "short")])
    full_texts = dict(
        collect_sorted_rows(
            format_conversations(turns_df, add_generation_prompt=True),
            "conv_id",
            "text",
        )
    )
    parts_df = format_conversations(
        turns_df, add_generation_prompt=True, turns_per_part=4
    )
    parts = collect_sorted_rows(parts_df, "conv_id", "part_no", "n_parts", "text")
    assert [part[1:3] for part in parts] == 2 * [
        (part_no, 7) for part_no in range(7)
    ] + [(0, 1)]
    assert {
        c: "".join(p[3] for p in group) for c, group in groupby(parts, lambda p: p[0])
    } == full_texts


def test_round_trip_handles_edge_cases_long_texts_and_column_collisions(spark):
    rows = [
        (n % 2, n // 3, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, None, None),
        (0, None, "tool", "x"),
        (5, 0, "assistant", "é</s>" * 300_000),
    ]
    rows += [(9, n, ("user", "assistant")[n % 2], str(n)) for n in range(2500)]
    turns_df = make_turns_df(spark, rows).withColumns(
        {"turns": lit(1), "part_no": lit(2)}
    )
    assert [
        row[:5] for row in collect_sorted_rows(queries.conversation_digests(turns_df))
    ] == list(compute_expected_digests(rows))
    assert queries.conversation_digests(turns_df.limit(0)).collect() == []


def test_chat_formatting_query_round_trips_all_conversations(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_rows(corpus_dir, "conversations")]
    actual = [
        row[:5]
        for row in collect_sorted_rows(queries.chat_formatting(spark, corpus_dir))
    ]
    assert actual == list(compute_expected_digests(rows))
