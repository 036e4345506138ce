"""Render conversations as training text with a loss mask.

Each chat template is compiled once and rendered on the executors. Control strings within turns are
escaped first, so message content cannot terminate its own turn or inject another.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    struct,
)

from starloom.llm.batches import batch_function
from starloom.llm.documents import sanitize_text, with_struct_fields
from starloom.llm.runtime import materialize
from starloom.llm.template import ChatTemplate
from starloom.operators.joins import lookup_join
from starloom.operators.numbering import assign_dense_id

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template with its control strings and constants.

    ``turn_pattern`` is a regex that parses one rendered turn. It captures either ``role`` and
    ``content`` groups, or only the content in a group named after the role.
    """

    source: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def compile(self, add_generation_prompt: bool = False) -> ChatTemplate:
        constants = {**self.constants, "add_generation_prompt": add_generation_prompt}
        return ChatTemplate(self.source, constants)

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def read_turns(self, rendered: str) -> list[tuple[str, str]]:
        """Parse rendered text into unescaped (role, text) pairs, one per turn."""
        turns = []
        for match in re.finditer(self.turn_pattern, rendered, re.DOTALL):
            role = match["role"] if match.lastgroup == "content" else match.lastgroup
            turns.append((self.unescape(role), self.unescape(match[match.lastgroup])))
        return turns

    @cached_property
    def _to_escape(self) -> re.Pattern[str]:
        prefixes = (
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self.control_strings
        )
        return re.compile("|".join([r"\\", *prefixes]))


# User turns are wrapped in [INST] tags. The loss mask covers only the assistant's content.
INSTRUCTION_FORMAT = ChatFormat(
    """
    {{- bos }}
    {%- for message in messages %}
        {%- if message.role == 'user' %}
            {{- '[INST] ' + message.content + ' [/INST]' }}
        {%- elif message.role == 'assistant' %}
            {{- '[REPLY] ' }}{% generation %}{{ message.content }}{% endgeneration %}{{ eos }}
        {%- else %}
            {{- '[ROLE]' + message.role + '[/ROLE] ' + message.content + eos }}
        {%- endif %}
    {%- endfor %}
    {%- if add_generation_prompt %}[REPLY] {% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
    ),
    turn_pattern=(
        r"\[INST\] (?P<user>.*?) \[/INST\]|\[REPLY\] (?P<assistant>.*?)</s>"
        r"|\[ROLE\](?P<role>.*?)\[/ROLE\] (?P<content>.*?)</s>"
    ),
    constants={"bos": "<s>", "eos": "</s>"},
)

# Each turn has a role header. The loss mask also covers the assistant's end-of-turn marker.
HEADER_FORMAT = ChatFormat(
    """
    {%- for message in messages %}
        {{- '<|start|>' + message.role + '<|message|>' }}
        {%- if message.role in learned_roles %}
            {%- generation %}{{ message.content }}<|end|>{% endgeneration %}
        {%- else %}
            {{- message.content }}<|end|>
        {%- endif %}
    {%- endfor %}
    {%- if add_generation_prompt %}<|start|>assistant<|message|>{% endif -%}
    """,
    control_strings=("<|start|>", "<|message|>", "<|end|>"),
    turn_pattern=r"<\|start\|>(?P<role>.*?)<\|message\|>(?P<content>.*?)<\|end\|>",
    constants={"learned_roles": ("assistant",)},
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    add_generation_prompt: bool = False,
    turns_per_part: int = 1000,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, a zero-based ``part_no``, ``n_parts``, the rendered ``text``, and
    ``loss_spans`` as half-open code point ranges. Each conversation produces one row, unless it has
    more than ``turns_per_part`` turns; it is then split into parts that concatenate to the full
    text. This bounds the number of turns a task collects into one row.

    Turns are ordered by ``turn`` (nulls first), with ties broken by role and text. Duplicate rows
    are kept. A null role or text is treated as empty, and text is never truncated. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    template = chat_format.compile(add_generation_prompt)

    def render_parts(
        parts: pa.Array, starts: pa.Array, totals: pa.Array
    ) -> list[dict[str, Any]]:
        results = []
        for part, start, total in zip(
            parts.to_pylist(), starts.to_pylist(), totals.to_pylist()
        ):
            messages = [
                {
                    "role": chat_format.escape(turn["role"]),
                    "content": chat_format.escape(turn["text"]),
                }
                for turn in part
            ]
            rendered = template.render(messages, start, total)
            results.append({"text": rendered.text, "loss_spans": rendered.generated})
        return results

    render_udf = batch_function(
        render_parts, "text string, loss_spans array<struct<start: int, end: int>>"
    )
    parts = _group_turns_into_parts(turns, turns_per_part)
    rendered_col = render_udf("turns", col("part_no") * turns_per_part, "n_turns")
    return with_struct_fields(parts, rendered_col).select(
        "conv_id", "part_no", "n_parts", "text", "loss_spans"
    )


def _group_turns_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per part, with its sorted ``turns`` and the conversation's ``n_turns``."""
    turns = turns.select(
        "conv_id",
        "turn",
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        counts.where(col("count") > turns_per_part).select("conv_id")
    )
    single_part_df = (
        lookup_join(turns, long_conv_ids, ["conv_id"], "left_anti", null_safe=True)
        .groupBy("conv_id")
        .agg(_collect_sorted_turns(), count("*").alias("n_turns"))
        .withColumns({"part_no": lit(0).cast("long"), "n_parts": lit(1).cast("long")})
    )
    if long_conv_ids.isEmpty():
        return single_part_df
    numbered_turns = assign_dense_id(
        lookup_join(turns, long_conv_ids, ["conv_id"], "left_semi", null_safe=True),
        "number",
    )
    conv_stats = numbered_turns.groupBy("conv_id").agg(
        F.min("number").alias("first"), count("*").alias("n_turns")
    )
    part_no = floor((col("number") - col("first")) / turns_per_part)
    multi_part_df = (
        lookup_join(
            numbered_turns, materialize(conv_stats), ["conv_id"], null_safe=True
        )
        .groupBy("conv_id", part_no.alias("part_no"), "n_turns")
        .agg(_collect_sorted_turns())
        .withColumn("n_parts", ceil(col("n_turns") / turns_per_part))
    )
    return single_part_df.unionByName(multi_part_df)


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
