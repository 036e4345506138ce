"""Compile chat templates into Python closures. See ``template_syntax`` for the language."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from starloom.llm import template_syntax as syntax
from starloom.llm.template_syntax import TemplateError

_MESSAGE_KEYS = ("role", "content")


@dataclass
class Rendering:
    """A buffer of rendered text, with each generation block's (start, end) in code points."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


_Scope = Mapping[str, Any]
_Writer = Callable[[_Scope, Rendering], None]
_Keys = Mapping[str, Collection[str]]


class ChatTemplate:
    """A template with exactly one top-level loop over ``messages``, compiled with ``constants``.

    Each message has a ``role`` and ``content``. Unknown names and keys are rejected at compile time
    rather than in the middle of a job. No state is shared between messages, so a long conversation
    can be rendered in chunks by different tasks.
    """

    def __init__(self, source: str, constants: Mapping[str, Any] | None = None):
        tree = syntax.fold(syntax.parse(source), constants or {})
        loop_indices = [
            i for i, statement in enumerate(tree) if isinstance(statement, syntax.For)
        ]
        if [tree[i].items for i in loop_indices] != ["messages"]:
            raise TemplateError(
                "the top level needs one loop over messages, and no unknown list"
            )
        loop = tree[loop_indices[0]]
        self._variable = loop.variable
        self._head = _block(tree[: loop_indices[0]], {})
        self._turn = _block(
            loop.body,
            {loop.variable: _MESSAGE_KEYS, "loop": syntax.build_loop_context(0, 1)},
        )
        self._tail = _block(tree[loop_indices[0] + 1 :], {})

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        start_index: int = 0,
        total: int | None = None,
    ) -> Rendering:
        """Render a full conversation, or the chunk at ``start_index`` out of ``total`` messages."""
        total = len(messages) if total is None else total
        rendering = Rendering()
        if start_index == 0:
            self._head({}, rendering)
        for index, message in enumerate(messages, start_index):
            self._turn(
                {
                    self._variable: message,
                    "loop": syntax.build_loop_context(index, total),
                },
                rendering,
            )
        if start_index + len(messages) == total:
            self._tail({}, rendering)
        return rendering


def _block(
    block: syntax.Block, allowed_keys: _Keys, generating: bool = False
) -> _Writer:
    writers = [
        _compile_statement(statement, allowed_keys, generating) for statement in block
    ]

    def write_all(scope: _Scope, out: Rendering) -> None:
        for write in writers:
            write(scope, out)

    return writers[0] if len(writers) == 1 else write_all


def _compile_statement(
    statement: syntax.Statement, allowed_keys: _Keys, generating: bool
) -> _Writer:
    match statement:
        case syntax.Output(syntax.Constant(value)):
            text = syntax.as_text(value)
            return lambda scope, out: out.write(text)
        case syntax.Output(value):
            evaluate = _compile_expression(value, allowed_keys)
            return lambda scope, out: out.write(syntax.as_text(evaluate(scope)))
        case syntax.If(test, then, otherwise):
            condition = _compile_expression(test, allowed_keys)
            then_fn = _block(then, allowed_keys, generating)
            else_fn = _block(otherwise, allowed_keys, generating)
            return lambda scope, out: (then_fn if condition(scope) else else_fn)(
                scope, out
            )
        case syntax.Generation() if generating:
            raise TemplateError("generation blocks can't be nested")
        case syntax.Generation(body):
            write = _block(body, allowed_keys, generating=True)

            def write_and_record_span(scope: _Scope, out: Rendering) -> None:
                start = out.length
                write(scope, out)
                out.generated.append((start, out.length))

            return write_and_record_span
    raise TemplateError(
        f"an inner loop needs a constant list, which {statement.items} isn't"
    )


def _compile_expression(
    expression: syntax.Expression, allowed_keys: _Keys
) -> Callable[[_Scope], Any]:
    match expression:
        case syntax.Constant(value):
            return lambda scope: value
        case syntax.Apply(operator.getitem, (syntax.Name(name), syntax.Constant(key))):
            if key not in allowed_keys.get(name, ()):
                raise TemplateError(f"unknown: {name}.{key}")
            return lambda scope: scope[name][key]
        case syntax.Apply(function, arguments):
            arg_fns = [
                _compile_expression(argument, allowed_keys) for argument in arguments
            ]
            return lambda scope: function(*[arg_fn(scope) for arg_fn in arg_fns])
        case syntax.Conditional(test, then, otherwise):
            condition, then_fn, else_fn = (
                _compile_expression(expr, allowed_keys)
                for expr in (test, then, otherwise)
            )
            return lambda scope: then_fn(scope) if condition(scope) else else_fn(scope)
    raise TemplateError(f"unknown, or of no use without a key: {expression.name}")
