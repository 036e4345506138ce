"""Parsing and constant folding for the chat template language.

    text                                    output verbatim
    {{ expression }}                        outputs the expression's value
    {% if e %} {% elif e %} {% else %} {% endif %}
    {% for name in list %} {% endfor %}     with loop.index0, .index, .first, .last and .length
    {% generation %} {% endgeneration %}    marks text the model is trained to generate
    {# a comment #}

A ``-`` just inside a tag delimiter strips the whitespace on that side. Expressions use Python
syntax, limited to strings, integers, ``true``, ``false``, ``none``, lists, names, ``a.key``,
``a[key]``, ``+ - %``, comparisons, ``in``, ``and or not``, ``a if b else c``, ``trim(a)`` and
``length(a)``.

Nothing else is supported, which keeps templates sandboxed: they are never executed as Python, and
dot notation performs a key lookup, never attribute access.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable[..., Any]
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class For:
    variable: str
    items: str
    body: Block


@dataclass(frozen=True)
class Generation:
    body: Block


Expression = Constant | Name | Apply | Conditional
Statement = Output | If | For | Generation
Block = tuple[Statement, ...]


def _is_in(item: Any, items: Any) -> bool:
    return item in items


def _is_not_in(item: Any, items: Any) -> bool:
    return item not in items


def _numeric_mod(number: int, divisor: int) -> int:
    """Compute an integer modulo, rejecting strings so that ``%`` can't do string formatting."""
    return operator.index(number) % divisor


_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: _numeric_mod,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: _is_in,
    ast.NotIn: _is_not_in,
}
_FUNCTIONS = {"trim": str.strip, "length": len}
_KEYWORDS = {"true": True, "false": False, "none": None}
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_END_OF_TEMPLATE = "the end of the template"


def parse(source: str) -> Block:
    return _parse_until(_tokenize(source), _END_OF_TEMPLATE)[0]


def fold(block: Block, constants: Mapping[str, Any]) -> Block:
    """Constant-fold a block, evaluating everything that depends only on ``constants``.

    Dead branches are eliminated, loops over constant lists are unrolled, and adjacent text is
    concatenated.
    """
    folded = []
    for statement in (new for old in block for new in _fold_statement(old, constants)):
        match folded[-1:], statement:
            case [Output(Constant(prev_text))], Output(Constant(text)):
                folded[-1] = Output(Constant(as_text(prev_text) + as_text(text)))
            case _:
                folded.append(statement)
    return tuple(folded)


def build_loop_context(index: int, length: int) -> dict[str, int | bool]:
    first, last = index == 0, index == length - 1
    return {
        "index0": index,
        "index": index + 1,
        "first": first,
        "last": last,
        "length": length,
    }


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens. For a statement, the kind is its leading keyword."""
    parts = ["", *_TAG.split(source), ""]
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if unclosed := re.search(r"\{[{%#].{0,30}", text):
            raise TemplateError(f"this tag isn't closed: {unclosed[0]}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        if text := text.rstrip() if tag[2:3] == "-" else text:
            yield "plain text", text
        tag_body = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "an expression", tag_body
        elif tag.startswith("{%"):
            yield re.match(r"(\w*)\s*(.*)", tag_body, re.DOTALL).groups()
    yield _END_OF_TEMPLATE, ""


def _parse_until(
    tokens: Iterator[tuple[str, str]], *terminators: str
) -> tuple[Block, str, str]:
    """Parse up to one of ``terminators``. Return the block and that token's kind and content."""
    block = []
    while (token := next(tokens))[0] not in terminators:
        match token:
            case "plain text", text:
                block.append(Output(Constant(text)))
            case "an expression", source:
                block.append(Output(_parse_expression(source)))
            case "if", test:
                block.append(_parse_if(test, tokens))
            case "for", header if header_match := re.fullmatch(
                r"(\w+)\s+in\s+(\w+)", header
            ):
                block.append(
                    For(*header_match.groups(), _parse_until(tokens, "endfor")[0])
                )
            case "generation", "":
                block.append(Generation(_parse_until(tokens, "endgeneration")[0]))
            case _:
                raise TemplateError(
                    f"expected {' or '.join(terminators)}, not {' '.join(token)}"
                )
    return tuple(block), *token


def _parse_if(test: str, tokens: Iterator[tuple[str, str]]) -> If:
    then, terminator, elif_test = _parse_until(tokens, "elif", "else", "endif")
    if terminator == "elif":
        otherwise = (_parse_if(elif_test, tokens),)
    else:
        otherwise = _parse_until(tokens, "endif")[0] if terminator == "else" else ()
    return If(_parse_expression(test), then, otherwise)


def _parse_expression(source: str) -> Expression:
    try:
        return _convert_ast_node(ast.parse(source.replace("\n", " "), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _convert_ast_node(node: ast.expr) -> Expression:
    """Convert a Python AST node to a template expression, rejecting unsupported syntax."""

    def apply(function: Callable[..., Any], *arguments: ast.expr) -> Apply:
        return Apply(function, tuple(map(_convert_ast_node, arguments)))

    match node:
        case ast.Constant(str() | int() | None):
            return Constant(node.value)
        case ast.List(items) if all(isinstance(item, ast.Constant) for item in items):
            return Constant(tuple(_convert_ast_node(item).value for item in items))
        case ast.Name(name):
            return Constant(_KEYWORDS[name]) if name in _KEYWORDS else Name(name)
        case ast.Attribute(value, key):
            return apply(operator.getitem, value, ast.Constant(key))
        case ast.Subscript(value, key):
            return apply(operator.getitem, value, key)
        case ast.UnaryOp(op, value) if type(op) in _OPERATORS:
            return apply(_OPERATORS[type(op)], value)
        case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if type(op) in _OPERATORS:
            return apply(_OPERATORS[type(op)], a, b)
        case ast.Call(ast.Name(name), [value], []) if name in _FUNCTIONS:
            return apply(_FUNCTIONS[name], value)
        case ast.IfExp(test, then, otherwise):
            return Conditional(
                _convert_ast_node(test),
                _convert_ast_node(then),
                _convert_ast_node(otherwise),
            )
        case ast.BoolOp(op, [head, *tail]):
            first = _convert_ast_node(head)
            rest = _convert_ast_node(ast.BoolOp(op, tail) if tail[1:] else tail[0])
            return Conditional(
                first, *((rest, first) if isinstance(op, ast.And) else (first, rest))
            )
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _fold_statement(
    statement: Statement, constants: Mapping[str, Any]
) -> Sequence[Statement]:
    match statement:
        case Output(value):
            return [Output(_fold_expression(value, constants))]
        case Generation(body):
            return [Generation(fold(body, constants))]
        case If(test, then, otherwise):
            if isinstance(test := _fold_expression(test, constants), Constant):
                return fold(then if test.value else otherwise, constants)
            return [If(test, fold(then, constants), fold(otherwise, constants))]
        case For(variable, items, body) if items in constants:
            scopes = (
                {
                    **constants,
                    variable: item,
                    "loop": build_loop_context(index, len(constants[items])),
                }
                for index, item in enumerate(constants[items])
            )
            return [inner for scope in scopes for inner in fold(body, scope)]
        case For(variable, items, body):
            unshadowed = {
                name: constants[name] for name in constants.keys() - {variable, "loop"}
            }
            return [For(variable, items, fold(body, unshadowed))]


def _fold_expression(
    expression: Expression, constants: Mapping[str, Any]
) -> Expression:
    match expression:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Conditional(test, then, otherwise):
            if isinstance(test := _fold_expression(test, constants), Constant):
                return _fold_expression(then if test.value else otherwise, constants)
            return Conditional(
                test,
                _fold_expression(then, constants),
                _fold_expression(otherwise, constants),
            )
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, constants) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, LookupError, ArithmeticError) as error:
                raise TemplateError(
                    f"a constant can't be computed: {error!r}"
                ) from error
    return expression
