"""Parser and AST for chat templates, which use a small subset of Jinja.

``{{ expression }}`` outputs a value and ``{# ... #}`` is a comment. Supported blocks are ``if``,
``elif`` and ``else``, ``for name in messages``, and ``generation``, which marks the text a model is
trained to generate. A ``-`` inside a tag delimiter strips whitespace on that side.

Expressions support strings, integers, ``true``, ``false``, dotted names, ``| filter``, ``+``,
``~``, ``%``, comparisons, ``in``, ``not``, ``and`` and ``or``, but not calls or subscripts.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass

_TAG = re.compile(
    r"""\{\#.*?\#\}|\{([{%])(-?)((?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?)(-?)[}%]\}""",
    re.S,
)
_TOKEN = re.compile(r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[\w.]+|[=!<>]=|\S""", re.S)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
# Operators from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    "+",
    "~",
    "%",
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    """A value known at compile time."""

    value: str | int | bool


@dataclass(frozen=True)
class Name:
    """A variable reference, such as ``message.role``."""

    name: str


@dataclass(frozen=True)
class Operation:
    """An operator or filter applied to operands. Filter names are prefixed with ``|``."""

    operator: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Output:
    """A statement that outputs a value. Literal text is represented as a constant output."""

    value: Expression


@dataclass(frozen=True)
class Branch:
    """An ``if`` statement. An ``elif`` is represented as a nested branch in ``otherwise``."""

    condition: Expression
    then: tuple[Statement, ...]
    otherwise: tuple[Statement, ...]


@dataclass(frozen=True)
class Generation:
    """A block whose output is included in the loss mask."""

    body: tuple[Statement, ...]


@dataclass(frozen=True)
class Loop:
    """A loop over the messages that binds each one to ``variable``."""

    variable: str
    body: tuple[Statement, ...]


Expression = Constant | Name | Operation
Statement = Output | Branch | Generation | Loop


def parse(source: str) -> tuple[Statement, ...]:
    """Parse a template into an AST."""
    statements, _ = _parse_block(_tokenize_template(source), until=())
    return statements


def _tokenize_template(source: str) -> deque[Output | deque[str]]:
    """Convert text and ``{{ }}`` tags to output nodes, and each ``{% %}`` tag to a token queue."""
    parts, offset, strip_leading = deque(), 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[offset : tag.start() if tag else None]
        if "{{" in text or "{%" in text:
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if strip_leading else text
        parts.append(Output(Constant(text.rstrip() if tag and tag[2] else text)))
        if tag:
            offset, strip_leading = tag.end(), bool(tag[4])
            if tag[1]:
                tokens = deque(_TOKEN.findall(tag[3]))
                parts.append(
                    Output(_parse_expression(tokens)) if tag[1] == "{" else tokens
                )
    return parts


def _parse_block(
    parts: deque, until: tuple[str, ...]
) -> tuple[tuple[Statement, ...], deque[str]]:
    """Parse up to a tag whose keyword is in ``until``; return the statements and its tokens."""
    statements = []
    while parts:
        part = parts.popleft()
        if isinstance(part, Output):
            statements.append(part)
        elif part and part[0] in until and (len(part) == 1 or part[0] == "elif"):
            return tuple(statements), part
        else:
            statements.append(_parse_statement(part, parts))
    if until:
        raise TemplateError(f"{until[-1]} is missing")
    return tuple(statements), deque()


def _parse_statement(tag: deque[str], parts: deque) -> Statement:
    match list(tag):
        case ["if", *condition]:
            then_body, end_tag = _parse_block(parts, ("elif", "else", "endif"))
            else_body = ()
            if (keyword := end_tag.popleft()) == "elif":
                else_body = (_parse_statement(deque(["if", *end_tag]), parts),)
            elif keyword == "else":
                else_body, _ = _parse_block(parts, ("endif",))
            return Branch(_parse_expression(deque(condition)), then_body, else_body)
        case ["for", variable, "in", "messages"] if variable.isidentifier():
            return Loop(variable, _parse_block(parts, ("endfor",))[0])
        case ["generation"]:
            return Generation(_parse_block(parts, ("endgeneration",))[0])
    raise TemplateError(f"unexpected tag {' '.join(tag)!r}")


def _parse_expression(tokens: deque[str]) -> Expression:
    expression = _parse_precedence_level(tokens, 0)
    if tokens:
        raise TemplateError(f"unexpected {tokens[0]!r}")
    return expression


def _parse_precedence_level(tokens: deque[str], level: int) -> Expression:
    if level == len(_PRECEDENCE_LEVELS):
        value = _parse_atom(tokens)
        while _accept_token(tokens, ("|",)):
            value = Operation(f"|{_next_token(tokens)}", (value,))
        return value
    if _PRECEDENCE_LEVELS[level] == ("not",) and _accept_token(tokens, ("not",)):
        return Operation("not", (_parse_precedence_level(tokens, level),))
    value = _parse_precedence_level(tokens, level + 1)
    while _PRECEDENCE_LEVELS[level] != ("not",) and (
        operator := _accept_token(tokens, tuple(_PRECEDENCE_LEVELS[level]))
    ):
        value = Operation(operator, (value, _parse_precedence_level(tokens, level + 1)))
    return value


def _parse_atom(tokens: deque[str]) -> Expression:
    token = _next_token(tokens)
    if token == "(":
        inner = _parse_precedence_level(tokens, 0)
        if not _accept_token(tokens, (")",)):
            raise TemplateError("a bracket is not closed")
        return inner
    if token[0] in "'\"":
        return Constant(
            re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1])
        )
    if token.isdecimal():
        return Constant(int(token))
    if token in ("true", "false"):
        return Constant(token == "true")
    if all(part.isidentifier() for part in token.split(".")):
        return Name(token)
    raise TemplateError(f"unexpected {token!r}")


def _accept_token(tokens: deque[str], expected: tuple[str, ...]) -> str | None:
    return tokens.popleft() if tokens and tokens[0] in expected else None


def _next_token(tokens: deque[str]) -> str:
    if not tokens:
        raise TemplateError("an expression ends too early")
    return tokens.popleft()
