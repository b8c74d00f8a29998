"""Compile a chat template's AST into Python closures.

Settings such as control strings are constant-folded first, which eliminates branches on them and
merges adjacent constants into one string. Templates are sandboxed by construction: names resolve
through a fixed symbol table rather than Python attribute access, operators come from a fixed table
and are type-checked, and no source code is evaluated. A template that compiles therefore cannot
fail at render time.

A template has exactly one loop over the messages, and each turn can only access its own message
and position. Any slice of a conversation can therefore be rendered independently.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from marketmill.llm.template_syntax import (
    Branch,
    Constant,
    Expression,
    Generation,
    Loop,
    Name,
    Operation,
    Output,
    Statement,
    TemplateError,
    parse,
)


class Turn(NamedTuple):
    """A message, its zero-based index, and the number of messages in its conversation."""

    role: str
    content: str
    place: int
    n_turns: int


@dataclass
class Rendering:
    """Accumulates rendered text and loss mask spans, as start and end offsets in code points."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.parts.append(text)
        self.length += len(text)


RenderFn = Callable[[Turn, Rendering], None]


class Escaper:
    """Escapes control strings by inserting a backslash after their first character.

    If backslashes are already present at that position, one more is added to keep this reversible.
    """

    def __init__(self, control_strings: Collection[str]):
        prefixes = sorted({control[:2] for control in control_strings})
        if any(len(prefix) < 2 or "\\" in prefix for prefix in prefixes):
            raise TemplateError(
                "a control string must start with two characters, neither a \\"
            )
        patterns = (f"(?<={re.escape(a)})(?=\\\\*+{re.escape(b)})" for a, b in prefixes)
        self._first_chars = {prefix[0] for prefix in prefixes}
        self._place = re.compile("|".join(patterns))
        self._backslash = re.compile(f"(?:{self._place.pattern})\\\\")

    def escape(self, text: str) -> str:
        """Escape the text so that it contains no control strings."""
        return self._place.sub(r"\\", text) if self._concerns(text) else text

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape` to restore the original text."""
        return self._backslash.sub("", text) if self._concerns(text) else text

    def _concerns(self, text: str) -> bool:
        return any(char in text for char in self._first_chars)


class _Operator(NamedTuple):
    """An operator's implementation and type signature.

    All operands must have the same type, listed in ``accepts``; an empty tuple allows any types.
    If ``returns`` is None, the result has the same type as the operands.
    """

    apply: Callable
    accepts: tuple[type, ...]
    returns: type | None


_OPERATORS = {
    "or": _Operator(lambda a, b: bool(a or b), (), bool),
    "and": _Operator(lambda a, b: bool(a and b), (), bool),
    "not": _Operator(operator.not_, (), bool),
    "==": _Operator(operator.eq, (), bool),
    "!=": _Operator(operator.ne, (), bool),
    "<": _Operator(operator.lt, (int, str), bool),
    "<=": _Operator(operator.le, (int, str), bool),
    ">": _Operator(operator.gt, (int, str), bool),
    ">=": _Operator(operator.ge, (int, str), bool),
    "in": _Operator(lambda a, b: a in b, (str,), bool),
    "+": _Operator(operator.add, (int, str), None),
    "~": _Operator(lambda a, b: f"{a}{b}", (), str),
    "%": _Operator(lambda a, b: a % b if b else a, (int,), None),
    "|trim": _Operator(str.strip, (str,), None),
    "|lower": _Operator(str.lower, (str,), None),
    "|upper": _Operator(str.upper, (str,), None),
    "|capitalize": _Operator(str.capitalize, (str,), None),
    "|length": _Operator(len, (str,), int),
}
_LOOP_VARIABLES = {
    "loop.index": (lambda turn: turn.place + 1, int),
    "loop.index0": (lambda turn: turn.place, int),
    "loop.first": (lambda turn: turn.place == 0, bool),
    "loop.last": (lambda turn: turn.place == turn.n_turns - 1, bool),
    "loop.length": (lambda turn: turn.n_turns, int),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A compiled template, with render functions for the header, each message and the footer."""

    opening: RenderFn
    turn: RenderFn
    closing: RenderFn
    escaper: Escaper

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        start_index: int = 0,
        n_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, content)`` pairs and return the text and loss spans.

        ``messages`` is either a full conversation or a slice, beginning at ``start_index``, of a
        conversation with ``n_turns`` turns.
        """
        n_turns = len(messages) if n_turns is None else n_turns
        out = Rendering()
        empty_turn = Turn("", "", 0, n_turns)
        if start_index == 0:
            self.opening(empty_turn, out)
        for index, (role, content) in enumerate(messages, start_index):
            self.turn(Turn(role, content, index, n_turns), out)
        if start_index + len(messages) == n_turns:
            self.closing(empty_turn, out)
        return "".join(out.parts), out.loss_spans


def compile_template(
    source: str,
    settings: Mapping[str, str | int | bool] | None = None,
    control_strings: Collection[str] = (),
) -> ChatTemplate:
    """Compile a template, raising :class:`TemplateError` if it is invalid.

    The template may reference any key in ``settings``. Inside the loop it may also use the
    message's ``role`` and ``content``, and ``loop.index``, ``index0``, ``first``, ``last`` and
    ``length``. The ``escape`` filter escapes ``control_strings``.
    """
    escaper = Escaper(control_strings)
    operators = _OPERATORS | {"|escape": _Operator(escaper.escape, (str,), None)}
    compiler = Compiler(settings or {}, operators)
    tree = compiler.fold_block(parse(source))
    loop_indices = [
        index for index, statement in enumerate(tree) if isinstance(statement, Loop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs exactly one loop over the messages, at its top level"
        )
    header, (loop, *footer) = tree[: loop_indices[0]], tree[loop_indices[0] :]
    message_variables = {
        f"{loop.variable}.{name}": (operator.attrgetter(name), str)
        for name in ("role", "content")
    }
    loop_compiler = replace(compiler, variables=_LOOP_VARIABLES | message_variables)
    return ChatTemplate(
        compiler.block(header),
        loop_compiler.block(loop.body),
        compiler.block(footer),
        escaper,
    )


@dataclass(frozen=True)
class Compiler:
    """Constant-folds ``settings`` into an AST and compiles it to closures over ``variables``."""

    settings: Mapping[str, str | int | bool]
    operators: Mapping[str, _Operator] = field(default_factory=_OPERATORS.copy)
    variables: Mapping[str, tuple[Callable[[Turn], object], type]] = field(
        default_factory=dict
    )
    is_masked: bool = False

    def fold(self, expression: Expression) -> Expression:
        """Constant-fold every subexpression that does not depend on a message."""
        match expression:
            case Name(name) if name in self.settings:
                return Constant(self.settings[name])
            case Operation(name, operands):
                folded = Operation(name, tuple(map(self.fold, operands)))
                if all(isinstance(operand, Constant) for operand in folded.operands):
                    evaluate, _ = self.expression(folded)
                    return Constant(evaluate(None))
                return folded
        return expression

    def fold_block(self, statements: Iterable[Statement]) -> tuple[Statement, ...]:
        """Constant-fold statements, eliminate dead branches and merge adjacent constant text."""
        folded: list[Statement] = []
        for statement in (
            node for original in statements for node in self._fold_statement(original)
        ):
            match folded[-1:], statement:
                case _, Output(Constant("")):
                    pass
                case [Output(Constant(previous_text))], Output(Constant(text)):
                    folded[-1] = Output(Constant(f"{previous_text}{text}"))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _fold_statement(self, statement: Statement) -> tuple[Statement, ...]:
        match statement:
            case Output(value):
                return (Output(self.fold(value)),)
            case Branch(condition, then_body, else_body):
                if isinstance(condition := self.fold(condition), Constant):
                    return self.fold_block(then_body if condition.value else else_body)
                return (
                    Branch(
                        condition,
                        self.fold_block(then_body),
                        self.fold_block(else_body),
                    ),
                )
        return (replace(statement, body=self.fold_block(statement.body)),)

    def expression(
        self, expression: Expression
    ) -> tuple[Callable[[Turn | None], object], type]:
        """Compile an expression and return its per-turn evaluator and result type."""
        match expression:
            case Constant(value):
                return (lambda turn: value), type(value)
            case Name(name) if name in self.variables:
                return self.variables[name]
            case Operation(name, operands) if name in self.operators:
                apply, allowed_types, return_type = self.operators[name]
                closures, types = zip(*map(self.expression, operands))
                if allowed_types and (
                    len(set(types)) > 1 or types[0] not in allowed_types
                ):
                    raise TemplateError(
                        f"{name} does not take {[t.__name__ for t in types]}"
                    )
                return (
                    lambda turn: apply(*(fn(turn) for fn in closures))
                ), return_type or types[0]
            case Name(name) | Operation(name):
                raise TemplateError(f"{name} is not known here")

    def block(self, statements: Iterable[Statement]) -> RenderFn:
        """Compile statements into a closure that renders them in order."""
        render_fns = [self._statement(statement) for statement in statements]

        def render(turn: Turn, out: Rendering) -> None:
            for render_fn in render_fns:
                render_fn(turn, out)

        return render_fns[0] if len(render_fns) == 1 else render

    def _statement(self, statement: Statement) -> RenderFn:
        match statement:
            case Output(value):
                evaluate, _ = self.expression(value)
                return lambda turn, out: out.write(str(evaluate(turn)))
            case Branch(condition, then_body, else_body):
                predicate, _ = self.expression(condition)
                then_fn = self.block(then_body)
                else_fn = self.block(else_body)
                return lambda turn, out: (then_fn if predicate(turn) else else_fn)(
                    turn, out
                )
            case Generation(body) if not self.is_masked:
                return _with_loss_mask(replace(self, is_masked=True).block(body))
        raise TemplateError(
            f"a {type(statement).__name__.lower()} cannot be nested like this"
        )


def _with_loss_mask(body: RenderFn) -> RenderFn:
    def render(turn: Turn, out: Rendering) -> None:
        start = out.length
        body(turn, out)
        out.loss_spans.append((start, out.length))

    return render
