"""Syntax tree, parser and constant folding for the chat template language.

    {{ value }}   {# comment #}   {% if a %} {% elif b %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}   {% generation %} {% endgeneration %}

A minus sign just inside a tag delimiter strips whitespace on that side. Expressions are strings, integers, `true`,
`false`, named constants and FIELDS, combined with OPERATORS, FILTERS, `and`, `or`, `not` and `a if test else b`.
Function calls, other attributes and additional loops are unsupported, so templates are sandboxed and always terminate.
"""

import ast
import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

FIELDS = (
    "message.role",
    "message.text",
    "loop.index",
    "loop.index0",
    "loop.length",
    "loop.first",
    "loop.last",
)
FILTERS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "title": str.title,
    "length": len,
}
COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
}
ADDITIVE_OPERATORS = {
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: f"{left}{right}",
}
MODULO_OPERATORS = {"%": lambda left, right: operator.index(left) % right}
OPERATORS = {
    **COMPARISONS,
    **ADDITIVE_OPERATORS,
    **MODULO_OPERATORS,
    "not": operator.not_,
}

STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
TAG_PATTERN = re.compile(
    r"(\{#.*?#\}|\{\{(?:STRING|[^'\"])*?\}\}|\{%(?:STRING|[^'\"])*?%\})".replace(
        "STRING", STRING_PATTERN
    ),
    re.S,
)
TOKEN_PATTERN = re.compile(rf"{STRING_PATTERN}|\d+|[\w.]+|[=!<>]=|\S", re.S)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a disallowed name or feature."""


@dataclass(frozen=True)
class Constant:
    value: str | int | bool


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Operation:
    function: str
    operands: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Node"
    yes: "Node"
    no: "Node"


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order. `generated` marks output that the model is trained to produce."""

    parts: tuple["Node", ...]
    generated: bool = False


@dataclass(frozen=True)
class Loop:
    """The template root: the blocks rendered before the messages, once per message, and after the messages."""

    head: Block
    body: Block
    tail: Block


Node = Constant | Field | Operation | Conditional | Block


def parse(source: str, constants: Mapping[str, str | int | bool]) -> Loop:
    return _Parser(source, constants).template()


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent literals."""
    match node:
        case Operation(function, operands):
            operands = tuple(map(fold, operands))
            if not all(isinstance(operand, Constant) for operand in operands):
                return Operation(function, operands)
            try:
                return Constant(
                    (OPERATORS | FILTERS)[function](
                        *(operand.value for operand in operands)
                    )
                )
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(f"Can't apply {function}: {error}") from error
        case Conditional(test, if_true, if_false):
            test = fold(test)
            return (
                fold(if_true if test.value else if_false)
                if isinstance(test, Constant)
                else Conditional(test, fold(if_true), fold(if_false))
            )
        case Block(parts, generated):
            merged: list[Node] = []
            for folded in map(fold, parts):
                for part in (
                    folded.parts
                    if isinstance(folded, Block) and not folded.generated
                    else [folded]
                ):
                    if (
                        merged
                        and isinstance(merged[-1], Constant)
                        and isinstance(part, Constant)
                    ):
                        part = Constant(f"{merged.pop().value}{part.value}")
                    merged.append(part)
            return Block(tuple(merged), generated)
    return node


class _Parser:
    """Recursive descent parser over `pieces` (alternating text and tags) and the `tokens` of the current tag."""

    def __init__(self, source: str, constants: Mapping[str, str | int | bool]):
        pieces = TAG_PATTERN.split(source)
        for index in range(1, len(pieces), 2):
            if pieces[index][2] == "-":
                pieces[index - 1] = pieces[index - 1].rstrip()
            if pieces[index][-3] == "-":
                pieces[index + 1] = pieces[index + 1].lstrip()
        self.pieces = enumerate(pieces)
        self.tokens: list[str] = []
        self.names: dict[str, Node] = {
            name: Constant(value) for name, value in constants.items()
        }
        self.names |= {"true": Constant(True), "false": Constant(False)}

    def template(self) -> Loop:
        head = self._block("for")
        self._expect("for")
        loop_var, outer_scope = self._next(), self.names
        self._expect("in", "messages")
        self.names = outer_scope | {
            name.replace("message", loop_var): Field(name) for name in FIELDS
        }
        body = self._block("endfor")
        self._expect("endfor")
        self.names = outer_scope
        return Loop(head, body, self._block())

    def _block(self, *end_keywords: str) -> Block:
        """Parse up to a tag starting with one of `end_keywords`, or to the end of the template if none are given."""
        self._expect_no_more()
        parts: list[Node] = []
        for index, piece in self.pieces:
            if index % 2 == 0:
                if re.search(r"\{[{%#]", piece):
                    raise TemplateError(f"A tag isn't closed in {piece!r}")
                parts += [Constant(piece)] if piece else []
            elif not piece.startswith("{#"):
                self.tokens = TOKEN_PATTERN.findall(
                    piece[2:-2].removeprefix("-").removesuffix("-")
                )
                if (
                    piece.startswith("{%")
                    and self.tokens
                    and self.tokens[0] in end_keywords
                ):
                    return Block(tuple(parts))
                parts.append(
                    self._statement() if piece.startswith("{%") else self._value()
                )
                self._expect_no_more()
        if end_keywords:
            raise TemplateError(f"Missing {{% {end_keywords[-1]} %}}")
        return Block(tuple(parts))

    def _statement(self) -> Node:
        if self._take("generation"):
            block = self._block("endgeneration")
            self._expect("endgeneration")
            return Block(block.parts, generated=True)
        self._expect("if")
        return self._branches()

    def _branches(self) -> Conditional:
        test = self._value()
        if_true = self._block("elif", "else", "endif")
        if self._take("elif"):
            return Conditional(test, if_true, self._branches())
        if_false = self._block("endif") if self._take("else") else Block(())
        self._expect("endif")
        return Conditional(test, if_true, if_false)

    def _value(self) -> Node:
        value = self._either()
        if not self._take("if"):
            return value
        test = self._either()
        self._expect("else")
        return Conditional(test, value, self._value())

    def _either(self) -> Node:
        left = self._both()
        return Conditional(left, left, self._either()) if self._take("or") else left

    def _both(self) -> Node:
        left = self._negation()
        return Conditional(left, self._both(), left) if self._take("and") else left

    def _negation(self) -> Node:
        if self._take("not"):
            return Operation("not", (self._negation(),))
        return self._chain(
            COMPARISONS,
            lambda: self._chain(
                ADDITIVE_OPERATORS,
                lambda: self._chain(MODULO_OPERATORS, self._filtered),
            ),
        )

    def _chain(
        self, operators: Mapping[str, Callable], parse_operand: Callable[[], Node]
    ) -> Node:
        left = parse_operand()
        while op := self._take(*operators):
            left = Operation(op, (left, parse_operand()))
        return left

    def _filtered(self) -> Node:
        value = self._atom()
        while self._take("|"):
            if (name := self._next()) not in FILTERS:
                raise TemplateError(f"Unknown filter {name}")
            value = Operation(name, (value,))
        return value

    def _atom(self) -> Node:
        token = self._next()
        if token == "(":
            value = self._value()
            self._expect(")")
            return value
        if token.isdecimal():
            return Constant(int(token))
        if token[0] in "'\"":
            return Constant(ast.literal_eval(token.replace("\n", "\\n")))
        if token not in self.names:
            raise TemplateError(f"Unknown name {token}")
        return self.names[token]

    def _next(self) -> str:
        if not self.tokens:
            raise TemplateError("A tag ends too early")
        return self.tokens.pop(0)

    def _take(self, *accepted: str) -> str | None:
        return self._next() if self.tokens and self.tokens[0] in accepted else None

    def _expect(self, *tokens: str) -> None:
        for expected in tokens:
            if (token := self._next()) != expected:
                raise TemplateError(f"Unexpected {token}")

    def _expect_no_more(self) -> None:
        if self.tokens:
            raise TemplateError(f"Unexpected {self.tokens[0]}")
