"""Compile a chat template into closures that render a conversation turn by turn."""

import re
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from hailyard.llm.template_syntax import (
    FILTERS,
    OPERATORS,
    Operation,
    Block,
    Conditional,
    Constant,
    Field,
    Node,
    TemplateError,
    fold,
    parse,
)

ESCAPE_PATTERN = re.compile(r"\\(.)", re.S)


class Turn(NamedTuple):
    role: str
    text: str
    number: int
    of: int


FIELD_GETTERS: dict[str, Callable[[Turn], Any]] = {
    "message.role": lambda turn: turn.role,
    "message.text": lambda turn: turn.text,
    "loop.index": lambda turn: turn.number + 1,
    "loop.index0": lambda turn: turn.number,
    "loop.length": lambda turn: turn.of,
    "loop.first": lambda turn: turn.number == 0,
    "loop.last": lambda turn: turn.number == turn.of - 1,
}


class RenderBuffer:
    """Accumulates rendered text and the `spans` (code point offsets) that the model is trained to generate."""

    def __init__(self):
        self.pieces: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


Writer = Callable[[Turn, RenderBuffer], None]


def unescape(text: str) -> str:
    """Undo `ChatTemplate.escape`."""
    return ESCAPE_PATTERN.sub(r"\1", text)


class ChatTemplate:
    """A compiled chat template, with `constants` exposed as variables. See `template_syntax` for the language.

    `control_tokens` are the strings that delimit turns. To prevent injection, any that appear in a role or text get a
    backslash after their first character. Existing backslashes are doubled, so escaping is always reversible.
    """

    def __init__(
        self,
        source: str,
        control_tokens: Sequence[str] = (),
        **constants: str | int | bool,
    ):
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise TemplateError(
                "A control string needs two characters or more and can't hold a backslash"
            )
        self.unsafe = re.compile(
            "|".join(
                [
                    r"\\",
                    *(
                        f"{re.escape(c[0])}(?={re.escape(c[1:])})"
                        for c in control_tokens
                    ),
                ]
            )
        )
        tree = parse(source, constants)
        self.head, self.body, self.tail = (
            self._writer(fold(part)) for part in (tree.head, tree.body, tree.tail)
        )

    def escape(self, text: str) -> str:
        return self.unsafe.sub(r"\g<0>\\", text)

    def write(
        self, buffer: RenderBuffer, role: str, text: str, turn_index: int, of: int
    ) -> None:
        """Render turn `turn_index` (zero-based) out of `of` turns, with the header if first and the footer if last."""
        turn = Turn(self.escape(role), self.escape(text), turn_index, of)
        if turn_index == 0:
            self.head(turn, buffer)
        self.body(turn, buffer)
        if turn_index == of - 1:
            self.tail(turn, buffer)

    def _writer(self, node: Node, in_generation: bool = False) -> Writer:
        match node:
            case Block(_, True) if in_generation:
                raise TemplateError("Generation blocks can't be nested")
            case Block(parts, generated):
                return _chain_writers(
                    [self._writer(part, in_generation or generated) for part in parts],
                    generated,
                )
            case Conditional(test, body, orelse):
                cond, if_true, if_false = self._reader(test), *(
                    self._writer(n, in_generation) for n in (body, orelse)
                )
                return lambda turn, buffer: (if_true if cond(turn) else if_false)(
                    turn, buffer
                )
        evaluate = self._reader(node)
        return lambda turn, buffer: buffer.write(str(evaluate(turn)))

    def _reader(self, node: Node) -> Callable[[Turn], Any]:
        match node:
            case Constant(value):
                return lambda turn: value
            case Field(name):
                return FIELD_GETTERS[name]
            case Conditional(test, body, orelse):
                cond, if_true, if_false = map(self._reader, (test, body, orelse))
                return lambda turn: if_true(turn) if cond(turn) else if_false(turn)
            case Operation(name, operands):
                function = (
                    self._safe_filter(FILTERS[name])
                    if name in FILTERS
                    else OPERATORS[name]
                )
                readers = list(map(self._reader, operands))
                return lambda turn: function(*[read(turn) for read in readers])

    def _safe_filter(self, filter_fn: Callable[[str], Any]) -> Callable[[Any], Any]:
        """Wrap a filter to unescape its input and re-escape its output, as a case change could form a control token."""

        def apply_filter(value: Any) -> Any:
            result = filter_fn(unescape(str(value)))
            return self.escape(result) if isinstance(result, str) else result

        return apply_filter


def _chain_writers(writers: list[Writer], generated: bool) -> Writer:
    def write(turn: Turn, buffer: RenderBuffer) -> None:
        start = buffer.length
        for writer in writers:
            writer(turn, buffer)
        if generated and buffer.length > start:
            buffer.spans.append((start, buffer.length))

    return write
