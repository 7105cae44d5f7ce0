"""Syntax and parser for the chat template language.

Literal text is copied to the output. ``{{ expression }}`` prints a value, ``{# ... #}`` is a comment, and a ``-``
inside a delimiter strips the whitespace on that side. The supported statements are::

    {% for message in messages %} ... {% endfor %}
    {% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% set name = ... %}
    {% generation %} ... {% endgeneration %}

Expressions support strings, integers, lists, ``true``, ``false``, ``none``, ``a.b``, ``a[b]``, ``+ - % ~``,
comparisons, ``in``, ``not``, ``and``, ``or``, ``a if b else c`` and filters such as ``a | replace(b, c)``.

Templates are sandboxed by restricting the language: dot notation looks up a key, never a Python attribute, only
the supplied filters can be called, and the only loop iterates over the messages.
"""

import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox doesn't support."""


class Node:
    """Base class for syntax tree nodes."""


@dataclass(frozen=True)
class Constant(Node):
    value: Any


@dataclass(frozen=True)
class Variable(Node):
    name: str


@dataclass(frozen=True)
class Apply(Node):
    """A call to a pure function: an operator, lookup or filter."""

    function: Callable
    arguments: tuple[Node, ...]


@dataclass(frozen=True)
class Logical(Node):
    """A short-circuit operator: ``or`` if ``stops_at`` is true, otherwise ``and``."""

    stops_at: bool
    left: Node
    right: Node


@dataclass(frozen=True)
class Conditional(Node):
    test: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class Print(Node):
    value: Node


@dataclass(frozen=True)
class Assign(Node):
    name: str
    value: Node


@dataclass(frozen=True)
class Block(Node):
    statements: tuple[Node, ...]


@dataclass(frozen=True)
class Generation(Node):
    body: Node


@dataclass(frozen=True)
class MessageLoop(Node):
    name: str
    body: Node


def to_text(value: Any) -> str:
    """Convert a value to output text, rendering ``None`` as an empty string."""
    return "" if value is None else str(value)


def _look_up(value: Any, key: Any) -> Any:
    if isinstance(value, dict):
        return value.get(key)
    is_valid_index = (
        isinstance(value, (str, tuple))
        and isinstance(key, int)
        and -len(value) <= key < len(value)
    )
    return value[key] if is_valid_index else None


def _is_in(item: Any, collection: Any) -> bool:
    return item in collection


def _concat(left: Any, right: Any) -> str:
    return to_text(left) + to_text(right)


def _modulo(left: Any, right: Any) -> int:
    return operator.index(left) % operator.index(right)


def _make_list(*items: Any) -> tuple:
    return items


STRING = r""""(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'"""
TAG_PATTERN = re.compile(
    rf"\{{#(-?).*?(-?)#\}}|\{{([{{%])(-?)((?:{STRING}|[^'\"])*?)(-?)([}}%])\}}",
    re.DOTALL,
)
TOKEN_PATTERN = re.compile(rf"{STRING}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)
STRING_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
    }
    | {"in": _is_in},
    {"~": _concat},
    {"+": operator.add, "-": operator.sub},
    {"%": _modulo},
)
END = "the end of the template"


def _tokenize(source: str) -> list[str | Node]:
    """Split a template into string tokens for tag delimiters and contents, and ``Print`` nodes for literal text."""
    tokens, position, strip_start = [], 0, False
    for tag in [*TAG_PATTERN.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError("A bracket or a string isn't closed.")
        text = text.lstrip() if strip_start else text
        tokens.append(
            Print(Constant(text.rstrip() if tag and (tag[1] or tag[4]) else text))
        )
        if tag:
            tokens += (
                ["{" + tag[3], *TOKEN_PATTERN.findall(tag[5]), tag[7] + "}"]
                if tag[3]
                else []
            )
            position = tag.end()
            strip_start = bool(tag[2] or tag[6])
    return [*tokens, END]


class _Parser:
    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self._ahead = _tokenize(source)[::-1]
        self._filters = filters

    def _accept(self, *tokens: str) -> bool:
        matched = tuple(self._ahead[: -len(tokens) - 1 : -1]) == tokens
        if matched:
            del self._ahead[-len(tokens) :]
        return matched

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                raise TemplateError(f"Expected {token}, but found {self._ahead[-1]}.")

    def _name(self) -> str:
        if not self._ahead[-1].isidentifier():
            raise TemplateError(
                f"Expected a name or a value, but found {self._ahead[-1]}."
            )
        return self._ahead.pop()

    def block(self) -> Block:
        statements = []
        while statement := self._statement():
            statements.append(statement)
        return Block(tuple(statements))

    def _body(self, end_keyword: str) -> Block:
        self.expect("%}")
        body = self.block()
        self.expect("{%", end_keyword, "%}")
        return body

    def _statement(self) -> Node | None:
        if isinstance(self._ahead[-1], Node):
            return self._ahead.pop()
        if self._accept("{{"):
            return Print(self._expression_before("}}"))
        if self._accept("{%", "if"):
            return self._branches()
        if self._accept("{%", "generation"):
            return Generation(self._body("endgeneration"))
        if self._accept("{%", "set"):
            name = self._name()
            self.expect("=")
            return Assign(name, self._expression_before("%}"))
        if self._accept("{%", "for"):
            name = self._name()
            self.expect("in", "messages")
            return MessageLoop(name, self._body("endfor"))
        return None

    def _branches(self) -> Conditional:
        test = self._expression_before("%}")
        then = self.block()
        if self._accept("{%", "elif"):
            return Conditional(test, then, self._branches())
        if self._accept("{%", "else"):
            return Conditional(test, then, self._body("endif"))
        self.expect("{%", "endif", "%}")
        return Conditional(test, then, Block(()))

    def _expression_before(self, terminator: str) -> Node:
        value = self._expression()
        self.expect(terminator)
        return value

    def _expressions_before(self, terminator: str) -> tuple[Node, ...]:
        values = []
        while not self._accept(terminator):
            if values:
                self.expect(",")
            values.append(self._expression())
        return tuple(values)

    def _expression(self) -> Node:
        value = self._either()
        if self._accept("if"):
            return Conditional(
                self._either(),
                value,
                self._expression() if self._accept("else") else Constant(None),
            )
        return value

    def _either(self) -> Node:
        left = self._both()
        return Logical(True, left, self._either()) if self._accept("or") else left

    def _both(self) -> Node:
        left = self._negation()
        return Logical(False, left, self._both()) if self._accept("and") else left

    def _negation(self) -> Node:
        if self._accept("not"):
            return Apply(operator.not_, (self._negation(),))
        value = self._binary(0)
        if self._accept("not", "in"):
            return Apply(operator.not_, (Apply(_is_in, (value, self._binary(1))),))
        return value

    def _binary(self, precedence: int) -> Node:
        if precedence == len(OPERATORS):
            return self._filtered()
        value = self._binary(precedence + 1)
        while self._ahead[-1] in OPERATORS[precedence]:
            value = Apply(
                OPERATORS[precedence][self._ahead.pop()],
                (value, self._binary(precedence + 1)),
            )
        return value

    def _filtered(self) -> Node:
        value = self._atom()
        while True:
            if self._accept("."):
                value = Apply(_look_up, (value, Constant(self._name())))
            elif self._accept("["):
                value = Apply(_look_up, (value, self._expression_before("]")))
            elif self._accept("|"):
                if (name := self._name()) not in self._filters:
                    raise TemplateError(f"There is no filter {name}.")
                arguments = self._expressions_before(")") if self._accept("(") else ()
                value = Apply(self._filters[name], (value, *arguments))
            else:
                return value

    def _atom(self) -> Node:
        if self._accept("("):
            return self._expression_before(")")
        if self._accept("["):
            return Apply(_make_list, self._expressions_before("]"))
        if self._accept("-"):
            return Apply(operator.neg, (self._atom(),))
        if self._ahead[-1][0] in "'\"":
            literal = self._ahead.pop()[1:-1]
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda match: STRING_ESCAPES.get(match[1], match[1]),
                    literal,
                )
            )
        if self._ahead[-1].isdecimal():
            return Constant(int(self._ahead.pop()))
        name = self._name()
        return Constant(LITERALS[name]) if name in LITERALS else Variable(name)


def parse(source: str, filters: Mapping[str, Callable]) -> Block:
    """Parse a template into a syntax tree, allowing only the given filters."""
    parser = _Parser(source, filters)
    tree = parser.block()
    parser.expect(END)
    return tree
