"""Compile chat templates by folding constants and converting the remaining syntax tree to nested Python closures."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from docklake.llm.chat_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    Generation,
    Logical,
    MessageLoop,
    Node,
    Print,
    TemplateError,
    Variable,
    parse,
    to_text,
)

FILTERS = {
    "capitalize": lambda value: to_text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
    "lower": lambda value: to_text(value).lower(),
    "replace": lambda value, old, new: to_text(value).replace(old, new),
    "trim": lambda value: to_text(value).strip(),
    "upper": lambda value: to_text(value).upper(),
}


class RenderBuffer:
    """A buffer for rendered text and the ``loss_spans`` of its generation blocks, as code point offsets."""

    def __init__(self):
        self._pieces: list[str] = []
        self.length = 0
        self.loss_spans: list[tuple[int, int]] = []

    @property
    def text(self) -> str:
        """The text written so far."""
        return "".join(self._pieces)

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self._pieces.append(text)
        self.length += len(text)


Closure = Callable[[dict[str, Any], RenderBuffer], Any]


def _fold_block(statements: Iterable[Node]) -> Block:
    """Flatten nested blocks and merge adjacent constant text."""
    folded: list[Node] = []
    for statement in statements:
        for node in (
            statement.statements if isinstance(statement, Block) else [statement]
        ):
            match folded[-1:], node:
                case _, Print(Constant("" | None)):
                    pass
                case [Print(Constant(previous))], Print(Constant(current)):
                    folded[-1] = Print(Constant(to_text(previous) + to_text(current)))
                case _:
                    folded.append(node)
    return Block(tuple(folded))


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Return an equivalent syntax tree with all constant expressions evaluated."""
    match node:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Assign(name, _) | MessageLoop(name, _) if name in constants:
            raise TemplateError(f"{name} is a constant.")
        case Apply(function, arguments):
            arguments = tuple(
                fold_constants(argument, constants) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(f"A constant expression fails: {error}") from error
        case Logical(stops_at, left, right):
            if isinstance(left := fold_constants(left, constants), Constant):
                return (
                    left
                    if bool(left.value) == stops_at
                    else fold_constants(right, constants)
                )
            return Logical(stops_at, left, fold_constants(right, constants))
        case Conditional(test, then, otherwise):
            if isinstance(test := fold_constants(test, constants), Constant):
                return fold_constants(then if test.value else otherwise, constants)
            return Conditional(
                test,
                fold_constants(then, constants),
                fold_constants(otherwise, constants),
            )
        case Block(statements):
            return _fold_block(
                fold_constants(statement, constants) for statement in statements
            )
        case Print(child) | Generation(child):
            return type(node)(fold_constants(child, constants))
        case Assign(name, child) | MessageLoop(name, child):
            return type(node)(name, fold_constants(child, constants))
    return node


def _chain_closures(closures: list[Closure]) -> Closure:
    def run(scope: dict[str, Any], out: RenderBuffer) -> None:
        for closure in closures:
            closure(scope, out)

    return run


def _with_loss_span(body: Closure) -> Closure:
    def run(scope: dict[str, Any], out: RenderBuffer) -> None:
        start = out.length
        prior_span_count = len(out.loss_spans)
        body(scope, out)
        out.loss_spans[prior_span_count:] = (
            [(start, out.length)] if out.length > start else []
        )

    return run


def compile_node(node: Node, defined_names: set[str]) -> Closure:
    """Compile a node into a closure. ``defined_names`` holds the variables in scope; assignments update it in place."""
    match node:
        case Constant(value):
            return lambda scope, out: value
        case Variable(name) if name in defined_names:
            return lambda scope, out: scope.get(name)
        case Variable(name):
            raise TemplateError(f"There is no variable {name} here.")
        case Apply(function, arguments):
            arg_fns = [compile_node(argument, defined_names) for argument in arguments]
            return lambda scope, out: function(
                *[arg_fn(scope, out) for arg_fn in arg_fns]
            )
        case Logical(stops_at, left, right):
            left_fn = compile_node(left, defined_names)
            right_fn = compile_node(right, defined_names)
            if stops_at:
                return lambda scope, out: left_fn(scope, out) or right_fn(scope, out)
            return lambda scope, out: left_fn(scope, out) and right_fn(scope, out)
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = (
                compile_node(child, defined_names) for child in (test, then, otherwise)
            )
            return lambda scope, out: (
                then_fn(scope, out) if test_fn(scope, out) else else_fn(scope, out)
            )
        case Print(value):
            value_fn = compile_node(value, defined_names)
            return lambda scope, out: out.write(to_text(value_fn(scope, out)))
        case Assign(name, value):
            value_fn = compile_node(value, defined_names)
            defined_names.add(name)
            return lambda scope, out: scope.update({name: value_fn(scope, out)})
        case Block(statements):
            return _chain_closures(
                [compile_node(statement, defined_names) for statement in statements]
            )
        case Generation(body):
            return _with_loss_span(compile_node(body, defined_names))
    raise TemplateError(
        "A template has one loop over the messages, outside all other blocks."
    )


def _make_escaper(control_strings: Sequence[str]) -> Callable[[Any], str]:
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise TemplateError(
            "A control string has at least two characters and no backslash."
        )
    pattern = re.compile(
        "|".join(
            [
                r"\\",
                *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in control_strings),
            ]
        )
    )
    return lambda value: pattern.sub(r"\g<0>\\", to_text(value))


def unescape(text: str) -> str:
    """Undo the ``escape`` filter of any template."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


class ChatTemplate:
    """A compiled chat template. See ``chat_syntax`` for the template language.

    A template consists of a prefix, one loop over the messages, and a suffix. Each message has ``role`` and
    ``content``, and ``loop`` has ``index``, ``index0``, ``first``, ``last`` and ``length``. Variables set in the loop
    are scoped to that turn, so any range of turns can be rendered independently and a conversation doesn't
    need to fit in one task.

    The ``escape`` filter doubles backslashes and inserts one after the first character of each of the
    ``control_strings``, so message content cannot terminate its turn or inject another.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        control_strings: Sequence[str] = (),
    ):
        tree = fold_constants(
            parse(source, FILTERS | {"escape": _make_escaper(control_strings)}),
            constants or {},
        )
        loop_indices = [
            index
            for index, statement in enumerate(tree.statements)
            if isinstance(statement, MessageLoop)
        ]
        if not loop_indices:
            raise TemplateError(
                "A template has one loop over the messages, outside all other blocks."
            )
        loop = tree.statements[loop_indices[0]]
        defined_names = set()
        self._message_name = loop.name
        self._opening = compile_node(
            Block(tree.statements[: loop_indices[0]]), defined_names
        )
        self._turn = compile_node(loop.body, defined_names | {loop.name, "loop"})
        self._closing = compile_node(
            Block(tree.statements[loop_indices[0] + 1 :]), defined_names
        )

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> RenderBuffer:
        """Render a full conversation, or a chunk starting at ``offset`` in a conversation of ``total`` messages."""
        total = len(messages) if total is None else total
        scope, out = {}, RenderBuffer()
        self._opening(scope, out if offset == 0 else RenderBuffer())
        for index, message in enumerate(messages, offset):
            loop = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index + 1 == total,
            }
            self._turn(
                scope
                | {self._message_name: dict(message), "loop": loop | {"length": total}},
                out,
            )
        if offset + len(messages) == total:
            self._closing(scope, out)
        return out
