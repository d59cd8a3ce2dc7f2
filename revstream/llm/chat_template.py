"""A small, sandboxed template language for conversations.

    {{ expression }}                      insert a value
    {% if e %} {% elif e %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}
    {% generation %} {% endgeneration %}  text that a model should learn to write

Expressions know string literals, ``message.role``, ``message.text`` (with the loop's own
name), ``loop.first``, ``loop.last``, ``==``, ``!=``, ``+``, ``not``, ``and``, ``or``, parentheses
and the filters ``escape``, ``trim``, ``upper`` and ``lower``. There is no way to call or reach
anything else. A template is parsed into a syntax tree, whose constant parts
are computed once, and turned into Python closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

# What a rendered template consists of: text and whether it is generated; None after each turn of a loop.
Piece = tuple[str, bool] | None
Scope = dict[str, object]

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|==|!=|[+()|]|[A-Za-z_][\w.]*)""")
_FIELDS = ("role", "text")


def escape(text: str) -> str:
    """Write ``text`` so that it holds no ``<|``, which starts every control string."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """The template is not well formed or uses something outside the language."""


@dataclass(frozen=True)
class Expression:
    """A value of a scope; ``constant`` if it needs no scope."""

    value: Callable[[Scope], object]
    constant: bool = False


def _apply(function: Callable, *parts: Expression) -> Expression:
    if all(part.constant for part in parts):
        known = function(*(part.value({}) for part in parts))
        return Expression(lambda scope: known, True)
    values = [part.value for part in parts]
    return Expression(lambda scope: function(*(value(scope) for value in values)))


class _ExpressionParser:
    def __init__(self, source: str, names: set[str]):
        self.names, self.tokens, at = names, [], 0
        source = source.strip()
        while at < len(source):
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(match[1])
            at = match.end()

    def parse(self) -> Expression:
        found = self._any()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return found

    def _take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def _any(self) -> Expression:
        left = self._all()
        while self._take("or"):
            left = _apply(lambda a, b: a or b, left, self._all())
        return left

    def _all(self) -> Expression:
        left = self._negated()
        while self._take("and"):
            left = _apply(lambda a, b: a and b, left, self._negated())
        return left

    def _negated(self) -> Expression:
        return _apply(lambda a: not a, self._negated()) if self._take("not") else self._compared()

    def _compared(self) -> Expression:
        left = self._sum()
        while operator := self._take("==", "!="):
            left = _apply((lambda a, b: a == b) if operator == "==" else (lambda a, b: a != b), left, self._sum())
        return left

    def _sum(self) -> Expression:
        left = self._filtered()
        while self._take("+"):
            left = _apply(lambda a, b: f"{a}{b}", left, self._filtered())
        return left

    def _filtered(self) -> Expression:
        value = self._single()
        while self._take("|"):
            name = self.tokens.pop(0) if self.tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            value = _apply(FILTERS[name], value)
        return value

    def _single(self) -> Expression:
        token = self.tokens.pop(0) if self.tokens else ""
        if token == "(":
            inner = self._any()
            if not self._take(")"):
                raise TemplateError("a parenthesis isn't closed")
            return inner
        if token[:1] in ("'", '"') and token:
            literal = re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), token[1:-1])
            return Expression(lambda scope: literal, True)
        if token not in self.names:
            raise TemplateError(f"no value {token!r}")
        return Expression(lambda scope: scope[token])


# The syntax tree: a block is a list of texts and of these nodes.
@dataclass(frozen=True)
class Insert:
    expression: Expression


@dataclass(frozen=True)
class Choice:
    branches: tuple[tuple[Expression, list], ...]


@dataclass(frozen=True)
class Loop:
    name: str
    body: list


@dataclass(frozen=True)
class Generation:
    body: list


_TRUE = Expression(lambda scope: True, True)


class _Parser:
    def __init__(self, source: str):
        self.parts = [part for part in _TAG.split(source) if part]

    def block(self, names: set[str], *ends: str) -> tuple[list, str]:
        """Nodes up to one of the tags ``ends``, and that tag."""
        nodes: list = []

        def add(node) -> None:
            if isinstance(node, str) and nodes and isinstance(nodes[-1], str):
                nodes[-1] += node
            else:
                nodes.append(node)

        while self.parts:
            part = self.parts.pop(0)
            if part[:2] == "{{":
                value = _ExpressionParser(part[2:-2], names).parse()
                add(str(value.value({})) if value.constant else Insert(value))
            elif part[:2] == "{%":
                tag = part[2:-2].strip()
                word = tag.split()[0] if tag else ""
                if word in ends:
                    return nodes, tag
                if word == "if":
                    for node in self._choice(tag, names):
                        add(node)
                elif match := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+messages", tag):
                    known = names | {f"{match[1]}.{field}" for field in _FIELDS} | {"loop.first", "loop.last"}
                    add(Loop(match[1], self.block(known, "endfor")[0]))
                elif tag == "generation":
                    add(Generation(self.block(names, "endgeneration")[0]))
                else:
                    raise TemplateError(f"unexpected tag {tag!r}")
            else:
                add(part)
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    def _choice(self, tag: str, names: set[str]) -> list:
        branches = []
        while True:
            word, _, condition = tag.partition(" ")
            if word == "endif":
                break
            test = _TRUE if word == "else" else _ExpressionParser(condition, names).parse()
            body, tag = self.block(names, *(("elif", "else") if word != "else" else ()), "endif")
            if test.constant and not test.value({}):
                continue  # never taken
            branches.append((test, body))
        if branches and branches[0][0].constant:
            return branches[0][1]  # always taken
        return [Choice(tuple(branches))] if branches else []


Renderer = Callable[[Scope, bool], Iterator[Piece]]


def _closure(nodes: list) -> Renderer:
    steps = [_node_closure(node) for node in nodes]

    def render(scope: Scope, generated: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope, generated)

    return steps[0] if len(steps) == 1 else render


def _node_closure(node) -> Renderer:
    if isinstance(node, str):
        return lambda scope, generated: ((node, generated),)
    if isinstance(node, Insert):
        value = node.expression.value
        return lambda scope, generated: ((str(value(scope)), generated),)
    if isinstance(node, Generation):
        inside = _closure(node.body)
        return lambda scope, generated: inside(scope, True)
    if isinstance(node, Choice):
        branches = [(test.value, _closure(body)) for test, body in node.branches]
        return lambda scope, generated: next((body(scope, generated) for test, body in branches if test(scope)), ())
    body, role, text = _closure(node.body), f"{node.name}.role", f"{node.name}.text"

    def loop(scope: Scope, generated: bool) -> Iterator[Piece]:
        messages, first = iter(scope["messages"]), True
        current = next(messages, None)
        while current is not None:
            following = next(messages, None)
            yield from body(scope | {role: current[0], text: current[1], "loop.first": first, "loop.last": following is None}, generated)
            yield None
            current, first = following, False

    return loop


def compile_template(source: str) -> Callable[[Iterable[tuple[str, str]]], Iterator[Piece]]:
    """A function from (role, text) messages to the pieces of the formatted
    conversation. It reads the messages one by one, so a loop over them holds
    two at a time."""
    render = _closure(_Parser(source).block(set())[0])
    return lambda messages: iter(render({"messages": messages}, False))
