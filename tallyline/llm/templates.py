"""A small, sandboxed template language, compiled to Python closures.

Templates write ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}``, ``{% set x = expression %}`` and
``{% generation %}`` around text that a model is to learn; ``-`` beside a tag
trims the white space there. Expressions have literals, names, fields and
items, ``+ ~ %``, comparisons, ``in``, ``and``, ``or``, ``not`` and filters.
They read dicts and lists only: no attribute or method of a Python object can
be reached. A template becomes a syntax tree whose constant parts are folded,
then one closure for each node.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

_TAGS = re.compile(r"(\{%-?.*?-?%\}|\{\{-?.*?-?\}\})", re.S)
_TOKENS = re.compile(r"\s*(?:(\d+)|('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\w+)|(==|!=|<=|>=|[-+~%<>()\[\].|,]))")
_ESCAPED = {"n": "\n", "t": "\t", "r": "\r"}
_LITERALS = {"true": True, "false": False, "none": None}
_BINARY = (
    {"or": None}, {"and": None},
    {"==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge, "in": lambda a, b: a in b},
    {"+": operator.add, "-": operator.sub, "~": lambda a, b: _text(a) + _text(b)}, {"%": lambda a, b: int(a) % int(b)},
)
FILTERS: dict[str, Callable] = {
    "trim": lambda x: _text(x).strip(), "upper": lambda x: _text(x).upper(), "lower": lambda x: _text(x).lower(),
    "length": len, "default": lambda x, other="": other if x is None else x,
}


class Node(NamedTuple):
    """A part of the syntax tree: its kind and its children or values."""

    kind: str
    parts: tuple


class Output:
    """Rendered text so far, and the spans (start, end) written inside generation blocks."""

    def __init__(self):
        self.pieces, self.size, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)


def _text(value) -> str:
    return "" if value is None else str(value)


def _item(value, key):
    """A field of a dict or an item of a list, else None."""
    if isinstance(value, Mapping):
        return value.get(key)
    if isinstance(value, (list, str)) and isinstance(key, int) and -len(value) <= key < len(value):
        return value[key]
    return None


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            match = _TOKENS.match(source, at)
            if not match:
                raise ValueError(f"cannot read {source[at:]!r} in template")
            self.tokens.append((match.lastindex, match.group(match.lastindex)))
            at = match.end()
        self.tokens.append((0, ""))

    def take(self, *wanted: str) -> str | None:
        kind, text = self.tokens[0]
        if kind in (3, 4) and text in wanted:
            return self.tokens.pop(0)[1]
        return None

    def need(self, text: str) -> None:
        if not self.take(text):
            raise ValueError(f"{text!r} expected in {self.source!r}")

    def name(self) -> str:
        kind, text = self.tokens.pop(0)
        if kind != 3:
            raise ValueError(f"a name expected in {self.source!r}")
        return text

    def whole(self) -> Node:
        node = self.binary(0)
        if self.tokens[0][0]:
            raise ValueError(f"{self.tokens[0][1]!r} not expected in {self.source!r}")
        return node

    def binary(self, level: int) -> Node:
        if level == len(_BINARY):
            return self.value()
        if level == 2 and self.take("not"):
            return Node("not", (self.binary(2),))
        node = self.binary(level + 1)
        while sign := self.take(*_BINARY[level]):
            node = Node(sign if level < 2 else "binary", (node, self.binary(level + 1)) + ((sign,) if level >= 2 else ()))
        return node

    def value(self) -> Node:
        kind, text = self.tokens.pop(0)
        if kind == 1:
            node = Node("value", (int(text),))
        elif kind == 2:
            node = Node("value", (re.sub(r"\\(.)", lambda m: _ESCAPED.get(m[1], m[1]), text[1:-1], flags=re.S),))
        elif kind == 3:
            node = Node("value", (_LITERALS[text.lower()],)) if text.lower() in _LITERALS else Node("name", (text,))
        elif text == "(":
            node = self.binary(0)
            self.need(")")
        else:
            raise ValueError(f"a value expected in {self.source!r}")
        while mark := self.take(".", "[", "|"):
            if mark == ".":
                node = Node("item", (node, Node("value", (self.name(),))))
            elif mark == "[":
                node = Node("item", (node, self.binary(0)))
                self.need("]")
            else:
                node = Node("filter", (self.name(), node, *self.arguments()))
        return node

    def arguments(self) -> list[Node]:
        found = []
        if self.take("("):
            while not self.take(")"):
                found.append(self.binary(0))
                self.take(",")
        return found


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    parts = _TAGS.split(source)
    for i in range(1, len(parts), 2):
        if parts[i][2] == "-":
            parts[i - 1] = parts[i - 1].rstrip()
        if parts[i][-3] == "-":
            parts[i + 1] = parts[i + 1].lstrip()
    items = [(part[:2], part[2:-2].strip("-").strip()) if i % 2 else ("", part) for i, part in enumerate(parts) if part]
    body, closed = _block(items, ())
    if closed or items:
        raise ValueError(f"{closed or items[0][1]!r} closes nothing in template")
    return body


def _block(items: list, ends: tuple[str, ...]) -> tuple[Node, str]:
    """The nodes up to one of the tags ``ends``, and that tag."""
    found = []
    while items:
        mark, text = items.pop(0)
        word, _, rest = text.partition(" ") if mark == "{%" else ("", "", "")
        if not mark:
            found.append(Node("value", (text,)))
        elif mark == "{{":
            found.append(_Expression(text).whole())
        elif word in ends:
            return Node("block", tuple(found)), text
        elif word == "set":
            name, _, value = rest.partition("=")
            found.append(Node("set", (name.strip(), _Expression(value).whole())))
        elif word == "for":
            expression = _Expression(rest)
            name = expression.name()
            expression.need("in")
            found.append(Node("for", (name, expression.whole(), _block(items, ("endfor",))[0])))
        elif word == "if":
            found.append(_choice(items, rest))
        elif word == "generation":
            found.append(Node("generation", (_block(items, ("endgeneration",))[0],)))
        else:
            raise ValueError(f"unknown tag {text!r} in template")
    if ends:
        raise ValueError(f"{ends[-1]!r} missing in template")
    return Node("block", tuple(found)), ""


def _choice(items: list, condition: str) -> Node:
    test = _Expression(condition).whole()
    body, end = _block(items, ("elif", "else", "endif"))
    other = Node("block", ())
    if end.startswith("elif"):
        other = _choice(items, end.partition(" ")[2])
    elif end == "else":
        other, _ = _block(items, ("endif",))
    return Node("if", (test, body, other))


def fold(node: Node, filters: Mapping[str, Callable]) -> Node:
    """The same tree with constant expressions computed, dead branches gone and neighbouring texts joined."""
    if node.kind in ("value", "name"):
        return node
    parts = tuple(fold(p, filters) if isinstance(p, Node) else p for p in node.parts)
    node = Node(node.kind, parts)
    if node.kind == "if" and parts[0].kind == "value":
        return parts[1] if parts[0].parts[0] else parts[2]
    if node.kind == "block":
        joined = []
        for part in (inner for p in parts for inner in (p.parts if p.kind == "block" else (p,))):
            if part.kind == "value" and joined and joined[-1].kind == "value":
                joined[-1] = Node("value", (_text(joined[-1].parts[0]) + _text(part.parts[0]),))
            else:
                joined.append(part)
        return Node("block", tuple(joined))
    expression = node.kind in ("or", "and", "not", "binary", "item", "filter")
    if expression and all(p.kind == "value" for p in parts if isinstance(p, Node)):
        return Node("value", (_reader(node, filters)({}),))
    return node


def _reader(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict], object]:
    """A closure that computes an expression from the names in scope."""
    kind, parts = node
    if kind == "value":
        return lambda scope, value=parts[0]: value
    if kind == "name":
        return lambda scope, name=parts[0]: scope.get(name)
    if kind == "filter":
        if parts[0] not in filters:
            raise ValueError(f"unknown filter {parts[0]!r} in template")
        call, inputs = filters[parts[0]], [_reader(p, filters) for p in parts[1:]]
        return lambda scope: call(*[read(scope) for read in inputs])
    first, *rest = [_reader(p, filters) for p in parts if isinstance(p, Node)]
    if kind == "not":
        return lambda scope: not first(scope)
    second = rest[0]
    if kind == "or":
        return lambda scope: first(scope) or second(scope)
    if kind == "and":
        return lambda scope: first(scope) and second(scope)
    call = _item if kind == "item" else next(level[parts[2]] for level in _BINARY if parts[2] in level)
    return lambda scope: call(first(scope), second(scope))


def _writer(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict, Output], None]:
    """A closure that writes what a node renders to."""
    kind, parts = node
    if kind == "block":
        steps = [_writer(p, filters) for p in parts]

        def block(scope, out):
            for step in steps:
                step(scope, out)

        return block
    if kind == "set":
        name, value = parts[0], _reader(parts[1], filters)
        return lambda scope, out: scope.__setitem__(name, value(scope))
    if kind == "if":
        test, then, other = _reader(parts[0], filters), _writer(parts[1], filters), _writer(parts[2], filters)
        return lambda scope, out: (then if test(scope) else other)(scope, out)
    if kind == "generation":
        body = _writer(parts[0], filters)

        def generation(scope, out):
            start = out.size
            body(scope, out)
            out.spans.append((start, out.size))

        return generation
    if kind == "for":
        name, values, body = parts[0], _reader(parts[1], filters), _writer(parts[2], filters)

        def loop(scope, out):
            items = values(scope) or []
            for i, item in enumerate(items):
                body({**scope, name: item, "loop": {"index0": i, "index": i + 1, "first": i == 0, "last": i == len(items) - 1}}, out)

        return loop
    if kind == "value":
        return lambda scope, out, text=_text(parts[0]): out.write(text)
    read = _reader(node, filters)
    return lambda scope, out: out.write(_text(read(scope)))


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from names to the rendered text and the spans of its generation blocks, in code points."""
    known = {**FILTERS, **(filters or {})}
    write = _writer(fold(parse(source), known), known)

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(dict(names), out)
        return "".join(out.pieces), out.spans

    return render
