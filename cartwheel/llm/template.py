"""A small, sandboxed template language for conversations, compiled to closures.

A template holds one loop over the turns, with text before and after it:

    {% for turn in turns %}<|{{ turn.role }}|>{{ turn.text | escape }}{% endfor %}

Tags: `{{ expression }}`, `{% if %}`, `{% elif %}`, `{% else %}`, `{% endif %}`
and `{% generation %}`..`{% endgeneration %}`, which marks what the model is to
learn. Expressions know strings, whole numbers, `turn.role`, `turn.text`,
`loop.first`, `loop.last`, `loop.index`, `+`, `==`, `!=`, `and`, `or`, `not`,
parentheses and the given filters. Nothing else can be named, so a template
reaches no Python object.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKENS = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_][\w.]*)|(==|!=|[+|()]))""")
FIELDS = ("turn.role", "turn.text", "loop.first", "loop.last", "loop.index")

Scope = Mapping[str, object]
Value = Callable[[Scope], object]


class TemplateError(ValueError):
    """The template is not part of the language."""


class Constant(NamedTuple):
    value: object


class Field(NamedTuple):
    name: str


class Call(NamedTuple):
    function: Callable
    arguments: tuple


class If(NamedTuple):
    condition: object
    then: list
    otherwise: list


class Generation(NamedTuple):
    body: list


class Output:
    """Collects rendered text and the spans that lie in generation tags."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: object) -> None:
        text = str(text)
        self.parts.append(text)
        self.length += len(text)


def _call(function: Callable, *arguments) -> object:
    """A call node, or its value where all arguments are constant."""
    if all(isinstance(a, Constant) for a in arguments):
        return Constant(function(*(a.value for a in arguments)))
    return Call(function, arguments)


class _Expression:
    """Recursive descent over one expression, folding constants on the way."""

    OPERATORS = (
        {"or": lambda a, b: a or b},
        {"and": lambda a, b: a and b},
        {"==": lambda a, b: a == b, "!=": lambda a, b: a != b},
        {"+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else f"{a}{b}"},
    )

    def __init__(self, source: str, filters: Mapping[str, Callable[[str], str]]):
        self.filters, self.tokens, at, source = filters, [], 0, source.strip()
        while at < len(source):
            if not (found := TOKENS.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found.group().strip())
            at = found.end()

    def parse(self) -> object:
        node = self.level(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return node

    def level(self, depth: int) -> object:
        if depth == len(self.OPERATORS):
            return self.filtered()
        node = self.level(depth + 1)
        while self.tokens and self.tokens[0] in self.OPERATORS[depth]:
            node = _call(self.OPERATORS[depth][self.tokens.pop(0)], node, self.level(depth + 1))
        return node

    def filtered(self) -> object:
        node = self.atom()
        while self.tokens and self.tokens[0] == "|":
            name = (self.tokens + [""])[1]
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            self.tokens = self.tokens[2:]
            node = _call(self.filters[name], node)
        return node

    def atom(self) -> object:
        token = self.tokens.pop(0) if self.tokens else ""
        if token == "not":
            return _call(lambda a: not a, self.level(2))
        if token == "(":
            node = self.level(0)
            if not self.tokens or self.tokens.pop(0) != ")":
                raise TemplateError("missing )")
            return node
        if token[:1] in ("'", '"') and token:
            return Constant(token[1:-1])
        if token.isdigit():
            return Constant(int(token))
        if token in FIELDS:
            return Field(token)
        raise TemplateError(f"unknown name {token!r}")


class _Parser:
    def __init__(self, source: str, filters: Mapping[str, Callable[[str], str]]):
        self.pieces, self.filters = [p for p in TAGS.split(source) if p], filters

    def expression(self, source: str) -> object:
        return _Expression(source, self.filters).parse()

    def block(self, *ends: str) -> tuple[list, str]:
        """Nodes up to a tag that starts with one of `ends`; without ends, up to the end of the template."""
        nodes: list = []
        while self.pieces:
            piece = self.pieces.pop(0)
            if piece.startswith("{{"):
                nodes.append(self.expression(piece[2:-2]))
            elif not piece.startswith("{%"):
                nodes.append(Constant(piece))
            else:
                tag = " ".join(piece[2:-2].split())
                if tag.split(" ")[0] in ends:
                    return nodes, tag
                if tag.startswith("if "):
                    nodes.append(self.condition(tag[3:]))
                elif tag == "generation":
                    nodes.append(Generation(self.block("endgeneration")[0]))
                elif tag == "for turn in turns":
                    nodes.append(tag)
                    nodes.append(self.block("endfor")[0])
                else:
                    raise TemplateError(f"unexpected tag {tag!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    def condition(self, source: str) -> If:
        then, end = self.block("elif", "else", "endif")
        otherwise: list = []
        if end.startswith("elif "):
            otherwise = [self.condition(end[5:])]
        elif end == "else":
            otherwise = self.block("endif")[0]
        return If(self.expression(source), then, otherwise)


def fold(nodes: list) -> list:
    """Join constant text and take constant branches at compile time."""
    out: list = []
    for node in nodes:
        if isinstance(node, If) and isinstance(node.condition, Constant):
            more = fold(node.then if node.condition.value else node.otherwise)
        elif isinstance(node, If):
            more = [If(node.condition, fold(node.then), fold(node.otherwise))]
        elif isinstance(node, Generation):
            more = [Generation(fold(node.body))]
        else:
            more = [node]
        for x in more:
            if isinstance(x, Constant) and out and isinstance(out[-1], Constant):
                out[-1] = Constant(f"{out[-1].value}{x.value}")
            else:
                out.append(x)
    return out


def _value(node: object) -> Value:
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    if isinstance(node, Field):
        return lambda scope, name=node.name: scope[name]
    if isinstance(node, Call):
        function, parts = node.function, [_value(a) for a in node.arguments]
        return lambda scope: function(*(part(scope) for part in parts))
    raise TemplateError("a loop may only stand at the top of the template, once")


def _writer(nodes: list) -> Callable[[Scope, Output], None]:
    steps = []
    for node in nodes:
        if isinstance(node, If):
            test, then, otherwise = _value(node.condition), _writer(node.then), _writer(node.otherwise)
            steps.append(lambda s, o, test=test, a=then, b=otherwise: (a if test(s) else b)(s, o))
        elif isinstance(node, Generation):

            def generation(scope: Scope, out: Output, body=_writer(node.body)) -> None:
                start = out.length
                body(scope, out)
                out.spans.append((start, out.length))

            steps.append(generation)
        else:
            steps.append(lambda s, o, value=_value(node): o.write(value(s)))

    def write(scope: Scope, out: Output) -> None:
        for step in steps:
            step(scope, out)

    return write


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope], Output]:
    """Turn a template into a function that renders one turn after the other.

    The function takes a turn's scope, with a value for each of `FIELDS`. The
    first turn's output starts with the text before the loop, the last one's
    ends with the text after it.
    """
    nodes, _ = _Parser(source, filters).block()
    loops = [i for i, node in enumerate(nodes) if isinstance(node, str)]
    if len(loops) != 1:
        raise TemplateError("a template needs one loop over the turns")
    before, body, after = (_writer(fold(x)) for x in (nodes[: loops[0]], nodes[loops[0] + 1], nodes[loops[0] + 2 :]))

    def render(scope: Scope) -> Output:
        out = Output()
        if scope["loop.first"]:
            before(scope, out)
        body(scope, out)
        if scope["loop.last"]:
            after(scope, out)
        return out

    return render
