"""A small, sandboxed template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` and ``{% tag %}``. Tags: ``for NAME in
messages`` ... ``endfor``, ``if`` / ``elif`` / ``else`` / ``endif``, and ``generation``
... ``endgeneration`` around what a model shall learn to write. Expressions know
string and integer literals, names, fields (``message.role``), filters
(``message.text|escape``), ``+``, ``==``, ``!=``, ``not``, ``and``, ``or`` and brackets.
A name stands for a variable of the template and a field for a key of a mapping;
nothing else of Python can be reached.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

#: Stands between two messages in what a template renders.
BREAK = None
Piece = tuple[str, bool] | None

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|(\w+)|(==|!=|[|.+()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is not well formed."""


def escape(text: str) -> str:
    """Break up control strings: ``<|`` gets a backslash between its characters, and one more if it has some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def one_line(text: str) -> str:
    """Write line breaks as ``\\n`` and backslashes as two."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(text: str) -> str:
    """The text that ``one_line`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "one_line": one_line, "trim": str.strip, "upper": str.upper, "lower": str.lower,
}


# Syntax tree: ("const", value), ("name", name), ("field", node, key), ("filter", node, name),
# ("+", a, b), ("==", a, b), ("!=", a, b), ("and", a, b), ("or", a, b), ("not", a);
# statements: ("print", node), ("for", name, body), ("if", [(condition, body)]), ("generation", body).


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str, names: set[str]):
        self.source, self.names, self.tokens, at = source, names, [], 0
        while source[at:].strip():
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(match)
            at = match.end()
        self.at = 0

    def next(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens):
            token = self.tokens[self.at]
            if (text := token[3] or token[4]) in wanted:
                self.at += 1
                return text
        return None

    def parse(self):
        tree = self.chain("or")
        if self.at != len(self.tokens):
            raise TemplateError(f"unexpected end of expression in {self.source!r}")
        return tree

    def chain(self, word: str):
        below = {"or": lambda: self.chain("and"), "and": self.negation}[word]
        tree = below()
        while self.next(word):
            tree = (word, tree, below())
        return tree

    def negation(self):
        return ("not", self.negation()) if self.next("not") else self.comparison()

    def comparison(self):
        tree = self.sum()
        while sign := self.next("==", "!="):
            tree = (sign, tree, self.sum())
        return tree

    def sum(self):
        tree = self.value()
        while self.next("+"):
            tree = ("+", tree, self.value())
        return tree

    def value(self):
        if self.next("("):
            tree = self.chain("or")
            if not self.next(")"):
                raise TemplateError(f"missing bracket in {self.source!r}")
        else:
            tree = self.atom()
        while sign := self.next(".", "|"):
            name = self.word()
            if sign == "|" and name not in FILTERS:
                raise TemplateError(f"unknown filter {name}")
            tree = ("field" if sign == "." else "filter", tree, name)
        return tree

    def word(self) -> str:
        if self.at >= len(self.tokens) or not self.tokens[self.at][3]:
            raise TemplateError(f"a name is missing in {self.source!r}")
        self.at += 1
        return self.tokens[self.at - 1][3]

    def atom(self):
        if self.at < len(self.tokens):
            text, number = self.tokens[self.at][1], self.tokens[self.at][2]
            if text or number:
                self.at += 1
                return ("const", int(number) if number else re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1]))
        name = self.word()
        if name not in self.names:
            raise TemplateError(f"unknown name {name}")
        return ("name", name)


def parse(template: str) -> list:
    """The syntax tree of a template."""
    parts = _TAG.split(template)
    body, rest = _statements(parts, 0, {"loop"}, ())
    if rest != len(parts):
        raise TemplateError(f"unexpected {parts[rest]}")
    return body


def _statements(parts: list[str], at: int, names: set[str], ends: tuple[str, ...]) -> tuple[list, int]:
    """Statements up to a tag that begins with one of ``ends``, and where that tag is."""
    out: list = []
    while at < len(parts):
        part = parts[at]
        if part.startswith("{{"):
            out.append(("print", _Expression(part[2:-2], names).parse()))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in ends:
                return out, at
            if word == "for" and (loop := re.fullmatch(r"\s*(\w+)\s+in\s+messages\s*", rest)):
                body, at = _statements(parts, at + 1, names | {loop[1]}, ("endfor",))
                out.append(("for", loop[1], body))
            elif word == "generation":
                body, at = _statements(parts, at + 1, names, ("endgeneration",))
                out.append(("generation", body))
            elif word == "if":
                branches = []
                while word in ("if", "elif", "else"):
                    condition = ("const", True) if word == "else" else _Expression(rest, names).parse()
                    body, at = _statements(parts, at + 1, names, ("endif",) if word == "else" else ("elif", "else", "endif"))
                    branches.append((condition, body))
                    word, _, rest = parts[at][2:-2].strip().partition(" ")
                out.append(("if", branches))
            else:
                raise TemplateError(f"unknown tag {part}")
        elif part:
            out.append(("print", ("const", part)))
        at += 1
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return out, at


_OPERATORS = {"+": operator.add, "==": operator.eq, "!=": operator.ne}


def fold(tree):
    """Replace every part of an expression that depends on no variable by its value."""
    kind, *inner = tree
    if kind in ("const", "name"):
        return tree
    inner = [fold(x) if isinstance(x, tuple) else x for x in inner]
    if kind != "field" and all(x[0] == "const" for x in inner if isinstance(x, tuple)):
        return ("const", _compute((kind, *inner))({}))
    return (kind, *inner)


def fold_statements(body: list) -> list:
    """Fold all expressions, drop branches that are never taken and join neighbouring constant texts."""
    out: list = []
    for kind, *inner in body:
        if kind == "if":
            branches = []
            for condition, then in inner[0]:
                condition = fold(condition)
                if condition[0] == "const" and not condition[1]:
                    continue
                branches.append((condition, fold_statements(then)))
                if condition[0] == "const":
                    break
            new = branches[0][1] if branches and branches[0][0][0] == "const" else [("if", branches)] if branches else []
        elif kind == "print":
            new = [("print", fold(inner[0]))]
        else:
            new = [(kind, *inner[:-1], fold_statements(inner[-1]))]
        for statement in new:
            if out and all(s[0] == "print" and s[1][0] == "const" for s in (out[-1], statement)):
                statement = ("print", ("const", str(out.pop()[1][1]) + str(statement[1][1])))
            out.append(statement)
    return out


def _compute(tree) -> Callable[[dict], Any]:
    """A closure that computes an expression from the variables."""
    kind, *inner = tree
    if kind == "const":
        return lambda variables, value=inner[0]: value
    if kind == "name":
        return operator.itemgetter(inner[0])
    first = _compute(inner[0])
    if kind == "field":
        return lambda variables, key=inner[1]: first(variables)[key]
    if kind == "filter":
        return lambda variables, change=FILTERS[inner[1]]: change(first(variables))
    if kind == "not":
        return lambda variables: not first(variables)
    second = _compute(inner[1])
    if kind == "and":
        return lambda variables: first(variables) and second(variables)
    if kind == "or":
        return lambda variables: first(variables) or second(variables)
    return lambda variables, apply=_OPERATORS[kind]: apply(first(variables), second(variables))


def _render(body: list, learned: bool) -> Callable[[dict, Iterable[dict]], Iterator[Piece]]:
    """A closure that renders statements as pieces of text, each marked whether a model learns it."""
    steps = []
    for kind, *inner in body:
        if kind == "print":
            steps.append(lambda v, m, value=_compute(inner[0]): iter(((str(value(v)), learned),)))
        elif kind == "generation":
            steps.append(_render(inner[0], True))
        elif kind == "for":
            steps.append(_loop(inner[0], _render(inner[1], learned)))
        else:
            steps.append(_branch([(_compute(c), _render(then, learned)) for c, then in inner[0]]))

    def render(variables, messages):
        for step in steps:
            yield from step(variables, messages)

    return render


def _loop(name: str, body):
    def loop(variables, messages):
        messages = iter(messages)
        following = next(messages, None)
        index = 0
        while following is not None:
            message, following = following, next(messages, None)
            state = {"first": index == 0, "last": following is None, "index": index + 1}
            yield from body({**variables, name: message, "loop": state}, ())
            yield BREAK
            index += 1

    return loop


def _branch(branches):
    def branch(variables, messages):
        for condition, then in branches:
            if condition(variables):
                yield from then(variables, messages)
                break

    return branch


def compile_template(template: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from messages to pieces ``(text, learned)``, with ``BREAK`` after each message.

    Messages are read once and in order, so a conversation of any length streams through."""
    render = _render(fold_statements(parse(template)), False)
    return lambda messages: render({}, messages)
