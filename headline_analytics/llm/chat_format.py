"""Conversations as training texts, by compiled templates.

A template is text with ``{{ expression }}``, ``{% for x in y %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}``, ``{% endfor %}``, ``{% endif %}``, and
``{% generation %} ... {% endgeneration %}`` around what a model learns to write.
``-`` inside a tag (``{%-`` or ``-%}``) trims white space beside it.  Expressions
know names, fields (``message.role``), strings, whole numbers, ``true``, ``false``,
``none``, ``==``, ``!=``, ``in``, ``not``, ``and``, ``or``, ``+`` and filters
(``text | escape``; a filter applies to the whole sum before it).  Nothing else can
be reached from a template.

Templates are parsed into a syntax tree, constant parts are folded, and each node
becomes a Python closure that yields pieces of text as it goes.  So a conversation
of any length needs little memory: long ones come in several parts, cut between turns.

Null roles and texts are empty.  Rows with equal conversation and turn are ordered by
role and text, and repeated rows are turns of their own.  A null conversation id is a
conversation of its own, and null turns come first.
"""

from __future__ import annotations

import ast
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

CHAT_TEMPLATE = """
{%- for message in messages -%}
<|im_start|>{{ message.role | escape }}<|im_sep|>
{%- if message.role == 'assistant' -%}
{% generation %}{{ message.text | escape }}{% endgeneration %}
{%- else -%}
{{ message.text | escape }}
{%- endif -%}
<|im_end|>
{%- endfor -%}
"""
PART_CHARS = 1 << 20
_TAG = re.compile(r"(\s*\{%-.*?%\}|\{%.*?%\}|\s*\{\{-.*?\}\}|\{\{.*?\}\})", re.S)
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)


def escape(text: str) -> str:
    """``text`` without control strings: one backslash more inside each ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "lower": str.lower, "upper": str.upper}
_CONSTANTS = {"true": True, "false": False, "none": None}


def _text(value) -> str:
    return "" if value is None else str(value)


# The syntax tree.  Expressions are Python's own trees, limited to the kinds that _value knows.


@dataclass
class Output:
    value: ast.expr


@dataclass
class Loop:
    name: str
    items: ast.expr
    body: list


@dataclass
class Branch:
    condition: ast.expr
    then: list
    otherwise: list


@dataclass
class Generation:
    body: list


def _expression(source: str) -> ast.expr:
    try:
        tree = ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise ValueError(f"not an expression: {source.strip()!r}") from error
    _value(tree)  # refuses what templates may not do
    return tree


class _Parser:
    def __init__(self, template: str):
        self.pieces = _TAG.split(template)
        self.at = 0
        self.trim = False

    def block(self, *ends: str) -> tuple[list, str]:
        """Nodes up to one of the tags ``ends``, and that tag."""
        nodes = []
        while self.at < len(self.pieces):
            piece = self.pieces[self.at]
            self.at += 1
            if self.at % 2:  # split() gives text and tags in turn
                nodes.append(Output(ast.Constant(piece.lstrip() if self.trim else piece)))
                continue
            tag = piece.strip()
            self.trim = tag[-3] == "-"
            content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
            if tag.startswith("{{"):
                nodes.append(Output(_expression(content)))
                continue
            word, _, rest = content.partition(" ")
            if word in ends:
                return nodes, content
            nodes.append(self._statement(word, rest))
        if ends:
            raise ValueError(f"a template ends without {' or '.join(ends)}")
        return nodes, ""

    def _statement(self, word: str, rest: str):
        if word == "generation":
            return Generation(self.block("endgeneration")[0])
        if word == "if":
            then, end = self.block("elif", "else", "endif")
            otherwise = []
            if end.startswith("elif"):
                otherwise = [self._statement("if", end.removeprefix("elif"))]
            elif end == "else":
                otherwise = self.block("endif")[0]
            return Branch(_expression(rest), then, otherwise)
        loop = re.fullmatch(r"(\w+) in (.+)", rest, re.S)
        if word == "for" and loop:
            return Loop(loop[1], _expression(loop[2]), self.block("endfor")[0])
        raise ValueError(f"unknown tag: {word} {rest}")


_COMPARE = {ast.Eq: lambda a, b: a == b, ast.NotEq: lambda a, b: a != b, ast.In: lambda a, b: a in b}


def _value(node: ast.expr) -> Callable[[dict], object]:
    """The closure of an expression."""
    match node:
        case ast.Constant(value=str() | int() | None as constant):
            return lambda scope: constant
        case ast.Name(id=name):
            return (lambda scope: _CONSTANTS[name]) if name in _CONSTANTS else itemgetter(name)
        case ast.Attribute(value=owner, attr=name) | ast.Subscript(value=owner, slice=ast.Constant(value=str() as name)):
            whole = _value(owner)
            return lambda scope: dict.get(whole(scope), name)
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            text, change = _value(left), FILTERS[name]
            return lambda scope: change(_text(text(scope)))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            a, b = _value(left), _value(right)
            return lambda scope: _text(a(scope)) + _text(b(scope))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            a, b, compare = _value(left), _value(right), _COMPARE[type(op)]
            return lambda scope: compare(a(scope), b(scope))
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            inner = _value(operand)
            return lambda scope: not inner(scope)
        case ast.BoolOp(op=op, values=values):
            parts, every = [_value(v) for v in values], isinstance(op, ast.And)
            return lambda scope: (all if every else any)(part(scope) for part in parts)
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


def _folded(node: ast.expr) -> ast.expr:
    """The expression as a constant if it names no variable."""
    used = {n.id for n in ast.walk(node) if isinstance(n, ast.Name)}
    return node if used - set(FILTERS) - set(_CONSTANTS) else ast.Constant(_value(node)({}))


def fold(nodes: list) -> list:
    """The tree with constants computed, dead branches gone and neighbouring texts joined."""
    done = []
    for node in nodes:
        match node:
            case Output(value):
                node = Output(_folded(value))
                if isinstance(node.value, ast.Constant):
                    text = _text(node.value.value)
                    if done and isinstance(done[-1], Output) and isinstance(done[-1].value, ast.Constant):
                        text = done.pop().value.value + text
                    done += [Output(ast.Constant(text))] if text else []
                    continue
            case Branch(condition, then, otherwise):
                condition = _folded(condition)
                if isinstance(condition, ast.Constant):
                    done = fold(done + (then if condition.value else otherwise))
                    continue
                node = Branch(condition, fold(then), fold(otherwise))
            case Loop(name, items, body):
                node = Loop(name, _folded(items), fold(body))
            case Generation(body):
                node = Generation(fold(body))
        done.append(node)
    return done


# A piece is a text and whether it is learned; None marks the end of a turn of a loop.
Render = Callable[[dict], Iterator[tuple[str, bool] | None]]


def _closure(nodes: list, learned: bool = False) -> Render:
    """The closure that renders ``nodes`` in a scope of names."""
    steps = [_step(node, learned) for node in nodes]

    def run(scope):
        for step in steps:
            yield from step(scope)

    return run


def _step(node, learned: bool) -> Render:
    match node:
        case Output(value):
            text = _value(value)
            return lambda scope: iter([(_text(text(scope)), learned)])
        case Generation(body):
            return _closure(body, True)
        case Branch(condition, then, otherwise):
            test, yes, no = _value(condition), _closure(then, learned), _closure(otherwise, learned)
            return lambda scope: (yes if test(scope) else no)(scope)
        case Loop(name, items, body):
            each, render = _value(items), _closure(body, learned)

            def loop(scope):
                for item in each(scope) or ():
                    yield from render({**scope, name: item})
                    yield None

            return loop


def compile_template(template: str) -> Render:
    """A function that renders a scope of names, piece by piece."""
    return _closure(fold(_Parser(template).block()[0]))


def parts_of(pieces: Iterator[tuple[str, bool] | None], part_chars: int = PART_CHARS) -> Iterator[tuple[str, list[dict]]]:
    """Texts of about ``part_chars`` characters, each with the spans that are learned."""
    texts, spans, length = [], [], 0
    for piece in pieces:
        if piece is None:
            if length >= part_chars:
                yield "".join(texts), spans
                texts, spans, length = [], [], 0
            continue
        text, learned = piece
        if learned and text:
            if spans and spans[-1]["end"] == length:
                spans[-1]["end"] += len(text)
            else:
                spans.append({"start": length, "end": length + len(text)})
        texts.append(text)
        length += len(text)
    if texts:
        yield "".join(texts), spans


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from batch.slice(at, 1000).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded size."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += len(row.get("text") or "") + 100
        if size > PART_CHARS:
            yield pa.RecordBatch.from_pylist(some, schema)
            some, size = [], 0
    yield pa.RecordBatch.from_pylist(some, schema)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """(conv_id, part, text, learned) of the turns (conv_id, turn, role, text).

    ``learned`` lists the spans (start, end) of ``text``, in characters, that the
    template marks as generated.  Nearly all conversations have one part, numbered 0.
    """
    compile_template(template)  # reports faults of the template at once
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("learned", span)])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)

        def rows():
            for conv_id, messages in groupby(_rows(batches), itemgetter("conv_id")):
                for part, (text, learned) in enumerate(parts_of(render({"messages": messages}), part_chars)):
                    yield {"conv_id": conv_id, "part": part, "text": text, "learned": learned}

        return _batches(rows(), schema)

    ordered = turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(formatted, "conv_id long, part int, text string, learned array<struct<start long, end long>>")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("learned_chars", pa.int64()), ("learned_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def rows():
        for conv_id, parts in groupby(_rows(batches), itemgetter("conv_id")):
            turns, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = learned_chars = chars = 0
            for part in parts:
                chars += len(part["text"])
                for turn in _TURN.finditer(part["text"]):
                    n_turns += 1
                    turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                for span in part["learned"]:
                    text = unescape(part["text"][span["start"] : span["end"]])
                    learned_chars += len(text)
                    learned.update(text.encode())
            values = conv_id, n_turns, turns.hexdigest(), learned_chars, learned.hexdigest(), chars
            yield dict(zip(schema.names, values))

    return _batches(rows(), schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation as read from texts in the format of ``CHAT_TEMPLATE``.

    Shows that formatting lost nothing: ``turns_sha256`` covers role and text of
    every turn, each followed by a line feed, ``learned_sha256`` all learned texts.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(_read, "conv_id long, n_turns long, turns_sha256 string, learned_chars long, learned_sha256 string, formatted_chars long")
