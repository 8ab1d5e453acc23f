"""Search hits from response bodies, with values that are no strings exactly as written.

Spark's JSON functions rewrite numbers and lists (``1e2`` becomes ``100.0``),
so the members of a hit are located in the body and cut out of it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.long_texts import decoded_pieces, text_of

SPACE = re.compile(r"[ \t\n\r]*")
SKU = pa.struct([("sku", pa.string()), ("size", pa.string())])
HIT = pa.struct(
    [(name, pa.string()) for name in ("style_ref", "title", "subtitle", "color_code", "color_group", "type")]
    + [(name, pa.bool_()) for name in ("title_absent", "subtitle_absent", "color_absent", "group_absent")]
    + [("namespaces", pa.list_(pa.string())), ("products", pa.list_(SKU))]
)

# So many hits of one response are held as Python objects at a time.
HELD_HITS = 5000


def _refuse(name: str):
    raise ValueError(f"{name} is no JSON value")


_decoder = json.JSONDecoder(parse_constant=_refuse)


class Written:
    """A value of a valid JSON text, by its place in it."""

    __slots__ = ("body", "start", "end", "value")

    def __init__(self, body: str, start: int):
        self.body, self.start = body, SPACE.match(body, start).end()
        self.value, self.end = _decoder.raw_decode(body, self.start)

    def _next(self, at: int) -> int:
        """Where the next visible character after ``at`` stands."""
        return SPACE.match(self.body, at).end()

    def members(self) -> dict[str, Written]:
        """The members of an object, the last of repeated names; nothing for any other value."""
        found: dict[str, Written] = {}
        at = self._next(self.start + 1)
        while isinstance(self.value, dict) and self.body[at] != "}":
            name = Written(self.body, at + (self.body[at] == ","))
            member = Written(self.body, self._next(name.end) + 1)
            found[name.value] = member
            at = self._next(member.end)
        return found

    def elements(self) -> Iterator[Written]:
        at = self._next(self.start + 1)
        while isinstance(self.value, list) and self.body[at] != "]":
            element = Written(self.body, at + (self.body[at] == ","))
            yield element
            at = self._next(element.end)

    def text(self) -> str | None:
        """A string's own characters, None for null, else the JSON text; half surrogate pairs become question marks."""
        text = self.value if isinstance(self.value, str) else self.body[self.start : self.end]
        return None if self.value is None else text.encode("utf-8", "replace").decode()


class Given:
    """A decoded value with the members of ``Written``, for values whose texts are all strings."""

    __slots__ = ("value",)

    def __init__(self, value):
        self.value = value

    def members(self) -> dict[str, Given]:
        return {name: Given(value) for name, value in self.value.items()} if isinstance(self.value, dict) else {}

    def elements(self) -> Iterator[Given]:
        return map(Given, self.value if isinstance(self.value, list) else ())

    def text(self) -> str | None:
        if self.value is not None and not isinstance(self.value, str):
            raise TypeError("only a string is known as it was written")
        return self.value and self.value.encode("utf-8", "replace").decode()


class Reader:
    """Reads a JSON text that comes in pieces, value by value; it holds no more than the value being read."""

    def __init__(self, pieces: Iterator[str]):
        self.pieces, self.body, self.at = pieces, "", 0

    def _more(self) -> bool:
        """Let go of what was read and hold at least twice as much of the rest; False at the end of the text."""
        held = [self.body[self.at :]]
        missing = len(held[0]) or 1
        while missing > 0 and (piece := next(self.pieces, None)) is not None:
            held.append(piece)
            missing -= len(piece)
        self.body, self.at = "".join(held), 0
        return len(self.body) > len(held[0])

    def next(self) -> str:
        """The next visible character, which stays unread; the empty text at the end."""
        self.at = SPACE.match(self.body, self.at).end()
        while self.at == len(self.body) and self._more():
            self.at = SPACE.match(self.body, self.at).end()
        return self.body[self.at : self.at + 1]

    def take(self, char: str) -> bool:
        found = self.next() == char
        self.at += found
        return found

    def need(self, char: str) -> None:
        if not self.take(char):
            raise ValueError(f"{char} expected")

    def value(self):
        return self.read(lambda value, start: value)

    def read(self, use: Callable):
        """What ``use`` makes of the next value and its place in ``body``."""
        self.next()
        while True:
            try:
                value, end = _decoder.raw_decode(self.body, self.at)
                if end < len(self.body) or not self._more():  # a number may go on
                    break
            except json.JSONDecodeError:
                if not self._more():
                    raise
        used = use(value, self.at)
        self.at = end
        return used

    def elements(self) -> Iterator[None]:
        """Stops before each element of a list, which the caller reads."""
        self.need("[")
        more = not self.take("]")
        while more:
            yield
            more = self.take(",")
            if not more:
                self.need("]")

    def members(self) -> Iterator[str]:
        """The name of each member of an object, whose value the caller reads."""
        self.need("{")
        more = not self.take("}")
        while more:
            if self.next() != '"':
                raise ValueError("a name expected")
            name = self.value()
            self.need(":")
            yield name
            more = self.take(",")
            if not more:
                self.need("}")


def _text(member: Written | Given | None) -> str | None:
    return member and member.text()


def _hit(hit: Written | Given) -> dict:
    own = hit.members()
    colour = own["color"].members() if "color" in own else {}
    row = {name: _text(own.get(name)) for name in ("style_ref", "title", "subtitle", "type")}
    row |= {"title_absent": "title" not in own, "subtitle_absent": "subtitle" not in own}
    row |= {"color_code": _text(colour.get("code")), "color_group": _text(colour.get("group")), "group_absent": "group" not in colour}
    row["color_absent"] = "color" not in own or not isinstance(own["color"].value, dict)
    if "namespaces" in own and isinstance(own["namespaces"].value, list):
        row["namespaces"] = [name.text() for name in own["namespaces"].elements()]
    if "products" in own:
        skus = [sku.members() for sku in own["products"].elements()]
        row["products"] = [{name: _text(sku.get(name)) for name in ("sku", "size")} for sku in skus]
    return row


def _listed_hits(text: Reader) -> pa.Array | None:
    """The hits of a list, packed while it is read; None for any other value."""
    if text.next() != "[":
        text.value()
        return None
    packed, held = [], []

    def hit(value, start: int) -> dict:
        try:
            return _hit(Given(value))
        except TypeError:
            return _hit(Written(text.body, start))

    for _ in text.elements():
        held.append(text.read(hit))
        if len(held) == HELD_HITS:
            packed.append(pa.array(held, HIT))
            held.clear()
    return pa.concat_arrays([*packed, pa.array(held, HIT)])


def _member(text: Reader, name: str, read: Callable):
    """What ``read`` makes of an object's last member of this name; None without one."""
    found = None
    if text.next() != "{":
        text.value()
        return None
    for member in text.members():
        if member == name:
            found = read(text)
        else:
            text.value()
    return found


def _first_result(text: Reader) -> pa.Array | None:
    hits = None
    if text.next() != "[":
        text.value()
        return None
    for k, _ in enumerate(text.elements()):
        if k:
            text.value()
        else:
            hits = _member(text, "hits", _listed_hits)
    return hits


def read_hits(pieces: Iterable[str]) -> pa.Array | None:
    """The hits of the first result; None if the body is not one JSON value or holds no list of hits.

    A response grows with its category, so each hit is decoded once, by itself.
    """
    text = Reader(iter(pieces))
    try:
        hits = _member(text, "results", _first_result)
        return None if text.next() else hits
    except (ValueError, RecursionError):
        return None


def hits_col(body: Column | str) -> Column:
    """``results[0].hits`` of each response as an array of hits; NULL where ``read_hits`` finds none."""

    @F.arrow_udf("array<struct<" + ",".join(f"{field.name}:{_spark_type(field.type)}" for field in HIT) + ">>")
    def hits(bodies: pa.Array) -> pa.Array:
        found = [read_hits(decoded_pieces(text_of(bodies, k))) if known else None for k, known in enumerate(bodies.is_valid().to_pylist())]
        ends = list(accumulate((0 if hits is None else len(hits) for hits in found), initial=0))
        packed = pa.concat_arrays([pa.array([], HIT), *(hits for hits in found if hits is not None)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), packed, mask=pa.array([hits is None for hits in found], pa.bool_()))

    return hits.asNondeterministic()(body)


def _spark_type(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"array<{_spark_type(kind.value_type)}>"
    if pa.types.is_struct(kind):
        return "struct<" + ",".join(f"{field.name}:{_spark_type(field.type)}" for field in kind) + ">"
    return {pa.string(): "string", pa.bool_(): "boolean"}[kind]
