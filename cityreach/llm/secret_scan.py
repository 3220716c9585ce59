"""Secrets in texts, also under nested URL, Unicode and base64 encodings and compression.

Each text is the first layer of a worklist. A layer is scanned, then unescaped as a whole into a layer of its own, and so is
every base64 stretch in it, until nothing new appears. Places found in a layer are mapped back to the text.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cityreach.llm.words import chunks
from cityreach.session import ship_kernels

#: Kind, pattern, the group whose length counts, its least length. Kinds are reported in this order.
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
KINDS = [kind for kind, *_ in RULES]
# An assignment needs one of these words; a plain search for them is much faster than the pattern.
_HINTS = ("passw", "secret", "token", "api")

_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})")
# Base64, also where it is wrapped into lines.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)*+")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]++")
_URL_SAFE = str.maketrans("-_", "+/")

# From characters i to j of a layer to characters of the layer around it.
Where = Callable[[int, int], tuple[int, int]]


def _scan(text: str) -> Iterator[tuple[str, int, int]]:
    lower = text.lower() if text.isascii() else text.casefold()
    for kind, pattern, group, least in RULES:
        if kind == "assign" and not any(hint in lower for hint in _HINTS) or kind == "access" and "AKIA" not in text:
            continue
        for found in pattern.finditer(text):
            if len(found[group]) >= least:
                yield kind, found.start(), found.end()


def _escapes(text: str) -> Iterator[tuple[str, Where, bool]]:
    """The whole text with URL and Unicode escapes undone once, as a name and its value need not be escaped alike.

    An escaped byte becomes one character; all that is searched for is ASCII.
    """
    if "%" not in text and "\\u" not in text:
        return
    # where escaped characters stand in the new text, and by how much the old one is longer before each
    at, longer = array("q"), array("q", [0])

    def plain(escape: re.Match) -> str:
        at.append(escape.start() - longer[-1])
        longer.append(longer[-1] + len(escape[0]) - 1)
        return chr(int(escape[1] or escape[2], 16))

    inner = _ESCAPE.sub(plain, text)
    if at:
        yield inner, lambda i, j: (i + longer[bisect_left(at, i)], j + longer[bisect_left(at, j)]), False


def _is_packed(data: bytes) -> bool:
    """Whether a gzip or zlib stream may begin here."""
    return data[:2] == b"\x1f\x8b" or len(data) > 2 and data[0] & 15 == 8 and int.from_bytes(data[:2]) % 31 == 0


def _decoded(code: str) -> bytes:
    """The bytes of base64 without padding; a single character left over holds none."""
    code = code[:len(code) - (len(code) % 4 == 1)]
    return base64.b64decode(code + "=" * (-len(code) % 4))


def _unpacked(code: str, begin: int, largest: int) -> Iterator[tuple[str, int, int, int, bool]]:
    """(text, low, high, done, part) of compressed streams that follow each other from ``begin``.

    A stream stands from ``low`` to ``high`` in ``code`` and was read up to ``done``. One beyond ``largest`` bytes comes in parts,
    each with the last half of the one before it; its place goes on to the end of ``code``. A damaged stream gives what comes
    before the damage.
    """
    pieces = (_decoded(code[at:at + 64]) for at in range(begin, len(code), 64))
    data, used = b"", 0  # bytes at hand, and how many were used up before them
    while True:
        while len(data) < 3 and (piece := next(pieces, b"")):
            data += piece
        if not _is_packed(data):
            return
        low, unpack, plain, part = begin + used * 4 // 3, zlib.decompressobj(47), bytearray(), False  # either header
        try:
            while True:
                room = largest - len(plain)
                more = unpack.decompress(data, room)
                plain += more
                used += len(data) - len(unpack.unused_data) - len(unpack.unconsumed_tail)
                if unpack.eof:
                    break
                data = unpack.unconsumed_tail
                if len(more) == room:
                    part = True
                    yield plain.decode("latin-1"), low, len(code), low, part
                    del plain[:largest // 2]
                elif not (data := data or next(pieces, b"")):
                    break
        except zlib.error:
            pass
        done = begin - (-used * 4 // 3)
        if plain:
            yield plain.decode("latin-1"), low, len(code) if part else done, done, part
        if not unpack.eof:
            return
        data = unpack.unused_data


def _packed(text: str, largest: int) -> Iterator[tuple[str, Where, bool]]:
    """What base64 holds, as it is and unpacked, and whether it is only a part of what was unpacked.

    Every byte becomes one character, so no sign that can't be printed or decoded hides the rest. A line may go on from the one
    before it or begin anew, so lines are read together from every place in a group of four at which one begins.
    """
    for block in _BASE64.finditer(text):
        lines = [line.span() for line in _BASE64_LINE.finditer(text, *block.span())]
        begins = [0, *accumulate(high - low for low, high in lines)]
        code = "".join(text[low:high] for low, high in lines).translate(_URL_SAFE)

        def place(i: int, j: int, lines: list = lines, begins: list = begins) -> tuple[int, int]:
            """From characters of ``code`` to those of the text."""
            j = max(i + 1, min(j, begins[-1]))
            first, last = bisect_right(begins, i) - 1, bisect_left(begins, j) - 1
            return lines[first][0] + i - begins[first], lines[last][0] + j - begins[last]

        read: set[int] = set()
        done = 0
        for begin in begins[:-1]:
            if begin % 4 not in read:
                read.add(begin % 4)
                yield _decoded(code[begin:]).decode("latin-1"), lambda i, j, begin=begin, place=place: place(
                    begin + i * 4 // 3, begin - (-j * 4 // 3)), False
            if begin >= done:
                for plain, low, high, done, part in _unpacked(code, begin, largest):
                    yield plain, lambda i, j, s=place(low, high): s, part


def find_secrets(text: str, largest: int = 1 << 26) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, depth) by start and kind; depth 0 is the text as it stands, a place is listed once."""
    found: dict[tuple[int, int, int], int] = {}
    kinds = [*KINDS, "oversize"]

    def note(kind: str, i: int, j: int, depth: int) -> None:
        key = i, kinds.index(kind), j
        found[key] = min(depth, found.get(key, depth))

    layers: deque[tuple[str, int, list[Where]]] = deque([(text, 0, [])])
    seen = {(text, 0, len(text))}
    while layers:
        layer, depth, way = layers.popleft()

        def place(i: int, j: int, way: list[Where] = way) -> tuple[int, int]:
            for where in reversed(way):
                i, j = where(i, j)
            return i, j

        for kind, i, j in _scan(layer):
            note(kind, *place(i, j), depth)
        for inner, where, part in chain(_escapes(layer), _packed(layer, largest)):
            if part:  # searched at once with all below it, so only one part is held
                span = place(*where(0, 0))
                for kind, _, _, deeper in find_secrets(inner, largest):
                    note(kind, *span, depth + 1 + deeper)
                if any(block.end() - block.start() > largest // 2 for block in _BASE64.finditer(inner)):
                    note("oversize", *span, depth + 1)
            elif inner and (known := (inner, *place(*where(0, len(inner))))) not in seen:
                seen.add(known)
                layers.append((inner, depth + 1, [*way, where]))
    return [(kinds[kind], i, j, depth) for (i, kind, j), depth in sorted(found.items())]


FINDINGS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                     T.StructField("end", T.IntegerType()), T.StructField("depth", T.IntegerType())]))


def scan_secrets(docs: DataFrame, text_column: str = "text", name: str = "secrets",
                 largest_layer: int = 1 << 26) -> DataFrame:
    """``docs`` with a column ``name``: what was found in each text, in characters, the end exclusive.

    ``depth`` counts the encodings around a secret; 0 means it stands in the text as such. A place found in several layers counts
    at its least depth. A null or empty text has an empty list. A compressed layer that unpacks to more than
    ``largest_layer`` bytes is searched in overlapping parts. Only where it holds a single stretch of base64 longer than half of
    that, which no part may have whole, it is also listed as kind ``oversize``. A column that is already called
    ``name`` is replaced.
    """
    ship_kernels()
    docs = docs.drop(name)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_column):
            found = [[dict(zip(("kind", "start", "end", "depth"), s)) for s in find_secrets(text or "", largest_layer)]
                     for text in batch.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, FINDINGS)]))
