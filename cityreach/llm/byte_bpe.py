"""Byte-level byte-pair encoding by a finite-state transducer, and streaming decoding.

Merging pairs by rank looks at a whole word again and again. The same tokens follow from left to right:
two neighbouring tokens are valid exactly when no merge would cross the border between them, and the
encoding of a prefix always ends in the one token that is valid after what precedes it. The transducer
follows every token that may still end further on, and emits a token as soon as all of these agree on it,
which vocabularies bring about after a bounded number of bytes. Its states are made when first met.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from cityreach.llm.words import chunks
from cityreach.session import ship_kernels

#: Cuts a text into the pieces that are encoded by themselves.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words that a worker remembers, and states that it meets before it forgets them all: 60 and up to 200 MB.
MOST_WORDS = 250_000
MOST_STATES = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _State:
    """Items (place in the prefix tree since a border, token before it, tokens up to it that are not emitted yet), and known steps.

    Tokens are given by rank; the one before is one more than its rank, or 0 at the beginning.
    """

    __slots__ = ("items", "next")

    def __init__(self, items: tuple) -> None:
        self.items = items
        self.next: dict[int, tuple[_State, tuple[int, ...]]] = {}


class Transducer:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # the prefix tree of all tokens: steps by place and byte, the rank of the token that ends at a place, places that go on
        self.tree: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        self.inner = {0}
        for token, rank in ranks.items():
            place = 0
            for byte in token:
                self.inner.add(place)
                place = self.tree.setdefault(place << 8 | byte, len(self.tree) + 1)
            self.ends[place] = rank
        self.spines: dict[tuple[bytes, int], list[tuple[bytes, float]] | None] = {}
        self.forget()

    def forget(self) -> None:
        self.pairs: dict[int, bool] = {}
        self.start = _State(((0, 0, ()),))
        self.states = {self.start.items: self.start}
        self.met: set[int] = set()

    def halves(self, token: bytes) -> list[bytes]:
        """The two tokens that merge into ``token``; more than two if merging never gets there."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == float("inf"):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def spine(self, token: bytes, side: int) -> list[tuple[bytes, float]] | None:
        """What stands at one border of ``token`` while it is merged, each with the rank at which it is merged."""
        if (token, side) not in self.spines:
            parts = self.halves(token)
            below = self.spine(parts[side], side) if len(parts) == 2 else [] if len(parts) == 1 else None
            if below:
                below = [*below[:-1], (below[-1][0], self.ranks[token])]
            self.spines[token, side] = None if below is None else [*below, (token, float("inf"))]
        return self.spines[token, side]

    def valid(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens, given by rank; ``left`` is one more, or 0 at the beginning."""
        pair = left << 32 | right
        known = self.pairs.get(pair)
        if known is None:
            known = self.pairs[pair] = self._valid(self.tokens[left - 1] if left else b"", self.tokens[right])
        return known

    def _valid(self, left: bytes, right: bytes) -> bool:
        ends, begins = self.spine(left, -1) if left else [], self.spine(right, 0)
        if ends is None or begins is None:
            return False
        i = j = 0
        while left:
            (a, a_until), (b, b_until) = ends[i], begins[j]
            merged = self.ranks.get(a + b, float("inf"))
            # of equal ranks the left one merges first
            if merged < a_until and merged <= b_until and merged < float("inf"):
                return False
            if a_until == b_until == float("inf"):
                break
            i, j = (i + 1, j) if a_until <= b_until else (i, j + 1)
        return True

    def last(self, state: _State, byte: int) -> tuple[int, int, tuple[int, ...]]:
        """The item for a border after one more byte: exactly one token may end there."""
        for place, before, pending in state.items:
            rank = self.ends.get(self.tree.get(place << 8 | byte))
            if rank is not None and self.valid(before, rank):
                return 0, rank + 1, (*pending, rank)
        raise ValueError(f"the vocabulary has no token for the byte {bytes((byte,))!r}")

    def step(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        """The next state and the tokens that are certain now."""
        going = []
        for place, before, pending in state.items:
            place = self.tree.get(place << 8 | byte)
            if place in self.inner:
                going.append((place, before, pending))
        going.append(self.last(state, byte))
        certain = going[0][2]
        if certain:
            for _, _, pending in going:
                while pending[:len(certain)] != certain:
                    certain = certain[:-1]
        items = tuple([(o, b, p[len(certain):]) for o, b, p in going] if certain else going)
        # most states are met once only; one that comes back is worth its memory
        name = hash(items)
        if name not in self.met:
            self.met.add(name)
            return _State(items), certain
        after = self.states.get(items)
        if after is None:
            after = self.states[items] = _State(items)
        state.next[byte] = after, certain
        return after, certain

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        out, state = [], self.start
        for byte in piece[:-1]:
            state, certain = state.next.get(byte) or self.step(state, byte)
            if certain:
                out += certain
        out += self.last(state, piece[-1])[2]
        return out


class _Encoder(dict):
    """Packed ids of what stands between two spaces; those of short pieces are remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import regex

        self.transducer = Transducer(ranks)
        self.older: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT).findall
        self.wide_space = regex.compile(r"\s\s|\s\Z").search

    def __missing__(self, part: str) -> bytes:
        if part in self.older:
            packed = self[part] = self.older.pop(part)
            return packed
        pieces = self.split(part)
        if len(pieces) != 1:
            packed = b"".join([self[piece] for piece in pieces])
        else:
            if len(self.transducer.met) > MOST_STATES:
                self.transducer.forget()
            ids = self.transducer.encode(part.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(part) <= 40:
            if len(self) >= MOST_WORDS // 2:  # words that don't come again until the next time are forgotten
                self.older = dict(self)
                self.clear()
            self[part] = packed
        return packed

    def pack(self, text: str) -> bytes:
        if self.wide_space(text):
            return b"".join([self[piece] for piece in self.split(text)])
        # a single space always begins a piece, so the text can be cut there
        first, *others = text.split(" ")
        return b"".join([self[first], *[self[" " + part] for part in others]])


class Utf8Stream:
    """Turns bytes that arrive in any cuts into text; between calls it holds at most 3 bytes of one character."""

    def __init__(self) -> None:
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        cut = len(data)
        for back in range(1, min(3, cut) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                needed = 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                cut -= back if needed > back else 0
            if lead & 0xC0 != 0x80:
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def finish(self) -> str:
        rest, self.held = self.held.decode("utf-8", "replace"), b""
        return rest


def _text(packed: bytes | None, spell, block: int) -> str:
    ids, stream = np.frombuffer(packed or b"", "<u4"), Utf8Stream()
    parts = [stream.feed(b"".join(map(spell, ids[i:i + block].tolist()))) for i in range(0, len(ids), block)]
    return "".join([*parts, stream.finish()])


def encode(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text", name: str = "ids",
           decoded: str | None = None, block: int = 1 << 16) -> DataFrame:
    """``docs`` with a column ``name``: the token ids of each text, 4 bytes each, lowest byte first.

    A null text counts as empty; empty texts have no ids. Texts that look like special tokens are ordinary
    text. With ``decoded``, a column of that name has the text that the ids decode to, made in the same pass to check
    them. Columns that are already called so are replaced. ``ranks`` is a vocabulary of fixed size.
    """
    ship_kernels()
    added = {name: (pa.binary(), BinaryType())} | ({decoded: (pa.string(), StringType())} if decoded else {})
    docs = docs.drop(*[c for c in added if c != text_column])
    kept = [f for f in docs.schema.fields if f.name not in added]
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a worker process keeps its copy of a broadcast, and with it the words and states it has met
        if "encoder" not in shared.value:
            shared.value["encoder"] = _Encoder(shared.value["ranks"])
        encoder = shared.value["encoder"]
        spell = encoder.transducer.tokens.__getitem__
        for batch in chunks(batches, text_column):
            packed = [encoder.pack(text or "") for text in batch.column(text_column).to_pylist()]
            made = [packed] + ([[_text(ids, spell, block) for ids in packed]] if decoded else [])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], *[pa.array(v, kind) for v, (kind, _) in zip(made, added.values())]],
                [*[f.name for f in kept], *added])

    return docs.mapInArrow(run, StructType([*kept, *[StructField(c, kind) for c, (_, kind) in added.items()]]))


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids", name: str = "decoded",
           block: int = 1 << 16) -> DataFrame:
    """``tokens`` with a column ``name``: the text of packed ids, decoded ``block`` ids at a time.

    Null ids give an empty text; bytes that aren't UTF-8 give replacement characters. A column that is
    already called ``name`` is replaced. Ids that the vocabulary lacks raise an error.
    """
    ship_kernels()
    tokens = tokens.drop(name)
    vocabulary = tokens.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = vocabulary.value.__getitem__
        for batch in chunks(batches, ids_column):
            texts = [_text(packed, spell, block) for packed in batch.column(ids_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, name])

    return tokens.mapInArrow(run, StructType([*tokens.schema.fields, StructField(name, StringType())]))
