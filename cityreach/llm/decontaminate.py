"""Texts that hold a benchmark item, up to a budget of changed characters.

An item is cut into one piece more than its budget of errors, so a copy within the budget has at least one
piece unchanged. The beginnings of all pieces are looked for at every position of every text; where one is found, the
item is compared with what stands there by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityreach.llm.words import ALPHANUMERIC, _power_tables, chunks, mix, utf8
from cityreach.session import ship_kernels

# Bytes of a piece that are looked for; shorter items match nothing, as common words would.
PIECE = 16
# Characters of an item for each error that a copy may have.
PER_ERROR = 20
# Bytes of items that one pass over the texts looks for.
BLOCK_BYTES = 4 << 20

_FOLD = np.where(ALPHANUMERIC != 0, np.arange(256), 32).astype(np.uint8)


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Small letters and digits with one space before each word: all bytes, and where each text begins."""
    small = pc.replace_substring(pc.utf8_lower(pc.fill_null(texts, "")), "ß", "ss")
    data, at = utf8(small)
    data = _FOLD[data]
    word = data != 32
    kept = word.copy()
    kept[:-1] |= word[1:]
    # a text that begins with a word has no space before it, one that ends in spaces none after it
    ends = at[1:][at[1:] > at[:-1]] - 1
    kept[ends] = word[ends]
    places = np.concatenate(([0], np.cumsum(kept)))
    return data[kept], places[at]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    where: dict[str, int] = {}
    for i, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best = score, 0
    for end, char in enumerate(text, 1):
        same = where.get(char, 0)
        across = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(across | plus) & full, plus & across
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~((same | minus) | up) & full, up & (same | minus)
        best = min(best, (score, end))
    return best


class _Items:
    """Normalised items with the hashes of their pieces."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        data, at = normalise(pa.array(texts, pa.string()))
        self.ids, self.texts, self.budgets = ids, [], []
        keys, places = [], []
        for item, (low, high) in enumerate(zip(at[:-1], at[1:])):
            raw = data[low:high].tobytes().strip()
            text = raw.decode()
            errors = min(len(text) // PER_ERROR, len(text) // PIECE - 1)
            self.texts.append(text)
            self.budgets.append(errors)
            for piece in range(errors + 1):
                start = len(text[:len(text) * piece // (errors + 1)].encode())
                keys.append(raw[start:start + PIECE])
                places.append((item, start))
        flat = np.frombuffer(b"".join(keys), np.uint8)
        found = _windows(flat)[::PIECE] if keys else np.empty(0, np.uint64)
        order = np.argsort(found)
        self.keys, self.places = found[order], [places[i] for i in order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.keys >> np.uint64(44)] = True

    def search(self, data: np.ndarray, at: np.ndarray) -> list[dict[int, int]]:
        """For each text the items in it, with their least distance."""
        found: list[dict[int, int]] = [{} for _ in at[1:]]
        hashes = _windows(data)
        hits = np.flatnonzero(self.filter[hashes >> np.uint64(44)])
        low = np.searchsorted(self.keys, hashes[hits], "left")
        high = np.searchsorted(self.keys, hashes[hits], "right")
        hits, low, high = hits[high > low], low[high > low], high[high > low]
        tried: set[tuple[int, int, int]] = set()
        for hit, row, first, last in zip(hits.tolist(), (np.searchsorted(at, hits, "right") - 1).tolist(), low, high):
            for item, offset in self.places[first:last]:
                size, errors = len(self.texts[item].encode()), self.budgets[item]
                begin = hit - offset
                # the pieces of one copy lie on nearly the same diagonal and are checked once
                if found[row].get(item) == 0 or (row, item, begin) in tried:
                    continue
                tried.add((row, item, begin))
                # an error may change a character of up to 4 bytes
                window = data[max(at[row], begin - 4 * errors):min(at[row + 1], begin + size + 4 * errors)]
                distance, _ = best_match(self.texts[item], window.tobytes().decode("utf-8", "ignore"))
                if distance <= errors:
                    found[row][item] = min(distance, found[row].get(item, distance))
        return found


def _windows(data: np.ndarray) -> np.ndarray:
    """A hash of the PIECE bytes from each position on."""
    if len(data) < PIECE:
        return np.empty(0, np.uint64)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=sums[1:])
    count = len(data) - PIECE + 1
    return mix((sums[PIECE:] - sums[:count]) * inverse[:count])


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Items in blocks of about BLOCK_BYTES, one block at a time on the driver."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).toArrow()
        yield rows["item"].to_pylist(), rows["text"].to_pylist()


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text", name: str = "leaks") -> DataFrame:
    """``docs`` with a column ``name``: the benchmark items in each text, as structs (item_id, distance).

    Case, punctuation and spacing don't count. An item may differ in one character of every 20; an item of
    fewer than 16 characters matches nothing. Null and empty texts hold no item. A benchmark of any size is
    looked for in blocks, each in one pass over the texts. A column that is already called ``name`` is replaced.
    """
    ship_kernels()
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    field = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("distance", T.IntegerType())]))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
    out = docs.drop(name)
    schema = T.StructType([*out.schema.fields, T.StructField(name, field)])
    out = out.withColumn(name, F.array().cast(field))
    for ids, texts in _blocks(items.where("text is not null")):

        def run(batches: Iterator[pa.RecordBatch], ids: list = ids, texts: list = texts) -> Iterator[pa.RecordBatch]:
            looked_for = _Items(ids, texts)
            for batch in chunks(batches, text_column):
                found = looked_for.search(*normalise(batch.column(text_column)))
                before = batch.column(name).to_pylist()
                leaks = [old + [{"item_id": ids[i], "distance": d} for i, d in sorted(new.items())]
                         for old, new in zip(before, found)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, kind)], batch.schema.names)

        out = out.mapInArrow(run, schema)
    return out
