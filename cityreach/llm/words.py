"""Words and word n-grams of Arrow string columns as 64-bit hashes, computed with numpy on whole batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
# Bytes of text hashed at once: bounds the temporary arrays, which take about ten times as much.
CHUNK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _codes(is_word) -> np.ndarray:
    """A code for each byte of a word, 0 for bytes between words; A-Z count as a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    codes[[not is_word(b) for b in range(256)]] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = _codes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _codes(lambda b: b >= 0x80 or chr(b).isalnum())

_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        _powers[:] = [np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers[0], _powers[1]


@dataclass
class Words:
    """``hashes[at[i]:at[i + 1]]`` are the words of text ``i``; ``starts`` and ``ends`` are byte positions."""

    hashes: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    data: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the n + 1 positions where texts begin; null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0]:at[-1]] if raw is not None and at[-1] > at[0] else np.empty(0, np.uint8)
    return data, at - at[0]


def hash_words(texts: pa.Array, codes: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Words by ``codes``; with ``kinds``, a number for each byte, a word also ends where the kind changes."""
    data, at = utf8(texts)
    code = codes[data]
    inside = code != 0
    begins = inside.copy()
    if kinds is None:
        begins[1:] &= ~inside[:-1]
    else:
        kind = kinds[data]
        begins[1:] &= kind[1:] != kind[:-1]
    first = at[:-1][at[:-1] < at[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.empty(0, np.uint64), np.zeros(len(at), np.int64), starts, data)
    power, inverse = _power_tables(len(data))
    code *= power[:len(data)]
    return Words(mix(np.add.reduceat(code, starts) * inverse[starts]), np.searchsorted(starts, at), starts, data)


def hash_stems(texts: pa.Array, codes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """A row for each word: its hash, then one for its first bytes by each of ``lengths``, 0 if it is no longer than that.

    With the rows come the n + 1 positions where texts begin.
    """
    data, at = utf8(texts)
    code = codes[data]
    inside = code != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = at[:-1][at[:-1] < at[1:]]
    begins[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(code * power[:len(data)], dtype=np.uint64)))
    found = np.zeros((len(starts), 1 + len(lengths)), np.uint64)
    found[:, 0] = mix((sums[ends] - sums[starts]) * inverse[starts])
    for k, length in enumerate(lengths, 1):
        longer = np.flatnonzero(ends - starts > length)
        begin = starts[longer]
        found[longer, k] = mix((sums[begin + length] - sums[begin]) * inverse[begin] + np.uint64(length))
    return found, np.searchsorted(starts, at)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each n consecutive words; entry i covers words i to i + n - 1."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        total = mix(total + np.uint64(k + 1)) + hashes[k:k + len(total)]
    return mix(total)


def chunks(batches: Iterator[pa.RecordBatch], column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have at most ``most`` bytes, or one text if that is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64))
        done = 0
        while done < batch.num_rows:
            before = ends[done - 1] if done else 0
            stop = max(done + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(done, stop - done)
            done = stop
