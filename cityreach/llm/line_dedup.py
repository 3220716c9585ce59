"""Removes lines that repeat an earlier line of any text, word for word or but for one word.

Two lines are one word apart exactly when leaving one word out of one or both gives the same sequence. Each
line therefore lists the hashes of all its shortened forms, and equal hashes meet in a join. A line
with no half in common with any other line has no such neighbour and lists nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreach.llm.words import SPACED, _power_tables, chunks, hash_words, mix, utf8
from cityreach.session import reliable_checkpoint, ship_kernels, small_side

# Lines of fewer words are only compared word for word: one word is too much of them.
LEAST_WORDS = 8


class _Lines:
    """The lines of an Arrow column that have words: ``text``, ``number`` in it, and words ``low`` to ``high``."""

    def __init__(self, texts: pa.Array) -> None:
        words, (data, begins) = hash_words(texts, SPACED), utf8(texts)
        breaks = np.flatnonzero(data == 10)
        text = np.searchsorted(words.at, np.arange(len(words.hashes)), "right") - 1
        line = np.searchsorted(breaks, words.starts)
        new = np.flatnonzero(np.concatenate(([True], (line[1:] != line[:-1]) | (text[1:] != text[:-1])))[:len(line)])
        self.low, self.high = new, np.append(new[1:], len(line)) if len(new) else new
        self.text = text[new]
        self.number = line[new] - np.searchsorted(breaks, begins)[self.text]
        self.words = words.hashes
        self.power, self.inverse = _power_tables(len(self.words) + 2)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.words * self.power[:len(self.words)])))

    def part(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (self.sums[high] - self.sums[low]) * self.inverse[low]

    def hashes(self) -> np.ndarray:
        return _sequence(self.part(self.low, self.high), self.high - self.low)

    def halves(self) -> np.ndarray:
        """Four keys for each line, of which two lines that are one word apart share one.

        Such lines have n words, or n and n + 1. Their first n // 2 words are the same or their last n - n // 2.
        """
        keys = []
        for n in (self.high - self.low, self.high - self.low - 1):
            half = n // 2
            keys += [mix(_sequence(self.part(self.low, self.low + half), n) + np.uint64(1)),
                     mix(_sequence(self.part(self.high - n + half, self.high), n) + np.uint64(2))]
        return np.stack(keys, axis=1)

    def shortened(self, i: int) -> np.ndarray:
        """The hashes of line i without its first word, its second, and so on."""
        low, high = self.low[i], self.high[i]
        gap = np.arange(low, high)
        rest = (self.sums[high] - self.sums[gap + 1]) * self.inverse[low + 1]
        return _sequence(self.part(np.full_like(gap, low), gap) + rest, high - low - 1)


def _sequence(total: np.ndarray, n) -> np.ndarray:
    return mix(total + mix(np.atleast_1d(n).astype(np.uint64)))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _arrays(rows: np.ndarray | list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    _signed(np.concatenate(rows) if len(rows) else np.empty(0, np.uint64)))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        lines = _Lines(batch.column("text"))
        halves = [h if long else h[:0] for h, long in zip(lines.halves(), lines.high - lines.low >= LEAST_WORDS)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(lines.text)), batch.column("row").take(pa.array(lines.text)),
             pa.array(lines.number.astype(np.int32)), _signed(lines.hashes()), _arrays(halves)],
            ["id", "row", "line", "hash", "halves"])


def _with_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        lines = _Lines(batch.column("text"))
        wanted = {(i, n) for i, numbers in enumerate(batch.column("lines").to_pylist()) for n in numbers}
        kept = [k for k, place in enumerate(zip(lines.text.tolist(), lines.number.tolist())) if place in wanted]
        yield pa.RecordBatch.from_arrays(
            [_signed(lines.hashes()[kept]), _arrays([lines.words[lines.low[k]:lines.high[k]] for k in kept]),
             _arrays([lines.shortened(k) for k in kept])], ["hash", "words", "forms"])


def _one_word_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose edit distance in words is 1: what they share at both ends leaves one word of the longer."""
    for batch in batches:
        kept = []
        for a, b in zip(batch.column("words").to_pylist(), batch.column("other").to_pylist()):
            short, ends = min(len(a), len(b)), 0
            while ends < short and a[ends] == b[ends]:
                ends += 1
            back = 0
            while back < short - ends and a[-1 - back] == b[-1 - back]:
                back += 1
            kept.append(ends + back >= max(len(a), len(b)) - 1)
        yield batch.select(["late"]).filter(pa.array(kept, pa.bool_()))


def _near_repeats(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """(hash) of lines that are one word apart from an earlier line."""
    halves = firsts.select("hash", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("half")
    places = firsts.join(halves.join(shared, "half").select("hash").distinct(), "hash").select("first.row", "first.line")
    wanted = small_side(places.groupBy("row").agg(F.collect_list("line").alias("lines")))
    lines = rows.join(wanted, "row").select("text", "lines")
    lines = reliable_checkpoint(lines.mapInArrow(_with_forms, "hash long, words array<long>, forms array<long>")
                                .dropDuplicates(["hash"]).join(firsts.select("hash", "first"), "hash"))

    forms = lines.select("hash", F.posexplode("forms").alias("gap", "form"))
    firsts = lines.select("hash", "first")
    # one word replaced: the same words are left after leaving out the same place; all such lines are neighbours
    common = forms.groupBy("form", "gap").count().where("count > 1").select("form", "gap")
    common = forms.join(common, ["form", "gap"]).join(firsts, "hash")
    earliest = common.groupBy("form", "gap").agg(F.min(F.struct("first", "hash")).getField("hash").alias("b"))
    replaced = common.select("form", "gap", F.col("hash").alias("a")).join(earliest, ["form", "gap"]).select("a", "b")
    # one word more: a shortened form is another whole line
    added = forms.select(F.col("hash").alias("a"), F.col("form").alias("b")).join(firsts.select(F.col("hash").alias("b")), "b")
    pairs = replaced.union(added.select("a", "b")).where("a <> b").distinct()

    whole = lines.select("hash", "first", "words")
    both = (pairs.join(whole.select(F.col("hash").alias("a"), F.struct("first", "words").alias("x")), "a")
            .join(whole.select(F.col("hash").alias("b"), F.struct("first", "words").alias("y")), "b"))
    late = F.when(F.col("x.first") > F.col("y.first"), F.col("a")).otherwise(F.col("b")).alias("late")
    checked = both.select(late, F.col("x.words").alias("words"), F.col("y.words").alias("other"))
    return checked.mapInArrow(_one_word_apart, "late long").distinct().select(F.col("late").alias("hash"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        name: str = "dropped_lines") -> DataFrame:
    """``docs`` without repeated lines in the text, and a column ``name``: how many lines were dropped.

    A line goes when an earlier line has the same words, or, for lines of at least 8 words, all but one
    word added, missing or replaced. Earlier means a smaller id (null ids come last), then a smaller line number.
    Words are runs of anything but ASCII white space, A-Z as a-z. Lines without words stay. Null texts
    stay null. Rows that agree in id and text count as one text. A column already called ``name`` is replaced.
    Words are compared by 64-bit hashes.
    """
    ship_kernels()
    docs = docs.drop(name)
    row = F.xxhash64(F.col(id_column), F.col(text_column))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), row.alias("row"))
    kind = docs.schema[id_column].dataType.simpleString()
    lines = rows.mapInArrow(_listed, f"id {kind}, row long, line int, hash long, halves array<long>")
    place: Column = F.struct(F.col("id").isNull().alias("last"), "id", "row", "line")
    firsts = reliable_checkpoint(lines.groupBy("hash").agg(F.min(place).alias("first"), F.first("halves").alias("halves")))
    near = _near_repeats(rows, firsts).withColumn("near", F.lit(True))
    kept = firsts.select("hash", "first").join(near, "hash", "left")
    repeated = lines.select("row", "line", "hash").join(kept, "hash").where(
        "near or row <> first.row or line <> first.line")
    repeated = small_side(repeated.groupBy("row").agg(F.collect_set("line").alias("lines")))

    marked = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row")).join(repeated, "row", "left")
    text = F.col("doc").getField(text_column)
    left = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("lines", i))
    columns = [F.when(F.col("lines").isNull(), text).otherwise(F.array_join(left, "\n")).alias(c) if c == text_column
               else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return marked.select(*columns, F.coalesce(F.size("lines"), F.lit(0)).alias(name))
