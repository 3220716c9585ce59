"""Groups of texts linked by the Jaccard similarity of their word n-grams.

A size-aware join. Two sets that link must share a minimum number of n-grams. A small set lists its
subsets of that size, so two small sets link exactly when they list a common subset. A large set has too
many such subsets; it is cut by hash into more blocks than the n-grams that a linked partner may lack or
add, so at least one block is the same in both, and the inverted list of that block holds both.
The size at which lists become cheaper than subsets follows from counting both.

Inverted lists are not expanded into all pairs. Every member is first compared with one pivot of its
list, then with further ones while that brings components together; only what stays apart meets pair by pair. Parity sketches, whose differing bits never outnumber
the differing n-grams, turn away nearly all pairs that can't link: one of 256 bits for members of one list, and
one that grows with the set for each pair. Exact set overlaps decide what is left, first between each set and one
pivot, then only where that left two sets in different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityreach.llm.components import connected_components
from cityreach.llm.words import SPACED, chunks, hash_words, mix, ngrams
from cityreach.session import reliable_checkpoint, remove_scratch, scratch_path, ship_kernels, small_side

# What scanning the list of one block costs, in listed subsets.
LIST_COST = 8
# A further pivot for each list is worth it while one leaves at most this share of the members apart.
WORTHWHILE = 0.9
# Largest size of a size class over its smallest.
CLASS_RATIO = 1.5
SKETCH = ["s0", "s1", "s2", "s3"]


@dataclass(frozen=True)
class Threshold:
    """Sets link when 100 * intersection >= percent * union."""

    percent: int

    def shared(self, total: int) -> int:
        """Least intersection of two linked sets with ``total`` members between them."""
        return -(-self.percent * total // (100 + self.percent))

    def differing(self, total: int) -> int:
        """Most members that only one of two linked sets has."""
        return total * (100 - self.percent) // (100 + self.percent)

    def largest(self, n: int) -> int:
        return n * 100 // self.percent

    def subset_sizes(self, n: int, most: int) -> list[int]:
        """Sizes of the subsets that a set of n members may share with a linked set of at most ``most``."""
        partners = range(-(-n * self.percent // 100), min(self.largest(n), most) + 1)
        return sorted({self.shared(n + m) for m in partners})

    @cached_property
    def boundary(self) -> int:
        """The largest size up to which listing subsets costs less than scanning lists."""
        n = 1
        while sum(comb(n, k) for k in self.subset_sizes(n, self.largest(n))) <= LIST_COST * (self.differing(2 * n) + 2):
            n += 1
        return n - 1

    @cached_property
    def classes(self) -> list[int]:
        """Largest set size of each size class beyond the boundary."""
        sizes = [self.boundary + 1]
        while sizes[-1] < 1 << 40:
            sizes.append(max(sizes[-1] + 1, int(sizes[-1] * CLASS_RATIO)))
        return sizes

    def keys(self, members: np.ndarray) -> np.ndarray:
        """Keys of a sorted set of hashes; linked sets have at least one in common."""
        n, found = len(members), []
        scrambled = mix(members)
        if n <= self.boundary:
            total = int(scrambled.sum())
            for k in self.subset_sizes(n, self.boundary):
                sums = [total - sum(left_out) for left_out in combinations(scrambled.tolist(), n - k)]
                found.append(mix(np.array([s + k & 0xFFFFFFFFFFFFFFFF for s in sums], np.uint64)))
        if self.largest(n) > self.boundary:
            low, high = np.searchsorted(self.classes, [max(n, self.boundary + 1), self.largest(n)])
            for c in range(low, high + 1):
                # more blocks than can differ, so that most sets fill more than can differ though some blocks are empty
                most = self.differing(2 * self.classes[c])
                blocks = most + most // 10 + 2
                block = (members >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
                first = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
                names, sums = block[first], np.add.reduceat(scrambled, first)
                # a set that fills more blocks than can differ shares one of these with each partner; only where both
                # fill fewer may all they share be empty
                if len(first) <= self.differing(n + min(self.largest(n), self.classes[c])):
                    empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), names)
                    names, sums = np.concatenate((names, empty)), np.concatenate((sums, np.zeros_like(empty)))
                found.append(mix(sums + mix(names + np.uint64((c + 1) << 40))))
        return np.unique(np.concatenate(found))


def _sets(batch: pa.RecordBatch, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; fewer than n words count as one n-gram."""
    words = hash_words(batch.column("text"), SPACED)
    grams, out = ngrams(words.hashes, n), []
    for low, high in zip(words.at[:-1], words.at[1:]):
        if high - low >= n:
            out.append(np.unique(grams[low:high - n + 1]))
        else:
            out.append(ngrams(words.hashes[low:high], high - low) if high > low else np.empty(0, np.uint64))
    return out


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _name(members: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mix(mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True)).view(np.int64)[0])


def _parities(members: np.ndarray) -> np.ndarray:
    """Whether an odd number of members falls on each bit; at least 256 bits and one for each member, a power of two."""
    bits = max(256, 1 << (len(members) - 1).bit_length())
    counts = np.bincount((members & np.uint64(bits - 1)).astype(np.intp), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signatures(n: int, threshold: Threshold):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = _sets(batch, n)
            sketches = [_parities(s) for s in sets]
            # halves of a sketch add up to the sketch of half as many bits
            bits = np.array([np.bitwise_xor.reduce(s.reshape(-1, 4)) for s in sketches])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_name(s) if len(s) else None for s in sets], pa.int64()),
                 *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(4)), _lists(sketches),
                 _lists([threshold.keys(s) if len(s) else s for s in sets])],
                ["id", "n", "node", *SKETCH, "sketch", "keys"])
    return run


def _members(n: int):
    """Name and members of each text's set, with the column ``partners`` as it came."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = _sets(batch, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_name(s) if len(s) else None for s in sets], pa.int64()), _lists(sets),
                 batch.column("partners")], ["node", "grams", "partners"])
    return run


def _may_link(threshold: Threshold) -> Column:
    """Sketches differ in no more bits than linked sets of these sizes can differ in members."""
    bits = sum((F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in SKETCH), F.lit(0))
    return bits * (100 + threshold.percent) <= (F.col("x.n") + F.col("y.n")) * (100 - threshold.percent)


def _likely(pairs: DataFrame, facts: DataFrame, threshold: Threshold) -> DataFrame:
    """The pairs (a, b) whose sizes and whole sketches allow a link."""
    x, y = (facts.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}"))
            for end in "ab")

    def fitted(own: str, other: str) -> Column:
        """Folded to half its bits where the other sketch is shorter; linked sets are never further apart."""
        half = F.greatest(F.floor(F.size(own) / 2).cast("int"), F.lit(1))
        folded = F.zip_with(F.slice(own, 1, half), F.slice(own, half + 1, half), lambda u, v: u.bitwiseXOR(v))
        return F.when(F.size(own) > F.size(other), folded).otherwise(F.col(own))

    differing = F.aggregate(
        F.zip_with(fitted("sketch_a", "sketch_b"), fitted("sketch_b", "sketch_a"), lambda u, v: F.bit_count(u.bitwiseXOR(v))),
        F.lit(0), lambda total, bits: total + bits)
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * threshold.percent
    few = differing * (100 + threshold.percent) <= (F.col("n_a") + F.col("n_b")) * (100 - threshold.percent)
    return pairs.join(x, "a").join(y, "b").where(F.when(sizes, few)).select("a", "b")


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs (a, b) that ``labels`` has in different components."""
    x, y = (labels.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}")) for end in "ab")
    return pairs.join(x, "a", "left").join(y, "b", "left").where(
        F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).select("a", "b")


def _split_lists(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """(key, node, label) of the lists whose members ``labels`` has in different components."""
    one_list = Window.partitionBy("key")
    placed = lists.join(labels, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    ends = [f("label").over(one_list) for f in (F.min, F.max)]
    apart = placed.withColumns({"low": ends[0], "high": ends[1]}).where("low < high")
    return reliable_checkpoint(apart.select("key", "node", "label"))


def _linked(pairs: DataFrame, docs: DataFrame, facts: DataFrame, n: int, threshold: Threshold) -> DataFrame:
    """The pairs (a, b) whose whole sets link. Sets are made anew from the texts; that of a goes to that of b."""
    pairs = reliable_checkpoint(pairs)
    first = facts.select("node", F.col("first").alias("wanted"))

    def sets(wanted: DataFrame) -> DataFrame:
        found = docs.join(small_side(wanted), F.col("id").eqNullSafe(F.col("wanted"))).select("text", "partners")
        return found.mapInArrow(_members(n), "node long, grams array<long>, partners array<struct<a:long,b:long>>")

    left = pairs.join(first, F.col("a") == F.col("node")).groupBy("wanted").agg(
        F.collect_list(F.struct("a", "b")).alias("partners"))
    right = pairs.select(F.col("b").alias("node")).distinct().join(first, "node").select("wanted").distinct()
    right = right.withColumn("partners", F.array().cast("array<struct<a:long,b:long>>"))
    x = sets(left).select("node", F.col("grams").alias("x"), F.explode("partners").alias("pair")).where("node = pair.a")
    y = sets(right).select(F.col("node").alias("b"), F.col("grams").alias("y")).dropDuplicates(["b"])
    common = F.size(F.array_intersect("x", "y"))
    return reliable_checkpoint(x.select("pair.a", "pair.b", "x").join(y, "b").where(
        common * 100 >= (F.size("x") + F.size("y") - common) * threshold.percent).select("a", "b"))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5,
                   percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id), one row per row of ``docs``.

    Words are runs of anything but ASCII white space, A-Z as a-z. A text's set holds its distinct n-word
    shingles; with fewer words, the whole sequence is the one shingle; a null or blank text has none and
    links with nothing. Texts link when 100 * intersection >= percent * union. component_id is the
    smallest id reachable by links, the row's own included. Ids are integers; a null id never becomes a
    component_id unless its whole group has none. Repeated ids are separate rows. Other columns are ignored.
    Sets are named by a 64-bit hash.
    """
    ship_kernels()
    threshold = Threshold(percent)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = reliable_checkpoint(docs.mapInArrow(
        _signatures(n, threshold),
        "id long, n long, node long, s0 long, s1 long, s2 long, s3 long, sketch array<long>, keys array<long>"))
    nodes = found.where("node is not null").groupBy("node").agg(
        F.min("id").alias("first"), *(F.first(c).alias(c) for c in ("n", *SKETCH, "sketch", "keys")))
    facts = reliable_checkpoint(nodes.drop("keys"))

    entries = nodes.select("node", F.explode("keys").alias("key"))
    one_list = Window.partitionBy("key")
    path = scratch_path(docs.sparkSession, "inverted-lists")
    (entries.withColumn("members", F.count("*").over(one_list)).where("members > 1").write.parquet(path))
    shared = docs.sparkSession.read.parquet(path)

    # the set in the middle of a group has most blocks in common with the others, so it stands in the longest lists
    middle = shared.groupBy("node").agg(F.sum("members").alias("met"))
    pivot = F.max(F.struct("met", "node")).over(one_list)["node"]
    shared = reliable_checkpoint(shared.join(middle, "node").withColumn("pivot", pivot).select("key", "node", "pivot"))
    with_pivot = shared.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    near = reliable_checkpoint(_likely(with_pivot, facts, threshold))
    links = _linked(near.groupBy("a").agg(F.min("b").alias("b")), docs, facts, n, threshold)
    links = links.union(_linked(_apart(near, connected_components(links)), docs, facts, n, threshold))
    labels = connected_components(links)

    apart = _split_lists(shared, labels).join(facts.select("node", "n", *SKETCH), "node")
    rest = (apart.alias("x").join(apart.alias("y"), (F.col("x.key") == F.col("y.key"))
                                  & (F.col("x.label") < F.col("y.label")) & _may_link(threshold))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    rest = _likely(rest, facts, threshold)
    labels = connected_components(links.union(_linked(rest, docs, facts, n, threshold)))
    remove_scratch(docs.sparkSession, path)

    groups = facts.select("node", "first").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = groups.groupBy("label").agg(F.min("first").alias("component"))
    named = groups.join(smallest, "label").select("node", "component")
    return found.select("id", "n", "node").join(named, "node", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component")).alias("component_id"))
