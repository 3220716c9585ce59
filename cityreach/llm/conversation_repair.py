"""Repair of conversations whose turns are blank, repeated, cut short or out of order, at the least cost of edits.

A repaired conversation is empty or has an optional system turn, then user and assistant in turn. Keeping a turn costs
nothing, giving it another role 1, deleting it 2, an empty turn in between 5, and keeping a turn that is cut short 5.

Turns are sorted over all tasks and cut into pieces of at most 64, so a conversation of any length is spread out: each
piece finds the cheapest ways through it by itself (see ``lattice``), and only their costs are put together in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityreach.llm import lattice
from cityreach.session import reliable_checkpoint, ship_kernels

PIECE = 64
_SPACE = r"\x20\x09-\x0D"
_PLACE = ["part", "seq"]


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, copy, fault) for every turn; ``copy`` numbers equal rows from 1.

    The first fault counts: ``blank``, ``duplicate`` of an earlier turn's role and text, ``truncated`` where the last
    character isn't a full stop, question or exclamation mark. Null roles and texts count as empty, null turns come first.
    """
    said = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)  # leaves nulls out, so they differ from texts
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("said", said)
    order = F.struct(F.col("turn").isNotNull(), "turn")
    rows = rows.groupBy("said", "turn").agg(*[F.first(c).alias(c) for c in ("conv_id", "role", "text")],
                                            F.count("*").alias("copies"))
    firsts = rows.groupBy("said").agg(F.min(order).alias("first"))
    rows = rows.join(firsts, "said").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank")
             .when((F.col("copy") > 1) | (order > F.col("first")), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated"))
    return rows.select("conv_id", "turn", "role", "text", "copy", fault.alias("fault"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, seq = TaskContext.get().partitionId(), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        convs = batch.column("conv_id")
        same = np.asarray(convs[1:].fill_null(0)) == np.asarray(convs[:-1].fill_null(0))
        same &= np.asarray(convs[1:].is_null()) == np.asarray(convs[:-1].is_null())
        starts = np.flatnonzero(np.append(True, ~same))
        ends = np.append(starts[1:], batch.num_rows)
        cuts = np.concatenate([np.arange(a, b, PIECE) for a, b in zip(starts, ends)])
        whole = np.isin(cuts, starts[ends - starts <= PIECE]) & (cuts > 0)
        whole[-1] = False  # the batches before and after may go on with the same conversation
        at = pa.array(np.append(cuts, batch.num_rows), pa.int32())
        codes = np.asarray(batch.column("code")).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([
            convs.take(pa.array(cuts)), pa.array(np.full(len(cuts), part)), pa.array(seq + np.arange(len(cuts))),
            pa.array(whole), pa.array([codes[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(codes)))]),
            *[pa.ListArray.from_arrays(at, batch.column(c)) for c in ("role", "text")],
        ], ["conv_id", *_PLACE, "whole", "codes", "roles", "texts"])
        seq += len(cuts)


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [[c for row in lattice.crossing_costs(codes) for c in row] for codes in batch.column("codes").to_pylist()]
        yield batch.drop_columns(["codes"]).append_column("costs", pa.array(costs, pa.list_(pa.int64())))


def _costs_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pieces from last to first: what everything after them costs at least, by the role written last."""
    conv, after = object(), None
    for batch in batches:
        found, closed = [], []
        for c, costs in zip(batch.column("conv_id").to_pylist(), batch.column("costs").to_pylist()):
            closed.append(c != conv)
            if c != conv:
                conv, after = c, lattice.COSTS_TO_END
            found.append(lattice.ENDS if closed[-1] else after)
            after = tuple(min(lattice.NEVER, *(costs[4 * a + b] + after[b] for b in range(4))) for a in range(4))
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in _PLACE], pa.array(found, pa.list_(pa.int64())),
                                          pa.array(closed)], [*_PLACE, "after", "closed"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, letters and last role of the cheapest edits: for a whole conversation one of each, else by the role before."""
    for batch in batches:
        found = []
        for codes, after, closed in zip(*(batch.column(c).to_pylist() for c in ("codes", "after", "closed"))):
            if after is None:
                found.append(lattice.cheapest_edits(codes))
            else:
                found.append(lattice.cheapest_edits(codes, tuple(after), closed, tuple(range(4))))
        kinds = (pa.int64(), pa.string(), pa.int32())
        columns = [pa.array([[way[k] for way in ways] for ways in found], pa.list_(kind)) for k, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("conv_id", *_PLACE)], *columns],
                                         ["conv_id", *_PLACE, "costs", "ways", "last"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pieces from first to last: the role written before them and how many turns were written."""
    conv, last, written = object(), 0, 0
    for batch in batches:
        rows = []
        for c, ways, lasts in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ways", "last"))):
            if c != conv:
                conv, last, written = c, lattice.NONE, 0
            rows.append((last, written))
            written += len(ways[last]) - ways[last].count("D")
            last = lasts[last]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in _PLACE], *map(pa.array, zip(*rows))],
                                         [*_PLACE, "entry", "written"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("", "system", "user", "assistant")
    for batch in batches:
        rows = []
        for conv, edits, entry, turn, roles, texts in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
            last, k = entry, 0
            for letter in edits:
                if letter != "D":
                    role = names[lattice.USER if last != lattice.USER else lattice.ASSISTANT]
                    if letter == "K":
                        role = roles[k]
                    rows.append((conv, turn, role, "" if letter == "I" else texts[k]))
                    last, turn = names.index({"s": "system", "u": "user", "a": "assistant"}[role[0]]), turn + 1
                k += letter != "I"
        columns = zip(*rows) if rows else [()] * 4
        kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                         ["conv_id", "turn", "role", "text"])


def repair(faulty: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edits and result for the rows that ``with_faults`` returns; blank and duplicate turns are always deleted.

    The first table has (conv_id, roles, cost, edits) for each conversation that has turns: ``roles`` are the roles'
    initials as they were, ``?`` for others than system, user and assistant; ``edits`` has K, R, D or I for each kept,
    re-roled, deleted and inserted turn, the first in ASCII order of all that cost as little. The second table has the
    repaired turns (conv_id, turn, role, text), numbered from 0. Turns with the same number are ordered by role and text.
    A null conv_id is a conversation like others.
    """
    ship_kernels()
    conv = f"conv_id {faulty.schema['conv_id'].dataType.simpleString()}"
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", lattice.SYSTEM).when(initial == "u", lattice.USER).when(
        initial == "a", lattice.ASSISTANT).otherwise(0)
    code = role + F.when(F.col("fault") == "truncated", lattice.TRUNCATED).when(
        F.col("fault").isNotNull(), lattice.USELESS).otherwise(0)
    order = ["conv_id", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text"), "copy"]
    rows = faulty.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", code.cast("int").alias("code"), "role", "text")
    place = "part long, seq long"
    pieces = reliable_checkpoint(rows.mapInArrow(
        _pieces, f"{conv}, {place}, whole boolean, codes binary, roles array<string>, texts array<string>"))

    split = pieces.where("not whole").select("conv_id", *_PLACE, "codes").mapInArrow(
        _crossings, f"{conv}, {place}, costs array<long>")
    backward = split.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"), F.desc("seq"))
    after = backward.mapInArrow(_costs_after, f"{place}, after array<long>, closed boolean")
    edits = reliable_checkpoint(
        pieces.select("conv_id", *_PLACE, "codes").join(after, _PLACE, "left")
        .select("conv_id", *_PLACE, "codes", "after", "closed")
        .mapInArrow(_edits, f"{conv}, {place}, costs array<long>, ways array<string>, last array<int>"))
    forward = edits.where("size(ways) > 1").repartition("conv_id").sortWithinPartitions("conv_id", *_PLACE)
    entries = forward.mapInArrow(_entries, f"{place}, entry long, written long")
    chosen = edits.join(entries, _PLACE, "left").select(
        *_PLACE, F.coalesce("entry", F.lit(0)).alias("entry"), F.coalesce("written", F.lit(0)).alias("written"),
        F.get("ways", F.coalesce("entry", F.lit(0)).cast("int")).alias("edits"), F.col("costs")[0].alias("cost"))
    chosen = reliable_checkpoint(pieces.join(chosen, _PLACE))

    initials = F.array_join(F.transform("roles", lambda r: F.when(r.rlike("^[sua]"), F.left(r, F.lit(1))).otherwise("?")), "")
    in_order = F.array_sort(F.collect_list(F.struct(*_PLACE, initials.alias("roles"), "edits", "cost")))
    report = chosen.groupBy("conv_id").agg(in_order.alias("p")).select(
        "conv_id", F.array_join("p.roles", "").alias("roles"), F.col("p")[0]["cost"].alias("cost"),
        F.array_join("p.edits", "").alias("edits"))
    turns = chosen.select("conv_id", "edits", "entry", "written", "roles", "texts").mapInArrow(
        _repaired, f"{conv}, turn long, role string, text string")
    return report, turns
