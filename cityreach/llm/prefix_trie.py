"""A trie of conversations by their turns, to see which openings they share and what a shared cache of them saves.

It is a z-fast trie: nodes exist only where conversations part or end, and each is found by the hash of one prefix, its
handle, whose length is the number in its edge that most powers of two divide. So a conversation finds the deepest node that it passes in
as many joins as its length has binary digits. Conversations are inserted in growing batches: each batch
is located first, and only what the trie lacks of it, with the edges that it leaves, is compared turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityreach.llm.digests import joined_sha256
from cityreach.session import keep_union_keys_apart, reliable_checkpoint, ship_kernels

#: Batches hold one conversation in this many of those that are left, in this order.
BATCHES = (64, 8, 1)
_NODE = ["handle", "top", "ext", "p", "e", "rep"]


def _hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order to prefixes: a 128-bit hash that covers all turns so far, and the text's length so far."""
    key, depth, chars = b"", 0, 0
    for batch in batches:
        rows = []
        for conv, real, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "real", "role", "text"))):
            before = key
            if real:
                role, text = (role or "").encode(), text or ""
                key = hashlib.blake2b(b"%b%d:%b%b" % (key, len(role), role, text.encode()), digest_size=16).digest()
                depth, chars = depth + 1, chars + len(text)
            else:
                before, key, depth, chars = None, bytes(16), 0, 0
            rows.append((conv, depth, key, before, chars))
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             ["conv_id", "depth", "key", "before", "chars"])


def prefixes(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, before, chars) for every prefix of every conversation, the empty one included.

    A conversation's turns are sorted on disk and read once, never held together.
    """
    ship_kernels()
    keep_union_keys_apart(conversations.sparkSession)
    starts = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    own = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("real"), "turn", "role", "text")
    rows = starts.select("conv_id", F.lit(False).alias("real")).unionByName(
        own.join(starts, "conv_id", "left_semi"), allowMissingColumns=True)
    order = ["conv_id", "real", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text")]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "real", "role", "text").mapInArrow(
        _hash_prefixes, "conv_id long, depth long, key binary, before binary, chars long")


def fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` that most powers of two divide."""
    digits = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, digits), digits)


def _at(rows: DataFrame, known: DataFrame, depth: Column, name: str, column: str = "key") -> DataFrame:
    """``rows`` with the key of conversation ``rep`` at a depth, null beyond its end."""
    looked = known.select(F.col("conv_id").alias("rep"), F.col("depth").alias("_depth"), F.col(column).alias(name))
    return rows.withColumn("_depth", depth).join(looked, ["rep", "_depth"], "left").drop("_depth")


def locate(seqs: DataFrame, known: DataFrame, trie: DataFrame) -> DataFrame:
    """``seqs`` (rep, length) with ``a``, the depth of the deepest node that each passes or ends at, by fat binary search."""
    handles = trie.select("handle", F.col("ext").alias("x_ext"), F.col("e").alias("x_e"), F.col("p").alias("x_p"))
    found = seqs.select("rep", "length", F.lit(0).cast("long").alias("a"), F.col("length").alias("b"))
    done = found.where("a >= b")
    open_ = found.where("a < b")
    while not open_.isEmpty():
        step = open_.withColumn("f", fattest(F.col("a"), F.col("b")))
        step = _at(step, known, F.col("f"), "handle").join(handles, "handle", "left")
        step = _at(step, known, F.col("x_e"), "own")
        a = F.when(F.col("x_e").isNull(), F.col("a")).when(F.col("own") == F.col("x_ext"), F.col("x_e")).otherwise(F.col("x_p"))
        b = F.when(F.col("x_e").isNull(), F.col("f") - 1).when(F.col("own") == F.col("x_ext"), F.col("b")).otherwise(F.col("x_p"))
        step = reliable_checkpoint(step.select("rep", "length", a.alias("a"), b.alias("b")))
        done, open_ = done.union(step.where("a >= b")), step.where("a < b")
    return done.select("rep", "length", "a")


def _stretch_rows(stretches: DataFrame, known: DataFrame) -> DataFrame:
    """Prefixes of conversation ``rep`` deeper than ``start`` and down to ``end``, with these columns."""
    blocks = stretches.withColumn("_from", F.explode(F.sequence(F.col("start") + 1, F.col("end"), F.lit(1000).cast("long"))))
    depths = blocks.withColumn("depth", F.explode(F.sequence("_from", F.least(F.col("_from") + 999, F.col("end")))))
    return depths.drop("_from").join(known.withColumnRenamed("conv_id", "rep"), ["rep", "depth"])


def insert(seqs: DataFrame, known: DataFrame, trie: DataFrame | None) -> DataFrame:
    """``trie`` with all of ``seqs`` (rep, length), none of which it has; edges that they leave or end in are split.

    A node has the keys of its handle, of its edge's first prefix ``top`` and of its last one ``ext``, the depths ``p``
    of the node above and ``e`` of itself, and a conversation ``rep`` that passes it.
    """
    if trie is None:
        located, split = seqs.select("rep", "length", F.lit(0).cast("long").alias("a")), None
    else:
        located = reliable_checkpoint(locate(seqs, known, trie))
        left = _at(located.where("a < length"), known, F.col("a") + 1, "top")
        split = reliable_checkpoint(trie.join(left.select("top"), "top", "left_semi"))
    stretches = located.where("a < length").select("rep", F.col("a").alias("start"), F.col("length").alias("end"))
    if split is not None:
        stretches = stretches.union(split.select("rep", "p", "e"))
    rows = reliable_checkpoint(_stretch_rows(stretches, known).select("rep", "start", "end", "depth", "key", "before"))

    parted = rows.groupBy("before").agg((F.min("key") != F.max("key")).alias("parted")).where("parted")
    nodes = parted.select(F.col("before").alias("key")).union(rows.where("depth = end").select("key")).distinct()
    above = F.lag("depth").over(Window.partitionBy("rep", "start").orderBy("depth"))
    nodes = rows.join(nodes, "key", "left_semi").withColumn("p", F.coalesce(above, "start"))
    nodes = nodes.groupBy(F.col("key").alias("ext")).agg(F.min(F.struct("rep", "p", "depth")).alias("n")).select(
        "ext", "n.rep", "n.p", F.col("n.depth").alias("e"))
    nodes = _at(_at(nodes, known, F.col("p") + 1, "top"), known, fattest(F.col("p"), F.col("e")), "handle")
    nodes = nodes.select(*_NODE)
    if trie is not None:
        nodes = trie.join(split.select("ext"), "ext", "left_anti").select(*_NODE).union(nodes)
    return reliable_checkpoint(nodes)


def build(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes below the root and the ``ends`` (key, length, chars, n, least) of all different conversations."""
    last = F.max_by(F.struct("key", "chars"), "depth").alias("last")
    ends = known.groupBy("conv_id").agg(last, F.max("depth").alias("length"))
    ends = reliable_checkpoint(ends.groupBy("last.key").agg(
        F.first("length").alias("length"), F.first("last.chars").alias("chars"), F.count("*").alias("n"),
        F.min("conv_id").alias("least")))
    left, trie = ends.where("length > 0").select(F.col("least").alias("rep"), "length", F.xxhash64("key").alias("_draw")), None
    for one_in in BATCHES:
        drawn = F.pmod("_draw", F.lit(one_in)) == 0
        batch, left = left.where(drawn), left.where(~drawn)
        if trie is None or not batch.isEmpty():
            trie = insert(batch.drop("_draw"), known, trie)
    return trie, ends


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``nodes`` (ext, up, ...) with n, total, edge and leaves summed and least taken over all nodes below, in as many
    rounds as the depth has binary digits: every round adds what lies twice as far below."""
    sums = {"n": F.sum, "total": F.sum, "edge": F.sum, "leaves": F.sum, "least": F.min}
    while not nodes.where("up is not null").isEmpty():
        below = nodes.where("up is not null").groupBy(F.col("up").alias("ext")).agg(*[f(c).alias(f"_{c}") for c, f in sums.items()])
        jumps = nodes.select(F.col("ext").alias("up"), F.col("up").alias("_up"))
        both = [(F.least(c, f"_{c}") if c == "least" else F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums]
        rest = [c for c in nodes.columns if c not in sums and c != "up"]
        nodes = reliable_checkpoint(nodes.join(below, "ext", "left").join(jumps, "up", "left")
                                    .select(*rest, F.col("_up").alias("up"), *both))
    return nodes.drop("up")


def shared_openings(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """A row for every different opening of the ``conversations`` (conv_id), each with its ``turns`` (conv_id, turn, role, text).

    An opening is a sequence of first turns; the empty one is the root. ``conv_id`` is the smallest conversation that
    starts with it and ``depth`` its number of turns, which together name it; ``parent_conv_id`` belongs to the
    opening one turn shorter. ``n_convs`` counts conversations that start with it, ``n_children`` and ``n_leaves`` the
    openings one turn longer and those that none continues. ``saved_tokens`` is the length of all texts from here on
    that a shared cache needn't read again. ``ends_sha256`` is a digest of the conversations that end here.

    Turns are ordered by number, null first, then by role and text. Null roles and texts count as empty. Conversations
    without turns belong to the root, rows without a conv_id to none; no conversations give no rows.
    """
    known = reliable_checkpoint(prefixes(conversations, turns))
    trie, ends = build(known)
    root = bytes(16)
    nodes = _at(trie.select("ext", "p", "e", "rep"), known, F.col("p"), "up")
    nodes = _at(_at(nodes, known, F.col("p"), "chars_p", "chars"), known, F.col("e"), "chars_e", "chars")
    nodes = nodes.select("ext", "up", "p", "e", "chars_p", (F.col("chars_e") - F.col("chars_p")).alias("edge"))
    top = ends.groupBy().agg(F.min("least").alias("least")).where("least is not null").select(
        F.lit(root).alias("ext"), F.lit(None).cast("binary").alias("up"), F.lit(-1).cast("long").alias("p"),
        *[F.lit(0).cast("long").alias(c) for c in ("e", "chars_p", "edge")])
    nodes = reliable_checkpoint(nodes.union(top))
    children = nodes.where("up is not null").groupBy(F.col("up").alias("ext")).agg(F.count("*").alias("n_children"))
    own = ends.select(F.col("key").alias("ext"), "n", (F.col("n") * F.col("chars")).alias("total"), "least")
    nodes = nodes.join(children, "ext", "left").join(own, "ext", "left").select(
        "ext", "up", F.col("up").alias("above"), "p", "e", "chars_p", "edge", "least",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "total", "n_children")],
        F.col("n_children").isNull().cast("long").alias("leaves"))
    nodes = _subtree_sums(reliable_checkpoint(nodes))
    nodes = nodes.join(nodes.select(F.col("ext").alias("above"), F.col("least").alias("above_least")), "above", "left")

    # edges to single openings: those that a conversation is the smallest of are the last stretch of its own prefixes
    ends_at = nodes.select(F.col("least").alias("conv_id"), F.col("e").alias("depth"), F.struct(
        "p", "e", "n", "total", "edge", "chars_p", "leaves", "n_children", "above_least").alias("node"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    rows = known.select("conv_id", "depth", "key", "chars").join(ends_at, ["conv_id", "depth"], "left")
    rows = rows.withColumn("node", F.last("node", ignorenulls=True).over(upwards))
    rows = rows.withColumn("chars_before", F.coalesce(F.lead("chars").over(upwards), F.lit(0))).where("depth > node.p")
    saved = (F.col("node.total") - F.col("node.n") * F.col("chars_before")
             - (F.col("node.edge") - (F.col("chars_before") - F.col("node.chars_p"))))
    at_node = F.col("depth") == F.col("node.e")

    lists = known.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key")).withColumn("id", F.col("conv_id").cast("string"))
    digests = joined_sha256(lists, "key", "conv_id", "id", ",")
    return rows.join(digests, "key", "left").select(
        "conv_id", "depth",
        F.when(F.col("depth") == F.col("node.p") + 1, F.col("node.above_least")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.col("node.n").alias("n_convs"), F.when(at_node, F.col("node.n_children")).otherwise(1).alias("n_children"),
        F.col("node.leaves").alias("n_leaves"), saved.alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
