"""The conversations here are made up: few different turns, so that many openings are shared."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cityreach.llm.prefix_trie import build, fattest, locate, prefixes, shared_openings

SCHEMA = "conv_id long, turn long, role string, text string"


def openings(convs):
    """Expected rows from a dictionary of every opening's conversations."""
    members, longer = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for opening in members:
        if opening:
            longer[opening[:-1]].append(opening)
    leaves, saved, rows = {}, {}, set()
    for o in sorted(members, key=len, reverse=True):
        leaves[o] = sum(leaves[x] for x in longer[o]) or 1
        saved[o] = sum(saved[x] for x in longer[o]) + (len(members[o]) - 1) * (len(o[-1][1]) if o else 0)
        ends = ",".join(str(c) for c in sorted(members[o]) if convs[c] == o)
        rows.add((min(members[o]), len(o), min(members[o[:-1]]) if o else None, len(members[o]), len(longer[o]),
                  leaves[o], saved[o], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations(seed, n):
    rng = random.Random(seed)
    convs = {c: tuple((rng.choice("ua"), rng.choice(["Hi", "é?"])) for _ in range(rng.randint(0, 7))) for c in range(n)}
    long = tuple(("u", f"Point {k}") for k in range(90))
    convs |= {n + k: long[:rng.randint(1, 90)] + rng.choice([(), (("a", "No"),)]) for k in range(25)}
    return convs | {2 * n + k: (("u", "Hi"),) for k in range(60)}


def frames(spark, convs):
    rows = [(c, d, role, text) for c, turns in convs.items() for d, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame([(c,) for c in convs], "conv_id long"), spark.createDataFrame(rows, SCHEMA)


def test_openings_against_brute_force(spark):
    convs = made_up_conversations(4, 150)
    found = [tuple(r) for r in shared_openings(*frames(spark, convs)).collect()]
    assert len(found) == len(set(found)) and set(found) == openings(convs)


def test_handles_find_the_deepest_node(spark):
    convs = made_up_conversations(7, 60)
    known = prefixes(*frames(spark, convs)).cache()
    trie, ends = build(known)
    depths = defaultdict(set)
    nodes = {(r.rep, r.e) for r in trie.collect()}
    for rep, e in nodes:
        depths[convs[rep][:e]].add(e)
    seqs = ends.where("length > 0").select(F.col("least").alias("rep"), "length")
    for r in locate(seqs, known, trie).collect():
        assert r.a == r.length and convs[r.rep] in depths  # every conversation ends at a node of its own or a shared one


def test_fattest_numbers(spark):
    rows = spark.range(40).join(spark.range(1, 41).withColumnRenamed("id", "high"), F.col("id") < F.col("high"))
    for low, high, found in rows.select("id", "high", fattest(F.col("id"), F.col("high"))).collect():
        assert found == max(range(low + 1, high + 1), key=lambda k: k & -k)


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, 2, "u", None), (1, 2, "u", None), (None, 1, "u", "x"), (9, 1, "u", "not asked for")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit(1)).withColumn("depth", F.lit(1))
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id long")
    assert {tuple(r) for r in shared_openings(ids, turns).collect()} == openings(
        {1: (("", "a"), ("u", ""), ("u", "")), 2: ()})
    assert shared_openings(ids.limit(0), turns).count() == 0
    assert {tuple(r) for r in shared_openings(ids, turns.limit(0)).collect()} == openings({1: (), 2: ()})
