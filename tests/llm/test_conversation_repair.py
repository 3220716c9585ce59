"""The conversations here are made up, with faults on purpose."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from cityreach.llm import lattice
from cityreach.llm.conversation_repair import repair, with_faults
from cityreach.llm.digests import joined_sha256
from cityreach.llm.jobs import repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, edits, repaired turns) by trying states in order of cost, then letters; rows are (role, text, fault)."""
    done, todo = set(), [(0, "", 0, "", ())]
    while True:
        cost, edits, i, last, out = heapq.heappop(todo)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, out
        if (i, last) in done:
            continue
        done.add((i, last))
        name = "assistant" if last == "u" else "user"
        ways = [("I", 5, 0, (name, ""))]
        if i < len(rows):
            role, text, fault = rows[i]
            ways.append(("D", 2, 1, None))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                ways.append(("R", 1 + more, 1, (name, text)))
                if role[:1] == name[0] or (role[:1] == "s" and last == ""):
                    ways.append(("K", more, 1, (role, text)))
        for letter, price, step, turn in ways:
            heapq.heappush(todo, (cost + price, edits + letter, i + step, turn[0][0] if turn else last,
                                  out + ((turn,) if turn else ())))


def made_up_turns(rng, conv, n):
    texts = ["Hi.", "No end", "Really?", " \n", "", "Sure!  "] + [f"Point {k}." for k in range(2 * n)]
    return [(conv, rng.choice([None, *range(n)]), rng.choice(["system", "user", "user", "assistant", "tool", None]),
             rng.choice(texts)) for _ in range(n)]


def expected(turns):
    found, seen = [], set()
    for _, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        role, text = role or "", text or ""
        end = text.strip()[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def test_edits_and_turns_against_brute_force(spark):
    """Among the conversations is one of several pieces."""
    rng = random.Random(5)
    convs = {c: made_up_turns(rng, c, n) for c, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 12, 150, 200, 1, 2])}
    rows = [t for turns in convs.values() for t in turns]
    rng.shuffle(rows)
    report, turns = repair(with_faults(spark.createDataFrame(rows, SCHEMA)))
    report = {r.conv_id: r for r in report.collect()}
    repaired = {c: [] for c in convs}
    for r in turns.orderBy("conv_id", "turn").collect():
        assert r.turn == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    for c, given in convs.items():
        cost, edits, out = cheapest(expected(given))
        assert (report[c].cost, report[c].edits, tuple(repaired[c])) == (cost, edits, out)


def test_auction_finds_the_cost_between_all_roles():
    rng = random.Random(2)
    for _ in range(200):
        codes = bytes(rng.randrange(4) + rng.choice((0, 0, lattice.TRUNCATED, lattice.USELESS)) for _ in range(rng.randint(2, 9)))
        k = rng.randint(1, len(codes) - 1)
        first, second = lattice.crossing_costs(codes[:k]), lattice.crossing_costs(codes[k:])
        joined = [min(first[0][a] + second[a][b] + lattice.COSTS_TO_END[b] for b in range(4)) for a in range(4)]
        assert min(joined) == lattice.cheapest_edits(codes)[0][0]


def test_report_covers_conversations_without_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "assistant", "Yes."), (None, None, "user", "Hm."), (3, 1, None, None)]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("fault", F.lit(9))
    ids = spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(ids, turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert found[1] == (2, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest())
    assert found[2] == (0, 0, 0, 0, 0, 0, "", empty)
    assert found[3] == (0, 1, 0, 0, 0, 2, "D", empty)
    assert repair_report(ids, turns.limit(0)).count() == 3


def test_digests_of_ordered_texts(spark):
    rows = [(k % 3 or None, k, None if k == 4 else f"é{k}") for k in range(30)]
    found = joined_sha256(spark.createDataFrame(rows, "key int, place int, text string"), "key", "place", "text", ", ").collect()
    assert len(found) == 3
    for r in found:
        texts = [t or "" for k, _, t in rows if k == r.key]
        assert r.sha256 == hashlib.sha256(", ".join(texts).encode()).hexdigest()
