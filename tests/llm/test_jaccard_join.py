import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cityreach.llm.jaccard_join import Threshold, similar_groups
from cityreach.llm.words import SPACED, chunks, hash_words


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def brute_force(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        r = root(i)
        smallest[r] = min((x for x in (smallest.get(r), doc) if x is not None), default=None)
    return sorted(((d, len(sets[i]), smallest[root(i)]) for i, (d, _) in enumerate(rows)), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice("abcdefgh") * rng.randint(1, 4)
    return words


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 75)])
def test_groups_match_brute_force(spark, n, percent):
    rng = random.Random(n)
    rows = [(None, "no id"), (1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "a b"), (7, "A  b\n")]
    for size in (4, 8, 9, 10, 12, 18, 19, 20, 21, 22, 30, 60, 150, 700):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for _ in range(14):
            words = edited(rng, base, rng.choice([0, 0, 1, 1, 2, size // 20, size // 8]))
            rows.append((len(rows) * 7 % 1009, " ".join(words[rng.randrange(2):])))
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), n=n, percent=percent)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, n, percent)


def test_common_passage_does_not_link_and_large_group_does(spark):
    rng = random.Random(0)
    passage = [f"p{i}" for i in range(40)]
    base = [f"b{i}" for i in range(120)]
    rows = [(i, " ".join(passage + [f"x{rng.randrange(10**6)}" for _ in range(60)])) for i in range(300)]
    rows += [(1000 + i, " ".join(edited(rng, base, rng.randrange(6)))) for i in range(300)]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), n=3, percent=90)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, 3, 90)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, node string, id string, label int"
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(2, "a b c d e f", "n", "i", 1), (1, "a b c d e f", None, None, None)]
    got = similar_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1), (2, 2, 1)]


def test_boundary_follows_the_cost_of_subsets():
    assert Threshold(90).boundary == 19
    assert Threshold(80).boundary == 9


def test_linked_sets_share_a_key_and_unrelated_ones_do_not():
    rng = np.random.default_rng(0)
    for percent in (80, 90):
        threshold, before = Threshold(percent), np.empty(0, np.uint64)
        for n in [*range(5, 60), *rng.integers(60, 3000, 150).tolist()]:
            members = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
            keys = threshold.keys(members)
            if n >= 300:
                assert not len(np.intersect1d(keys, before)), n
                before = np.concatenate((before, keys))
            lacking = rng.permutation(members)[:-(-n * percent // 100)]
            swapped = n - threshold.shared(2 * n)
            other = np.concatenate((rng.permutation(members)[swapped:], rng.integers(0, 1 << 64, swapped, np.uint64)))
            for partner in (lacking, other):
                assert len(np.intersect1d(keys, threshold.keys(np.unique(partner)))), n


def test_hashing_many_texts_takes_little_memory():
    texts = pa.record_batch({"text": ["some words of a text " * 50] * 4000})
    tracemalloc.start()
    try:
        assert sum(len(hash_words(batch.column("text"), SPACED).hashes) for batch in chunks(iter([texts]), "text")) == 1_000_000
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()
