import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cityreach.llm.decontaminate import best_match, find_leaks


def distance_to_part(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abcd", max_size=30))
def test_bit_parallel_distance(item, text):
    assert best_match(item, text)[0] == distance_to_part(item, text)


def test_finds_exactly_what_brute_force_finds(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeiouñßtrn", k=rng.randint(1, 7))) for _ in range(60)]
    sentence = lambda k: " ".join(rng.choices(words, k=k))
    items = [(i, sentence(rng.choice([3, 8, 20, 40]))) for i in range(25)] + [(90, "short"), (91, None), (None, sentence(9))]
    rows = []
    for i in range(400):
        text = list(rng.choice(items[:25])[1])
        for _ in range(rng.choice([0, 0, 1, 2, 4, 8, 14])):
            text[rng.randrange(len(text))] = rng.choice(["", "x", "é ", "-"])
        text = "".join(text)
        rows.append((i, sentence(rng.randint(0, 30)) + rng.choice([" ", "\n", ". "])
                     + rng.choice([text, text.upper(), text.replace(" ", "$$$ ")]) + " " + sentence(rng.randint(0, 9))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, k.item_id, k.distance) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
           for k in r.leaks}
    plain = lambda t: " ".join(re.findall(r"[^\W_]+", t.lower().replace("ß", "ss")))
    want = set()
    for doc, text in rows:
        for item, looked_for in items:
            looked_for = plain(looked_for or "")
            errors = min(len(looked_for) // 20, len(looked_for) // 16 - 1)
            if errors >= 0 and (d := distance_to_part(looked_for, plain(text))) <= errors:
                want.add((doc, item, d))
    assert got == want and len(want) > 200


def test_odd_rows(spark):
    benchmark = spark.createDataFrame([(1, "a passage of some length here")], "item_id long, text string")
    rows = [(1, None, 1), (2, "", 1), (None, "A passage, of some length: HERE", 1), (3, "x" * 3_000_000, 1), (4, "   ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks int")
    assert [len(r.leaks) for r in find_leaks(docs, benchmark).collect()] == [0, 0, 1, 0, 0]
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert all(not r.leaks for r in find_leaks(docs, benchmark.limit(0)).collect())
