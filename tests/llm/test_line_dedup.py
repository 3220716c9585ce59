import random

from cityreach.llm.line_dedup import drop_repeated_lines


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_definition(rows):
    seen, out = [], {}
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        kept = []
        for line in text.split("\n") if text is not None else []:
            words = line.lower().split()
            if not words or not any(words == s or len(words) >= 8 <= len(s) and one_apart(words, s) for s in seen):
                kept.append(line)
            seen.append(words)
        out[doc, text] = None if text is None else "\n".join(kept)
    return sorted(((d, out[d, t]) for d, t in rows), key=str)


def test_equals_comparison_with_every_earlier_line(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(30)}" for _ in range(n)] for n in (1, 2, 5, 7, 7, 8, 8, 9, 9, 10, 15, 40)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 1, 2])):
            k = rng.randrange(len(words) + 1)
            words[k:k + rng.randrange(2)] = [f"w{rng.randrange(30)}"] * rng.randrange(2)
        return rng.choice([" ", "  ", "\t"]).join(rng.choice([w, w.upper()]) for w in words)

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(6)))) for i in rng.sample(range(1000), 150)]
    rows += [(2000, None), (2001, ""), (2002, "\n\n \n"), (None, "w1 w2\nnew line here"), rows[0]]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == by_definition(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string, row string, lines int, hash int, doc int"
    assert drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    long_line = "word " * 400_000
    docs = spark.createDataFrame([(1, long_line, "r", 1, 2, 3), (2, "a\n" + long_line + "b\nc", "r", 1, 2, None)], schema)
    got = sorted(drop_repeated_lines(docs).collect())
    assert [(r.text, r.row, r.dropped_lines) for r in got] == [(long_line, "r", 0), ("a\nc", "r", 1)]
