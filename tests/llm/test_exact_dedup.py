import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cityreach.llm.exact_dedup import content_hash, exact_duplicates

ROWS = [(5, "a b"), (3, "ab"), (9, "a  b"), (1, None), (2, ""), (4, " \n"), (7, "ab "), (8, "AB"), (10, "ba"),
        (None, "only"), (6, "x"), (6, "x"), (None, "x y"), (11, "xy"), (12, "é" * 5000), (13, "é" * 5000 + "\t")]


def expected(rows):
    groups = defaultdict(list)
    packed = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in rows]
    for (doc, text), key in zip(rows, packed):
        groups[key].append((-len(text or ""), doc is None, doc))
    out = []
    for (doc, _), key in zip(rows, packed):
        keep = min(groups[key], key=lambda x: (x[0], x[1], x[2] or 0))[2]
        out.append((doc, keep, len(groups[key]), doc == keep, hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("fingerprint", [content_hash, lambda text: F.length(text)])
def test_keeps_the_longest_original_even_when_hashes_collide(spark, fingerprint):
    docs = spark.createDataFrame([(d, t, "n", 1) for d, t in ROWS], "doc_id long, text string, hash string, size int")
    got = exact_duplicates(docs, fingerprint=fingerprint)
    assert sorted(map(tuple, got.collect()), key=str) == expected(ROWS)


def test_no_python_in_the_plan_and_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    got = exact_duplicates(docs)
    assert got.count() == 0
    assert "Python" not in got._jdf.queryExecution().toString()
