import random

import numpy as np

from cityreach.llm import jobs
from cityreach.llm.quality import Training, score, train


def made_up_texts(seed, n):
    """Invented good and bad texts: words in fresh order against repeated words and strings of signs."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    for i in range(n):
        good = " ".join(rng.choice(words) for _ in range(rng.randint(20, 80)))
        yield i, good, 1
        yield i, rng.choice([" ".join([rng.choice(words)] * 40), good.replace(" ", "$$$ ")]), 0


def test_held_out_accuracy(spark):
    schema = "id long, text string, label int"
    weights = train(spark.createDataFrame(list(made_up_texts(1, 300)), schema), Training(shards=2))
    found = score(spark.createDataFrame(list(made_up_texts(2, 200)), schema), weights).collect()
    assert sum((r.score >= 0.7) == (r.label == 1) for r in found) > 0.97 * len(found)


def test_scores_do_not_depend_on_other_rows(spark):
    weights = np.random.default_rng(0).normal(0, 3, 1025)
    texts = ["Thtion.", "Thtion.", "Thtion.", "", "a b", "b a", "a b", "word", "word", "Thtion."]
    found = score(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), weights).collect()
    assert len({(r.text, r.score) for r in found}) == len(set(texts))


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, 5), (1, "", 5), (2, " \n ", None), (None, "word", 1), (3, "long " * 300_000, 1)]
    docs = spark.createDataFrame(rows, "id long, text string, score int")
    weights = train(spark.createDataFrame(list(made_up_texts(1, 20)), "id long, text string, label int"))
    found = score(docs, weights)
    assert found.columns == ["id", "text", "score"]
    assert all(0 <= r.score <= 1 for r in found.collect()) and found.count() == 5
    assert score(docs.limit(0), weights).count() == 0


def test_without_labels_nothing_is_rejected(spark):
    weights = train(spark.createDataFrame([("a", None), (None, 7)], "text string, label int"))
    assert weights is None
    assert score(spark.createDataFrame([("a",)], "text string"), weights).first().score == 1.0


def test_labelled_texts_are_drawn_by_id(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "concat('text ', id) as text")
    known = spark.range(1500, 2500).selectExpr("id as doc_id", "cast(id % 2 as int) as label")
    assert jobs.labelled_texts(docs, known, 1000).count() == 500
    drawn = jobs.labelled_texts(docs, known, 100).collect()
    assert 50 < len(drawn) < 150 and all(r.text == f"text {r.doc_id}" and r.label == r.doc_id % 2 for r in drawn)
