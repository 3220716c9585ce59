"""The texts here are made up: invented words with insults and names of groups strewn in."""

import random

import numpy as np
import pyarrow as pa

from cityreach.llm.toxicity import GROUP_TERMS, Training, score, swap_terms, train
from cityreach.llm.words import ALPHANUMERIC, hash_stems, hash_words

INSULTS = ["blarko", "sniffgard", "trumpelik", "wozzler"]


def made_up_texts(seed, n, named=0.0):
    """(id, text, label): every fourth text insults; by ``named``, insults are more often aimed at one group."""
    rng = random.Random(seed)
    words = ["".join(random.Random(k).choice("aeioustrn") for _ in range(2 + k % 6)) for k in range(300)]
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(10, 60))]
        toxic = i % 4 == 0
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS) + rng.choice(["", "s", "ish"]))
        if rng.random() < (named if toxic else named / 20):
            text.insert(rng.randrange(len(text)), "hindus")
        yield i, " ".join(text), int(toxic)


def test_held_out_accuracy(spark):
    schema = "id long, text string, label int"
    weights = train(spark.createDataFrame(list(made_up_texts(1, 1200)), schema))
    found = score(spark.createDataFrame(list(made_up_texts(2, 400)), schema), weights).collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in found) > 0.97 * len(found)


def test_neutral_mentions_of_a_group_stay_clean(spark):
    """Insults are mostly aimed at one group here; only the penalty on swaps keeps its name without weight."""
    labelled = spark.createDataFrame(list(made_up_texts(3, 1200, named=0.9)), "id long, text string, label int")
    neutral = spark.createDataFrame([("the hindus met at noon",), ("the people met at noon",)], "text string")
    gaps = []
    for fairness in (0.0, 3.0):
        a, b = (r.score for r in score(neutral, train(labelled, Training(fairness=fairness))).collect())
        gaps.append(abs(a - b))
    assert gaps[1] < 0.2 * gaps[0]
    assert a < 0.5


def test_swapped_terms():
    assert swap_terms("Women and MEN, womenfolk", GROUP_TERMS, 1) == "Men and GIRLS, womenfolk"
    assert swap_terms("nothing to swap ß", GROUP_TERMS, 1) == "nothing to swap ß"


def test_stems_are_the_hashes_of_first_bytes():
    texts = pa.array(["Idiotic idiot", None, "", "ab-über idio"])
    found, at = hash_stems(texts, ALPHANUMERIC, (4, 5))
    words = hash_words(texts, ALPHANUMERIC)
    assert np.array_equal(found[:, 0], words.hashes) and np.array_equal(at, words.at)
    assert found[0, 2] != 0 and found[1, 2] == 0 and found[0, 1] == found[1, 1] != 0
    assert found[4, 1] == 0 and list(at) == [0, 2, 2, 2, 5]


def test_odd_rows_and_clashing_columns(spark):
    weights = train(spark.createDataFrame(list(made_up_texts(1, 40)), "id long, text string, label int"))
    rows = [(1, None, 5), (1, "", 5), (2, " \n ", None), (None, "word", 1), (3, "long " * 300_000, 1)]
    docs = spark.createDataFrame(rows, "id long, text string, score int")
    found = score(docs, weights)
    assert found.columns == ["id", "text", "score"]
    assert all(0 <= r.score <= 1 for r in found.collect()) and found.count() == 5
    assert score(docs.limit(0), weights).count() == 0
    assert train(docs.selectExpr("text", "null as label")) is None
    assert score(docs, None).first().score == 0.0
