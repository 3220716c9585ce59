"""The texts here are made up: invented words, with repeated lines, near copies, signs and a benchmark item among them."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from cityreach.llm.byte_bpe import decode
from cityreach.llm.jobs import vocabulary

WORDS = ["".join(random.Random(k).choice("aeioustrn") for _ in range(2 + k % 7)) for k in range(500)]
#: Columns named like those that the stages add for themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score int, dropped string, leaks int, decoded string"


def made_up(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng, path = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    item, line = made_up(rng, 30), made_up(rng, 12)
    texts = {i: made_up(rng, 60) for i in range(300)}
    texts |= {i: " ".join(w + "$$$" for w in made_up(rng, 60).split()) for i in range(300, 400)}
    copy = made_up(rng, 200).split()
    texts |= {400 + i: " ".join(copy[:i * 7] + [rng.choice(WORDS)] + copy[i * 7 + 1:]) for i in range(5)}
    texts |= {410: made_up(rng, 40) + " " + item + " " + made_up(rng, 40)}
    texts |= {420 + i: f"{made_up(rng, 40)}\n{line}\n{made_up(rng, 40)}" for i in range(2)}
    rows = [(i, t, "en", "s", len(t), 1, "x", 2, "y") for i, t in texts.items()]
    rows += [(430, None, None, None, None, None, None, None, None), (431, "", "en", "s", 0, 1, "x", 2, "y"), rows[0]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 300)) for i in range(400)] + [(431, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_decides_and_clean_documents_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [c for c in docs.columns if c != "text"] + ["n_tokens", "ids"]
    text = {r.doc_id: r.again for r in decode(found, vocabulary(), name="again").collect()}
    given = {r.doc_id: r.text for r in docs.collect()}
    assert not [i for i in text if 300 <= i < 400] and 410 not in text
    assert [i for i in text if 400 <= i < 410] == [400]
    assert text[420] == given[420] and text[421].count("\n") == 1
    clean = [i for i in range(300) if text.get(i) == given[i]]
    assert len(clean) > 290
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) and r.decoded == "y" for r in found.where("doc_id < 300").collect())


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs.limit(0), folder)
        assert found.count() == 0
        assert name == "tokens" or found.columns == docs.columns
