import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cityreach.llm.byte_bpe import SPLIT, Utf8Stream, _Encoder, decode, encode, read_ranks


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_those_of_merging_and_decode_to_the_text(spark, ranks):
    other = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["a", "A", " ", "  ", "\n", "é", "ñ", "the", "ing", "語", "😀", "12", "$$", "%", "é", "ou", "\t", "'s", "=="]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(2000)]
    texts += [part * 3000 for part in parts] + ["", None, "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for row in decode(encode(docs, ranks, decoded="same_pass"), ranks).collect():
        assert row.same_pass == row.decoded
        assert np.frombuffer(row.ids, "<u4").tolist() == other.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")
    assert decode(encode(docs.limit(0), ranks), ranks).count() == 0


def test_forgetting_changes_no_ids(ranks, monkeypatch):
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("aeiourstln", k=rng.randint(1, 12))) for _ in range(3000))
    whole = _Encoder(ranks).pack(text)
    monkeypatch.setattr("cityreach.llm.byte_bpe.MOST_WORDS", 50)
    monkeypatch.setattr("cityreach.llm.byte_bpe.MOST_STATES", 70)
    assert _Encoder(ranks).pack(text) == whole


def test_words_in_use_are_encoded_once_though_others_are_forgotten(ranks, monkeypatch):
    monkeypatch.setattr("cityreach.llm.byte_bpe.MOST_WORDS", 50)
    encoder, encoded = _Encoder(ranks), []
    whole = encoder.transducer.encode
    monkeypatch.setattr(encoder.transducer, "encode", lambda piece: encoded.append(piece) or whole(piece))
    for a in "bcdfghjkl":
        for b in "aeiourstln":
            encoder.pack(f"everywhere {a}{b}once")
    assert encoded.count(b"everywhere") == 1 and len(encoded) == 91


def test_clashing_columns_are_replaced(spark, ranks):
    docs = spark.createDataFrame([("x", "a b", 3)], "decoded string, text string, ids int")
    assert encode(docs, ranks, decoded="decoded").columns == ["text", "ids", "decoded"]
    row = encode(docs, ranks, decoded="text").first()  # the text is read before its column is replaced
    assert row.text == "a b" and len(row.ids) == 8


def test_tokens_leave_the_transducer_before_a_long_word_ends(ranks):
    transducer = _Encoder(ranks).transducer
    state, out = transducer.start, []
    for byte in b"internationalisation" * 50:
        state, certain = transducer.step(state, byte)
        out += certain
        assert max(len(pending) for _, _, pending in state.items) < 12
    assert len(out) > 90


@settings(max_examples=200, deadline=None)
@given(st.text(), st.integers(1, 5))
def test_stream_gives_the_same_text_for_any_cuts(text, size):
    data, stream = text.encode(), Utf8Stream()
    parts = [stream.feed(data[i:i + size]) for i in range(0, len(data), size)]
    assert "".join([*parts, stream.finish()]) == text
