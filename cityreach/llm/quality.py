"""Text quality by logistic regression over hashed word n-grams, trained with follow-the-regularised-leader.

Words are runs of letters and digits or runs of other signs. A text is the sparse vector of the shares
that each hashed word and word pair has in it, with one entry for all words that repeat at once; its score is the logistic of that vector's dot product with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cityreach.llm.words import chunks, hash_words, mix, ngrams
from cityreach.session import ship_kernels

_BYTES = np.arange(256)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_WORD = (_BYTES >= 0x80) | np.array([chr(b).isalnum() for b in range(256)])
_KINDS = np.where(_SPACE, 0, np.where(_WORD, 1, 2)).astype(np.uint8)
_REPEATED = np.uint64(1)
_CODES = np.where(_SPACE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64)))


@dataclass(frozen=True)
class Training:
    """``most_rows`` bounds the labelled texts that a model is fitted on; ``shards`` learn side by side."""

    most_rows: int = 20_000
    shards: int = 8
    passes: int = 4
    buckets: int = 1 << 18
    alpha: float = 20.0
    beta: float = 1.0
    l1: float = 1e-4
    l2: float = 1e-4


def _features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, text by text, and where each text's begin."""
    words = hash_words(texts, _CODES, _KINDS)
    pairs = np.concatenate((ngrams(words.hashes, 2), np.zeros(min(1, len(words.hashes)), np.uint64)))
    last = words.at[1:][words.at[1:] > words.at[:-1]] - 1
    pairs[last] = words.hashes[last]  # a text's last word has no pair and counts twice
    text = np.repeat(np.arange(len(texts)), np.diff(words.at))
    for gap in (1, 2):  # pairs that come back to a word of their text at once are one and the same feature
        pairs[:-gap][(words.hashes[gap:] == words.hashes[:-gap]) & (text[gap:] == text[:-gap])] = _REPEATED
    both = np.stack((words.hashes, pairs), axis=1).ravel()
    return (both % np.uint64(buckets)).astype(np.int64), words.at * 2


def _fit(how: Training):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in chunks(batches, "text"):
            found, at = _features(batch.column("text"), how.buckets)
            for i, label in enumerate(batch.column("label").to_pylist()):
                index, counts = np.unique(found[at[i]:at[i + 1]], return_counts=True)
                rows.append((np.append(index, how.buckets), np.append(counts / max(1, counts.sum()), 1.0), label))
        z, n = np.zeros(how.buckets + 1), np.zeros(how.buckets + 1)

        def weights(i):
            return np.where(np.abs(z[i]) <= how.l1, 0.0,
                            (np.sign(z[i]) * how.l1 - z[i]) / ((how.beta + np.sqrt(n[i])) / how.alpha + how.l2))

        for turn in range(how.passes):
            for k in np.random.default_rng(turn).permutation(len(rows)):
                index, value, label = rows[k]
                w = weights(index)
                slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
                grown = n[index] + slope * slope
                z[index] += slope - (np.sqrt(grown) - np.sqrt(n[index])) / how.alpha * w
                n[index] = grown
        if rows:
            w = weights(slice(None))
            kept = np.append(np.flatnonzero(w[:-1]), how.buckets)
            yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(w[kept])], ["bucket", "weight"])
    return run


def train(labelled: DataFrame, how: Training = Training()) -> np.ndarray | None:
    """Weights by bucket, the bias last, from rows (text, label 0 or 1); None where no row has a label.

    At most about ``how.most_rows`` rows are used, drawn by a hash of all their columns: an id among them keeps
    repeated texts from being drawn all at once. Each shard learns from
    its share, and the mean of the shards' weights is the model: buckets + 1 numbers, whatever the input.
    """
    ship_kernels()
    rows = labelled.select(F.xxhash64(*[F.col(f"`{c}`") for c in labelled.columns]).alias("draw"),
                           F.col("text").cast("string"), F.col("label").cast("double")).where("label in (0, 1)")
    total = rows.count()
    drawn = rows.where(F.pmod("draw", F.lit(1_000_000)) < int(1e6 * min(1, how.most_rows / max(1, total))))
    learned = (drawn.repartition(how.shards, F.xxhash64("draw", F.lit(1))).select("text", "label")
               .mapInArrow(_fit(how), "bucket long, weight double"))
    found = learned.groupBy("bucket").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).toArrow()
    if not found.num_rows:
        return None
    weights = np.zeros(how.buckets + 1)
    weights[found["bucket"].to_numpy()] = found["weight"].to_numpy()
    return weights / max(found["n"].to_numpy())


def score(docs: DataFrame, weights: np.ndarray | None, text_column: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: how likely label 1 is, from 0 to 1.

    A null text counts as empty and gets the bias alone. Without a model every text scores 1, so nothing is
    rejected. A column that is already called ``name`` is replaced.
    """
    docs = docs.drop(name)
    if weights is None:
        return docs.withColumn(name, F.lit(1.0))
    ship_kernels()
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        for batch in chunks(batches, text_column):
            found, at = _features(batch.column(text_column), len(weights) - 1)
            # each text is summed by itself, so that equal texts have equal scores to the last bit
            sums = np.add.reduceat(np.append(weights[found], 0.0), at[:-1])
            mean = np.where(at[1:] > at[:-1], sums, 0.0) / np.maximum(1, np.diff(at))
            scores = 1 / (1 + np.exp(-np.clip(mean + weights[-1], -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
