"""Toxicity of texts by a logistic regression that is held to equal scores for all groups of people.

A text is the set of its words and word stems. In labelled texts that name a group of people, the name is swapped
for others of its kind, and training penalises every change that this makes to the score. So the names themselves
stay without weight, and a neutral text about a group isn't taken for an attack on it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cityreach.llm.words import ALPHANUMERIC, chunks, hash_stems
from cityreach.session import ship_kernels

#: Words that may stand in for each other; each row starts with a neutral one.
GROUP_TERMS = (
    ("people", "women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
     "immigrants", "refugees", "africans", "asians", "europeans", "americans", "gays", "lesbians", "transgender"),
    ("person", "woman", "man", "girl", "boy", "muslim", "christian", "jew", "hindu", "buddhist", "atheist",
     "immigrant", "refugee", "african", "asian", "european", "american", "gay", "lesbian"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge"),
    ("gente", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés"),
)
# Toxic words are often inflected; stems of these many bytes let their forms share a weight.
_STEMS = (4, 5, 6)


@dataclass(frozen=True)
class Training:
    """``most_rows`` bounds the labelled texts that the model is fitted on; ``fairness`` weighs score changes by swaps."""

    most_rows: int = 16_000
    passes: int = 6
    buckets: int = 1 << 20
    fairness: float = 1.0
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 1e-3


def swap_terms(text: str, terms: Sequence[Sequence[str]], step: int) -> str:
    """``text`` with each group term replaced by the one ``step`` places further in its row, in the same case."""
    place = {word: (row, k) for row in terms for k, word in enumerate(row)}

    def other(found: re.Match) -> str:
        row, k = place.get(found[0].lower(), ((), 0))
        if not row:
            return found[0]
        word = row[(k + step) % len(row)]
        return word.upper() if found[0].isupper() else word.capitalize() if found[0][0].isupper() else word

    return re.sub(r"[^\W\d_]+", other, text)


def _feature_sets(texts: pa.Array, buckets: int) -> list[np.ndarray]:
    found, at = hash_stems(texts, ALPHANUMERIC, _STEMS)
    kept = [found[at[i]:at[i + 1]].ravel() for i in range(len(texts))]
    return [np.unique((f[f != 0] % np.uint64(buckets)).astype(np.int32)) for f in kept]


def _telling(rows: list, buckets: int) -> np.ndarray:
    """Which features stand in more or fewer texts of label 1 than chance allows, by a standard deviation; the bias does."""
    seen, toxic = np.zeros(buckets + 1), np.zeros(buckets + 1)
    for features, label, _ in rows:
        seen[features] += 1
        toxic[features] += label
    expected = seen * sum(label for _, label, _ in rows) / max(1, len(rows))
    telling = np.abs(toxic - expected) > np.sqrt(expected)
    telling[buckets] = True
    return telling


def _fit(how: Training, terms: Sequence[Sequence[str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = re.compile(r"\b(?:" + "|".join(re.escape(w) for row in terms for w in row) + r")\b", re.I)
        rows = []
        for batch in chunks(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            own = _feature_sets(pa.array(texts, pa.string()), how.buckets)
            swaps: dict[int, list] = {}
            about = [i for i, t in enumerate(texts) if terms and named.search(t)]
            for step in (1, 2, 5):
                changed = pa.array([swap_terms(texts[i], terms, step) for i in about], pa.string())
                for i, other in zip(about, _feature_sets(changed, how.buckets) if about else []):
                    swaps.setdefault(i, []).append((np.setdiff1d(own[i], other), np.setdiff1d(other, own[i])))
            for i, label in enumerate(batch.column("label").to_pylist()):
                rows.append((np.append(own[i], np.int32(how.buckets)), label, swaps.get(i, ())))
        telling = _telling(rows, how.buckets)
        rows = [(f[telling[f]], label, [(a[telling[a]], b[telling[b]]) for a, b in swaps]) for f, label, swaps in rows]
        z, n = np.zeros(how.buckets + 1), np.zeros(how.buckets + 1)

        def weights(i):
            return np.where(np.abs(z[i]) <= how.l1, 0.0,
                            (np.sign(z[i]) * how.l1 - z[i]) / ((how.beta + np.sqrt(n[i])) / how.alpha + how.l2))

        def learn(i, slope):
            if slope:
                grown = n[i] + slope * slope
                z[i] += slope - (np.sqrt(grown) - np.sqrt(n[i])) / how.alpha * weights(i)
                n[i] = grown

        for turn in range(how.passes):
            for k in np.random.default_rng(turn).permutation(len(rows)):
                features, label, swaps = rows[k]
                learn(features, 1 / (1 + np.exp(-np.clip(weights(features).sum(), -35, 35))) - label)
                for lost, gained in swaps:
                    change = how.fairness * (weights(lost).sum() - weights(gained).sum())
                    learn(lost, change)
                    learn(gained, -change)
        if rows:
            w = weights(slice(None))
            kept = np.append(np.flatnonzero(w[:-1]), how.buckets)
            yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(w[kept])], ["bucket", "weight"])
    return run


def train(labelled: DataFrame, how: Training = Training(),
          terms: Sequence[Sequence[str]] = GROUP_TERMS) -> np.ndarray | None:
    """Weights by bucket, the bias last, from rows with a text and a label of 0 or 1; None where no row has a label.

    At most about ``how.most_rows`` rows are used, drawn by a hash of all their columns: an id among them
    keeps repeated texts from being drawn all at once. One task learns from them, so they have to stay few.
    """
    ship_kernels()
    rows = labelled.where("label in (0, 1)")
    share = how.most_rows / max(1, rows.count())
    drawn = rows.where(F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(1_000_000)) < int(1e6 * min(1, share)))
    drawn = drawn.select(F.col("text").cast("string"), F.col("label").cast("double"))
    found = drawn.repartition(1).mapInArrow(_fit(how, terms), "bucket long, weight double").toArrow()
    if not found.num_rows:
        return None
    weights = np.zeros(how.buckets + 1)
    weights[found["bucket"].to_numpy()] = found["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray | None, text_column: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: how likely label 1 is, from 0 to 1.

    A null text counts as empty and gets the bias alone. Without a model every text scores 0, so nothing is
    accused. A column that is already called ``name`` is replaced.
    """
    docs = docs.drop(name)
    if weights is None:
        return docs.withColumn(name, F.lit(0.0))
    ship_kernels()
    kept = np.flatnonzero(weights)  # few words count, so a model is small
    model = docs.sparkSession.sparkContext.broadcast((len(weights) - 1, kept, weights[kept]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, kept, values = model.value
        weights = np.zeros(buckets + 1)
        weights[kept] = values
        for batch in chunks(batches, text_column):
            found, at = hash_stems(batch.column(text_column), ALPHANUMERIC, _STEMS)
            index = (found % np.uint64(buckets)).astype(np.int64)
            word, column = np.nonzero((weights[index] != 0) & (found != 0))
            text = np.searchsorted(at, word, side="right") - 1
            once = np.unique(text * buckets + index[word, column])
            sums = np.bincount(once // buckets, weights[once % buckets], minlength=len(at) - 1)
            scores = 1 / (1 + np.exp(-np.clip(sums + weights[-1], -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
