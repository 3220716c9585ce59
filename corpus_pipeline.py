"""From raw documents to token ids: five stages, each over all that the one before it kept.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from ``folder``. Every stage takes (spark, docs, folder);
its result is written to the shared checkpoint folder and read again, so a lost executor costs one stage at most.
Only the last stage's result stays there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.llm import byte_bpe, quality
from cityreach.llm.decontaminate import find_leaks
from cityreach.llm.jaccard_join import similar_groups
from cityreach.llm.jobs import LEAST_QUALITY, quality_weights, vocabulary
from cityreach.llm.line_dedup import drop_repeated_lines
from cityreach.session import remove_scratch, scratch_path
from cityreach.sources.tables import read_table


def _free(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` is called so."""
    while name.lower() in [c.lower() for c in docs.columns]:
        name = "_" + name
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model rejects; null and empty texts get the score of an empty text."""
    weights = quality_weights(docs, read_table(spark, folder, "labels"))
    score = _free(docs, "score")
    return quality.score(docs, weights, name=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that an earlier document has, and documents of which nothing is left by that."""
    dropped = _free(docs, "dropped")
    left = drop_repeated_lines(docs, name=dropped)
    left = left.where((F.col(dropped) == 0) | F.col("text").rlike(r"\S")).drop(dropped)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares 80 % of its five-word shingles.

    Rows that repeat an id that stays, and rows without an id, stay.
    """
    groups = similar_groups(docs, n=5, percent=80)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = _free(docs, "leaks")
    found = find_leaks(docs, read_table(spark, folder, "benchmark"), name=leaks)
    return found.where(F.size(leaks) == 0).drop(leaks)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts, 4 bytes each; a text that they don't decode to would raise an error."""
    decoded = _free(docs, "decoded")
    tokens = byte_bpe.encode(docs, vocabulary(), decoded=decoded)
    same = F.col(decoded) == F.coalesce("text", F.lit(""))
    checked = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("token ids don't decode to their text")))
    return tokens.select(*[c for c in docs.columns if c not in ("text", "ids", "n_tokens")],
                         (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), checked.alias("ids"))


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_lines),
    ("similar", keep_one_of_similar),
    ("leaks", drop_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs, last = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if last:  # what this run wrote for the stage before is no longer read
            remove_scratch(spark, last)
        last = path
    return docs
