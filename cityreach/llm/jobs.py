"""Jobs of (spark, folder) that apply the corpus operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.llm import (
    byte_bpe, exact_dedup, jaccard_join, license_scan, line_dedup, pseudonyms, quality, secret_scan, toxicity,
)
from cityreach.llm.conversation_repair import repair, with_faults
from cityreach.llm.decontaminate import find_leaks
from cityreach.llm.digests import joined_sha256
from cityreach.session import reliable_checkpoint, small_side
from cityreach.sources.tables import read_table

# A text below this score is rejected.
LEAST_QUALITY = 0.7
# A text from this score on is toxic.
LEAST_TOXICITY = 0.5


def held_out() -> Column:
    """A quarter of all documents, by a hash of their id, whose labels no model may see."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def labelled_texts(docs: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """(doc_id, text, label) of about ``most`` documents with a label of 0 or 1, or of all if there are fewer.

    They are drawn by their ids, so the texts of all others stay where they are.
    """
    known = reliable_checkpoint(known.where("label in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi"))
    share = most / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * share))
    return docs.select("doc_id", "text").join(small_side(known), "doc_id")


def quality_weights(docs: DataFrame, labels: DataFrame):
    """A quality model from the labelled documents that aren't held out."""
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.train(labelled_texts(docs, known, quality.Training.most_rows))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, to choose training texts and to judge the model on the held-out rows."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_weights(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, to set attacks aside, with a fifth of all documents held out to judge the model."""
    judged = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = read_table(spark, folder, "labels").where(~judged).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.train(labelled_texts(docs, known, toxicity.Training.most_rows)))
    return scored.select("doc_id", judged.alias("held_out"), "score",
                         (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted"))


def vocabulary() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded texts, to compare tokenised corpora without moving them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = byte_bpe.encode(docs, vocabulary(), decoded="decoded")
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, folder, "documents"), n=3, percent=90)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all documents with the same characters stays, and which go."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, distance) for every benchmark item that a document holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def secret_places(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document, for a report that doesn't repeat the secrets."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s.depth == 0)

    def joined(places: Column) -> Column:
        return F.array_join(F.transform(places, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secret_scan.KINDS),
        F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document, to decide whether it may be used."""
    found = license_scan.find_notices(read_table(spark, folder, "documents"))
    exact = F.filter("places", lambda p: p.exact)

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places.getField("label"))), ",")

    starts = exact.getField("start")
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.col("places").getField("share")), F.lit(0.0)).alias("score"))


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data.

    The key is read from PSEUDONYM_KEY; without one this fails, as anyone who knows the key can undo the pseudonyms.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.replace_personal_data(docs, os.environ["PSEUDONYM_KEY"])


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document already has."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for every id in ``conversations``, with zeros where it has no turns."""
    rows = reliable_checkpoint(with_faults(turns))
    counts = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    edits, repaired = repair(rows)
    legal = F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    edits = edits.select("conv_id", (F.length("roles") - 1 - legal).cast("long").alias("illegal"), "cost", F.col("edits").alias("audit"))
    digests = joined_sha256(repaired.withColumn("line", F.concat_ws(":", "role", "text")), "conv_id", "turn", "line", "\n")
    found = conversations.join(counts, "conv_id", "left").join(edits, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
