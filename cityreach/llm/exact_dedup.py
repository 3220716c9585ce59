"""Exact duplicates by content hash, told apart from hash collisions by their bytes. Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreach.session import reliable_checkpoint, small_side

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """128 bits of a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     fingerprint: Callable[[Column], Column] = content_hash) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``, dropped ones too.

    Texts are equal when the same characters remain without ASCII white space; null counts as empty, and
    empty texts are equal. Of equal texts the one with the most characters stays, then the smallest id;
    a null id stays only where no row of the group has an id. Rows that repeat the kept id are all kept.
    Ids are integers. Other columns are ignored.

    Hashes are counted first, so only texts whose hash repeats are compared. Those are grouped by their
    bytes, which Spark reduces in each task before any text moves: a text that fills a third of the table
    travels once per task.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"),
                       F.regexp_replace(text, WHITE_SPACE, "").alias("packed"))
    rows = rows.select("id", F.char_length("text").alias("chars"), "packed", fingerprint(F.col("packed")).alias("hash"))

    repeated = small_side(rows.groupBy("hash").count().where("count > 1").select("hash"))
    groups = rows.join(repeated, "hash", "left_semi").groupBy("hash", "packed").agg(
        F.count("*").alias("size"),
        F.max(F.struct("chars", F.col("id").isNotNull(), (-F.col("id")).alias("id"))).alias("best"))
    groups = groups.select("hash", "packed", "size", (-F.col("best.id")).alias("keep"))
    by_hash = reliable_checkpoint(groups.groupBy("hash").agg(
        F.count("*").alias("texts"), F.first("size").alias("size"), F.first("keep").alias("keep")))

    digest = F.sha2("packed", 256).alias("digest")
    found = rows.select("id", "hash", digest).join(by_hash, "hash", "left")
    collided = by_hash.where("texts > 1").select("hash")
    if not collided.isEmpty():
        apart = rows.join(collided, "hash", "left_semi")
        found = found.where("texts is null or texts = 1").select("id", "digest", "size", "keep").unionByName(
            apart.join(groups.join(collided, "hash", "left_semi"), ["hash", "packed"])
            .select("id", digest, "size", "keep"))
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return found.select(F.col("id").alias(id_column), keep.alias("keep_id"),
                        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))
