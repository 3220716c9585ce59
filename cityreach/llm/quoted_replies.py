"""Conversations in reply order, from messages that quote each other. Spark expressions only.

Quoted lines begin with one '>' for each level. Their hashes are joined with the hashes of the lines that
other messages of the conversation wrote themselves; the message that most of a reply's quotes stem from is
the one it answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreach.session import reliable_checkpoint

_MARKS = r"^(\s*>)+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _normal_hash(line: Column) -> Column:
    """Equal for lines that differ in case, white space and quotation marks; null without letters or digits."""
    text = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))
    return F.when(text.rlike(r"[\p{L}\p{N}]"), F.xxhash64(text))


def _roots(answers: DataFrame) -> DataFrame:
    """(conversation, turn, thread): the first turn of the chain of replies that each turn belongs to."""
    found = reliable_checkpoint(answers.select(
        "conversation", "turn", F.col("reply_to").alias("thread"), F.lit(True).alias("moved")))
    while not found.where("moved").isEmpty():
        above = found.select("conversation", F.col("turn").alias("thread"), F.col("thread").alias("above"))
        step = found.where("moved").join(above, ["conversation", "thread"], "left").select(
            "conversation", "turn", F.coalesce("above", "thread").alias("thread"), F.col("above").isNotNull().alias("moved"))
        found = reliable_checkpoint(found.where("not moved").unionByName(step))
    return found.drop("moved")


def order_replies(messages: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                  role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per message: its ids, thread, reply_to, quoted_turns, role, text without quotes, and chat.

    ``reply_to`` is the earlier turn that most of the lines quoted at the first level stem from, of equals the
    latest; null where nothing is quoted or found. A line belongs to the first turn that wrote it.
    ``quoted_turns`` lists the turns quoted at any level. ``thread`` is the first turn of the chain of replies.
    Sorted by conversation, thread and turn, every reply follows what it answers, and the ``chat`` columns
    one after another are the conversation: a line with the role, then the text. Null text counts as empty, a null role as
    user. Messages without a conversation or turn answer nothing. Other columns are ignored.
    """
    rows = messages.select(
        F.col(conversation_column).alias("conversation"), F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit("user")).alias("role"),
        F.split(F.coalesce(F.col(text_column).cast("string"), F.lit("")), r"\r?\n", -1).alias("lines"))

    # the hashes of a message's lines; its own text stays behind
    lines = rows.select("conversation", "turn", F.explode("lines").alias("line")).select(
        "conversation", "turn", _level(F.col("line")).alias("level"), _normal_hash(F.col("line")).alias("hash"))
    lines = lines.where("hash is not null and turn is not null")
    written = lines.where("level = 0").groupBy("conversation", "hash").agg(F.min("turn").alias("source"))
    quoted = (lines.where("level > 0").groupBy("conversation", "turn", "hash").agg(F.min("level").alias("level"))
              .join(written, ["conversation", "hash"]).where("source < turn"))
    votes = quoted.groupBy("conversation", "turn", "source").agg(F.count(F.when(F.col("level") == 1, 1)).alias("direct"))
    answers = reliable_checkpoint(votes.groupBy("conversation", "turn").agg(
        F.max(F.when(F.col("direct") > 0, F.struct("direct", "source"))).getField("source").alias("reply_to"),
        F.array_sort(F.collect_set("source")).alias("quoted_turns")))
    threads = _roots(answers.where("reply_to is not null"))

    own = F.array_join(F.filter("lines", lambda line: _level(line) == 0), "\n")
    own = F.regexp_replace(own, r"^\s+|\s+$", "")
    return (rows.select("conversation", "turn", "role", own.alias("text"))
            .join(answers, ["conversation", "turn"], "left").join(threads, ["conversation", "turn"], "left")
            .select(F.col("conversation").alias(conversation_column), F.coalesce("thread", "turn").alias("thread"),
                    F.col("turn").alias(turn_column), "reply_to",
                    F.coalesce("quoted_turns", F.array().cast("array<bigint>")).alias("quoted_turns"),
                    F.col("role").alias(role_column), F.col("text").alias(text_column),
                    F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n")).alias("chat")))
