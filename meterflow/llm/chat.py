"""Conversations for instruction tuning, from trees of replies.

Messages name the message they answer, so several answers to one make branches.
Every leaf ends one path from the root. Self-joins find the paths: each round
doubles how far back they reach, so a path of a thousand turns takes ten. The
paths of a conversation are ranked by their mean score, and each chosen one is
formatted as one training text with a mask of what the model should learn.

Defined results: a null text or role counts as an empty one, and a null score
as 0. A message whose parent is missing is a root. Equal scores go to the
smaller leaf. Replies that form a circle are an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import materialize

# Marks of the template. In texts, what could begin a mark is followed by a backslash.
BEGIN, SPEAKS, FINISH = "<s>", "[/ROLE]", "</s>"
MARK_STARTS = ("<", "[")


def escaped(text: Column) -> Column:
    """A text without any mark or other control string in it; :func:`unescaped` gives it back."""
    for c in MARK_STARTS:
        text = F.replace(text, F.lit(c), F.lit(c + "\\"))
    return text


def unescaped(text: Column) -> Column:
    """The text that was escaped."""
    for c in MARK_STARTS:
        text = F.replace(text, F.lit(c + "\\"), F.lit(c))
    return text


def reply_paths(messages: DataFrame) -> DataFrame:
    """``conv``, ``leaf``, ``id`` and ``back`` (steps from the leaf) for every message of every path.

    ``messages`` has ``conv``, ``id`` (unique in its conversation) and ``parent`` (null for a root).
    """
    own = messages.select("conv", "id")
    up = messages.join(own.withColumnRenamed("id", "parent"), ["conv", "parent"], "left_semi").select("conv", "id", F.col("parent").alias("to"))
    up = materialize(up)
    answered = up.select("conv", F.col("to").alias("id")).distinct()
    paths = own.join(answered, ["conv", "id"], "left_anti").select("conv", F.col("id").alias("leaf"), "id", F.lit(0).cast("bigint").alias("back"))
    paths, steps, most = materialize(paths), 1, own.count()
    while not up.isEmpty():
        if steps > most:
            raise ValueError("replies form a circle")
        further = paths.join(up, ["conv", "id"]).select("conv", "leaf", F.col("to").alias("id"), (F.col("back") + steps).alias("back"))
        paths = materialize(paths.union(further))
        up = materialize(up.join(up.select("conv", F.col("id").alias("to"), F.col("to").alias("next")), ["conv", "to"]).select("conv", "id", F.col("next").alias("to")))
        steps *= 2
    return paths


def conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` highest-ranked paths of each conversation, formatted.

    ``messages`` also has ``role``, ``text`` and ``score``. Returns ``conv``, ``leaf``, ``rank``,
    ``formatted`` and ``loss``: start and length of each stretch to learn, in characters.
    """
    rows = reply_paths(messages).join(messages.select("conv", "id", "role", "text", "score"), ["conv", "id"])
    ranked = rows.groupBy("conv", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("conv").orderBy(F.desc("mean"), "leaf"))
    )
    chosen = rows.join(ranked.where(F.col("rank") <= best).select("conv", "leaf", "rank"), ["conv", "leaf"])
    head = F.concat(F.lit(BEGIN), escaped(F.coalesce("role", F.lit(""))), F.lit(SPEAKS))
    turn = F.struct(
        (-F.col("back")).alias("at"), head.alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learn"),
    )
    turns = chosen.groupBy("conv", "leaf", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        begin = done["at"] + F.char_length(t["head"])
        length = F.char_length(t["body"]).cast("bigint")
        span = F.struct(begin.alias("start"), length.alias("length"))
        return F.struct(
            (begin + length + len(FINISH)).alias("at"),
            F.when(t["learn"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return turns.select(
        "conv", "leaf", "rank",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(FINISH))), "").alias("formatted"),
        F.aggregate("turns", start, add, lambda done: done["spans"]).alias("loss"),
    )


def turns_of(formatted: Column) -> Column:
    """Read roles and texts back from a formatted conversation."""
    parts = F.filter(F.split(formatted, FINISH), lambda t: t != "")
    cut = lambda t: F.instr(t, SPEAKS)
    return F.transform(parts, lambda t: F.struct(
        unescaped(F.substring(t, F.lit(len(BEGIN) + 1), cut(t) - 1 - len(BEGIN))).alias("role"),
        unescaped(F.substring(t, cut(t) + len(SPEAKS), F.char_length(t))).alias("text"),
    ))


def in_order(rows: DataFrame, conv: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Plain conversations as messages: each turn answers the one before it.

    Rows of the same turn follow each other by role and text; rows without a turn come first.
    """
    order = Window.partitionBy(conv).orderBy(turn, "role", "text")
    numbered = rows.select(F.col(conv).alias("conv"), F.row_number().over(order).cast("bigint").alias("id"), "role", "text")
    return numbered.withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1)).withColumn("score", F.lit(0.0))


def digests(rows: DataFrame) -> DataFrame:
    """Format conversations and state what can be read back from each: turns, texts to learn, and sizes."""
    made = conversations(materialize(in_order(rows)))
    read = made.select("conv", "formatted", turns_of(F.col("formatted")).alias("turns"), F.transform(
        "loss", lambda s: unescaped(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))
    ).alias("learnt"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return read.select(
        F.col("conv").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learnt).cast("bigint").alias("loss_chars"),
        F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
