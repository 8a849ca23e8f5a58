"""Chat formatting: conversations as training texts with a loss mask, in Spark expressions only.

    <|im_start|>user<|im_sep|>first text<|im_next|>second text<|im_end|><|im_start|>assistant...

Adjacent turns of one role share a block; `<|im_next|>` keeps their boundary. Control strings that
occur inside roles or texts are broken up by a backslash, and backslashes are doubled, so that a
reader gets back exactly what went in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
# First characters of control strings: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST]
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: `conv_id`, `text` and `segments`.

    `segments` are the pieces of `text` in order, each with a flag `loss` that is true for the texts of
    `loss_role`, and for nothing else. Turns are ordered by `turn` (null first), ties by role and text;
    repeated rows stay. Null roles and texts count as empty. Rows without conv_id form one conversation.
    A conversation is one output value, so its size is bounded by what a text column can hold."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def lead(turn: Column, i: Column) -> Column:
        begin = F.concat(F.lit(START), escape(turn["role"]), F.lit(SEP))
        return F.when(i == 0, begin).when(F.get("turns", i - 1)["role"] == turn["role"], F.lit(NEXT)).otherwise(
            F.concat(F.lit(END), begin))

    pieces = F.flatten(F.transform("turns", lambda t, i: F.array(
        F.struct(lead(t, i).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == loss_role).alias("loss")))))
    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return ordered.select("conv_id", F.concat(pieces, end).alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"), "segments")


def read_turns(text: Column) -> Column:
    """The turns (`role`, `text`) of a formatted conversation."""
    blocks = F.filter(F.split(text, r"\Q" + END + r"\E"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(START) + 1)), r"\Q" + SEP + r"\E")
        return F.transform(F.split(F.get(parts, F.lit(1)), r"\Q" + NEXT + r"\E"), lambda x: F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(x).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and digests what a reader gets back from the result: per conversation its
    turns, the text under the loss mask and the length of the formatted text."""
    line = F.lit("\n")
    read = format_conversations(turns).withColumn("turns", read_turns(F.col("text"))).withColumn("learned", F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))
