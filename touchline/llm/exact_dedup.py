"""Exact duplicates by most-significant-digit radix partitioning.

Texts are split into groups by their first bytes, groups by the bytes that follow, and so on,
until a group holds one text or its texts have ended. Equality is decided on the bytes
themselves; no digest takes part."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.staging import staged

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16


def exact_duplicates(docs: DataFrame, first_bytes: int = FIRST_DIGIT_BYTES, growth: int = DIGIT_GROWTH) -> DataFrame:
    """One row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`.

    Rows with identical texts form a group; the largest doc_id stays. A null text counts as empty.
    Rows that repeat the staying doc_id are all marked `kept`, as nothing tells them apart. Rows
    without doc_id count in `group_size` and stay only if their group has no doc_id at all.

    A digit is `first_bytes` wide and grows by `growth` from pass to pass, so the passes grow with the
    logarithm of the longest repeated text. The number of bytes left is part of the digit. Groups are
    counted with a combine before the shuffle and joined back to their rows, so a group with a third of
    all rows is never gathered in one task. Only rows of groups still open carry their remaining bytes
    into the next pass."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.lit(0).cast("long").alias("part"), text.cast("binary").alias("rest"))
    done, width = [], first_bytes
    while True:
        rows = rows.withColumn("left", F.octet_length("rest")).withColumn("digit", F.substring("rest", 1, width))
        digits = ["part", "left", "digit"]
        shared = rows.groupBy(*digits).agg(F.max("doc_id").alias("keep"), F.count("*").alias("size")).where("size > 1")
        groups = staged(shared.withColumn("next", F.monotonically_increasing_id()))
        is_open = F.col("size").isNotNull() & (F.col("left") > width)
        split = staged(rows.join(groups.hint("merge"), digits, "left").select(  # groups have no size bound, so never broadcast
            "doc_id", "text_sha256",
            F.when(is_open, F.col("next")).alias("part"),
            F.when(is_open, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
            F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep")).alias("keep_id"),
            F.coalesce("size", F.lit(1)).cast("long").alias("group_size")))
        done.append(split.where("part is null").select("doc_id", "keep_id", "group_size", "text_sha256"))
        if groups.where(F.col("left") > width).isEmpty():
            break
        rows = split.where("part is not null").select("doc_id", "text_sha256", "part", "rest")
        width *= growth
    return reduce(DataFrame.union, done).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
