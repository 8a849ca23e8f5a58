"""Search over drive documents: questions in plain words, ranked by BM25."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.topk import top_k_per_group
from touchline.plans.plays import drive_documents
from touchline.session import new_run_dir

QUESTIONS = ("deep pass to the right for a touchdown", "blocked field goal", "two-point conversion attempt fails",
             "punts after a false start penalty")
K1, B = 1.2, 0.75


def search_documents(documents: DataFrame, key: Sequence[str], questions: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` documents (``key`` columns and ``doc_text``) that fit each question best: ``question`` from 1,
    ``rank``, the key and ``score``.

    Terms are runs of letters and digits without regard to case.  Only the length of a document and its
    counts of the asked terms are kept, so one pass over the texts serves all questions and no text is
    shuffled."""
    asked = [list(dict.fromkeys(w.lower() for w in re.findall(r"[^\W_]+", q))) for q in questions]
    terms = list(dict.fromkeys(t for words in asked for t in words))
    words = F.transform(F.regexp_extract_all("doc_text", F.lit(r"([\p{L}\p{Nd}]+)")), lambda w: F.lower(w))
    split = documents.select(*key, words.alias("words"))

    def count_of(term: str) -> Column:
        return F.size(F.filter("words", lambda w: w == F.lit(term)))

    counted = split.select(*key, F.size("words").alias("length"), *[count_of(t).alias(f"n{i}") for i, t in enumerate(terms)])
    spark, path = documents.sparkSession, new_run_dir(documents.sparkSession, "search")
    counted.write.parquet(path)
    counted = spark.read.schema(counted.schema).parquet(path)
    total = counted.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("length"), *[
        F.count_if(F.col(f"n{i}") > 0).alias(f"n{i}") for i in range(len(terms))]).first()

    def weight(term: str) -> Column:
        at = f"n{terms.index(term)}"
        rarity = math.log(1 + (total["documents"] - total[at] + 0.5) / (total[at] + 0.5))
        norm = K1 * (1 - B + B * F.col("length") / (total["length"] or 1.0))
        return F.when(F.col(at) > 0, rarity * F.col(at) * (K1 + 1) / (F.col(at) + norm)).otherwise(0.0)

    scores = F.array(*[F.struct(F.lit(i).alias("question"), F.round(reduce(Column.__add__, map(weight, words), F.lit(0.0)), 6)
                                .alias("score")) for i, words in enumerate(asked, 1)])
    found = counted.select(*key, F.inline(scores)).filter(F.col("score") > 0)
    order = [F.col("score").desc(), *[F.col(c).asc_nulls_last() for c in key]]
    return top_k_per_group(found, ["question"], order, k).select("question", "rank", *key, "score")


def drive_search(spark: SparkSession, tables_dir: str, questions: Sequence[str] = QUESTIONS, k: int = 10) -> DataFrame:
    """The ten drives whose documents answer each question best."""
    return search_documents(drive_documents(spark, tables_dir), ["game_id", "drive"], questions, k)
