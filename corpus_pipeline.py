"""A training corpus from raw documents: reject poor texts, remove boilerplate, keep one of each group
of near-duplicates, drop documents with benchmark items, and encode what is left.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Each stage is written as Parquet and read again by the next."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.bpe import Vocabulary, decode_documents, encode_documents
from touchline.llm.decontaminate import contaminated
from touchline.llm.line_dedup import without_boilerplate
from touchline.llm.quality import good_documents, held_out, train
from touchline.llm.simhash import near_duplicates
from touchline.llm.staging import staged


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts. It learns from labelled rows of the whole collection.
    Null texts are judged as empty ones; missing ids and repeated rows do not matter."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return good_documents(docs, train(docs, labels))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sites share. Null texts, missing ids and repeated rows stay."""
    return without_boilerplate(docs)


def identity() -> Column:
    """What tells documents apart: the doc_id and a 128-bit hash of the text, either of which may be missing.
    In their order, rows without doc_id come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.coalesce(F.md5("text"), F.lit("")).alias("text"))


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows whose `identity` is not among the only column of `gone`. The join sorts, as `gone` has no size bound."""
    whole = docs.select(F.struct("*").alias("row"), identity().alias("is"))
    return whole.join(gone.toDF("gone").hint("merge"), F.col("is") == F.col("gone"), "left_anti").select("row.*")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id.

    Different texts under one doc_id, or under none, are different documents; rows that repeat both doc_id and
    text are one document and stay once. Documents without any word form one group."""
    groups = near_duplicates(docs.select(identity().alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    once = docs.select(F.struct("*").alias("row"), identity().alias("is")).dropDuplicates(["is"]).select("row.*")
    return without(once, groups.where("doc_id != component_id").select("doc_id"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item. Repeated rows stay, and others under the doc_id of a
    document that goes, or under none, stay as well."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contaminated(docs.select(identity().alias("doc_id"), "text"), items).select("doc_id")
    return without(docs, staged(found))


def bpe_encoding_and_decoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids (little-endian unsigned 32-bit numbers), their number, and the digest of the
    text decoded from them, by which a reader of the corpus can check its own decoder."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    decoded = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", simhash_near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("BPE encoding and decoding", bpe_encoding_and_decoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
