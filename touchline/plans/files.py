"""File tools as Spark jobs over the crawl of the project's folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import files as FO
from touchline.sources.tables import RawTables

RAW_PREFIX = "data/raw/"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RawTables(spark, tables_dir).project_files


def raw_zone_usage_df(files: DataFrame) -> DataFrame:
    rel = FO.relative_path(F.col("path"))
    raw = (files.select("path", "modified_at", "size_bytes", rel.alias("rel"))
           .filter(F.col("rel").startswith(RAW_PREFIX))
           .withColumn("dataset", F.element_at(F.split(F.col("rel"), "/"), 3)))
    per_path = (raw.groupBy("path", "dataset")
                .agg(F.max(F.struct("modified_at", "size_bytes")).alias("v"))
                .select("dataset", F.col("v.size_bytes").alias("bytes")))
    return (per_path.rollup("dataset")
            .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes")))


def raw_zone_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per raw-zone dataset folder, plus a total row (dataset NULL)."""
    return raw_zone_usage_df(_files(spark, tables_dir))


def file_index_df(files: DataFrame) -> DataFrame:
    binary = FO.is_binary(F.col("content"))
    sensitive = FO.is_sensitive_name(F.col("path"))
    derived = files.select(
        "path", "modified_at", F.octet_length("content").cast("bigint").alias("size_bytes"),
        FO.sha256_hex(F.col("content")).alias("sha256"), binary.alias("is_binary"),
        (~binary & ~sensitive).alias("included"),
        F.when(sensitive & ~binary, F.lit("sensitive_file: content omitted (metadata only)")).otherwise("")
        .alias("note"))
    return derived.distinct()


def file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled file with size, SHA-256, a binary flag and whether it may be shown."""
    return file_index_df(_files(spark, tables_dir))


def filter_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled path is excluded by directory names or file globs."""
    paths = _files(spark, tables_dir).select("path").distinct()
    rel = FO.relative_path(F.col("path"))
    return paths.select("path", rel.alias("relative_path"), FO.excluded(rel).alias("excluded"))


def classify_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and purpose of each crawled path from the first matching rule."""
    paths = _files(spark, tables_dir).select("path").distinct()
    cat, purpose = FO.classify(FO.relative_path(F.col("path")))
    return paths.select("path", cat.alias("category"), purpose.alias("purpose"))


def decode_text_df(files: DataFrame, max_bytes: int | None = 1_000_000) -> DataFrame:
    data, note = FO.cut_bytes(F.col("content"), max_bytes)
    cut = files.select("path", "modified_at", data.alias("data"), note.alias("note"))
    encoding, text = FO.decoded_text(F.col("data"))
    return cut.select("path", "modified_at", encoding.alias("encoding"), text.alias("text"), "note").distinct()


def decode_text(spark: SparkSession, tables_dir: str, max_bytes: int = 1_000_000) -> DataFrame:
    """Each file's bytes as text within a byte budget: UTF-8, else cp1252, else Latin-1."""
    return decode_text_df(_files(spark, tables_dir), max_bytes)


def redact_secrets_df(files: DataFrame) -> DataFrame:
    text_files = files.filter(~FO.is_binary(F.col("content")))
    _, text = FO.decoded_text(F.col("content"))
    decoded = text_files.select("path", "modified_at", text.alias("text"))
    red = FO.redact(F.col("text"))
    return (decoded.select("path", "modified_at", red.alias("redacted_text"),
                           (red != F.col("text")).alias("changed")).distinct())


def redact_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text files with secret values masked, and whether anything changed."""
    return redact_secrets_df(_files(spark, tables_dir))


def source_manifest_df(files: DataFrame) -> DataFrame:
    rel = FO.relative_path(F.col("path"))
    parts = F.split(rel, "/")
    landed = files.filter(rel.startswith(RAW_PREFIX))
    return landed.select(
        F.col("path").alias("local_path"), F.element_at(parts, 3).alias("source"),
        F.element_at(parts, 4).alias("dataset"), F.col("modified_at").alias("retrieved_at"),
        FO.sha256_hex(F.col("content")).alias("sha256"),
        F.octet_length("content").cast("bigint").alias("size_bytes")).distinct()


def source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provenance row (digest and size) for every landed raw file."""
    return source_manifest_df(_files(spark, tables_dir))
