"""Removal of boilerplate lines: lines that many distinct sites carry.

The sites of every line are counted by HyperLogLog sketches, one per line hash, which merge by
aggregation. Where the estimate is near the threshold, the sites are counted exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.staging import staged

SKETCH_LOG2 = 12
WHITE_SPACE = " \t\r\v\f\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
NEAR = 0.1  # six standard errors of a sketch with 2^12 registers


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and outer white space; null for blank lines, which only set text apart."""
    plain = F.lower(F.trim(line, F.lit(WHITE_SPACE)))
    return F.when(plain.rlike(r"(?U)\S"), F.xxhash64(plain))


def widespread_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """Line hashes on at least `min_sites` distinct sites, with the smallest doc_id (`home`) that has them."""
    sketches = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2))).alias("sites"), F.min("doc_id").alias("home"))
    likely = staged(sketches.where(F.col("sites") >= min_sites * (1 - NEAR)))
    near = likely.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = occurrences.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact"))
    return likely.join(exact, "line", "left").where(F.coalesce("exact", "sites") >= min_sites).select("line", "home")


def without_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """The given rows with boilerplate lines taken out of `text`; all other columns stay.

    A line is boilerplate if it is not blank and at least `min_sites` distinct values of `source` have it,
    however short it is. The document with the smallest doc_id keeps its lines, so text that was copied
    from site to site survives once.
    Rows are never dropped: a text of nothing but boilerplate becomes empty. Null and empty texts stay
    as they are; a null source is no site; rows without doc_id keep a line only if no row with a
    doc_id has it. Repeated rows are treated alike. `n_chars`, where present, is counted anew for
    changed texts."""
    # A site's name is never empty, as the sketches would leave out an empty text.
    lines = docs.select("doc_id", F.concat(F.lit("="), "source").alias("site"), F.explode(F.array_distinct(
        F.transform(F.split("text", "\n"), _line_hash))).alias("line")).where("line is not null")
    occurrences = staged(lines)
    found = staged(widespread_lines(occurrences, min_sites))
    extra = occurrences.join(found, "line").where(~F.col("doc_id").eqNullSafe(F.col("home"))).groupBy(
        F.col("doc_id").alias("of")).agg(F.collect_set("line").alias("extra")).hint("merge")  # has no size bound, so never broadcast
    row = docs.select(F.struct("*").alias("row")).join(extra, F.col("row.doc_id").eqNullSafe(F.col("of")), "left")
    text = F.array_join(F.filter(F.split("row.text", "\n"), lambda x: ~F.coalesce(
        F.array_contains("extra", _line_hash(x)), F.lit(False))), "\n")
    row = row.withColumn("clean", F.when(F.col("extra").isNull(), F.col("row.text")).otherwise(text))
    kinds = dict(docs.dtypes)
    changed = {"text": F.col("clean")}
    if "n_chars" in kinds:
        changed["n_chars"] = F.when(F.col("extra").isNull(), F.col("row.n_chars")).otherwise(
            F.char_length("clean").cast(kinds["n_chars"]))
    return row.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sites share."""
    return without_boilerplate(spark.read.parquet(f"{tables_dir}/documents.parquet"))
