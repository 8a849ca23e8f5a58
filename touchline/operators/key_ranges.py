"""Change counts that read only what changed, through digests of key ranges.

A range holds the rows whose keys begin with the same value, such as the plays of one game.  Its digest is
stored with each published version.  When the next version comes, only ranges whose digests differ are read
and compared row by row, so the cost of a comparison follows the changes and not the size of the table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.changes import change_counts, row_digest

DIGESTS = ("digest_a", "digest_b")
COUNTS = ("incoming_rows", "existing_rows", "inserted", "updated", "deleted", "duplicate_keys")


def range_digests(rows: DataFrame, key_cols: Sequence[str], compare_cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per value of the first key column (and of ``by``): `range_start`, `row_count`, `repeated_keys` and a
    digest of the rows, which their order does not change.

    The digest is a pair of sums over 64-bit hashes, so rows combine before each shuffle and a large range
    never gathers in one task."""
    hashed = rows.select(*by, F.col(f"`{key_cols[0]}`").alias("range_start"), F.struct(*[F.col(f"`{c}`") for c in key_cols]).alias("__key"),
                         row_digest(sorted({*key_cols, *compare_cols})).alias("__digest"))
    per_key = hashed.groupBy(*by, "range_start", "__key").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.xxhash64(F.lit(name), "__digest").cast("decimal(20,0)")).alias(name) for name in DIGESTS])
    return per_key.groupBy(*by, "range_start").agg(
        F.sum("n").alias("row_count"), F.count_if(F.col("n") > 1).alias("repeated_keys"),
        *[F.sum(name).cast("decimal(38,0)").alias(name) for name in DIGESTS])


def compare_ranges(incoming: DataFrame, existing: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per range the rows of both sides and whether it `changed`.  A range with repeated keys always counts as changed,
    as its rows have to be compared in pairs."""
    sides = incoming.withColumn("incoming", F.lit(True)).unionByName(existing.withColumn("incoming", F.lit(False)))
    differs = reduce(or_, [F.min(c) != F.max(c) for c in ("row_count", *DIGESTS)])
    return sides.groupBy(*by, "range_start").agg(
        F.sum(F.when(F.col("incoming"), F.col("row_count")).otherwise(0)).alias("incoming_rows"),
        F.sum(F.when(F.col("incoming"), 0).otherwise(F.col("row_count"))).alias("existing_rows"),
        ((F.count(F.lit(1)) < 2) | (F.sum("repeated_keys") > 0) | differs).alias("changed"))


def changed_spans(compared: DataFrame, start_col: str, by: Sequence[str] = (), spans: int = 64) -> Column | None:
    """A condition that holds for every row of a changed range and for few others; None if nothing changed.

    Neighbouring changed ranges join into about ``spans`` spans, whatever their number, so the condition stays
    small and Parquet can skip row groups by it.  The first key column is a text or a number."""
    placed = compared.filter("changed").repartitionByRange(spans, *by, "range_start").withColumn("span", F.spark_partition_id())
    found = placed.groupBy(*by, "span").agg(F.min("range_start").alias("first"), F.max("range_start").alias("last"),
                                            F.bool_or(F.col("range_start").isNull()).alias("has_null")).collect()
    start = F.col(f"`{start_col}`")

    def within(span) -> Column:
        inside = F.lit(False) if span["first"] is None else start.between(span["first"], span["last"])
        if span.has_null:
            inside = inside | start.isNull()
        return reduce(lambda cond, c: cond & F.col(c).eqNullSafe(F.lit(span[c])), by, inside)

    return reduce(or_, map(within, found)) if found else None


def new_rows_by_range(ranges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The result of `change_counts` where nothing exists yet, from the `range_digests` of the incoming rows alone."""
    rows, repeated = (F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in ("row_count", "repeated_keys"))
    found = {"incoming_rows": rows, "inserted": rows, "duplicate_keys": repeated}
    return ranges.groupBy(*by).agg(*[found.get(c, F.lit(0).cast("bigint")).alias(c) for c in COUNTS])


def change_counts_by_range(incoming: DataFrame, existing: DataFrame, key_cols: Sequence[str], compare_cols: Sequence[str],
                           incoming_ranges: DataFrame, existing_ranges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The result of `change_counts`, with the rows of changed ranges alone read from both sides.

    The ranges are the `range_digests` of the two sides under the same key and ``by``.  If they were taken over other
    columns than now, all digests differ and everything is compared."""
    compared = compare_ranges(incoming_ranges, existing_ranges, by)
    rows = compared.select(*by, "incoming_rows", "existing_rows", *[F.lit(0).cast("bigint").alias(c) for c in COUNTS[2:]])
    where = changed_spans(compared, key_cols[0], by)
    if where is not None:
        changes = change_counts(incoming.filter(where), existing.filter(where), key_cols, compare_cols, by)
        rows = rows.unionByName(changes.withColumns({c: F.lit(0).cast("bigint") for c in COUNTS[:2]}))
    return rows.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS])
