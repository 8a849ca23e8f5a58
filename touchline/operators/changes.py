"""Change detection between two snapshots of a keyed table, and row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARK = "<NULL>"
FINGERPRINT_SEP = "§"


def row_digest(cols: Sequence[str]) -> Column:
    """Digest of a row's values that tells NULL from empty text and keeps microseconds.

    ``to_json`` writes every field with its name (NULL as ``null``), so values with the
    delimiter in them cannot collide the way a delimited text can."""
    body = F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]),
                     {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                      "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return F.md5(body)


def fingerprint(cols: Sequence[str]) -> Column:
    """MD5 (lower-case hex) of the values as text joined by '§', NULL written '<NULL>'."""
    parts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_MARK)) for c in cols]
    return F.md5(F.concat_ws(FINGERPRINT_SEP, *parts))


def change_counts(incoming: DataFrame, existing: DataFrame | None, key_cols: Sequence[str],
                  compare_cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row (per value of the ``by`` columns): incoming_rows, existing_rows, inserted,
    updated, deleted, duplicate_keys.

    * inserted: incoming rows whose key has no existing row;
    * updated: (incoming, existing) pairs with equal key and any differing value, so
      repeated keys multiply;
    * deleted: existing rows whose key has no incoming row;
    * duplicate_keys: keys that more than one incoming row has.

    Sides are aligned by column name (a column only the incoming side has is NULL on the
    existing side).  NULL keys match each other (the key is compared as one struct).  Each side is first
    reduced to counts per (key, digest) with a map-side combined aggregate, so a hot key
    never materialises its pairs: per key, differing pairs = n_in * n_ex - sum over equal
    digests of n_in(d) * n_ex(d).
    """
    if not key_cols:
        raise ValueError("change_counts needs at least one key column")
    if compare_cols is None:
        compare_cols = [c for c in incoming.columns]
    if not compare_cols:
        raise ValueError("change_counts needs at least one column to compare")
    key = F.struct(*[F.col(f"`{c}`") for c in key_cols]).alias("__key")
    by = list(by)

    def reduce(df: DataFrame, n: str) -> DataFrame:
        return (df.select(*by, key, row_digest(compare_cols).alias("__digest"))
                .groupBy(*by, "__key", "__digest").agg(F.count(F.lit(1)).alias(n)))

    if existing is not None:
        from touchline.operators.contracts import align_to
        existing = align_to(existing, incoming.schema)
    inc = reduce(incoming, "n_in")
    if existing is None:
        ex = inc.limit(0).select(*by, "__key", "__digest", F.col("n_in").alias("n_ex"))
    else:
        ex = reduce(existing, "n_ex")
    both = inc.join(ex, [*by, "__key", "__digest"], "full_outer")
    per_key = (both.groupBy(*by, "__key")
               .agg(F.sum(F.coalesce("n_in", F.lit(0))).alias("ti"),
                    F.sum(F.coalesce("n_ex", F.lit(0))).alias("te"),
                    F.sum(F.coalesce(F.col("n_in") * F.col("n_ex"), F.lit(0))).alias("same")))
    grouped = per_key.groupBy(*by) if by else per_key
    return grouped.agg(
        F.coalesce(F.sum("ti"), F.lit(0)).cast("bigint").alias("incoming_rows"),
        F.coalesce(F.sum("te"), F.lit(0)).cast("bigint").alias("existing_rows"),
        F.coalesce(F.sum(F.when(F.col("te") == 0, F.col("ti"))), F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce(F.sum(F.col("ti") * F.col("te") - F.col("same")), F.lit(0)).cast("bigint").alias("updated"),
        F.coalesce(F.sum(F.when(F.col("ti") == 0, F.col("te"))), F.lit(0)).cast("bigint").alias("deleted"),
        F.count_if(F.col("ti") > 1).alias("duplicate_keys"))
