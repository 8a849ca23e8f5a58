"""Latest versions of keyed rows and the newest capture of a snapshot table.

Repeated deliveries of a row are removed by an aggregate that combines map-side, before
any shuffle by key, so a key delivered many times cannot pin one task with its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_HASHES = ("__row_hash_a", "__row_hash_b")


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct rows of ``df``, each reduced to ``columns`` and a 128-bit hash of the whole row.

    Rows that differ only in columns left out stay apart by their hash, so they count as often as
    in ``df.distinct()``, while the shuffle carries the wanted columns alone.  Every value is hashed
    with a NULL flag, because ``xxhash64`` skips NULLs."""
    values = [part for c in df.columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    hashes = [F.xxhash64(F.lit(i), *values).alias(name) for i, name in enumerate(ROW_HASHES)]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in columns], *hashes).distinct()


def latest_versions(df: DataFrame, keys: Sequence[str], version_col: str,
                    cluster_by: Sequence[str] | None = None, columns: Sequence[str] | None = None,
                    in_ranges: bool = False) -> DataFrame:
    """Per key, the distinct rows carrying the greatest ``version_col``.

    Exact repeats collapse to one row; distinct rows that tie at the greatest version are
    all kept.  NULL key parts form a group like any value.

    The repeats are removed first by a ``distinct`` whose partial aggregation runs before
    the shuffle, so a row delivered many times costs one row per map task; the greatest
    version is then a window maximum over the remaining versions of each key.

    ``cluster_by`` (a subset of ``keys``) shuffles by those columns only: the per-key
    window is satisfied by that partitioning, and so is any later window or aggregate
    keyed by a superset of them (for plays, everything per game).

    With ``in_ranges`` every partition holds a range of keys, so that the rows can be written in the order of
    their keys without another shuffle.

    ``columns`` names what the caller needs besides the keys and the version; only that is
    shuffled and returned, and the same rows are kept as without it."""
    from pyspark.sql import Window

    unique = df.distinct() if columns is None else distinct_rows(df, [*keys, version_col, *columns])
    if cluster_by:
        unique = unique.repartition(*cluster_by)
    elif in_ranges:
        unique = unique.repartitionByRange(*keys)
    top = F.max(version_col).over(Window.partitionBy(*keys))
    return (unique.withColumn("__top_version", top)
            .filter(F.col(version_col) == F.col("__top_version"))
            .drop("__top_version", *ROW_HASHES))


def newest_capture(df: DataFrame, capture_col: str = "captured_at", distinct: bool = True) -> DataFrame:
    """Rows of the newest capture (greatest ``capture_col``), exact repeats once.

    The newest capture value is a one-row aggregate, so broadcasting it is bounded.
    """
    newest = df.agg(F.max(capture_col).alias(capture_col))
    out = df.join(F.broadcast(newest), capture_col, "left_semi").select(*df.columns)
    return out.distinct() if distinct else out


def nth_newest_capture(df: DataFrame, n: int, capture_col: str = "captured_at") -> DataFrame:
    """Rows (as stored, repeats kept) of the n-th newest distinct capture, 1 = newest.

    The set of distinct capture values is small (one per delivery of the file), so it is
    ranked on its own and joined back as a bounded broadcast side.
    """
    from pyspark.sql import Window

    captures = (df.select(capture_col).distinct()
                .withColumn("__rank", F.row_number().over(Window.orderBy(F.col(capture_col).desc())))
                .filter(F.col("__rank") == n)
                .select(capture_col))
    return df.join(F.broadcast(captures), capture_col, "left_semi").select(*df.columns)
