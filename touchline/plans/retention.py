"""Removal of table versions that were replaced long ago, so that repeated loads keep disk use bounded."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.warehouse import Warehouse

RETENTION_DAYS = 45


def expire_versions(wh: Warehouse, table_fqn: str, as_of: datetime | None = None, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Remove the season versions of a table that were replaced more than ``retention_days`` before ``as_of`` (by default
    the newest publication), and list all versions: `season`, `published_at`, `replaced_at`, `removed`, `row_count`.

    A version that the newest commit names is never removed, and a reader has the whole retention time to finish
    with an older one.  Only versions that this warehouse handle wrote are removed; those of other runs are
    left to them.  `row_count` is what a reader of the version finds; NULL if it is removed."""
    versions = wh.versions(table_fqn)
    as_of = as_of or max((v.published_at for v in versions), default=None)
    rows, kept = [], []
    for version in versions:
        gone = version.replaced_at is not None and version.replaced_at < as_of - timedelta(days=retention_days)
        if gone:
            wh.remove_version(version.entry)
        removed = not wh.exists(wh.version_folder(version.entry))
        rows.append((len(rows), version.entry.season, version.published_at, version.replaced_at, removed))
        if not removed:
            kept.append(wh.read_entry(version.entry).select(F.lit(len(rows) - 1).alias("number")))
    listed = wh.spark.createDataFrame(rows, "number int, season int, published_at timestamp_ntz, replaced_at timestamp_ntz, removed boolean")
    found = wh.spark.createDataFrame([], "number int")
    for version_rows in kept:
        found = found.union(version_rows)
    counts = found.groupBy("number").agg(F.count(F.lit(1)).alias("rows"))
    return listed.join(counts, "number", "left").select("season", "published_at", "replaced_at", "removed",
                                                        F.when(~F.col("removed"), F.coalesce("rows", F.lit(0))).alias("row_count"))
