"""Top-k per group and ranked top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int | None,
                    rank_col: str = "rank") -> DataFrame:
    """Rank rows within each group by ``order`` and keep the first ``k`` (all if None).

    A ``row_number() <= k`` filter lets Spark insert a partial WindowGroupLimit before the
    shuffle, so a large group sends at most k rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.filter(F.col(rank_col) <= k)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k report: ``orderBy().limit(k)`` (TakeOrderedAndProject, a per-partition
    top-k merged once), then positions 1..k numbered over the k kept rows only."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
