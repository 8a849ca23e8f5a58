"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.staging import staged


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach: columns `node`, `label`.

    Alternates two star contractions. The first hangs a node's larger neighbours on its
    smallest neighbour, the second does so with the smaller ones; the number of passes grows
    with the logarithm of the graph's size. Minima combine before the shuffle and the joins
    back are ordinary equi-joins, so a hub with very many neighbours can be split.
    Links with a null end and links of a node to itself are ignored."""
    upper, lower = F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")
    current = staged(links.where(F.col(a) != F.col(b)).select(upper, lower).distinct())
    seen = _signature(current)
    while seen[0]:
        current = staged(_small_star(_large_star(current)))
        now = _signature(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("child").alias("node"), F.col("parent").alias("label")).union(
        current.select(F.col("parent").alias("node"), F.col("parent").alias("label")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("child").alias("node"), F.col("parent").alias("near")).union(
        links.select(F.col("parent").alias("node"), F.col("child").alias("near")))
    lowest = ends.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    return ends.where("near > node").join(lowest, "node").select(
        F.col("near").alias("child"), F.col("low").alias("parent")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("child").agg(F.min("parent").alias("low"))
    moved = links.join(lowest, "child").where("parent > low").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
    return lowest.select("child", F.col("low").alias("parent")).union(moved).distinct()


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent")), F.sum(F.hash("child", "parent").cast("long"))).first()
    return tuple(row)
