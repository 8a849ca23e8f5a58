"""Intermediate tables in the shared folder of the cluster.

A staged table cuts the lineage: a lost executor costs a re-read of Parquet files, not a
recomputation. Its folder lies under ``spark.checkpoint.dir`` and outlives the call, because
the caller evaluates the returned DataFrame later."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.session import new_run_dir


def staged(frame: DataFrame) -> DataFrame:
    """Write `frame` once to the shared folder and return it as read back from there."""
    spark = frame.sparkSession
    path = new_run_dir(spark, "llm")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
