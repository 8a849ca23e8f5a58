"""Quality gates and checks: row floors, duplicate keys, rule-based quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_key_stats(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row: duplicate_groups (key values held by more than one row) and surplus_rows
    (rows beyond the first per key).  NULL key parts group like any value; the count per
    key is combined map-side, so a hot key costs one partial count per task."""
    per_key = df.groupBy(*[F.col(f"`{c}`") for c in key_cols]).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).alias("duplicate_groups"),
                       F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("bigint")
                       .alias("surplus_rows"))


def failed_checks(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the checks whose condition is true, in the order given.
    A condition that evaluates to NULL (a NULL operand) does not fail."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def quarantine_split(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(failing rows with a ``failed`` array, passing rows) from one projection."""
    marked = df.withColumn("failed", failed_checks(checks))
    return (marked.filter(F.size("failed") > 0),
            marked.filter(F.size("failed") == 0).drop("failed"))


def check_result(name: str, severity: str, checked: Column, failed: Column) -> Column:
    """Struct of one data-quality result: pass rate to 4 decimals and outcome."""
    rate = F.when(checked == 0, F.lit(None)).otherwise(
        F.round(F.lit(1).cast("decimal(20,0)") - failed.cast("decimal(20,0)") / checked.cast("decimal(20,0)"), 4)
        .cast("double"))
    outcome = F.when(failed == 0, "pass").otherwise("fail" if severity == "error" else "warn")
    return F.struct(F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
                    checked.cast("bigint").alias("checked_rows"), failed.cast("bigint").alias("failed_rows"),
                    rate.alias("pass_rate"), outcome.alias("outcome"))
