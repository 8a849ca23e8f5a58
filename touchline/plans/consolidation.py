"""Players' weekly yards from two sources: the weekly statistics, and the plays where those have gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.common import current_plays
from touchline.plans.core_loads import Target, publish_targets
from touchline.plans.loads import RunLedger, warehouse_for
from touchline.sources.tables import RawTables

# Each metric and the column of plays that names the player who gained the yards.
ROLES = {"passing_yards": "passer_player_id", "rushing_yards": "rusher_player_id", "receiving_yards": "receiver_player_id"}
WEEK = ("player_id", "season", "season_type", "week")
CONFLICTS = "statistic_conflict"


def consolidated_yards(player_weeks: DataFrame, plays: DataFrame) -> DataFrame:
    """One row per player, week and metric with the `reported` yards, those `derived` from the plays, the `value` that
    counts (reported yards first) and a `status`.

    Both sources are stacked and added up in one shuffle, after a partial sum in each task."""
    lines = player_weeks.distinct().select(*WEEK, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("reported"), F.lit(None).cast("bigint").alias("derived"))
        for m in ROLES])).alias("x"))
    current = current_plays(plays, ("season", "season_type", "week", "yards_gained", *ROLES.values()))
    gains = current.select("season", "season_type", "week", F.explode(F.array(*[
        F.struct(F.col(role).alias("player_id"), F.struct(
            F.lit(m).alias("metric"), F.lit(None).cast("bigint").alias("reported"),
            F.coalesce("yards_gained", F.lit(0)).cast("bigint").alias("derived")).alias("x"))
        for m, role in ROLES.items()])).alias("gain")).select("season", "season_type", "week", "gain.*")
    both = lines.unionByName(gains.filter(F.col("player_id").isNotNull())).select(*WEEK, "x.*")
    sums = both.groupBy(*WEEK, "metric").agg(F.sum("reported").alias("reported"), F.sum("derived").alias("derived"))
    status = (F.when(F.col("derived").isNull(), "only_reported").when(F.col("reported").isNull(), "only_derived")
              .when(F.col("reported") == F.col("derived"), "agree").otherwise("conflict"))
    return sums.select(*WEEK, "metric", "reported", "derived", F.coalesce("reported", "derived").alias("value"),
                       status.alias("status")).filter(F.col("value").isNotNull())


def consolidate_player_stats(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the consolidated yards with their source as core.player_week_yards and log every conflict with both values."""
    wh = warehouse_for(spark, warehouse_dir)
    ledger = RunLedger(wh)
    run_id = ledger.start("consolidate_player_stats", "player_weeks,plays", {})
    try:
        t = RawTables(spark, tables_dir)
        yards = wh.stage("player_week_yards", consolidated_yards(t.player_weeks, t.plays))
        conflicts = yards.filter(F.col("status") == "conflict").select(*WEEK, "metric", "reported", "derived")
        wh.append_audit(CONFLICTS, conflicts.withColumn("run_id", F.lit(run_id)))
        source = F.when(F.col("reported").isNull(), "plays").otherwise("player_weeks")
        load, = publish_targets(wh, run_id, [Target(
            "core.player_week_yards", yards.select(*WEEK, "metric", "value", source.alias("value_source")), [*WEEK, "metric"])])
        n_conflicts = conflicts.count()
    except Exception as error:
        ledger.finish(run_id, "fail", error=error)
        raise
    ledger.finish(run_id, "ok", {"conflicts": n_conflicts, **load.__dict__})
    return yards
