"""Numbers that outside sources give to players, as periods that don't overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.core_loads import Target, publish_targets, quarantine_rows
from touchline.plans.loads import RunLedger, warehouse_for
from touchline.sources.tables import RawTables

NUMBER = ("source", "external_id")


def claim_periods(id_map: DataFrame) -> DataFrame:
    """Per number the longest runs of days on which the same players claim it: `valid_from`, `valid_to` (NULL if the run
    never ends), `player_ids` and `status`, 'published' for one player and 'quarantined' for several.

    The players can change only where a claim begins or on the day after it ends, so only those days are looked at."""
    claims = (id_map.filter(F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from")))
              .select(*NUMBER, "player_id", "valid_from", "valid_to").distinct())
    turns = F.array_compact(F.array("valid_from", F.date_add("valid_to", 1)))
    days = claims.select(*NUMBER, F.explode(turns).alias("day")).distinct()
    # Every number of `days` has claims, so an inner join loses none; days without players get an empty array.
    claimed = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to")))
    players = F.array_sort(F.collect_set(F.when(claimed, F.col("player_id"))))
    held = days.join(claims, [*NUMBER]).groupBy(*NUMBER, "day").agg(players.alias("player_ids"))
    by_day = Window.partitionBy(*NUMBER).orderBy("day")
    changes = (held.withColumn("before", F.lag("player_ids").over(by_day))
               .filter(~F.col("player_ids").eqNullSafe(F.col("before"))))
    runs = changes.withColumn("valid_to", F.date_sub(F.lead("day").over(by_day), 1)).filter(F.size("player_ids") > 0)
    return runs.select(*NUMBER, F.col("day").alias("valid_from"), "valid_to", "player_ids",
                       F.when(F.size("player_ids") == 1, "published").otherwise("quarantined").alias("status"))


def load_player_ids(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the periods in which a number means one player as core.player_number and quarantine those in which several
    players claim it.  Returns both."""
    wh = warehouse_for(spark, warehouse_dir)
    ledger = RunLedger(wh)
    run_id = ledger.start("load_player_ids", "player_id_map", {})
    try:
        periods = wh.stage("player_numbers", claim_periods(RawTables(spark, tables_dir).player_id_map))
        shared = periods.filter(F.col("status") == "quarantined")
        quarantine_rows(wh, run_id, "core.player_number", shared, F.array(F.lit("several_players")))
        one = periods.filter(F.col("status") == "published").select(
            *NUMBER, "valid_from", "valid_to", F.element_at("player_ids", 1).alias("player_id"))
        load, = publish_targets(wh, run_id, [Target("core.player_number", one, [*NUMBER, "valid_from"])])
        n_shared = shared.count()
    except Exception as error:
        ledger.finish(run_id, "fail", error=error)
        raise
    ledger.finish(run_id, "partial" if n_shared else "ok", {"quarantined": n_shared, **load.__dict__})
    return periods
