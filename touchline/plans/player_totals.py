"""Players' totals kept per season beside the weekly statistics, and merged when a list asks for careers.

Loading one season again adds up that season alone.  All parts merge without loss: sums, counts, smallest values and
the latest row, so a list from the parts equals one from the weekly rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.changes import change_counts
from touchline.plans.loads import RunLedger, TableLoad, record_table_stats
from touchline.plans.players import latest_row, listed_players, ppr_sum, yard_sums
from touchline.plans.teams import METRICS
from touchline.sources.warehouse import Warehouse

WEEKS, TOTALS = "core.player_week_stats", "total.player_season"


def season_parts(player_weeks: DataFrame) -> DataFrame:
    """One row per player and season with all that a player list needs of the season."""
    return player_weeks.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("rows"), *yard_sums(), ppr_sum().alias("ppr"), latest_row().alias("latest"),
        F.min("player_name").alias("min_name"))


def merged_players(parts: DataFrame) -> DataFrame:
    """Careers from season parts, with the columns and values that `aggregate_players` gives for the weekly rows."""
    return listed_players(parts.groupBy("player_id").agg(
        F.count("season").alias("seasons"), F.min("season").alias("first_season"), F.sum("rows").alias("rows"),
        *[F.sum(m).alias(m) for m in METRICS[:3]], F.sum("ppr").alias("__ppr"), F.min("latest").alias("__latest"),
        F.min("min_name").alias("__min_name")))


def load_player_seasons(wh: Warehouse, player_weeks: DataFrame, seasons: Sequence[int]) -> TableLoad:
    """Replace these seasons of the weekly statistics and of the totals in one commit.  Other seasons are neither read
    nor written."""
    ledger = RunLedger(wh)
    run_id = ledger.start("load_player_seasons", "player_weeks", {"seasons": list(seasons)})
    try:
        rows = player_weeks.filter(F.col("season").isin(list(seasons)))
        path = wh.write_version(WEEKS, rows, run_id, by_season=True)
        written = wh.read_version(path, rows.schema, by_season=True)
        parts = season_parts(written)
        parts_path = wh.write_version(TOTALS, parts, run_id, by_season=True)
        counts = change_counts(written, wh.read(WEEKS, only_seasons=list(seasons)), ["season", "season_type", "week", "player_id"])
        load = TableLoad(WEEKS, **counts.first().asDict())
        wh.commit(run_id, [entry for s in seasons for entry in (
            (WEEKS, s, path, rows.schema, True), (TOTALS, s, parts_path, parts.schema, True))])
        record_table_stats(wh, run_id, [(WEEKS, load.incoming_rows, load.note(f"seasons={','.join(map(str, seasons))}"))])
    except Exception as error:
        ledger.finish(run_id, "fail", error=error)
        raise
    ledger.finish(run_id, "ok", load.__dict__)
    return load


def published_players(wh: Warehouse) -> DataFrame:
    """Every published player with career totals.  Weekly rows are read only for seasons that were published without totals."""
    covered = sorted(wh.seasons_with(WEEKS, TOTALS))
    parts = wh.read(TOTALS, only_seasons=covered) if covered else None
    if sum(c.table_fqn == WEEKS for c in wh.commits()) > len(covered):
        others = season_parts(wh.read(WEEKS).filter(F.col("season").isNull() | ~F.col("season").isin(covered)))
        parts = others if parts is None else parts.unionByName(others)
    return merged_players(parts)
