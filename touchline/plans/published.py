"""Answering queries from the tables that loads have published.

``published_tables`` gives a warehouse's core and audit tables the names of the raw ones, so every league
query runs on them: ``games.list_games(spark, published_tables(wh))``.  Where a warehouse has no game table
the games come from its plays, and without weekly statistics the players come from its rosters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.latest import newest_capture
from touchline.plans.audit import CORE_TABLES
from touchline.plans.loads import (TABLE_STAT_SCHEMA, WEEK_SKETCHES, RunLedger, publish_snapshot_run, record_table_stats,
                                  warehouse_for, week_sketches)
from touchline.sources.tables import RawTables
from touchline.sources.warehouse import Warehouse

# Columns that the lists need, for tables that are derived from others.
GAME_COLUMNS = ("game_id string, captured_at timestamp_ntz, season int, game_type string, week int, gameday date, gametime string, "
                "away_team string, away_score int, home_team string, home_score int, location string, stadium string")
PLAYER_COLUMNS = ("player_id string, player_name string, recent_team string, position string, season int, week int, "
                  "passing_yards int, rushing_yards int, receiving_yards int, fantasy_points_ppr double")


def _conform(rows: DataFrame, columns: str) -> DataFrame:
    """The given columns in their types; those that ``rows`` lacks are NULL."""
    fields = [c.strip().split(" ") for c in columns.split(",")]
    return rows.select(*[(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in fields])


def published_tables(wh: Warehouse, fallbacks: bool = True) -> dict[str, DataFrame]:
    """The published tables of a warehouse under the names of the raw tables they were loaded from.

    Without ``fallbacks`` it holds no tables derived from others, so that it shows what is there."""
    tables = {raw: wh.read(fqn) for fqn, raw in CORE_TABLES.items()}
    tables = {name: rows for name, rows in tables.items() if rows is not None}
    tables["ingest_runs"] = RunLedger(wh).ledger()
    tables["table_stats"] = wh.read_audit("ingest_table_stat", TABLE_STAT_SCHEMA)
    if not fallbacks:
        return tables
    if "schedule_snapshots" not in tables and "plays" in tables:
        games = tables["plays"].groupBy("game_id", "season", "week").agg(
            F.min("season_type").alias("game_type"), F.min("home_team").alias("home_team"), F.min("away_team").alias("away_team"))
        derived = games.withColumn("captured_at", F.lit("1970-01-01"))  # one time for all: they are one capture
        tables["schedule_snapshots"] = _conform(derived, GAME_COLUMNS)
    if "player_weeks" not in tables and "rosters" in tables:
        tables["player_weeks"] = _conform(tables["rosters"].withColumnRenamed("team", "recent_team"), PLAYER_COLUMNS)
    if "team_seasons" not in tables:
        tables["team_seasons"] = wh.spark.createDataFrame([], "season int, team_abbr string, team_name string")
    return tables


def _entries(wh: Warehouse, listed: str, sources: dict[str, tuple[str, list[str]]]) -> DataFrame | None:
    """The entries of one list from the first of its source tables that the warehouse has."""
    for fqn, (entry, teams) in sources.items():
        rows = wh.read(fqn)
        if rows is not None:
            codes: Column = F.array_compact(F.array(*teams))
            return rows.groupBy(F.col(entry).alias("entry_id")).agg(
                F.max("season").alias("latest_season"), F.array_sort(F.array_distinct(F.flatten(F.collect_set(codes)))).alias("teams")
            ).select(F.lit(listed).alias("list"), "entry_id", F.lit(fqn).alias("source_table"), "latest_season", "teams")
    return None


def list_entries(wh: Warehouse) -> DataFrame:
    """Every game and player that a warehouse can list, with the table that answered, the newest season and
    the teams."""
    games = _entries(wh, "games", {t: ("game_id", ["home_team", "away_team"]) for t in ("core.game", "core.pbp")})
    players = _entries(wh, "players", {"core.player_week_stats": ("player_id", ["recent_team"]), "core.rosters": ("player_id", ["team"])})
    return games.union(players)


def estimated_games(wh: Warehouse, by: Sequence[str] = ("season", "season_type", "week")) -> DataFrame:
    """Distinct games of the published plays per week, or per season with ``by=["season"]``, from the sketches that
    were published with them.  The error stays below 5%.  Plays are read only for seasons without sketches."""
    covered = sorted(wh.seasons_with("core.pbp", WEEK_SKETCHES))
    sketches = wh.read(WEEK_SKETCHES, only_seasons=covered) if covered else None
    held = [c for c in wh.commits() if c.table_fqn == "core.pbp"]
    if len(held) > len(covered):
        plays = wh.read("core.pbp")
        others = week_sketches(plays.filter(F.col("season").isNull() | ~F.col("season").isin(covered)))
        sketches = others if sketches is None else sketches.unionByName(others)
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("games")).cast("double").alias("games"))


def publish_tables(wh: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Publish whole tables as they are, in one recorded run."""
    ledger = RunLedger(wh)
    run_id = ledger.start("publish_tables", ",".join(tables), {})
    try:
        published = {fqn: publish_snapshot_run(wh, fqn, rows, run_id) for fqn, rows in tables.items()}
        record_table_stats(wh, run_id, [(fqn, rows, "whole table") for fqn, rows in published.items()])
    except Exception as error:
        ledger.finish(run_id, "fail", error=error)
        raise
    ledger.finish(run_id, "ok", {"tables": len(tables)})


def warehouse_lists(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Fill a full warehouse and one without game and player tables, and list the games and players of both
    from what was published."""
    t = RawTables(spark, tables_dir)
    partial = {"core.pbp": t.plays, "core.rosters": t.rosters}
    full = {"core.game": newest_capture(t.schedule_snapshots), "core.player_week_stats": t.player_weeks, **partial}
    lists = []
    for name, tables in {"full": full, "partial": partial}.items():
        wh = warehouse_for(spark, f"{warehouse_dir}/{name}" if warehouse_dir else None)
        publish_tables(wh, tables)
        lists.append(list_entries(wh).select(F.lit(name).alias("warehouse"), "*"))
    return lists[0].union(lists[1])
