"""Loads into the core tables that clean their input or derive it from other tables.

Each load is one audited run: its tables are written first, compared with what core holds,
published in one commit and recorded with row counts and change notes.  Rows that cannot be
published go to the quarantine with the reasons.  A failed load leaves the old tables visible."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import moment
from touchline.operators.changes import row_digest
from touchline.operators.latest import newest_capture
from touchline.operators.quality import failed_checks
from touchline.plans.audit import implausible_checks
from touchline.plans.common import PLAY_KEY
from touchline.plans.injuries import resolved_injuries
from touchline.plans.loads import RunLedger, TableLoad, measure, record_table_stats, warehouse_for
from touchline.plans.teams import week_stats
from touchline.sources.tables import RawTables
from touchline.sources.warehouse import Warehouse

TEAM_KEY = ("season", "team_abbr")
PLAYER_WEEK_KEY = ("season", "season_type", "week", "player_id")
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = ("table_fqn string, row_digest string, failed array<string>, row string, run_id string, "
                     "found_at timestamp_ntz")


@dataclass
class Target:
    """Rows to publish as a whole core table; ``ignored`` columns don't count as a change."""
    table_fqn: str
    rows: DataFrame
    key: Sequence[str]
    ignored: Sequence[str] = ()


def publish_targets(wh: Warehouse, run_id: str, targets: Sequence[Target]) -> list[TableLoad]:
    """Replace the core tables together and record their statistics with a change note."""
    loads, entries = [], []
    for t in targets:
        path = wh.write_version(t.table_fqn, t.rows, run_id, by_season=False)
        written = wh.read_version(path, t.rows.schema, by_season=False)
        compared = [c for c in written.columns if c not in t.ignored]
        loads.append(measure(t.table_fqn, written, wh.read(t.table_fqn), t.key, compared))
        entries.append((t.table_fqn, None, path, t.rows.schema, False))
    wh.commit(run_id, entries)
    record_table_stats(wh, run_id, [(load.table_fqn, load.incoming_rows, load.note("whole table")) for load in loads])
    return loads


def quarantine_rows(wh: Warehouse, run_id: str, table_fqn: str, rows: DataFrame, failed: Column) -> None:
    """Append each row of ``rows`` as JSON with its ``failed`` checks, the run and the time it was found.
    Rows that the quarantine already holds for the same reasons are left out."""
    now = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())
    values = [c for c in rows.columns if c not in ("failed", "copies")]
    found = rows.select(
        F.lit(table_fqn).alias("table_fqn"), row_digest(values).alias("row_digest"), failed.alias("failed"),
        F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("row"), F.lit(run_id).alias("run_id"),
        F.to_timestamp_ntz(F.lit(now)).alias("found_at"))
    held = wh.read_audit(QUARANTINE, QUARANTINE_SCHEMA).filter(F.col("table_fqn") == table_fqn)
    new = found.join(held.select("row_digest", "failed"), ["row_digest", "failed"], "left_anti")
    wh.append_audit(QUARANTINE, wh.stage("quarantine_new", new.select(*found.columns)))


# ---------------------------------------------------------------------------- games file, capture by capture

def rows_with_own_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Exact repeats once, without the keys that several different rows share.  Rows of a key combine
    before the shuffle."""
    kept = rows.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*rows.columns)).alias("row"))
    return kept.filter(F.col("n") == 1).select("row.*")


def load_schedule_capture(wh: Warehouse, capture: DataFrame, teams: DataFrame, captured_at, season_min: int = 2011
                          ) -> list[TableLoad]:
    """Load one capture of the games file and the team seasons, compared with what core holds."""
    ledger = RunLedger(wh)
    run_id = ledger.start("load_schedule_capture", "schedule_snapshots,team_seasons",
                          {"captured_at": str(captured_at), "season_min": season_min})
    try:
        recent = F.col("season") >= season_min
        loads = publish_targets(wh, run_id, [
            Target("core.game", rows_with_own_key(capture.filter(recent), ["game_id"]), ["game_id"], ["captured_at"]),
            Target("core.team_season", rows_with_own_key(teams.filter(recent), TEAM_KEY), TEAM_KEY)])
    except Exception as error:
        ledger.finish(run_id, "fail", error=error)
        raise
    ledger.finish(run_id, "ok", {load.table_fqn: load.__dict__ for load in loads})
    return loads


def replay_schedule_loads(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every capture of the games file in turn, oldest first, and report what each load changed in
    core: one row per capture and table."""
    t, wh = RawTables(spark, tables_dir), warehouse_for(spark, warehouse_dir)
    snapshots = t.schedule_snapshots
    captures = [r[0] for r in snapshots.select("captured_at").distinct().orderBy("captured_at").collect()]  # one per delivery
    report = []
    for at in captures:
        for load in load_schedule_capture(wh, snapshots.filter(F.col("captured_at") == moment(at)), t.team_seasons, at):
            report.append((at, load.table_fqn, load.incoming_rows, load.existing_rows, load.inserted, load.updated, load.deleted))
    return spark.createDataFrame(report, "captured_at timestamp_ntz, table_fqn string, incoming_rows bigint, "
                                         "existing_rows bigint, inserted bigint, updated bigint, deleted bigint")


# ---------------------------------------------------------------------------- dirty files

def classify_rows(rows: DataFrame, key: Sequence[str], version: str | None = None, checks: Sequence = ()) -> DataFrame:
    """The distinct rows with ``copies`` (how often each was delivered) and ``failed``: NULL if a newer
    ``version`` of the key replaces the row, else the checks it fails, among them 'shared_key' if several
    different rows hold its key."""
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    of_key = Window.partitionBy(*key)
    newest = F.lit(True)
    if version:
        distinct = distinct.withColumn("newest_version", F.max(version).over(of_key))
        newest = F.col(version).eqNullSafe(F.col("newest_version"))
    marked = distinct.withColumn("newest", newest).withColumn("sharing", F.sum(F.col("newest").cast("int")).over(of_key))
    failed = failed_checks([("shared_key", F.col("sharing") > 1), *checks])
    return marked.select(*rows.columns, "copies", F.when(F.col("newest"), failed).alias("failed"))


def load_clean_table(wh: Warehouse, table_fqn: str, rows: DataFrame, key: Sequence[str], version: str | None = None,
                     checks: Sequence = ()) -> DataFrame:
    """Publish the good rows of one dirty input and quarantine the others.  Returns per season how many
    rows were read, dropped (repeats and replaced versions), quarantined and published."""
    ledger = RunLedger(wh)
    run_id = ledger.start("load_clean_table", table_fqn, {"key": list(key)})
    try:
        marked = wh.stage(table_fqn, classify_rows(rows, key, version, checks))
        bad, good = marked.filter(F.size("failed") > 0), marked.filter(F.size("failed") == 0)
        quarantine_rows(wh, run_id, table_fqn, bad, F.col("failed"))
        load, = publish_targets(wh, run_id, [Target(table_fqn, good.select(*rows.columns), key)])
        n_bad = bad.count()
    except Exception as error:
        ledger.finish(run_id, "fail", error=error)
        raise
    ledger.finish(run_id, "partial" if n_bad else "ok", {"quarantined": n_bad, **load.__dict__})
    quarantined, published = (F.count_if(F.coalesce(c, F.lit(False))) for c in (F.size("failed") > 0, F.size("failed") == 0))
    return marked.groupBy("season").agg(F.sum("copies").alias("read_rows"), quarantined.alias("quarantined_rows"),
                                        published.alias("published_rows")).select(
        F.lit(table_fqn).alias("table_fqn"), "season", "read_rows",
        (F.col("read_rows") - F.col("quarantined_rows") - F.col("published_rows")).alias("dropped_rows"),
        "quarantined_rows", "published_rows")


def clean_core_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, season_min: int = 2011) -> DataFrame:
    """Games, team seasons, plays and weekly player statistics from dirty files into core, one run per table."""
    t, wh = RawTables(spark, tables_dir), warehouse_for(spark, warehouse_dir)
    recent = F.col("season") >= season_min
    games = newest_capture(t.schedule_snapshots, "captured_at", distinct=False)
    return (load_clean_table(wh, "core.game", games.filter(recent), ["game_id"])
            .union(load_clean_table(wh, "core.team_season", t.team_seasons.filter(recent), TEAM_KEY))
            .union(load_clean_table(wh, "core.pbp", t.plays, PLAY_KEY, version="received_at"))
            .union(load_clean_table(wh, "core.player_week_stats", t.player_weeks.filter(recent), PLAYER_WEEK_KEY,
                                    checks=implausible_checks())))


# ---------------------------------------------------------------------------- derived tables

def load_team_week_stats(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the week statistics of every team from the play feed and publish them as core.team_week_stats."""
    wh = warehouse_for(spark, warehouse_dir)
    ledger = RunLedger(wh)
    run_id = ledger.start("load_team_week_stats", "plays", {})
    try:
        load, = publish_targets(wh, run_id, [Target(
            "core.team_week_stats", week_stats(RawTables(spark, tables_dir).plays), ["season", "week", "team"])])
    except Exception as error:
        ledger.finish(run_id, "fail", error=error)
        raise
    ledger.finish(run_id, "ok", load.__dict__)
    return wh.read("core.team_week_stats")


def load_injury_reports(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the injury reports whose player is known as core.injury_report and quarantine the others.
    Returns both."""
    wh = warehouse_for(spark, warehouse_dir)
    ledger = RunLedger(wh)
    run_id = ledger.start("load_injury_reports", "injury_reports", {})
    try:
        t = RawTables(spark, tables_dir)
        reports = wh.stage("injury_reports", resolved_injuries(t.injury_reports, t.player_id_map, t.player_weeks))
        unresolved = reports.filter(F.col("resolution") != "resolved")
        quarantine_rows(wh, run_id, "core.injury_report", unresolved, F.array(F.concat(F.col("resolution"), F.lit("_player"))))
        load, = publish_targets(wh, run_id, [Target("core.injury_report", reports.filter(F.col("resolution") == "resolved"),
                                                    ["season", "week", "team", "external_id"])])
        n_unresolved = unresolved.count()
    except Exception as error:
        ledger.finish(run_id, "fail", error=error)
        raise
    ledger.finish(run_id, "partial" if n_unresolved else "ok", {"quarantined": n_unresolved, **load.__dict__})
    return reports
