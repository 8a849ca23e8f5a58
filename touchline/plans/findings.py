"""Recording quality findings: quarantined rows, data-quality results and failed checks
are appended to audit tables of a warehouse, each stamped with the run and the time it
was found, so that a bad row is isolated instead of failing a load silently."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans import audit, files, plays
from touchline.plans.loads import RunLedger, warehouse_for
from touchline.sources.tables import RawTables
from touchline.sources.warehouse import Warehouse


def _stamp(df: DataFrame, run_id: str) -> DataFrame:
    now = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())
    return df.withColumn("run_id", F.lit(run_id)).withColumn("found_at", F.to_timestamp_ntz(F.lit(now)))


def quarantine_player_weeks(wh: Warehouse, player_weeks: DataFrame, run_id: str) -> DataFrame:
    """Append failing weekly rows with their failed checks to ``audit/quarantine_player_weeks``
    and return the passing rows, which continue to the load."""
    bad, good = audit.quarantine_player_rows(player_weeks)
    wh.append_audit("quarantine_player_weeks", _stamp(bad, run_id))
    return good


def record_quality_results(wh: Warehouse, results: DataFrame, run_id: str) -> None:
    """Append one data-quality result per check to ``audit/data_quality``."""
    wh.append_audit("data_quality", _stamp(results, run_id).coalesce(1))


def record_score_conflicts(wh: Warehouse, reconciliation: DataFrame, run_id: str) -> None:
    """Quarantine games whose games-file final differs from the play feed's final."""
    conflicts = (reconciliation.filter(F.col("status") == "mismatch")
                 .withColumn("reason", F.format_string("games file %s-%s, play feed %s-%s",
                                                       "game_home_score", "game_away_score",
                                                       "play_home_score", "play_away_score")))
    wh.append_audit("quarantine_game_scores", _stamp(conflicts, run_id))


def record_inconsistent_games(wh: Warehouse, consistency: DataFrame, run_id: str) -> None:
    """Record games whose scoreboard falls or whose event points miss the final."""
    wh.append_audit("findings_scoring", _stamp(consistency.filter(~F.col("consistent")), run_id))


def record_landed_files(wh: Warehouse, manifest: DataFrame, run_id: str) -> None:
    """Append the provenance of landed raw files (digest and size) to the source-file audit table."""
    wh.append_audit("ingest_source_file", manifest.select(
        F.expr("uuid()").alias("file_id"), F.lit(run_id).alias("run_id"), "source", "dataset",
        F.col("local_path").alias("url"), "local_path", "retrieved_at", "sha256", "size_bytes"))


def record_stat_deltas(wh: Warehouse, deltas: DataFrame, run_id: str) -> None:
    """Append row counts and their change since the last load to the table statistics."""
    wh.append_audit("ingest_table_stat", _stamp(deltas, run_id).select(
        F.expr("uuid()").alias("stat_id"), "run_id", "table_fqn", F.col("found_at").alias("captured_at"), "row_count",
        "previous_row_count", "delta_row_count", "note"))


def _recorded(spark: SparkSession, warehouse_dir: str | None, component: str, rows: DataFrame,
              record: Callable[[Warehouse, DataFrame, str], object]) -> DataFrame:
    """Compute ``rows`` once under an audited run, record them and return them as stored."""
    wh = warehouse_for(spark, warehouse_dir)
    ledger = RunLedger(wh)
    run_id = ledger.start(component, "raw", {})
    try:
        stored, count = wh.stage_counted(component, rows)
        record(wh, stored, run_id)
    except Exception as error:
        ledger.finish(run_id, "fail", error=error)
        raise
    ledger.finish(run_id, "ok", {"rows": count})
    return stored


def source_manifest(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Provenance of every landed raw file, appended to the source-file audit table."""
    return _recorded(spark, warehouse_dir, "source_manifest", files.source_manifest(spark, tables_dir), record_landed_files)


def table_stat_delta(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Row counts of a new load against the recorded ones, appended to the table statistics."""
    return _recorded(spark, warehouse_dir, "table_stat_delta", audit.table_stat_delta(spark, tables_dir), record_stat_deltas)


def player_stat_quarantine(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Implausible weekly player rows, quarantined whole with the checks they fail."""
    bad, _ = audit.quarantine_player_rows(RawTables(spark, tables_dir).player_weeks)
    return _recorded(spark, warehouse_dir, "player_stat_quarantine", bad, lambda wh, rows, run_id: wh.append_audit(
        "quarantine_player_weeks", _stamp(rows, run_id))).select(*audit.QUARANTINE_COLUMNS)


def data_quality_checks(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The result of every data-quality check, appended to the data-quality audit table."""
    return _recorded(spark, warehouse_dir, "data_quality_checks", audit.data_quality_checks(spark, tables_dir),
                     record_quality_results)


def scoring_consistency_check(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Whether each game's scoreboard is consistent; games where it is not are recorded as findings."""
    return _recorded(spark, warehouse_dir, "scoring_consistency_check", plays.scoring_consistency_check(spark, tables_dir),
                     record_inconsistent_games)


def game_score_reconciliation(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Final scores of the games file against the play feed; games that differ are quarantined."""
    return _recorded(spark, warehouse_dir, "game_score_reconciliation", plays.game_score_reconciliation(spark, tables_dir),
                     record_score_conflicts)


def quality_run(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """All quality checks recorded in one warehouse; returns the data-quality results."""
    folder = warehouse_for(spark, warehouse_dir).root
    for check in (player_stat_quarantine, game_score_reconciliation, scoring_consistency_check):
        check(spark, tables_dir, folder)
    return data_quality_checks(spark, tables_dir, folder)
