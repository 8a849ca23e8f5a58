"""Warehouse publishing and load jobs: gates, atomic switches, reruns and the run ledger."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from touchline.operators.lineage import UnknownRunError
from touchline.plans import loads
from touchline.plans.common import current_plays
from touchline.sources.tables import RawTables
from touchline.sources.warehouse import Warehouse


def fresh_warehouse(spark) -> Warehouse:
    return loads.warehouse_for(spark, tempfile.mkdtemp(prefix="touchline-wh-"))


def season_counts(wh, fqn):
    df = wh.read(fqn)
    return {} if df is None else {r.season: r.n for r in df.groupBy("season").agg(F.count("*").alias("n")).collect()}


def test_replace_partition_keeps_other_seasons_and_empties_on_empty_input(spark, sf_small):
    plays = RawTables(spark, sf_small).plays
    cur = current_plays(plays)
    wh = fresh_warehouse(spark)
    loads.publish_snapshot_run(wh, "core.pbp", cur, by_season=True)
    before = season_counts(wh, "core.pbp")
    target = sorted(before)[-1]
    loads.replace_partition_run(wh, "core.pbp", target, cur.filter(F.col("season") == target).limit(5))
    after = season_counts(wh, "core.pbp")
    assert after[target] == 5
    assert {s: n for s, n in after.items() if s != target} == {s: n for s, n in before.items() if s != target}
    loads.replace_partition_run(wh, "core.pbp", target, cur.limit(0))
    assert target not in season_counts(wh, "core.pbp")
    loads.replace_partition_run(wh, "core.pbp", target, cur)
    loads.replace_partition_run(wh, "core.pbp", target, cur)
    assert season_counts(wh, "core.pbp") == before


def test_gated_publish_failure_keeps_old_data(spark, sf_small):
    plays = RawTables(spark, sf_small).plays
    cur = current_plays(plays)
    season = cur.agg(F.max("season")).first()[0]
    wh = fresh_warehouse(spark)
    loads.replace_partition_run(wh, "core.pbp", season, cur.filter(F.col("season") == season).limit(10))
    # Made-up duplicate: the same play twice, which must fail the key check.
    dup = cur.filter(F.col("season") == season).limit(1)
    res = {r.table_fqn: r for r in loads.gated_publish_run(wh, season, dup.unionByName(dup)).collect()}
    assert not res["core.pbp"].published and not res["core.scoring_event"].published
    assert res["core.pbp"].visible_rows == 10
    ok = {r.table_fqn: r for r in loads.gated_publish_run(wh, season, cur).collect()}
    assert ok["core.pbp"].published and ok["core.scoring_event"].published
    assert ok["core.pbp"].visible_rows == cur.filter(F.col("season") == season).count()
    ledger = {r.outcome for r in loads.RunLedger(wh).ledger().collect()}
    assert ledger == {"ok", "fail"}


def test_run_ledger_rejects_unknown_run(spark):
    wh = fresh_warehouse(spark)
    ledger = loads.RunLedger(wh)
    run = ledger.start("x", "y", {"a": 1})
    with pytest.raises(UnknownRunError):
        ledger.finish("no-such-run", "ok", {})
    ledger.finish(run, "ok", {"n": 1})
    row = ledger.ledger().collect()[0]
    assert (row.run_id, row.outcome, row.params_json, row.counts_json, row.retry_count) == (run, "ok", '{"a":1}', '{"n":1}', 0)
    assert row.duration_ms is not None and row.duration_ms >= 0


def test_load_games_teams_gates_and_publish(spark, sf_small):
    t = RawTables(spark, sf_small)
    wh = fresh_warehouse(spark)
    res = {r.table_fqn: r for r in loads.load_games_teams_run(wh, t.schedule_snapshots, t.team_seasons).collect()}
    assert res["core.game"].outcome == "fail"           # fewer than 1000 games at this scale
    assert wh.read("core.game") is None
    res = {r.table_fqn: r for r in loads.load_games_teams_run(wh, t.schedule_snapshots, t.team_seasons,
                                                              min_games=1, min_teams=1).collect()}
    if res["core.game"].duplicate_keys == 0 and res["core.team_season"].duplicate_keys == 0:
        assert res["core.game"].outcome == "ok"
        assert wh.read("core.game").count() == res["core.game"].incoming_rows
    stats = wh.read_audit("ingest_table_stat")
    assert stats is None or stats.count() in (0, 2)
    files = wh.read_audit("ingest_source_file").collect()
    assert files and all(len(f.sha256) == 64 for f in files)


def test_full_backfill_is_idempotent(spark, sf_small):
    wh = fresh_warehouse(spark)
    t = RawTables(spark, sf_small)
    first = sorted(tuple(r) for r in loads.full_backfill_run(wh, t).collect())
    second = sorted(tuple(r) for r in loads.full_backfill_run(wh, t).collect())
    assert first == second
    pbp = {r[1]: r[2] for r in first if r[0] == "core.pbp"}
    expected = {r.season: r.n for r in current_plays(t.plays).groupBy("season").agg(F.count("*").alias("n")).collect()}
    assert pbp == {s: n for s, n in expected.items() if s in pbp}


def test_stage_csv_round_trip(spark, sf_small):
    # A CSV file written here from the newest capture, read back with inferred types.
    from touchline.operators.latest import nth_newest_capture
    newest = nth_newest_capture(RawTables(spark, sf_small).schedule_snapshots, 1)
    work = tempfile.mkdtemp(prefix="touchline-csv-")
    (newest.write.option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(os.path.join(work, "games")))
    wh = fresh_warehouse(spark)
    staged = loads.stage_csv_file(wh, os.path.join(work, "games"))
    assert staged.columns == newest.columns
    assert staged.schema["gametime"].dataType.simpleString() == "string"
    expected = newest.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                              if dict(newest.dtypes)[c] == "string" else F.col(c) for c in newest.columns])
    assert sorted(map(tuple, staged.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_quality_run_records_findings(spark, sf_small):
    from touchline.plans import findings
    wh_dir = tempfile.mkdtemp(prefix="touchline-quality-")
    results = findings.quality_run(spark, sf_small, wh_dir)
    assert results.count() == 6
    wh = Warehouse(spark, wh_dir)
    quarantined = wh.read_audit("quarantine_player_weeks")
    assert quarantined is not None and "failed" in quarantined.columns
    assert wh.read_audit("data_quality").count() == 6


def test_season_version_with_new_column_reads_beside_older_ones(spark, sf_small):
    plays = RawTables(spark, sf_small).plays
    cur = current_plays(plays)
    wh = fresh_warehouse(spark)
    loads.publish_snapshot_run(wh, "core.pbp", cur, by_season=True)
    season = cur.agg(F.max("season")).first()[0]
    newer = cur.filter(F.col("season") == season).withColumn("weather", F.lit("clear"))
    loads.replace_partition_run(wh, "core.pbp", season, newer)
    table = wh.read("core.pbp")
    assert "weather" in table.columns
    assert table.filter(F.col("weather").isNull()).count() == cur.filter(F.col("season") != season).count()


def test_error_during_load_marks_run_failed_and_publishes_nothing(spark, sf_small):
    from touchline.operators.contracts import MissingColumnsError
    wh = fresh_warehouse(spark)
    weeks = RawTables(spark, sf_small).player_weeks.drop("player_id")
    with pytest.raises(MissingColumnsError):
        loads.load_player_stats_run(wh, weeks, min_rows=1)
    assert wh.read("core.player_week_stats") is None
    ledger = loads.RunLedger(wh).ledger().collect()
    assert [(r.component, r.outcome, r.error_class) for r in ledger] == [
        ("load_player_stats", "fail", "MissingColumnsError")]


def test_total_wins_equal_total_losses(spark, data_root):
    from touchline.plans import teams
    for scale in ("sf0.01", "odd"):
        r = (teams.team_season_record(spark, os.path.join(data_root, scale))
             .agg(F.sum("wins").alias("w"), F.sum("losses").alias("l")).collect()[0])
        assert r.w == r.l


def test_landed_files_are_recorded(spark, sf_small):
    from touchline.plans import files, findings
    wh = fresh_warehouse(spark)
    manifest = findings.source_manifest(spark, sf_small, wh.root)
    columns = files.source_manifest(spark, sf_small).columns
    recorded = wh.read_audit("ingest_source_file").select(*columns)
    assert sorted(map(tuple, recorded.collect())) == sorted(map(tuple, manifest.collect())) != []


def test_findings_reach_their_audit_tables(spark, sf_small):
    from touchline.plans import findings
    wh = fresh_warehouse(spark)

    def same(audit_table, rows):
        stored = wh.read_audit(audit_table).select(*rows.columns)
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)

    same("ingest_table_stat", findings.table_stat_delta(spark, sf_small, wh.root))
    same("quarantine_player_weeks", findings.player_stat_quarantine(spark, sf_small, wh.root))
    same("quarantine_game_scores", findings.game_score_reconciliation(spark, sf_small, wh.root).where("status = 'mismatch'"))
    same("findings_scoring", findings.scoring_consistency_check(spark, sf_small, wh.root).where("not consistent"))


def test_loading_the_same_games_twice_changes_nothing(spark, sf_small):
    t = RawTables(spark, sf_small)
    wh = fresh_warehouse(spark)
    games, teams = t.schedule_snapshots.dropDuplicates(["game_id", "captured_at"]), t.team_seasons.dropDuplicates(["season", "team_abbr"])
    for _ in range(2):
        result = loads.load_games_teams_run(wh, games, teams, min_games=1, min_teams=1).collect()
        assert {r.outcome for r in result} == {"ok"}
    assert [(r.inserted, r.updated, r.deleted) for r in result] == [(0, 0, 0)] * 2


def test_stopped_backfill_goes_on_with_the_remaining_seasons(spark, sf_small, monkeypatch):
    wh, t, load, calls = fresh_warehouse(spark), RawTables(spark, sf_small), loads.load_plays_seasons_run, []

    def stop_at_second_group(wh, plays, seasons, **options):
        calls.append(seasons)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return load(wh, plays, seasons, **options)

    monkeypatch.setattr(loads, "load_plays_seasons_run", stop_at_second_group)
    with pytest.raises(KeyboardInterrupt):
        loads.full_backfill_run(wh, t)
    loads.full_backfill_run(wh, t)
    assert calls[0] and not set(calls[0]) & {season for group in calls[2:] for season in group}
    assert {r.season for r in wh.read("core.pbp").select("season").distinct().collect()} == {s for g in calls for s in g}
