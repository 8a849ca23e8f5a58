"""Catalog and schema queries against the stored Parquet schemas."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from touchline.plans import audit

TABLES = ["plays", "schedule_snapshots", "team_seasons", "player_weeks", "players", "rosters", "ingest_runs",
          "source_files", "table_stats", "project_files"]
ARROW_TO_SPARK = {"string": "string", "int32": "int", "int64": "bigint", "double": "double", "date32[day]": "date",
                  "timestamp[us]": "timestamp_ntz", "binary": "binary", "large_string": "string"}


def schema(data_root, name):
    return pq.read_schema(os.path.join(data_root, "sf0.01", f"{name}.parquet"))


def test_column_inventory(spark, data_root):
    got = {(r.table_name, r.position, r.column_name, r.data_type, r.nullable)
           for r in audit.column_inventory(spark, os.path.join(data_root, "sf0.01")).collect()}
    expected = {(t, i + 1, f.name, ARROW_TO_SPARK[str(f.type)], True)
                for t in TABLES for i, f in enumerate(schema(data_root, t))}
    assert got == expected


def test_table_inventory(spark, data_root):
    got = {r.table_name: (r.row_count, r.column_count)
           for r in audit.table_inventory(spark, os.path.join(data_root, "sf0.01")).collect()}
    for t in TABLES:
        meta = pq.ParquetFile(os.path.join(data_root, "sf0.01", f"{t}.parquet")).metadata
        assert got[t] == (meta.num_rows, meta.num_columns)


def test_infer_key(spark, data_root):
    got = {r.table_name: (r.player_key, r.missing, r.team_key)
           for r in audit.infer_key(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert got["player_weeks"] == (["season", "season_type", "week", "player_id"], [], None)
    assert got["rosters"] == (["season", "player_id"], [], "team")
    assert got["team_seasons"][2] == "team_abbr"
    assert got["ingest_runs"] == (None, ["player_id", "season"], None)
    assert got["players"] == (None, ["season"], None)
    assert got["schedule_snapshots"] == (None, ["player_id"], None)


def test_require_columns(spark, data_root):
    got = {(r.table_name, r.column_name): r.present
           for r in audit.require_columns(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert len(got) == 6 and all(got.values())


def test_resolve_and_diagnose(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    res = {r.dataset: (r.resolved_table, r.columns) for r in audit.resolve_dataset(spark, tables).collect()}
    assert res["Games"] == ("core.game", schema(data_root, "schedule_snapshots").names)
    assert res["Teams"][0] == "core.team_season"
    assert res["Team week stats"] == (None, [])
    diag = {r.dataset: r for r in audit.schema_diagnostics(spark, tables).collect()}
    assert diag["Team Week Stats"].missing_required == ["team_code", "season", "week"]
    assert diag["Team Week Stats"].row_count is None
    assert diag["Teams"].missing_required == []
    assert diag["Play-by-Play"].first_columns == schema(data_root, "plays").names[:16]
    assert diag["Rosters"].missing_required == []
    assert diag["Player Dimension"].row_count == pq.ParquetFile(
        os.path.join(data_root, "sf0.01", "players.parquet")).metadata.num_rows


def test_alternative_audit_layouts(spark):
    import datetime as dt
    from touchline.plans.audit import latest_runs_df, latest_table_stats_df
    t = dt.datetime(2024, 1, 1, 12)
    # Made-up audit rows in the layout that stores duration_ms and no run id.
    runs = spark.createDataFrame([(t, "schedule", "csv", "ok", 775, "{}", None, None),
                                  (t + dt.timedelta(hours=1), "pbp", "parquet", "fail", 36050, "{}", "E", "boom")],
                                 "started_at timestamp_ntz, component string, source string, outcome string, "
                                 "duration_ms bigint, counts_json string, error_class string, error_message string")
    got = [(r.rank, r.component, r.duration_ms, r.run_id) for r in latest_runs_df(runs).collect()]
    assert got == [(1, "pbp", 36050, None), (2, "schedule", 775, None)]
    # Made-up statistics in the layout with schema and table name but no fqn.
    stats = spark.createDataFrame([(t, "x", "s", "core", "game", 10), (t + dt.timedelta(days=1), "x", "s", "core", "game", 12),
                                   (t, "x", "s", "stg", "pbp", 5)],
                                  "started_at timestamp_ntz, component string, source string, table_schema string, "
                                  "table_name string, row_count bigint")
    got = {r.table_fqn: (r.table_schema, r.table_name, r.row_count) for r in latest_table_stats_df(stats).collect()}
    assert got == {"core.game": ("core", "game", 12), "stg.pbp": ("stg", "pbp", 5)}
    # Made-up statistics in the layout without row_count.
    stats2 = spark.createDataFrame([(1, t, "core.pbp", 3, "n1"), (2, t + dt.timedelta(days=1), "core.pbp", 4, "n2")],
                                   "stat_id bigint, captured_at timestamp_ntz, table_fqn string, delta_row_count bigint, "
                                   "note string")
    r = latest_table_stats_df(stats2).collect()[0]
    assert (r.note, r.row_count, r.delta_row_count) == ("n2", None, 4)


def test_plays_fallbacks(spark, sf_small):
    from touchline.plans import games
    from touchline.sources.tables import RawTables
    plays = RawTables(spark, sf_small).plays
    ov = {(r.season, r.season_type, r.week): r.games for r in games.week_overview_from_plays(plays).collect()}
    assert sum(ov.values()) == plays.select("game_id").distinct().count()
    f = games.facets_from_plays(plays).collect()[0]
    assert f.seasons == sorted(f.seasons, reverse=True) and f.teams == sorted(f.teams)
