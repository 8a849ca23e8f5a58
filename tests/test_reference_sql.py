"""Every plan with reference SQL returns the same rows as the SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from touchline.plans import (audit, consolidation, core_loads, files, findings, games, loads, mentions, player_ids, players, plays, published,
                             search, teams)
from touchline.plans.reference_sql import reference_sql_texts
from touchline.streaming import feed

PLANS = {
    "scoring_events": plays.scoring_events,
    "team_season_record": teams.team_season_record,
    "enrich_games": games.enrich_games,
    "list_games": games.list_games,
    "game_explorer": games.game_explorer,
    "games_from_plays": games.games_from_plays,
    "season_week_overview": games.season_week_overview,
    "season_summary": games.season_summary,
    "week_summary": games.week_summary,
    "game_facets": games.game_facets,
    "game_spotlight": games.game_spotlight,
    "schedule_history": games.merged_schedule_history,
    "play_preview": plays.play_preview,
    "possession_summary": plays.possession_summary,
    "drive_summary": plays.drive_summary,
    "scoring_timeline": plays.scoring_timeline,
    "lead_changes": plays.lead_changes,
    "scoring_consistency_check": findings.scoring_consistency_check,
    "game_score_reconciliation": findings.game_score_reconciliation,
    "late_play_arrivals": plays.late_play_arrivals,
    "partition_row_counts": plays.partition_row_counts,
    "game_documents": plays.game_documents,
    "list_teams": teams.list_teams,
    "team_explorer": teams.team_explorer,
    "team_week_log": teams.team_week_log,
    "team_totals": teams.team_totals,
    "roster_preview": teams.roster_preview,
    "roster_groups": teams.roster_groups,
    "team_leaders": teams.team_leaders,
    "list_players": players.list_players,
    "player_search_rank": players.player_search_rank,
    "player_explorer": players.player_explorer,
    "players_from_roster": players.players_from_roster,
    "player_facets": players.player_facets,
    "player_profile": players.player_profile,
    "player_team_history": players.player_team_history,
    "player_week_log": players.player_week_log,
    "player_season_totals": players.player_season_totals,
    "player_career_totals": players.player_career_totals,
    "roster_as_of": players.roster_as_of,
    "player_season_documents": players.player_season_documents,
    "raw_zone_usage": files.raw_zone_usage,
    "file_index": files.file_index,
    "filter_paths": files.filter_paths,
    "classify_paths": files.classify_paths,
    "decode_text": files.decode_text,
    "redact_secrets": files.redact_secrets,
    "source_manifest": findings.source_manifest,
    "dataset_freshness": audit.dataset_freshness,
    "repeat_downloads": audit.repeat_downloads,
    "table_stat_delta": findings.table_stat_delta,
    "latest_runs": audit.latest_runs,
    "latest_table_stats": audit.latest_table_stats,
    "coverage_overview": audit.coverage_overview,
    "table_inventory": audit.table_inventory,
    "column_inventory": audit.column_inventory,
    "run_report": audit.run_report,
    "resolve_dataset": audit.resolve_dataset,
    "conform_columns": audit.conform_columns,
    "infer_key": audit.infer_key,
    "require_columns": audit.require_columns,
    "schema_diagnostics": audit.schema_diagnostics,
    "season_slice": audit.season_slice,
    "change_counts": audit.change_counts_between_captures,
    "row_floor_gate": audit.row_floor_gate,
    "duplicate_key_gate": audit.duplicate_key_gate,
    "row_fingerprint": audit.row_fingerprint,
    "player_stat_quarantine": findings.player_stat_quarantine,
    "data_quality_checks": findings.data_quality_checks,
    "team_standings": teams.team_standings,
    "player_stat_categories": players.player_stat_categories,
    "player_game_epa": plays.player_game_epa,
    "drive_documents": plays.drive_documents,
    "schedule_changes": games.schedule_changes,
    "kickoff_weather": games.kickoff_weather,
    "player_week_rank": players.player_week_rank,
    "load_reliability": audit.load_reliability,
    "load_games_teams": loads.load_games_teams,
    "load_player_stats": loads.load_player_stats,
    "full_backfill": loads.full_backfill,
    "stage_parquet": loads.stage_parquet,
    "clean_core_load": core_loads.clean_core_load,
    "replay_schedule_loads": core_loads.replay_schedule_loads,
    "team_week_stats": core_loads.load_team_week_stats,
    "injury_report_load": core_loads.load_injury_reports,
    "warehouse_lists": published.warehouse_lists,
    "plays_feed_upsert": feed.plays_feed_upsert,
    "league_search": search.league_search,
    "rescheduled_kickoff_weather": games.rescheduled_kickoff_weather,
    "live_scoreboard": feed.live_scoreboard,
    "load_player_ids": player_ids.load_player_ids,
    "consolidate_player_stats": consolidation.consolidate_player_stats,
    "play_mentions": mentions.play_mentions,
}

MAP_COLUMNS = {"season_summary": ("weeks_by_type",)}
SQL = reference_sql_texts()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_matches_reference_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    assert name in PLANS, f"reference SQL without a plan: {name}"
    df = PLANS[name](spark, tables)
    assert_same(df, duck(tables), SQL[name], MAP_COLUMNS.get(name, ()))
