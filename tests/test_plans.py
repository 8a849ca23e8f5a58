"""Physical-plan properties: no Python UDF in any plan, filters reach the Parquet scan,
top-k per group is limited before the shuffle, and one-row sides are the only hints."""

from __future__ import annotations

import pytest

from touchline.operators.contracts import season_slice
from touchline.plans import audit, files, games, players, plays, teams
from touchline.sources.tables import RawTables

PLANS = [games.list_games, games.enrich_games, games.game_spotlight, games.season_summary, games.schedule_history,
         plays.scoring_events, plays.play_preview, plays.drive_summary, plays.scoring_timeline, plays.lead_changes,
         plays.scoring_consistency_check, plays.game_documents, teams.list_teams, teams.team_leaders,
         teams.team_standings, players.list_players, players.player_profile, players.player_season_documents,
         audit.change_counts_between_captures, audit.data_quality_checks, audit.run_report, files.file_index,
         files.decode_text, files.redact_secrets]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", PLANS, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf_small, plan):
    text = physical(plan(spark, sf_small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_season_filter_reaches_scan(spark, sf_small):
    df = season_slice(RawTables(spark, sf_small).player_weeks, season_min=2011)
    text = physical(df)
    assert "PushedFilters: [IsNotNull(season), GreaterThanOrEqual(season,2011)]" in text


def test_game_filter_reaches_scan(spark, sf_small):
    text = physical(games.game_detail(spark, sf_small, game_id="2012_06_X_Y"))
    assert "EqualTo(game_id,2012_06_X_Y)" in text


def test_top_k_per_group_is_limited_before_shuffle(spark, sf_small):
    df = plays.play_preview(spark, sf_small)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_column_pruning_on_wide_scan(spark, sf_small):
    text = physical(plays.late_play_arrivals(spark, sf_small))
    assert "ReadSchema: struct<game_id:string,time_of_day:timestamp_ntz,received_at:timestamp_ntz>" in text


@pytest.mark.parametrize("plan", [plays.drive_summary, plays.play_preview, plays.possession_summary,
                                  plays.scoring_consistency_check, plays.game_documents],
                         ids=lambda f: f.__name__)
def test_per_game_steps_reuse_the_game_partitioning(spark, sf_small, plan):
    """Two shuffles of the feed (dedupe, then by game); nothing per game adds another."""
    text = physical(plan(spark, sf_small))
    assert text.count("Exchange hashpartitioning") + text.count("Exchange RoundRobin") <= 2, text


@pytest.mark.parametrize("plan, unread", [(plays.possession_summary, "desc"), (plays.scoring_timeline, "epa"),
                                          (plays.drive_summary, "desc")], ids=lambda v: getattr(v, "__name__", v))
def test_current_plays_shuffle_only_the_needed_columns(spark, sf_small, plan, unread):
    text = physical(plan(spark, sf_small))
    grouped = [line for line in text.splitlines() if "HashAggregate(keys=[" in line and "__row_hash_a" in line]
    assert grouped and not any(f"{unread}#" in line for line in grouped), text
