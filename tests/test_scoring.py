"""Scoring rules, timelines and lead changes on plays built here."""

from __future__ import annotations

import datetime as dt

from touchline.plans.plays import derive_scoring_events, lead_changes_df, timeline_events
from touchline.plans.common import current_plays

T0 = dt.datetime(2024, 9, 8, 18, 0)
COLS = ("game_id string, play_id bigint, season int, season_type string, week int, home_team string, "
        "away_team string, posteam string, defteam string, qtr int, game_seconds_remaining int, "
        "quarter_seconds_remaining int, `desc` string, touchdown int, safety int, field_goal_result string, "
        "extra_point_result string, two_point_conv_result string, td_team string, total_home_score int, "
        "total_away_score int, received_at timestamp_ntz")


def play(pid, pos, dfn, home, away, td=0, sf=0, fg=None, xp=None, tp=None, td_team=None, recv=0):
    # made-up plays of one made-up game, for the test only
    return ("G1", pid, 2024, "REG", 1, "HOM", "AWY", pos, dfn, 1, 3600 - pid, 900, f"play {pid}", td, sf, fg, xp, tp,
            td_team, home, away, T0 + dt.timedelta(seconds=recv))


def test_rules_first_match_and_teams(spark):
    rows = [
        play(1, "AWY", "HOM", 0, 6, td=1, td_team="AWY"),
        play(2, "AWY", "HOM", 0, 7, xp="good"),
        play(3, "HOM", "AWY", 2, 7, sf=1, td=1, td_team="HOM"),   # safety and touchdown on one play
        play(4, "HOM", "AWY", 2, 13, td=1, td_team="AWY"),        # defensive touchdown
        play(5, "AWY", "HOM", 2, 19, td=1, td_team=None),         # touchdown without td_team
        play(6, "AWY", "HOM", 2, 21, tp="success"),
        play(7, "HOM", "AWY", 5, 21, fg="made"),
        play(8, "HOM", "AWY", 5, 21, fg="Made"),                  # text compares exactly
        play(9, "HOM", "AWY", 5, 21, fg="missed"),
    ]
    df = current_plays(play_frame(spark, rows))
    got = {r.play_id: (r.scoring_type, r.points, r.scoring_team) for r in derive_scoring_events(df).collect()}
    assert got == {1: ("TD", 6, "AWY"), 2: ("XP", 1, "AWY"), 3: ("SAFETY", 2, "AWY"), 4: ("TD", 6, "AWY"),
                   5: ("TD", 6, "AWY"), 6: ("2P", 2, "AWY"), 7: ("FG", 3, "HOM")}


def test_absent_scoring_columns_give_empty_typed_result(spark):
    df = spark.createDataFrame([("G1", 1)], "game_id string, play_id bigint")
    out = derive_scoring_events(df, season=2024)
    assert out.count() == 0
    assert out.columns[-3:] == ["scoring_team", "scoring_type", "points"]


def play_frame(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_latest_version_wins_and_repeats_collapse(spark):
    rows = [play(1, "AWY", "HOM", 0, 0, recv=0), play(1, "AWY", "HOM", 0, 3, recv=10), play(1, "AWY", "HOM", 0, 3, recv=10),
            play(2, "HOM", "AWY", 0, 3, recv=5)]
    cur = current_plays(play_frame(spark, rows)).collect()
    assert sorted((r.play_id, r.total_away_score) for r in cur) == [(1, 3), (2, 3)]


def test_timeline_and_lead_changes(spark):
    scores = [(0, 0), (0, 7), (7, 7), (7, 7), (10, 7), (10, 14), (16, 14), (16, 14)]
    rows = [play(i + 1, "HOM", "AWY", h, a) for i, (h, a) in enumerate(scores)]
    cur = current_plays(play_frame(spark, rows))
    ev = timeline_events(cur).orderBy("seq").collect()
    assert [(e.home_score, e.away_score) for e in ev] == [(0, 7), (7, 7), (10, 7), (10, 14), (16, 14)]
    assert [(e.home_points, e.away_points, e.scoring_team) for e in ev] == [
        (0, 7, "AWY"), (7, 0, "HOM"), (3, 0, "HOM"), (0, 7, "AWY"), (6, 0, "HOM")]
    lc = lead_changes_df(timeline_events(cur)).collect()[0]
    assert (lc.events, lc.lead_changes, lc.ties_after_lead, lc.max_home_lead, lc.max_away_lead) == (5, 3, 1, 3, 7)
