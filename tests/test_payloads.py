"""Page payloads agree with the queries they are composed of."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from touchline.plans import audit, games, players, plays, teams


def test_game_detail_matches_its_parts(spark, sf_small):
    detail = {r.game_id: r for r in games.game_detail(spark, sf_small).collect()}
    enriched = {r.game_id for r in games.enrich_games(spark, sf_small).collect()}
    assert set(detail) == enriched
    preview = {}
    for r in plays.play_preview(spark, sf_small).collect():
        preview.setdefault(r.game_id, []).append((r.rank, r.play_id, r.description))
    for gid, row in detail.items():
        assert row.title == f"{row.away_team} @ {row.home_team}"
        got = [(p.rank, p.play_id, p.description) for p in (row.first_plays or [])]
        assert got == sorted(preview.get(gid, []))
    poss = plays.possession_summary(spark, sf_small).groupBy("game_id").agg(F.sum("plays").alias("n")).collect()
    for r in poss:
        assert sum(p.plays for p in detail[r.game_id].possession) == r.n


def test_team_detail_matches_its_parts(spark, sf_small):
    detail = {r.team_code: r for r in teams.team_detail(spark, sf_small).collect()}
    listing = {r.team_code: (r.games, r.weeks, r.players) for r in teams.list_teams(spark, sf_small).collect()}
    assert {k: (v.games, v.weeks, v.players) for k, v in detail.items()} == listing
    records = {(r.team, r.season): r.wins for r in teams.team_season_record(spark, sf_small).collect()}
    for code, row in detail.items():
        assert len(row.recent_games or []) <= 12
        for rec in row.season_records or []:
            assert records[(code, rec.season)] == rec.wins
        ranks = [lead.rank for lead in row.leaders or [] if lead.metric == "passing_yards"]
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 5
    parts = {"week_log": teams.team_week_log, "position_groups": teams.roster_groups, "roster_preview": teams.roster_preview}
    for name, query in parts.items():
        expected = {}
        for r in query(spark, sf_small).collect():
            expected.setdefault(r.team, set()).add(tuple(r[c] for c in PARTS[name]))
        for code, row in detail.items():
            got = [tuple(x[c] for c in PARTS[name]) for x in row[name] or []]
            assert set(got) == expected.get(code, set()) and got == sorted(got, key=lambda x: -x[0])
    for r in teams.team_totals(spark, sf_small).collect():
        assert tuple(detail[r.team].totals) == tuple(r)[1:]


PARTS = {"week_log": ["season", "week", "game_id", "opponent", "points_for", "points_against"],
         "position_groups": ["season", "position", "players"], "roster_preview": ["season", "rank", "player_id"]}


def test_standings_keep_leagues_apart_and_measure_from_the_leader(spark):
    # Made-up results: in league 1 AAA leads on percentage with fewer games than BBB.
    games = [("AAA", 7, "XXX", 0)] + [("BBB", 7, "XXX", 0)] * 4 + [("XXX", 7, "BBB", 0), ("CCC", 3, "DDD", 3)]
    played = spark.createDataFrame([(2024, h, hs, a, s) for h, hs, a, s in games],
                                   "season int, home_team string, home_score int, away_team string, away_score int")
    leagues = spark.createDataFrame([(t, 2024, "East", "North", league) for t, league in
                                     (("AAA", 1), ("BBB", 1), ("XXX", 1), ("CCC", 2), ("DDD", 2))],
                                    "team_abbr string, season int, team_conf string, team_division string, league_id bigint")
    got = {r.team: (r.league_id, r.win_pct, r.division_rank, r.games_behind) for r in teams.standings(played, leagues).collect()}
    assert got == {"AAA": (1, 1.0, 1, 0.0), "BBB": (1, 0.8, 2, -1.0), "XXX": (1, 0.167, 3, 2.5),
                   "CCC": (2, 0.5, 1, 0.0), "DDD": (2, 0.5, 2, 0.0)}


def test_player_detail_matches_its_parts(spark, sf_small):
    detail = {r.player_id: r for r in players.player_detail(spark, sf_small).collect()}
    totals = {}
    for r in players.player_season_totals(spark, sf_small).collect():
        totals.setdefault(r.player_id, {})[r.season] = r.games
    for pid, row in detail.items():
        assert {s.season: s.games for s in row.season_totals} == totals[pid]
        assert row.rows == sum(totals[pid].values()) == len(row.week_log)
        weeks = [(w.season, w.week) for w in row.week_log]
        assert weeks == sorted(weeks, reverse=True) and {s for s, _ in weeks} == set(totals[pid])
        assert [c.rank for c in row.career_totals] == [1, 2, 3, 4]


def test_warehouse_overview_sections(spark, sf_small):
    rows = audit.warehouse_overview(spark, sf_small).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r.section, []).append((r.position, json.loads(r.item)))
    assert len(sections["tables"]) == 10 and len(sections["runs"]) == 10
    assert len(sections["coverage"]) == 6
    runs = [item for _, item in sorted(sections["runs"], key=lambda x: x[0])]
    oks = [r for r in runs if r.get("outcome") == "ok"]
    if oks:
        assert sections["latest_ok_run"][0][1]["run_id"] == oks[0]["run_id"]
