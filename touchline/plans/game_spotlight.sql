WITH games AS (
  SELECT DISTINCT * FROM schedule_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
),
sides AS (SELECT DISTINCT game_id, season, week, home_team, away_team FROM games),
cand AS (
  SELECT s.game_id, s.season, s.week, s.home_team, s.away_team, pw.recent_team AS team,
         CASE WHEN pw.recent_team = s.away_team THEN 'away' ELSE 'home' END AS side, pw.player_id, pw.player_name,
         pw.position, pw.passing_yards, pw.rushing_yards, pw.receiving_yards, pw.fantasy_points_ppr
  FROM sides s JOIN player_weeks pw ON pw.season = s.season AND pw.week = s.week
   AND (pw.recent_team = s.home_team OR pw.recent_team = s.away_team)
),
o1 AS (SELECT *, row_number() OVER (PARTITION BY game_id, season, week, home_team, away_team ORDER BY fantasy_points_ppr DESC NULLS LAST, player_name NULLS LAST, player_id NULLS LAST, position NULLS LAST, passing_yards NULLS LAST, rushing_yards NULLS LAST, receiving_yards NULLS LAST, side) AS r1 FROM cand),
o2 AS (SELECT *, row_number() OVER (PARTITION BY game_id, season, week, home_team, away_team, team ORDER BY fantasy_points_ppr DESC NULLS LAST, player_name NULLS LAST, player_id NULLS LAST, position NULLS LAST, passing_yards NULLS LAST, rushing_yards NULLS LAST, receiving_yards NULLS LAST, side) AS r2
       FROM o1 WHERE r1 <= 24)
SELECT game_id, CAST(row_number() OVER (PARTITION BY game_id, season, week, home_team, away_team
                                         ORDER BY CASE WHEN side = 'away' THEN 0 ELSE 1 END, fantasy_points_ppr DESC NULLS LAST, player_name NULLS LAST, player_id NULLS LAST, position NULLS LAST, passing_yards NULLS LAST, rushing_yards NULLS LAST, receiving_yards NULLS LAST, side) AS INTEGER) AS rank,
       side, team, player_id, player_name, position, passing_yards, rushing_yards, receiving_yards, fantasy_points_ppr
FROM o2 WHERE r2 <= 12
