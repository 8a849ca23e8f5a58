WITH games AS (
  SELECT DISTINCT * FROM schedule_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
),
sides AS (
  SELECT home_team AS team, season, home_score AS pf, away_score AS pa FROM games
  UNION ALL SELECT away_team, season, away_score, home_score FROM games
),
rec AS (
  SELECT season, team, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
         count(*) FILTER (WHERE pf < pa) AS losses, count(*) FILTER (WHERE pf = pa) AS ties
  FROM sides WHERE team IS NOT NULL AND pf IS NOT NULL AND pa IS NOT NULL GROUP BY season, team
),
div AS (
  SELECT team_abbr AS team, season, league_id, team_conf, team_division FROM (
    SELECT *, row_number() OVER (PARTITION BY team_abbr, season ORDER BY team_conf NULLS FIRST, team_division NULLS FIRST, league_id NULLS FIRST) AS rn
    FROM team_seasons) WHERE rn = 1
),
j AS (
  SELECT r.*, d.league_id, d.team_conf, d.team_division,
         CAST(round((CAST(wins AS DECIMAL(20,1)) + ties * 0.5) / games, 3) AS DOUBLE) AS win_pct
  FROM rec r LEFT JOIN div d ON d.team = r.team AND d.season = r.season
)
SELECT season, league_id, team_conf, team_division, team, games, wins, losses, ties, win_pct,
       CAST(row_number() OVER division AS INTEGER) AS division_rank,
       CAST(first_value(wins - losses) OVER division - (wins - losses) AS DOUBLE) / 2 AS games_behind
FROM j
WINDOW division AS (PARTITION BY season, league_id, team_conf, team_division ORDER BY win_pct DESC, wins DESC, team)
