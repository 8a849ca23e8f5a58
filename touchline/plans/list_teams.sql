WITH games AS (
  SELECT DISTINCT * FROM schedule_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
), names AS (
  SELECT team_abbr AS code, team_name AS name FROM (
    SELECT team_abbr, team_name,
           row_number() OVER (PARTITION BY team_abbr ORDER BY season DESC, team_name ASC) AS rn
    FROM team_seasons WHERE team_abbr IS NOT NULL) WHERE rn = 1
), sides AS (
  SELECT home_team AS team, season, week, game_id, away_team AS opponent,
         home_score AS points_for, away_score AS points_against FROM games
  UNION ALL
  SELECT away_team AS team, season, week, game_id, home_team AS opponent,
         away_score AS points_for, home_score AS points_against FROM games
  WHERE away_team IS DISTINCT FROM home_team
),
people AS (
  SELECT team, player_id FROM rosters WHERE team IS NOT NULL
  UNION ALL
  SELECT recent_team, player_id FROM player_weeks
  WHERE recent_team IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rosters WHERE team IS NOT NULL)
),
codes AS (
  SELECT DISTINCT code FROM (SELECT team_abbr AS code FROM team_seasons UNION ALL SELECT team FROM sides
                             UNION ALL SELECT team FROM people) WHERE code IS NOT NULL AND code <> ''
),
gc AS (SELECT team AS code, count(*) AS games, count(DISTINCT (season, week)) AS weeks FROM sides
       WHERE team IS NOT NULL GROUP BY team),
pc AS (SELECT team AS code, count(DISTINCT player_id) AS players FROM people GROUP BY team)
SELECT c.code AS team_code, coalesce(n.name, c.code) AS team_name, coalesce(gc.games, 0) AS games,
       coalesce(gc.weeks, 0) AS weeks, coalesce(pc.players, 0) AS players
FROM codes c LEFT JOIN names n USING (code) LEFT JOIN gc USING (code) LEFT JOIN pc USING (code)
