WITH loads AS (
  SELECT captured_at, lag(captured_at) OVER (ORDER BY captured_at) AS held FROM (SELECT DISTINCT captured_at FROM schedule_snapshots)),
games AS (
  SELECT captured_at, game_id, (season, game_type, week, gameday, gametime, away_team, away_score, home_team, home_score, location, stadium) AS v
  FROM (SELECT DISTINCT * FROM schedule_snapshots WHERE season >= 2011)
  QUALIFY count(*) OVER (PARTITION BY captured_at, game_id) = 1),
held AS (SELECT l.captured_at, g.game_id, g.v FROM loads l JOIN games g ON g.captured_at = l.held),
changes AS (
  SELECT coalesce(i.captured_at, h.captured_at) AS captured_at, i.game_id AS incoming, h.game_id AS existing,
         i.v IS DISTINCT FROM h.v AS differs
  FROM games i FULL JOIN held h ON i.captured_at = h.captured_at AND i.game_id = h.game_id),
teams AS (
  SELECT count(*) AS n FROM (
    SELECT season, team_abbr FROM (SELECT DISTINCT * FROM team_seasons WHERE season >= 2011)
    GROUP BY season, team_abbr HAVING count(*) = 1))
SELECT l.captured_at, 'core.game' AS table_fqn, count(incoming) AS incoming_rows, count(existing) AS existing_rows,
       count(*) FILTER (incoming IS NOT NULL AND existing IS NULL) AS inserted,
       count(*) FILTER (incoming IS NOT NULL AND existing IS NOT NULL AND differs) AS updated,
       count(*) FILTER (incoming IS NULL AND existing IS NOT NULL) AS deleted
FROM loads l LEFT JOIN changes c USING (captured_at) GROUP BY l.captured_at
UNION ALL
SELECT captured_at, 'core.team_season', n, CASE WHEN held IS NULL THEN 0 ELSE n END, CASE WHEN held IS NULL THEN n ELSE 0 END, 0, 0
FROM loads, teams
