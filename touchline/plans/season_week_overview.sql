WITH games AS (
  SELECT DISTINCT * FROM schedule_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
)
SELECT season, game_type AS season_type, week, count(*) AS games
FROM games GROUP BY season, game_type, week
