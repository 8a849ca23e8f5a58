WITH game_rows AS (
  SELECT * FROM schedule_snapshots WHERE season >= 2011 AND captured_at = (SELECT max(captured_at) FROM schedule_snapshots)),
game AS (SELECT *, count(*) OVER (PARTITION BY game_id) > 1 AS bad FROM (SELECT DISTINCT * FROM game_rows)),
team AS (SELECT *, count(*) OVER (PARTITION BY season, team_abbr) > 1 AS bad FROM (SELECT DISTINCT * FROM team_seasons WHERE season >= 2011)),
newest AS (
  SELECT * FROM (SELECT DISTINCT * FROM plays)
  QUALIFY received_at = max(received_at) OVER (PARTITION BY game_id, play_id)),
play AS (SELECT *, count(*) OVER (PARTITION BY game_id, play_id) > 1 AS bad FROM newest),
player AS (
  SELECT *, count(*) OVER (PARTITION BY season, season_type, week, player_id) > 1 OR coalesce(completions > attempts, false)
         OR coalesce(receptions > targets, false) OR recent_team IS NULL
         OR least(completions, attempts, passing_tds, interceptions, carries, rushing_tds, receptions, targets, receiving_tds) < 0 AS bad
  FROM (SELECT DISTINCT * FROM player_weeks WHERE season >= 2011)),
kept AS (
  SELECT 'core.game' AS table_fqn, season, bad FROM game
  UNION ALL SELECT 'core.team_season', season, bad FROM team
  UNION ALL SELECT 'core.pbp', season, bad FROM play
  UNION ALL SELECT 'core.player_week_stats', season, coalesce(bad, false) FROM player),
stored AS (
  SELECT 'core.game' AS table_fqn, season FROM game_rows
  UNION ALL SELECT 'core.team_season', season FROM team_seasons WHERE season >= 2011
  UNION ALL SELECT 'core.pbp', season FROM plays
  UNION ALL SELECT 'core.player_week_stats', season FROM player_weeks WHERE season >= 2011),
read AS (SELECT table_fqn, season, count(*) AS n FROM stored GROUP BY ALL),
done AS (SELECT table_fqn, season, count(*) FILTER (bad) AS quarantined, count(*) FILTER (NOT bad) AS published FROM kept GROUP BY ALL)
SELECT table_fqn, season, n AS read_rows, n - quarantined - published AS dropped_rows, quarantined AS quarantined_rows,
       published AS published_rows
FROM read JOIN done USING (table_fqn, season)
