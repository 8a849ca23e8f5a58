WITH sides AS (
  SELECT 'full' AS warehouse, 'games' AS list, game_id AS entry_id, 'core.game' AS source_table, season, unnest([home_team, away_team]) AS team
  FROM schedule_snapshots WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
  UNION ALL SELECT 'partial', 'games', game_id, 'core.pbp', season, unnest([home_team, away_team]) FROM plays
  UNION ALL SELECT 'full', 'players', player_id, 'core.player_week_stats', season, recent_team FROM player_weeks
  UNION ALL SELECT 'partial', 'players', player_id, 'core.rosters', season, team FROM rosters)
SELECT warehouse, list, entry_id, source_table, max(season) AS latest_season,
       coalesce(list_sort(list(DISTINCT team) FILTER (team IS NOT NULL)), []) AS teams
FROM sides GROUP BY ALL
