SELECT 'games' AS input_name, count(*) AS row_count, CAST(1000 AS BIGINT) AS min_rows, count(*) >= 1000 AS passed FROM (SELECT * FROM schedule_snapshots WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots))
UNION ALL SELECT 'teams', count(*), 100, count(*) >= 100 FROM team_seasons
UNION ALL SELECT 'plays', count(*), 10000, count(*) >= 10000 FROM plays
UNION ALL SELECT 'player_stats', count(*), 10000, count(*) >= 10000 FROM player_weeks
