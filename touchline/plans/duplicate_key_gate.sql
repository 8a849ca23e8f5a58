SELECT 'plays' AS table_name, ['game_id', 'play_id'] AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicate_groups,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT game_id, play_id, count(*) AS n FROM plays GROUP BY game_id, play_id)
UNION ALL
SELECT 'games' AS table_name, ['game_id'] AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicate_groups,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT game_id, count(*) AS n FROM (SELECT * FROM schedule_snapshots WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)) GROUP BY game_id)
UNION ALL
SELECT 'player_weeks' AS table_name, ['season', 'season_type', 'week', 'player_id'] AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicate_groups,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT season, season_type, week, player_id, count(*) AS n FROM player_weeks GROUP BY season, season_type, week, player_id)
UNION ALL
SELECT 'team_seasons' AS table_name, ['season', 'team_abbr'] AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicate_groups,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT season, team_abbr, count(*) AS n FROM team_seasons GROUP BY season, team_abbr)
UNION ALL
SELECT 'players' AS table_name, ['player_id'] AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicate_groups,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT player_id, count(*) AS n FROM players GROUP BY player_id)
