SELECT player_id, season, season_type, week, recent_team, 'passing' AS category, CAST(to_json({'completions': completions, 'attempts': attempts, 'passing_yards': passing_yards, 'passing_tds': passing_tds, 'interceptions': interceptions}) AS VARCHAR) AS stats_json
FROM player_weeks WHERE completions IS NOT NULL OR attempts IS NOT NULL OR passing_yards IS NOT NULL OR passing_tds IS NOT NULL OR interceptions IS NOT NULL
UNION ALL
SELECT player_id, season, season_type, week, recent_team, 'rushing' AS category, CAST(to_json({'carries': carries, 'rushing_yards': rushing_yards, 'rushing_tds': rushing_tds}) AS VARCHAR) AS stats_json
FROM player_weeks WHERE carries IS NOT NULL OR rushing_yards IS NOT NULL OR rushing_tds IS NOT NULL
UNION ALL
SELECT player_id, season, season_type, week, recent_team, 'receiving' AS category, CAST(to_json({'receptions': receptions, 'targets': targets, 'receiving_yards': receiving_yards, 'receiving_tds': receiving_tds}) AS VARCHAR) AS stats_json
FROM player_weeks WHERE receptions IS NOT NULL OR targets IS NOT NULL OR receiving_yards IS NOT NULL OR receiving_tds IS NOT NULL
