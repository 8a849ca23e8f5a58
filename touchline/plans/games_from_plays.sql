SELECT game_id, season, week, CAST(NULL AS VARCHAR) AS season_type, min(home_team) AS home_team,
       min(away_team) AS away_team, CAST(NULL AS INTEGER) AS home_score, CAST(NULL AS INTEGER) AS away_score,
       '' AS score_text
FROM plays GROUP BY game_id, season, week
