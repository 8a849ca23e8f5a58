SELECT player_id, player_name, team, position, season AS latest_season, CAST(NULL AS INTEGER) AS latest_week,
       CAST(0 AS BIGINT) AS seasons, CAST(NULL AS INTEGER) AS first_season, CAST(0 AS BIGINT) AS rows,
       CAST(NULL AS BIGINT) AS passing_yards, CAST(NULL AS BIGINT) AS rushing_yards, CAST(NULL AS BIGINT) AS receiving_yards,
       CAST(NULL AS DOUBLE) AS fantasy_points_ppr, CAST(NULL AS DOUBLE) AS ppr_per_row
FROM rosters
