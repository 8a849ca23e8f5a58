SELECT player_id, season, count(*) AS games,
       CAST(sum(coalesce(passing_yards, 0)) AS BIGINT) AS passing_yards,
       CAST(sum(coalesce(rushing_yards, 0)) AS BIGINT) AS rushing_yards,
       CAST(sum(coalesce(receiving_yards, 0)) AS BIGINT) AS receiving_yards,
       CAST(sum(coalesce(CAST(fantasy_points_ppr AS DECIMAL(28,10)), 0)) AS DOUBLE) AS fantasy_points_ppr
FROM player_weeks GROUP BY player_id, season
