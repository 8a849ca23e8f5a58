WITH players AS (
  SELECT season, week, player_id, min(position) AS position,
         CAST(round(sum(CAST(fantasy_points_ppr AS DECIMAL(28,18))), 2) AS DOUBLE) AS points
  FROM (SELECT DISTINCT * FROM player_weeks) GROUP BY season, week, player_id
)
SELECT season, week, player_id, position, points,
       CASE WHEN points IS NOT NULL THEN rank() OVER (PARTITION BY season, week, position ORDER BY points DESC NULLS LAST) END AS rank
FROM players
