WITH sums AS (
  SELECT recent_team AS team, player_id, player_name,
         CAST(sum(coalesce(passing_yards, 0)) AS DOUBLE) AS passing_yards,
         CAST(sum(coalesce(rushing_yards, 0)) AS DOUBLE) AS rushing_yards,
         CAST(sum(coalesce(receiving_yards, 0)) AS DOUBLE) AS receiving_yards,
         CAST(sum(coalesce(CAST(fantasy_points_ppr AS DECIMAL(28,10)), 0)) AS DOUBLE) AS fantasy_points_ppr
  FROM player_weeks WHERE recent_team IS NOT NULL GROUP BY recent_team, player_id, player_name
),
long AS (UNPIVOT sums ON passing_yards, rushing_yards, receiving_yards, fantasy_points_ppr INTO NAME metric VALUE value)
SELECT team, metric, CAST(rank AS INTEGER) AS rank, player_id, player_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY team, metric ORDER BY value DESC, player_name ASC NULLS LAST,
                                  player_id ASC NULLS LAST) AS rank FROM long) WHERE rank <= 5
