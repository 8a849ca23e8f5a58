WITH inc AS (SELECT * FROM player_weeks WHERE season >= 2011),
ex AS (SELECT * FROM player_weeks WHERE false),
r AS (SELECT 'core.player_week_stats' AS table_fqn,
         (SELECT count(*) FROM inc) AS incoming_rows, (SELECT count(*) FROM ex) AS existing_rows,
         (SELECT count(*) FROM inc i WHERE NOT EXISTS (SELECT 1 FROM ex e WHERE i."season" IS NOT DISTINCT FROM e."season" AND i."season_type" IS NOT DISTINCT FROM e."season_type" AND i."week" IS NOT DISTINCT FROM e."week" AND i."player_id" IS NOT DISTINCT FROM e."player_id")) AS inserted,
         (SELECT count(*) FROM inc i JOIN ex e ON i."season" IS NOT DISTINCT FROM e."season" AND i."season_type" IS NOT DISTINCT FROM e."season_type" AND i."week" IS NOT DISTINCT FROM e."week" AND i."player_id" IS NOT DISTINCT FROM e."player_id" WHERE i."player_id" IS DISTINCT FROM e."player_id" OR i."player_name" IS DISTINCT FROM e."player_name" OR i."player_display_name" IS DISTINCT FROM e."player_display_name" OR i."position" IS DISTINCT FROM e."position" OR i."position_group" IS DISTINCT FROM e."position_group" OR i."recent_team" IS DISTINCT FROM e."recent_team" OR i."season" IS DISTINCT FROM e."season" OR i."week" IS DISTINCT FROM e."week" OR i."season_type" IS DISTINCT FROM e."season_type" OR i."opponent_team" IS DISTINCT FROM e."opponent_team" OR i."completions" IS DISTINCT FROM e."completions" OR i."attempts" IS DISTINCT FROM e."attempts" OR i."passing_yards" IS DISTINCT FROM e."passing_yards" OR i."passing_tds" IS DISTINCT FROM e."passing_tds" OR i."interceptions" IS DISTINCT FROM e."interceptions" OR i."carries" IS DISTINCT FROM e."carries" OR i."rushing_yards" IS DISTINCT FROM e."rushing_yards" OR i."rushing_tds" IS DISTINCT FROM e."rushing_tds" OR i."receptions" IS DISTINCT FROM e."receptions" OR i."targets" IS DISTINCT FROM e."targets" OR i."receiving_yards" IS DISTINCT FROM e."receiving_yards" OR i."receiving_tds" IS DISTINCT FROM e."receiving_tds" OR i."fantasy_points" IS DISTINCT FROM e."fantasy_points" OR i."fantasy_points_ppr" IS DISTINCT FROM e."fantasy_points_ppr") AS updated,
         (SELECT count(*) FROM ex e WHERE NOT EXISTS (SELECT 1 FROM inc i WHERE i."season" IS NOT DISTINCT FROM e."season" AND i."season_type" IS NOT DISTINCT FROM e."season_type" AND i."week" IS NOT DISTINCT FROM e."week" AND i."player_id" IS NOT DISTINCT FROM e."player_id")) AS deleted,
         (SELECT count(*) FROM (SELECT "season", "season_type", "week", "player_id" FROM inc GROUP BY "season", "season_type", "week", "player_id" HAVING count(*) > 1)) AS duplicate_keys)
SELECT table_fqn, incoming_rows, existing_rows, inserted, updated, deleted, duplicate_keys,
       CASE WHEN (SELECT count(*) FROM player_weeks) >= 10000 AND duplicate_keys = 0 THEN 'ok' ELSE 'fail' END AS outcome
FROM r
