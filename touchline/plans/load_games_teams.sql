WITH inc_g AS (SELECT * FROM (SELECT * FROM schedule_snapshots WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)) WHERE season >= 2011),
ex_g AS (SELECT * FROM (SELECT * FROM schedule_snapshots WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots WHERE captured_at < (SELECT max(captured_at) FROM schedule_snapshots))) WHERE season >= 2011),
inc_t AS (SELECT * FROM team_seasons WHERE season >= 2011),
ex_t AS (SELECT * FROM team_seasons WHERE false),
r AS (
  SELECT 'core.game' AS table_fqn,
         (SELECT count(*) FROM inc_g) AS incoming_rows, (SELECT count(*) FROM ex_g) AS existing_rows,
         (SELECT count(*) FROM inc_g i WHERE NOT EXISTS (SELECT 1 FROM ex_g e WHERE i."game_id" IS NOT DISTINCT FROM e."game_id")) AS inserted,
         (SELECT count(*) FROM inc_g i JOIN ex_g e ON i."game_id" IS NOT DISTINCT FROM e."game_id" WHERE i."game_id" IS DISTINCT FROM e."game_id" OR i."season" IS DISTINCT FROM e."season" OR i."game_type" IS DISTINCT FROM e."game_type" OR i."week" IS DISTINCT FROM e."week" OR i."gameday" IS DISTINCT FROM e."gameday" OR i."gametime" IS DISTINCT FROM e."gametime" OR i."away_team" IS DISTINCT FROM e."away_team" OR i."away_score" IS DISTINCT FROM e."away_score" OR i."home_team" IS DISTINCT FROM e."home_team" OR i."home_score" IS DISTINCT FROM e."home_score" OR i."location" IS DISTINCT FROM e."location" OR i."stadium" IS DISTINCT FROM e."stadium") AS updated,
         (SELECT count(*) FROM ex_g e WHERE NOT EXISTS (SELECT 1 FROM inc_g i WHERE i."game_id" IS NOT DISTINCT FROM e."game_id")) AS deleted,
         (SELECT count(*) FROM (SELECT "game_id" FROM inc_g GROUP BY "game_id" HAVING count(*) > 1)) AS duplicate_keys
  UNION ALL
  SELECT 'core.team_season' AS table_fqn,
         (SELECT count(*) FROM inc_t) AS incoming_rows, (SELECT count(*) FROM ex_t) AS existing_rows,
         (SELECT count(*) FROM inc_t i WHERE NOT EXISTS (SELECT 1 FROM ex_t e WHERE i."season" IS NOT DISTINCT FROM e."season" AND i."team_abbr" IS NOT DISTINCT FROM e."team_abbr")) AS inserted,
         (SELECT count(*) FROM inc_t i JOIN ex_t e ON i."season" IS NOT DISTINCT FROM e."season" AND i."team_abbr" IS NOT DISTINCT FROM e."team_abbr" WHERE i."team_abbr" IS DISTINCT FROM e."team_abbr" OR i."season" IS DISTINCT FROM e."season" OR i."team_name" IS DISTINCT FROM e."team_name" OR i."team_nick" IS DISTINCT FROM e."team_nick" OR i."team_conf" IS DISTINCT FROM e."team_conf" OR i."team_division" IS DISTINCT FROM e."team_division" OR i."league_id" IS DISTINCT FROM e."league_id" OR i."team_color" IS DISTINCT FROM e."team_color") AS updated,
         (SELECT count(*) FROM ex_t e WHERE NOT EXISTS (SELECT 1 FROM inc_t i WHERE i."season" IS NOT DISTINCT FROM e."season" AND i."team_abbr" IS NOT DISTINCT FROM e."team_abbr")) AS deleted,
         (SELECT count(*) FROM (SELECT "season", "team_abbr" FROM inc_t GROUP BY "season", "team_abbr" HAVING count(*) > 1)) AS duplicate_keys
)
SELECT table_fqn, incoming_rows, existing_rows, inserted, updated, deleted, duplicate_keys,
       CASE WHEN (SELECT count(*) FROM (SELECT * FROM schedule_snapshots WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots))) >= 1000 AND (SELECT count(*) FROM team_seasons) >= 100
                 AND (SELECT sum(duplicate_keys) FROM r) = 0 THEN 'ok' ELSE 'fail' END AS outcome
FROM r
