WITH inc AS (SELECT * EXCLUDE (captured_at) FROM (SELECT * FROM schedule_snapshots WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots))),
ex AS (SELECT * EXCLUDE (captured_at) FROM (SELECT * FROM schedule_snapshots WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots WHERE captured_at < (SELECT max(captured_at) FROM schedule_snapshots)))),
ti AS (SELECT game_id, count(*) AS n FROM inc GROUP BY game_id),
te AS (SELECT game_id, count(*) AS n FROM ex GROUP BY game_id),
pairs AS (SELECT count(*) AS updated FROM inc i JOIN ex e ON i.game_id IS NOT DISTINCT FROM e.game_id
          WHERE i.season IS DISTINCT FROM e.season OR i.game_type IS DISTINCT FROM e.game_type OR i.week IS DISTINCT FROM e.week OR i.gameday IS DISTINCT FROM e.gameday OR i.gametime IS DISTINCT FROM e.gametime OR i.away_team IS DISTINCT FROM e.away_team OR i.away_score IS DISTINCT FROM e.away_score OR i.home_team IS DISTINCT FROM e.home_team OR i.home_score IS DISTINCT FROM e.home_score OR i.location IS DISTINCT FROM e.location OR i.stadium IS DISTINCT FROM e.stadium),
counts AS (
  SELECT (SELECT count(*) FROM inc) AS incoming_rows, (SELECT count(*) FROM ex) AS existing_rows,
         (SELECT coalesce(sum(n), 0) FROM ti WHERE NOT EXISTS (SELECT 1 FROM te WHERE te.game_id IS NOT DISTINCT FROM ti.game_id)) AS inserted,
         (SELECT updated FROM pairs) AS updated,
         (SELECT coalesce(sum(n), 0) FROM te WHERE NOT EXISTS (SELECT 1 FROM ti WHERE ti.game_id IS NOT DISTINCT FROM te.game_id)) AS deleted
)
SELECT CAST(incoming_rows AS BIGINT) AS incoming_rows, CAST(existing_rows AS BIGINT) AS existing_rows,
       CAST(inserted AS BIGINT) AS inserted, CAST(updated AS BIGINT) AS updated, CAST(deleted AS BIGINT) AS deleted FROM counts
