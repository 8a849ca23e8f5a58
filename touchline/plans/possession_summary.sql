WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m
)
SELECT game_id, posteam, count(*) AS plays,
       CAST(round(sum(coalesce(CAST(epa AS DECIMAL(28,10)), 0)) / count(*), 3) AS DOUBLE) AS epa_mean,
       CAST(round(sum(coalesce(CAST(epa AS DECIMAL(28,10)), 0)), 3) AS DOUBLE) AS epa_total
FROM cur GROUP BY game_id, posteam
