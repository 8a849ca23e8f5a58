WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id IS NOT DISTINCT FROM t.game_id AND p.play_id IS NOT DISTINCT FROM t.play_id AND p.received_at = t.m
),
credits AS (
  SELECT game_id, epa, passer_player_id AS p, rusher_player_id AS r, receiver_player_id AS c,
         unnest(list_distinct([passer_player_id, rusher_player_id, receiver_player_id])) AS player_id
  FROM cur
)
SELECT game_id, player_id, count(*) AS plays,
       CAST(round(coalesce(sum(CAST(epa AS DECIMAL(28,18))), 0), 6) AS DOUBLE) AS epa_total,
       CAST(round(coalesce(sum(CAST(epa AS DECIMAL(28,18))) FILTER (p = player_id), 0), 6) AS DOUBLE) AS epa_pass,
       CAST(round(coalesce(sum(CAST(epa AS DECIMAL(28,18))) FILTER (r = player_id), 0), 6) AS DOUBLE) AS epa_rush,
       CAST(round(coalesce(sum(CAST(epa AS DECIMAL(28,18))) FILTER (c = player_id), 0), 6) AS DOUBLE) AS epa_receive,
       count(*) FILTER (epa > 0) / nullif(count(epa), 0) AS success_rate
FROM credits WHERE player_id IS NOT NULL GROUP BY game_id, player_id
