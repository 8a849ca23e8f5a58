WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m
)
SELECT game_id, CAST(rank AS INTEGER) AS rank, play_id, qtr AS quarter, posteam, down, ydstogo, yardline_100,
       "desc" AS description, epa FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY play_id, received_at, "desc" NULLS LAST,
                                  epa NULLS LAST, posteam NULLS LAST, down NULLS LAST, qtr NULLS LAST,
                                  ydstogo NULLS LAST, yardline_100 NULLS LAST) AS rank
  FROM cur) WHERE rank <= 25
