WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m
),
head AS (
  SELECT game_id, arg_min(season, (play_id, received_at)) AS season, arg_min(week, (play_id, received_at)) AS week,
         arg_min(coalesce(away_team, '') || ' @ ' || coalesce(home_team, '') || ', season ' || coalesce(CAST(season AS VARCHAR), '')
                 || ' week ' || coalesce(CAST(week AS VARCHAR), ''), (play_id, received_at)) AS header
  FROM cur GROUP BY game_id
),
lines AS (
  SELECT game_id, count("desc") AS n,
         string_agg('Q' || coalesce(CAST(qtr AS VARCHAR), '') || ' ' || "desc", chr(10) ORDER BY play_id, "desc", 'Q' || coalesce(CAST(qtr AS VARCHAR), '') || ' ' || "desc") AS body
  FROM cur WHERE "desc" IS NOT NULL GROUP BY game_id
)
SELECT h.game_id, h.season, h.week, coalesce(l.n, 0) AS lines,
       CASE WHEN l.body IS NULL THEN h.header ELSE h.header || chr(10) || l.body END AS doc_text
FROM head h LEFT JOIN lines l USING (game_id)
