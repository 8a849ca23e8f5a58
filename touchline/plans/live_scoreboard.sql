WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m
),
last AS (
  SELECT game_id, play_id, home_team, away_team, total_home_score, total_away_score FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY play_id DESC, total_home_score, total_away_score,
                                    home_team DESC NULLS LAST, away_team DESC NULLS LAST) AS rn
    FROM cur WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL) WHERE rn = 1
),
newest AS (SELECT game_id, max(received_at) AS updated_at FROM plays GROUP BY game_id),
any_row AS (
  SELECT p.game_id, min((p.home_team, p.away_team)) AS t FROM plays p JOIN newest n
    ON p.game_id = n.game_id AND p.received_at = n.updated_at GROUP BY p.game_id
)
SELECT n.game_id, coalesce(l.home_team, a.t[1]) AS home_team, coalesce(l.away_team, a.t[2]) AS away_team,
       l.play_id AS last_play_id, l.total_home_score AS home_score, l.total_away_score AS away_score, n.updated_at
FROM newest n LEFT JOIN last l USING (game_id) LEFT JOIN any_row a USING (game_id)
