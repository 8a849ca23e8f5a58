WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m
), finals AS (
  SELECT game_id, arg_max(total_home_score, (play_id, -total_home_score, -total_away_score)) AS final_home,
         arg_max(total_away_score, (play_id, -total_home_score, -total_away_score)) AS final_away
  FROM cur WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL GROUP BY game_id
), games AS (
  SELECT DISTINCT * FROM schedule_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
),
g AS (
  SELECT game_id, home_score AS gh, away_score AS ga FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY home_score NULLS LAST, away_score NULLS LAST) AS rn
    FROM games) WHERE rn = 1
),
p AS (SELECT DISTINCT c.game_id, f.final_home, f.final_away FROM cur c LEFT JOIN finals f USING (game_id))
SELECT coalesce(g.game_id, p.game_id) AS game_id, g.gh AS game_home_score, g.ga AS game_away_score,
       p.final_home AS play_home_score, p.final_away AS play_away_score,
       CASE WHEN g.game_id IS NULL THEN 'no_game'
            WHEN p.final_home IS NULL OR p.final_away IS NULL THEN 'no_plays'
            WHEN g.gh IS NOT NULL AND g.ga IS NOT NULL AND g.gh = p.final_home AND g.ga = p.final_away THEN 'match'
            WHEN g.gh IS NOT NULL AND g.ga IS NOT NULL THEN 'mismatch'
            ELSE 'unscored' END AS status
FROM g FULL OUTER JOIN p ON g.game_id = p.game_id
