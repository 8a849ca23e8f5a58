WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m
), finals AS (
  SELECT game_id, arg_max(total_home_score, (play_id, -total_home_score, -total_away_score)) AS final_home,
         arg_max(total_away_score, (play_id, -total_home_score, -total_away_score)) AS final_away
  FROM cur WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL GROUP BY game_id
),
teams AS (SELECT game_id, min(home_team) AS home_team, min(away_team) AS away_team FROM cur GROUP BY game_id),
ev AS (
  SELECT game_id,
         CASE WHEN coalesce(safety, 0) = 1 THEN defteam WHEN coalesce(touchdown, 0) = 1 THEN coalesce(td_team, posteam)
              ELSE posteam END AS scoring_team,
         CASE WHEN coalesce(safety, 0) = 1 THEN 2 WHEN coalesce(touchdown, 0) = 1 THEN 6
              WHEN field_goal_result = 'made' THEN 3 WHEN extra_point_result = 'good' THEN 1 ELSE 2 END AS points
  FROM cur WHERE coalesce(safety, 0) = 1 OR coalesce(touchdown, 0) = 1 OR field_goal_result = 'made'
              OR extra_point_result = 'good' OR two_point_conv_result = 'success'
),
ev_sums AS (
  SELECT e.game_id, CAST(sum(CASE WHEN e.scoring_team = t.home_team THEN points ELSE 0 END) AS BIGINT) AS event_home,
         CAST(sum(CASE WHEN e.scoring_team = t.away_team THEN points ELSE 0 END) AS BIGINT) AS event_away
  FROM ev e JOIN teams t USING (game_id) GROUP BY e.game_id
),
mono AS (
  SELECT game_id, count(*) FILTER (WHERE total_home_score < ph OR total_away_score < pa) AS falls FROM (
    SELECT game_id, total_home_score, total_away_score,
           last_value(total_home_score IGNORE NULLS) OVER w AS ph, last_value(total_away_score IGNORE NULLS) OVER w AS pa
    FROM cur WINDOW w AS (PARTITION BY game_id ORDER BY play_id, received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
  GROUP BY game_id
)
SELECT m.game_id, f.final_home, f.final_away, coalesce(s.event_home, 0) AS event_home,
       coalesce(s.event_away, 0) AS event_away, m.falls = 0 AS monotone,
       coalesce(m.falls = 0 AND coalesce(s.event_home, 0) = f.final_home AND coalesce(s.event_away, 0) = f.final_away, false) AS consistent
FROM mono m LEFT JOIN finals f USING (game_id) LEFT JOIN ev_sums s USING (game_id)
