WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m
)
SELECT season, season_type, week, game_id, play_id, qtr, game_seconds_remaining, quarter_seconds_remaining,
       posteam, defteam, "desc" AS play_desc, total_home_score AS home_score, total_away_score AS away_score,
       CASE WHEN coalesce(safety, 0) = 1 THEN defteam
            WHEN coalesce(touchdown, 0) = 1 THEN coalesce(td_team, posteam)
            ELSE posteam END AS scoring_team,
       CASE WHEN coalesce(safety, 0) = 1 THEN 'SAFETY' WHEN coalesce(touchdown, 0) = 1 THEN 'TD'
            WHEN field_goal_result = 'made' THEN 'FG' WHEN extra_point_result = 'good' THEN 'XP'
            ELSE '2P' END AS scoring_type,
       CAST(CASE WHEN coalesce(safety, 0) = 1 THEN 2 WHEN coalesce(touchdown, 0) = 1 THEN 6
            WHEN field_goal_result = 'made' THEN 3 WHEN extra_point_result = 'good' THEN 1 ELSE 2 END AS INTEGER) AS points
FROM cur
WHERE coalesce(safety, 0) = 1 OR coalesce(touchdown, 0) = 1 OR field_goal_result = 'made'
   OR extra_point_result = 'good' OR two_point_conv_result = 'success'
