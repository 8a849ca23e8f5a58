WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m
)
SELECT game_id, drive,
       list(posteam ORDER BY play_id, received_at, posteam NULLS FIRST, qtr NULLS FIRST, game_seconds_remaining NULLS FIRST)[1] AS posteam,
       count(*) AS plays, min(play_id) AS first_play_id, max(play_id) AS last_play_id,
       list(qtr ORDER BY play_id, received_at, posteam NULLS FIRST, qtr NULLS FIRST, game_seconds_remaining NULLS FIRST)[1] AS start_qtr,
       list(qtr ORDER BY play_id DESC, received_at DESC, qtr DESC NULLS LAST, game_seconds_remaining DESC NULLS LAST)[1] AS end_qtr,
       list(game_seconds_remaining ORDER BY play_id, received_at, posteam NULLS FIRST, qtr NULLS FIRST, game_seconds_remaining NULLS FIRST)[1] AS start_seconds,
       list(game_seconds_remaining ORDER BY play_id DESC, received_at DESC, qtr DESC NULLS LAST, game_seconds_remaining DESC NULLS LAST)[1] AS end_seconds,
       CAST(sum(coalesce(yards_gained, 0)) AS BIGINT) AS yards,
       CASE WHEN bool_or(touchdown = 1) THEN 'TD' WHEN bool_or(field_goal_result = 'made') THEN 'FG'
            WHEN bool_or(safety = 1) THEN 'SAFETY' WHEN bool_or(field_goal_result IN ('missed', 'blocked')) THEN 'MISSED_FG'
            WHEN bool_or(play_type = 'punt') THEN 'PUNT' ELSE 'OTHER' END AS result
FROM cur GROUP BY game_id, drive
