WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id IS NOT DISTINCT FROM t.game_id AND p.play_id IS NOT DISTINCT FROM t.play_id AND p.received_at = t.m
),
marked AS (
  SELECT *, min(play_id) OVER (PARTITION BY game_id, drive) AS opening,
         CASE WHEN down IS NULL THEN concat('Q', qtr, ': ', "desc")
              ELSE concat('Q', qtr, ' ', down, ' & ', ydstogo, ' at ', yardline_100, ': ', "desc") END AS line
  FROM cur
)
SELECT game_id, drive, min(season) AS season, min(week) AS week, count(*) AS plays,
       concat(game_id, ' drive ', drive, ': ', min(posteam) FILTER (play_id = opening), ' vs ',
              min(defteam) FILTER (play_id = opening), chr(10), string_agg(line, chr(10) ORDER BY play_id, line), chr(10), 'Result: ',
              CASE WHEN bool_or(touchdown = 1) THEN 'TD' WHEN bool_or(field_goal_result = 'made') THEN 'FG'
                   WHEN bool_or(safety = 1) THEN 'SAFETY' WHEN bool_or(field_goal_result IN ('missed', 'blocked')) THEN 'MISSED_FG'
                   WHEN bool_or(play_type = 'punt') THEN 'PUNT' ELSE 'OTHER' END) AS doc_text
FROM marked GROUP BY game_id, drive
