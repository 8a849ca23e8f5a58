WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m
), ev AS (
  SELECT season, game_id, play_id,
         CASE WHEN coalesce(safety, 0) = 1 THEN 'SAFETY' WHEN coalesce(touchdown, 0) = 1 THEN 'TD'
              WHEN field_goal_result = 'made' THEN 'FG' WHEN extra_point_result = 'good' THEN 'XP' ELSE '2P' END AS scoring_type
  FROM cur WHERE coalesce(safety, 0) = 1 OR coalesce(touchdown, 0) = 1 OR field_goal_result = 'made'
              OR extra_point_result = 'good' OR two_point_conv_result = 'success'
),
pdup AS (SELECT season, count(*) AS d FROM (SELECT season, game_id, play_id FROM cur GROUP BY ALL HAVING count(*) > 1) GROUP BY season),
edup AS (SELECT season, count(*) AS d FROM (SELECT season, game_id, play_id, scoring_type FROM ev GROUP BY ALL HAVING count(*) > 1) GROUP BY season),
ok_seasons AS (
  SELECT DISTINCT season FROM cur
  WHERE season IS NOT NULL AND (SELECT count(*) FROM plays) >= 10000
    AND season NOT IN (SELECT season FROM pdup) AND season NOT IN (SELECT season FROM edup)
),
g AS (SELECT * FROM (SELECT * FROM schedule_snapshots WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots))),
games_ok AS (
  SELECT (SELECT count(*) FROM g) >= 1000 AND (SELECT count(*) FROM team_seasons) >= 100
     AND NOT EXISTS (SELECT 1 FROM g WHERE season >= 2011 GROUP BY game_id HAVING count(*) > 1)
     AND NOT EXISTS (SELECT 1 FROM team_seasons WHERE season >= 2011 GROUP BY season, team_abbr HAVING count(*) > 1) AS ok
),
pw_ok AS (
  SELECT (SELECT count(*) FROM player_weeks) >= 10000
     AND NOT EXISTS (SELECT 1 FROM player_weeks WHERE season >= 2011 GROUP BY season, season_type, week, player_id
                     HAVING count(*) > 1) AS ok
)
SELECT 'core.game' AS table_fqn, season, count(*) AS row_count FROM g WHERE season >= 2011 AND (SELECT ok FROM games_ok) GROUP BY season
UNION ALL
SELECT 'core.team_season', season, count(*) FROM team_seasons WHERE season >= 2011 AND (SELECT ok FROM games_ok) GROUP BY season
UNION ALL
SELECT 'core.pbp', season, count(*) FROM cur WHERE season IN (SELECT season FROM ok_seasons) GROUP BY season
UNION ALL
SELECT 'core.scoring_event', season, count(*) FROM ev WHERE season IN (SELECT season FROM ok_seasons) GROUP BY season
UNION ALL
SELECT 'core.player_week_stats', season, count(*) FROM player_weeks WHERE season >= 2011 AND (SELECT ok FROM pw_ok) GROUP BY season
