WITH seen AS (
  SELECT game_id, captured_at, min(gameday) AS gameday, min(gametime) AS gametime, min(home_team) AS home_team
  FROM schedule_snapshots WHERE captured_at IS NOT NULL GROUP BY game_id, captured_at
), known AS (
  SELECT game_id, captured_at, home_team, last_value(gameday IGNORE NULLS) OVER w AS gameday, last_value(gametime IGNORE NULLS) OVER w AS gametime
  FROM seen WINDOW w AS (PARTITION BY game_id ORDER BY captured_at ROWS UNBOUNDED PRECEDING)
), pairs AS (
  SELECT captured_at AS a, lead(captured_at) OVER (ORDER BY captured_at) AS b
  FROM (SELECT DISTINCT captured_at FROM schedule_snapshots WHERE captured_at IS NOT NULL)
), moved AS (
  SELECT a, b, n.game_id, n.home_team, o.gameday AS old_day, o.gametime AS old_time, n.gameday AS new_day, n.gametime AS new_time
  FROM pairs JOIN known o ON o.captured_at = a JOIN known n ON n.captured_at = b AND n.game_id IS NOT DISTINCT FROM o.game_id
  WHERE o.gameday <> n.gameday OR o.gametime <> n.gametime
), kickoffs AS (
  SELECT *, CASE WHEN regexp_full_match(clock, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN day + CAST(clock || ':00' AS TIME) + INTERVAL 5 HOUR END AS kickoff_at
  FROM (SELECT a, b, game_id, home_team, 'old' AS age, old_day AS day, old_time AS clock FROM moved
        UNION ALL SELECT a, b, game_id, home_team, 'new', new_day, new_time FROM moved)
), measured AS (
  SELECT k.a, k.b, k.game_id, k.home_team, k.age, k.kickoff_at, count(r.observed_at) AS reports,
         first(r.temperature_c ORDER BY abs(epoch_us(r.observed_at) - epoch_us(k.kickoff_at)), r.observed_at, r.temperature_c)
           FILTER (r.temperature_c IS NOT NULL) AS temperature_c,
         max(r.wind_kph) AS max_wind_kph, CAST(round(sum(CAST(r.precipitation_mm AS DECIMAL(28,18))), 1) AS DOUBLE) AS precipitation_mm
  FROM kickoffs k LEFT JOIN (SELECT DISTINCT * FROM weather) r ON r.home_team = k.home_team
    AND r.observed_at BETWEEN k.kickoff_at - INTERVAL 1 HOUR AND k.kickoff_at + INTERVAL 3 HOUR
  GROUP BY ALL
)
SELECT o.a AS captured_from, o.b AS captured_to, o.game_id, o.home_team, o.kickoff_at AS old_kickoff_at, n.kickoff_at AS new_kickoff_at,
       o.reports AS old_reports, n.reports AS new_reports, o.temperature_c AS old_temperature_c, n.temperature_c AS new_temperature_c,
       o.max_wind_kph AS old_max_wind_kph, n.max_wind_kph AS new_max_wind_kph,
       o.precipitation_mm AS old_precipitation_mm, n.precipitation_mm AS new_precipitation_mm
FROM measured o JOIN measured n ON n.a = o.a AND n.game_id IS NOT DISTINCT FROM o.game_id AND o.age = 'old' AND n.age = 'new'
